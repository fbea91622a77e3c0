"""Streaming sources over stored topic logs and landing folders.

A landing folder holds one Parquet file per delivery.  Producers write under
a name starting with '.' or '_' and rename the file when complete; the file
source skips such hidden names, so unfinished files are never read.  The file
source remembers every file it has read in the checkpoint, so a restart reads
only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.operators.landing import require_endpoints
from streamloom.operators.records import require_names, select_topics, unique_names
from streamloom.schemas import EVENT_SCHEMA, TOPIC_SCHEMA
from streamloom.sources.tables import MAX_FILE_AGE


def topic_log_stream(spark: SparkSession, log_dir: str, topics=None, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of a stored topic log read as a stream, in the topic schema.

    ``log_dir`` is a folder of Parquet files, typically the archive written by
    ``archive_topics`` (partitioned by topic, so a topic filter prunes whole
    folders).  ``glob`` selects files inside it.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(log_dir).select(*TOPIC_SCHEMA.fieldNames())
    return select_topics(df, require_names(topics)) if topics is not None else df


def broker_options(servers: str, topics, starting: str = "earliest", max_records: int | None = None) -> dict[str, str]:
    """Reader options for live topics.

    ``starting`` is "earliest", "latest" or a JSON object of start offsets per topic and partition, such as
    ``group_start_offsets`` makes.  It counts only until a checkpoint holds saved progress.
    """
    options = {"kafka.bootstrap.servers": servers, "subscribe": ",".join(unique_names(require_names(topics))),
               "startingOffsets": starting, "failOnDataLoss": "true"}
    return options | ({"maxOffsetsPerTrigger": str(max_records)} if max_records else {})


def broker_stream(spark: SparkSession, servers: str, topics, **options) -> DataFrame:
    """Records of live Kafka topics in the topic schema; needs Spark's Kafka connector on the classpath."""
    reader = spark.readStream.format("kafka").options(**broker_options(servers, topics, **options))
    return reader.load().select(*TOPIC_SCHEMA.fieldNames())


def landing_stream(spark: SparkSession, folder: str, endpoint: str | None = None,
                   max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None,
                   archive_dir: str | None = None, max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """Events of one landing (push) or spool (pull) folder, in the event schema.

    ``endpoint`` tags every row with the endpoint's name.  With
    ``archive_dir`` the folder is the spool of a job that never stops: a later batch moves files
    there once the batch that read them is committed (Spark's ``cleanSource``), so a stop
    between commit and release loses nothing and the checkpoint prevents a
    re-read.  A job that stops uses ``spool.release`` instead, which leaves no file behind.  ``max_files_per_trigger`` / ``max_bytes_per_trigger`` bound the
    intake of one micro-batch; the rest waits for later batches.

    A new file whose time lies more than ``max_file_age`` behind the newest one
    is ignored, since Spark forgets which older files it has read.  By default none is; a lower
    limit saves memory in the driver where a folder is never emptied.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    df = reader.parquet(folder)
    df = df.withColumn("spool_file", F.col("_metadata.file_name"))
    if endpoint is not None:
        df = df.withColumn("endpoint", F.lit(endpoint))
    return df.select("endpoint", "headers", "body", "ingest_ts", "spool_file")


def files_read(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The files that each batch of a one-folder stream took in, as its checkpoint records them."""
    entry = F.from_json("value", "path string, batchId long")
    return (spark.read.text(f"{checkpoint}/sources/0").where(F.col("value").startswith("{"))
            .select(entry.alias("e")).select(F.col("e.batchId").alias("batch_id"), "e.path").distinct())


def endpoint_streams(spark: SparkSession, endpoints, **options) -> DataFrame:
    """One source per endpoint (name -> folder), merged with duplicates kept.

    An empty mapping is rejected before any source is created.  Each source
    keeps its own progress in the checkpoint; a changed endpoint list needs a
    new checkpoint folder.
    """
    mapping = require_endpoints(endpoints)
    missing = [n for n, loc in mapping.items() if not loc]
    if missing:
        raise ValueError(f"no folder given for endpoints {missing}")
    streams = [landing_stream(spark, loc, name, **options) for name, loc in mapping.items()]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out
