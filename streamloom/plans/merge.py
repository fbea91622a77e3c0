"""Many small landed files merged into few large ones, which later jobs list and read quickly."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamloom.operators.landing import require_endpoints
from streamloom.operators.ordered import row_index_in_group
from streamloom.schemas import EVENT_SCHEMA
from streamloom.session import draining
from streamloom.sources.versions import complete, next_number
from streamloom.streaming.spool import release, waiting_files

DAY = 86_400_000_000
MERGED = "endpoint string, day date, headers map<string,string>, body binary, ingest_ts timestamp"
STORED = f"{MERGED}, name string"


def _current_files(spark: SparkSession, target: str) -> dict[str, str]:
    """The folder of each merged file.  A file that was filled up later stands in several runs, and the last one counts."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    store = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for n in complete(spark, f"{target}/events"):
        for status in store.globStatus(path(f"{target}/events/{n}/merged=*")) or []:
            found[unquote(status.getPath().getName().split("=", 1)[1])] = status.getPath().toString()
    return found


def merged_events(spark: SparkSession, target: str) -> DataFrame:
    """All merged events with their day and the file that holds them."""
    folders = list(_current_files(spark, target).values())
    if not folders:
        return spark.createDataFrame([], f"{MERGED}, merged_file string")
    return spark.read.schema(MERGED).parquet(*folders).withColumn("merged_file", F.col("_metadata.file_path"))


@draining
def merge_landed(spark: SparkSession, endpoints: dict[str, str], target: str, archive_dir: str,
                 events_per_file: int = 1_000_000) -> DataFrame:
    """Merge what has landed into files of one endpoint and UTC day each, and release the small files to ``archive_dir``.

    A day has no more files than its events need.  If more of them land later, its last file is written anew, filled
    up, and full ones stay.  Events without a time have a day of their own.  Unfinished files are left alone.

    The small files are released once the merged ones are complete.  Each run stores which files it merges, so after
    a stop in between the next run releases them without merging them again.  One run at a time may write to a target.
    """
    waiting = waiting_files(spark, require_endpoints(endpoints))
    names = [(endpoint, file) for endpoint, files in waiting.items() for file in files]
    sources = spark.createDataFrame(names, "endpoint string, source string")
    if done := complete(spark, f"{target}/events"):
        sources = sources.join(spark.read.parquet(*[f"{target}/sources/{n}" for n in done]), ["endpoint", "source"], "left_anti")
    new: dict[str, list[str]] = {}
    for row in sources.collect():
        new.setdefault(row.endpoint, []).append(row.source)
    if new:
        number = next_number(spark, f"{target}/sources")
        spark.createDataFrame([(e, f) for e, files in new.items() for f in files], "endpoint string, source string").write.parquet(
            f"{target}/sources/{number}")
        _merge(spark, new, target, events_per_file).write.partitionBy("merged").parquet(f"{target}/events/{number}")
    release(spark, waiting, archive_dir)
    return merged_events(spark, target)


def _merge(spark: SparkSession, files: dict[str, list[str]], target: str, events_per_file: int) -> DataFrame:
    """The events of small files, and those of the merged files that they fill up, each with the name of its merged file."""
    parts = [spark.read.schema(EVENT_SCHEMA).parquet(*paths).select(
        F.lit(endpoint).alias("endpoint"), "headers", "body", "ingest_ts", F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").alias("row")) for endpoint, paths in files.items()]
    day = F.date_from_unix_date(F.floor(F.unix_micros("ingest_ts") / DAY).cast("int"))
    events = reduce(DataFrame.union, parts).withColumn("day", day).withColumn(
        "group", F.concat_ws("_", F.url_encode("endpoint"), F.coalesce(F.col("day").cast("string"), F.lit("undated"))))
    # a place for each event, in order of its file and row, from which blocks of events are numbered in parallel
    order = Window.partitionBy("endpoint").orderBy("file")
    ranks = events.select("endpoint", "file").distinct().withColumn("rank", F.row_number().over(order).cast("long"))
    placed = events.join(ranks, ["endpoint", "file"]).withColumn("place", F.shiftleft("rank", 32) + F.col("row"))
    numbered = row_index_in_group(placed, ["group"], "place")
    # in each day that has merged files already, numbers go on from its last file, which is written anew unless it is full
    last = {name.rsplit("_", 1)[0]: folder for name, folder in sorted(_current_files(spark, target).items())}
    touched = [last[r.group] for r in events.select("group").distinct().collect() if r.group in last] if last else []
    held = spark.read.schema(STORED).parquet(*touched) if touched else spark.createDataFrame([], STORED)
    sizes = held.groupBy("name").agg(F.count("*").alias("n")).select(
        "name", "n", F.regexp_extract("name", "^(.*)_", 1).alias("group"),
        (F.substring_index("name", "_", -1).cast("long") * events_per_file + F.col("n")).alias("start"))
    number = F.floor((F.col("idx") + F.coalesce("start", F.lit(0))) / events_per_file)
    added = numbered.join(sizes, "group", "left").withColumn(
        "name", F.concat_ws("_", "group", F.lpad(number.cast("string"), 9, "0")))
    columns = ["endpoint", "day", "headers", "body", "ingest_ts", "name"]
    kept = held.join(sizes.where(F.col("n") < events_per_file).select("name"), "name", "left_semi")
    return added.select(columns).union(kept.select(columns)).withColumn("merged", F.col("name")).repartition("merged")
