"""Landed events published as topic records, so that topic readers, replays and lag reports work on them too."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamloom.functions.text import landed_file
from streamloom.operators.landing import landed_events
from streamloom.schemas import TOPIC_SCHEMA
from streamloom.session import fresh_dir
from streamloom.sources.tables import read_table
from streamloom.sources.versions import complete, next_number


def published(spark: SparkSession, log_dir: str) -> DataFrame:
    """The records of a log that ``events_to_topic`` writes."""
    parts = [f"{log_dir}/records/{n}" for n in complete(spark, f"{log_dir}/records")]
    return spark.read.schema(TOPIC_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], TOPIC_SCHEMA)


def events_to_topic(spark: SparkSession, base_dir: str, log_dir: str | None = None) -> DataFrame:
    """Append landed events to a topic log, one topic for each endpoint, in landing order; returns the whole log.

    Run again with the same ``log_dir``, it publishes only files that are new, after the records that are there.
    Each run first stores the offsets that every file gets, then the records.  Offsets count only once their
    records are complete, so a run that stops midway is made up for by the next one, without gaps or repeats.
    One run at a time may write to a log.

    Offsets come from sums over files, not over events, so a busy endpoint is numbered by as many tasks as it has files.
    """
    log_dir = log_dir or fresh_dir(spark, "published")
    files = read_table(spark, base_dir, "spool_files").where(landed_file("file_name")).select(
        F.col("file_name").alias("spool_file"), "modified_at")
    events = landed_events(read_table(spark, base_dir, "agent_events"))
    place = ["endpoint", "spool_file"]
    sizes = events.groupBy(*place).agg(F.count("*").alias("n")).join(files, "spool_file")
    start = F.lit(0)
    if done := complete(spark, f"{log_dir}/records"):
        known = spark.read.parquet(*[f"{log_dir}/offsets/{n}" for n in done])
        ends = known.groupBy("endpoint").agg(F.max(F.col("first") + F.col("n")).alias("end"))
        sizes = sizes.join(known, place, "left_anti").join(ends, "endpoint", "left")
        start = F.coalesce("end", F.lit(0))
    before = Window.partitionBy("endpoint").orderBy("modified_at", "spool_file").rowsBetween(Window.unboundedPreceding, -1)
    number = next_number(spark, f"{log_dir}/offsets")
    sizes.select(*place, "modified_at", "n", (start + F.coalesce(F.sum("n").over(before), F.lit(0))).alias("first")).write.parquet(
        f"{log_dir}/offsets/{number}")
    offsets = spark.read.parquet(f"{log_dir}/offsets/{number}")
    if not offsets.isEmpty():
        key = F.encode(F.col("headers")["host"], "UTF-8")
        order = Window.partitionBy(*place).orderBy(F.asc_nulls_last("ingest_ts"), F.asc_nulls_last("body"), F.asc_nulls_last("key"))
        events.withColumn("key", key).join(offsets, place).select(
            "key", F.col("body").alias("value"), F.col("endpoint").alias("topic"), F.lit(0).alias("partition"),
            (F.col("first") + F.row_number().over(order) - 1).alias("offset"),
            F.coalesce("ingest_ts", "modified_at").alias("timestamp"), F.lit(0).alias("timestampType"),
        ).write.parquet(f"{log_dir}/records/{number}")
    return published(spark, log_dir)


EVENTS_TO_TOPIC_SQL = """
SELECT encode(e.headers['host']) AS key, e.body AS value, e.endpoint AS topic, CAST(0 AS INTEGER) AS "partition",
       row_number() OVER (PARTITION BY e.endpoint ORDER BY f.modified_at, f.file_name, e.ingest_ts NULLS LAST, e.body NULLS LAST,
                          encode(e.headers['host']) NULLS LAST) - 1 AS "offset",
       coalesce(e.ingest_ts, f.modified_at) AS "timestamp", CAST(0 AS INTEGER) AS "timestampType"
FROM agent_events e JOIN spool_files f ON e.spool_file = f.file_name
WHERE NOT (f.file_name LIKE '.%' OR f.file_name LIKE '\\_%' ESCAPE '\\')
"""
