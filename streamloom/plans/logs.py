"""Jobs over log files: those in a folder, or the stored writes observed on followed files (``log_appends``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamloom.operators import lines
from streamloom.operators.ordered import row_index_in_group
from streamloom.plans import agents
from streamloom.session import fresh_dir
from streamloom.sources.tables import read_table, stream_table
from streamloom.streaming import pipelines as pl
from streamloom.streaming.follow import follow_lines
from streamloom.streaming.log_files import log_lines
from streamloom.streaming.sinks import read_output

DRAIN = {"availableNow": True}
LINE = "file string, file_name string, body binary"


def _appends(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "log_appends")


def line_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of finished files, with its file of origin and line number."""
    return lines.decoded_lines(_appends(spark, base_dir), terminated_only=False)


def follow_folder(spark: SparkSession, folder: str, work: str, live: str = "*.log") -> DataFrame:
    """Every complete line of the growing files in a folder: file, file_name, line_no, body and ingest_ts.

    Run again with the same work folder, it goes on at the saved byte positions.  A file that
    was rotated keeps its identity ``file``; ``file_name`` is the name under which a line was read.
    """
    lines = log_lines(spark, folder, live=live).withColumn("ingest_ts", F.current_timestamp())
    pl.ingest(lines, f"{work}/lines", f"{work}/checkpoint", trigger=DRAIN).awaitTermination()
    landed = read_output(spark, f"{work}/lines", f"{LINE}, position long, ingest_ts timestamp")
    numbered = row_index_in_group(landed, ["file"], "position", "line_no")
    return numbered.select("file", "file_name", (F.col("line_no") + 1).alias("line_no"), "body", "ingest_ts")


def ingest_folder(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Every line of the finished files in a folder, numbered; each file is read once, however often the job runs."""
    pl.land_files(log_lines(spark, folder, finished=True), f"{work}/lines", f"{work}/checkpoint", DRAIN).awaitTermination()
    return read_output(spark, f"{work}/lines", f"{LINE}, line_no long").select("file_name", "line_no", "body")


def _followed(spark: SparkSession, base_dir: str) -> DataFrame:
    return follow_lines(stream_table(spark, base_dir, "log_appends"), hold_cr=False)


def tail_to_events(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Completed lines landed as events, with body bytes and the time their terminator arrived.

    The byte position of every file is saved in ``work``, where a later run goes on.
    """
    work = work or fresh_dir(spark, "tail_to_events")
    pl.ingest(_followed(spark, base_dir), f"{work}/events", f"{work}/checkpoint", trigger=DRAIN).awaitTermination()
    return read_output(spark, f"{work}/events", "path string, file_id long, line_no long, body binary, ingest_ts timestamp")


def followed_log_report(spark: SparkSession, base_dir: str, work: str | None = None, seconds: int = 10) -> DataFrame:
    """Events per interval over all followed files, through a landing folder as agents use it.

    One stream lands each finished line as an event, a second one counts what has landed.  Each has its
    own checkpoint, so either may stop at any point and go on in the next run.
    """
    work = work or fresh_dir(spark, "followed_log_report")
    events = _followed(spark, base_dir).select(
        F.lit("log-files").alias("endpoint"), F.create_map(F.lit("file"), F.col("path")).alias("headers"), "body", "ingest_ts")
    pl.land_events(events, f"{work}/landing", f"{work}/landing-checkpoint", DRAIN).awaitTermination()
    return agents.interval_report(spark, {"log-files": f"{work}/landing"}, f"{work}/report", seconds)


def follow_resume_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per followed file, where a restarted follower resumes and lines before it."""
    return lines.resume_positions(_appends(spark, base_dir))


def follow_rotation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per followed path, the files that succeeded each other under it and the bytes each held."""
    writes = _appends(spark, base_dir).select("append_id", "path", "file_id", "written_at",
                                              F.octet_length("data").alias("size")).dropDuplicates(["append_id"])
    files = writes.groupBy("path", "file_id").agg(F.sum("size").alias("n_bytes"), F.min("written_at").alias("first_written_at"),
                                                  F.max("written_at").alias("last_written_at"))
    order = Window.partitionBy("path").orderBy("first_written_at", "file_id")
    return files.select("path", "file_id", F.row_number().over(order).cast("long").alias("generation"), "n_bytes",
                        "first_written_at", "last_written_at")


FOLLOW_ROTATION_REPORT_SQL = """
WITH w AS (SELECT DISTINCT append_id, path, file_id, written_at, octet_length(data) AS size FROM log_appends),
f AS (SELECT path, file_id, CAST(sum(size) AS BIGINT) AS n_bytes, min(written_at) AS lo, max(written_at) AS hi
      FROM w GROUP BY path, file_id)
SELECT path, file_id, row_number() OVER (PARTITION BY path ORDER BY lo, file_id) AS generation, n_bytes,
       lo AS first_written_at, hi AS last_written_at FROM f
"""
