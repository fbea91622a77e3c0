"""Jobs over the folders in which log agents land their events, run as streams.

Every job takes its endpoints (a mapping of name to folder) and a work folder, which
keeps its tables and its checkpoint.  It reads what has landed, stops, and returns
its whole table.  Run again with the same work folder, it reads only files that
landed since; a batch that was written but not committed is written over.

A pulled folder is a spool: with ``archive_dir`` its files are moved there once all
batches are committed.  For jobs that never stop, start the pipelines in
``streamloom.streaming`` with a live trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.operators import events as ev
from streamloom.session import draining
from streamloom.streaming import pipelines as pl
from streamloom.streaming.sinks import fanout, read_output
from streamloom.streaming.spool import release, waiting_files
from streamloom.streaming.sources import endpoint_streams, files_read, landing_stream

DRAIN = {"availableNow": True}
EVENT = "endpoint string, headers map<string,string>, body binary, ingest_ts timestamp"


@draining
def ingest(spark: SparkSession, endpoints: dict[str, str], work: str, archive_dir: str | None = None,
           files_per_batch: int | None = None, run_id: int = 0) -> DataFrame:
    """Every landed event once, with the run and the batch that brought it in."""
    waiting = waiting_files(spark, endpoints) if archive_dir else {}
    events = endpoint_streams(spark, endpoints, max_files_per_trigger=files_per_batch)
    pl.ingest(events, f"{work}/events", f"{work}/checkpoint", run_id, DRAIN,
              small=files_per_batch is not None).awaitTermination()
    release(spark, waiting, archive_dir)
    return read_output(spark, f"{work}/events", f"{EVENT}, run_id int, batch_id long")


@draining
def interval_report(spark: SparkSession, endpoints: dict[str, str], work: str, seconds: int = 10,
                    archive_dir: str | None = None, audit: bool = False) -> DataFrame:
    """One total per arrival interval over all endpoints, idle intervals as 0.

    The report is also kept as a table in ``work/report``.  With ``audit`` every event
    leaves a trace in ``work/audit``.
    """
    events = endpoint_streams(spark, endpoints)
    waiting = waiting_files(spark, endpoints) if archive_dir else {}
    pl.interval_counts_stream(events, f"{work}/counts", f"{work}/checkpoint", seconds, show=True, trigger=DRAIN,
                              audit_dir=f"{work}/audit" if audit else None).awaitTermination()
    release(spark, waiting, archive_dir)
    pl.read_interval_report(spark, f"{work}/counts", seconds).write.mode("overwrite").parquet(f"{work}/report")
    return spark.read.parquet(f"{work}/report")


@draining
def batch_sizes(spark: SparkSession, folder: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """Files and events of every micro-batch when each takes at most ``files_per_batch`` files, oldest first."""
    events = landing_stream(spark, folder, max_files_per_trigger=files_per_batch)
    pl.batch_counts(events, f"{work}/counts", f"{work}/checkpoint", DRAIN).awaitTermination()
    files = files_read(spark, f"{work}/checkpoint").groupBy("batch_id").agg(F.count("path").cast("int").alias("n_files"))
    return read_output(spark, f"{work}/counts", "batch_id long, n long").join(files, "batch_id").select(
        "batch_id", "n_files", "n")


@draining
def preview(spark: SparkSession, folder: str, work: str, n: int = 10) -> DataFrame:
    """The first ``n`` events of each landed file, printed as it is read."""
    events = landing_stream(spark, folder, max_files_per_trigger=1)
    pl.batch_preview(events, f"{work}/heads", f"{work}/checkpoint", n, trigger=DRAIN).awaitTermination()
    return read_output(spark, f"{work}/heads", "batch_id long, rank int, ingest_ts timestamp, body binary")


@draining
def replicate(spark: SparkSession, endpoints: dict[str, str], work: str, targets=("main", "copy")) -> DataFrame:
    """Every event written to each target table; returns the tables' rows with their target."""
    folders = {t: f"{work}/{t}" for t in targets}
    query = (endpoint_streams(spark, endpoints).writeStream.option("checkpointLocation", f"{work}/checkpoint")
             .trigger(**DRAIN).foreachBatch(fanout(folders)).start())
    query.awaitTermination()
    return pl.union_all([read_output(spark, folder, EVENT).select(F.lit(t).alias("target"), "*")
                         for t, folder in folders.items()])


@draining
def audit(spark: SparkSession, endpoints: dict[str, str], work: str) -> DataFrame:
    """A short trace of every event, appended to an audit table."""
    entries = ev.audit_entries(endpoint_streams(spark, endpoints))
    pl.ingest(entries, f"{work}/audit", f"{work}/checkpoint", trigger=DRAIN).awaitTermination()
    return read_output(spark, f"{work}/audit",
                       "headers map<string,string>, n_bytes int, head_hex string, ingest_ts timestamp")


@draining
def distinct_events(spark: SparkSession, endpoints: dict[str, str], work: str) -> DataFrame:
    """Each distinct event once, however often and in whatever files it was delivered."""
    pl.dedupe_events(endpoint_streams(spark, endpoints), f"{work}/events", f"{work}/checkpoint", DRAIN).awaitTermination()
    return read_output(spark, f"{work}/events", EVENT)


@draining
def window_counts(spark: SparkSession, endpoints: dict[str, str], work: str, window: str = "1 minute",
                  delay: str = "10 minutes") -> DataFrame:
    """Events per endpoint and window, without rows later than the endpoint's watermark; one query per endpoint."""
    queries = [pl.windowed_counts(landing_stream(spark, folder, max_files_per_trigger=1), f"{work}/{name}/counts",
                                  f"{work}/{name}/checkpoint", window, delay, DRAIN, f"windows of {name}")
               for name, folder in endpoints.items()]
    for query in queries:
        query.awaitTermination()
    counts = pl.union_all([pl.read_windowed_counts(spark, f"{work}/{name}/counts") for name in endpoints])
    return counts.groupBy("endpoint", "window_start").agg(F.sum("n").alias("n"))
