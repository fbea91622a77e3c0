"""Jobs over landed agent events (``agent_events``), their file manifest
(``spool_files``) and the endpoint registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamloom.functions.text import decode_utf8
from streamloom.functions.time import interval_index, interval_start
from streamloom.operators import events as ev
from streamloom.operators.intervals import interval_counts
from streamloom.operators.landing import (
    endpoint_events,
    file_batches,
    landed_events,
    require_endpoints,
)
from streamloom.operators.records import with_listing_copies
from streamloom.schemas import LANDED_EVENT_SCHEMA
from streamloom.session import fresh_dir
from streamloom.sources.tables import read_table
from streamloom.streaming.sinks import quarantine


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "agent_events")


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "spool_files")


def stream_union(spark: SparkSession, base_dir: str, inputs=("collector-b", "spool-e", "collector-b")) -> DataFrame:
    """The union of several endpoint streams, all duplicates kept."""
    inputs = list(inputs)
    require_endpoints(inputs)
    rows = endpoint_events(_events(spark, base_dir), inputs).select(*ev.EVENT_COLS)
    return with_listing_copies(rows, inputs, "endpoint")


def interval_batching(spark: SparkSession, base_dir: str, seconds: int = 10) -> DataFrame:
    """All landed events cut into back-to-back arrival intervals, idle ones as zero."""
    return interval_counts(landed_events(_events(spark, base_dir)), "ingest_ts", seconds)


INTERVAL_BATCHING_SQL = """
WITH c AS (SELECT epoch_us(ingest_ts) // 10000000 AS k, count(*) AS n FROM agent_events
           WHERE ingest_ts IS NOT NULL AND NOT (spool_file LIKE '.%' OR spool_file LIKE '\\_%' ESCAPE '\\') GROUP BY k),
s AS (SELECT unnest(generate_series(min(k), max(k))) AS k FROM c)
SELECT make_timestamp(s.k * 10000000) AS interval_start, coalesce(c.n, 0) AS n FROM s LEFT JOIN c USING (k)
"""


def endpoint_interval_counts(spark: SparkSession, base_dir: str, default_seconds: int = 10) -> DataFrame:
    """Events per endpoint and interval at each endpoint's configured width."""
    reg = (read_table(spark, base_dir, "endpoint_registry")).select("endpoint", "interval_s")
    evs = (landed_events(_events(spark, base_dir)).join(reg, "endpoint", "left")
           .withColumn("interval_s", F.coalesce(F.col("interval_s"), F.lit(default_seconds))))
    return interval_counts(evs, "ingest_ts", "interval_s", ["endpoint"]).select("endpoint", "interval_start", "n")


def spool_batch_plan(spark: SparkSession, base_dir: str, files_per_batch: int = 5) -> DataFrame:
    """The micro-batch that will read each landed file, planned per endpoint."""
    return file_batches(_files(spark, base_dir), files_per_batch).select("file_name", "endpoint", "rank", "batch_id")


SPOOL_BATCH_PLAN_SQL = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY endpoint ORDER BY modified_at, file_name) - 1 AS rank
           FROM spool_files WHERE NOT (file_name LIKE '.%' OR file_name LIKE '\\_%' ESCAPE '\\'))
SELECT file_name, endpoint, rank, rank // 5 AS batch_id FROM f
"""


def endpoint_silence_spans(spark: SparkSession, base_dir: str, seconds: int = 10, min_intervals: int = 30) -> DataFrame:
    """Spans of at least five minutes in which an endpoint received nothing."""
    return ev.silence_spans(landed_events(_events(spark, base_dir)), seconds, min_intervals)


ENDPOINT_SILENCE_SPANS_SQL = """
WITH k AS (SELECT DISTINCT endpoint, epoch_us(ingest_ts) // 10000000 AS k FROM agent_events
           WHERE ingest_ts IS NOT NULL AND NOT (spool_file LIKE '.%' OR spool_file LIKE '\\_%' ESCAPE '\\')),
l AS (SELECT *, lag(k) OVER (PARTITION BY endpoint ORDER BY k) AS p FROM k)
SELECT endpoint, make_timestamp((p + 1) * 10000000) AS span_start, make_timestamp(k * 10000000) AS span_end,
       k - p - 1 AS n_intervals
FROM l WHERE k - p - 1 >= 30
"""


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events delivered more than once, with copies and distinct files."""
    return ev.duplicate_deliveries(landed_events(_events(spark, base_dir)))


def landing_validation(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Events that break a landing rule, with the first rule broken; they are quarantined in the new folder ``work``.

    All others are passed on unchanged (``sinks.passed``).
    """
    reasons = ev.landing_reasons(_events(spark, base_dir), _files(spark, base_dir),
                                 (read_table(spark, base_dir, "endpoint_registry")))
    judged = reasons.select(*LANDED_EVENT_SCHEMA.names, "reason")
    return quarantine(judged, work or fresh_dir(spark, "landing_validation")).select(
        "endpoint", "spool_file", "ingest_ts", "body", "reason")


LANDING_VALIDATION_SQL = """
SELECT e.endpoint, e.spool_file, e.ingest_ts, e.body,
  CASE WHEN e.spool_file LIKE '.%' OR e.spool_file LIKE '\\_%' ESCAPE '\\' THEN 'unfinished_file'
       WHEN f.file_name IS NULL THEN 'unknown_file'
       WHEN f.endpoint <> e.endpoint THEN 'endpoint_mismatch'
       WHEN r.endpoint IS NULL THEN 'unregistered_endpoint'
       WHEN e.ingest_ts IS NULL THEN 'missing_ingest_ts' END AS reason
FROM agent_events e LEFT JOIN spool_files f ON f.file_name = e.spool_file
LEFT JOIN endpoint_registry r ON r.endpoint = e.endpoint
WHERE reason IS NOT NULL
"""


def host_interval_counts(spark: SparkSession, base_dir: str, seconds: int = 10) -> DataFrame:
    """Events per source host and 10-second interval (non-empty intervals only)."""
    return ev.host_counts(landed_events(_events(spark, base_dir)), seconds)


HOST_INTERVAL_COUNTS_SQL = """
SELECT headers['host'] AS host, make_timestamp((epoch_us(ingest_ts) // 10000000) * 10000000) AS interval_start,
       count(*) AS n
FROM agent_events WHERE ingest_ts IS NOT NULL AND NOT (spool_file LIKE '.%' OR spool_file LIKE '\\_%' ESCAPE '\\')
GROUP BY ALL
"""


def endpoint_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per endpoint, how long after their newest event its files landed, to spot slow agents."""
    newest = _events(spark, base_dir).groupBy("spool_file").agg(F.max("ingest_ts").alias("newest"))
    files = landed_events(_files(spark, base_dir).withColumnRenamed("file_name", "spool_file"))
    lag = F.unix_micros("modified_at") - F.unix_micros("newest")
    return (files.join(newest, "spool_file").where(F.col("newest").isNotNull()).groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("n_files"), (F.median(lag) / 1e6).alias("median_lag_s"), (F.max(lag) / 1e6).alias("max_lag_s")))


ENDPOINT_LAG_SQL = """
WITH f AS (SELECT s.endpoint, epoch_us(s.modified_at) - epoch_us(max(e.ingest_ts)) AS lag
           FROM spool_files s JOIN agent_events e ON e.spool_file = s.file_name
           WHERE NOT (s.file_name LIKE '.%' OR s.file_name LIKE '\\_%' ESCAPE '\\')
           GROUP BY s.endpoint, s.file_name, s.modified_at HAVING max(e.ingest_ts) IS NOT NULL)
SELECT endpoint, count(*) AS n_files, median(lag) / 1e6 AS median_lag_s, max(lag) / 1e6 AS max_lag_s
FROM f GROUP BY endpoint
"""

#: A request after the line's first double quote: "METHOD TARGET" STATUS TIMEms
REQUEST = r'\A[^"]*"[^ "]+ ([^ "]+)" ([0-9]{3}) ([0-9]{1,9})ms'


def access_log_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, server errors and the 95th percentile of response time per URL path and hour.

    Lines that are no request are counted under a null path.  Rows are first counted
    per response time, so a busy path costs a row for each distinct time.
    """
    line = decode_utf8("body")
    parts = [F.when(line.rlike(REQUEST), F.regexp_extract(line, REQUEST, i)) for i in (1, 2, 3)]
    hits = landed_events(_events(spark, base_dir)).where(F.col("ingest_ts").isNotNull()).select(
        F.substring_index(parts[0], "?", 1).alias("path"), interval_index("ingest_ts", 3600).alias("k"),
        parts[1].startswith("5").alias("error"), parts[2].cast("long").alias("ms"))
    times = hits.groupBy("path", "k", "ms").agg(F.count(F.lit(1)).alias("n"), F.count_if("error").alias("errors"))
    group = Window.partitionBy("path", "k")
    ranked = times.select("*", F.sum("n").over(group.orderBy("ms")).alias("upto"), F.sum("n").over(group).alias("total"))
    return ranked.groupBy("path", "k").agg(
        F.sum("n").alias("n"), F.sum("errors").alias("n_errors"),
        F.min(F.when(F.col("upto") * 100 >= F.col("total") * 95, F.col("ms"))).alias("p95_ms")).select(
        "path", interval_start("k", 3600).alias("hour_start"), "n", "n_errors", "p95_ms")
