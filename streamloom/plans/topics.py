"""Jobs over a stored topic log (``topic_log``) and its registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.functions.text import count_message as count_message_text
from streamloom.functions.json_check import is_json_object
from streamloom.functions.text import decode_utf8, is_utf8, upper_hex
from streamloom.operators import topics as ops
from streamloom.operators.positions import records_from, start_offsets
from streamloom.operators.records import (
    distinct_records,
    payload_health,
    require_names,
    select_topics,
    unique_names,
)
from streamloom.schemas import TOPIC_SCHEMA
from streamloom.session import fresh_dir, ship_package
from streamloom.sources.tables import read_table
from streamloom.streaming.sinks import quarantine


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_log")


def _records(spark: SparkSession, base_dir: str, topics=None) -> DataFrame:
    log = _log(spark, base_dir)
    if topics is not None:
        log = select_topics(log, topics)
    return distinct_records(log)


def _registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_registry")


def topic_read(spark: SparkSession, base_dir: str, topic: str = "sensor.readings") -> DataFrame:
    """Every record of one topic, all partitions from the oldest, key and value as raw bytes."""
    return _records(spark, base_dir, [topic]).select("key", "value", "partition", "offset", "timestamp", "timestampType")


TOPIC_READ_SQL = """
SELECT DISTINCT key, value, "partition", "offset", "timestamp", "timestampType"
FROM topic_log WHERE topic = 'sensor.readings'
"""


def topic_read_set(spark: SparkSession, base_dir: str,
                   topics=("mobile.events", "auth.audit", "mobile.events", "Auth.Audit")) -> DataFrame:
    """A set of topics read as one source; a repeated name counts once."""
    topics = unique_names(require_names(topics))
    return _records(spark, base_dir, topics).select("topic", "partition", "offset", "value")


TOPIC_READ_SET_SQL = """
SELECT DISTINCT topic, "partition", "offset", value FROM topic_log
WHERE topic IN ('mobile.events', 'auth.audit', 'Auth.Audit')
"""


def topic_start_offsets(spark: SparkSession, base_dir: str, group_id: str = "echo-main",
                        topic: str = "web.clicks") -> DataFrame:
    """A topic read from a group's saved positions, or the oldest record where none is usable."""
    log = select_topics(_log(spark, base_dir), [topic])
    commits = read_table(spark, base_dir, "group_commits").where(F.col("topic") == F.lit(topic))
    return distinct_records(records_from(log, start_offsets(log, commits, group_id))).select("partition", "offset", "value")


START_POSITIONS_CTE = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", value, key FROM topic_log),
pos AS (SELECT group_id, topic, "partition",
               arg_max(committed_offset, (epoch_us(committed_at), committed_offset)) AS position
        FROM group_commits GROUP BY ALL),
bounds AS (SELECT topic, "partition", min("offset") AS lo, max("offset") AS hi FROM rec GROUP BY ALL)
"""

TOPIC_START_OFFSETS_SQL = START_POSITIONS_CTE + """
, s AS (SELECT b.topic, b."partition",
               CASE WHEN p.position BETWEEN b.lo AND b.hi + 1 THEN p.position ELSE b.lo END AS st
        FROM bounds b LEFT JOIN (SELECT * FROM pos WHERE group_id = 'echo-main') p USING (topic, "partition")
        WHERE b.topic = 'web.clicks')
SELECT r."partition", r."offset", r.value FROM rec r JOIN s USING (topic, "partition") WHERE r."offset" >= s.st
"""


def decode_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record's payload decoded as UTF-8, malformed input replaced."""
    return _records(spark, base_dir).select("topic", "partition", "offset", decode_utf8("value").alias("text"))


def decode_key_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key and value decoded per the topic's declared key format (text, or raw as hex)."""
    reg = _registry(spark, base_dir).select("topic", "key_format")
    fmt = F.coalesce(F.col("key_format"), F.lit("raw"))
    return (_records(spark, base_dir).join(reg, "topic", "left")
            .select("topic", "partition", "offset",
                    F.when(fmt == "text", decode_utf8("key")).alias("key_text"),
                    F.when(fmt == "raw", upper_hex("key")).alias("key_hex"),
                    decode_utf8("value").alias("value_text")))


def payload_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's value bytes as stored; the key is dropped."""
    return _records(spark, base_dir).select("topic", "partition", "offset", "value")


PAYLOAD_PROJECT_SQL = """SELECT DISTINCT topic, "partition", "offset", value FROM topic_log"""


def count_message(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per topic rendered as 'Received N <label> events.'."""
    reg = _registry(spark, base_dir).select("topic", "label")
    counts = _records(spark, base_dir).groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    return (counts.join(reg, "topic", "left")
            .select("topic", "n", count_message_text("n", F.coalesce(F.col("label"), F.lit("flume"))).alias("message")))


COUNT_MESSAGE_SQL = """
WITH c AS (SELECT topic, count(*) AS n FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_log) GROUP BY topic)
SELECT c.topic, c.n, 'Received ' || c.n || ' ' || coalesce(r.label, 'flume') || ' events.' AS message
FROM c LEFT JOIN topic_registry r USING (topic)
"""


def topic_partition_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offset range, record count, missing offsets and time range per topic partition."""
    return ops.partition_summary(_records(spark, base_dir))


TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS n_records,
       max("offset") - min("offset") + 1 - count(*) AS n_missing, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_log) GROUP BY ALL
"""


def offset_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run of missing offsets inside each topic partition."""
    return ops.offset_gaps(_records(spark, base_dir))


OFFSET_GAP_REPORT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS p FROM r)
SELECT topic, "partition", p + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - p - 1 AS n_missing
FROM l WHERE "offset" - p > 1
"""


def late_record_report(spark: SparkSession, base_dir: str, tolerance_s: int = 60) -> DataFrame:
    """Records more than a minute behind an earlier-offset record of their partition."""
    return ops.late_records(_records(spark, base_dir), tolerance_s)


LATE_RECORD_REPORT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_log),
m AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM r)
SELECT topic, "partition", "offset", "timestamp", (epoch_us(pm) - epoch_us("timestamp")) / 1e6 AS lateness_s
FROM m WHERE epoch_us(pm) - epoch_us("timestamp") > 60000000
"""


def topic_interval_counts(spark: SparkSession, base_dir: str, seconds: int = 10) -> DataFrame:
    """Records per topic and 10-second interval of record time, empty intervals as zero."""
    return ops.topic_interval_counts(_records(spark, base_dir), seconds)


TOPIC_INTERVAL_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_log),
c AS (SELECT topic, epoch_us("timestamp") // 10000000 AS k, count(*) AS n FROM r GROUP BY ALL),
b AS (SELECT topic, min(k) AS lo, max(k) AS hi FROM c GROUP BY topic),
s AS (SELECT topic, unnest(generate_series(lo, hi)) AS k FROM b)
SELECT s.topic, make_timestamp(s.k * 10000000) AS interval_start, coalesce(c.n, 0) AS n
FROM s LEFT JOIN c USING (topic, k)
"""


def top_keys_per_topic(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten keys with most records per topic."""
    return ops.top_keys(_records(spark, base_dir), k)


TOP_KEYS_PER_TOPIC_SQL = """
WITH c AS (SELECT topic, key, count(*) AS n
           FROM (SELECT DISTINCT topic, "partition", "offset", key FROM topic_log) WHERE key IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n DESC, key ASC) AS rank FROM c)
SELECT topic, CAST(rank AS INTEGER) AS rank, key, n FROM r WHERE rank <= 10
"""


def payload_health_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null, empty, malformed and multi-line payload counts and sizes per topic."""
    return payload_health(_log(spark, base_dir))


def approx_distinct_keys_per_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct keys per topic and hour of record time."""
    return ops.distinct_keys_per_hour(_records(spark, base_dir))


def approx_payload_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of payload size per topic."""
    return ops.payload_size_quantiles(_log(spark, base_dir))


def approx_heavy_keys(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Keys carrying at least 1% of their topic's records, with counts."""
    return ops.heavy_keys(_records(spark, base_dir), share)


def topic_log_validation(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Records that break a registry rule, with the first rule broken; they are quarantined in the new folder ``work``.

    All others are passed on unchanged (``sinks.passed``).  Rules in order: unregistered_topic,
    bad_key (text keys must be UTF-8), bad_value_encoding, bad_json (json topics hold one JSON object per value;
    null and empty values pass).  The strict JSON check (a pandas UDF) runs only on the non-empty
    values of json topics that passed the others.
    """
    ship_package(spark)
    work = work or fresh_dir(spark, "topic_log_validation")
    reg = _registry(spark, base_dir).select("topic", "key_format", "value_format")
    reason = (F.when(F.col("value_format").isNull(), "unregistered_topic")
              .when((F.col("key_format") == "text") & F.col("key").isNotNull() & ~is_utf8("key"), "bad_key")
              .when(F.col("value").isNotNull() & ~is_utf8("value"), "bad_value_encoding"))
    to_check = F.when(F.col("reason").isNull() & (F.col("value_format") == "json") & (F.octet_length("value") > 0), F.col("value"))
    checked = (_records(spark, base_dir).join(reg, "topic", "left").withColumn("reason", reason)
               .withColumn("good_json", to_check.isNull() | is_json_object(F.coalesce(to_check, F.lit(b"{}")))))
    judged = checked.withColumn("reason", F.when(F.col("reason").isNull() & ~F.col("good_json"), "bad_json").otherwise(F.col("reason")))
    return quarantine(judged.select(*TOPIC_SCHEMA.names, "reason"), work).select("topic", "partition", "offset", "reason")
