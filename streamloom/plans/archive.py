"""Jobs that rewrite a stored topic log or turn it into tables for analysis.

Results are written to ``out_dir``, by default a new folder under the session's
shared work folder.  The log that a job reads is never changed: its successor is
complete once the job ends, and a job that stops midway leaves the log as it was.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamloom.functions.json_check import Fraction, Whole, json_object
from streamloom.operators.records import distinct_records, select_topics
from streamloom.schemas import TOPIC_SCHEMA
from streamloom.session import fresh_dir, ship_package
from streamloom.sources.tables import read_table
from streamloom.sources.versions import current, replace


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def topic_compaction(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The newest record of each key per topic partition; a newest record without a value deletes its key."""
    keyed = read_table(spark, base_dir, "topic_log").where(F.col("key").isNotNull())
    newest = keyed.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("value", "offset", "timestamp", "timestampType"), "offset").alias("r"))
    kept = newest.where(F.col("r.value").isNotNull()).select("topic", "partition", "key", "r.*")
    return _stored(kept, out_dir or fresh_dir(spark, "compacted"))


TOPIC_COMPACTION_SQL = """
SELECT topic, "partition", key, value, "offset", "timestamp", "timestampType"
FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS newest
      FROM topic_log WHERE key IS NOT NULL)
WHERE newest = 1 AND value IS NOT NULL
"""


def archive_retention(spark: SparkSession, base_dir: str, now: str = "2026-03-09T00:00:00Z",
                      log_dir: str | None = None) -> DataFrame:
    """Replace the log in ``log_dir`` by its records that aren't older than their topic's retention time.

    Unregistered topics keep all.  A folder without a log starts from the table ``topic_log``.  Readers find
    the log with ``versions.current``; they see the old one until the new one is complete.
    """
    log_dir = log_dir or fresh_dir(spark, "retained")
    stored = current(spark, log_dir)
    keep_for = read_table(spark, base_dir, "topic_registry").select("topic", "retention_hours")
    age = F.unix_micros(F.to_timestamp(F.lit(now))) - F.unix_micros("timestamp")
    log = (stored or read_table(spark, base_dir, "topic_log")).join(keep_for, "topic", "left")
    kept = log.where(F.col("retention_hours").isNull() | (age <= F.col("retention_hours").cast("long") * 3_600_000_000))
    return replace(distinct_records(kept).select(*TOPIC_SCHEMA.fieldNames()), log_dir)


ARCHIVE_RETENTION_SQL = """
SELECT DISTINCT l.* FROM topic_log l LEFT JOIN topic_registry r USING (topic)
WHERE r.retention_hours IS NULL
   OR l."timestamp" >= TIMESTAMPTZ '2026-03-09 00:00:00+00' - to_hours(r.retention_hours)
"""

MEMBERS = "id long, user string, action string, amount double, ts string, note string"


def _text(value) -> str | None:
    # an escaped half of a surrogate pair is no character and can't be stored
    return value.encode("utf-8", "replace").decode() if type(value) is str else None


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for value in batch["value"]:
            found = json_object(value)
            m = found or {}
            number, amount = m.get("id"), m.get("amount")
            fits = isinstance(number, Whole) and len(number) <= 20 and -2**63 <= int(number) < 2**63
            rows.append((found is not None, int(number) if fits else None, _text(m.get("user")), _text(m.get("action")),
                         float(amount) if isinstance(amount, (Whole, Fraction)) else None, _text(m.get("ts")),
                         _text(m.get("note"))))
        parsed = pd.DataFrame(rows, columns=["good", "id", "user", "action", "amount", "ts", "note"], dtype=object)
        yield pd.concat([batch.reset_index(drop=True), parsed], axis=1)


def payload_members(records: DataFrame, schema: str) -> DataFrame:
    """The records with ``good``, whether their value is one JSON object, and its members; ``schema`` describes them all."""
    return records.mapInPandas(_members, schema)


def json_payload_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The payloads of JSON topics as typed columns, in ``out_dir/good``.

    Payloads that are not one JSON object go to ``out_dir/bad`` with their bytes.
    A member of another type than its column is null.
    """
    ship_package(spark)
    out = out_dir or fresh_dir(spark, "json_payloads")
    topics = read_table(spark, base_dir, "topic_registry").where(F.col("value_format") == "json").select("topic")
    log = read_table(spark, base_dir, "topic_log").where(F.octet_length("value") > 0).join(topics, "topic", "left_semi")
    records = distinct_records(log.select("topic", "partition", "offset", "value"))
    parsed = _stored(payload_members(records, f"topic string, partition int, offset long, value binary, "
                                              f"good boolean, {MEMBERS}"), f"{out}/parsed")
    _stored(parsed.where(~F.col("good")).select("topic", "partition", "offset", "value"), f"{out}/bad")
    written = F.col("ts").rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z")
    event_time = F.when(written, F.try_to_timestamp("ts", F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")))
    return _stored(parsed.where("good").select("topic", "partition", "offset", "id", "user", "action", "amount",
                                               event_time.alias("event_time"), "note"), f"{out}/good")


def device_visits(spark: SparkSession, base_dir: str, topics=("web.clicks", "mobile.events"),
                  silence_s: int = 1800) -> DataFrame:
    """Each device's records grouped into visits that end after ``silence_s`` seconds without one.

    Records of one slot of that length always share a visit, so they are reduced to
    one row before the ordered pass; a busy device costs a row per slot, not per record.
    """
    width = silence_s * 1_000_000
    log = select_topics(read_table(spark, base_dir, "topic_log"), topics).where(F.col("key").isNotNull())
    records = distinct_records(log.select("topic", "partition", "offset", "key", F.unix_micros("timestamp").alias("t")))
    slots = records.groupBy("key", F.floor(F.col("t") / width).alias("slot")).agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("key").orderBy("slot")
    starts = slots.withColumn("new", F.coalesce(F.col("first") - F.lag("last").over(order) >= width, F.lit(True)))
    visits = starts.withColumn("visit", F.count_if("new").over(order))
    return visits.groupBy("key", "visit").agg(
        F.timestamp_micros(F.min("first")).alias("visit_start"), F.timestamp_micros(F.max("last")).alias("visit_end"),
        F.sum("n").alias("n_records")).drop("visit")


DEVICE_VISITS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, "timestamp" AS t FROM topic_log
           WHERE topic IN ('web.clicks', 'mobile.events') AND key IS NOT NULL),
s AS (SELECT *, CASE WHEN t - lag(t) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts FROM r
      WINDOW w AS (PARTITION BY key ORDER BY t, topic, "partition", "offset")),
v AS (SELECT *, sum(starts) OVER (PARTITION BY key ORDER BY t, topic, "partition", "offset"
                                  ROWS UNBOUNDED PRECEDING) AS visit FROM s)
SELECT key, min(t) AS visit_start, max(t) AS visit_end, count(*) AS n_records FROM v GROUP BY key, visit
"""
