"""Analyses of a stored topic log: partitions, gaps, lateness, keys, sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamloom.functions.time import interval_index, interval_start
from streamloom.operators.intervals import interval_counts
from streamloom.operators.ordered import previous_in_group, running_max_before
from streamloom.operators.records import RECORD_ID, distinct_records

PART = ["topic", "partition"]


def partition_summary(records: DataFrame) -> DataFrame:
    """Offset range, record count, missing offsets and time range per partition."""
    return (records.groupBy(*PART).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("n_records"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
        .withColumn("n_missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("n_records"))
        .select(*PART, "first_offset", "last_offset", "n_records", "n_missing", "first_ts", "last_ts"))


def offset_gaps(records: DataFrame) -> DataFrame:
    """Every run of missing offsets inside each partition's offset range.

    The previous offset of each record comes from a blocked scan, so a hot
    partition is spread over many tasks.
    """
    prev = previous_in_group(records.select(*PART, "offset"), PART, "offset", [])
    gap = prev.where(F.col("offset") - F.col("prev_offset") > 1)
    return gap.select(*PART, (F.col("prev_offset") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"),
                      (F.col("offset") - F.col("prev_offset") - 1).alias("n_missing"))


def late_records(records: DataFrame, tolerance_s: int = 60) -> DataFrame:
    """Records whose time lies more than ``tolerance_s`` behind an earlier-offset
    record of the same partition; lateness in seconds (microsecond precision)."""
    scanned = running_max_before(records.select(*PART, "offset", "timestamp"), PART, "offset", "timestamp", "prior_max")
    lateness_us = F.unix_micros("prior_max") - F.unix_micros("timestamp")
    return (scanned.where(lateness_us > F.lit(tolerance_s * 1_000_000))
            .select(*PART, "offset", "timestamp", (lateness_us / F.lit(1e6)).alias("lateness_s")))


def topic_interval_counts(records: DataFrame, seconds: int = 10) -> DataFrame:
    """Records per topic and interval of record time, idle intervals as zero."""
    return interval_counts(records, "timestamp", seconds, ["topic"])


def key_counts(records: DataFrame) -> DataFrame:
    """Records per (topic, non-null key); the hot key is combined map-side."""
    return records.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n"))


def top_keys(records: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` keys with most records per topic (ties by key bytes ascending).

    Two-phase exact top-k: first the top ``k`` within each (topic, hash bucket
    of the key), which spreads a topic with millions of keys over many tasks,
    then the top ``k`` among at most ``k * salt_buckets`` candidates per topic.
    """
    counts = key_counts(records).withColumn("_b", F.pmod(F.xxhash64("key"), F.lit(salt_buckets)))
    order = [F.col("n").desc(), F.col("key").asc()]
    local = (counts.withColumn("_r", F.row_number().over(Window.partitionBy("topic", "_b").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_r", "_b"))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("topic").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("topic", F.col("rank").cast("int"), "key", "n")


def heavy_keys(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of their topic's records, with counts.

    Counts are exact (a partial/final aggregation per key).  The topic totals
    are one row per topic; AQE sees their measured size and broadcasts them.
    """
    totals = records.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"))
    return (key_counts(records).join(totals, "topic")
            .where(F.col("n") >= F.col("_total") * F.lit(share))
            .select("topic", "key", F.col("n").cast("double").alias("est_n")))


def distinct_keys_per_hour(records: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct non-null keys per topic and hour of record time.

    By default the count is exact: Spark plans the distinct aggregate in two
    phases (de-duplicate (topic, hour, key) with map-side combining, then
    count), so the shuffle carries distinct triples only.  With ``rsd`` a
    HyperLogLog++ sketch is used instead (fixed memory per group); at small
    cardinalities its register collisions can undercount by one, which is more
    than 5% of a dozen keys, so it suits only very large hours.
    """
    k = interval_index("timestamp", 3600)
    keys = F.approx_count_distinct("key", rsd) if rsd is not None else F.count_distinct("key")
    return (records.groupBy("topic", k.alias("_h")).agg(
        F.count(F.lit(1)).alias("n_records"), keys.cast("double").alias("est_keys"))
        .select("topic", interval_start(F.col("_h"), 3600).alias("hour_start"), "n_records", "est_keys"))


def payload_size_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 95th and 99th percentile of payload byte length per topic.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/accuracy) and returns values present in the data.  Only sizes are shuffled
    to remove copies.
    """
    sizes = distinct_records(log.where(F.col("value").isNotNull()).select(*RECORD_ID, F.octet_length("value").alias("size")))
    q = F.percentile_approx("size", [0.5, 0.95, 0.99], accuracy)
    return (sizes.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
            .select("topic", "n_values", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p95", "p99"])]))
