"""Topic records: identity, topic selection and payload health."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamloom.functions.text import is_utf8

__all__ = ["RECORD_ID", "distinct_records", "is_utf8", "payload_health", "require_names", "select_topics",
           "unique_names", "with_listing_copies"]

# A record is identified by its place in the log; stored copies are identical.
RECORD_ID = ["topic", "partition", "offset"]


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    The log is exported at least once, so a record may be stored twice.  The
    de-duplication hashes on the full record id (never skewed, unlike a topic
    or partition key) and combines map-side before the shuffle.
    """
    return log.dropDuplicates(RECORD_ID)


def unique_names(names: Iterable[str]) -> list[str]:
    """Names in first-seen order, each once (a topic set)."""
    seen: dict[str, None] = {}
    for n in names:
        seen.setdefault(n, None)
    return list(seen)


def require_names(names, what: str = "topic") -> list[str]:
    names = list(names or [])
    if not names:
        raise ValueError(f"at least one {what} is required")
    return names


def select_topics(log: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Records of the given topics, matched exactly and case-sensitively.

    The predicate reaches the Parquet scan (row-group skipping) and, on a log
    stored partitioned by topic, prunes whole directories.
    """
    topics = unique_names(topics)
    if len(topics) == 1:
        return log.where(F.col("topic") == F.lit(topics[0]))
    return log.where(F.col("topic").isin(topics))


def with_listing_copies(records: DataFrame, listings: list[str], col: str = "topic") -> DataFrame:
    """Repeat each row once per listing of its ``col`` value (topic or endpoint).

    A source listed twice as two independent inputs yields its rows twice.
    On stored data this is computed from one scan (and one de-duplication),
    replicating each row by its source's listing count.
    """
    counts: dict[str, int] = {}
    for t in listings:
        counts[t] = counts.get(t, 0) + 1
    mult = F.create_map(*[x for t, c in counts.items() for x in (F.lit(t), F.lit(c))])
    if all(c == 1 for c in counts.values()):
        return records
    return records.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), mult[F.col(col)]))).drop("_copy")


def payload_health(log: DataFrame) -> DataFrame:
    """Per topic: null, empty, malformed and multi-line payloads, and sizes.

    Malformed means non-null bytes that are not well-formed UTF-8; multi-line
    counts valid payloads holding LF or CR.  Payloads are reduced to sizes and
    flags before copies are removed, so none of them is shuffled.
    """
    v = F.col("value")
    valid = v.isNotNull() & is_utf8(v)
    text = v.cast("string")
    facts = log.select(
        *RECORD_ID, F.octet_length(v).alias("size"), valid.alias("valid"),
        (valid & ((F.instr(text, "\n") > 0) | (F.instr(text, "\r") > 0))).alias("multiline"))
    size = F.col("size")
    return distinct_records(facts).groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(size.isNull()).alias("n_null"),
        F.count_if(size == 0).alias("n_empty"),
        F.count_if(size.isNotNull() & ~F.col("valid")).alias("n_malformed"),
        F.count_if("multiline").alias("n_multiline"),
        F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("total_bytes"),
        F.max(size).cast("long").alias("max_bytes"),
    )
