"""Agent-event analyses: copies, validation, silence and audit traces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamloom.functions.text import head_hex, landed_file
from streamloom.functions.time import interval_index, interval_start
from streamloom.operators.landing import header_identity
from streamloom.operators.ordered import previous_in_group

EVENT_COLS = ["endpoint", "headers", "body", "ingest_ts"]


def event_identity_cols() -> list:
    """Columns that make two event rows copies of each other (nulls equal)."""
    return [F.col("endpoint"), header_identity("headers").alias("_hid"), F.col("body"), F.col("ingest_ts")]


def duplicate_deliveries(events: DataFrame) -> DataFrame:
    """Groups of copies with more than one row: copies and distinct files."""
    grouped = events.groupBy(*event_identity_cols()).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("spool_file").alias("n_files"))
    return (grouped.where(F.col("copies") > 1)
            .select("endpoint", F.map_from_entries("_hid").alias("headers"), "body", "ingest_ts", "copies", "n_files"))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per group of copies (works on a batch or, with state, a stream)."""
    return (events.select(*event_identity_cols()).dropDuplicates(["endpoint", "_hid", "body", "ingest_ts"])
            .select("endpoint", F.map_from_entries("_hid").alias("headers"), "body", "ingest_ts"))


LANDING_RULES = ["unfinished_file", "unknown_file", "endpoint_mismatch", "unregistered_endpoint", "missing_ingest_ts"]


def landing_reasons(events: DataFrame, spool_files: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Every event with ``reason``: the first landing rule it breaks, or null.

    Manifest and registry are joined by name (left joins); the registry is a
    handful of rows and the manifest one row per file, both far smaller than
    the events, so AQE broadcasts them from measured sizes.
    """
    files = spool_files.select(F.col("file_name").alias("spool_file"), F.col("endpoint").alias("_file_endpoint"),
                               F.lit(True).alias("_known"))
    reg = endpoints.select("endpoint", F.lit(True).alias("_registered"))
    j = events.join(files, "spool_file", "left").join(reg, "endpoint", "left")
    reason = (F.when(~landed_file("spool_file"), "unfinished_file")
              .when(F.col("_known").isNull(), "unknown_file")
              .when(F.col("_file_endpoint") != F.col("endpoint"), "endpoint_mismatch")
              .when(F.col("_registered").isNull(), "unregistered_endpoint")
              .when(F.col("ingest_ts").isNull(), "missing_ingest_ts"))
    return j.withColumn("reason", reason).drop("_file_endpoint", "_known", "_registered")


def silence_spans(events: DataFrame, seconds: int = 10, min_intervals: int = 30) -> DataFrame:
    """Maximal runs of at least ``min_intervals`` empty intervals per endpoint.

    Only the distinct non-empty interval indices are scanned (bounded by the
    time range, not by the event count), with a blocked ordered scan.
    """
    slots = (events.where(F.col("ingest_ts").isNotNull())
             .select("endpoint", interval_index("ingest_ts", seconds).alias("k")).distinct())
    prev = previous_in_group(slots, ["endpoint"], "k", [])
    empty = F.col("k") - F.col("prev_k") - 1
    return (prev.where(empty >= min_intervals)
            .select("endpoint", interval_start(F.col("prev_k") + 1, seconds).alias("span_start"),
                    interval_start(F.col("k"), seconds).alias("span_end"), empty.alias("n_intervals")))


def host_counts(events: DataFrame, seconds: int = 10) -> DataFrame:
    """Events per header 'host' and interval; null hosts form one group."""
    return (events.where(F.col("ingest_ts").isNotNull())
            .groupBy(F.col("headers").getItem("host").alias("host"), interval_index("ingest_ts", seconds).alias("_k"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("host", interval_start(F.col("_k"), seconds).alias("interval_start"), "n"))


def audit_entries(events: DataFrame, head_bytes: int = 16) -> DataFrame:
    """A short trace per event: headers, body length, first body bytes in hex."""
    return events.select("headers", F.octet_length("body").cast("int").alias("n_bytes"),
                         head_hex("body", head_bytes).alias("head_hex"), "ingest_ts")
