"""Counts per fixed arrival interval, with idle intervals reported as zero.

Structured Streaming runs no micro-batch while a source is idle, so a report
that must show "0 events" for quiet intervals is computed from the stored
arrival time: count per interval index, then add every missing index between
a group's first and last interval.

The fill is one pass over the per-interval counts (one row per non-empty
interval, so its size follows the time range, not the event volume): each
row looks at the next non-empty interval of its group and emits the idle ones
in between.  The events are scanned once and no cross join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamloom.functions.time import interval_index, interval_start


#: Idle intervals are generated in arrays of at most this length, however long the gap.
GAP_CHUNK = 10_000


def fill_index_gaps(counts: DataFrame, keys: list[str], k_col: str = "k", n_col: str = "n") -> DataFrame:
    """Given counts per (keys, k), return one row per (keys, k) for every k
    from the group's smallest to its largest, with ``n`` = 0 where absent."""
    nxt = F.lead(k_col).over(Window.partitionBy(*keys).orderBy(k_col))
    last = F.coalesce(nxt - 1, F.col(k_col))
    chunks = counts.select(*keys, F.col(k_col).alias("_k"), F.col(n_col).cast("long").alias("_n"), last.alias("_last")).select(
        *keys, "_k", "_n", "_last", F.explode(F.sequence("_k", "_last", F.lit(GAP_CHUNK).cast("long"))).alias("_from"))
    slots = F.sequence("_from", F.least(F.col("_from") + GAP_CHUNK - 1, F.col("_last")))
    return chunks.select(*keys, "_k", "_n", F.explode(slots).alias(k_col)).select(
        *keys, k_col, F.when(F.col(k_col) == F.col("_k"), F.col("_n")).otherwise(F.lit(0).cast("long")).alias(n_col))


def interval_counts(events: DataFrame, ts_col: str, seconds, keys: list[str] | None = None,
                    fill: bool = True, out_col: str = "interval_start") -> DataFrame:
    """Count rows per group and ``seconds``-wide interval of ``ts_col``.

    ``seconds`` is an int or the name of a per-row column (an interval width
    that differs by group).  Rows with a null time belong to no interval.
    With ``fill`` every interval between the group's first and last one is
    present, idle ones with n = 0; groups without rows give nothing.
    """
    keys = list(keys or [])
    width_cols = [] if isinstance(seconds, int) else [seconds]
    k = interval_index(ts_col, seconds)
    counted = (events.where(F.col(ts_col).isNotNull())
               .groupBy(*keys, *width_cols, k.alias("k"))
               .agg(F.count(F.lit(1)).alias("n")))
    if fill:
        counted = fill_index_gaps(counted, keys + width_cols, "k", "n")
    return counted.select(*keys, interval_start(F.col("k"), seconds).alias(out_col), F.col("n").cast("long").alias("n"))
