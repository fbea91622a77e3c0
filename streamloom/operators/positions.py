"""Consumer-group positions: latest commit, start offsets, lag and rewinds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


PARTITION_KEY = ["group_id", "topic", "partition"]


def latest_positions(commits: DataFrame) -> DataFrame:
    """Current position per (group_id, topic, partition).

    The commit with the latest ``committed_at`` wins; at the same instant the
    highest offset wins.  ``max`` of the (time, offset) pair is commutative and
    associative, so applying commits in any order, in one pass or in several
    merges, gives the same table -- and it aggregates map-side.
    """
    best = F.max(F.struct("committed_at", "committed_offset"))
    return (commits.groupBy(*PARTITION_KEY).agg(best.alias("_m"))
            .select(*PARTITION_KEY,
                    F.col("_m.committed_offset").alias("position"),
                    F.col("_m.committed_at").alias("committed_at")))


def merge_positions(current: DataFrame, commits: DataFrame) -> DataFrame:
    """Upsert new commits into a positions table; an older commit never
    overwrites a newer one."""
    as_commits = current.select(*PARTITION_KEY, F.col("position").alias("committed_offset"), "committed_at")
    return latest_positions(as_commits.unionByName(commits.select(*PARTITION_KEY, "committed_offset", "committed_at")))


def partition_bounds(records: DataFrame) -> DataFrame:
    """Oldest and newest stored offset per topic partition."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))


def start_offsets(records: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Where a restarted reader of ``group_id`` begins, per stored partition.

    The saved position is used when it lies between the partition's oldest
    stored offset and its newest + 1; otherwise (no commit, expired, beyond
    the end) reading starts at the oldest record.
    """
    saved = latest_positions(commits.where(F.col("group_id") == F.lit(group_id))).drop("group_id", "committed_at")
    bounds = partition_bounds(records)
    pos = F.col("position")
    usable = pos.isNotNull() & (pos >= F.col("first_offset")) & (pos <= F.col("last_offset") + 1)
    return (bounds.join(saved, ["topic", "partition"], "left")
            .select("topic", "partition", F.when(usable, pos).otherwise(F.col("first_offset")).alias("start_offset")))


#: What Kafka takes for the oldest record that a partition still holds.
OLDEST = -2


def offsets_as_json(records: DataFrame, commits: DataFrame) -> DataFrame:
    """group_id and start_offsets, a JSON object of topics, partitions and offsets for each group's topics.

    A saved position outside of what is stored, or a partition without one, starts at the oldest record.
    """
    saved, bounds = latest_positions(commits).drop("committed_at"), partition_bounds(records)
    known = saved.select("group_id", "topic").distinct().join(bounds, "topic").select(*PARTITION_KEY)
    places = known.union(saved.select(*PARTITION_KEY)).distinct()
    usable = F.col("position").between(F.col("first_offset"), F.col("last_offset") + 1)
    starts = (places.join(saved, PARTITION_KEY, "left").join(bounds, ["topic", "partition"], "left")
              .select(*PARTITION_KEY, F.when(usable, F.col("position")).otherwise(OLDEST).alias("start")))

    def members(name: Column, value: Column, order: str) -> Column:
        listed = F.array_sort(F.collect_list(F.struct(F.col(order), F.concat(name, F.lit(":"), value).alias("member"))))
        return F.concat(F.lit("{"), F.array_join(listed["member"], ","), F.lit("}"))

    topic = F.regexp_extract(F.to_json(F.struct("topic")), r'(?s)^\{"topic":(.*)\}$', 1)
    partition = F.concat(F.lit('"'), F.col("partition").cast("string"), F.lit('"'))
    by_topic = starts.groupBy("group_id", "topic").agg(members(partition, F.col("start").cast("string"), "partition").alias("offsets"))
    return by_topic.groupBy("group_id").agg(members(topic, F.col("offsets"), "topic").alias("start_offsets"))


def records_from(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after their partition's start offset.

    ``starts`` has one row per topic partition.  It is derived from the log,
    so its size is known only at run time: AQE measures it and broadcasts it
    (the log is then filtered map-side, no shuffle of the records); beyond the
    broadcast threshold the plan stays a shuffle join with skew splitting.
    """
    return records.join(starts, ["topic", "partition"]).where(F.col("offset") >= F.col("start_offset")).drop("start_offset")


def consumer_lag(records: DataFrame, commits: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Per (group, topic, partition) with a commit: position, log end and lag.

    lag counts stored records with offset >= position.  Records are counted once per
    block of offsets; whole blocks behind a position are summed, and single records
    are compared only in the block that holds it.
    """
    def blocks_of(c):
        return F.floor(F.col(c) / F.lit(block)).alias("_blk")

    place, part = ["topic", "partition", "_blk"], ["topic", "partition"]
    pos = latest_positions(commits).drop("committed_at").select("*", blocks_of("position"))
    recs = records.select(*part, "offset", blocks_of("offset"))
    counts = recs.groupBy(*place).agg(F.count(F.lit(1)).alias("_n"), F.max("offset").alias("_last"))
    ends = counts.groupBy(*part).agg((F.max("_last") + 1).alias("log_end_offset"))
    # a position may lie in a block without records
    slots = counts.select(*place, "_n").unionByName(pos.select(*place, F.lit(0).cast("long").alias("_n"))).groupBy(
        *place).agg(F.sum("_n").alias("_n"))
    later = Window.partitionBy(*part).orderBy(F.desc("_blk")).rowsBetween(Window.unboundedPreceding, -1)
    behind = slots.select(*place, F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_behind"))
    within = (recs.join(pos, place).where(F.col("offset") >= F.col("position"))
              .groupBy(*PARTITION_KEY).agg(F.count(F.lit(1)).alias("_within")))
    return (pos.join(behind, place).join(ends, part, "left").join(within, PARTITION_KEY, "left")
            .select(*PARTITION_KEY, "position", "log_end_offset",
                    (F.col("_behind") + F.coalesce("_within", F.lit(0))).alias("lag")))


def position_rewinds(commits: DataFrame) -> DataFrame:
    """Commits that moved a group's position backwards.

    Commits per group partition are few (one per commit interval), so a plain
    window per (group, topic, partition) is used.
    """
    distinct = commits.select(*PARTITION_KEY, "committed_offset", "committed_at").dropDuplicates()
    w = Window.partitionBy(*PARTITION_KEY).orderBy("committed_at", "committed_offset")
    prev = distinct.withColumn("from_offset", F.lag("committed_offset").over(w))
    return (prev.where(F.col("committed_offset") < F.col("from_offset"))
            .select(*PARTITION_KEY, "committed_at", "from_offset",
                    F.col("committed_offset").alias("to_offset"),
                    (F.col("from_offset") - F.col("committed_offset")).alias("n_reread")))
