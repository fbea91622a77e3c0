"""Jobs over consumer-group commits (``group_commits``) and the topic log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.functions.text import decode_utf8
from streamloom.operators import positions as pos
from streamloom.operators.records import distinct_records
from streamloom.session import fresh_dir
from streamloom.sources.tables import read_table
from streamloom.streaming.sinks import text_lines


def _commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "group_commits")


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored records at or after each group's position, per partition."""
    records = distinct_records(read_table(spark, base_dir, "topic_log").select("topic", "partition", "offset"))
    return pos.consumer_lag(records, _commits(spark, base_dir))


CONSUMER_LAG_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log),
p AS (SELECT group_id, topic, "partition", committed_offset AS position
      FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                         ORDER BY committed_at DESC, committed_offset DESC) AS rn FROM group_commits)
      WHERE rn = 1),
e AS (SELECT topic, "partition", max("offset") + 1 AS log_end_offset FROM rec GROUP BY ALL)
SELECT p.group_id, p.topic, p."partition", p.position, e.log_end_offset,
       (SELECT count(*) FROM rec r WHERE r.topic = p.topic AND r."partition" = p."partition"
                                     AND r."offset" >= p.position) AS lag
FROM p LEFT JOIN e USING (topic, "partition")
"""


def position_rewinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards."""
    return pos.position_rewinds(_commits(spark, base_dir))


POSITION_REWINDS_SQL = """
WITH d AS (SELECT DISTINCT group_id, topic, "partition", committed_offset, committed_at FROM group_commits),
l AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                            ORDER BY committed_at, committed_offset) AS from_offset FROM d)
SELECT group_id, topic, "partition", committed_at, from_offset, committed_offset AS to_offset,
       from_offset - committed_offset AS n_reread
FROM l WHERE committed_offset < from_offset
"""


def saved_position_records(spark: SparkSession, base_dir: str, group_id: str) -> DataFrame:
    """Records of every topic the group committed, from its saved positions."""
    commits = _commits(spark, base_dir).where(F.col("group_id") == F.lit(group_id))
    topics = commits.select("topic").distinct()
    log = read_table(spark, base_dir, "topic_log").join(topics, "topic", "left_semi")
    return distinct_records(pos.records_from(log, pos.start_offsets(log, commits, group_id)))


def echo_from_saved_positions(spark: SparkSession, base_dir: str, group_id: str = "archiver",
                              out_dir: str | None = None) -> DataFrame:
    """The lines that an echo restarted for ``group_id`` emits, written as text to ``out_dir/text``."""
    out = out_dir or fresh_dir(spark, "echo_from_saved_positions")
    lines = saved_position_records(spark, base_dir, group_id).select(
        "topic", "partition", "offset", decode_utf8("value").alias("line"))
    lines.write.parquet(f"{out}/records")
    lines = spark.read.schema(lines.schema).parquet(f"{out}/records")
    text_lines(lines).write.text(f"{out}/text")
    return lines


def group_start_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per consumer group, where a live reader takes over its topics, as ``broker_stream`` expects it in ``starting``."""
    records = read_table(spark, base_dir, "topic_log").select("topic", "partition", "offset")
    return pos.offsets_as_json(records, _commits(spark, base_dir))


GROUP_START_OFFSETS_SQL = """
WITH b AS (SELECT topic, "partition", min("offset") AS lo, max("offset") AS hi FROM topic_log GROUP BY ALL),
p AS (SELECT group_id, topic, "partition", arg_max(committed_offset, (epoch_us(committed_at), committed_offset)) AS position
      FROM group_commits GROUP BY ALL),
g AS (SELECT DISTINCT group_id, topic FROM p),
a AS (SELECT group_id, topic, "partition" FROM g JOIN b USING (topic) UNION SELECT group_id, topic, "partition" FROM p),
s AS (SELECT a.*, CASE WHEN p.position BETWEEN b.lo AND b.hi + 1 THEN p.position ELSE -2 END AS start
      FROM a LEFT JOIN p USING (group_id, topic, "partition") LEFT JOIN b USING (topic, "partition")),
t AS (SELECT group_id, topic, to_json(topic) || ':{' || string_agg('"' || "partition" || '":' || start, ',' ORDER BY "partition") || '}' AS j
      FROM s GROUP BY group_id, topic)
SELECT group_id, '{' || string_agg(j, ',' ORDER BY topic) || '}' AS start_offsets FROM t GROUP BY group_id
"""
