"""Stored tables that are replaced as a whole.

Each version is a folder with a rising number.  Spark marks a folder as complete once all of it
is written, and the newest complete one is the table.  So readers see either the old rows
or the new ones, and a job that stops midway changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """Number of each version, and whether it is complete, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    store = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(path(root)):
        return []
    names = [s.getPath().getName() for s in store.listStatus(path(root))]
    return sorted((int(n), store.exists(path(f"{root}/{n}/_SUCCESS"))) for n in names if n.isdigit())


def complete(spark: SparkSession, root: str) -> list[int]:
    """The numbers of the complete versions, in order."""
    return [n for n, done in _versions(spark, root) if done]


def next_number(spark: SparkSession, root: str) -> int:
    """A number above those of all versions, complete or not."""
    return max((n for n, _ in _versions(spark, root)), default=0) + 1


def current(spark: SparkSession, root: str) -> DataFrame | None:
    """The table as it is now, or None before its first version."""
    numbers = complete(spark, root)
    return spark.read.parquet(f"{root}/{numbers[-1]}") if numbers else None


def replace(table: DataFrame, root: str) -> DataFrame:
    """Make ``table``, which may be read from the current version, the new one.  Older versions stay until they are deleted."""
    spark = table.sparkSession
    table.write.parquet(f"{root}/{next_number(spark, root)}")
    return current(spark, root)
