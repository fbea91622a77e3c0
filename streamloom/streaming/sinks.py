"""Sinks that stay correct when a micro-batch is replayed.

After a failure Spark runs the last uncommitted batch again with the same
``batch_id``.  Every writer here overwrites ``<root>/batch_id=<n>/`` instead
of appending, so a replay rewrites the batch rather than duplicating it, and
readers see each batch exactly once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamloom.session import local_path


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def _new_folder(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """Where a batch can be written as plain files: its folder, if that is a local or mounted one and not there yet."""
    folder = local_path(spark, batch_path(root, batch_id))
    return None if folder is None or os.path.exists(folder) else folder


def _write_file(batches: Iterator[pa.RecordBatch], schema: pa.Schema, folder: str, name: str) -> None:
    os.makedirs(folder, exist_ok=True)
    draft = f"{folder}/.{uuid4().hex}"
    with pq.ParquetWriter(draft, schema) as out:
        for batch in batches:
            out.write_batch(batch)
    os.replace(draft, f"{folder}/{name}")


def write_batch(rows: DataFrame | pa.Table, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch idempotently (overwrite of its own folder).

    The few rows that sum up a batch may come as an Arrow table, which takes no Spark job.
    """
    if isinstance(rows, pa.Table):
        spark = SparkSession.active()
        folder = _new_folder(spark, root, batch_id)
        if folder:
            _write_file(rows.to_batches(), rows.schema, folder, "summary.parquet")
            return
        rows = spark.createDataFrame(rows)
    rows.write.mode("overwrite").format(fmt).save(batch_path(root, batch_id))


def write_small_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Like ``write_batch``, for streams of many small batches.

    On local folders Spark starts several processes for each batch that it writes, to set permissions, and
    that takes longer than the batch.  So each task writes its file itself.  A batch that runs again is
    written over by Spark.
    """
    folder, put = _new_folder(df.sparkSession, root, batch_id), _write_file
    if folder is None:
        write_batch(df, root, batch_id)
        return

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = (b for b in batches if b.num_rows)
        first = next(filled, None)
        if first is not None:
            put(chain([first], filled), first.schema, folder, f"part-{TaskContext.get().partitionId():05d}.parquet")
        yield pa.record_batch([pa.array([1])], ["done"])

    df.mapInArrow(write, "done long").write.format("noop").mode("overwrite").save()


def text_lines(df: DataFrame, col: str = "line") -> DataFrame:
    """One text line per row; a null line is written as an empty line."""
    return df.select(F.coalesce(F.col(col), F.lit("")).alias("value"))


def write_text_batch(df: DataFrame, root: str, batch_id: int, col: str = "line") -> None:
    text_lines(df, col).write.mode("overwrite").text(batch_path(root, batch_id))


def fanout(targets: dict[str, str], fmt: str = "parquet",
           transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function copying every batch to several targets.

    The batch is persisted once (memory and disk, so a lost executor costs a
    recompute, not data) and written to each target idempotently; targets
    converge after a replay even though they do not commit together.
    """
    if not targets:
        raise ValueError("at least one target is required")

    def run(batch: DataFrame, batch_id: int) -> None:
        data = transform(batch) if transform else batch
        data.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for root in targets.values():
                write_batch(data, root, batch_id, fmt)
        finally:
            data.unpersist()

    return run


def read_output(spark: SparkSession, root: str, schema: str | StructType) -> DataFrame:
    """What a stream has written below ``root``; no rows where it has had no batch yet."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(target)
    columns = schema.names if isinstance(schema, StructType) else StructType.fromDDL(schema).names
    return spark.read.schema(schema).parquet(root).select(columns)


def quarantine(judged: DataFrame, work: str) -> DataFrame:
    """Write rows with a ``reason`` to a quarantine table below ``work`` and pass the others on; returns the former.

    All rows are judged once, in a single pass over their source.
    """
    judged.withColumn("failed", F.col("reason").isNotNull()).write.partitionBy("failed").parquet(f"{work}/judged")
    return judged.sparkSession.read.schema(judged.schema).parquet(f"{work}/judged/failed=true")


def passed(spark: SparkSession, work: str) -> DataFrame:
    """The rows that ``quarantine`` passed on."""
    return spark.read.parquet(f"{work}/judged/failed=false").drop("reason")
