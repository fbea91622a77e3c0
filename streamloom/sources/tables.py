"""Read the stored input tables with their declared schemas.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  Reading with an
explicit schema fixes the shape up front (no inference pass over the files)
and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from streamloom.schemas import TABLE_SCHEMAS


#: Spark forgets which files it has read once they are this much older than the newest, and skips new ones of that age.
#: Its own limit is a week, so a stream that resumes would lose older files without a word.
MAX_FILE_AGE = "36500d"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored table as a batch DataFrame."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a stored table is a folder of parts, on whatever file system its path names; it must exist."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(target):
        raise FileNotFoundError(path)
    return files.getFileStatus(target).isDirectory()


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream.

    The file source needs a directory, so the folder is read with a glob that
    selects just this table's files; a table stored as a directory of parts is
    read the same way.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")
