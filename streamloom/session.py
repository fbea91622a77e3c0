"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import wraps

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "streamloom") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.schemaInference", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    A cluster names it in ``spark.checkpoint.dir``; that setting is read from
    the session.  Only a local session without it gets a fresh temporary
    folder, remembered for the life of the application so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stream jobs")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="streamloom-")
        sc.setCheckpointDir(os.path.join(_LOCAL_ROOTS[app], "rdd"))
    return _LOCAL_ROOTS[app]


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder, so that losing an executor loses none."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within the block."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def many_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, a few tasks for each core look up files, not one for each file.

    A stream's sources look them up in the session that made them, so the block must last as long as the stream.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return settings(spark, {setting: str(min(int(spark.conf.get(setting)), 4 * spark.sparkContext.defaultParallelism))})


def local_path(spark: SparkSession, path: str) -> str | None:
    """The plain path of a local or mounted file or folder, or None for one in another kind of store."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return target.toUri().getPath() if store.getScheme() == "file" else None


def quick_progress(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, streams with a local work folder save their progress without starting a process for each file.

    Spark's default there sets permissions by running ``chmod``, which takes longer than a small batch.  A manager
    that the session names itself stays.
    """
    setting = "spark.sql.streaming.checkpointFileManagerClass"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    if local_path(spark, work_root(spark)) is None or spark.conf.get(setting, None) or conf.get(setting):
        return nullcontext()
    return settings(spark, {setting: "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"})


def draining(job: Callable) -> Callable:
    """For jobs ``(spark, ...)`` that run a stream to its end: many files and many small batches take little time each."""

    @wraps(job)
    def run(spark: SparkSession, *args, **options):
        with many_files(spark), quick_progress(spark):
            return job(spark, *args, **options)

    return run


_SHIPPED: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Operators that run Python on executors reference functions of this
    package.  It is zipped on the driver, and Spark's own file server hands the
    zip to every executor, as ``--py-files`` does at submit time.  The zip stays
    until the driver exits, since executors that join later fetch it too.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.TemporaryDirectory(prefix="streamloom-")
    target = os.path.join(folder.name, "streamloom.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for root, _, files in os.walk(package):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(target)
    _SHIPPED[sc.applicationId] = folder
