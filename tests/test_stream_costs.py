"""Streams over many files and many small batches: what each of them may cost."""

import datetime as dt
import os

import pyarrow as pa

from streamloom.plans import agents, merge
from streamloom.streaming import pipelines as pl
from streamloom.streaming.sinks import write_batch, write_small_batch
from tests.test_streaming import ev, land

LOOKUP = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
PROGRESS = "spark.sql.streaming.checkpointFileManagerClass"


def test_the_sources_of_a_drained_stream_look_up_files_in_few_tasks(spark, tmp_path, monkeypatch):
    land(f"{tmp_path}/landing", "f.parquet", [ev(0)], 1_000)
    seen, write, before = [], pl.write_batch, spark.conf.get(LOOKUP)

    def note(*args):
        seen.append(int(spark.conf.get(LOOKUP)))
        write(*args)

    monkeypatch.setattr(pl, "write_batch", note)
    agents.interval_report(spark, {"a": f"{tmp_path}/landing"}, f"{tmp_path}/work")
    assert seen == [4 * spark.sparkContext.defaultParallelism] and spark.conf.get(LOOKUP) == before


def test_a_merge_looks_up_files_in_few_tasks(spark, tmp_path, monkeypatch):
    land(f"{tmp_path}/landing", "f.parquet", [ev(0)], 1_000)
    seen, merged = [], merge._merge

    def note(*args):
        seen.append(int(spark.conf.get(LOOKUP)))
        return merged(*args)

    monkeypatch.setattr(merge, "_merge", note)
    assert merge.merge_landed(spark, {"a": f"{tmp_path}/landing"}, f"{tmp_path}/merged", f"{tmp_path}/released").count() == 1
    assert seen == [4 * spark.sparkContext.defaultParallelism]


def test_small_batches_save_their_progress_quickly(spark, tmp_path, monkeypatch):
    land(f"{tmp_path}/landing", "f.parquet", [ev(0)], 1_000)
    seen, write = [], pl.write_batch

    def note(*args):
        seen.append(spark.conf.get(PROGRESS, ""))
        write(*args)

    monkeypatch.setattr(pl, "write_batch", note)
    agents.batch_sizes(spark, f"{tmp_path}/landing", f"{tmp_path}/work")
    assert len(seen) == 1 and seen[0].endswith("FileSystemBasedCheckpointFileManager")
    assert spark.conf.get(PROGRESS, None) is None


def test_window_state_has_one_partition(spark, tmp_path):
    land(f"{tmp_path}/landing", "f.parquet", [ev(0), ev(1)], 1_000)
    assert [r.n for r in agents.window_counts(spark, {"a": f"{tmp_path}/landing"}, f"{tmp_path}/work").collect()] == [2]
    assert [d for d in os.listdir(f"{tmp_path}/work/a/checkpoint/state/0") if d.isdigit()] == ["0"]


def test_small_batches_are_written_without_a_spark_writer(spark, tmp_path):
    for i in range(2):
        land(f"{tmp_path}/landing", f"f{i}.parquet", [ev(i), ev(i + 5)], 1_000 + i)
    folder = f"{tmp_path}/landing"
    assert sorted(r.n for r in agents.batch_sizes(spark, folder, f"{tmp_path}/sizes").collect()) == [2, 2]
    assert sorted((r.batch_id, r.rank) for r in agents.preview(spark, folder, f"{tmp_path}/heads").collect()) == [
        (0, 1), (0, 2), (1, 1), (1, 2)]
    assert agents.ingest(spark, {"a": folder}, f"{tmp_path}/rows", files_per_batch=1).count() == 4
    for table in ("sizes/counts", "heads/heads", "rows/events"):
        for batch in ("batch_id=0", "batch_id=1"):
            assert "_SUCCESS" not in os.listdir(f"{tmp_path}/{table}/{batch}")


def test_a_small_batch_that_runs_again_replaces_its_rows(spark, tmp_path):
    for n in (3, 2):
        write_small_batch(spark.range(n), f"{tmp_path}/rows", 0)
        write_batch(pa.table({"n": [n]}), f"{tmp_path}/sums", 0)
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 2
    assert [r.n for r in spark.read.parquet(f"{tmp_path}/sums").collect()] == [2]
