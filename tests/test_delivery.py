"""Records delivered once without growing memory, calls that can be recognised, counts on the way, and replaced tables."""

import datetime as dt
import os
import time

import pytest

from streamloom.operators.positions import offsets_as_json
from streamloom.plans import archive, events, topics
from streamloom.schemas import TOPIC_SCHEMA
from streamloom.sources import versions
from streamloom.streaming import pipelines as pl
from streamloom.streaming.metrics import BatchCounts, counted
from streamloom.streaming.sinks import passed
from streamloom.streaming.sources import broker_options, topic_log_stream
from tests.test_streaming import DRAIN, T0, forget_last_commit, run


def land(spark, folder, name, offsets, mtime, partition=0):
    """Made-up records of a topic, one file."""
    rows = [(b"k", str(o).encode(), "t", partition, o, T0, 0) for o in offsets]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{folder}/.{name}")
    part = next(f for f in os.listdir(f"{folder}/.{name}") if f.startswith("part-"))
    os.rename(f"{folder}/.{name}/{part}", f"{folder}/{name}.parquet")
    os.utime(f"{folder}/{name}.parquet", (mtime, mtime))


def test_a_repeated_call_is_the_same_call(spark, tmp_path):
    log, ckpt, calls = tmp_path / "log", str(tmp_path / "ckpt"), tmp_path / "calls"
    log.mkdir()
    calls.mkdir()
    land(spark, str(log), "a", range(50), 1_000)
    land(spark, str(log), "b", range(40, 90), 2_000)

    def note(batch_id, call_no, records):
        offsets = [o for batch in records for o in batch.column("offset").to_pylist()]
        name = f"{calls}/{batch_id}-{call_no}"
        with open(name + ("-again" if os.path.exists(name) else ""), "w") as file:
            file.write(repr(offsets))

    def once():
        run(pl.call_function(topic_log_stream(spark, str(log), max_files_per_trigger=1), note, ckpt, calls=3, trigger=DRAIN))

    once()
    found = {f.name: eval(f.read_text()) for f in calls.iterdir()}
    assert set(found) == {f"{b}-{c}" for b in range(2) for c in range(3)}
    assert sorted(sum(found.values(), [])) == list(range(90))
    forget_last_commit(ckpt)
    once()
    assert {f.name: f.read_text() for f in calls.iterdir() if f.name.endswith("-again")} == {
        f"1-{c}-again": repr(found[f"1-{c}"]) for c in range(3)}


def test_a_batch_is_counted_on_its_way_to_another_sink(spark, tmp_path):
    log, seen = tmp_path / "log", {}
    log.mkdir()
    for i, n in enumerate((3, 5)):
        land(spark, str(log), f"f{i}", range(10 * i, 10 * i + n), 1_000 + i)
    listener = BatchCounts(lambda name, batch, n: seen.update({(name, batch): n}))
    spark.streams.addListener(listener)
    try:
        run(pl.ingest(counted(topic_log_stream(spark, str(log), max_files_per_trigger=1)), f"{tmp_path}/out", f"{tmp_path}/ckpt", trigger=DRAIN))
        for _ in range(100):
            if len(seen) == 2:
                break
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(listener)
    assert seen == {("ingest", 0): 3, ("ingest", 1): 5}


def test_live_intervals_close_once_and_report_idle_ones(spark, tmp_path):
    log = tmp_path / "log"
    log.mkdir()
    stream = topic_log_stream(spark, str(log)).selectExpr("timestamp ingest_ts")
    beat = spark.readStream.format("rate").option("rowsPerSecond", 2).load()
    query = pl.live_intervals(stream, beat, f"{tmp_path}/out", f"{tmp_path}/ckpt", 1, "6 seconds", {"processingTime": "500 milliseconds"})
    try:
        while not query.recentProgress:
            time.sleep(0.2)
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(b"k", b"v", "t", 0, i, now, 0) for i in range(3)]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(str(log))
        deadline, got = time.time() + 60, []
        while time.time() < deadline and max((r.interval_start for r in got), default=now.replace(tzinfo=None)) <= now.replace(tzinfo=None):
            time.sleep(1)
            if query.exception():
                raise query.exception()
            got = pl.read_output(spark, f"{tmp_path}/out", "interval_start timestamp, n long, message string").collect()
    finally:
        query.stop()
    starts = sorted(r.interval_start for r in got)
    assert len(set(starts)) == len(starts) and sorted({r.n for r in got}) == [0, 3]
    assert all((b - a).total_seconds() == 1 for a, b in zip(starts, starts[1:]))


@pytest.mark.parametrize("job, table", [(events.landing_validation, "agent_events"), (topics.topic_log_validation, "topic_log")])
def test_validation_passes_all_other_rows_on(spark, odd_dir, tmp_path, job, table):
    bad = job(spark, odd_dir, work=f"{tmp_path}/work").count()
    stored, good = spark.read.parquet(f"{odd_dir}/{table}.parquet"), passed(spark, f"{tmp_path}/work")
    if table == "topic_log":
        stored = stored.dropDuplicates(["topic", "partition", "offset"])
    assert bad > 0 and set(good.columns) == set(stored.columns) and good.count() + bad == stored.count()


def test_retention_replaces_the_log(spark, odd_dir, tmp_path):
    log = str(tmp_path / "log")
    kept = archive.archive_retention(spark, odd_dir, log_dir=log).count()
    os.remove(f"{log}/1/_SUCCESS")  # as if the job had stopped midway
    assert versions.current(spark, log) is None
    assert archive.archive_retention(spark, odd_dir, log_dir=log).count() == kept
    fewer = archive.archive_retention(spark, odd_dir, "2026-03-20T00:00:00Z", log).count()
    assert fewer < kept and versions.current(spark, log).count() == fewer


def test_start_offsets_reach_the_live_reader(spark):
    """Made-up positions: usable, expired, missing, and of a partition that holds nothing."""
    records = spark.createDataFrame([("b", 0, 5), ("b", 0, 9), ("b", 10, 1), ("b", 2, 1), ('a"é', 0, 0)], "topic string, partition int, offset long")
    at = dt.datetime(2026, 3, 2)
    rows = [("g", "b", 0, 10, at), ("g", "b", 10, 0, at), ("g", "b", 3, 7, at), ("g", 'a"é', 0, 0, at), ("G", 'a"é', 0, 0, at)]
    commits = spark.createDataFrame(rows, "group_id string, topic string, partition int, committed_offset long, committed_at timestamp")
    starts = {r.group_id: r.start_offsets for r in offsets_as_json(records, commits).collect()}
    assert starts == {"g": '{"a\\"é":{"0":0},"b":{"0":10,"2":-2,"3":-2,"10":-2}}', "G": '{"a\\"é":{"0":0}}'}
    assert broker_options("host:1", ["b"], starts["g"])["startingOffsets"] == starts["g"]
