"""Landed events published as topic records, and merged into few files, over several runs and stops in between."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest

from streamloom.plans import merge, publish
from streamloom.schemas import EVENT_SCHEMA, LANDED_EVENT_SCHEMA, SPOOL_FILE_SCHEMA
from tests.helpers import bag, duck

NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def test_publish_agrees_with_sql(spark, data_dir, odd_dir):
    for base in (data_dir, odd_dir):
        got = publish.events_to_topic(spark, base).collect()
        assert bag(got) == bag(duck(base).execute(publish.EVENTS_TO_TOPIC_SQL).fetchall()) and got


def test_publish_goes_on_numbering(spark, tmp_path, monkeypatch):
    """Made-up files: some land after the first run, one run stops before its records are written."""
    log = str(tmp_path / "log")

    def land(step, names):
        base = str(tmp_path / step)
        events = [(e, {"host": f}, bytearray(f"{f}{i}".encode()), None if i == 2 else NOON, f) for f in names for e in "ab" for i in range(3)]
        spark.createDataFrame(events, LANDED_EVENT_SCHEMA).write.parquet(f"{base}/agent_events.parquet")
        files = [(f, "a", NOON + dt.timedelta(minutes=int(f.strip("_f"))), 1) for f in names]
        spark.createDataFrame(files, SPOOL_FILE_SCHEMA).write.parquet(f"{base}/spool_files.parquet")
        return base

    first = {tuple(r) for r in publish.events_to_topic(spark, land("one", ["f2", "f1", "_f0"]), log).collect()}
    assert len(first) == 12
    base = land("two", ["f2", "f1", "f4", "f3"])
    with monkeypatch.context() as stop:
        stop.setattr(publish.F, "row_number", lambda: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish.events_to_topic(spark, base, log)
    assert {tuple(r) for r in publish.published(spark, log).collect()} == first
    for _ in range(2):
        rows = publish.events_to_topic(spark, base, log).collect()
        assert len(rows) == 24 and first < {tuple(r) for r in rows}
        for topic in "ab":
            own = sorted((r for r in rows if r.topic == topic), key=lambda r: r.offset)
            assert [r.offset for r in own] == list(range(12))
            assert [bytes(r.value).decode() for r in own] == [f"f{f}{i}" for f in (1, 2, 3, 4) for i in range(3)]
    assert len(os.listdir(f"{log}/records")) == 2


def test_merge_fills_files_up_and_survives_stops(spark, tmp_path, monkeypatch):
    """Made-up events of two endpoints over two days and without a time."""
    folders = {e: str(tmp_path / "landing" / str(i)) for i, e in enumerate(["a_b", "é/%*"])}
    target, archive = str(tmp_path / "merged"), str(tmp_path / "released")
    landed = []

    def land(name, n):
        for e, folder in folders.items():
            times = [NOON, NOON + dt.timedelta(hours=11, minutes=59), NOON + dt.timedelta(hours=12), None]
            rows = [(None, {"k": None} if i % 2 else {}, bytearray(f"{i % 5}".encode()), times[i % 4]) for i in range(n)]
            spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/staged/{name}{len(e)}")
            part = next(f for f in os.listdir(f"{tmp_path}/staged/{name}{len(e)}") if f.startswith("part"))
            os.makedirs(folder, exist_ok=True)
            os.rename(f"{tmp_path}/staged/{name}{len(e)}/{part}", f"{folder}/{name}")
            if not name.startswith("_"):
                landed.extend((e, *r[1:]) for r in rows)

    def check(rows):
        assert bag((r.endpoint, r.headers, r.body, r.ingest_ts) for r in rows) == bag(landed)
        sizes = Counter((r.endpoint, r.day, r.merged_file) for r in rows)
        files = defaultdict(list)
        for (endpoint, day, file), n in sizes.items():
            files[endpoint, day].append(n)
        assert len({file for _, _, file in sizes}) == len(sizes) and len(files) == 6
        assert all(len(ns) == math.ceil(sum(ns) / 10) and max(ns) <= 10 for ns in files.values())
        assert {r.day for r in rows} == {dt.date(2026, 3, 2), dt.date(2026, 3, 3), None}
        assert all(r.ingest_ts is None or r.day == r.ingest_ts.astimezone(dt.timezone.utc).date() for r in rows)

    def run():
        return merge.merge_landed(spark, folders, target, archive, events_per_file=10).collect()

    land("one", 30)
    land("two", 17)
    land("_open", 5)
    rows = run()
    check(rows)
    assert all(os.listdir(f) and {n for n in os.listdir(f) if not n.startswith(".")} == {"_open"} for f in folders.values())
    assert bag(run()) == bag(rows)

    land("three", 26)
    with monkeypatch.context() as stop:  # a stop after the merged files are complete
        stop.setattr(merge, "release", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    check(run())
    assert sorted(n for n in os.listdir(f"{archive}/a_b") if not n.startswith(".")) == ["one", "three", "two"]

    land("four", 9)
    with monkeypatch.context() as stop:  # a stop before anything is merged
        stop.setattr(merge, "_merge", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    check(run())
