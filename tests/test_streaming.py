"""Streaming pipelines on small landing folders and topic logs built here."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from streamloom.plans import agents
from streamloom.schemas import EVENT_SCHEMA, TOPIC_SCHEMA
from streamloom.streaming import pipelines as pl
from streamloom.streaming.sources import endpoint_streams, landing_stream, topic_log_stream

DRAIN = {"availableNow": True}
T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def land(folder, name, rows, mtime):
    """Write one landed file of events (endpoint, headers, body, ingest_ts)."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "endpoint": pa.array([r[0] for r in rows], pa.string()),
        "headers": pa.array([r[1] for r in rows], pa.map_(pa.string(), pa.string())),
        "body": pa.array([r[2] for r in rows], pa.binary()),
        "ingest_ts": pa.array([r[3] for r in rows], pa.timestamp("us", tz="UTC")),
    })
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def ev(i, secs=0.0, endpoint="a"):
    return (endpoint, [("host", "h1")], f"line {i}".encode(), T0 + dt.timedelta(seconds=secs))


def run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_streams_look_up_many_files_in_few_tasks(spark, tmp_path):
    folder, setting = str(tmp_path / "landing"), "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    for i in range(2):
        land(folder, f"f{i}.parquet", [ev(i)], 1_000 + i)
    seen, before = [], spark.conf.get(setting)
    run(pl._start(landing_stream(spark, folder, "a"), "lookup", str(tmp_path / "ckpt"), DRAIN,
                  lambda batch, _: seen.append(int(batch.sparkSession.conf.get(setting)))))
    assert seen == [4 * spark.sparkContext.defaultParallelism]
    assert spark.conf.get(setting) == before


def test_batch_counts_are_per_batch_and_resume(spark, tmp_path):
    folder = str(tmp_path / "landing")
    land(folder, "f1.parquet", [ev(i) for i in range(3)], 1_000)
    land(folder, "f2.parquet", [ev(i) for i in range(2)], 2_000)
    land(folder, "f3.parquet", [ev(0)], 3_000)
    land(folder, ".f4.parquet.tmp", [ev(9)] * 5, 500)  # unfinished: never read
    out, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")

    def src():
        return landing_stream(spark, folder, "a", max_files_per_trigger=1)

    run(pl.batch_counts(src(), out, ckpt, DRAIN))
    got = sorted((r.batch_id, r.n) for r in spark.read.parquet(out).select("batch_id", "n").collect())
    assert got == [(0, 3), (1, 2), (2, 1)]
    land(folder, "f5.parquet", [ev(i) for i in range(4)], 4_000)
    run(pl.batch_counts(src(), out, ckpt, DRAIN))
    got = sorted((r.batch_id, r.n) for r in spark.read.parquet(out).select("batch_id", "n").collect())
    assert got == [(0, 3), (1, 2), (2, 1), (3, 4)]


def test_interval_report_fills_idle_intervals(spark, tmp_path):
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    land(a, "x.parquet", [ev(1, 0.0), ev(2, 9.999999)], 1_000)
    land(b, "y.parquet", [ev(3, 10.0, "b"), ev(4, 35.0, "b")], 1_000)
    with_empty = {"a": a, "b": b}
    counts, ckpt = str(tmp_path / "partials"), str(tmp_path / "ckpt")
    run(pl.interval_counts_stream(endpoint_streams(spark, with_empty), counts, ckpt, 10, trigger=DRAIN))
    rep = pl.read_interval_report(spark, counts, 10).orderBy("interval_start").collect()
    assert [r.n for r in rep] == [2, 1, 0, 1]
    assert rep[2].message == "Received 0 flume events." and rep[1].message == "Received 1 flume events."


def test_empty_endpoint_mapping_is_rejected(spark):
    with pytest.raises(ValueError):
        endpoint_streams(spark, {})


def test_fanout_targets_hold_the_same_rows(spark, tmp_path):
    folder = str(tmp_path / "spool")
    land(folder, "f1.parquet", [ev(i) for i in range(5)] + [ev(0)], 1_000)
    targets = {"main": str(tmp_path / "main"), "copy": str(tmp_path / "copy")}
    from streamloom.streaming.sinks import fanout

    q = landing_stream(spark, folder, "a").writeStream.option("checkpointLocation", str(tmp_path / "c")) \
        .trigger(availableNow=True).foreachBatch(fanout(targets)).start()
    run(q)
    rows = {k: sorted(bytes(r.body) for r in spark.read.parquet(v).collect()) for k, v in targets.items()}
    assert rows["main"] == rows["copy"] and len(rows["main"]) == 6


def topic_rows():
    # made-up records: a copy, a null value, a multi-line value and malformed bytes
    ts = T0
    return [
        (b"k1", b"hello", "t1", 0, 0, ts, 0),
        (b"k1", b"hello", "t1", 0, 0, ts, 0),
        (b"k2", None, "t1", 0, 1, ts, 0),
        (b"k3", b"two\nlines", "t1", 1, 0, ts, 0),
        (b"k4", b"a\xffb", "t2", 0, 0, ts, 0),
    ]


def write_log(folder, rows):
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows))
    table = pa.table({
        "key": pa.array(cols[0], pa.binary()), "value": pa.array(cols[1], pa.binary()),
        "topic": pa.array(cols[2], pa.string()), "partition": pa.array(cols[3], pa.int32()),
        "offset": pa.array(cols[4], pa.int64()), "timestamp": pa.array(cols[5], pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array(cols[6], pa.int32()),
    })
    pq.write_table(table, os.path.join(folder, "part-0.parquet"))


def test_echo_writes_lines_once_and_resumes(spark, tmp_path):
    log = str(tmp_path / "log")
    write_log(log, topic_rows())
    text, recs, ckpt = str(tmp_path / "text"), str(tmp_path / "recs"), str(tmp_path / "ckpt")
    lines = pl.echo_lines(topic_log_stream(spark, log, ["t1", "t2"]))
    run(pl.echo(lines, text, ckpt, recs, single_partition=True, trigger=DRAIN))
    got = sorted((r.topic, r.partition, r.offset, r.line) for r in spark.read.parquet(recs).collect())
    assert got == [("t1", 0, 0, "hello"), ("t1", 0, 1, None), ("t1", 1, 0, "two\nlines"), ("t2", 0, 0, "a�b")]
    assert sorted(r.value for r in spark.read.text(text).collect()) == sorted(["hello", "", "two", "lines", "a�b"])
    run(pl.echo(pl.echo_lines(topic_log_stream(spark, log, ["t1", "t2"])), text, ckpt, recs, trigger=DRAIN))
    assert spark.read.parquet(recs).count() == 4


def test_archive_lands_each_record_once(spark, tmp_path):
    log = str(tmp_path / "log")
    write_log(log, topic_rows())
    arch = str(tmp_path / "archive")
    run(pl.archive_topics(topic_log_stream(spark, log), arch, str(tmp_path / "ckpt"), DRAIN))
    df = spark.read.schema(TOPIC_SCHEMA).parquet(arch)
    assert df.count() == 4 and sorted(os.listdir(arch)) == ["topic=t1", "topic=t2"]
    run(pl.archive_topics(topic_log_stream(spark, log), arch, str(tmp_path / "ckpt"), DRAIN))
    assert spark.read.schema(TOPIC_SCHEMA).parquet(arch).count() == 4


def test_dedupe_across_batches(spark, tmp_path):
    folder = str(tmp_path / "landing")
    land(folder, "f1.parquet", [ev(1), ev(2)], 1_000)
    land(folder, "f2.parquet", [ev(2), ev(3)], 2_000)  # ev(2) is redelivered
    out = str(tmp_path / "out")
    run(pl.dedupe_events(landing_stream(spark, folder, max_files_per_trigger=1), out, str(tmp_path / "c"), DRAIN))
    assert sorted(bytes(r.body) for r in spark.read.parquet(out).collect()) == [b"line 1", b"line 2", b"line 3"]


def test_positions_newer_commit_wins(spark, tmp_path):
    folder = str(tmp_path / "commits")
    os.makedirs(folder)
    schema = pa.schema([("group_id", pa.string()), ("topic", pa.string()), ("partition", pa.int32()),
                        ("committed_offset", pa.int64()), ("committed_at", pa.timestamp("us", tz="UTC")),
                        ("metadata", pa.string())])

    def t(s):
        return T0 + dt.timedelta(seconds=s)

    pq.write_table(pa.table({"group_id": ["g", "g"], "topic": ["t", "t"], "partition": [0, 1],
                             "committed_offset": [50, 7], "committed_at": [t(20), t(5)], "metadata": [None, None]},
                            schema=schema), os.path.join(folder, "a.parquet"))
    os.utime(os.path.join(folder, "a.parquet"), (1_000, 1_000))
    pq.write_table(pa.table({"group_id": ["g", "g"], "topic": ["t", "t"], "partition": [0, 1],
                             "committed_offset": [10, 9], "committed_at": [t(10), t(6)], "metadata": [None, None]},
                            schema=schema), os.path.join(folder, "b.parquet"))
    os.utime(os.path.join(folder, "b.parquet"), (2_000, 2_000))
    from streamloom.schemas import GROUP_COMMIT_SCHEMA

    src = spark.readStream.schema(GROUP_COMMIT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    table = str(tmp_path / "positions")
    run(pl.positions_table(src, table, str(tmp_path / "c"), DRAIN))
    got = sorted((r.partition, r.position) for r in pl.read_positions(spark, table).collect())
    assert got == [(0, 50), (1, 9)]


def test_event_schema_is_enforced(spark, tmp_path):
    folder = str(tmp_path / "landing")
    land(folder, "f1.parquet", [ev(1)], 1_000)
    df = landing_stream(spark, folder, "a")
    assert [f.name for f in df.schema.fields][:4] == EVENT_SCHEMA.fieldNames()


def test_follower_resumes_and_never_emits_partial_lines(spark, tmp_path):
    from streamloom.schemas import LOG_APPEND_SCHEMA
    from streamloom.streaming.follow import follow_lines, saved_positions
    from streamloom.streaming.sinks import write_batch

    # made-up writes: a line cut mid-character, a CRLF split across writes,
    # an out-of-order write, a re-captured write and a rotation under one path
    writes = [
        (1, "/log/app", 10, 0, "alpha\nbe".encode()), (2, "/log/app", 10, 8, "ta ".encode() + "é".encode()[:1]),
        (3, "/log/app", 10, 12, "é".encode()[1:] + b"\r"), (4, "/log/app", 10, 14, b"\ngamma\rdel"),
        (4, "/log/app", 10, 14, b"\ngamma\rdel"), (5, "/log/app", 11, 0, b"new file\n"),
        (6, "/log/app", 10, 24, b"ta\npartial"),
    ]
    schema = pa.schema([("append_id", pa.int64()), ("path", pa.string()), ("file_id", pa.int64()),
                        ("position", pa.int64()), ("data", pa.binary()), ("written_at", pa.timestamp("us", tz="UTC"))])
    folder, out, ckpt = str(tmp_path / "appends"), str(tmp_path / "lines"), str(tmp_path / "ckpt")
    os.makedirs(folder)

    def land_writes(name, rows, mtime):
        cols = list(zip(*rows))
        ts = [T0 + dt.timedelta(seconds=r[0]) for r in rows]
        pq.write_table(pa.table(list(cols) + [ts], schema=schema), os.path.join(folder, name))
        os.utime(os.path.join(folder, name), (mtime, mtime))

    def run_once():
        src = spark.readStream.schema(LOG_APPEND_SCHEMA).parquet(folder)
        q = (follow_lines(src).writeStream.option("checkpointLocation", ckpt).trigger(availableNow=True)
             .foreachBatch(lambda d, i: write_batch(d, out, i)).start())
        run(q)
        return sorted((r.file_id, r.line_no, bytes(r.body)) for r in spark.read.parquet(out).collect())

    land_writes("a.parquet", [writes[0], writes[2], writes[5]], 1_000)  # write 2 is still missing
    assert run_once() == [(10, 1, b"alpha"), (11, 1, b"new file")]
    land_writes("b.parquet", [writes[1], writes[3], writes[4], writes[6]], 2_000)
    got = run_once()
    assert got == [(10, 1, b"alpha"), (10, 2, "beta é".encode()), (10, 3, b"gamma"), (10, 4, b"delta"),
                   (11, 1, b"new file")]
    pos = {r.file_id: r.next_pos for r in saved_positions(spark, ckpt).collect()}
    assert pos == {10: 34, 11: 9}


def forget_last_commit(checkpoint):
    """Leave a checkpoint as a stop between the last batch's write and its commit does."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.mark.parametrize("job", ["ingest", "interval_report", "replicate", "audit", "distinct_events"])
def test_stop_between_write_and_commit_loses_and_repeats_nothing(spark, tmp_path, job):
    folder, work = str(tmp_path / "landing" / "a"), str(tmp_path / "work")
    jobs = {
        "ingest": lambda: agents.ingest(spark, {"a": folder}, work, files_per_batch=1),
        "interval_report": lambda: agents.interval_report(spark, {"a": folder}, work, audit=True),
        "replicate": lambda: agents.replicate(spark, {"a": folder}, work),
        "audit": lambda: agents.audit(spark, {"a": folder}, work),
        "distinct_events": lambda: agents.distinct_events(spark, {"a": folder}, work),
    }

    def total():
        out = jobs[job]()
        return out.agg({"n": "sum"}).first()[0] if job == "interval_report" else out.count()

    copies = 2 if job == "replicate" else 1
    land(folder, "f1.parquet", [ev(1), ev(2, 25.0)], 1_000)
    land(folder, "f2.parquet", [ev(3, 5.0)], 2_000)
    assert total() == 3 * copies
    forget_last_commit(f"{work}/checkpoint")
    land(folder, "f3.parquet", [ev(4), ev(5)], 3_000)
    assert total() == 5 * copies
    assert total() == 5 * copies
    if job == "interval_report":
        assert spark.read.parquet(f"{work}/audit").count() == 5


@pytest.mark.parametrize("job", ["ingest", "interval_report"])
def test_spool_files_are_released_after_the_commit_only(spark, tmp_path, monkeypatch, job):
    spool, work, done = tmp_path / "spool", str(tmp_path / "work"), tmp_path / "released"

    def run_job():
        out = getattr(agents, job)(spark, {"a": str(spool)}, work, archive_dir=str(done))
        return out.count() if job == "ingest" else out.agg({"n": "sum"}).first()[0]

    def files(folder):
        return sorted(f for f in os.listdir(folder) if not f.startswith("."))

    land(str(spool), "f1.parquet", [ev(1), ev(2)], 1_000)
    land(str(spool), "f2.parquet", [], 2_000)
    assert run_job() == 2
    assert files(spool) == [] and files(done / "a") == ["f1.parquet", "f2.parquet"]
    land(str(spool), "f3.parquet", [ev(3)], 3_000)
    land(str(spool), "f4.parquet", [ev(4)], 4_000)
    with monkeypatch.context() as stopped:
        stopped.setattr(agents, "release", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run_job()
    forget_last_commit(f"{work}/checkpoint")
    assert files(spool) == ["f3.parquet", "f4.parquet"]
    assert run_job() == 4
    assert files(spool) == [] and len(files(done / "a")) == 4
    land(str(spool), "f1.parquet", [ev(5)], 5_000)
    with pytest.raises(ValueError, match="was read and released before"):
        run_job()
    assert files(spool) == ["f1.parquet"]


def test_a_file_much_older_than_the_newest_is_read_on_resume(spark, tmp_path):
    log, arch, ckpt = tmp_path / "log", str(tmp_path / "archive"), str(tmp_path / "ckpt")
    rows, month = topic_rows(), 30 * 86_400
    for name, part, age in (("new", rows[:1], 0), ("old", rows[3:], month)):
        write_log(str(log), part)
        os.rename(log / "part-0.parquet", log / f"{name}.parquet")
        os.utime(log / f"{name}.parquet", (10 * month - age, 10 * month - age))
        run(pl.archive_topics(topic_log_stream(spark, str(log)), arch, ckpt, DRAIN))
    assert spark.read.parquet(arch).count() == 3


@pytest.mark.parametrize("job", ["echo", "archive"])
def test_topic_stream_survives_a_stop_before_the_commit(spark, tmp_path, job):
    log, out, ckpt = str(tmp_path / "log"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    write_log(log, topic_rows())

    def once():
        records = topic_log_stream(spark, log)
        run(pl.echo(pl.echo_lines(records), f"{tmp_path}/text", ckpt, out, trigger=DRAIN) if job == "echo"
            else pl.archive_topics(records, out, ckpt, DRAIN))
        return spark.read.parquet(out).count()

    assert once() == 4
    forget_last_commit(ckpt)
    assert once() == 4


def test_empty_folder_gives_no_rows(spark, tmp_path):
    (tmp_path / "a").mkdir()
    assert agents.interval_report(spark, {"a": str(tmp_path / "a")}, str(tmp_path / "work")).count() == 0


def test_batches_hold_at_most_the_given_number_of_files(spark, tmp_path):
    folder = str(tmp_path / "a")
    for i, rows in enumerate([[ev(1)], [], [ev(2), ev(3)]]):
        land(folder, f"f{i}.parquet", rows, 1_000 + i)
    got = agents.batch_sizes(spark, folder, str(tmp_path / "work"), files_per_batch=2).collect()
    assert sorted((r.batch_id, r.n_files, r.n) for r in got) == [(0, 2, 1), (1, 1, 2)]
