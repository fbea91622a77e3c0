"""Real log files read as a stream: byte positions, rotation, stops and lost files."""

import os
import random
import re

import pyarrow as pa
import pytest
from pyarrow import fs

from streamloom.plans import logs
from streamloom.streaming import log_files


def expected(data, finished):
    rows, end = [], 0
    for m in re.finditer(rb"([^\r\n]*)(\r\n|\r|\n)", data):
        rows.append((m.start(), m.group(1)))
        end = m.end()
    return rows + ([(end, data[end:])] if finished and end < len(data) else [])


@pytest.mark.parametrize("finished", [False, True])
def test_every_line_comes_once_however_a_file_is_cut(tmp_path, monkeypatch, finished):
    """Made-up bytes, read in ranges and blocks of any size with a stop at any byte."""
    rng, path = random.Random(3), tmp_path / "x.log"
    reader = log_files.LogReader({"path": str(tmp_path), "finished": str(finished).lower()})
    for _ in range(1500):
        data = b"".join(rng.choices([b"a", b"bc", b"\n", b"\r", b"\r\n", b"\n\n", b"\xff longer text"], k=rng.randrange(1, 30)))
        monkeypatch.setattr(log_files, "READ_BYTES", rng.choice([1, 2, 3, 7, 50]))
        monkeypatch.setattr(log_files, "RANGE_BYTES", rng.choice([1, 2, 5, 13, 100]))
        path.write_bytes(data)
        with fs.LocalFileSystem().open_input_file(str(path)) as file:
            stops = [0, len(data)] if finished else [
                0, log_files.last_line_end(file, rng.randrange(len(data) + 1)), log_files.last_line_end(file, len(data))]
            got = []
            for a, b in zip(stops, stops[1:]):
                for part in reader.partitions(*({"x": {"name": "x.log", "position": p}} for p in (a, b))):
                    got += [(r["position"], r["body"]) for batch in log_files._lines(file, part) for r in batch.to_pylist()]
        assert got == expected(data, finished)


@pytest.fixture
def follow(spark, tmp_path):
    (tmp_path / "logs").mkdir()

    def run(**options):
        rows = logs.follow_folder(spark, str(tmp_path / "logs"), str(tmp_path / "work"), **options).collect()
        files = {}
        for r in sorted(rows, key=lambda r: (r.file, r.line_no)):
            files.setdefault(r.file, []).append((r.line_no, bytes(r.body)))
        return sorted(files.values(), key=lambda lines: lines[0][1])

    return run


def append(path, data):
    with open(path, "ab") as file:
        file.write(data)


def test_growing_files_are_followed_across_stops_and_rotation(follow, tmp_path):
    log = tmp_path / "logs" / "app.log"
    append(log, b"one\ntw")
    append(tmp_path / "logs" / ".hidden.log", b"not delivered yet\n")
    assert follow() == [[(1, b"one")]]
    append(log, b"o\r")  # half of a CRLF
    os.rename(log, f"{log}.1")
    append(log, b"new file\npart")
    assert follow() == [[(1, b"new file")], [(1, b"one"), (2, b"two")]]
    append(f"{log}.1", b"\nthree\n")  # the rotated file still gets its last lines
    assert follow() == [[(1, b"new file")], [(1, b"one"), (2, b"two"), (3, b"three")]]
    os.remove(f"{log}.1")
    append(log, b"ial\n")
    assert follow()[0] == [(1, b"new file"), (2, b"partial")]
    assert follow() == follow()


def test_a_file_that_vanishes_before_its_rotation_was_seen_is_an_error(follow, tmp_path):
    append(tmp_path / "logs" / "app.log", b"one\n")
    append(tmp_path / "logs" / "other.log", b"two\n")
    follow()
    os.remove(tmp_path / "logs" / "app.log")
    append(tmp_path / "logs" / "app.log", b"three\n")
    with pytest.raises(Exception, match="app.log is gone and was last read at byte 4"):
        follow()


def test_a_file_that_was_cut_is_an_error(follow, tmp_path):
    append(tmp_path / "logs" / "app.log", b"one\ntwo\n")
    follow()
    os.truncate(tmp_path / "logs" / "app.log", 4)
    with pytest.raises(Exception, match="was cut from 8 to 4 bytes"):
        follow()


def test_finished_files_are_read_once(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()

    def run():
        return sorted((r.file_name, r.line_no, bytes(r.body)) for r in logs.ingest_folder(spark, str(folder), f"{tmp_path}/work").collect())

    append(folder / "a.log", b"x\xff\r\n\r\rlast")
    append(folder / "empty.log", b"")
    first = [("a.log", 1, b"x\xff"), ("a.log", 2, b""), ("a.log", 3, b""), ("a.log", 4, b"last")]
    assert run() == first == run()
    append(folder / "b.log", b"\xef\xbb\xbfwith a mark\n")
    assert run() == [*first, ("b.log", 1, b"\xef\xbb\xbfwith a mark")]


def test_files_without_inodes_are_told_apart_by_their_first_lines(tmp_path, monkeypatch):
    monkeypatch.setattr(log_files.LogReader, "_inode", staticmethod(lambda store, path: 0))
    append(tmp_path / "a.log", b"1 one\n")
    append(tmp_path / "b.log", b"2 one\n")
    reader = log_files.LogReader({"path": str(tmp_path)})
    assert sorted(f["name"] for f in reader.latestOffset().values()) == ["a.log", "b.log"]
    append(tmp_path / "c.log", b"1 one\n")
    with pytest.raises(ValueError, match="can't be told apart"):
        reader.latestOffset()


def test_batches_name_their_columns(tmp_path):
    append(tmp_path / "a.log", b"one\n")
    reader = log_files.LogReader({"path": str(tmp_path)})
    (part,) = reader.partitions({}, reader.latestOffset())
    (batch,) = reader.read(part)
    assert batch.schema.names == ["file", "file_name", "position", "body"] and batch.column("body").type == pa.binary()


def test_followed_log_report_goes_on_after_a_stop_in_either_stream(spark, tmp_path):
    """Made-up writes land in two parts; the first stream stops once before the second one has run."""
    from streamloom.plans import agents

    def land(name, rows):
        spark.createDataFrame(rows, "append_id long, path string, file_id long, position long, data binary, at string").selectExpr(
            "append_id", "path", "file_id", "position", "data", "timestamp(at) written_at").coalesce(1).write.mode("append").parquet(f"{tmp_path}/log_appends.parquet")

    def total(out):
        return [r.n for r in out.orderBy("interval_start").collect()]

    land("a", [(1, "/a", 1, 0, bytearray(b"one\ntwo\nth"), "2026-03-02 00:00:01")])
    assert total(logs.followed_log_report(spark, str(tmp_path), f"{tmp_path}/work")) == [2]
    land("b", [(2, "/a", 1, 10, bytearray(b"ree\n"), "2026-03-02 00:00:25"), (1, "/a", 1, 0, bytearray(b"one\ntwo\nth"), "2026-03-02 00:00:01")])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(agents, "interval_report", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            logs.followed_log_report(spark, str(tmp_path), f"{tmp_path}/work")
    for _ in range(2):
        assert total(logs.followed_log_report(spark, str(tmp_path), f"{tmp_path}/work")) == [2, 0, 1]
