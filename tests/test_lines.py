"""Lines rebuilt from raw writes, checked against files concatenated in Python."""

import re

import pyarrow.parquet as pq
import pytest

from streamloom.operators.lines import decoded_lines
from streamloom.plans import logs
from streamloom.sources.tables import read_table

TERM = re.compile(rb"\r\n|\r|\n")


def python_files(path):
    t = pq.read_table(path).to_pylist()
    seen, files = set(), {}
    for r in t:
        if r["append_id"] in seen:
            continue
        seen.add(r["append_id"])
        files.setdefault(r["file_id"], []).append(r)
    out = {}
    for fid, ws in files.items():
        ws.sort(key=lambda r: r["position"])
        data = b"".join(w["data"] for w in ws)
        out[fid] = (ws[0]["path"], data, ws)
    return out


def split_lines(data):
    """(line bytes, terminated, end offset of terminator) for every line."""
    res, start = [], 0
    for m in TERM.finditer(data):
        res.append((data[start:m.start()], True, m.end()))
        start = m.end()
    if start < len(data):
        res.append((data[start:], False, len(data)))
    return res


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_dir, odd_dir):
    base = data_dir if request.param == "sf0.01" else odd_dir
    return base, python_files(f"{base}/log_appends.parquet")


def test_line_ingest_matches_python(spark, case):
    base, files = case
    want = {(fid, i + 1): line.decode("utf-8", "replace")
            for fid, (_, data, _) in files.items() for i, (line, _, _) in enumerate(split_lines(data))}
    got = {(r.file_id, r.line_no): r.line for r in logs.line_ingest(spark, base).collect()}
    assert got == want


def test_terminated_lines_hold_back_partial_line(spark, case):
    base, files = case
    want = {(fid, i + 1): line.decode("utf-8", "replace")
            for fid, (_, data, _) in files.items() for i, (line, term, _) in enumerate(split_lines(data)) if term}
    got = {(r.file_id, r.line_no): r.line for r in decoded_lines(read_table(spark, base, "log_appends"), terminated_only=True).collect()}
    assert got == want


def test_tail_to_events_times(spark, case):
    base, files = case
    want = {}
    for fid, (path, data, ws) in files.items():
        for i, (line, term, end) in enumerate(split_lines(data)):
            if not term:
                continue
            w = next(w for w in ws if w["position"] <= end - 1 < w["position"] + len(w["data"]))
            want[(fid, i + 1)] = (path, line, w["written_at"])
    got = {(r.file_id, r.line_no): (r.path, bytes(r.body), r.ingest_ts) for r in logs.tail_to_events(spark, base).collect()}
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in want.items()}
    assert all(got[k][2].timestamp() == want[k][2].timestamp() for k in want)


def test_resume_positions(spark, case):
    base, files = case
    want = {}
    for fid, (path, data, _) in files.items():
        ls = [x for x in split_lines(data) if x[1]]
        want[fid] = (path, len(data), ls[-1][2] if ls else 0, len(ls))
    got = {r.file_id: (r.path, r.size, r.resume_position, r.n_lines)
           for r in logs.follow_resume_positions(spark, base).collect()}
    assert got == want
