"""Jobs without an exact reference query, checked against plain Python."""

import collections
import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from streamloom.plans import archive, events, groups, topics


def load(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def records(base):
    seen = {}
    for r in load(base, "topic_log"):
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return seen


def us(ts):
    return None if ts is None else round(ts.timestamp() * 1_000_000)


def landed(name):
    return not (name.startswith(".") or name.startswith("_"))


def valid_utf8(b):
    try:
        b.decode("utf-8", "strict")
        return True
    except UnicodeDecodeError:
        return False


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir, odd_dir):
    return data_dir if request.param == "sf0.01" else odd_dir


def test_decode_payload(spark, base):
    want = {k: (None if r["value"] is None else r["value"].decode("utf-8", "replace")) for k, r in records(base).items()}
    got = {(r.topic, r.partition, r.offset): r.text for r in topics.decode_payload(spark, base).collect()}
    assert got == want


def test_decode_key_value(spark, base):
    fmt = {r["topic"]: r["key_format"] for r in load(base, "topic_registry")}
    want = {}
    for k, r in records(base).items():
        f = fmt.get(k[0], "raw")
        key = r["key"]
        want[k] = (key.decode("utf-8", "replace") if key is not None and f == "text" else None,
                   key.hex().upper() if key is not None and f == "raw" else None,
                   None if r["value"] is None else r["value"].decode("utf-8", "replace"))
    got = {(r.topic, r.partition, r.offset): (r.key_text, r.key_hex, r.value_text)
           for r in topics.decode_key_value(spark, base).collect()}
    assert got == want


def test_approx_keys_and_sizes(spark, base):
    recs = records(base)
    hours = collections.defaultdict(lambda: [0, set()])
    per_topic = collections.defaultdict(collections.Counter)
    sizes = collections.defaultdict(list)
    for (t, _, _), r in recs.items():
        h = int(r["timestamp"].timestamp()) // 3600
        hours[(t, h)][0] += 1
        if r["key"] is not None:
            hours[(t, h)][1].add(r["key"])
            per_topic[t][r["key"]] += 1
        if r["value"] is not None:
            sizes[t].append(len(r["value"]))
    got = {(r.topic, int(r.hour_start.timestamp()) // 3600): (r.n_records, r.est_keys)
           for r in topics.approx_distinct_keys_per_interval(spark, base).collect()}
    assert set(got) == set(hours)
    for k, (n, keys) in hours.items():
        assert got[k][0] == n
        exact = len(keys)
        assert (got[k][1] == 0) if exact == 0 else abs(got[k][1] - exact) <= 0.05 * exact
    n_topic = {t: sum(1 for k in recs if k[0] == t) for t in {k[0] for k in recs}}
    heavy = {(r.topic, bytes(r.key)): r.est_n for r in topics.approx_heavy_keys(spark, base).collect()}
    for t, c in per_topic.items():
        for key, n in c.items():
            if n >= 0.01 * n_topic[t]:
                assert (t, key) in heavy
            if (t, key) in heavy:
                assert n >= 0.005 * n_topic[t] and abs(heavy[(t, key)] - n) <= 0.001 * n_topic[t]
    for r in topics.approx_payload_size_quantiles(spark, base).collect():
        s = sorted(sizes[r.topic])
        assert r.n_values == len(s)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert v in s
            assert sum(x < v for x in s) / len(s) <= q + 0.01
            assert sum(x <= v for x in s) / len(s) >= q - 0.01


def test_echo_from_saved_positions(spark, base):
    commits = [c for c in load(base, "group_commits") if c["group_id"] == "archiver"]
    latest = {}
    for c in commits:
        k = (c["topic"], c["partition"])
        if k not in latest or (c["committed_at"], c["committed_offset"]) > latest[k]:
            latest[k] = (c["committed_at"], c["committed_offset"])
    recs = records(base)
    tset = {c["topic"] for c in commits}
    bounds = {}
    for (t, p, o) in recs:
        if t in tset:
            lo, hi = bounds.get((t, p), (o, o))
            bounds[(t, p)] = (min(lo, o), max(hi, o))
    want = {}
    for (t, p, o), r in recs.items():
        if t not in tset:
            continue
        lo, hi = bounds[(t, p)]
        pos = latest.get((t, p), (None, None))[1]
        start = pos if pos is not None and lo <= pos <= hi + 1 else lo
        if o >= start:
            want[(t, p, o)] = None if r["value"] is None else r["value"].decode("utf-8", "replace")
    got = {(r.topic, r.partition, r.offset): r.line for r in groups.echo_from_saved_positions(spark, base).collect()}
    assert got == want


def _landed_events(base):
    return [e for e in load(base, "agent_events") if landed(e["spool_file"])]


def _ident(e):
    h = e["headers"]
    items = tuple(sorted(h.items() if isinstance(h, dict) else h))
    return (e["endpoint"], items, e["body"], us(e["ingest_ts"]))


def test_duplicate_deliveries(spark, base):
    groups_ = collections.defaultdict(list)
    for e in _landed_events(base):
        groups_[_ident(e)].append(e["spool_file"])
    want = {k: (len(v), len(set(v))) for k, v in groups_.items() if len(v) > 1}
    got = {}
    for r in events.duplicate_delivery_report(spark, base).collect():
        got[(r.endpoint, tuple(sorted(r.headers.items())), bytes(r.body), us(r.ingest_ts))] = (r.copies, r.n_files)
    assert got == want


def test_stream_union(spark, base):
    want = collections.Counter(_ident(e) for e in _landed_events(base) if e["endpoint"] in ("collector-b", "spool-e"))
    want = collections.Counter({k: n * (2 if k[0] == "collector-b" else 1) for k, n in want.items()})
    got = collections.Counter((r.endpoint, tuple(sorted(r.headers.items())), bytes(r.body), us(r.ingest_ts))
                              for r in events.stream_union(spark, base).collect())
    assert got == want


def test_endpoint_interval_counts(spark, base):
    width = {r["endpoint"]: r["interval_s"] for r in load(base, "endpoint_registry")}
    counts = collections.defaultdict(collections.Counter)
    for e in _landed_events(base):
        if e["ingest_ts"] is None:
            continue
        s = width.get(e["endpoint"], 10)
        counts[e["endpoint"]][int(e["ingest_ts"].timestamp() * 1_000_000) // (s * 1_000_000)] += 1
    want = {}
    for ep, c in counts.items():
        s = width.get(ep, 10)
        for k in range(min(c), max(c) + 1):
            want[(ep, k * s)] = c.get(k, 0)
    got = {(r.endpoint, int(r.interval_start.timestamp())): r.n for r in events.endpoint_interval_counts(spark, base).collect()}
    assert got == want


def test_topic_log_validation(spark, base):
    from streamloom.functions.json_check import is_json_object_bytes

    reg = {r["topic"]: r for r in load(base, "topic_registry")}
    want = {}
    for k, r in records(base).items():
        g = reg.get(k[0])
        if g is None:
            want[k] = "unregistered_topic"
        elif g["key_format"] == "text" and r["key"] is not None and not valid_utf8(r["key"]):
            want[k] = "bad_key"
        elif r["value"] is not None and not valid_utf8(r["value"]):
            want[k] = "bad_value_encoding"
        elif g["value_format"] == "json" and r["value"] and not is_json_object_bytes(r["value"]):
            want[k] = "bad_json"
    got = {(r.topic, r.partition, r.offset): r.reason for r in topics.topic_log_validation(spark, base).collect()}
    assert got == want


def test_json_object_check_cases():
    from streamloom.functions.json_check import is_json_object_bytes

    assert is_json_object_bytes(b' {"a": [1, 2.5e3, null, true]}\r\n')
    assert not is_json_object_bytes(b'[1, 2]')
    assert not is_json_object_bytes(b'{"a": 1} {"b": 2}')
    assert not is_json_object_bytes(b'{"a": NaN}')
    assert not is_json_object_bytes(b'{"a": 1')
    assert not is_json_object_bytes(b'\xef\xbb\xbf{"a": 1}')
    assert not is_json_object_bytes(b"{'a': 1}")


def test_access_log_report(spark, base):
    hits = collections.defaultdict(list)
    for e in _landed_events(base):
        if e["ingest_ts"] is None:
            continue
        line = e["body"].decode("utf-8", "replace")
        m = re.match(r'"[^ "]+ ([^ "]+)" ([0-9]{3}) ([0-9]{1,9})ms', line[line.find('"'):] if '"' in line else "")
        hour = us(e["ingest_ts"]) // 3_600_000_000 * 3600
        hits[m and m[1].split("?")[0], hour].append((int(m[3]), m[2][0] == "5") if m else (None, False))
    want = {}
    for key, rows in hits.items():
        times = sorted(t for t, _ in rows) if key[0] is not None else [None]
        want[key] = (len(rows), sum(bad for _, bad in rows), times[-(-95 * len(times) // 100) - 1])
    got = {(r.path, int(r.hour_start.timestamp())): (r.n, r.n_errors, r.p95_ms)
           for r in events.access_log_report(spark, base).collect()}
    assert got == want


def test_json_payload_table(spark, base, tmp_path):
    json_topics = {r["topic"] for r in load(base, "topic_registry") if r["value_format"] == "json"}
    want, bad = {}, set()
    for k, r in records(base).items():
        if k[0] not in json_topics or not r["value"]:
            continue
        try:
            m = json.loads(r["value"].decode("utf-8"))
            assert isinstance(m, dict)
        except (ValueError, AssertionError):
            bad.add(k)
            continue

        def member(name, *types):
            return m[name] if type(m.get(name)) in types else None

        ts = member("ts", str)
        good_ts = ts and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z", ts)
        want[k] = (member("id", int), member("user", str), member("action", str), member("amount", int, float),
                   us(dt.datetime.fromisoformat(ts)) if good_ts else None, member("note", str))
    rows = archive.json_payload_table(spark, base, str(tmp_path / "out")).collect()
    assert {(r.topic, r.partition, r.offset): (r.id, r.user, r.action, r.amount, us(r.event_time), r.note)
            for r in rows} == want and len(rows) == len(want)
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/bad").drop("value").collect()} == bad


def test_broker_options():
    from streamloom.streaming.sources import broker_options

    got = broker_options("host:9092", ["t1", "t2", "t1"], max_records=5)
    assert (got["subscribe"], got["startingOffsets"], got["maxOffsetsPerTrigger"]) == ("t1,t2", "earliest", "5")
    with pytest.raises(ValueError):
        broker_options("host:9092", [])
