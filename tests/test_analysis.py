"""Reports on payloads against plain Python."""

import math
import re
from collections import defaultdict

import pytest

from streamloom.functions.json_check import Fraction, Whole, json_object
from streamloom.plans import analysis
from tests.test_brute_force import records, us


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir, odd_dir):
    return data_dir if request.param == "sf0.01" else odd_dir


def of(base, topic):
    return [(k[1], k[2], us(r["timestamp"]), r["value"] or b"") for k, r in records(base).items() if k[0] == topic]


def test_sensor_hourly_series(spark, base):
    hours = defaultdict(lambda: defaultdict(list))
    for p, o, t, value in of(base, "sensor.readings"):
        if m := re.match(rb"(?:\xef\xbb\xbf)? *([A-Za-z0-9-]+),(-?[0-9]+(?:\.[0-9]+)?),([A-Za-z0-9-]+),", value):
            hours[m[1].decode(), m[3].decode()][t // analysis.HOUR].append((t, p, o, float(m[2])))
    want = {}
    for (sensor, unit), found in hours.items():
        for k in range(min(found), max(found) + 1):
            own = found.get(k, [])
            last = max(own)[3] if own else last
            want[sensor, unit, k] = (len(own), math.fsum(x[3] for x in own) / len(own) if own else None, last)
    got = {(r.sensor, r.unit, us(r.hour_start) // analysis.HOUR): (r.n, r.mean_value, r.last_value)
           for r in analysis.sensor_hourly_series(spark, base).collect()}
    assert got.keys() == want.keys() and len(want) > 100
    assert all(got[k][::2] == w[::2] and (w[1] is None) == (got[k][1] is None) and abs((w[1] or 0) - (got[k][1] or 0)) < 1e-9 for k, w in want.items())


def test_alert_context(spark, base):
    line = re.compile(rb"(?:\xef\xbb\xbf)? *[A-Za-z0-9.:-]+ ([A-Za-z0-9.:-]+) ([A-Za-z0-9.:-]+)\[[0-9]+\]:")
    logged = defaultdict(list)
    for _, _, t, value in of(base, "app.logs"):
        if m := line.match(value):
            logged[m[2]].append((t, m[1].upper() == b"ERROR"))
    want = {}
    for p, o, t, value in of(base, "ops.alerts"):
        m = line.match(value)
        own = [e for at, e in logged[m[2]] if t - analysis.HOUR <= at < t] if m else []
        want[p, o] = (t, m and m[2].decode(), len(own), sum(own))
    rows = analysis.alert_context(spark, base).collect()
    assert len(rows) == len(want) and {(r.partition, r.offset): (us(r.alert_at), r.service, r.n_lines, r.n_errors) for r in rows} == want
    assert sum(w[2] for w in want.values()) > 0


def test_payment_attribution(spark, base):
    def actions(topic):
        for p, o, t, value in of(base, topic):
            m = json_object(value)
            if m and type(m.get("user")) is str:
                yield m, p, o, t

    clicks = defaultdict(list)
    for m, p, o, t in actions("web.clicks"):
        clicks[m["user"]].append((t, p, o, m["action"] if type(m.get("action")) is str else None))
    want = {}
    for m, p, o, t in actions("payments.tx"):
        last = max((c for c in clicks[m["user"]] if c[0] <= t), default=(None,) * 4, key=lambda c: c[:3])
        amount = float(m["amount"]) if isinstance(m.get("amount"), (Whole, Fraction)) else None
        want[p, o] = (m["user"], amount, t, last[0], last[3])
    rows = analysis.payment_attribution(spark, base).collect()
    got = {(r.partition, r.offset): (r.user, r.amount, us(r.paid_at), r.click_at and us(r.click_at), r.click_action) for r in rows}
    assert len(rows) == len(want) and got == want


def test_last_click_across_days_and_ties(spark, tmp_path):
    """Made-up records: a click days before, ties at one instant, and a click right after the payment."""
    import datetime as dt

    from streamloom.schemas import TOPIC_SCHEMA

    def row(topic, offset, day, second, action, partition=0):
        value = f'{{"user": "u", "action": "{action}", "amount": 2}}'.encode()
        return (None, bytearray(value), topic, partition, offset, dt.datetime(2026, 3, day, 0, 0, second), 0)

    rows = [row("web.clicks", 1, 2, 5, "old"), row("payments.tx", 1, 2, 4, "pay"), row("payments.tx", 2, 6, 1, "pay"),
            row("web.clicks", 2, 7, 9, "first"), row("web.clicks", 1, 7, 9, "tie", 1), row("payments.tx", 3, 7, 9, "pay"),
            row("web.clicks", 3, 7, 10, "later"), row("payments.tx", 4, 8, 0, "pay")]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(f"{tmp_path}/topic_log.parquet")
    got = {r.offset: r.click_action for r in analysis.payment_attribution(spark, str(tmp_path)).collect()}
    assert got == {1: None, 2: "old", 3: "tie", 4: "later"}


def test_linked_users(spark, base):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for (topic, _, _), r in records(base).items():
        if topic in ("web.clicks", "mobile.events") and r["key"] is not None:
            m = json_object(r["value"] or b"")
            if m and type(m.get("user")) is str:
                parent[find((0, m["user"]))] = find((1, bytes(r["key"])))
    groups = defaultdict(set)
    for node in list(parent):
        groups[find(node)].add(node)
    want = {}
    for nodes in groups.values():
        users = sorted((n[1] for n in nodes if n[0] == 0), key=str.encode)
        want |= {u: (users[0], len(users), len(nodes) - len(users)) for u in users}
    rows = analysis.linked_users(spark, base).collect()
    assert len(rows) == len(want) > 3 and {r.user: (r.group_id, r.n_users, r.n_devices) for r in rows} == want


def test_linked_users_in_chains_and_alone(spark, tmp_path):
    """Made-up users: a chain over two devices, a copy of a record, one user alone, and payloads that name nobody."""
    import datetime as dt

    from streamloom.schemas import TOPIC_SCHEMA

    ties = [("d1", "c"), ("d1", "b"), ("d2", "b"), ("d2", "a"), ("d2", "a"), ("d3", "z"), ("d4", None), (None, "y")]
    rows = [(k and bytearray(k.encode()), bytearray(f'{{"user": "{u}"}}'.encode() if u else b"[1]"), "web.clicks", 0, i,
             dt.datetime(2026, 3, 2), 0) for i, (k, u) in enumerate(ties)]
    spark.createDataFrame(rows + rows[:2], TOPIC_SCHEMA).write.parquet(f"{tmp_path}/topic_log.parquet")
    got = {tuple(r) for r in analysis.linked_users(spark, str(tmp_path)).collect()}
    assert got == {("a", "a", 3, 2), ("b", "a", 3, 2), ("c", "a", 3, 2), ("z", "z", 1, 1)}
