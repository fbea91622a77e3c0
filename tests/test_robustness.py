"""Inputs that must neither be lost nor be misread: folders named by URI, missing tables, holes and odd JSON."""


import pytest

from streamloom.functions.json_check import is_json_object_bytes
from streamloom.operators.intervals import interval_counts
from streamloom.operators.lines import decoded_lines
from streamloom.sources.tables import stream_table


def test_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "topic_log")


def writes(spark, rows):
    return spark.createDataFrame(
        [(i, "/log", 1, p, bytearray(d)) for i, (p, d) in enumerate(rows)],
        "append_id long, path string, file_id long, position long, data binary").selectExpr(
        "*", "timestamp'2026-03-02 00:00:00' as written_at")


def test_an_empty_write_neither_repeats_nor_hides_lines(spark):
    rows = [(0, b"one\ntw"), (6, b""), (6, b"o\nthree\n"), (14, b"")]
    assert sorted(r.line for r in decoded_lines(writes(spark, rows), True).collect()) == ["one", "three", "two"]


def test_a_hole_between_writes_is_an_error(spark):
    with pytest.raises(Exception, match="no write ends at position 9"):
        decoded_lines(writes(spark, [(0, b"one\n"), (9, b"two\nthree\n")]), True).collect()


def test_json_of_any_depth_and_number_length():
    deep = b'{"a":' * 60_000 + b"1" + b"}" * 60_000
    assert is_json_object_bytes(deep) and is_json_object_bytes(b'{"n": ' + b"9" * 5000 + b"}")
    assert not is_json_object_bytes(deep[:-1]) and not is_json_object_bytes(deep + b"}") and not is_json_object_bytes(deep[5:-1] + b"]")


def test_a_stray_time_decades_away_fills_the_gap(spark):
    events = spark.sql("select explode(array(timestamp'1970-01-01 00:00:00', timestamp'2026-01-01 00:00:00')) as ts")
    filled = interval_counts(events, "ts", 60).selectExpr("count(*) as slots", "sum(n) as events").first()
    assert (filled.slots, filled.events) == (20454 * 1440 + 1, 2)
