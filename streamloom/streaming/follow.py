"""Follow growing log files from a stream of observed writes.

Input rows are writes (``log_appends`` shape): file identity, path, byte
position, bytes and capture time, arriving in any order and possibly twice.
State per file identity (kept in the checkpoint):

* ``next_pos`` -- the byte position up to which the file has been consumed;
  this is the replayable progress a restart resumes from;
* ``carry`` -- bytes of the current, not yet terminated line (never emitted);
* ``cr_ts`` -- capture time of a trailing CR that may still become CRLF;
* ``line_no`` -- complete lines emitted so far;
* writes that arrived ahead of a gap, waiting for the missing bytes.

A rotation starts a new file identity under the same path, so the old file
keeps its own state and both are followed to the end.  A write that starts
before ``next_pos`` was already consumed (a re-captured write) and is skipped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from streamloom.session import ship_package

LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

STATE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("next_pos", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("carry", T.BinaryType()),
    T.StructField("carry_cr", T.BooleanType()),
    T.StructField("cr_ts", T.TimestampType()),
    T.StructField("skip_lf", T.BooleanType()),
    T.StructField("pending_pos", T.ArrayType(T.LongType())),
    T.StructField("pending_data", T.ArrayType(T.BinaryType())),
    T.StructField("pending_ts", T.ArrayType(T.TimestampType())),
])

_TERM = re.compile(rb"\r\n|\r|\n")


def _consume(data: bytes, ts, carry: bytes, carry_cr: bool, cr_ts, emit):
    """Split one in-order write; returns the new (carry, carry_cr, cr_ts)."""
    if carry_cr:
        # the previous write ended in CR: it ends a line; an LF here completes CRLF
        if data[:1] == b"\n":
            emit(carry, ts)
            data = data[1:]
        else:
            emit(carry, cr_ts)
        carry, carry_cr, cr_ts = b"", False, None
    buf = carry + data
    start = 0
    for m in _TERM.finditer(buf):
        if m.group() == b"\r" and m.end() == len(buf):
            # a CR at the end of what has arrived may be half of a CRLF
            return buf[start:m.start()], True, ts
        emit(buf[start:m.start()], ts)
        start = m.end()
    return buf[start:], False, None


def _make_follow(cr_grace_ms: int | None, hold_cr: bool):
    def follow(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        (file_id,) = key
        if state.exists:
            path, next_pos, line_no, carry, carry_cr, cr_ts, skip_lf, p_pos, p_data, p_ts = state.get
            pending = {int(p): (bytes(d), t) for p, d, t in zip(p_pos or [], p_data or [], p_ts or [])}
            carry = bytes(carry or b"")
        else:
            path, next_pos, line_no, carry, carry_cr, cr_ts, skip_lf, pending = None, 0, 0, b"", False, None, False, {}
        out = []

        def emit(body, ts):
            nonlocal line_no
            line_no += 1
            out.append((path, int(file_id), line_no, body, ts))

        if not state.hasTimedOut:
            for pdf in batches:
                for pos, data, ts, p in zip(pdf["position"], pdf["data"], pdf["written_at"], pdf["path"]):
                    path = path or p
                    if len(data) and int(pos) >= next_pos:
                        pending.setdefault(int(pos), (bytes(data), ts))
            while next_pos in pending:
                data, ts = pending.pop(next_pos)
                next_pos += len(data)
                if skip_lf and data[:1] == b"\n":
                    data = data[1:]
                skip_lf = False
                carry, carry_cr, cr_ts = _consume(data, ts, carry, carry_cr, cr_ts, emit)
        if carry_cr and (state.hasTimedOut or not hold_cr):
            # a trailing CR ends the line; an LF that still follows belongs to it
            emit(carry, cr_ts)
            carry, carry_cr, cr_ts, skip_lf = b"", False, None, True
        state.update((path, next_pos, line_no, carry, carry_cr, cr_ts, skip_lf,
                      list(pending), [d for d, _ in pending.values()], [t for _, t in pending.values()]))
        if carry_cr and cr_grace_ms is not None:
            state.setTimeoutDuration(cr_grace_ms)
        if out:
            yield pd.DataFrame(out, columns=LINE_SCHEMA.fieldNames())

    return follow


def follow_lines(appends: DataFrame, cr_grace_ms: int | None = None, hold_cr: bool = True) -> DataFrame:
    """Complete lines of every followed file, each emitted once across runs.

    ``appends`` is a stream of writes.  Lines end at LF, CRLF or a lone CR; a
    line is emitted only once its terminator has arrived, with the capture
    time of the write holding the terminator's last byte.  A CR that ends
    everything received so far may be half of a CRLF, so it is held back until
    the next byte arrives or, with ``cr_grace_ms`` set, that long passes
    without one.  The grace period needs a processing-time trigger: with a
    timeout configured Spark keeps running batches to check it, so an
    ``availableNow`` run must leave it unset.  With ``hold_cr=False`` such a CR ends the line
    at once, as at the end of a finished file; the capture time is then that of the CR.
    """
    timeout = GroupStateTimeout.NoTimeout if cr_grace_ms is None else GroupStateTimeout.ProcessingTimeTimeout
    ship_package(appends.sparkSession)
    return (appends.select("path", "file_id", "position", "data", "written_at")
            .groupBy("file_id")
            .applyInPandasWithState(_make_follow(cr_grace_ms, hold_cr), LINE_SCHEMA, STATE_SCHEMA, "append", timeout))


def saved_positions(spark, checkpoint: str) -> DataFrame:
    """The byte position each file's follower resumes from, read from the
    checkpoint's state store."""
    return (spark.read.format("statestore").load(checkpoint)
            .select("key.file_id", "value.groupState.path", "value.groupState.next_pos", "value.groupState.line_no"))
