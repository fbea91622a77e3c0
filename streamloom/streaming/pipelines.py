"""Restartable streaming pipelines.

Each function takes streaming DataFrames (see ``sources``), output folders
and a checkpoint folder, starts the query and returns the
``StreamingQuery``.  One checkpoint folder belongs to one query: restarting
with it resumes where the last committed batch ended; a new folder replays.
``trigger`` is a ``DataStreamWriter.trigger`` keyword dict, e.g.
``{"processingTime": "10 seconds"}`` for a live job or
``{"availableNow": True}`` to drain what is there and stop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamloom.functions.text import count_message, decode_utf8
from streamloom.functions.time import interval_index, interval_start
from streamloom.operators import events as ev
from streamloom.operators.intervals import fill_index_gaps
from streamloom.operators.ordered import row_index_in_group
from streamloom.operators.positions import latest_positions, merge_positions
from streamloom.operators.records import RECORD_ID, is_utf8
from streamloom.session import many_files, settings
from streamloom.streaming.delivered import undelivered
from streamloom.streaming.sinks import batch_path, read_output, write_batch, write_small_batch, write_text_batch

LIVE = {"processingTime": "10 seconds"}


def _start(df: DataFrame, *args, **options) -> StreamingQuery:
    with many_files(df.sparkSession):
        return _start_query(df, *args, **options)


def _start_query(df: DataFrame, name: str, checkpoint: str, trigger: dict | None, batch_fn=None, **writer_opts):
    w = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).trigger(**(trigger or LIVE))
    mode = writer_opts.pop("outputMode", "append")
    if batch_fn is not None:
        return w.outputMode(mode).foreachBatch(batch_fn).start()
    fmt = writer_opts.pop("format")
    path = writer_opts.pop("path")
    part = writer_opts.pop("partitionBy", None)
    w = w.format(fmt).outputMode(mode)
    if part:
        w = w.partitionBy(*part)
    return w.start(path)


def union_all(streams: list[DataFrame]) -> DataFrame:
    """Merge streams of one shape, keeping duplicates (UNION ALL)."""
    if not streams:
        raise ValueError("at least one stream is required")
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def echo_lines(records: DataFrame, with_key: bool = False) -> DataFrame:
    """Decoded payload lines of records (topic, partition, offset, line)."""
    cols = ["topic", "partition", "offset"]
    if with_key:
        cols.append(decode_utf8("key").alias("key_text"))
    return records.select(*cols, decode_utf8("value").alias("line"))


def echo(lines: DataFrame, text_dir: str, checkpoint: str, records_dir: str | None = None,
         single_partition: bool = False, trigger: dict | None = None, name: str = "echo",
         keys: list[str] | None = None) -> StreamingQuery:
    """Write the payload line of every record to a text folder, batch by batch, each record once.

    With ``single_partition`` each batch is shuffled into one partition
    before writing (one output file per batch).  ``records_dir`` keeps the
    lines with their record ids as Parquet for replay and audit.  ``keys`` tell
    records apart, by default their place in the log.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        with undelivered(batch, batch_id, f"{checkpoint}/delivered", keys) as fresh:
            data = fresh.coalesce(1) if single_partition else fresh
            write_text_batch(data, text_dir, batch_id)
            if records_dir:
                write_batch(data, records_dir, batch_id)

    return _start(lines, name, checkpoint, trigger, run)


def console_echo(records: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Print every payload as it arrives, for a user who watches a topic, and keep what was printed.

    The rows pass through the driver one partition at a time, since that is where the console is.
    """
    text = F.coalesce(decode_utf8("value"), F.lit("")).alias("printed")

    def run(batch: DataFrame, batch_id: int) -> None:
        with undelivered(batch, batch_id, f"{checkpoint}/delivered") as fresh:
            write_batch(fresh.select("partition", "offset", text), out_dir, batch_id)
        for row in batch.sparkSession.read.parquet(batch_path(out_dir, batch_id)).select("printed").toLocalIterator():
            print(row.printed)

    return _start(records, "console_echo", checkpoint, trigger, run)


def archive_topics(records: DataFrame, archive_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land topic records into a stored log partitioned by topic and batch, each once.

    A batch that runs again after a stop replaces its own folders, so the log always has the same set of rows.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        with undelivered(batch, batch_id, f"{checkpoint}/delivered") as fresh:
            (fresh.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("topic", "batch_id").parquet(archive_dir))

    return _start(records, "archive_topics", checkpoint, trigger, run)


def copy_records(records: DataFrame, out_dir: str, checkpoint: str, partitions: int | None = None,
                 trigger: dict | None = None, name: str = "copy_records", block: list[Column] | None = None) -> StreamingQuery:
    """Copy topic records into a table, each once; with ``partitions``, every batch is written as exactly that many.

    ``block`` groups the ids of delivered records (see ``delivered``) and must stay the same for a checkpoint.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        with undelivered(batch, batch_id, f"{checkpoint}/delivered", block=block) as fresh:
            write_batch(fresh.repartition(partitions) if partitions else fresh, out_dir, batch_id)

    return _start(records, name, checkpoint, trigger, run)


def call_function(records: DataFrame, function: Callable[[int, int, Iterator[pa.RecordBatch]], None], checkpoint: str,
                  calls: int = 8, trigger: dict | None = None) -> StreamingQuery:
    """Hand every record to ``function(batch_id, call_no, records)`` on the executors, so that it can reach any system.

    Each batch is split into at most ``calls`` calls, one for each partition of its data.  A call that runs again,
    after a stop or a lost executor, has the same two numbers and the same records in the same order, by
    which the function can recognise it.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first = next((b for b in batches if b.num_rows), None)
            if first is not None:
                numbers = first.column("call_no")[0].as_py()
                function(batch_id, numbers, (b.drop_columns(["call_no"]) for b in chain([first], batches)))
            yield pa.record_batch([pa.array([1])], ["done"])

        with undelivered(batch, batch_id, f"{checkpoint}/delivered") as fresh:
            numbered = fresh.withColumn("call_no", F.pmod(F.xxhash64(*RECORD_ID), F.lit(calls)).cast("int"))
            (numbered.repartitionById(calls, "call_no").sortWithinPartitions(*RECORD_ID)
             .mapInArrow(call, "done long").write.format("noop").mode("overwrite").save())

    return _start(records, "call_function", checkpoint, trigger, run)


def ingest(events: DataFrame, out_dir: str, checkpoint: str, run_id: int = 0,
           trigger: dict | None = None, small: bool = False) -> StreamingQuery:
    """Land events unchanged in a table, tagged with the run and the batch that wrote them.

    ``small`` is for streams of many small batches (see ``write_small_batch``).
    """
    write = write_small_batch if small else write_batch

    def run(batch: DataFrame, batch_id: int) -> None:
        write(batch.withColumn("run_id", F.lit(run_id)), out_dir, batch_id)

    return _start(events, "ingest", checkpoint, trigger, run)


def land_events(events: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land events as files in a folder that other streams read; a batch's files appear together and once."""
    return _start(events, "land_events", checkpoint, trigger, format="parquet", path=folder)


def land_files(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land the lines of finished files with their line numbers from 1; a batch holds whole files.

    Numbers come from counts per block of a file, so that one huge file is numbered by many tasks.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            numbered = row_index_in_group(batch, ["file"], "position", "line_no")
            write_batch(numbered.withColumn("line_no", F.col("line_no") + 1), out_dir, batch_id)
        finally:
            batch.unpersist()

    return _start(lines, "land_files", checkpoint, trigger, run)


def interval_counts_stream(events: DataFrame, counts_dir: str, checkpoint: str, seconds: int,
                           audit_dir: str | None = None, show: bool = False, trigger: dict | None = None,
                           name: str = "interval_counts") -> StreamingQuery:
    """Per-batch partial counts per arrival interval, written exactly once.

    Each batch writes its (interval, n) pairs to ``counts_dir/batch_id=<n>``;
    late events add to intervals already reported.  ``read_interval_report``
    turns the partials into the report with idle intervals filled.  With
    ``audit_dir`` a trace of every event is written beside it, and with ``show``
    each batch prints the message of its newest intervals.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        if audit_dir:
            batch.persist(StorageLevel.MEMORY_AND_DISK)
        counts = (batch.where(F.col("ingest_ts").isNotNull())
                  .groupBy(interval_index("ingest_ts", seconds).alias("k")).agg(F.count(F.lit(1)).alias("n"))).persist()
        try:
            write_batch(counts, counts_dir, batch_id)
            if show:
                counts.orderBy(F.desc("k")).select(interval_start(F.col("k"), seconds).alias("interval_start"),
                                                   count_message("n").alias("message")).show(truncate=False)
            if audit_dir:
                write_batch(ev.audit_entries(batch), audit_dir, batch_id)
        finally:
            counts.unpersist()
            batch.unpersist()

    return _start(events, name, checkpoint, trigger, run)


def read_interval_report(spark, counts_dir: str, seconds: int, label: str = "flume") -> DataFrame:
    """The interval report from the partial counts: one row per interval from
    the first to the last, idle ones with n = 0, and the report message."""
    partial = read_output(spark, counts_dir, "k long, n long").groupBy("k").agg(F.sum("n").alias("n"))
    filled = fill_index_gaps(partial, [], "k", "n")
    return filled.select(interval_start(F.col("k"), seconds).alias("interval_start"), "n",
                         count_message("n", label).alias("message"))


def batch_counts(events: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """The row count of every micro-batch (never accumulated), one row per batch."""

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(pa.table({"n": [batch.count()]}), out_dir, batch_id)

    return _start(events, "batch_counts", checkpoint, trigger, run)


def batch_preview(events: DataFrame, out_dir: str, checkpoint: str, n: int = 10, show: bool = True,
                  trigger: dict | None = None) -> StreamingQuery:
    """Print (and keep) the first ``n`` events of each batch by arrival time, body."""

    def run(batch: DataFrame, batch_id: int) -> None:
        order = [F.col("ingest_ts").asc_nulls_last(), F.col("body").asc()]
        # at most n rows remain, which have to come here to be printed
        head = batch.select("ingest_ts", "body").orderBy(*order).limit(n).toArrow()
        if show:
            print(f"Batch {batch_id}:", *(f"{i} | {at} | {body[:60]!r}" for i, (at, body) in
                                          enumerate(zip(*(c.to_pylist() for c in head.columns)), 1)), sep="\n")
        ranks = pa.array(range(1, len(head) + 1), pa.int32())
        write_batch(head.append_column("rank", ranks), out_dir, batch_id)

    return _start(events, "batch_preview", checkpoint, trigger, run)


def dedupe_events(events: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Deliver each distinct event once; copies in later batches are dropped, however late they come.

    Events are compared by 128 bits of hash over all their columns.
    """
    parts = ev.event_identity_cols()
    ids = {"_id1": F.xxhash64(*parts), "_id2": F.xxhash64(F.lit(1), *parts)}
    hour = F.floor(F.unix_micros("ingest_ts") / 3_600_000_000)

    def run(batch: DataFrame, batch_id: int) -> None:
        with undelivered(batch, batch_id, f"{checkpoint}/delivered", list(ids), [F.col("endpoint"), hour]) as fresh:
            write_batch(fresh.select(*ev.EVENT_COLS), out_dir, batch_id)

    return _start(events.withColumns(ids), "dedupe_events", checkpoint, trigger, run)


def quarantine_payloads(records: DataFrame, clean_dir: str, quarantine_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Split records into clean ones and a quarantine of malformed payloads."""

    def run(batch: DataFrame, batch_id: int) -> None:
        with undelivered(batch, batch_id, f"{checkpoint}/delivered") as fresh:
            bad = F.col("value").isNotNull() & ~is_utf8("value")
            write_batch(fresh.where(~bad), clean_dir, batch_id)
            write_batch(fresh.where(bad).select("topic", "partition", "offset", "value", "timestamp"),
                        quarantine_dir, batch_id)

    return _start(records, "quarantine_payloads", checkpoint, trigger, run)


def positions_table(commits: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each group's current position per topic partition up to date.

    Every batch merges its commits over the previous batch's snapshot and
    writes the next snapshot to ``table_dir/batch_id=<n>``; the newest snapshot
    is the table (``read_positions``).  The merge keeps the newest commit
    whatever the arrival order, so a replayed batch rewrites the same snapshot.
    Only the first batch starts without a snapshot; later ones fail if theirs is gone.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        merged = latest_positions(batch)
        if batch_id > 0:
            previous = batch.sparkSession.read.parquet(batch_path(table_dir, batch_id - 1))
            merged = merge_positions(previous, batch)
        write_batch(merged, table_dir, batch_id)

    return _start(commits, "positions_table", checkpoint, trigger, run)


def read_positions(spark, table_dir: str) -> DataFrame:
    """The newest positions snapshot."""
    snaps = spark.read.parquet(table_dir)
    newest = snaps.agg(F.max("batch_id")).first()[0]
    return snaps.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def windowed_counts(events: DataFrame, out_dir: str, checkpoint: str, window: str = "1 minute",
                    delay: str = "10 minutes", trigger: dict | None = None,
                    name: str = "windowed_counts") -> StreamingQuery:
    """Events per arrival-time window of one endpoint's stream, without rows later than the watermark.

    Window state lives in the checkpoint, in one partition, since the watermark leaves few windows open.  Each batch writes the new counts of the
    windows that it changed, so ``read_windowed_counts`` also has the windows that
    are still open.  An endpoint's delay is judged by its own events: run one query
    per endpoint.
    """
    counted = (events.where(F.col("ingest_ts").isNotNull()).withWatermark("ingest_ts", delay)
               .groupBy("endpoint", F.window("ingest_ts", window).alias("w")).agg(F.count(F.lit(1)).alias("n"))
               .select("endpoint", F.col("w.start").alias("window_start"), "n"))

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    # With support for chained aggregations, Spark would drop late rows by the watermark of the batch before.
    with settings(events.sparkSession, {"spark.sql.streaming.statefulOperator.allowMultiple": "false",
                                        "spark.sql.shuffle.partitions": "1"}):
        return _start(counted, name, checkpoint, trigger, run, outputMode="update")


def read_windowed_counts(spark, out_dir: str) -> DataFrame:
    """The newest count of every window; counts only grow, so it is the largest."""
    written = read_output(spark, out_dir, "endpoint string, window_start timestamp, n long")
    return written.groupBy("endpoint", "window_start").agg(F.max("n").alias("n"))


def live_interval_counts(events: DataFrame, heartbeat: DataFrame, out_dir: str, checkpoint: str,
                         interval: str = "10 seconds") -> StreamingQuery:
    """Events that arrived since the last trigger, reported on every trigger.

    Structured Streaming runs no batch when its sources are idle; merging a
    heartbeat stream (``spark.readStream.format("rate")``) makes every trigger
    run, and its rows are excluded from the count, so idle triggers report 0.
    """
    tagged = union_all([
        events.select(F.lit(False).alias("_beat")),
        heartbeat.select(F.lit(True).alias("_beat")),
    ])

    def run(batch: DataFrame, batch_id: int) -> None:
        row = batch.agg(F.count_if(~F.col("_beat")).alias("n"))
        out = row.select(F.lit(batch_id).cast("long").alias("batch_id"), F.current_timestamp().alias("reported_at"),
                         "n", count_message("n").alias("message"))
        write_batch(out, out_dir, batch_id)

    return _start(tagged, "live_interval_counts", checkpoint, {"processingTime": interval}, run)


def live_intervals(events: DataFrame, heartbeat: DataFrame, out_dir: str, checkpoint: str, seconds: int = 10,
                   delay: str = "10 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Each arrival interval once, as soon as it has closed, idle ones with n = 0.

    A heartbeat (``spark.readStream.format("rate")``) puts a row that counts nothing into every
    interval and moves the clock on, so an idle stream reports too.  An interval closes
    when ``delay`` has passed since its end; events that land later are left out.  Arrival times must not lie
    in the future, since they would close the intervals before them.
    """
    ticks = union_all([events.select("ingest_ts", F.lit(1).alias("one")),
                       heartbeat.select(F.col("timestamp").alias("ingest_ts"), F.lit(0).alias("one"))])
    closed = (ticks.withWatermark("ingest_ts", delay).groupBy(F.window("ingest_ts", f"{seconds} seconds").alias("w"))
              .agg(F.sum("one").alias("n")).select(F.col("w.start").alias("interval_start"), "n", count_message("n").alias("message")))

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    return _start(closed, "live_intervals", checkpoint, trigger, run)
