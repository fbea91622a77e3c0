"""Lines of followed log files, rebuilt from the raw writes.

A file (one ``file_id``) is the concatenation of its writes at their byte
positions; writes cut lines, and even characters, anywhere.  Concatenating a
whole file into one row would put an unbounded file in one task, so instead:

1. every write is split at line terminators (LF, CRLF, lone CR), treating its
   bytes as ISO-8859-1 so that string functions see one character per byte;
2. the neighbouring writes (previous last byte, next first byte and time) are
   found by equi-joins on ``position = other.position + length`` -- writes
   tile the file, so these keys are unique and never skewed;
3. a blocked prefix sum of terminator counts gives each piece its line number;
4. lines wholly inside one write are emitted directly, and only pieces of
   lines that cross a write boundary are shuffled and concatenated.

A CRLF split across two writes is one terminator; a CR at the very end of the
content ends a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamloom.functions.text import decode_utf8
from streamloom.operators.ordered import prefix_sum_before

LATIN1 = "ISO-8859-1"
TERMINATOR = "\r\n|\r|\n"
# byte-position block for the prefix sum over writes: 1 MiB of file per block
WRITE_BLOCK = 1 << 20


def distinct_writes(appends: DataFrame) -> DataFrame:
    """Each write once (a write captured twice has one ``append_id``)."""
    return appends.dropDuplicates(["append_id"])


def _split_writes(appends: DataFrame) -> DataFrame:
    w = distinct_writes(appends.where(F.octet_length("data") > 0)).select(
        "path", "file_id", "position", "written_at",
        F.decode("data", LATIN1).alias("t"), F.octet_length("data").alias("len"))
    edges = w.select("file_id", "position", "len", "written_at",
                     F.substring("t", 1, 1).alias("first_ch"), F.substring("t", -1, 1).alias("last_ch"))
    prev = edges.select("file_id", (F.col("position") + F.col("len")).alias("position"),
                        F.col("last_ch").alias("prev_last"))
    nxt = edges.select(F.col("file_id").alias("_nf"), F.col("position").alias("_np"),
                       F.col("first_ch").alias("next_first"), F.col("written_at").alias("next_ts"))
    j = (w.join(prev, ["file_id", "position"], "left")
         .join(nxt, (F.col("file_id") == F.col("_nf")) & (F.col("_np") == F.col("position") + F.col("len")), "left")
         .drop("_nf", "_np"))
    # an LF that completes a CR ending the previous write is part of that terminator
    skip_lf = (F.col("prev_last") == "\r") & F.col("t").startswith("\n")
    t2 = F.when(skip_lf, F.expr("substring(t, 2)")).otherwise(F.col("t"))
    hole = F.raise_error(F.concat(F.lit("no write ends at position "), F.col("position"), F.lit(" of file "), F.col("file_id")))
    starts_line = F.when((F.col("position") > 0) & F.col("prev_last").isNull(), hole.cast("boolean")).otherwise(
        (F.col("position") == 0) | F.col("prev_last").isin("\n", "\r"))
    split_crlf = t2.endswith("\r") & (F.col("next_first") == "\n")
    return j.select(
        "path", "file_id", "position", "len", "written_at", "next_ts",
        F.split(t2, TERMINATOR, -1).alias("segs"), starts_line.alias("starts_line"), split_crlf.alias("split_crlf"))


def line_pieces(appends: DataFrame) -> DataFrame:
    """Per write: its segments between terminators, with line numbers.

    Columns: path, file_id, position, written_at, next_ts, split_crlf, segs,
    k (terminators in the write), before (terminators in earlier writes).
    """
    s = _split_writes(appends).withColumn("k", F.size("segs") - 1)
    return prefix_sum_before(s, ["file_id"], "position", "k", "before", WRITE_BLOCK)


def file_lines(appends: DataFrame, terminated_only: bool) -> DataFrame:
    """One row per line: path, file_id, line_no (from 1), body bytes, ingest_ts.

    ``ingest_ts`` is the time of the write holding the line's last terminator
    byte.  With ``terminated_only`` an unterminated last line is held back;
    otherwise it is a line when non-empty.
    """
    p = line_pieces(appends)
    seg = p.select("path", "file_id", "position", "written_at", "next_ts", "split_crlf", "k", "before", "starts_line",
                   F.posexplode("segs").alias("j", "text"))
    terminated_here = F.col("j") < F.col("k")
    term_ts = F.when(terminated_here & (F.col("j") == F.col("k") - 1) & F.col("split_crlf"), F.col("next_ts")) \
        .when(terminated_here, F.col("written_at"))
    seg = seg.select("path", "file_id", "position", "text", term_ts.alias("term_ts"),
                     (F.col("before") + F.col("j")).alias("line_idx"),
                     (terminated_here & ((F.col("j") > 0) | F.col("starts_line"))).alias("whole"))
    whole = seg.where("whole").select("path", "file_id", "line_idx", "text", "term_ts")
    parts = (seg.where(~F.col("whole"))
             .groupBy("path", "file_id", "line_idx")
             .agg(F.array_sort(F.collect_list(F.struct("position", "text"))).alias("_p"), F.max("term_ts").alias("term_ts"))
             .select("path", "file_id", "line_idx", F.array_join(F.col("_p.text"), "").alias("text"), "term_ts"))
    lines = whole.unionByName(parts)
    keep = F.col("term_ts").isNotNull() if terminated_only else (F.col("term_ts").isNotNull() | (F.length("text") > 0))
    return lines.where(keep).select("path", "file_id", (F.col("line_idx") + 1).alias("line_no"),
                                    F.encode("text", LATIN1).alias("body"), F.col("term_ts").alias("ingest_ts"))


def decoded_lines(appends: DataFrame, terminated_only: bool) -> DataFrame:
    """Lines decoded as UTF-8 (a character split across writes decodes whole)."""
    return file_lines(appends, terminated_only).select("path", "file_id", "line_no", decode_utf8("body").alias("line"))


def resume_positions(appends: DataFrame) -> DataFrame:
    """Per file: size, the byte offset after the last terminator, and the
    number of complete lines before it -- where a restarted follower resumes."""
    p = line_pieces(appends)
    last_len = F.length(F.element_at("segs", -1))
    term_end = F.col("position") + F.col("len") - last_len + F.when(F.col("split_crlf"), 1).otherwise(0)
    return (p.groupBy("path", "file_id").agg(
        F.sum("len").cast("long").alias("size"),
        F.coalesce(F.max(F.when(F.col("k") > 0, term_end)), F.lit(0)).cast("long").alias("resume_position"),
        F.sum("k").cast("long").alias("n_lines"))
        .select("path", "file_id", "size", "resume_position", "n_lines"))
