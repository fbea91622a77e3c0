"""Line de-duplication across documents: of a line that several hold, the first document keeps it.

Only hashes of lines are shuffled.  They are range-partitioned and sorted by
document and position, and a streaming pass marks every line that an earlier
document holds.  The result is a small bitmap of kept lines for each document,
compressed to runs; texts are rebuilt from it only where they are wanted.

A very common line would put most documents into one task.  So documents are
first dealt into lanes, each lane finds its own first holder, and only those
compete in the second pass: at most one document for each lane and line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamloom.llm.expressions import let, lower_ascii
from streamloom.sources.tables import read_table

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty one is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _runs(dropped: Column, n_lines: Column) -> Column:
    """Runs of kept lines between sorted dropped positions: struct(first, lines), first counted from 0."""
    edges = F.zip_with(
        F.concat(F.array(F.lit(-1)), dropped), F.concat(dropped, F.array(n_lines)),
        lambda before, after: F.struct((before + 1).alias("first"), (after - before - 1).alias("lines")))
    return F.filter(edges, lambda run: run["lines"] > 0)


def keep_bitmaps(docs: DataFrame, min_chars: int = 10, lanes: int = 16) -> DataFrame:
    """For each document that loses lines: doc_id, n_dropped, and ``keep``, the runs of lines that stay.

    ``docs`` has doc_id and text.  A row that is stored twice counts once, and rows
    without an id lose nothing.  Lines are compared without
    white space at their ends and with A-Z in lower case; those shorter than
    ``min_chars`` always stay.  Repeats within the first document stay too.
    """
    every = lines_of(F.col("text"))
    lines = docs.where("doc_id is not null").select("doc_id", F.size(every).alias("n_lines"), every.alias("every")).select(
        "doc_id", "n_lines", F.posexplode("every").alias("position", "line"))
    key = F.trim(F.col("line"), F.lit(SPACE))
    hashed = (
        lines.where(F.length(key) >= min_chars)
        .withColumn("key", lower_ascii(key))
        .select("doc_id", "n_lines", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                F.pmod(F.xxhash64("doc_id"), F.lit(lanes)).cast("int").alias("lane"))
    )

    def repeats_earlier(rows: DataFrame) -> tuple[DataFrame, Column]:
        group = Window.partitionBy("h1", "h2", "lane").orderBy("doc_id", "position")
        return rows.repartitionByRange("h1", "h2", "lane"), F.col("doc_id") > F.first("doc_id").over(group)

    rows, repeated = repeats_earlier(hashed)
    # lane 0 now holds the first holders of all lanes; what is decided stays in a lane of its own
    rows = rows.withColumn("dropped", repeated).withColumn("lane", F.when(F.col("dropped"), F.col("lane") + 1).otherwise(0))
    rows, repeated = repeats_earlier(rows)
    return (
        rows.withColumn("dropped", F.col("dropped") | repeated)
        .where("dropped")
        .groupBy("doc_id")
        .agg(F.max("n_lines").alias("n_lines"), F.array_sort(F.collect_set("position")).alias("gone"))
        .select("doc_id", F.size("gone").cast("long").alias("n_dropped"), _runs(F.col("gone"), F.col("n_lines")).alias("keep"))
    )


def kept_text(text: Column, keep: Column) -> Column:
    """The kept lines of a text, joined again; a null bitmap keeps the text as it is."""
    rebuilt = let(lines_of(text), lambda lines: F.array_join(
        F.flatten(F.transform(keep, lambda run: F.slice(lines, run["first"] + 1, run["lines"]))), "\n"))
    return F.when(keep.isNull(), text).otherwise(rebuilt)


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, and a digest of the text that stays."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return docs.join(keep_bitmaps(docs), "doc_id", "left").select(
        "doc_id",
        F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.sha2(F.coalesce(kept_text(F.col("text"), F.col("keep")), F.lit("")), 256).alias("kept_sha256"),
    )
