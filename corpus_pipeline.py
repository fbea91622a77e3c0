"""From raw documents to token ids: the stages of corpus preparation, in order.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame.  ``docs`` is what the
stage before it wrote; ``sf_dir`` is the folder with the other tables.  All but
the last return the columns of ``documents``.

A document without an id can't be told from others, so every stage leaves it out.
A row that is stored twice is judged like one and stays twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.llm import bpe
from streamloom.llm.decontaminate import cut_words, find_leaks
from streamloom.llm.line_dedup import keep_bitmaps, kept_text
from streamloom.llm.near_duplicates import duplicate_groups
from streamloom.llm.quality import quality_verdicts
from streamloom.session import fresh_dir, ship_package
from streamloom.sources.tables import read_table


def _with_text(docs: DataFrame, changes: DataFrame, text: Callable[[Column, Column], Column]) -> DataFrame:
    """docs with a new text, made from the old one and the document's row of ``changes`` or null, and n_chars to match."""
    change = "change"
    while change in map(str.lower, docs.columns):
        change += "_"
    changes = changes.select("doc_id", F.struct("*").alias(change))
    out = docs.where("doc_id is not null").join(changes, "doc_id", "left").withColumn("text", text(F.col("text"), F.col(change)))
    return out.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule or come from a host of junk."""
    return docs.join(quality_verdicts(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents of which nothing stays."""
    kept = _with_text(docs, keep_bitmaps(docs), lambda text, change: kept_text(text, change["keep"]))
    return kept.where(F.col("text").rlike(r"\S"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies (80 % of their five-word shingles are shared), keep the document with the smallest id."""
    ship_package(spark)
    return docs.join(duplicate_groups(docs, percent=80, width=5).where("component_id = doc_id"), "doc_id",
                     "left_semi").select(docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    ship_package(spark)
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).where("size(spans) > 0").select("doc_id", "spans")
    return _with_text(docs, leaks, lambda text, change: cut_words(text, change["spans"]))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    ship_package(spark)
    ranks = bpe.read_ranks(bpe.vocabulary_file())
    docs = docs.where("doc_id is not null")
    return bpe.encode(docs, ranks).withColumn("text", bpe.decode(spark, F.col("ids"), ranks).cast("string"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontaminate),
    ("encoding", encode),
]


def results(spark: SparkSession, sf_dir: str, stages=STAGES) -> Iterator[tuple[str, DataFrame]]:
    """Apply stages to ``documents``; each one's result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for name, stage in stages:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        yield name, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages."""
    *_, (_, docs) = results(spark, sf_dir)
    return docs


def source_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each stage of cleaning removed from each source, to see what a crawl is worth.

    One row per source and stage that still had documents of it: documents and characters before the stage, and
    how many of them it removed.  Documents without a source are a source of their own.
    """
    def sizes(docs: DataFrame, step: int, name: str, after: bool) -> DataFrame:
        n, chars = F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))
        found = docs.groupBy("source").agg(n.alias("n"), chars.alias("chars"))
        return found.select("source", F.lit(step).alias("step"), F.lit(name).alias("stage"), F.lit(after).alias("after"), "n", "chars")

    before, parts = read_table(spark, sf_dir, "documents"), []
    for step, (name, docs) in enumerate(results(spark, sf_dir, STAGES[:-1]), 1):
        parts += [sizes(before, step, name, False), sizes(docs, step, name, True)]
        before = docs

    def total(column: str, after: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("after") == after, F.col(column))), F.lit(0))

    return reduce(DataFrame.union, parts).groupBy("source", "step", "stage").agg(
        total("n", False).alias("n_docs"), (total("n", False) - total("n", True)).alias("docs_removed"),
        total("chars", False).alias("n_chars"), (total("chars", False) - total("chars", True)).alias("chars_removed"))
