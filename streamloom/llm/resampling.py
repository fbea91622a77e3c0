"""Draw the documents of a corpus that look most like a target collection.

Importance resampling: the words (or short runs of words) of corpus and target are
hashed into a fixed number of buckets.  A bucket that is more frequent in the target
than in the corpus speaks for a document, and a document's weight is the mean over
its features.  Adding Gumbel noise to the weights and taking the highest scores
draws without replacement, in proportion to the exponential of the weights.

Buckets are CRC-32 checksums.  The distinct features of a batch are grouped by length,
each group is a matrix with one feature a row, and all checksums of a group move on
column by column.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamloom.llm.flatbytes import slices
from streamloom.llm.words import ALPHANUMERIC, words_of
from streamloom.session import checkpointed, ship_package
from streamloom.sources.tables import read_table

BATCH_BYTES = 4 << 20
#: Longer features are so rare that a matrix would have one row; they are hashed one by one.
MOST_COLUMNS = 64


def _crc_table() -> np.ndarray:
    """The checksum's step for each byte, from its polynomial."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ 0xEDB88320, step >> 1).astype(np.uint32)
    return step


_STEP = _crc_table()


def checksums(features: pa.Array) -> np.ndarray:
    """CRC-32 of each value of a large binary array."""
    _, offsets, data = features.buffers()
    ends = np.frombuffer(offsets, np.int64)[features.offset : features.offset + len(features) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    size = np.diff(ends)
    out = np.zeros(len(features), np.uint32)
    by_size = np.argsort(size, kind="stable")
    for group in np.split(by_size, np.flatnonzero(np.diff(size[by_size])) + 1):
        if not len(group) or not size[group[0]]:
            continue
        if size[group[0]] > MOST_COLUMNS:
            out[group] = [zlib.crc32(data[ends[i] : ends[i + 1]]) for i in group]
            continue
        matrix = data[ends[group][:, None] + np.arange(size[group[0]])]
        crc = np.full(len(group), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = _STEP[(crc ^ column) & 255] ^ crc >> 8
        out[group] = ~crc
    return out


def feature_buckets(texts: pa.Array, buckets: int, run: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every feature (1 to ``run`` consecutive words), and the index of its text."""
    words, text = words_of(texts, ALPHANUMERIC, lower=True)
    bucket, owner = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for n in range(1, run + 1):
        first = np.flatnonzero(text[: len(text) - n + 1] == text[n - 1 :])
        features = words if n == 1 else pc.binary_join_element_wise(
            *(words.take(pa.array(first + k)) for k in range(n)), pa.scalar(b" ", pa.large_binary()))
        distinct = features.dictionary_encode()
        found = checksums(distinct.dictionary).astype(np.int64) % buckets
        bucket.append(found[distinct.indices.to_numpy()] if len(distinct) else found)
        owner.append(text[first])
    return np.concatenate(bucket), np.concatenate(owner)


def bucket_counts(texts: DataFrame, buckets: int = 10_000, run: int = 1) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket; only one number a bucket leaves the executors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                total += np.bincount(feature_buckets(part.column("text"), buckets, run)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, how much more frequent it is in the target, in thousandths of the natural logarithm."""
    size, own = len(corpus) + int(target.sum()), len(corpus) + int(corpus.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * own / ((s + 1.0) * size)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def feature_weights(docs: DataFrame, gains: np.ndarray, run: int = 1) -> DataFrame:
    """doc_id, n_features and weight, the mean gain of a document's features rounded down (0 without any)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                bucket, text = feature_buckets(part.column("text"), len(gains), run)
                n = np.bincount(text, minlength=part.num_rows)
                total = np.bincount(text, gains[bucket], part.num_rows).astype(np.int64)
                words = words_of(part.column("text"), ALPHANUMERIC)[1] if run > 1 else text
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(n), pa.array(total // np.maximum(n, 1)),
                     pa.array(np.bincount(words, minlength=part.num_rows))], ["doc_id", "n_features", "weight", "n_words"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_features long, weight long, n_words long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, min_words: int = 20,
             buckets: int = 10_000, run: int = 1) -> DataFrame:
    """doc_id, n_features, weight, score and rank for each row of ``docs``; rank counts the drawn rows from 1.

    ``docs`` (doc_id, text) and ``target`` (text) are stored or checkpointed tables.  Rows with at least
    ``min_words`` words take part, and ``percent`` of them are drawn.  A row that is
    stored twice takes part twice.  Rows without an id have no score and are never drawn.
    """
    weighed = feature_weights(docs, bucket_gains(bucket_counts(docs, buckets, run), bucket_counts(target, buckets, run)), run)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    takes_part = F.col("doc_id").isNotNull() & (F.col("n_words") >= min_words)
    # One distributed sort; a row's place is then its partition's start plus its place in the partition.
    placed = checkpointed(scored.withColumn("takes_part", takes_part).orderBy(F.desc("takes_part"), F.desc("score"), "doc_id")
                          .withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("takes_part").alias("m"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    everywhere = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                          F.floor(F.sum("m").over(everywhere) * percent / 100).alias("drawn"))
    rank = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.withColumn("part", part).join(F.broadcast(starts), "part").select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("takes_part") & (rank <= F.col("drawn")), rank).alias("rank"))


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of all longer documents, drawn by their likeness to the benchmark's texts; the others without a rank."""
    ship_package(spark)
    return resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
