"""Byte-level BPE encoding of a corpus, and decoding.

Natural text repeats its words, so encoding every word where it stands does
the same work again and again.  Here the pieces of all texts are shuffled by
content: each distinct piece of the corpus is encoded once, in one place, and its
token ids travel back to the positions where the piece stands.

Positions are kept per block of texts: a block numbers its distinct pieces and
writes its texts as sequences of these numbers, so a frequent word crosses the
network once for each block and not once for each use.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.llm.flatbytes import flatten, slices
from streamloom.llm.presplit import PATTERN, pieces
from streamloom.session import ship_package
from streamloom.sources.tables import read_table

BLOCK_BYTES = 32 << 20
#: A task encodes a piece once for as long as it remembers it.
REMEMBERED_PIECES = 1 << 19


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def vocabulary_file(tokenizer_dir: str | None = None) -> str:
    """The rank file for many languages in a folder of vocabularies, by default that in TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Parts of a partition with about BLOCK_BYTES of text, each with a key made from its texts, their bounds and ids.

    Blocks with one key have the same content, so it does not matter whose pieces are looked up.
    """
    for batch in batches:
        for part in slices(batch, "text", BLOCK_BYTES):
            key = xxhash.xxh64()
            for column in (*flatten(part.column("text")), part.column("doc_id").fill_null(-1).to_numpy()):
                key.update(np.ascontiguousarray(column))
            yield int(np.uint64(key.intdigest()).astype(np.int64)), part


class Numbers(dict):
    """Numbers pieces in order of first sight."""

    def __missing__(self, piece: str) -> int:
        self[piece] = n = len(self)
        return n


def number_pieces(part: pa.RecordBatch, numbers: Numbers) -> Iterator[np.ndarray]:
    """Each text of a block as a sequence of the numbers of its pieces."""
    for text in part.column("text"):
        own = pieces(text.as_py() or "")
        yield np.fromiter(map(numbers.__getitem__, own), np.uint32, len(own))


def distinct_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key, part in blocks(batches):
        numbers = Numbers()
        for _ in number_pieces(part, numbers):
            pass
        n = len(numbers)
        yield pa.record_batch(
            [pa.array(list(numbers), pa.string()), pa.array(np.full(n, key)), pa.array(np.arange(n, dtype=np.int32))],
            ["piece", "block", "n"])
        pa.default_memory_pool().release_unused()


def piece_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block; the bytes of the numbers are laid out by place, which packs them to a third."""
    for key, part in blocks(batches):
        texts = list(number_pieces(part, Numbers()))
        planes = np.concatenate(texts).view(np.uint8).reshape(-1, 4).T
        packed = zstandard.compress(np.ascontiguousarray(planes), 3)
        yield pa.RecordBatch.from_pylist(
            [{"block": key, "doc_ids": part.column("doc_id").to_pylist(), "lengths": [len(t) for t in texts], "numbers": packed}],
            pa.schema({"block": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int32()), "numbers": pa.binary()}))
        del texts, planes, packed
        pa.default_memory_pool().release_unused()


def reassemble(sequences: pa.Table, found: pa.Table, packed: type) -> pa.Table:
    """Token ids of the texts of one block, by position; packed is the number type in which the pieces found hold theirs.

    A block that is stored twice has two sequences, and each of its pieces twice.
    """
    _, in_order = np.unique(found["n"].to_numpy(), return_index=True)
    ids = found["ids"].combine_chunks() if found.num_rows else pa.array([], pa.binary())
    token = np.frombuffer(ids.buffers()[2] or b"", packed)
    bounds = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset : ids.offset + len(ids) + 1] // token.itemsize
    start, size = bounds[:-1][in_order], np.diff(bounds)[in_order]
    out = []
    for row in sequences.to_pylist():
        planes = np.frombuffer(zstandard.decompress(row["numbers"]), np.uint8).reshape(4, -1)
        number = np.ascontiguousarray(planes.T).view(np.uint32).ravel()
        del planes
        ends = np.append(0, np.cumsum(size[number], dtype=np.int64))
        texts = ends[np.append(0, np.cumsum(row["lengths"]))]
        tokens = np.empty(ends[-1], np.int32)
        for a in range(0, len(number), 1 << 19):  # in parts, to keep the index arrays small
            own = number[a : a + (1 << 19)]
            first, last = ends[a], ends[a + len(own)]
            at = np.arange(first, last) + np.repeat(start[own] - ends[a : a + len(own)], size[own])
            tokens[first:last] = token[at]
        out.append(pa.table([
            pa.array(row["doc_ids"], pa.int64()), pa.ListArray.from_arrays(pa.array(texts, pa.int32()), pa.array(tokens))], ["doc_id", "ids"]))
    schema = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})
    return pa.Table.from_batches([b for t in out for b in t.cast(schema).to_batches(max_chunksize=512)], schema)  # small messages


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id and ids, the token ids of each text of ``docs`` (doc_id, text); a null text has none.

    The texts are read twice, once for the distinct pieces and once for their
    order, so ``docs`` must give the same rows in the same order both times: a
    stored or checkpointed table.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)  # a vocabulary has a fixed size

    packed = np.uint16 if max(ranks.values()) < 1 << 16 else np.uint32

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        known: dict[str, bytes] = {}
        for batch in batches:
            ids = []
            if len(known) > REMEMBERED_PIECES:
                known.clear()
            for piece in batch.column("piece").to_pylist():
                if (found := known.get(piece)) is None:
                    known[piece] = found = np.array(encoding.encode_ordinary(piece), packed).tobytes()
                ids.append(found)
            yield pa.record_batch([batch.column("block"), batch.column("n"), pa.array(ids, pa.binary())], ["block", "n", "ids"])

    texts = docs.select("doc_id", "text")
    encoded = (
        texts.mapInArrow(distinct_pieces, "piece string, block long, n int")
        .repartition("piece")
        .mapInArrow(encode_pieces, "block long, n int, ids binary")
    )
    sequences = texts.mapInArrow(piece_sequences, "block long, doc_ids array<long>, lengths array<int>, numbers binary")
    return sequences.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(
        lambda own, found: reassemble(own, found, packed), "doc_id long, ids array<int>")


def decode(spark: SparkSession, ids: Column, ranks: dict[bytes, int]) -> Column:
    """Column with the bytes of each list of token ids, looked up in the table of tokens that every executor holds."""
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    shared = spark.sparkContext.broadcast(pa.array(table, pa.binary()))

    @F.arrow_udf("binary")
    def join(column: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        tokens = shared.value.take(column.flatten())
        bounds = np.append(0, np.cumsum(column.value_lengths().fill_null(0).to_numpy()))
        _, offsets, data = tokens.buffers()
        cuts = np.frombuffer(offsets, np.int32)[: len(tokens) + 1][bounds] if len(tokens) else bounds.astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(np.ascontiguousarray(cuts)), data])

    return join(ids)


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    ship_package(spark)
    ranks = read_ranks(vocabulary_file(tokenizer_dir))
    return encode(read_table(spark, base_dir, "documents"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(spark, F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )
