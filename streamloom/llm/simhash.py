"""Groups of near copies by SimHash fingerprints.

A fingerprint has 64 bits; each says whether most of a text's shingle hashes have
it set, so texts with mostly the same shingles differ in few bits.

Fingerprints that differ in at most four bits agree in at least four of their eight
bytes.  An inverted index by byte position finds them.  Lists of a single byte
would hold a 256th of the corpus each, so a list is for three positions at once,
and enough triples are listed that any four equal bytes hold one of them.  Within a
list, the equal bytes of each pair are tallied, pairs below the guaranteed number are
passed over, and the others are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.llm.flatbytes import slices
from streamloom.llm.words import NOT_SPACE, words_of
from streamloom.operators.components import connected_components
from streamloom.session import checkpointed, ship_package
from streamloom.sources.tables import read_table

BATCH_BYTES = 1 << 20
HASHES_AT_ONCE = 1 << 16


def _fingerprints(texts: pa.Array, width: int) -> np.ndarray:
    words, text = words_of(texts, NOT_SPACE, lower=True)
    size = np.diff(np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1])
    stop = np.cumsum(size + 1) - 1  # in a copy with one space after each word
    letters = np.full(len(words) + int(size.sum()), 32, np.uint8)
    spaces = np.zeros(len(letters), bool)
    spaces[stop] = True
    letters[~spaces] = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    letters = letters.tobytes()
    n_words = np.bincount(text, minlength=len(texts))
    n = np.maximum(n_words - width + 1, np.minimum(n_words, 1))  # a short text is one shingle
    first = np.arange(n.sum()) + np.repeat(np.cumsum(n_words) - n_words - np.cumsum(n) + n, n)
    last = first + np.repeat(np.minimum(n_words, width), n) - 1
    owner = np.repeat(np.arange(len(texts)), n)
    votes = np.zeros((len(texts), 64), np.int64)
    for a in range(0, len(first), HASHES_AT_ONCE):
        part = slice(a, a + HASHES_AT_ONCE)
        spans = zip((stop[first[part]] - size[first[part]]).tolist(), stop[last[part]].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(letters[i:j], 42) for i, j in spans], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        own, starts = np.unique(owner[part], return_index=True)
        votes[own] += np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
    return np.packbits(2 * votes > n[:, None], axis=1).view(">i8").ravel().astype(np.int64)


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """doc_id and fingerprint (64 bits as a long) of each text; without words it is zero.

    A text with fewer words than ``width`` is one shingle.  A shingle's words are joined by
    one space, with A-Z in lower case, and hashed by XXH64 with seed 42; repeats count.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                yield pa.record_batch([part.column("doc_id"), pa.array(_fingerprints(part.column("text"), width))],
                                      ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, fingerprint long")


def listed_positions(equal: int) -> list[tuple[int, ...]]:
    """Sets of byte positions to list, one position smaller than ``equal``: any ``equal`` of the 8 positions hold one."""
    missing, chosen = set(combinations(range(8), equal)), []
    while missing:
        best = max(combinations(range(8), equal - 1), key=lambda c: sum(set(c) <= set(m) for m in missing))
        chosen.append(best)
        missing = {m for m in missing if not set(best) <= set(m)}
    return chosen


def link_list(values: np.ndarray, bits: int) -> np.ndarray:
    """For each fingerprint of a list, the place of the first one that links lead to.

    A fingerprint is compared only with those that no link has reached yet, so a
    list of near copies costs little more than one pass.
    """
    values = values.view(np.uint64)
    octets = values.view(np.uint8).reshape(-1, 8)
    first, left = np.arange(len(values)), np.arange(len(values))
    while len(left):
        seed, left = left[0], left[1:]
        reached = [seed]
        while reached and len(left):
            now = reached.pop()
            tally = (octets[left] == octets[now]).sum(axis=1)
            likely = np.flatnonzero(tally >= 8 - bits)
            near = likely[np.bitwise_count(values[left[likely]] ^ values[now]) <= bits]
            first[left[near]] = seed
            reached.extend(left[near])
            left = np.delete(left, near)
    return first


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a partition sorted by ``key``, cut between keys only."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        key = batch.column("key").to_numpy()
        if not len(key):
            continue
        cut = int(np.searchsorted(key, key[-1]))  # the last key may go on in the next batch
        if cut or (held and held[-1].column("key")[-1].as_py() != key[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def similar_fingerprints(prints: DataFrame, bits: int = 4) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints (id, fingerprint) that join all within ``bits`` bits.

    The links connect the same fingerprints as all pairs would, without listing them.  A list lies in
    one task with 16 bytes for each distinct fingerprint that agrees in its positions.
    """
    lists = listed_positions(8 - bits)
    masks = [reduce(lambda m, p: m | 255 << 8 * p, chosen, 0) for chosen in lists]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_lists(batches):
            key, ids, values = (table[c].to_numpy() for c in ("key", "id", "fingerprint"))
            edges = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key))
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i in np.flatnonzero(np.diff(edges) > 1):
                own = slice(edges[i], edges[i + 1])
                first = link_list(np.ascontiguousarray(values[own]), bits)
                linked = np.flatnonzero(first != np.arange(len(first)))
                a.append(ids[own][linked])
                b.append(ids[own][first[linked]])
            yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    listed = prints.select(F.explode(keys).alias("key"), "id", "fingerprint")
    return listed.repartition("key").sortWithinPartitions("key", "id").mapInArrow(link, "a long, b long")


def simhash_groups(docs: DataFrame, bits: int = 4, width: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id that links lead to, for each row of ``docs``.

    Two documents link if their fingerprints differ in at most ``bits`` bits (up to 6).  Texts without words have
    the fingerprint zero and link like any other.  Rows without an id are left out; a row
    stored twice comes out twice.
    """
    prints = checkpointed(fingerprints(docs.where("doc_id is not null"), width))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    linked = connected_components(similar_fingerprints(distinct, bits))
    groups = distinct.join(linked, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of every document in hexadecimal, and its group of near copies."""
    ship_package(spark)
    groups = simhash_groups(read_table(spark, base_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
