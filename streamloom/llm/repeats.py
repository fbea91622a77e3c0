"""Removal of long repeated passages, byte by byte, across a whole corpus.

A byte goes if it lies in a string of 100 bytes that also starts earlier in the
corpus.  Suffix arrays find such strings, but one array can't hold a corpus, so
texts are cut into stretches whose repeats meet in the same shard:

1. Every 100-byte string has an anchor, its 32 bytes with the smallest hash.
   Starts with the same anchor form a stretch, and stretches are shuffled by anchor.
2. Stretches whose anchor occurs once can't repeat.  A stretch that is equal, byte
   for byte, to an earlier one repeats wholly.
3. Where different stretches share an anchor, as around the edges of passages and in
   near copies, the shard sorts their suffixes.  Neighbours in the suffix array
   with a common prefix of 100 bytes are repeats, and the earliest of them stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamloom.llm.flatbytes import SpanHasher, flatten, mix, slices
from streamloom.llm.suffixes import common_prefixes, suffix_array
from streamloom.session import checkpointed, ship_package
from streamloom.sources.tables import read_table

LENGTH = 100
ANCHOR = 32
BATCH_BYTES = 1 << 20
SHARD_BYTES = 1 << 20
STRETCH = "key long, content long, doc_id long, start int, n int"
STRETCH_NAMES = ["key", "content", "doc_id", "start", "n"]

_POSITION_BITS = 23


def anchors(hashes: np.ndarray) -> np.ndarray:
    """For the string at each start, the position of its smallest anchor hash, the first of equal ones."""
    width, piece, out = LENGTH - ANCHOR + 1, (1 << _POSITION_BITS) - LENGTH, [np.zeros(0, np.int64)]
    low = np.uint64((1 << _POSITION_BITS) - 1)
    for a in range(0, len(hashes) - width + 1, piece):
        own = hashes[a : a + piece + width - 1]
        least = own & ~low | np.arange(len(own), dtype=np.uint64)
        span = 1
        while span < width:
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        out.append((least & low).astype(np.int64) + a)
    return np.concatenate(out)


def elsewhere(edge: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which members of sorted groups lie at another place than the first of their group; edge marks the firsts."""
    first = np.maximum.accumulate(np.where(edge, np.arange(len(edge)), 0))
    return (doc != doc[first]) | (start != start[first])


def find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of all texts: anchor hash, content hash, place and number of starts.

    Of equal stretches in a batch only the first is looked at further, so a very
    common passage is sent once for each batch.  The others are repeats (n is
    negative), and go anywhere.
    """
    for batch in batches:
        for part in slices(batch, "text", BATCH_BYTES):
            part = part.take(pa.compute.sort_indices(part.column("doc_id")))
            data, bounds = flatten(part.column("text"))
            if len(data) < LENGTH:
                continue
            hasher = SpanHasher(data)
            hashes = hasher.windows(ANCHOR)
            anchor = anchors(hashes)
            text = np.repeat(np.arange(part.num_rows), np.diff(bounds))
            whole = text[: len(anchor)] == text[LENGTH - 1 :]
            edge = np.append(True, (np.diff(anchor) != 0) | (whole[1:] != whole[:-1]) | (text[1 : len(anchor)] != text[: len(anchor) - 1]))
            start = np.flatnonzero(edge)
            n = np.diff(np.append(start, len(anchor)))
            start, n = start[whole[start]], n[whole[start]]
            key, content = hashes[anchor[start]], hasher.spans(start, start + n + LENGTH - 1)
            ids, own = part.column("doc_id").to_numpy(), text[start]
            order = np.lexsort((content, key))  # stable: equal stretches stay in order of place
            edge = np.append(True, (np.diff(content[order]) != 0) | (np.diff(key[order]) != 0))[: len(order)]
            repeats = np.zeros(len(start), bool)
            repeats[order] = elsewhere(edge, ids[own[order]], start[order] - bounds[own[order]])
            key = np.where(repeats, mix(key + start.astype(np.uint64)), key)
            yield pa.record_batch([
                pa.array(key.view(np.int64)), pa.array(content.view(np.int64)), pa.array(ids[own]),
                pa.array((start - bounds[own]).astype(np.int32)), pa.array(np.where(repeats, -n, n).astype(np.int32))], STRETCH_NAMES)


def compare_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the stretches with the anchors of one partition: repeats (n negative), and firsts that others may overlap."""
    table = pa.Table.from_batches(list(batches), pa.schema(list(zip(STRETCH_NAMES, (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32())))))
    key, content, doc, start, n = (table[c].to_numpy() for c in STRETCH_NAMES)
    known = n < 0
    order = np.lexsort((start, doc, content, key, known))
    order = order[: len(n) - known.sum()]
    key_edge = np.append(True, np.diff(key[order]) != 0)[: len(order)]
    edge = key_edge | np.append(True, np.diff(content[order]) != 0)[: len(order)]
    repeats = order[elsewhere(edge, doc[order], start[order])]
    first = order[edge]
    group = np.cumsum(key_edge)[edge] - 1
    mixed = first[np.bincount(group)[group] > 1] if len(first) else first
    n = n.copy()
    n[repeats] *= -1
    rows = np.concatenate([np.flatnonzero(known), repeats, mixed])
    yield pa.record_batch([pa.array(c[rows]) for c in (key, doc, start, n)], ["key", "doc_id", "start", "n"])


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def cut_out(text: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
    """The bytes of each stretch: n strings of LENGTH bytes, from its first start on."""
    data, bounds = flatten(text)
    owner = np.repeat(np.arange(len(text)), starts.value_lengths().to_numpy())
    first = bounds[owner] + starts.flatten().to_numpy()
    cut = pa.array([data[a:b].tobytes() for a, b in zip(first, first + sizes.flatten().to_numpy() + LENGTH - 1)], pa.binary())
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(starts.value_lengths().to_numpy())).astype(np.int32), cut)


def repeated_starts(stretches: pa.Table) -> pa.Table:
    """Sort the suffixes of stretches, and return the runs of starts whose string has an earlier place."""
    n, start, doc = (stretches[c].to_numpy().astype(np.int64) for c in ("n", "start", "doc_id"))
    data, bounds = flatten(stretches["bytes"])
    # the bytes of each stretch as symbols 2-257, then 1 as its end, and 0 as the end of all
    text = np.insert(data.astype(np.int16) + 2, bounds[1:], 1)
    text = np.append(text, 0).astype(np.int16)
    at = bounds[:-1] + np.arange(len(n))
    order = suffix_array(text)
    group = np.cumsum(common_prefixes(text, order, LENGTH)[order] < LENGTH)
    string = np.empty(len(text), np.int64)
    string[order] = group
    own = np.repeat(np.arange(len(n)), n)
    offset = np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n)
    string, place = string[at[own] + offset], start[own] + offset
    by = np.lexsort((place, doc[own], string))
    repeats = np.zeros(len(own), bool)
    repeats[by] = elsewhere(np.append(True, np.diff(string[by]) != 0)[: len(by)], doc[own[by]], place[by])
    edge = np.flatnonzero(np.append(True, (np.diff(own) != 0) | (repeats[1:] != repeats[:-1]))[: len(own)])
    size = np.diff(np.append(edge, len(own)))
    edge, size = edge[repeats[edge]], size[repeats[edge]]
    return pa.table([pa.array(doc[own[edge]]), pa.array(place[edge].astype(np.int32)), pa.array(size.astype(np.int32))], ["doc_id", "start", "n"])


def sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix arrays over a partition sorted by anchor, each over whole anchors and about SHARD_BYTES."""
    held: list[pa.RecordBatch] = []

    def run(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield from repeated_starts(pa.Table.from_batches(rows)).to_batches()

    for batch in batches:
        for part in slices(batch, "bytes", SHARD_BYTES):
            key = part.column("key").to_numpy()
            if held and held[-1].column("key")[-1].as_py() != key[0]:
                yield from run(held)
                held = []
            elif held:
                same = int(np.searchsorted(key != key[0], True)) if (key != key[0]).any() else len(key)
                held.append(part.slice(0, same))
                if same == len(key):
                    continue
                yield from run(held)
                held, part, key = [], part.slice(same), key[same:]
            last = int(np.flatnonzero(key != key[-1])[-1]) + 1 if (key != key[-1]).any() else 0
            yield from run([part.slice(0, last)] if last else [])
            held = [part.slice(last)]
    yield from run(held)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, start and n: runs of n starts of strings of LENGTH bytes that also start earlier in the corpus.

    ``docs`` (doc_id, text) is ordered by its ids.  Texts are compared as UTF-8
    bytes; strings never cross documents.  A row that is stored twice counts once,
    and rows without an id are left out.
    """
    docs = docs.where("doc_id is not null")
    compared = checkpointed(
        docs.select("doc_id", "text").mapInArrow(find_stretches, STRETCH).repartition("key")
        .mapInArrow(compare_stretches, "key long, doc_id long, start int, n int"))
    mixed = compared.where("n > 0").distinct().groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "n")).alias("own"))
    mixed = docs.select("doc_id", "text").join(mixed, "doc_id").select(
        "doc_id", F.explode(F.arrays_zip("own", cut_out("text", "own.start", "own.n").alias("bytes"))).alias("stretch"))
    mixed = mixed.select("doc_id", "stretch.own.*", "stretch.bytes")
    sorted_out = mixed.repartition("key").sortWithinPartitions("key").mapInArrow(sort_shards, "doc_id long, start int, n int")
    return compared.where("n < 0").select("doc_id", "start", (-F.col("n")).alias("n")).union(sorted_out)


@F.arrow_udf(T.StructType([
    T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())]))
def remove(text: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
    """The bytes of each text that no repeated string covers, and how many bytes and runs go."""
    kept, removed, spans = [], [], []
    for t, first, n in zip(text.cast(pa.binary()), starts, sizes):
        data = t.as_py() or b""
        cuts = [0]
        if first.is_valid:
            first, n = first.values.to_numpy(), n.values.to_numpy()
            order = np.argsort(first)
            first, stop = first[order], np.maximum.accumulate((first + n + LENGTH - 1)[order])
            new = np.append(True, first[1:] > stop[:-1])
            cuts += np.stack([first[new], stop[np.append(new[1:], True)]], 1).ravel().tolist()
        cuts.append(len(data))
        kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
        removed.append(len(data) - len(kept[-1]))
        spans.append(len(cuts) // 2 - 1)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["kept", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, text, and ``left``: the bytes kept, n_removed and n_spans (runs removed).

    Texts are shuffled by document once: both joins with them read the same exchange.
    """
    docs = docs.where("doc_id is not null")
    passages = repeated_passages(docs).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("sizes"))
    return docs.select("doc_id", "text").join(passages, "doc_id", "left").select(
        "doc_id", "text", remove("text", "starts", "sizes").alias("left"))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages that stand earlier in the corpus."""
    ship_package(spark)
    return without_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "left.n_removed", "left.n_spans",
        F.sha2("left.kept", 256).alias("kept_sha256"),
    )
