"""Benchmark decontamination: find and cut passages of test items in training texts.

Each shard of documents gets an FM-index over its words.  All test phrases are
searched in it at once, from their last word to their first, with ranks from a
wavelet tree; sampled suffix positions then tell where the matches are.  A phrase
can only occur where test words stand side by side, so the index covers just
those stretches of a shard, and its size follows the suspicious text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamloom.llm.flatbytes import flatten, slices, word_spans
from streamloom.session import ship_package
from streamloom.sources.tables import read_table

SHARD_BYTES = 24 << 20
#: Letters in lower case, digits and the bytes of non-ASCII characters; all else separates words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))
_IS_WORD = np.frombuffer(_FOLD, np.uint8) != 32
SPANS = "array<struct<first:int,stop:int>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


class WaveletTree:
    """Counts how often a symbol occurs before any position, in one step for each bit of the alphabet."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            zeros_before = np.append(0, np.cumsum(~ones))
            self.levels.append((bit, zeros_before))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for bit, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            position = np.where(one, zeros[-1] + position - zeros[position], zeros[position])
        return position - start


class FMIndex:
    """Index of a sequence of symbols; 0 ends a stretch, and no match crosses it."""

    def __init__(self, text: np.ndarray, step: int = 8):
        n = len(text)
        ends = text == 0
        # each end is a symbol of its own, so suffixes differ at the end of their stretch at the latest
        rank = np.where(ends, np.cumsum(ends) - 1, text + ends.sum())
        width = 1
        while True:
            after = np.append(rank[width:], np.full(min(width, n), -1))
            key = rank * (rank.max() + 2) + after + 1
            order = np.argsort(key, kind="stable")
            new = np.append(0, np.cumsum(np.diff(key[order]) != 0))
            rank = np.empty(n, np.int64)
            rank[order] = new
            if new[-1] == n - 1:
                break
            width *= 2
        self.before = text[order - 1]
        self.bits = max(1, int(text.max()).bit_length())
        self.tree = WaveletTree(self.before, self.bits)
        self.first = np.append(0, np.cumsum(np.bincount(text, minlength=1 << self.bits)))
        # positions are kept for every step-th suffix and where a stretch starts
        self.sampled = (order % step == 0) | (self.before == 0)
        self.sample_row = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase and position of every match; phrases are rows, aligned to the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before))
        alive = np.arange(len(phrases))
        for k in range(1, phrases.shape[1] + 1):
            alive = alive[(high[alive] > low[alive])]
            go = alive[lengths[alive] >= k]
            symbol = phrases[go, -k]
            known = symbol < 1 << self.bits
            high[go[~known]] = low[go[~known]]
            go, symbol = go[known], symbol[known]
            low[go] = self.first[symbol] + self.tree.rank(symbol, low[go])
            high[go] = self.first[symbol] + self.tree.rank(symbol, high[go])
        size = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), size)
        row = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
        return phrase, self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Position of each suffix: walk back to a sampled one."""
        row, steps = row.copy(), np.zeros(len(row), np.int64)
        walking = np.flatnonzero(~self.sampled[row])
        while len(walking):
            symbol = self.before[row[walking]]
            row[walking] = self.first[symbol] + self.tree.rank(symbol, row[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[row[walking]]]
        return self.samples[self.sample_row[row]] + steps


class Phrases:
    """The windows of ``width`` words of all test items; a shorter item is one window."""

    def __init__(self, items: list[tuple[int | None, str | None]], width: int):
        self.symbols: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set] = {}
        for item, text in items:
            words = [self.symbols.setdefault(w, len(self.symbols) + 1) for w in words_of((text or "").encode())]
            for i in range(max(1, len(words) - width + 1) if words else 0):
                windows.setdefault(tuple(words[i : i + width]), set()).add(item)
        self.items = [sorted(i for i in found if i is not None) for found in windows.values()]
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.rows = np.zeros((len(windows), width), np.int64)
        for row, window in zip(self.rows, windows):
            row[width - len(window) :] = window


def search_shard(texts: pa.Array, phrases: Phrases) -> Iterator[tuple[int, list[dict], list[int]]]:
    """For each text: its number of words, the merged word spans that match, and the items they come from."""
    counts, symbols = np.zeros(len(texts), np.int64), []
    for i, text in enumerate(texts.cast(pa.binary())):
        words = words_of(text.as_py() or b"")
        counts[i] = len(words)
        symbols.append(np.fromiter(map(phrases.symbols.get, words, [0] * len(words)), np.int64, len(words)))
        symbols.append(np.zeros(1, np.int64))
    stream = np.concatenate(symbols) if symbols else np.zeros(0, np.int64)
    starts = np.append(0, np.cumsum(counts + 1))
    hit, found = np.zeros(len(stream) + 1, np.int64), [set() for _ in texts]
    # stretches of test words that are long enough to hold a phrase, each with its end
    inside = np.concatenate([[0], (stream > 0).astype(np.int8), [0]])
    first, stop = np.flatnonzero(np.diff(inside) == 1), np.flatnonzero(np.diff(inside) == -1)
    long = stop - first >= (phrases.lengths.min() if len(phrases.lengths) else np.inf)
    size = stop[long] - first[long] + 1
    at = np.arange(size.sum()) + np.repeat(first[long] - np.cumsum(size) + size, size)
    if len(at):
        phrase, place = FMIndex(stream[at]).search(phrases.rows, phrases.lengths)
        place = at[place]
        np.add.at(hit, place, 1)
        np.add.at(hit, place + phrases.lengths[phrase], -1)
        text = np.searchsorted(starts, place, "right") - 1
        for pair in np.unique(text * len(phrases.items) + phrase):
            found[pair // len(phrases.items)].update(phrases.items[pair % len(phrases.items)])
    edges = np.diff(np.concatenate([[0], np.cumsum(hit) > 0]).astype(np.int8))
    first, stop = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    bounds = np.searchsorted(first, starts)
    for i, n in enumerate(counts):
        own = slice(bounds[i], bounds[i + 1])
        spans = [{"first": a, "stop": b} for a, b in zip((first[own] - starts[i]).tolist(), (stop[own] - starts[i]).tolist())]
        yield int(n), spans, sorted(found[i])


def _merged(spans: Column) -> Column:
    """Sorted spans with overlapping and touching ones joined."""
    def add(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["stop"], s["stop"]).alias("stop"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["stop"] >= s["first"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(s)))
    return F.aggregate(F.array_sort(spans), F.array().cast(SPANS), add)


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 10, max_block_bytes: int = 8 << 20) -> DataFrame:
    """doc_id, n_words, spans and items for each doc_id of ``docs`` (doc_id, text).

    ``spans`` are the stretches of words that match a window of ``width`` words
    of an item, merged; ``items`` the ids of those items.  The test items go to
    every shard in blocks of at most ``max_block_bytes`` of text, however many
    there are.  Null texts have no words.  Ids may be whole numbers or strings.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text")
    doc_type, item_type = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    id_type = pa.string() if item_type == "string" else pa.int64()
    n_blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / max_block_bytes)

    def search(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block)
        phrases = spark.sparkContext.broadcast(Phrases([tuple(row) for row in own.collect()], width))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text", SHARD_BYTES):
                    n_words, spans, found = zip(*search_shard(part.column("text"), phrases.value))
                    yield pa.record_batch([
                        part.column("doc_id"), pa.array(n_words, pa.int64()),
                        pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("stop", pa.int32())]))),
                        pa.array(found, pa.list_(id_type))], ["doc_id", "n_words", "spans", "items"])

        return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
            run, f"doc_id {doc_type}, n_words long, spans {SPANS}, items array<{'string' if item_type == 'string' else 'long'}>")

    found = search(0)
    for block in range(1, n_blocks):
        found = found.unionByName(search(block))
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), _merged(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))


@F.arrow_udf(T.StringType())
def cut_words(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without the given spans of words and what stands between them; null spans cut nothing."""
    out = []
    for t, own in zip(text, spans):
        own = own.as_py()
        if own:
            data, bounds = flatten(pa.array([t.as_py()]))
            start, stop, _ = word_spans(data, bounds, _IS_WORD)
            cuts = [0, *(x for s in own for x in (start[s["first"]], stop[s["stop"] - 1])), len(data)]
            t = pa.scalar(b"".join(data[a:b].tobytes() for a, b in zip(cuts[::2], cuts[1::2])).decode())
        out.append(t.as_py())
    return pa.array(out, pa.string())


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document stand in a benchmark item, and in which items."""
    ship_package(spark)
    found = find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
