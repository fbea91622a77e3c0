"""Find and collapse passages of a text that repeat with a fixed period, such as a stuck generator's output.

A run is a longest stretch of words in which words one period apart are the same.
Runs are read off the maximal pairs of a text: equal passages at two places that
go on differently to the left and to the right.  If such a pair lies closer
together than its passage is long, the stretch that both cover is a run already; it
need not be extended.

Suffixes are sorted by doubling the compared length, for all texts of a batch at once.
After four doublings most positions are unique and drop out, since a run of
24 words repeats at least 16.  For the rest, the intervals of common prefixes are
joined from the deepest up.  An interval keeps its places in text order, classed by
the word to their left.  The pair that gives a run lies side by side in that
order, so only neighbours of different class are looked at.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamloom.llm.flatbytes import slices
from streamloom.llm.words import NOT_SPACE, words_of

BATCH_BYTES = 1 << 20


def ranks_by_length(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For passages of 1, 2, 4, ... symbols: the rank of the passage at each place, and the places that aren't unique.

    Equal passages have equal ranks, and ranks are in the order of the passages.
    """
    _, number, held = np.unique(symbols, return_inverse=True, return_counts=True)
    rank, again = (np.cumsum(held) - held)[number], np.flatnonzero(held[number] > 1)
    length = 1
    while True:
        yield rank, again
        if not len(again):
            return
        beyond = again + length
        second = np.where(beyond < len(rank), rank[np.minimum(beyond, len(rank) - 1)], -1)
        order = np.lexsort((second, rank[again]))
        place, first, second = again[order], rank[again][order], second[order]
        old = np.append(True, first[1:] != first[:-1])
        new = old | np.append(True, second[1:] != second[:-1])
        at = np.arange(len(order))
        rank = rank.copy()
        rank[place] = first + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(old, at, 0))
        alone = new & np.append(new[1:], True)
        again = np.sort(place[~alone])
        length *= 2


def repeated_suffixes(symbols: np.ndarray, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in suffix order, and the symbols that each shares with the place before it.

    Only places whose first ``floor`` symbols, rounded down to a power of two, come twice.
    """
    levels, kept = [], np.zeros(0, np.int64)
    for rank, again in ranks_by_length(symbols):
        if 1 << len(levels) <= floor:
            kept = again
        levels.append(rank)
    kept = kept[np.argsort(levels[-1][kept])]
    shared = np.zeros(len(kept), np.int64)
    a, b = kept[:-1].copy(), kept[1:].copy()
    for k in range(len(levels) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(a, b) < len(symbols))
        same = inside[levels[k][a[inside]] == levels[k][b[inside]]]
        a[same] += 1 << k
        b[same] += 1 << k
    shared[1:] = a - kept[:-1]
    return kept, shared


def runs_in(symbols: np.ndarray, text: np.ndarray, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run, in order; ``text`` says which text a symbol belongs to."""
    if not len(symbols):
        return []
    own = symbols + text * (int(symbols.max()) + 1)  # texts have no symbols in common
    floor = max(1, min_length - min_length // min_periods)  # a run repeats all but one period
    order, shared = repeated_suffixes(own, floor)
    left = np.append(-1, np.where(text[1:] == text[:-1], own[:-1], -1)).tolist()
    found: dict[tuple[int, int], int] = {}

    def join(below: list[int], above: list[int], depth: int) -> list[int]:
        """One interval of two that share ``depth`` symbols; notes the runs that pairs between them make."""
        few, many = (below, above) if len(below) < len(above) else (above, below)
        for p in few:
            k = bisect_left(many, p)
            for q in many[max(k - 1, 0) : k + 1]:
                period = abs(p - q)
                length = depth + period
                if left[p] != left[q] and length >= min_length and length >= min_periods * period:
                    stretch = min(p, q), length
                    found[stretch] = min(period, found.get(stretch, period))
        if len(few) > 8:
            many += few
            many.sort()
        else:
            for p in few:
                insort(many, p)
        return many

    intervals: list[list[int]] = []
    depths: list[int] = []  # what each interval shares with the one before it
    for p, depth in zip([*order.tolist(), -1], [*shared.tolist(), 0]):
        while len(depths) > 1 and depths[-1] > depth:
            above, d = intervals.pop(), depths.pop()
            intervals[-1] = join(intervals[-1], above, d)
        if depth < floor:
            intervals, depths = [], []
        intervals.append([p])
        depths.append(depth)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapse_runs(docs: DataFrame, min_length: int = 24, min_periods: int = 3) -> DataFrame:
    """doc_id, n_words, the ``runs`` of each text, and ``text`` with only the first period of every run.

    A run (start, length, period) counts words from 0; it has at least ``min_length`` words and
    ``min_periods`` periods.  Words are what white space separates, compared as they are, and
    the new text has one space between them.  Null and empty texts have no words and no runs.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                words, text = words_of(part.column("text"), NOT_SPACE)
                runs = runs_in(words.dictionary_encode().indices.to_numpy().astype(np.int64), text, min_length, min_periods)
                start, length, period = np.array(runs, np.int64).reshape(-1, 3).T
                repeats = np.zeros(len(words) + 1, np.int64)
                np.add.at(repeats, start + period, 1)
                np.add.at(repeats, start + length, -1)
                stays = np.cumsum(repeats[:-1]) == 0
                n = np.bincount(text, minlength=part.num_rows)
                before = np.cumsum(n) - n
                fields = [pa.array(v) for v in (start - before[text[start]], length, period)]
                row = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
                left = pa.LargeListArray.from_arrays(_bounds(text[stays], part.num_rows), words.filter(pa.array(stays)))
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(n), pa.ListArray.from_arrays(_bounds(text[start], part.num_rows).astype(np.int32), row),
                     pc.binary_join(left, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, text string")


def _bounds(owner: np.ndarray, n: int) -> np.ndarray:
    return np.searchsorted(owner, np.arange(n + 1))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with most periods, and digests of all runs and of the collapsed text."""
    def ahead(a, b):  # more periods, compared without rounding; runs come in order, so the first of equals stays
        return b["length"] * a["period"] > a["length"] * b["period"]

    runs = F.col("runs")
    top = F.reduce(runs, runs[0], lambda a, b: F.when(ahead(a, b), b).otherwise(a))
    listed = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (
        collapse_runs(docs)
        .withColumn("top", F.when(F.size(runs) > 0, top))
        .select("doc_id", F.size(runs).cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
                F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
    )
