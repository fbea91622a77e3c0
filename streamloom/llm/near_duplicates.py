"""Exact similarity join of documents by word shingles, as groups of linked documents.

Two documents link if their sets of four-word shingles have a Jaccard similarity
of 0.85 or more.  The join runs in three steps, none of which drops a link:

1. Candidates.  Equal sets are one set from here on.  Similar sets share most of
   any fixed part of all shingles, so a part of them, chosen by hash (a fifth
   for 85 %), is enough to see who can have a partner; among those, rare shingles are looked at
   first, and common passages hardly ever bring documents together.
2. Families.  Documents that share such a rare shingle form a family.  In a large corpus
   chance hits chain documents without a partner into one huge family, so more
   shingles of a large family are looked at before its texts are compared.
3. The join itself, within each family.  Its index lists are ordered by set
   size, so the part of a list with sets too small to match is skipped.  The
   overlaps of a set with all others follow from those of the similar set
   before it: only the lists of shingles in which the two differ are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamloom.llm.flatbytes import mix, slices
from streamloom.llm.words import NOT_SPACE, words_of
from streamloom.operators.components import connected_components
from streamloom.session import checkpointed, ship_package
from streamloom.sources.tables import read_table

BATCH_BYTES = 1 << 20
BLOCK_SHINGLES = 500_000
#: Share of all shingles that is sampled, as a multiple of the share that a similar set may lack.
#: At 1, any shared shingle would make a family.
SAMPLED = 4 / 3
#: The same for large families, in which a set must share two thirds of its sample to stay.
SAMPLED_CLOSELY = 3


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts, by text and hash, and the n + 1 bounds of the texts.

    A text with fewer words than ``width`` has its whole word sequence as one shingle.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    parts = [_shingle_sets(p.column(0), width) for p in slices(pa.record_batch([texts], ["text"]), "text", BATCH_BYTES)]
    sizes = [np.zeros(1, np.int64), *(np.diff(bounds) for _, bounds in parts)]
    return np.concatenate([np.zeros(0, np.uint64), *(s for s, _ in parts)]), np.cumsum(np.concatenate(sizes))


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words, text = words_of(texts, NOT_SPACE, lower=True)
    distinct = words.dictionary_encode()
    word = np.array([xxhash.xxh64_intdigest(w) for w in distinct.dictionary.to_pylist()], np.uint64)[distinct.indices.to_numpy()]
    n_words = np.bincount(text, minlength=len(texts))
    first = np.cumsum(n_words) - n_words
    room = np.minimum(n_words, width)[text]  # words of the shingle that starts at a word
    at = np.flatnonzero(np.arange(len(word)) - first[text] <= n_words[text] - room)
    room, text = room[at], text[at]
    shingle = room.astype(np.uint64)
    for k in range(width):
        if (room > k).all():
            shingle = mix(shingle * np.uint64(31) + word[at + k])
        else:
            more = room > k
            shingle[more] = mix(shingle[more] * np.uint64(31) + word[at[more] + k])
    # one sort by text, then hash: the text's number takes the place of the hash's last bits
    bits = len(texts).bit_length()
    order = np.argsort(text.astype(np.uint64) << np.uint64(64 - bits) | shingle >> np.uint64(bits))
    shingle, text = shingle[order], text[order]
    new = np.ones(len(order), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    return shingle[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
    return (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _fingerprints(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _totals(mix(shingles + np.uint64(1)), bounds), _totals(mix(shingles * np.uint64(3)), bounds)


def set_sizes(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, the size of its shingle set, and two fingerprints that equal sets share."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                shingles, bounds = shingle_sets(part.column("text"), width)
                f1, f2 = _fingerprints(shingles, bounds)
                yield pa.record_batch([part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(f1), pa.array(f2)],
                                      ["doc_id", "n", "f1", "f2"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, n long, f1 long, f2 long")


def sampled_shingles(docs: DataFrame, width: int, percent: int, sampled: float = SAMPLED) -> DataFrame:
    """shingle, doc_id, spare and n for the shingles with the smallest hashes; of equal sets in a batch, for one.

    A set of n shingles has at most ``allowed`` = n - ceil(n * percent / 100) that a similar set lacks.
    So of its s sampled shingles, any allowed + 1 hold one of the partner's; spare is allowed + 1 - s.
    Sets with too few sampled shingles take their allowed + 1 smallest, and all of these count.
    """
    limit = np.uint64(min(sampled * (100 - percent) / 100, 0.999) * 2**64)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                shingles, bounds = shingle_sets(part.column("text"), width)
                ids = part.column("doc_id").to_numpy()
                n = np.diff(bounds)
                order = np.lexsort((ids, *_fingerprints(shingles, bounds)))
                f1, f2 = (f[order] for f in _fingerprints(shingles, bounds))
                repeats = np.append(False, (np.diff(f1) == 0) & (np.diff(f2) == 0))
                n_own = np.where(np.isin(np.arange(len(n)), order[repeats]), 0, n)
                allowed = n - -(-n * percent // 100)
                owner = np.repeat(np.arange(len(n)), n)
                place = np.arange(len(shingles)) - bounds[owner]
                low = np.bincount(owner[shingles < limit], minlength=len(n))
                taken = np.minimum(np.maximum(low, allowed + 1), n_own)
                spare = np.where(low > allowed, allowed + 1 - low, 1 << 30)
                keep = place < taken[owner]
                yield pa.record_batch(
                    [pa.array(shingles[keep].view(np.int64)), pa.array(ids[owner[keep]]), pa.array(spare[owner[keep]].astype(np.int32)),
                     pa.array(n[owner[keep]].astype(np.int32))], ["shingle", "doc_id", "spare", "n"])

    return docs.select("doc_id", "text").mapInArrow(sample, "shingle long, doc_id long, spare int, n int")


def families(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id and family for every document of ``sets`` that may have a partner among them."""
    # counted in a window, since a join with the counts would sample and shuffle all texts twice
    shared = sampled_shingles(docs, width, percent).select(
        "shingle", "doc_id", "spare", F.count("*").over(Window.partitionBy("shingle")).alias("df")).where("df > 1")
    rare = checkpointed(_looked_at(shared).select("shingle", "doc_id").join(sets, "doc_id", "left_semi"))
    first = rare.groupBy("shingle").agg(F.min("doc_id").alias("b"))
    return _chained(rare.join(first, "shingle"))


def close_families(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Like ``families``, from a larger sample, and only among sets (doc_id, n) of similar size.

    Sizes fall into classes so wide that linked sets lie in one class or in two neighbouring ones.
    A shingle that no other set in reach holds can't be shared with a partner.
    """
    size = F.floor(F.log("n") / max(math.log(100 / percent) * (1 + 1e-9), 1e-3))
    held = sampled_shingles(docs.join(sets, "doc_id", "left_semi"), width, percent, SAMPLED_CLOSELY).select(
        "shingle", size.alias("size"), "doc_id", "spare")
    same = Window.partitionBy("shingle")
    by_size = same.orderBy("size")  # if any set is in reach, so is the one before or after
    shared = held.select("*", F.count("*").over(same).alias("df"), F.lag("size").over(by_size).alias("smaller"),
                         F.lead("size").over(by_size).alias("larger")).where("size - smaller < 2 or larger - size < 2")
    rare = checkpointed(_looked_at(shared).select("shingle", "size", "doc_id"))
    first = rare.groupBy("shingle", "size").agg(F.min("doc_id").alias("b")).select(
        "shingle", F.explode(F.array("size", F.col("size") + 1)).alias("size"), "b")
    return _chained(rare.join(first, ["shingle", "size"]))


def _looked_at(shared: DataFrame) -> DataFrame:
    """Of each document's shared shingles (shingle, doc_id, spare, df) the rarest, as many as it takes to meet any partner.

    All documents must rank their shingles alike, so df may depend on the shingle only.
    """
    own = Window.partitionBy("doc_id")
    return (shared.withColumn("rank", F.row_number().over(own.orderBy("df", "shingle")))
            .withColumn("looked_at", F.col("spare") + F.count("*").over(own)).where("rank <= looked_at"))


def _chained(pairs: DataFrame) -> DataFrame:
    linked = connected_components(pairs.select(F.col("doc_id").alias("a"), "b"))
    return linked.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))


class Groups:
    """Union-find over positions; the smallest position names its group."""

    def __init__(self, n: int):
        self.above = list(range(n))

    def find(self, i: int) -> int:
        while self.above[i] != i:
            self.above[i] = i = self.above[self.above[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.above[max(i, j)] = min(i, j)


def join_sets(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set of those that links of at least ``percent`` similarity lead to."""
    n = np.diff(bounds)
    by_size = np.argsort(n, kind="stable")
    size = n[by_size]
    _, number, held = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = held > 1  # a shingle of one set tells nothing about others
    number = np.where(shared, np.cumsum(shared) - 1, -1)[number]
    sets = [own[own >= 0] for own in (number[bounds[i] : bounds[i + 1]] for i in by_size)]
    position = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
    order = np.argsort(np.concatenate([number[:0], *sets]), kind="stable")
    lists = np.split(position[order], np.cumsum(held[shared])[:-1])
    groups, overlap, before = Groups(len(n)), np.zeros(len(n), np.int64), np.zeros(0, np.int64)
    smallest = np.searchsorted(size, -(-size * percent // 100))  # sets before it are too small to match

    def holders(shingle: np.ndarray, skip: int) -> np.ndarray:
        own = [lists[s] for s in shingle]
        if skip:
            own = [x[x.searchsorted(skip) :] if x[0] < skip else x for x in own]
        return np.bincount(np.concatenate(own), minlength=len(n)) if own else 0

    for i, own in enumerate(sets):
        lost, gained = np.setdiff1d(before, own, True), np.setdiff1d(own, before, True)
        if len(lost) + len(gained) < len(own):
            overlap = overlap + holders(gained, smallest[i]) - holders(lost, smallest[i])
        else:
            overlap = holders(own, smallest[i]) + np.zeros(len(n), np.int64)
        before = own
        c = overlap[smallest[i] : i]
        for j in np.flatnonzero((100 * c >= percent * (size[i] + size[smallest[i] : i] - c)) & (c > 0)) + smallest[i]:
            groups.join(by_size[i], by_size[j])
    return np.array([groups.find(i) for i in range(len(n))], np.int64)


def _blocks(member: DataFrame, sizes: DataFrame) -> DataFrame:
    """The number of blocks in which each family is joined."""
    return member.join(sizes.select("doc_id", "n"), "doc_id").groupBy("family").agg(
        F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))


def duplicate_groups(docs: DataFrame, percent: int = 85, width: int = 4) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to, for each row of ``docs``.

    ``docs`` (doc_id, text) is a stored or checkpointed table; it is read more
    than once.  Texts without a word have no shingles and no links, and rows
    without an id are left out.  A family of
    more than BLOCK_SHINGLES shingles is joined in pairs of blocks by as many tasks.
    """
    docs = docs.where("doc_id is not null")
    sizes = checkpointed(set_sizes(docs, width))
    copies = sizes.where("n > 0").groupBy("f1", "f2").agg(F.min("doc_id").alias("first_id"))
    sets = copies.select(F.col("first_id").alias("doc_id"))
    member = checkpointed(families(docs, sets, width, percent))
    blocks = _blocks(member, sizes)
    large = checkpointed(member.join(blocks.where("blocks > 1"), "family", "left_semi").select("doc_id").join(
        sizes.select("doc_id", "n"), "doc_id").distinct())
    if not large.isEmpty():
        docs = checkpointed(docs.select("doc_id", "text").join(member, "doc_id", "left_semi"))  # no other text is needed again
        close = close_families(docs, large, width, percent)
        member = checkpointed(member.join(blocks.where("blocks = 1"), "family", "left_semi").select("doc_id", "family").union(close))
        blocks = _blocks(member, sizes)
    mine = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = member.join(blocks, "family").select(
        "doc_id", "family", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    texts = docs.select("doc_id", "text").join(dealt, "doc_id").select(
        "doc_id", "text", "family", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"))

    def join(part: pa.Table) -> pa.Table:
        part = part.sort_by("doc_id")
        ids = part["doc_id"].to_numpy()
        first = join_sets(*shingle_sets(part["text"], width), percent)
        return pa.table({"a": ids, "b": ids[first]})

    links = texts.groupBy("family", "low", "high").applyInArrow(join, "a long, b long")
    linked = connected_components(links)
    groups = copies.join(linked, F.col("first_id") == F.col("node"), "left").select(
        "f1", "f2", F.coalesce("component", "first_id").alias("component_id"))
    return sizes.join(groups, ["f1", "f2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    ship_package(spark)
    return duplicate_groups(read_table(spark, base_dir, "documents"))
