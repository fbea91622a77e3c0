"""Toxicity scores by weak supervision.

Single words are weak evidence, and reviewed labels are few.  So many voters
are made first: words and word beginnings that reviewed toxic texts use far
more often than clean ones.  A generative label model then estimates, without
looking at the labels again, how often each voter fires on toxic and on clean
texts; voters that fire together beyond chance share one vote.  Its posterior
labels train a linear classifier over the voters, which scores whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.llm.flatbytes import SpanHasher, flatten, slices, word_spans
from streamloom.llm.linear import bounded_sample, fit_logistic, sigmoid
from streamloom.llm.near_duplicates import join_sets, shingle_sets
from streamloom.session import ship_package
from streamloom.sources.tables import read_table

#: Bytes of letters, digits and all non-ASCII characters, in lower-cased text.
IS_WORD = np.array([b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 for b in range(256)])
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
STEM_BYTES = (4, 5, 6)


def word_keys(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words, then of all word beginnings of each stem length, with the index of their text."""
    start, stop, text = word_spans(data, bounds, IS_WORD)
    hasher = SpanHasher(data)
    yield hasher.spans(start, stop), text
    for n in STEM_BYTES:
        long = stop - start > n
        yield hasher.spans(start[long], start[long] + n) + np.uint64(n), text[long]


class Voters:
    """Finds which of a sorted list of word and stem hashes occur in each text."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self._maybe = np.zeros(1 << 16, bool)
        self._maybe[self.keys & np.uint64(0xFFFF)] = True

    def votes(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, voter) pairs, sorted."""
        found = [np.zeros(0, np.int64)]
        for key, text in word_keys(data, bounds):
            some = np.flatnonzero(self._maybe[key & np.uint64(0xFFFF)])
            at = np.searchsorted(self.keys, key[some])
            hit = self.keys[np.minimum(at, len(self.keys) - 1)] == key[some]
            found.append(text[some[hit]] * len(self.keys) + at[hit])
        pairs = np.unique(np.concatenate(found))
        return pairs // len(self.keys), pairs % len(self.keys)


def near_copies(texts: pa.ChunkedArray) -> np.ndarray:
    """The group of near copies that each text belongs to."""
    return join_sets(*shingle_sets(texts, 5), 80)


def count_texts(clean: DataFrame, voters: Voters) -> tuple[np.ndarray, int]:
    """How many texts hold each voter, and how many there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(voters.keys) + 1, np.int64)  # the last counts all texts
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                held[:-1] += np.bincount(voters.votes(*flatten(part.column("text")))[1], minlength=len(voters.keys))
                held[-1] += part.num_rows
        some = np.flatnonzero(held)
        yield pa.record_batch([pa.array(some), pa.array(held[some])], ["voter", "n"])

    sums = clean.select("text").mapInArrow(count, "voter long, n long").groupBy("voter").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(voters.keys) + 1, np.int64)
    held[sums["voter"].to_numpy()] = sums["n"].to_numpy()
    return held[:-1], int(held[-1])


def find_voters(toxic: DataFrame, clean: DataFrame, min_texts: int, min_lift: float, max_voters: int) -> np.ndarray:
    """Keys that at least min_texts toxic texts hold, and these min_lift times as often as clean ones.

    ``toxic`` has text and group.  The texts of a group of near copies count as
    one, or the words of a few copies of one text would vote.  No share of all
    toxic texts is asked for, since words of a less common language can't have it.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                group = part.column("group").to_numpy()
                for key, text in word_keys(*flatten(part.column("text"))):
                    both = np.unique(np.rec.fromarrays([group[text], key], names="group,key"))
                    yield pa.record_batch([pa.array(both["key"].view(np.int64)), pa.array(both["group"])], ["key", "group"])

    common = (
        toxic.mapInArrow(keys, "key long, group long").groupBy("key").agg(F.count_distinct("group").alias("bad"))
        .where(F.col("bad") >= min_texts).toArrow()
    )
    key = common["key"].to_numpy().view(np.uint64)
    if not len(key):
        return key
    order = np.argsort(key)
    key, bad = key[order], common["bad"].to_numpy()[order]
    good, n_clean = count_texts(clean, Voters(key))
    n_toxic = toxic.select("group").distinct().count()
    lifted = np.flatnonzero((bad / n_toxic) / ((good + 0.5) / n_clean) >= min_lift)
    best = np.lexsort((key[lifted], good[lifted], -bad[lifted]))[:max_voters]
    return key[lifted[best]]


def shared_votes(fired: np.ndarray, limit: float = 0.8) -> np.ndarray:
    """Weight of each voter: one over the number of voters correlated with it above the limit, itself included."""
    centred = fired - fired.mean(0)
    spread = np.sqrt((centred**2).sum(0)) + 1e-9
    return 1 / ((centred.T @ centred) / np.outer(spread, spread) > limit).sum(0).clip(1)


def label_model(fired: np.ndarray, prior: float, steps: int = 50) -> np.ndarray:
    """Chance that each text is toxic, from votes alone, by expectation maximisation.

    Each voter has its own rate of firing on toxic and on clean texts.  A voter
    that doesn't fire abstains, and none may count as a vote for clean; that
    vote is cast once, where all voters are silent.
    """
    weight = np.append(shared_votes(fired), 1)
    votes = np.column_stack([fired, ~fired.any(1)])
    chance = np.where(votes[:, -1], 0.05, 0.9)
    for _ in range(steps):
        on_toxic = (chance @ votes + 0.5) / (chance.sum() + 1)
        on_clean = ((1 - chance) @ votes + 0.05) / ((1 - chance).sum() + 1)
        chance = sigmoid(votes @ (weight * np.log(on_toxic / on_clean)) + np.log(prior / (1 - prior)))
    return chance


class ToxicityModel:
    """A linear classifier over which voters fire and how many."""

    def __init__(self, voters: Voters, texts: pa.ChunkedArray, prior: float):
        self.voters = voters
        fired, done = np.zeros((len(texts), len(voters.keys))), 0
        for part in slices(pa.record_batch([texts.combine_chunks()], ["text"]), "text", 1 << 20):
            text, voter = voters.votes(*flatten(part.column("text")))
            fired[done + text, voter] = 1
            done += part.num_rows
        x = np.column_stack([fired, *self._totals(fired.sum(1))])
        self.weights, self.bias = fit_logistic(x, label_model(fired, prior))

    @staticmethod
    def _totals(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether any voter fires, and how many up to four."""
        return np.minimum(n, 1.0), np.minimum(n, 4.0)

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        n = len(bounds) - 1
        text, voter = self.voters.votes(data, bounds)
        some, many = self._totals(np.bincount(text, minlength=n))
        margin = np.bincount(text, self.weights[voter], n) + self.weights[-2] * some + self.weights[-1] * many
        return sigmoid(margin + self.bias)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, per_class: int = 2000, min_texts: int = 4,
                         min_lift: float = 50.0, max_voters: int = 1000) -> ToxicityModel | None:
    """Build the model from at most ``per_class`` whole texts of each class; None without both toxic and clean texts.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1).  Rows without a
    text or label teach nothing.  The samples are drawn from the labels alone, and
    are small enough to go to the texts.  How often clean texts hold a word is
    counted in more of them: among few, even a word that none holds could not
    show min_lift with min_texts toxic texts.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("long").alias("toxic"))

    def sample(rows: DataFrame, size: int) -> DataFrame:
        chosen = bounded_sample(rows, F.col("toxic"), size, "doc_id").select("doc_id", "toxic")
        texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        return texts.select(F.lower("text").alias("text"), "toxic").dropDuplicates(["text"])

    rows = sample(known, per_class).toArrow()  # bounded by per_class
    toxic = rows.filter(pc.equal(rows["toxic"], 1)).select(["text"])
    if toxic.num_rows in (0, rows.num_rows):
        return None
    toxic = docs.sparkSession.createDataFrame(toxic.append_column("group", pa.array(near_copies(toxic["text"]))))
    clean = sample(known.where("toxic = 0"), math.ceil(per_class * min_lift / min_texts))
    voters = Voters(find_voters(toxic, clean, min_texts, min_lift, max_voters))
    return ToxicityModel(voters, rows["text"], float(np.mean(rows["toxic"].to_numpy())))


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel | None) -> Column:
    """Column with the chance, 0 to 1, that a text is toxic; null and empty texts score as texts without any word.

    Without a model, since nothing was labelled, nothing is known to be toxic and all texts score 0.
    """
    if model is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [shared.value.score(*flatten(p.column("text")))
                 for p in slices(pa.record_batch([column], ["text"]), "text", 4 << 20)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(F.lower(text))


def document_toxicity(spark: SparkSession, base_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document; one third of the ids is held out from learning, to measure accuracy."""
    ship_package(spark)
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, base_dir, "labels").select("doc_id", "toxic")
    model = train_toxicity_model(docs.where(~held_out), labels.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), toxicity(spark, F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
