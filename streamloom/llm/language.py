"""Language identification in two steps: the language family, then the language within it.

Close languages share most of their letter sequences, so one flat classifier
spends its weights on telling families apart.  Here one set of linear support
vector machines chooses the family, and others, one for each pair of
languages of a family, choose within it.  All of them read the same hashed
byte sequences, so a text is scanned once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.llm.flatbytes import flatten, slices
from streamloom.llm.linear import bounded_sample, fit_svm, sigmoid
from streamloom.session import ship_package
from streamloom.sources.tables import read_table

#: Families of common languages; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sr", "uk"),
}
UNDETERMINED = "und"
BUCKETS = 4096
GRAM_BYTES = (2, 3, 4)

# Letters and the bytes of non-ASCII characters count; all else is a gap between words.
_CODE = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint32)


def gram_buckets(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each sequence length, the bucket of the sequence that starts at each byte."""
    code = _CODE[data]
    gram = code.copy()
    for n in range(2, max(GRAM_BYTES) + 1):
        gram = gram[:-1] | code[n - 1 :] << np.uint32(8 * (n - 1))
        if n in GRAM_BYTES:
            yield n, (gram * np.uint32(2654435761) + np.uint32(n)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _inside(bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last start (exclusive) of the n-byte sequences that lie wholly in each text."""
    return bounds[:-1], np.maximum(bounds[1:] - n + 1, bounds[:-1])


def gram_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Share of each bucket among the sequences of each text."""
    out = np.zeros((len(bounds) - 1, BUCKETS), np.float32)
    for n, bucket in gram_buckets(data):
        for i, (a, b) in enumerate(zip(*_inside(bounds, n))):
            out[i] += np.bincount(bucket[a:b], minlength=BUCKETS)
    return out / np.maximum(out.sum(1, keepdims=True), 1)


def gram_scores(data: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """gram_counts(...) @ weights.T without building the counts."""
    out, total = np.zeros((len(bounds) - 1, len(weights))), np.zeros(len(bounds) - 1)
    for n, bucket in gram_buckets(data):
        start, stop = _inside(bounds, n)
        some = np.flatnonzero(stop > start)
        total += stop - start
        if len(some):
            cuts = np.stack([start[some], stop[some]], 1).ravel()
            cuts = cuts[:-1] if cuts[-1] >= len(bucket) else cuts
            for k, w in enumerate(weights):
                out[some, k] += np.add.reduceat(w[bucket], cuts)[::2]
    return out / np.maximum(total, 1)[:, None]


class LanguageModel:
    """Linear machines between families and between the languages of each family."""

    def __init__(self, shares: np.ndarray, langs: np.ndarray, families: dict[str, tuple[str, ...]] = FAMILIES):
        family_of = {lang: family for family, members in families.items() for lang in members}
        self.members: dict[str, list[str]] = {}
        for lang in sorted(set(langs)):
            self.members.setdefault(family_of.get(lang, lang), []).append(lang)
        scale = 1 / np.sqrt(shares.mean(0) + 1e-5)
        family = np.array([family_of.get(lang, lang) for lang in langs])
        self.pairs: list[tuple[str, str]] = []
        weights, biases = [], []
        for labels, groups in ((family, [sorted(self.members)]), (langs, self.members.values())):
            for group in groups:
                for a, b in combinations(group, 2):
                    rows = (labels == a) | (labels == b)
                    w, bias = fit_svm(shares[rows] * scale, np.where(labels[rows] == a, 1.0, -1.0))
                    self.pairs.append((a, b))
                    weights.append(w * scale)
                    biases.append(bias)
        self.weights = np.array(weights, np.float32).reshape(-1, BUCKETS)
        self.biases = np.array(biases)

    def _best(self, names: list[str], margin: dict[tuple[str, str], np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
        """The name that wins most of its pairs (ties: by the sum of margins) and its weakest chance."""
        votes, chance = np.zeros((len(names), n)), np.ones((len(names), n))
        for (i, a), (j, b) in combinations(enumerate(names), 2):
            m = margin[a, b]
            for k, own in ((i, m), (j, -m)):
                votes[k] += (own > 0) + np.tanh(own) / (4 * len(names))
                chance[k] = np.minimum(chance[k], sigmoid(2 * own))
        best = votes.argmax(0)
        return best, chance[best, np.arange(n)]

    def predict(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(bounds) - 1
        margins = gram_scores(data, bounds, self.weights) + self.biases
        margin = {pair: margins[:, k] for k, pair in enumerate(self.pairs)}
        families = sorted(self.members)
        family, sure = self._best(families, margin, n)
        lang, score = np.full(n, UNDETERMINED, object), np.zeros(n)
        for f, name in enumerate(families):
            own = family == f
            best, chance = self._best(self.members[name], margin, n)
            lang[own] = np.array(self.members[name], object)[best[own]]
            score[own] = (sure * chance)[own]
        return lang, score


def train_language_model(labelled: DataFrame, per_language: int = 1000) -> LanguageModel | None:
    """Fit the machines on at most ``per_language`` whole texts of each language; None without any.

    ``labelled`` has doc_id, text and lang.  Rows without a text or language
    teach nothing.  The chosen rows are found by id first, so that texts are
    read for them alone.
    """
    chosen = bounded_sample(labelled.select("doc_id", "lang"), F.col("lang"), per_language, "doc_id")
    texts = labelled.where(F.col("text").isNotNull()).join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                counts = gram_counts(*flatten(part.column("text")))
                grams = pa.FixedSizeListArray.from_arrays(pa.array(counts.ravel()), BUCKETS).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([part.column("lang"), grams], ["lang", "grams"])

    sample = texts.select(F.lower("text").alias("text"), "lang").mapInArrow(count, "lang string, grams array<float>").toArrow()
    if not sample.num_rows:
        return None
    grams = sample["grams"].combine_chunks().flatten().to_numpy().reshape(-1, BUCKETS)
    return LanguageModel(grams, np.array(sample["lang"].to_pylist(), object))


def predict_language(spark: SparkSession, text: Column, model: LanguageModel | None) -> Column:
    """Column with the language of each text and a score between 0 and 1.

    A text that is null or has no letter is undetermined, with score 0; so are all without a model.
    """
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(column: pa.Array) -> pa.Array:
        parts = [shared.value.predict(*flatten(p.column("text")))
                 for p in slices(pa.record_batch([column], ["text"]), "text", 4 << 20)]
        lang, score = (np.concatenate([p[k] for p in parts]) for k in (0, 1)) if parts else ([], [])
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(F.lower(text))).otherwise(unknown)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; one fifth of the ids is held out from learning, to measure accuracy."""
    ship_package(spark)
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_language_model(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), predict_language(spark, F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
