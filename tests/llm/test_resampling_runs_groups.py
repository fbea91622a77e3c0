"""Importance resampling, periodic runs and SimHash groups against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from streamloom.llm import periodic, resampling, simhash

ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: null, empty, blank, very long, copies, near copies, stuck passages and words beyond ASCII."""
    rng = random.Random(4)
    base = " ".join(f"w{rng.randrange(300)}" for _ in range(400))
    stuck = "Once upon " + "a time there was " * 9 + "an end"
    texts = [None, "", " \n\t", "one", "é", "x" * 500, base, base, base.replace("w7 ", "W8 ", 1), base + " end", stuck, stuck + " of it",
             "go " * 30, "a b " * 12 + "c " + "a b " * 12, " ".join(str(i % 50) for i in range(5000)), "你好 世界 " * 20,
             *(" ".join(f"v{rng.randrange(40)}" for _ in range(25)) for _ in range(40))]
    return [(i, t, "k", i) for i, t in enumerate(texts)] + [(6, base, "k", 6), (None, base, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    """Stored with columns whose names the operators use themselves."""
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    spark.createDataFrame(rows, "doc_id long, text string, key string, n int").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def features(text, run=1):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
    return [" ".join(words[i : i + n]) for n in range(1, run + 1) for i in range(len(words) - n + 1)]


def test_checksums_of_all_lengths():
    values = [b"", b"a", "é".encode(), b"b" * 64, b"c" * 65, bytes(range(200)), b"a"]
    assert resampling.checksums(pa.array(values, pa.large_binary())).tolist() == [zlib.crc32(v) for v in values]


@pytest.mark.parametrize("run", [1, 2])
def test_resampling(spark, docs, rows, run):
    target = ["w1 w2 w3 w4", None, "V1 v2, v3", ""]
    bucket = lambda f: zlib.crc32(f.encode()) % 1000
    s = Counter(bucket(f) for r in rows for f in features(r[1], run))
    t = Counter(bucket(f) for x in target for f in features(x, run))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (sum(s.values()) + 1000) / ((s[b] + 1) * (sum(t.values()) + 1000))))
    want = []
    for doc_id, text, *_ in rows:
        own = features(text, run)
        weight = sum(gain(bucket(f)) for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"5:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want.append([doc_id, len(own), weight, score, None, len(features(text)) >= 20 and doc_id is not None])
    pool = sorted((r for r in want if r[5]), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(pool[: 30 * len(pool) // 100], 1):
        r[4] = rank
    got = resampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), percent=30, seed=5, buckets=1000, run=run)
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted((tuple(r[:5]) for r in want), key=key)


def runs_of(words, min_length=24, min_periods=3):
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            if stop > start and length >= max(min_length, min_periods * period):
                found.setdefault((start, length), period)
            start = max(stop, start + 1)
    return sorted((a, n, p) for (a, n), p in found.items())


def test_runs_of_random_periodic_texts():
    rng = random.Random(1)
    for _ in range(400):
        texts = []
        for _ in range(rng.randrange(1, 4)):
            words = []
            while len(words) < rng.randrange(1, 140):
                words += [rng.randrange(rng.randrange(1, 4)) for _ in range(rng.randrange(1, 12))] * rng.randrange(1, 8)
            texts.append(words)
        sizes = [len(w) for w in texts]
        got = periodic.runs_in(np.concatenate(texts), np.repeat(np.arange(len(texts)), sizes), 24, 3)
        first = np.cumsum(sizes) - sizes
        assert got == [(a + at, n, p) for w, at in zip(texts, first) for a, n, p in runs_of(w)]


def test_collapsed_runs(docs, rows):
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in periodic.collapse_runs(docs).collect())
    want = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words)
        gone = {k for a, n, p in runs for k in range(a + p, a + n)}
        want.append((-1 if doc_id is None else doc_id, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert got == sorted(want) and sum(bool(r[2]) for r in got) > 4


def test_report_takes_the_run_with_most_periods(docs):
    report = {r.doc_id: r for r in periodic.run_report(docs).collect()}
    assert (report[13].start, report[13].length, report[13].period, report[13].exponent_milli) == (0, 24, 2, 12000)
    assert (report[14].n_runs, report[14].exponent_milli, report[0].n_runs, report[0].start) == (1, 100_000, 0, None)


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def linked(prints, bits):
    """The smallest position that links lead to, by comparing all pairs until nothing changes."""
    group, before = list(range(len(prints))), None
    while group != before:
        before = list(group)
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if (x ^ y).bit_count() <= bits:
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_simhash_groups(docs, rows):
    texts = [t for i, (doc_id, t, *_) in enumerate(rows) if doc_id == i]
    prints = [fingerprint(t) for t in texts]
    want = [(i, p, g) for i, (p, g) in enumerate(zip(prints, linked(prints, 4)))]
    got = sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.simhash_groups(docs).collect())
    assert got == sorted([*want, want[6]]) and len({g for *_, g in want}) < len(want) - 5


@pytest.mark.parametrize("bits", [1, 4, 6])
def test_all_links_between_fingerprints_are_found(spark, bits):
    rng = random.Random(bits)
    prints = [0, (1 << 64) - 1]
    for _ in range(300):  # made-up chains of fingerprints up to two bits further apart than the limit
        near = rng.choice(prints) if rng.random() < 0.8 else rng.getrandbits(64)
        prints.append(near ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, bits + 3))))
    prints = list(dict.fromkeys(prints))
    table = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "id long, fingerprint long")
    links = simhash.similar_fingerprints(table, bits).collect()
    group = list(range(len(prints)))
    for _ in prints:
        for r in links:
            group[r.a] = group[r.b] = min(group[r.a], group[r.b])
    assert group == linked(prints, bits)


def test_empty_table(spark, docs):
    none = docs.where("doc_id < 0")
    assert resampling.resample(none, docs).count() == 0
    assert periodic.run_report(none).count() == 0
    assert simhash.simhash_groups(none).count() == 0
