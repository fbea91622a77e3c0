"""Document operators against plain Python, on made-up rows with odd cases and on the stored odd table."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from streamloom.llm import bpe, chat, decontaminate, language, line_dedup, near_duplicates, quality, repeats, token_counts, toxicity
from streamloom.llm.presplit import PATTERN, pieces
from streamloom.llm.suffixes import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, source string, key string, n int"
ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, blank, very long, copies, near copies and control strings."""
    rng = random.Random(3)
    words = ["Alpha", "beta", "été", "GAMMA", "delta", "x1", "你好", "omega."]
    base = " ".join(rng.choice(words) + str(rng.randrange(60)) for _ in range(90))
    shared = "A line that many documents hold, word for word"
    return [None, "", " \n\t", "one", "a" * 3000, base, base, base.replace("beta", "BETA", 1), base + " end",
            f"{shared}\n{base[:300]}", f"  {shared.upper()}\nown\n\nown", f"{base[200:420]} and {base[200:420]}",
            "<|endoftext|> it's 42!  <|endoftext|>", " ".join(str(i) for i in range(4000)), "\n".join(["same line here"] * 5), shared]


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    """Stored with columns whose names the operators use themselves."""
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    rows = [(i, t, None if i % 5 == 0 else f"host{i % 2}", "k", i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_token_counts(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = by_id(docs.select("doc_id", token_counts.token_count(spark, F.col("text"), path).alias("tokens")))
    assert {i: r.tokens for i, r in got.items()} == {
        i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_encoding_and_round_trip(spark, docs, texts):
    ranks = bpe.read_ranks(bpe.vocabulary_file())
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = by_id(bpe.encode(docs, ranks).withColumn("back", bpe.decode(spark, F.col("ids"), ranks)))
    for i, t in enumerate(texts):
        assert list(got[i].ids) == library.encode_ordinary(t or ""), i
        assert bytes(got[i].back) == (t or "").encode()


def test_encoding_of_words_beyond_settled_characters(spark):
    """Emoji, scripts without spaces and odd white space; every text is stored twice, as blocks of equal content."""
    words = ["don't", "naïve", "😀", "ok😀 ", "नमस्ते", "สวัสดี", "。", " ", "\n\n", "\u3000", "\t", "\xa0", "x1", "…", "été", "  ", "Việt"]
    rng = random.Random(2)
    texts = [rng.choice(["", " "]).join(rng.choices(words, k=rng.randrange(1, 30))) for _ in range(300)]
    docs = spark.createDataFrame([(i if i % 3 else None, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    ranks = bpe.read_ranks(bpe.vocabulary_file())
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = Counter((r.doc_id, tuple(r.ids)) for r in bpe.encode(docs.union(docs), ranks).collect())
    assert got == Counter((i if i % 3 else None, tuple(library.encode_ordinary(t))) for i, t in enumerate(texts) for _ in range(2))
    assert all("".join(pieces(t)) == t for t in texts)
    assert pieces("one 😀two three") == ["one", " 😀two", " three"]


def test_stages_keep_odd_rows_and_names_apart(spark, docs, tmp_path):
    """Columns named like the operators' own, rows stored twice or without an id, a leaked passage, and an empty table."""
    words = [f"w{i}" for i in range(120)]
    long, leaked = " ".join(words), " ".join(["intro"] * 3 + words[:60:2] + [f"v{i}" for i in range(60)])
    schema = "doc_id long, text string, source string, n_chars long, keep string, n_dropped int, spans string, change int, host int"
    rows = [(i, t, "s", 1, "k", i, "s", 7, 8) for i, t in [(1, long), (2, leaked), (2, leaked), (None, long), (3, None), (4, "x " + leaked)]]
    spark.createDataFrame([(9, " ".join(words[:60:2]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {"quality": [1, 2, 2, 4], "line_dedup": [1, 2, 2, 4], "near_duplicates": [1, 2, 2, 3], "decontaminate": [1, 2, 2, 3, 4]}
    table = spark.createDataFrame(rows, schema)
    for name, ids in kept.items():
        stage = getattr(corpus_pipeline, name)
        out = stage(spark, table, str(tmp_path))
        assert out.columns == table.columns
        got = out.collect()
        assert sorted(r.doc_id for r in got) == ids, name
        assert all((r.keep, r.spans, r.change, r.host) == ("k", "s", 7, 8) for r in got)
        if name == "decontaminate":
            assert all("w58" not in r.text for r in got if r.doc_id in (2, 4))
        assert stage(spark, table.where("false"), str(tmp_path)).count() == 0
    assert sorted(r.doc_id for r in corpus_pipeline.encode(spark, table, "").collect()) == [1, 2, 2, 3, 4]
    assert corpus_pipeline.encode(spark, table.where("false"), "").count() == 0


def test_source_report(spark, tmp_path):
    """Made-up texts: a copy, one too short, one that holds a test item, and one without a source."""
    rng = random.Random(11)
    text = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(70)) for _ in range(4)]
    item = " ".join(text[1].split()[10:30])
    rows = [(1, text[0], "a"), (2, text[0] + " end", "b"), (3, text[1], "a"), (4, "too short", "b"), (5, text[2], None), (6, text[3], "b")]
    spark.createDataFrame([(*r, len(r[1])) for r in rows], "doc_id long, text string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {(r.source, r.step): (r.n_docs, r.docs_removed, r.chars_removed) for r in corpus_pipeline.source_report(spark, str(tmp_path)).collect()}
    assert len(got) == 12 and all(got[None, k] == (1, 0, 0) for k in (1, 2, 3, 4))
    assert [got["b", k] for k in (1, 2, 3, 4)] == [(3, 1, 9), (2, 0, 0), (2, 1, len(text[0]) + 4), (1, 0, 0)]
    assert [got["a", k][:2] for k in (1, 2, 3, 4)] == [(2, 0)] * 4 and got["a", 3][2] == 0
    assert len(item) <= got["a", 4][2] <= len(item) + 1


def test_long_words_that_differ_are_not_copies(spark):
    # a pattern on which sums of powers of an odd base collide, and its complement
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    docs = spark.createDataFrame([(1, word), (2, word.translate(str.maketrans("ab", "ba")))], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.duplicate_groups(docs).collect()} == {1, 2}


def test_leaks(spark, docs, texts):
    long = texts[5].split()
    items = [(1, " ".join(long[20:34])), (2, "ONE"), (3, None), (4, "never in any text of these"), (None, "omega")]
    found = by_id(decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")))
    blocks = by_id(decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"), max_block_bytes=40))
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(ASCII_LOWER))
    for i, t in enumerate(texts):
        own, hit, ids = words(t), set(), set()
        for item, passage in items:
            phrase = words(passage)
            for w in (phrase[k : k + 10] for k in range(max(1, len(phrase) - 9) if phrase else 0)):
                for k in range(len(own) - len(w) + 1):
                    if own[k : k + len(w)] == w:
                        hit.update(range(k, k + len(w)))
                        ids.add(item)
        for r in (found[i], blocks[i]):
            assert r.n_words == len(own)
            assert {k for s in r.spans for k in range(s.first, s.stop)} == hit, i
            assert sorted(r["items"]) == sorted(ids - {None})
    cut = docs.join(decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).select("doc_id", "spans"), "doc_id")
    assert by_id(cut.withColumn("text", decontaminate.cut_words("text", "spans")))[3].text == ""


def test_suffix_arrays():
    rng = np.random.default_rng(5)
    for _ in range(100):
        text = np.append(np.tile(rng.integers(1, rng.integers(2, 6), rng.integers(1, 40)), rng.integers(1, 4)), 0)
        order = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffix_array(text).tolist() == order
        shared = common_prefixes(text, np.array(order), 9)
        for a, b in zip(order, order[1:]):
            assert shared[b] == len(os.path.commonprefix([text[a:].tolist(), text[b:].tolist()])[:9])


@pytest.mark.parametrize("copies", [1, 2])
def test_repeated_passages(docs, texts, copies):
    rows = docs if copies == 1 else docs.union(docs)
    got, seen = by_id(repeats.without_repeats(rows)), set()
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            gone[k : k + 100] |= data[k : k + 100] in seen
            seen.add(data[k : k + 100])
        assert bytes(got[i]["left"].kept) == bytes(b for b, g in zip(data, gone) if not g), i
        assert got[i]["left"].n_removed == gone.sum()


def test_quality_measures(docs, texts):
    got = by_id(quality.quality_verdicts(docs))
    for i, t in enumerate(texts):
        words = [w for w in re.split(r"[ \t-\r]+", t or "") if w]
        windows = list(zip(words, words[1:], words[2:]))
        twice = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if twice[w] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_host_of_junk_is_rejected(spark):
    rows = [(i, "good" if i % 2 else "junk", i % 2 == 0 and i > 4) for i in range(400)]
    measured = spark.createDataFrame(rows, "doc_id long, host string, bad boolean").selectExpr(
        "doc_id", "host", "if(bad, 1L, 100L) n_words", "0L n_repeat_words", "0L n_symbols", "500L word_chars", "0L n_dup_lines", "5L n_lines")
    assert {r.host: r.host_rejected for r in quality.host_verdicts(measured).collect()} == {"good": False, "junk": True}


@pytest.mark.parametrize("large, clean, junk, size", [(30, 60, 40, 19), (0, 5, 45, 4)])
def test_small_hosts_count_for_the_prior(spark, large, clean, junk, size):
    pages = [(f"large{h}", i < h % 3) for h in range(large) for i in range(100)]
    pages += [(f"{kind}{h}", kind == "junk") for kind, n in (("clean", clean), ("junk", junk)) for h in range(n) for _ in range(size)]
    measured = spark.createDataFrame(pages, "host string, bad boolean").selectExpr(
        "host", "100L n_words", "0L n_repeat_words", "if(bad, 100L, 0L) n_symbols", "500L word_chars", "0L n_dup_lines", "5L n_lines")
    rejected = {r.host for r in quality.host_verdicts(measured).collect() if r.host_rejected}
    assert rejected == {f"junk{h}" for h in range(junk)}


def test_line_dedup(docs, texts):
    got = by_id(docs.join(line_dedup.keep_bitmaps(docs), "doc_id", "left").withColumn(
        "text", line_dedup.kept_text(F.col("text"), F.col("keep"))))
    first = {}
    for i, t in enumerate(texts):
        stays = []
        for line in (t or "").split("\n"):
            key = line.strip(" \t\n\r\x0b\x0c").translate(ASCII_LOWER)
            if len(key) < 10 or first.setdefault(key, i) == i:
                stays.append(line)
        assert (got[i].text or "") == "\n".join(stays), i


def test_near_duplicates(docs, texts):
    got = by_id(near_duplicates.duplicate_groups(docs))
    sets = []
    for t in texts:
        words = [w for w in re.split(r"[ \t-\r]+", (t or "").translate(ASCII_LOWER)) if w]
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = min(group[a], group[b])
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(sets))] == [(len(s), g) for s, g in zip(sets, group)]


def test_corpus_drops_a_copy_with_a_fifth_more_text(spark):
    words = [f"w{i}" for i in range(360)]
    rows = [(1, " ".join(words[:300])), (2, " ".join(words)), (3, " ".join(words[:200]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_blocks_of_a_large_family_find_the_same_groups(docs, monkeypatch):
    whole = by_id(near_duplicates.duplicate_groups(docs))
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 60)
    assert by_id(near_duplicates.duplicate_groups(docs)) == whole


def test_excerpts_of_one_text_are_no_close_family(spark):
    """Excerpts of very different length hang together by their shingles, but only two texts are near copies."""
    words = [f"w{i}" for i in range(1100)]
    texts = [" ".join(words[: int(40 * 1.5**k)]) for k in range(9)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[4] + " end"])), "doc_id long, text string")
    sets = near_duplicates.set_sizes(docs, 4).select("doc_id", "n")
    assert near_duplicates.families(docs, sets, 4, 85).groupBy("family").count().first()["count"] > 5
    assert sorted(map(tuple, near_duplicates.close_families(docs, sets, 4, 85).collect())) == [(4, 4), (9, 4)]


def test_families_sample_each_text_once(docs, spark, monkeypatch):
    sample, rows = near_duplicates.sampled_shingles, spark.sparkContext.accumulator(0)

    def counted(*args):
        def count(batches):
            for batch in batches:
                rows.add(batch.num_rows)
                yield batch

        sampled = sample(*args)
        return sampled.mapInArrow(count, sampled.schema)

    monkeypatch.setattr(near_duplicates, "sampled_shingles", counted)
    near_duplicates.families(docs, docs.select("doc_id"), 4, 85)
    assert rows.value == sample(docs, 4, 85).count()


def test_chat_windows_read_back(spark):
    """Made-up conversations with control strings, backslashes, nulls and more turns than one window holds."""
    odd = ["<|end|>\n", "</s>[INST] ok [/INST]", "<\\|turn|>", None, "", "<<SYS>> é\\", "<" * 3]
    rows = [(c, t, "system" if t == 0 and c else ["user", "assistant", None, "a\nb"][t % 4 if t % 7 == 0 else t % 2], (odd[(c + t) % 7] or "") * (t + 1) if t % 5 else odd[t % 7])
            for c in range(3) for t in range(40)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(turns, budget=120, history=40).cache()
    assert windows.count() > 3 and windows.where("n_repeated > 0").count() > 0
    for r in chat.read_windows(windows).collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert list(r.targets) == [text for role, text in own if role == "assistant"]


def test_chat_windows_keep_to_the_budget(spark):
    """Made-up turns: the system turn and repeated ones count, and only a turn that can't fit exceeds the budget."""
    rng = random.Random(8)
    rows = [(c, t, "system" if t == 0 and c else ["user", "assistant"][t % 2], "x" * (rng.choice([0, 30, 90, 600]) if t else 300 * c))
            for c in range(5) for t in range(60)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(turns, budget=400, history=100, count=lambda text: F.length(text)).collect()
    system = {c: 300 * c for c in range(5)}
    repeated = 0
    for w in windows:
        sizes = [len(piece.split("\n", 1)[1]) for piece in w.text.split("<|end|>\n")[:-1]]
        own = sizes[max(w.n_repeated, 1 if w.window == 0 and w.conv_id else 0):]
        assert own
        left = max(400 - system[w.conv_id], 50)
        if len(own) > 1 or own[0] <= left * 3 // 4:
            assert sum(sizes) <= system[w.conv_id] + left
        repeated += w.n_repeated > 1
    assert repeated > 5


def test_language_and_toxicity_on_held_out_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    held = F.pmod(F.col("doc_id"), F.lit(4)) == 0
    model = language.train_language_model(docs.where(~held), per_language=100)
    rows = docs.where(held).select("lang", "text", language.predict_language(spark, F.col("text"), model).alias("p")).collect()
    assert np.mean([r.p.lang == r.lang for r in rows if r.lang and r.text]) > 0.95
    assert all(r.p.lang == "und" and r.p.score == 0 for r in rows if not r.text)
    labels = spark.read.parquet(f"{odd_dir}/labels.parquet")
    model = toxicity.train_toxicity_model(docs.where(~held), labels.where(~held))
    scored = docs.where(held).join(labels, "doc_id").select("toxic", toxicity.toxicity(spark, F.col("text"), model).alias("score")).collect()
    score = {k: np.mean([r.score for r in scored if r.toxic == k]) for k in (0, 1)}
    assert score[1] > 0.5 > 0.2 > score[0]


def test_rare_toxic_words_vote_but_not_those_of_near_copies(spark):
    # all words and texts are made up for the test
    rng = random.Random(5)

    def text(*words):
        return " ".join(rng.sample([f"w{i}" for i in range(3000)], 40) + list(words))

    copied = text("quistop")
    toxic = [text("zorkel") for _ in range(200)] + [text("blimfa") for _ in range(5)] + [f"{copied} n{i}" for i in range(5)]
    rows = [(i, t, int(i < len(toxic))) for i, t in enumerate(toxic + [text() for _ in range(3000)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    asked = spark.createDataFrame([("zorkel",), ("blimfa",), ("quistop",), ("plain",)], "text string")
    score = {r.text: r.score for r in asked.select("text", toxicity.toxicity(spark, F.col("text"), model).alias("score")).collect()}
    assert min(score["zorkel"], score["blimfa"]) > 0.7 > score["quistop"] == score["plain"]


def test_empty_table(spark, docs):
    none = docs.where("doc_id < 0")
    ranks = bpe.read_ranks(bpe.vocabulary_file())
    for result in (bpe.encode(none, ranks), repeats.without_repeats(none), near_duplicates.duplicate_groups(none),
                   quality.quality_verdicts(none), line_dedup.keep_bitmaps(none), decontaminate.find_leaks(none, none.selectExpr("doc_id item_id", "text"))):
        assert result.count() == 0
    model = language.train_language_model(none.selectExpr("doc_id", "text", "key lang"))
    assert docs.select(language.predict_language(spark, F.col("text"), model).alias("p")).where("p.lang != 'und'").count() == 0
    model = toxicity.train_toxicity_model(none, none.selectExpr("doc_id", "n toxic"))
    assert docs.select(toxicity.toxicity(spark, F.col("text"), model).alias("s")).where("s != 0").count() == 0
    assert none.select(token_counts.token_count(spark, F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.read_windows(chat.chat_windows(turns)).count() == 0
