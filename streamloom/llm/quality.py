"""Quality rules for documents, with a verdict on whole hosts.

A page that passes every rule may still come from a host that publishes
little but junk.  The share of failing pages of a host says so, but a host with
three pages and two failures proves nothing.  So each host's failure rates are
shrunk towards those of all hosts by a beta prior fitted to the hosts
themselves, and only a host whose shrunk rate stays high is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.llm.expressions import let, without_first
from streamloom.session import checkpointed
from streamloom.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

#: Each rule is true for a document that fails it.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "copied_lines": "n_dup_lines > 0 and 10 * n_dup_lines > 3 * n_lines",
}
BASE_RULES = ("too_short", "repetitive")


def _words_in_repeated_windows(words: Column) -> Column:
    """How many words lie in a window of three words that occurs twice or more in the text.

    Windows are compared by 64-bit hashes.  Sorting them brings equal ones
    together, so the work grows as n log n with the length of the text.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def count(h: Column) -> Column:
        pairs = F.zip_with(h, without_first(h), lambda a, b: F.xxhash64(a, b))
        windows = F.slice(F.zip_with(pairs, without_first(h, 2), lambda ab, c: F.xxhash64(ab, c)), 1, F.greatest(F.size(h) - 2, F.lit(0)))
        ordered = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return let(ordered, covered)

    def covered(s: Column) -> Column:
        equal = F.zip_with(s, without_first(s), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
        starts = F.array_sort(F.array_distinct(F.flatten(F.filter(equal, lambda x: x.isNotNull()))))
        own = let(starts, lambda p: F.zip_with(p, without_first(p), lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3))))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    return let(hashes, count)


def measures(text: Column) -> Column:
    """Struct of the counts that the rules read; a null text has no words and no lines."""
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_word = let(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _words_in_repeated_windows(w).alias("n_repeat_words")))
    by_line = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))

    def count(c: Column) -> Column:
        return F.coalesce(c, F.lit(0)).cast("long")

    return let(F.struct(by_word.alias("w"), by_line.alias("l")), lambda m: F.struct(
        count(m["w"]["n_words"]).alias("n_words"), count(m["w"]["word_chars"]).alias("word_chars"),
        count(F.regexp_count(text, F.lit(SYMBOL))).alias("n_symbols"), count(m["l"]["n_dup_lines"]).alias("n_dup_lines"),
        count(m["w"]["n_repeat_words"]).alias("n_repeat_words"), count(m["l"]["n_lines"]).alias("n_lines")))


def prior_strength(hosts: int, documents: int, squares: float, failed: int, between: float) -> float:
    """How many documents the beta prior of a rule is worth, from how much more than chance the hosts' rates differ.

    ``squares`` is the sum of n * n / documents over all hosts, ``between`` that of
    failed * failed / n.  Each host weighs as many documents as it has.  The
    prior is worth one document at least, also where nothing tells how hosts differ
    (a single host, or one document each), and no more than there are.
    """
    if hosts < 2 or documents == hosts or failed in (0, documents):
        return 1.0
    among = (between - failed * failed / documents) / (hosts - 1)
    within = (failed - between) / (documents - hosts)
    size = (documents - squares) / (hosts - 1)
    alike = (among - within) / (among + (size - 1) * within)  # correlation of two documents of a host
    return max(1.0, 1 / max(alike, 1 / (documents + 1)) - 1)


def host_verdicts(measured: DataFrame, max_rate: float = 0.8) -> DataFrame:
    """Per host: documents, and whether any rule's shrunk failure rate exceeds ``max_rate``.

    The beta prior of a rule has the failure rate of all documents as its mean,
    and its strength follows from the rates of all hosts, small ones too.
    """
    failed = [F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items()]
    hosts = checkpointed(measured.groupBy("host").agg(F.count("*").alias("n"), *failed))
    n = F.col("n").cast("double")
    sums = [x for name in RULES for x in (F.sum(name).alias(name), F.sum(F.col(name) * F.col(name) / n).alias(f"{name}_between"))]
    total = hosts.agg(F.count("*").alias("hosts"), F.sum("n").alias("n"), F.sum(n * n).alias("squares"), *sums).first()
    too_high = F.lit(False)
    for name in RULES if total.n else ():
        strength = prior_strength(total.hosts, total.n, total.squares / total.n, total[name], total[f"{name}_between"])
        too_high |= (F.col(name) + total[name] / total.n * strength) / (F.col("n") + strength) > max_rate
    return hosts.select("host", "n", too_high.alias("host_rejected"))


def quality_verdicts(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, the measures, ``base_failed`` and ``kept`` for each row of ``docs`` (doc_id, text and a host column).

    Documents without a host share one verdict.  The measures are checkpointed,
    so that the texts are read once for both the host rates and the verdicts.
    """
    measured = checkpointed(docs.select("doc_id", F.col(host).alias("host"), measures(F.col("text")).alias("m")).select("doc_id", "host", "m.*"))
    base_failed = F.expr(" or ".join(f"({RULES[name]})" for name in BASE_RULES))
    hosts = host_verdicts(measured).withColumnRenamed("host", "judged_host")
    return (
        measured.join(hosts, F.col("host").eqNullSafe(F.col("judged_host")), "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("host_rejected", F.lit(False)))
        .drop("judged_host", "n")
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document, by its source."""
    return quality_verdicts(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
