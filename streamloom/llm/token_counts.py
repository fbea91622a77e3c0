"""Token counts by byte-pair merging with a heap and a linked list.

Each piece of a text starts as one symbol per byte.  The adjacent pair with
the lowest merge rank is taken from a heap and joined in a linked list until
no pair can merge, so a piece of n bytes costs O(n log n) even where a text has
no spaces.  A count needs no token ids: it is the symbols at the start less the
merges made.  The job is one pass over the texts without a shuffle.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamloom.llm.presplit import is_settled, split
from streamloom.session import ship_package
from streamloom.sources.tables import read_table


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class PieceCounts(dict):
    """Token count of each piece, worked out on first sight; at most max_pieces are kept."""

    def __init__(self, merges: list, max_pieces: int = 400_000):
        pairs = (m.split(" ") if isinstance(m, str) else m for m in merges)
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.symbols = byte_symbols()
        self.max_pieces = max_pieces

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.max_pieces:
            self.clear()
        self[piece] = n = self.count(piece.encode())
        return n

    def count(self, piece: bytes) -> int:
        ranks = self.ranks
        symbols = [self.symbols[b] for b in piece]
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(heap)
        merges = 0
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if j >= n or not symbols[i] or ranks.get((symbols[i], symbols[j])) != rank:
                continue  # one of the two has merged with another neighbour since
            symbols[i] += symbols[j]
            symbols[j] = ""
            merges += 1
            after[i] = j = after[j]
            if j < n:
                before[j] = i
                if (rank := ranks.get((symbols[i], symbols[j]))) is not None:
                    heappush(heap, (rank, i))
            if (h := before[i]) >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
                heappush(heap, (rank, h))
        return n - merges


class TextCounter:
    """Counts the tokens of whole texts as the tokenizer file defines them."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        added = [t["content"] for t in spec["added_tokens"]]
        if spec["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("only byte-level vocabularies without normalisation are supported")
        # the longest of several added tokens that start at one place counts
        self.added = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        self.pieces = PieceCounts(spec["model"]["merges"])
        self.library = Tokenizer.from_str(tokenizer_json).pre_tokenizer

    def split(self, text: str) -> list[str]:
        if is_settled(text):
            return split(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text)]

    def __call__(self, text: str | None) -> int:
        parts = self.added.split(text or "")
        return len(parts) - 1 + sum(sum(map(self.pieces.__getitem__, self.split(p))) for p in parts if p)


@functools.lru_cache(maxsize=1)
def text_counter(tokenizer_json: str) -> TextCounter:
    """One counter for all tasks of a worker, so that they share known pieces."""
    return TextCounter(tokenizer_json)


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Column with the number of tokens of each text, without begin or end tokens; null has none.

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library.  It is
    read once here and broadcast: a vocabulary has a fixed size.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = text_counter(spec.value)
        for batch in batches:
            yield pa.array([counter(t.as_py()) for t in batch], pa.int64())

    return count(text)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's window of ``limit`` tokens."""
    ship_package(spark)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, base_dir, "documents")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, F.col("text"), path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
