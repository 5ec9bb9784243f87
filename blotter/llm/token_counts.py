"""Counting tokens of byte-pair vocabularies with a heap and a linked list, without making token ids.

A word starts as a linked list of single bytes. The heap gives the adjacent
pair with the lowest rank, leftmost on ties, which becomes one symbol; its new
pairs go on the heap. Each merge leaves one symbol less, so the count of a
word is its number of bytes minus its merges. That takes n log n steps for a
word of n bytes, so even a text that is one long word is counted whole.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Counts of text pieces, and of words, that each Python worker keeps, about 150 bytes each.
CACHED_PIECES = 500_000
# Longer pieces hardly ever occur again.
LONGEST_CACHED = 40


class MergeCounter:
    """A byte-pair vocabulary of the tokenizers library, prepared for counting.

    ``vocabulary``: the text of its JSON file. Its words must not reach across
    spaces, and special tokens must match as they stand; else ValueError.
    """

    def __init__(self, vocabulary: str):
        library = Tokenizer.from_str(vocabulary)
        described = json.loads(vocabulary)
        model, added = described["model"], described["added_tokens"]
        self.normalize = library.normalizer.normalize_str if library.normalizer else str
        self.words_of = library.pre_tokenizer.pre_tokenize_str
        if any(" " in word or "Ġ" in word for word, _ in self.words_of(self.normalize(" a  b. c "))):
            raise ValueError("words of this vocabulary reach across spaces")
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in added):
            raise ValueError("special tokens of this vocabulary depend on the text around them")
        longest_first = sorted((t["content"] for t in added), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, longest_first)) or r"(?!)")
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(pairs)}
        self.word_end = model["end_of_word_suffix"] or ""
        self.counts: dict[str, int] = {}
        self.words: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Tokens of one word, given as one character for each byte."""
        ranks, n = self.ranks, len(word)
        symbols = [*word[:-1], word[-1] + self.word_end]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[pair], at) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        merges = 0
        while heap:
            rank, at = heapq.heappop(heap)
            right = after[at]
            # A pair that has changed since has another rank, or none.
            if right == n or ranks.get((symbols[at], symbols[right])) != rank:
                continue
            merges += 1
            symbols[at] += symbols[right]
            symbols[right] = ""
            left, right = before[at], after[right]
            after[at] = right
            if right < n:
                before[right] = at
                if (new := ranks.get((symbols[at], symbols[right]))) is not None:
                    heapq.heappush(heap, (new, at))
            if left >= 0 and (new := ranks.get((symbols[left], symbols[at]))) is not None:
                heapq.heappush(heap, (new, left))
        if n <= LONGEST_CACHED:
            if len(self.words) >= CACHED_PIECES:
                self.words.clear()
            self.words[word] = n - merges
        return n - merges

    def _count_piece(self, piece: str) -> int:
        """Tokens of a text without spaces."""
        between = self.special.split(piece)
        words = [word for part in between for word, _ in self.words_of(self.normalize(part))]
        count = len(between) - 1 + sum([self.words.get(word) or self.count_word(word) for word in words])
        if len(piece) <= LONGEST_CACHED:
            if len(self.counts) >= CACHED_PIECES:
                self.counts.clear()
            self.counts[piece] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of a text; special tokens written out in it count as one each."""
        known, count = self.counts.get, 0
        for piece in text.replace("\n", " ").split(" "):
            found = known(piece)
            count += self._count_piece(piece) if found is None else found
        return count


@lru_cache(1)
def merge_counter(vocabulary: str) -> MergeCounter:
    """The prepared vocabulary, built once in each Python worker."""
    return MergeCounter(vocabulary)


def token_count(text: Column, vocabulary_file: str) -> Column:
    """How many tokens a text has; 0 if it is NULL or empty."""
    vocabulary = Path(vocabulary_file).read_text("utf-8")

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = merge_counter(vocabulary)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 2048, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    NULL and empty texts have no bytes and no tokens. Begin and end tokens
    aren't counted. Columns of ``docs`` with these names are replaced. The
    vocabulary file is read where this function is called and travels with
    the job, so executors need no copy of it.
    """
    counted = docs.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "n_tokens": token_count(F.col(text), vocabulary_file)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
