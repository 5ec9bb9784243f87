"""Finding benchmark passages in documents, small edits included.

By the q-gram lemma, a passage of m characters that occurs with at most k
edits shares at least m - q + 1 - k*q of its q-grams with the place where it
occurs, and there they lie on k + 1 neighbouring diagonals (position in the
document minus position in the passage). So shared q-grams are counted in
overlapping bands of diagonals; the few bands that reach the bound are
verified by an alignment inside the band.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import with_text_columns

Q = 8
EDIT_RATE = 0.1
# Characters of benchmark passages indexed at once; a larger benchmark takes several passes over the documents.
BLOCK_CHARS = 4_000_000
LEAKS = "leaks array<struct<item_id: bigint, edits: int>>"
LEAK_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))
FILTER_BITS = 22


@lru_cache(1)
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalnum() for c in range(0x110000)])


def plain(text: str | None) -> np.ndarray:
    """Code points of the lower-cased text, with one space for whatever stands between letters and digits."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _is_letter()[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    codes = np.where(letter, codes, np.uint32(32))[kept]
    return codes[:-1] if len(codes) and codes[-1] == 32 else codes


def grams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each q-gram."""
    n = len(codes) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(Q):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += codes[k : k + n]
    return out ^ (out >> np.uint64(32))


def edits_within(passage: np.ndarray, codes: np.ndarray, low: int, width: int, budget: int) -> int:
    """Fewest edits that turn the passage into a part of ``codes`` along diagonals ``low`` to ``low + width - 1``.

    Stops, with a number above the budget, once no alignment can keep to it.
    """
    steps = np.arange(width)
    padded = np.full(len(passage) + width, 0xFFFFFFFF, np.uint32)  # no character, outside the document
    start, end = max(0, low), min(len(codes), low + len(padded))
    padded[start - low : end - low] = codes[start:end]
    cost = np.zeros(width, np.int64)
    for row, char in enumerate(passage):
        after = cost + (padded[row : row + width] != char)
        after[:-1] = np.minimum(after[:-1], cost[1:] + 1)
        # A run of extra characters in the document moves right at one edit each.
        cost = np.minimum.accumulate(after - steps) + steps
        if row % 8 == 7 and cost.min() > budget:
            break
    return int(cost.min())


class PassageIndex:
    """The q-grams of some passages. Passages under ``Q`` characters can't be told from chance and match nothing."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float = EDIT_RATE):
        found = {(i, codes.tobytes()): codes for i, text in items if i is not None and len(codes := plain(text)) >= Q}
        self.ids = [i for i, _ in found]
        self.passages = list(found.values())
        size = np.array([len(p) for p in self.passages], np.int64)
        # The bound must stay above zero, so short passages may hold fewer edits.
        self.budget = np.minimum((size * edit_rate).astype(np.int64), (size - Q) // Q)
        self.bound = size - Q + 1 - self.budget * Q
        hashes = [grams(p) for p in self.passages]
        owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes]) if hashes else np.zeros(0, np.int64)
        every = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.hashes, self.first, self.times = np.unique(every[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def search(self, text: str) -> list[dict]:
        """Passages that occur in the text within their edit budget, with their fewest edits."""
        codes = plain(text)
        hashes = grams(codes)
        at = np.flatnonzero(self.filter[hashes >> np.uint64(64 - FILTER_BITS)])
        if not len(at) or not len(self.hashes):
            return []
        found = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        real = self.hashes[found] == hashes[at]
        at, found = at[real], found[real]
        times = self.times[found]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        entry = np.repeat(self.first[found], times) + within
        item = self.owner[entry]
        diagonal = np.repeat(at, times) - self.place[entry]
        # Each band spans twice the diagonals that one occurrence needs, and starts in the middle of the one before.
        step = self.budget[item] + 1
        band = diagonal // step
        met = (item << 40) + band + (1 << 39)
        bands = np.concatenate([met, met - 1])
        order = np.argsort(bands, kind="stable")
        keys, first, counts = np.unique(bands[order], return_index=True, return_counts=True)
        places = np.tile(self.place[entry], 2)[order]
        best: dict[int, int] = {}
        for k in np.flatnonzero(counts >= self.bound[keys >> 40]):
            key = int(keys[k])
            i = key >> 40
            # Further occurrences only count with fewer edits, so a text full of copies costs little more than one with a single copy.
            budget = min(int(self.budget[i]), best.get(self.ids[i], 1 << 40) - 1)
            # A q-gram of the passage counts once, however often the band holds it.
            if budget < 0 or len(np.unique(places[first[k] : first[k] + counts[k]])) < self.bound[i]:
                continue
            low, step = (key & ((1 << 40) - 1)) - (1 << 39), int(self.budget[i]) + 1
            edits = edits_within(self.passages[i], codes, low * step, 2 * step, budget)
            if edits <= budget:
                best[self.ids[i]] = edits
        return [{"item_id": i, "edits": e} for i, e in sorted(best.items())]


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE, text: str = "text") -> DataFrame:
    """Add ``leaks``: the ids of benchmark passages that a text contains, each with its number of edits.

    ``benchmark`` has ``item_id`` and ``text``. Case, punctuation and white
    space don't count. A text without leaks, NULL and empty ones included,
    gets an empty list; repeated benchmark rows count once. The benchmark is
    a stated query set: it is indexed in blocks of bounded size, and each
    block is searched in all documents.
    """
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    place = F.pmod(F.xxhash64("text"), F.lit(blocks))
    columns = []
    for block in range(blocks):
        items = [tuple(r) for r in benchmark.where(place == block).select("item_id", "text").collect()]
        index = PassageIndex(items, edit_rate)
        column = f"leaks_in_block_{block}"

        def make(texts: list[str], index=index) -> list[pa.Array]:
            return [pa.array([index.search(t) for t in texts], LEAK_TYPE)]

        docs = with_text_columns(docs, make, LEAKS.replace("leaks", column, 1), text)
        columns.append(column)
    return docs.withColumn("leaks", F.concat(*columns)).drop(*columns)
