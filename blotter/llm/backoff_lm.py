"""Language-model scores by stupid backoff, from the counts of all words, pairs and triples of the corpus itself.

A word after two words scores as the triple's count over the count of its
first two words. If no other document has the triple, the pair's count over
the count of its first word is taken 0.4 times; if none has the pair either,
the word's own share 0.4 times again. A document's own pairs and triples don't
count for it, so only what other documents share makes a text likely.

Words, pairs and triples are known by 56-bit hashes, so there is no vocabulary
to keep on one machine. Most of them occur once, and a row for each would take
many times the room of the texts. So documents are dealt into parts, and each
part asks for its different hashes at once: sorted, as the gaps between them,
which takes under five bytes a hash. Whoever counts a range of hashes sends
each part the corpus-wide counts in the same order, and the part scores its
documents with them, a few at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BACKOFF = 0.4
HASH_BITS = 56
# Words in a part of the documents, about: a task holds one part at a time. Ranges of hashes are as many as parts.
PART_WORDS = 2_000_000
# Of a part, only hashes are held for all texts; what else scoring needs is there for this many texts.
TEXTS_AT_ONCE = 200


class Grams(NamedTuple):
    """Words, pairs and triples of several texts, all words in one row."""

    lengths: np.ndarray  # words of each text
    hashes: list[np.ndarray]  # of all words, of all pairs and of all triples


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of what has these parts: all but the last word, and all but the first."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


def _word_hashes(text: str | None) -> np.ndarray:
    words = np.array((text or "").lower().split(), object)
    return pd.util.hash_array(words, categorize=False) if len(words) else np.zeros(0, np.uint64)


def places(lengths: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each word's text, and where the last words of all words, pairs and triples are; none spans two texts."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return owner, [np.arange(len(owner)), *[np.flatnonzero(owner[size:] == owner[:-size]) + size for size in (1, 2)]]


def grams_of(texts: list[str | None]) -> Grams:
    hashed = [_word_hashes(t) for t in texts]
    lengths = np.array([len(words) for words in hashed], np.int64)
    hashes = np.concatenate([np.zeros(0, np.uint64), *hashed])
    found = [hashes]
    for size, ends in enumerate(places(lengths)[1][1:], 1):
        hashes = _joined(hashes[:-1], hashes[1:])
        found.append(hashes[ends - size])
    return Grams(lengths, [(h >> np.uint64(64 - HASH_BITS)).view(np.int64) for h in found])


def grams_of_part(part: pa.Table) -> list[Grams]:
    return [grams_of(batch["text"].to_pylist()) for batch in part.select(["text"]).to_batches(TEXTS_AT_ONCE)]


def sorted_hashes(part: list[Grams]) -> np.ndarray:
    hashes = np.concatenate([np.zeros(0, np.int64), *[h for grams in part for h in grams.hashes]])
    hashes.sort()
    return hashes


def firsts(hashes: np.ndarray) -> np.ndarray:
    """Which of the sorted hashes differ from the one before."""
    new = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    return new


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, the highest bytes of all numbers together, as most are zero."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, codec="zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<u8").ravel().astype(np.int64)


def ask_for_counts(parts: DataFrame, n_ranges: int) -> DataFrame:
    """Each part's different hashes and how often it has them, a row for each range of hashes."""
    width = (1 << HASH_BITS) // n_ranges + 1

    def ask(part: pa.Table) -> pa.Table:
        hashes = sorted_hashes(grams_of_part(part))
        new = firsts(hashes)
        times = np.diff(np.flatnonzero(new), append=len(hashes))
        hashes = hashes[new]
        ranges, starts = np.unique(hashes // width, return_index=True)
        rows = [
            {"range": r, "part": part["part"][0].as_py(), "n": b - a, "gaps": pack(np.diff(hashes[a:b], prepend=r * width)), "times": pack(times[a:b])}
            for r, a, b in zip(ranges.tolist(), starts.tolist(), [*starts[1:].tolist(), len(hashes)])
        ]
        return pa.Table.from_pylist(rows, ASKED)

    return parts.groupBy("part").applyInArrow(ask, "range long, part long, n long, gaps binary, times binary")


ASKED = pa.schema([("range", pa.int64()), ("part", pa.int64()), ("n", pa.int64()), ("gaps", pa.binary()), ("times", pa.binary())])
ANSWERED = pa.schema([("part", pa.int64()), ("range", pa.int64()), ("n", pa.int64()), ("counts", pa.binary())])


def _summed(hashes: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For each hash, the sum of ``times`` over all that equal it."""
    order = np.argsort(hashes)
    starts = np.flatnonzero(firsts(hashes[order]))
    sums = np.add.reduceat(times[order], starts)
    counts = np.empty_like(times)
    counts[order] = np.repeat(sums, np.diff(starts, append=len(order)))
    return counts


def answer(asked: DataFrame) -> DataFrame:
    """For each row of a part and a range, the counts of its hashes over all parts, in the same order."""

    def count(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        # Gaps from the start of the range, which is the same for all rows.
        hashes = np.concatenate([np.cumsum(unpack(r["gaps"], r["n"])) for r in rows])
        times = np.concatenate([unpack(r["times"], r["n"]) for r in rows])
        each = np.split(_summed(hashes, times), np.cumsum([r["n"] for r in rows])[:-1])
        return pa.Table.from_pylist([{"part": r["part"], "range": r["range"], "n": r["n"], "counts": pack(c)} for r, c in zip(rows, each)], ANSWERED)

    return asked.groupBy("range").applyInArrow(count, "part long, range long, n long, counts binary")


def _of_others(owner: np.ndarray, which: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often other documents have each pair or triple; ``which`` numbers the different ones."""
    others = np.zeros(len(which), np.int64)
    repeated = np.flatnonzero(counts[which] > 1)
    _, at, own = np.unique(owner[repeated] * len(counts) + which[repeated], return_inverse=True, return_counts=True)
    others[repeated] = counts[which[repeated]] - own[at]
    return others


def _places_in(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where sorted ``hashes`` have the wanted ones, which are looked up in order, as that is faster."""
    different, which = np.unique(wanted, return_inverse=True)
    return np.searchsorted(hashes, different)[which]


def log_scores(grams: Grams, hashes: np.ndarray, counts: np.ndarray, total: int) -> np.ndarray:
    """Each text's sum of logarithms, given sorted hashes, theirs among them, and the corpus-wide counts of these."""
    owner, places_of = places(grams.lengths)
    word, pair, triple = [_places_in(hashes, h) for h in grams.hashes]
    backed_off = np.zeros(len(word))
    for ends in places_of[1:]:
        backed_off[ends] += np.log(BACKOFF)
    words, pairs = counts[word], np.zeros(len(word), np.int64)
    pairs[places_of[1]] = counts[pair]
    scores = backed_off + np.log(words / total)
    for size, which, shorter in ((1, pair, words), (2, triple, pairs)):
        others = _of_others(owner[places_of[size]], which, counts)
        ends, others = places_of[size][others > 0], others[others > 0]
        scores[ends] = backed_off[ends] - size * np.log(BACKOFF) + np.log(others / shorter[ends - 1])
    return np.bincount(owner, scores, len(grams.lengths)).astype(np.float64)


def score_part(part: pa.Table, answers: pa.Table, total: int) -> pa.Table:
    """``id``, ``n_words`` and ``log_score`` of a part's documents, given the counts of its different hashes."""
    grams = grams_of_part(part)
    hashes = sorted_hashes(grams)
    hashes = hashes[firsts(hashes)]
    rows = sorted(answers.to_pylist(), key=lambda r: r["range"])
    counts = np.concatenate([np.zeros(0, np.int64), *[unpack(r["counts"], r["n"]) for r in rows]])
    scores = [log_scores(some, hashes, counts, total) for some in grams]
    return pa.table({"id": part["id"], "n_words": np.concatenate([some.lengths for some in grams]), "log_score": np.concatenate(scores)})


def score_likelihood(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``log_score`` (natural logarithm, summed over words) and ``mean_log_score``.

    Words are lower-cased and split at white space. Rows with the same key
    are scored as one document; so are those with a NULL key. Without words,
    NULL texts included, the sum is 0 and the mean NULL. A copy of a document
    counts as another document.
    """
    slim = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    total = max(1, slim.select("text").mapInArrow(_count_words, "n long").agg(F.sum("n")).first()[0] or 0)
    n_parts = -(-total // PART_WORDS)
    parts = slim.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(n_parts)).cast("long"))

    def score(part: pa.Table, answers: pa.Table) -> pa.Table:
        return score_part(part, answers, total)

    answers = answer(ask_for_counts(parts, n_parts))
    scored = parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(score, "id long, n_words long, log_score double")
    summed = scored.groupBy("id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
    mean = F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))
    return summed.select(F.col("id").alias(key), "n_words", "log_score", mean.alias("mean_log_score"))


def _count_words(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([sum(len((t or "").lower().split()) for t in batch.column(0).to_pylist())], pa.int64())], names=["n"])
