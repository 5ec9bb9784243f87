"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

Two 64-bit fingerprints that differ in at most 4 bits are cut into three
segments. By the pigeonhole principle, either one segment is equal in both,
or two segments differ in one bit each. Equal segments are a plain join key.
For the rest, each segment is decoded with the binary Golay code, whose 4,096
codewords of 23 bits lie at least 7 bits apart and within 3 bits of every
word: if two words differ in one bit, the codeword nearest to one of them is
within 4 bits of the other. A word has at most six codewords that near. So a
pair of segments gives one stored key and up to 36 lookup keys. Whatever
meets on a key is verified on all 64 bits.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.components import connected_components, saved, sorted_join
from blotter.llm.texts import with_text_columns, without

# Lowest bit and width of each segment of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Generator polynomial of the binary Golay code: x^11+x^10+x^6+x^5+x^4+x^2+1.
GOLAY = 0b110001110101
MAX_BITS = 4
SHINGLE_WORDS = 4
SEED = 42


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles."""
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(line)][words - 1 :] or [len(line)]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), 1 << 16):
        hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts[at:], ends[at : at + (1 << 16)])], np.uint64)
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(ends), bitorder="little").tobytes(), "little")


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator: equal for words that differ by a codeword."""
    left = words.astype(np.int64)
    for bit in range(22, 10, -1):
        left = np.where(left >> bit & 1, left ^ (GOLAY << (bit - 11)), left)
    return left


@lru_cache(1)
def _near_errors() -> np.ndarray:
    """For each syndrome, the bit errors of weight 4 at most that lead to a codeword, the lightest first."""
    masks = [sum(1 << i for i in bits) for n in range(5) for bits in combinations(range(23), n)]
    table = np.full((2048, 6), -1, np.int64)
    filled = np.zeros(2048, np.int64)
    for mask, syndrome in zip(masks, _syndrome(np.array(masks)).tolist()):
        table[syndrome, filled[syndrome]] = mask
        filled[syndrome] += 1
    return table


def codewords(segment: np.ndarray) -> np.ndarray:
    """Indexes of the codewords within 4 bits of each word, six columns padded with -1; the nearest comes first."""
    errors = _near_errors()[_syndrome(segment)]
    return np.where(errors < 0, -1, (segment[:, None] ^ errors) >> 11)


def _segments(prints: np.ndarray) -> list[np.ndarray]:
    bits = prints.view(np.uint64)
    return [((bits >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]


def golay_keys(prints: np.ndarray, lookup: bool) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints and the row each belongs to: one per pair of segments, or all lookup keys."""
    near = [codewords(s) for s in _segments(prints)]
    keys, rows = [], []
    for pair, (i, j) in enumerate(combinations(range(3), 2)):
        left, right = (near[i], near[j]) if lookup else (near[i][:, :1], near[j][:, :1])
        key = (pair << 24) | (left[:, :, None] << 12) | right[:, None, :]
        row, a, b = np.nonzero((left[:, :, None] >= 0) & (right[:, None, :] >= 0))
        keys.append(key[row, a, b])
        rows.append(row)
    return np.concatenate(keys).astype(np.int32), np.concatenate(rows)


def _with_golay_keys(prints: DataFrame, lookup: bool) -> DataFrame:
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                keys, rows = golay_keys(part.column(0).to_numpy(zero_copy_only=False), lookup)
                kept = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(keys), *kept.columns], names=["key", *part.schema.names])

    return prints.select("print", "part").mapInArrow(run, "key int, print long, part long")


def _segment(column: str, k: int):
    low, width = SEGMENTS[k]
    return F.shiftrightunsigned(column, low).bitwiseAND(F.lit((1 << width) - 1))


def _by_segment(prints: DataFrame) -> DataFrame:
    """One row for each segment, keyed by its place and value."""
    keys = F.array(*[_segment("print", k) + F.lit(k << 32) for k in range(3)])
    return prints.select(F.explode(keys).alias("key"), "print", "part")


def _pairs(stored: DataFrame, looked_up: DataFrame, max_bits: int) -> DataFrame:
    """Links between different parts, among fingerprints that share a key."""
    a, b = stored.alias("s"), looked_up.alias("l")
    close = F.bit_count(F.col("s.print").bitwiseXOR(F.col("l.print"))) <= max_bits
    met = (F.col("s.key") == F.col("l.key")) & (F.col("s.print") < F.col("l.print")) & (F.col("s.part") != F.col("l.part"))
    return sorted_join(a, b, met & close).select(F.col("s.part").alias("a"), F.col("l.part").alias("b"))


def _relabelled(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    found = components.select(F.col("node").alias(column), "component")
    return sorted_join(df, found, column, "left").withColumn(column, F.coalesce("component", column)).drop("component")


def near_duplicates(
    docs: DataFrame, max_bits: int = MAX_BITS, words: int = SHINGLE_WORDS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``fingerprint`` (64 bits as a long) and ``component_id``, one row per document.

    Documents link if their fingerprints differ in ``max_bits`` (4 at most)
    or fewer; ``component_id`` is the least key reachable over links. Words
    are runs without ASCII white space, A-Z lower-cased. Texts without words,
    NULL included, share fingerprint zero. Documents with a NULL key keep
    their fingerprint, and get a component only from others.

    Equal fingerprints count as one from the start, however many documents
    share them. Large families of near copies are first tied to one member
    for each segment value, so the joins after it report links between
    families only, not all pairs inside them.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")

    def make(texts: list[str]) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))]

    slim = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    marked = saved(without(with_text_columns(slim, make, "print long"), ["text"]), "fingerprints")
    prints = marked.groupBy("print").agg(F.min("id").alias("part")).where("part is not null")

    # Families: each fingerprint and the least one that shares a segment with it, if they are close.
    prints = saved(prints, "fingerprints")
    split = _by_segment(prints)
    hubs = split.groupBy("key").agg(F.min_by(F.struct("print", "part"), "part").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near_hub = F.bit_count(F.col("print").bitwiseXOR(F.col("hub.print"))) <= max_bits
    ties = sorted_join(split, hubs, "key").where(near_hub).select(F.col("part").alias("a"), F.col("hub.part").alias("b"))
    families = connected_components(ties)
    grouped = saved(_relabelled(prints, "part", families), "fingerprints")

    split = _by_segment(grouped)
    links = _pairs(split, split, max_bits)
    if max_bits > 1:
        links = links.unionAll(_pairs(_with_golay_keys(grouped, False), _with_golay_keys(grouped, True), max_bits))
    merged = _relabelled(grouped, "part", connected_components(links))
    return sorted_join(marked, merged, "print", "left").select(
        F.col("id").alias(key), F.col("print").alias("fingerprint"), F.col("part").alias("component_id")
    )
