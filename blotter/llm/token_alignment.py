"""Aligning the tokens of two vocabularies, text by text, and counting which tokens of one stand for which of the other.

Both vocabularies cut the same bytes. Merging the two sorted lists of token
ends passes every pair of overlapping tokens once. The merge is divided
before it starts: a binary search along a diagonal finds how many ends of each
list come before any given step, so the steps fall into pieces of equal length
that need nothing from each other. All pieces of a batch advance together, one
array operation a step, whether they belong to one long text or to many short
ones. Where both lists have an end, a group of tokens closes; numbering the
groups of each piece from those of the pieces before it joins the groups that
reach across pieces.

Counts of linked tokens are a table too, at most one row for each pair of ids.
The few pairs that make up most links travel with the tasks; the others are
joined.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from blotter.llm.components import saved
from blotter.llm.texts import without

# How words are split by byte-level vocabularies that name no other way.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The fast encoder runs out of stack on very long white space; the slower one takes such texts.
LONG = 5000
LONG_SPACE = re.compile(rf"\s{{{LONG}}}")
# Steps of a piece of the merge.
PIECE = 64
# Texts that are encoded or aligned in one go.
TEXTS = 256
# Links that a task gathers before it passes on their counts.
GATHERED = 1_000_000
# A pair with more than this share of all links is frequent; there can be at most 500,000.
FREQUENT_SHARE = 2e-6


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones as they are, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class TwoVocabularies:
    """A byte-level vocabulary (JSON text) and a SentencePiece model (bytes), with the bytes of each token.

    The first must be plain byte-level BPE with ids in merge order, else ValueError.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        described = json.loads(byte_level)
        model, added = described["model"], {t["content"] for t in described["added_tokens"]}
        split = described["pre_tokenizer"]
        if described["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("not a plain byte-level vocabulary")
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        if [model["vocab"][m] for m in merged] != list(range(256, 256 + len(merged))):
            raise ValueError("token ids don't follow the order of merges")
        of = byte_characters()
        ranks = {bytes(of[c] for c in token): i for token, i in model["vocab"].items() if token not in added}
        self.a = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.byte_level = byte_level
        self.b = SentencePieceProcessor(model_proto=pieces)
        ids = range(len(self.b))
        names = [self.b.id_to_piece(i) for i in ids]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, names)]
        self.a_length = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.a_length[i] = len(token)
        self.b_length = np.array([len(p) for p in self.b_bytes], np.int64)
        self.packed = np.dtype("<u2" if max(len(self.a_length), len(names)) <= 1 << 16 else "<u4")
        # Ids as they are written in groups: with a comma, and with what ends the tokens of one vocabulary.
        self.written = np.array([f"{i}{end}" for length, ends in ((self.a_length, ",|"), (self.b_length, ",;")) for end in ends for i in range(len(length))], object)

    def a_written(self, ids: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Where ``written`` has these ids, the ``last`` ones being those that end a group's tokens."""
        return ids + last * len(self.a_length)

    def b_written(self, ids: np.ndarray, last: np.ndarray) -> np.ndarray:
        return ids + last * len(self.b_length) + 2 * len(self.a_length)

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """Packed ids by both vocabularies; none if the text is empty or the second one changes it."""
        pieces, spaced = self.b.encode(text), " " + text
        if not text or b"".join([self.b_bytes[i] for i in pieces]) != spaced.encode():
            return b"", b""
        return self._encode_a(spaced).astype(self.packed).tobytes(), np.array(pieces, self.packed).tobytes()

    def _encode_a(self, text: str) -> np.ndarray:
        if len(text) > LONG and LONG_SPACE.search(text):
            library = Tokenizer.from_str(self.byte_level)
            library.encode_special_tokens = True
            return np.array(library.encode(text, add_special_tokens=False).ids)
        return self.a.encode_to_numpy(text, disallowed_special=())


@lru_cache(1)
def two_vocabularies(byte_level: str, pieces: bytes) -> TwoVocabularies:
    """The prepared vocabularies, built once in each Python worker."""
    return TwoVocabularies(byte_level, pieces)


class Links(NamedTuple):
    """Overlapping tokens in order of place: positions in both lists, and the group of each link, from 0 on."""

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray


def first_steps(a_ends: np.ndarray, b_ends: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many of the first ``steps`` ends in the merged order come from ``a_ends``, which go first on ties."""
    low, high = np.maximum(0, steps - len(b_ends)), np.minimum(steps, len(a_ends))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        further = np.zeros(len(steps), bool)
        further[open_] = a_ends[middle[open_]] <= b_ends[steps[open_] - 1 - middle[open_]]
        low, high = np.where(open_ & further, middle + 1, low), np.where(open_ & ~further, middle, high)
    return low


def link(a_ends: np.ndarray, b_ends: np.ndarray, piece: int = PIECE) -> Links:
    """All overlaps of tokens that end at these bytes; both lists rise and have the same last end."""
    starts = np.arange(0, len(a_ends) + len(b_ends), piece)
    i = first_steps(a_ends, b_ends, starts)
    j = starts - i
    beyond = np.iinfo(np.int64).max
    a_next, b_next = np.append(a_ends, beyond), np.append(b_ends, beyond)
    a_start, b_start = np.concatenate([[0], a_ends]), np.concatenate([[0], b_ends])
    a, b = np.empty((piece, len(starts)), np.int64), np.empty((piece, len(starts)), np.int64)
    overlaps, opens = np.empty(a.shape, bool), np.empty(a.shape, bool)
    for step in range(piece):
        a[step], b[step] = i, j
        a_from, b_from, a_to, b_to = a_start[i], b_start[j], a_next[i], b_next[j]
        overlaps[step] = np.maximum(a_from, b_from) < np.minimum(a_to, b_to)
        opens[step] = a_from == b_from
        from_a = a_to <= b_to
        # The last piece may be shorter; what is beyond the end links nothing.
        i, j = np.minimum(i + from_a, len(a_ends)), np.minimum(j + ~from_a, len(b_ends))
    overlaps &= (a < len(a_ends)) & (b < len(b_ends))
    opens &= overlaps
    a, b, overlaps, opens = a.T, b.T, overlaps.T, opens.T
    within = opens.cumsum(axis=1)
    before = np.concatenate([[0], within[:-1, -1].cumsum()]) if len(starts) else np.zeros(0, np.int64)
    group = within + before[:, None] - 1
    return Links(a[overlaps], b[overlaps], group[overlaps])


class Batch:
    """Some texts' tokens by both vocabularies, linked. ``a_from`` and ``b_from``: where each text's tokens start."""

    def __init__(self, part: pa.RecordBatch, vocabularies: TwoVocabularies):
        self.vocabularies = vocabularies
        a, b = part.column("a"), part.column("b")
        self.rows = part.column("row").to_numpy()
        a, b = ([np.frombuffer(ids, vocabularies.packed) for ids in column.to_pylist()] for column in (a, b))
        self.a, self.b = (np.concatenate(ids).astype(np.int64) for ids in (a, b))
        self.a_from, self.b_from = (np.cumsum([0, *map(len, ids)]) for ids in (a, b))
        # Texts follow each other as if they were one, so a long text and many short ones are the same work.
        self.links = link(vocabularies.a_length[self.a].cumsum(), vocabularies.b_length[self.b].cumsum())
        self.links_from = np.searchsorted(self.links.a, self.a_from)
        self.pairs = (self.a[self.links.a] << 32) | self.b[self.links.b]

    def groups(self) -> tuple[list[str], np.ndarray]:
        """``a1,a2|b1;a3|b2,b3`` for each text, and the number of groups."""
        n_groups = int(self.links.group[-1]) + 1 if len(self.links.group) else 0
        a_group, b_group = np.empty(len(self.a), np.int64), np.empty(len(self.b), np.int64)
        a_group[self.links.a], b_group[self.links.b] = self.links.group, self.links.group
        a_until = np.searchsorted(a_group, np.arange(n_groups), "right")
        b_until = np.searchsorted(b_group, np.arange(n_groups), "right")
        # A group lists its tokens of the first vocabulary, then those of the second.
        a_last, b_last = np.zeros(len(self.a), bool), np.zeros(len(self.b), bool)
        a_last[a_until - 1], b_last[b_until - 1] = True, True
        written = np.empty(len(self.a) + len(self.b), np.int64)
        written[np.arange(len(self.a)) + np.concatenate([[0], b_until])[a_group]] = self.vocabularies.a_written(self.a, a_last)
        written[np.arange(len(self.b)) + a_until[b_group]] = self.vocabularies.b_written(self.b, b_last)
        joined = self.vocabularies.written[written].tolist()
        ends = (self.a_from + self.b_from).tolist()
        per_text = np.diff(np.searchsorted(a_until, self.a_from, "right"))
        return ["".join(joined[s:e])[:-1] for s, e in zip(ends, ends[1:])], per_text


def _batches(batches, files):
    """Small parts of each batch, linked."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS):
            part = batch.slice(start, TEXTS)
            yield part, Batch(part, two_vocabularies(*files))


class Aligner:
    """Aligns tokens of a byte-level vocabulary (A, a JSON file) and a SentencePiece model (B).

    Both files are read here and travel with the jobs.
    """

    def __init__(self, byte_level_file: str, piece_file: str):
        self.files = (Path(byte_level_file).read_text("utf-8"), Path(piece_file).read_bytes())

    def encode(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` without the text, with ``row`` (a number of its own), ``a`` and ``b`` (packed token ids), saved for the other steps.

        A space is put in front for both vocabularies. Texts that are NULL or
        empty, or that B doesn't give back byte for byte, have no tokens.
        Columns of ``docs`` with these names are replaced.
        """
        files, ids = self.files, StructType.fromDDL("a binary, b binary")
        kept = without(docs, [text, "row", "a", "b"]).withColumn("row", F.monotonically_increasing_id())
        names = [*kept.columns, *ids.names]

        def run(batches):
            vocabularies = two_vocabularies(*files)
            for batch in batches:
                # Tokens take more room than their text, so few texts' go out at a time.
                for start in range(0, batch.num_rows, TEXTS):
                    part = batch.slice(start, TEXTS)
                    made = [vocabularies.encode(t or "") for t in part.columns[-1].to_pylist()]
                    yield pa.RecordBatch.from_arrays([*part.columns[:-1], *(pa.array(ids, pa.binary()) for ids in zip(*made))], names=names)

        numbered = docs.select(*(f"`{c}`" for c in kept.columns[:-1]), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
        return saved(numbered.mapInArrow(run, StructType([*kept.schema.fields, *ids.fields])), "tokens")

    def align(self, tokens: DataFrame) -> DataFrame:
        """``tokens`` with ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups`` in place of the ids.

        A group is the least run of tokens that covers the same bytes in both
        vocabularies. ``groups`` lists them in order, as ids in decimal:
        ``a1,a2|b1;a3|b2,b3``. Without tokens it is empty.
        """
        files, made = self.files, StructType.fromDDL("n_a long, n_b long, n_groups long, n_links long, groups string")
        kept = without(tokens, ["a", "b", *made.names])
        names = [*kept.columns, *made.names]

        def run(batches):
            for part, b in _batches(batches, files):
                groups, n_groups = b.groups()
                counts = [pa.array(n.astype(np.int64)) for n in (np.diff(b.a_from), np.diff(b.b_from), n_groups, np.diff(b.links_from))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], *counts, pa.array(groups, pa.string())], names=names)

        return tokens.select(*(f"`{c}`" for c in kept.columns), "a", "b").mapInArrow(run, StructType([*kept.schema.fields, *made.fields]))

    def count_links(self, tokens: DataFrame) -> DataFrame:
        """``pair`` (A's id times 2**32 plus B's), ``n`` (links in all texts) and ``best`` (no pair with this B id has more), saved."""
        files = self.files

        def run(batches):
            gathered, n = [], 0

            def rows():
                pairs, counts = np.unique(np.concatenate(gathered), return_counts=True)
                return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts.astype(np.int64))], names=["pair", "n"])

            for _, b in _batches(batches, files):
                gathered.append(b.pairs)
                n += len(b.pairs)
                if n >= GATHERED:
                    yield rows()
                    gathered, n = [], 0
            if gathered:
                yield rows()

        counted = saved(tokens.select("row", "a", "b").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "links")
        b_id = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b_id")
        # One row for each id of the second vocabulary at most.
        most = F.broadcast(counted.groupBy(b_id).agg(F.max("n").alias("most")))
        return saved(counted.withColumn("b_id", b_id).join(most, "b_id").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "link-counts")

    def rate(self, tokens: DataFrame, counts: DataFrame) -> DataFrame:
        """``row``, ``n_best`` (links that are the best of their B id) and ``count_sum`` (the counts of all links, summed) for each text."""
        files = self.files
        total = counts.agg(F.sum("n")).first()[0] or 0
        least = max(2.0, FREQUENT_SHARE * total)
        frequent = counts.where(F.col("n") >= least).orderBy("pair").toArrow()
        pairs, n, best = (frequent.column(c).to_numpy() for c in ("pair", "n", "best"))

        def run(batches):
            for _, b in _batches(batches, files):
                owner = np.repeat(np.arange(len(b.rows)), np.diff(b.links_from))
                at = np.minimum(np.searchsorted(pairs, b.pairs), max(0, len(pairs) - 1))
                known = pairs[at] == b.pairs if len(pairs) else np.zeros(len(b.pairs), bool)
                at = at[known]
                until = np.searchsorted(np.flatnonzero(known), b.links_from)
                sums, bests = (np.diff(np.append(0, values[at].cumsum(dtype=np.int64))[until]) for values in (n, best))
                # What is looked up here goes out under a pair below 0, which no table has.
                row = np.concatenate([b.rows, b.rows[owner[~known]]])
                pair = np.concatenate([-1 - b.rows, b.pairs[~known]])
                columns = [row, pair, *(np.concatenate([v, np.zeros(len(row) - len(v), np.int64)]) for v in (bests, sums))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "pair", "n_best", "count_sum"])

        links = tokens.select("row", "a", "b").mapInArrow(run, "row long, pair long, n_best long, count_sum long")
        joined = links.join(counts.where(F.col("n") < least), "pair", "left")
        n_best = F.sum(F.col("n_best") + F.coalesce(F.col("best").cast("long"), F.lit(0)))
        return joined.groupBy("row").agg(n_best.alias("n_best"), F.sum(F.col("count_sum") + F.coalesce("n", F.lit(0))).alias("count_sum"))
