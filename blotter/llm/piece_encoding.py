"""Encoding texts with a SentencePiece BPE vocabulary, and decoding them.

BPE merges the best-scored adjacent pair first, leftmost on ties. Its result
has a property that allows one pass from left to right: the encoding of
every prefix ends in exactly one last piece, and removing that piece leaves
the encoding of the shorter prefix. So a table of last pieces, one for each
prefix, holds the whole encoding. An Aho-Corasick automaton lists the pieces
that end at a position; the right one is that which can stand after the last
piece of the prefix before it. The ids are then read off backwards.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from blotter.llm.texts import with_text_columns

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
ENCODED = "token_ids array<int>, decoded string"
# Encoded words kept by each Python worker, about 350 bytes each.
CACHED_WORDS = 400_000
# Results of border tests kept, about 60 bytes each.
CACHED_BORDERS = 1_000_000


def merge(text: str, scores: dict[str, float]) -> list[str]:
    """Encode by the definition: merge the best pair until none is left. For short strings."""
    parts = list(text)
    while True:
        found = [(-scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
        if not found:
            return parts
        k = min(found)[1]
        parts[k : k + 2] = [parts[k] + parts[k + 1]]


class PieceTable:
    """A vocabulary prepared for encoding. ``model``: the bytes of a SentencePiece model file.

    The model must be BPE with byte fallback and leave texts as they are but
    for a space put in front; anything else raises ValueError.
    """

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        probe = " Åﬁ  x "
        if library.normalize(probe) != (SPACE + probe).replace(" ", SPACE):
            raise ValueError("the model changes texts before it encodes them")
        ids = range(len(library))
        self.pieces = [library.id_to_piece(i) for i in ids]
        self.byte_ids = [i for i in ids if library.is_byte(i)]
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        self.bytes = {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.special = frozenset(self.bytes)
        plain = [i for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.scores = {self.pieces[i]: library.get_score(i) for i in plain if len(self.pieces[i]) > 1}
        self.halves: dict[str, tuple[str, str]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self._learn_halves(piece):
                self.automaton.add_word(piece, (piece, len(piece) - 1))
        self.automaton.make_automaton()
        # Where no piece goes on across a space, words can be encoded one by one.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.borders: dict[str, dict[str, bool]] = {piece: {} for piece in self.ids}
        self.tested = 0
        self._words: dict[str, tuple[bytes, str]] = {}

    def _learn_halves(self, piece: str) -> bool:
        """Note which two pieces merge into ``piece`` last; False if merging never makes it."""
        parts, last = list(piece), None
        while len(parts) > 1:
            found = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not found:
                return False
            k = min(found)[1]
            last = (parts[k], parts[k + 1])
            parts[k : k + 2] = ["".join(last)]
        if last:
            if any(self.scores.get(half, 0.0) < self.scores[piece] for half in last if len(half) > 1):
                raise ValueError(f"the model merges {piece!r} before its parts")
            self.halves[piece] = last
        return True

    def _test(self, left: str, right: str) -> bool:
        if self.tested >= CACHED_BORDERS:
            self.tested = 0
            for known in self.borders.values():
                known.clear()
        self.tested += 1
        fits = self.borders[left][right] = self.follows(left, right)
        return fits

    def follows(self, left: str, right: str) -> bool:
        """Whether ``right`` stays a piece of its own after ``left``.

        Goes back in time over the symbols that met at the border while both
        pieces were built: had any such pair merged before one of them went
        into a larger symbol, the border would be gone.
        """
        scores, halves = self.scores, self.halves
        left_until = right_until = float("-inf")
        while True:
            score = scores.get(left + right)
            # On equal scores the merge further left comes first.
            if score is not None and score > left_until and score >= right_until:
                return False
            a, b = halves.get(left), halves.get(right)
            if b and (not a or scores[right] <= scores[left]):
                right_until, right = scores[right], b[0]
            elif a:
                left_until, left = scores[left], a[1]
            else:
                return True

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``, in which spaces are already marked."""
        last = ["", *text]  # a character that no piece covers stands alone
        after: list[dict[str, bool] | None] = [None] * len(last)  # what may follow each of them
        for end, (piece, back) in self.automaton.iter(text):
            start = end - back
            known = after[start]
            if known is not None:
                fits = known.get(piece)
                if fits is None:
                    fits = self._test(last[start], piece)
                if not fits:
                    continue
            end += 1
            last[end] = piece
            after[end] = self.borders[piece]
        out, end = [], len(text)
        while end:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def _encode_marked(self, text: str) -> list[int]:
        pieces = self.split(text)
        ids = [self.ids.get(piece, -1) for piece in pieces]
        if -1 not in ids:
            return ids
        spelled = ([i] if i >= 0 else [self.byte_ids[b] for b in piece.encode("utf-8", "replace")] for i, piece in zip(ids, pieces))
        return [i for some in spelled for i in some]

    def _join(self, ids) -> str:
        pieces = self.pieces
        if self.special.isdisjoint(ids):
            return "".join([pieces[i] for i in ids]).replace(SPACE, " ")
        return b"".join([self.bytes.get(i) or pieces[i].encode() for i in ids]).decode("utf-8", "replace").replace(SPACE, " ")

    def decode(self, ids) -> str:
        """The text of token ids, without the space that encoding puts in front."""
        return self._join(ids).removeprefix(" ")

    def encode_and_decode(self, text: str) -> tuple[bytes, str]:
        """Token ids as packed 32-bit integers, and the text that they decode to."""
        if not text:
            return b"", ""
        marked = (SPACE + text).replace(" ", SPACE)
        if not self.by_word:
            ids = self._encode_marked(marked)
            return np.array(ids, np.int32).tobytes(), self.decode(ids)
        # A run of spaces goes with the word after it.
        known, keep = self._words.get, self._keep
        made = [known(word) or keep(word) for word in WORD.findall(marked)]
        return b"".join([ids for ids, _ in made]), "".join([t for _, t in made]).removeprefix(" ")

    def _keep(self, word: str) -> tuple[bytes, str]:
        ids = self._encode_marked(word)
        made = (array("i", ids).tobytes(), self._join(ids))
        if len(self._words) >= CACHED_WORDS:
            self._words.clear()
        if len(word) <= 64:
            self._words[word] = made
        return made


@lru_cache(1)
def piece_table(model: bytes) -> PieceTable:
    """The prepared vocabulary, built once in each Python worker."""
    return PieceTable(model)


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (no begin or end ids) and ``decoded`` to every row.

    NULL and empty texts give no ids and an empty decoded text. Whole texts
    are encoded, however long. The model file is read where this function is
    called and travels with the job, so executors need no copy of it.
    """
    model = Path(model_file).read_bytes()

    def make(texts: list[str]) -> list[pa.Array]:
        table = piece_table(model)
        made = [table.encode_and_decode(t) for t in texts]
        ends = np.cumsum([0, *(len(ids) // 4 for ids, _ in made)], dtype=np.int32)
        ids = np.frombuffer(b"".join(ids for ids, _ in made), np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), pa.array([t for _, t in made], pa.string())]

    return with_text_columns(docs, make, ENCODED, text)
