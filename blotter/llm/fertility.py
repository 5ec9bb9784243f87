"""Quality rules on how well a public vocabulary fits a text.

Prose in a language that a vocabulary knows takes few tokens: several
characters each, whole characters rather than loose bytes, and many different
ones. Garbled, encoded, shouted or endlessly repeated text leaves the band of
its script on at least one of the three measures. A few plain counts of words
and lines come first and reject texts that are too short or mostly repeats.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from blotter.llm.texts import with_text_columns

# How the byte-level vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW_WORDS = 3
SYMBOLS = b"#*$%&|<>"
# The encoder runs out of stack on very long white space, so that is encoded in parts.
LONG_SPACE = re.compile(r"\s{2000,4000}")


class Band(NamedTuple):
    """Measures between which a script's texts are kept."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float


# First byte of a character in UTF-8 from which each script counts, up to the next one.
SCRIPT_STARTS = {"latin": 0x41, "greek": 0xCD, "cyrillic": 0xD0, "semitic": 0xD6, "indic": 0xE0, "other": 0xE1, "cjk": 0xE3, "hangul": 0xEA, "symbols": 0xEE}
# Scripts that start with the same byte as other Indic ones, by their second byte without its last bit.
INDIC = {0xA4: "devanagari", 0xAE: "tamil", 0xB8: "thai"}
# For the scripts from Devanagari to Hangul, the limits lie between plain prose and random letters of the script. The
# vocabulary spells "indic" and "other" scripts in bytes also where they are clean, so only entropy can tell there.
BANDS = {
    "latin": Band(2.15, 9.0, 0.10, 5.0),
    "greek": Band(0.7, 9.0, 0.50, 4.0),
    "cyrillic": Band(0.9, 9.0, 0.50, 4.0),
    "semitic": Band(0.7, 9.0, 0.50, 4.0),
    "indic": Band(0.3, 9.0, 1.00, 3.0),
    "other": Band(0.3, 9.0, 1.00, 3.0),
    "devanagari": Band(0.75, 9.0, 0.70, 3.0),
    "tamil": Band(0.85, 9.0, 0.45, 3.0),
    "thai": Band(0.85, 9.0, 0.40, 3.0),
    "cjk": Band(0.65, 9.0, 0.65, 3.0),
    "hangul": Band(0.8, 9.0, 0.75, 3.0),
    "symbols": Band(1.0, 9.0, 0.30, 4.0),
}
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "script string, chars_per_token double, byte_share double, token_entropy double, kept boolean"
)


class Vocabulary:
    def __init__(self, ranks: bytes):
        known = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
        # Tokens that hold only part of a character: the vocabulary falls back to bytes there.
        self.is_partial = np.zeros(max(known.values()) + 1, bool)
        for token, rank in known.items():
            try:
                token.decode()
            except UnicodeDecodeError:
                self.is_partial[rank] = True

    def measure(self, text: str) -> tuple[float, float, float]:
        """Characters per token, share of tokens with part of a character, and entropy of the tokens in bits."""
        if not text:
            return 0.0, 0.0, 0.0
        tokens, at = [], 0
        for run in LONG_SPACE.finditer(text):
            tokens += self.encoding.encode_ordinary(text[at : run.start()]) + self.encoding.encode_ordinary(run[0])
            at = run.end()
        tokens += self.encoding.encode_ordinary(text[at:])
        ids = np.array(tokens, np.int32)
        counts = np.unique(ids, return_counts=True)[1] / len(ids)
        return len(text) / len(ids), float(self.is_partial[ids].mean()), float(-(counts * np.log2(counts)).sum())


@lru_cache(1)
def vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs more than once in the text."""
    if len(words) < WINDOW_WORDS:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - WINDOW_WORDS + 1
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW_WORDS):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + (hashes[k : k + n] ^ (hashes[k : k + n] >> np.uint64(31)))
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    repeated, covered = np.zeros(n, bool), np.zeros(len(words), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    for k in range(WINDOW_WORDS):
        covered[k : k + n] |= repeated
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def script_of(text: bytes) -> str:
    """The script with most characters, by their first bytes; Latin for a text without any."""
    data = np.frombuffer(text, np.uint8)
    first = np.bincount(data, minlength=256)
    first[0x5B:0x61] = first[0x7B:0xC3] = 0
    starts = list(SCRIPT_STARTS.values())
    script = list(SCRIPT_STARTS)[int(np.add.reduceat(first, starts).argmax())]
    if script != "indic":
        return script
    second = np.bincount(data[1:][data[:-1] == 0xE0] & 0xFE, minlength=256)
    return INDIC.get(int(second.argmax()), script)


def judge(text: str, known: Vocabulary) -> tuple:
    """The values of ``MEASURES`` for one text."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    word_chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
    script = script_of(data)
    per_token, byte_share, entropy = known.measure(text)
    band = BANDS[script]
    fits = band.min_chars_per_token <= per_token <= band.max_chars_per_token and byte_share <= band.max_byte_share and entropy >= band.min_entropy
    symbols = sum(data.count(s) for s in SYMBOLS)
    return len(words), word_chars, symbols, repeated_lines(data), repeats, failed, script, per_token, byte_share, entropy, fits and not failed


def judge_fertility(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """Add the columns of ``MEASURES`` to every row; ``kept`` tells whether a text passes all rules.

    Words are runs without ASCII white space. A NULL or empty text has no
    words and fails. Each text is judged by itself, so repeated rows get
    equal results. ``ranks_file`` is a byte-level vocabulary as ranks; it is
    read where this function is called and travels with the job.
    """
    ranks = Path(ranks_file).read_bytes()
    types = [pa.int64()] * 5 + [pa.bool_(), pa.string()] + [pa.float64()] * 3 + [pa.bool_()]

    def make(texts: list[str]) -> list[pa.Array]:
        known = vocabulary(ranks)
        return [pa.array(column, kind) for column, kind in zip(zip(*(judge(t, known) for t in texts)), types)]

    return with_text_columns(docs, make, MEASURES, text)
