"""URL filters: all glob rules run at once over each URL, as bits of a Shift-And automaton.

Every character position of every rule is one bit. Reading a character moves
the set bits of all rules one place on where the rule has that character
there; a wildcard lets a bit stay. Bits are packed into 64-bit words, and one
numpy step moves a whole batch of URLs by one character.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.texts import with_text_columns

PARTS = re.compile(r"://([^/?#]*)([^?#]*)", re.S)
# Percent-codes of letters, digits, "-", ".", "_" and "~", which mean the same as the characters themselves.
PLAIN_CODE = re.compile(r"%(2[DEde]|3[0-9]|[46][1-9A-Fa-f]|[57][0-9Aa]|5[Ff]|7[Ee])")
USUAL_PORT = re.compile(r":(80|443)?$")
# A URL takes time in proportion to the length of all globs.
MAX_GLOBS = 10_000
UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
JUDGED = "host string, path string, rule string, pattern string, verdict string"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


# Path prefixes of hosts, by which a crawl is kept or left out.
RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
# Hosts and files that hold no prose worth training on: shops for pills and bets, adult pages, archives, programs, media.
BLOCKED_GLOBS = (
    "*pills*/**", "*pharmacy*/**", "*viagra*/**", "*casino*/**", "*poker*/**", "*betting*/**", "*porn*/**", "*xxx*/**", "*escort*/**", "*torrent*/**",
    "**.exe", "**.zip", "**.gz", "**.iso", "**.apk", "**.jpg", "**.jpeg", "**.png", "**.gif", "**.mp3", "**.mp4", "**.css", "**.js",
    "**/login", "**/login/**", "**/wp-admin/**", "**/cart/**", "**/checkout/**",
)


class GlobAutomaton:
    """``*`` stands for any characters but ``/``, ``**`` for any, ``?`` for one but ``/``; a glob fits the whole string."""

    def __init__(self, globs: list[str]):
        symbols: list[str] = []  # what moves a bit onto each place; "" for the start of a glob
        stays: list[str] = []  # the wildcard that lets a bit stay there
        ends = []
        for glob in globs:
            symbols.append("")
            stays.append("")
            for token in re.findall(r"\*\*|\*|[^*]", glob, re.S):
                if token[0] == "*":
                    stays[-1] = max(stays[-1], token)
                else:
                    symbols.append(token)
                    stays.append("")
            ends.append(len(symbols) - 1)
        self.words = max(1, -(-len(symbols) // 64))
        self.alphabet = np.array(sorted({ord(s) for s in symbols if s} | {ord("/")}), np.uint32)
        # The last row is for characters that no glob names.
        chars = [chr(c) for c in self.alphabet] + [""]
        self.move = self._pack([[s == c and s not in ("", "?") or s == "?" and c != "/" for s in symbols] for c in chars])
        self.stay = self._pack([[s == "**" or s == "*" and c != "/" for s in stays] for c in chars])
        self.start = self._pack([[s == "" for s in symbols]])[0]
        self.ends = np.array(ends, np.int64)

    def _pack(self, rows: list[list[bool]]) -> np.ndarray:
        bits = np.zeros((len(rows), self.words * 64), bool)
        bits[:, : len(rows[0])] = rows
        return np.packbits(bits, axis=1, bitorder="little").view("<u8").astype(np.uint64)

    def match(self, strings: list[str]) -> np.ndarray:
        """Which glob (column) fits which string (row)."""
        order = sorted(range(len(strings)), key=lambda i: -len(strings[i]))
        sizes = np.array([len(strings[i]) for i in order], np.int64)
        codes = np.frombuffer("".join(strings[i] for i in order).encode("utf-32-le", "replace"), np.uint32)
        letters = np.searchsorted(self.alphabet, codes)
        letters[self.alphabet[np.minimum(letters, len(self.alphabet) - 1)] != codes] = len(self.alphabet)
        first = np.cumsum(sizes) - sizes
        state = np.tile(self.start, (len(strings), 1))
        running = len(strings)
        for at in range(int(sizes[0]) if len(sizes) else 0):
            while sizes[running - 1] <= at:
                running -= 1  # the longest strings come first
            letter = letters[first[:running] + at]
            now = state[:running]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:running] = (moved & self.move[letter]) | (now & self.stay[letter])
        fits = np.zeros((len(strings), len(self.ends)), bool)
        fits[order] = (state[:, self.ends >> 6] >> (self.ends & 63).astype(np.uint64)) & np.uint64(1) != 0
        return fits


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host, A-Z lower-cased, and the path as it stands; both empty without ``://``."""
    found = PARTS.search(url or "")
    return (found[1].translate(UPPER), found[2]) if found else ("", "")


def _without_dots(path: str) -> str:
    """A path without "." and "..", which lead nowhere and back."""
    parts: list[str] = []
    steps = path.split("/")
    for step in steps[1:]:
        if step == "..":
            del parts[-1:]
        elif step != ".":
            parts.append(step)
    if steps[-1] in (".", ".."):
        parts.append("")
    return "/" + "/".join(parts)


def canonical(host: str, path: str) -> str:
    """Host and path as one string that is equal for all spellings of them.

    That is lower case, without needless percent-codes, dot segments, the
    usual ports and a dot after the host, and with "/" for no path.
    """
    if not host:
        return path
    host, path = (PLAIN_CODE.sub(lambda code: chr(int(code[1], 16)), part) for part in (host, path))
    host = USUAL_PORT.sub("", host).removesuffix(".")
    return (host + (_without_dots(path) if "/." in path else path or "/")).lower()


def read_globs(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The globs of a text file or folder, one a line; blank lines and those that start with "#" are left out.

    All globs travel with the tasks, a bit for each of their characters, so
    more than ``MAX_GLOBS`` raise ValueError.
    """
    lines = spark.read.text(path).select(F.trim("value").alias("glob")).where("glob != '' AND glob NOT LIKE '#%'").distinct()
    globs = [r.glob for r in lines.limit(MAX_GLOBS + 1).collect()]
    if len(globs) > MAX_GLOBS:
        raise ValueError(f"more than {MAX_GLOBS} globs")
    return tuple(sorted(globs))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, blocked: tuple[str, ...] = BLOCKED_GLOBS, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` to every row.

    A rule fits its host and all subdomains where the path starts with the
    rule's; the longest rule decides. Where none fits, a URL is blocked if a
    glob of ``blocked`` fits its canonical host and path, which ``pattern``
    then names, and allowed otherwise; :func:`read_globs` reads longer lists.
    A NULL URL and one without ``://`` have an empty host and path and are
    allowed. Repeated URLs get equal verdicts.
    """
    ranked = sorted(rules, key=lambda r: (-len(r.name), r.name))
    by_rule, by_glob = GlobAutomaton([r.glob for r in ranked]), GlobAutomaton(list(blocked))

    def make(urls: list[str]) -> list[pa.Array]:
        parts = [host_and_path(u) for u in urls]
        named = by_rule.match([f".{host}{path}" for host, path in parts])
        listed = by_glob.match([f".{canonical(host, path)}" for host, path in parts])
        rule = [ranked[row.argmax()] if row.any() else None for row in named]
        pattern = [blocked[row.argmax()] if row.any() and not r else None for row, r in zip(listed, rule)]
        verdict = [r.verdict if r else "block" if p else "allow" for r, p in zip(rule, pattern)]
        hosts, paths = zip(*parts) if parts else ((), ())
        columns = (hosts, paths, [r and r.name for r in rule], pattern, verdict)
        return [pa.array(c, pa.string()) for c in columns]

    return with_text_columns(pages, make, JUDGED, url)
