"""What the jobs over whole text tables return, against plain Python over a small table with odd rows."""

import hashlib
import re
import zlib
from collections import Counter

import pytest
import sentencepiece
import xxhash

from blotter.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, odd):
    """Whole texts by document; NULL counts as empty everywhere."""
    return {r.doc_id: r.text or "" for r in queries.table(spark, odd, "documents").select("doc_id", "text").collect()}


def by_document(job, spark, root):
    rows = job(spark, root).collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_quality_rules(spark, odd, texts):
    got = by_document(queries.fertility_of_documents, spark, odd)
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = len({k + j for k, w in enumerate(windows) if w in often for j in range(3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        r = got[doc_id]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == want
        assert not (r.base_failed and r.kept)


RULES = {
    ("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block", ("com", "/fr/"): "allow", ("com", "/de/"): "block",
}


def test_url_rules(spark, odd):
    urls = Counter((r.page_id, r.url) for r in queries.table(spark, odd, "pages").select("page_id", "url").collect())
    got = Counter((r.page_id, r.host, r.path, r.rule) for r in queries.judged_pages(spark, odd).collect())
    verdicts = {r.rule: r.verdict for r in queries.judged_pages(spark, odd).collect() if r.rule}
    want = Counter()
    for (page_id, url), n in urls.items():
        found = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
        host, path = (re.sub("[A-Z]+", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
        fits = [h + p for h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want[page_id, host, path, max(fits, key=len, default=None)] += n
    assert got == want
    assert verdicts == {h + p: v for (h, p), v in RULES.items() if h + p in verdicts}


SECRETS = {
    "assign": re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]+)"),
}
SHORTEST = {"assign": 6, "access": 20, "hex": 24}


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, odd, texts):
    got = by_document(queries.near_duplicate_documents, spark, odd)
    prints = {k: fingerprint(t) for k, t in texts.items()}
    assert {k: r.fingerprint for k, r in got.items()} == {k: f"{f:016x}" for k, f in prints.items()}
    least = {}
    for doc_id, f in sorted(prints.items()):
        least.setdefault(f, doc_id)
    group = {f: f for f in least}

    def root(f):
        while group[f] != f:
            f = group[f]
        return f

    different = list(least)
    for k, a in enumerate(different):
        for b in different[:k]:
            if (a ^ b).bit_count() <= 4 and root(a) != root(b):
                low, high = sorted((root(a), root(b)), key=least.get)
                group[high] = low
    assert {k: r.component_id for k, r in got.items()} == {k: least[root(f)] for k, f in prints.items()}


def test_piece_ids(spark, odd, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=queries.piece_model())
    got = by_document(queries.encoded_documents, spark, odd)
    for doc_id, text in texts.items():
        ids = library.encode(text)
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), library.decode(ids))]
        assert [got[doc_id].n_tokens, got[doc_id].ids_sha256, got[doc_id].decoded_sha256] == [len(ids), *digests]


def test_quality_columns(spark, odd, texts):
    got = by_document(queries.scored_documents, spark, odd)
    assert got.keys() == texts.keys()
    for doc_id, r in got.items():
        assert r.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
