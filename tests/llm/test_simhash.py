import random

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.components import connected_components, saved
from blotter.llm.simhash import _pairs, _with_golay_keys, codewords, fingerprint, golay_keys, near_duplicates


def plain_fingerprint(text, words=4):
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Component by repeated search over all pairs."""
    parent = {k: k for k in prints}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in prints:
        for b in prints:
            if a < b and bin(prints[a] ^ prints[b]).count("1") <= 4:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {k: root(k) for k in prints}


def test_every_word_lies_near_a_codeword_and_shares_it_with_its_neighbours():
    words = np.arange(0, 1 << 23, 997)
    near = codewords(words)
    assert (near[:, 0] >= 0).all()
    for bit in (0, 7, 22):
        nearest = codewords(words ^ (1 << bit))[:, :1]
        assert (near == nearest).any(axis=1).all()


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 2**64 - 1), st.lists(st.integers(0, 63), min_size=0, max_size=4))
def test_close_fingerprints_share_a_segment_or_a_key(value, flipped):
    other = value
    for bit in flipped:
        other ^= 1 << bit
    a, b = (np.array([x], np.uint64).view(np.int64) for x in (value, other))
    cuts = [((1 << 22) - 1), ((1 << 21) - 1) << 22, ((1 << 21) - 1) << 43]
    shared = set(golay_keys(a, False)[0]) & set(golay_keys(b, True)[0])
    assert shared or any(value & c == other & c for c in cuts)


def test_components_equal_search_over_all_pairs(spark):
    # Made-up words: families of near copies, exact copies, empty and NULL texts, one very long text.
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(400)]
    texts = [None, "", " \n\t", "one", "ONE", "É one", "x " * 30_000]
    for _ in range(12):
        base = rng.choices(vocabulary, k=300)
        texts.append(" ".join(base))
        for _ in range(12):
            base = list(base)
            base[rng.randrange(300)] = rng.choice(vocabulary)
            texts.append(" ".join(base))
    texts += texts[20:40]
    rows = [(i * 3 + 1, t, "other") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    want = plain_components(prints)
    assert got == {i: (prints[i], want[i]) for i in prints}
    assert len(set(want.values())) < len(rows) / 3


def test_fingerprint_of_a_long_text_is_counted_in_blocks():
    text = " ".join(str(i) for i in range(70_000))
    assert fingerprint(text) == plain_fingerprint(text)


def test_keys_of_a_small_file_are_not_broadcast(spark):
    # A fingerprint has over a hundred keys, of which the size of its file tells nothing.
    prints = saved(spark.range(1000).selectExpr("xxhash64(id) AS print", "id AS part"), "fingerprints")
    links = _pairs(_with_golay_keys(prints, False), _with_golay_keys(prints, True), 4)
    for df in (links, near_duplicates(spark.createDataFrame([(1, "made up")], "doc_id long, text string"))):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()


def test_no_documents_give_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain_and_a_busy_node(spark):
    chain = [(i, i + 1) for i in range(60)]
    busy = [(1000, i) for i in range(1001, 1300)] + [(1000, 1000), (None, 5)]
    found = connected_components(spark.createDataFrame(chain + busy, "a long, b long"))
    got = {r.node: r.component for r in found.collect()}
    assert got == {i: 0 for i in range(1, 61)} | {i: 1000 for i in range(1001, 1300)}
