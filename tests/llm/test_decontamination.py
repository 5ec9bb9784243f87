import random

from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.decontamination import PassageIndex, find_leaks, plain


def fewest_edits(passage, text):
    """Edit distance between a passage and its best place in a text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        before, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(before[j - 1] + (a != b), before[j] + 1, row[j - 1] + 1))
    return min(row)


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10**6), st.integers(0, 16))
def test_finds_what_the_full_table_finds(seed, changes):
    # Made-up words; the passage is put into the text with random edits.
    rng = random.Random(seed)
    words = ["ba", "bab", "abba", "ca", "cab", "bac", "acca", "b"]
    passage = " ".join(rng.choices(words, k=30))
    copy = list(passage)
    for _ in range(changes):
        copy[rng.randrange(len(copy))] = rng.choice(["", "x", "b", "ab"])
    text = " ".join([*rng.choices(words, k=rng.randrange(20)), "".join(copy), *rng.choices(words, k=rng.randrange(20))])
    index = PassageIndex([(7, passage)])
    a, b = ("".join(map(chr, plain(t))) for t in (passage, text))
    want = fewest_edits(a, b)
    got = index.search(text)
    assert got == ([{"item_id": 7, "edits": want}] if want <= index.budget[0] else [])


def test_fewest_edits_over_very_many_copies():
    passage = "a grey heron stood in the shallow water and waited for the evening to come"
    index = PassageIndex([(1, passage)])
    twice, once = passage.replace("heron", "herring"), passage.replace("grey", "gray")
    text = " then ".join([twice, once, twice] * 3000)
    assert index.search(text) == [{"item_id": 1, "edits": 1}]
    assert index.search(text + " " + passage) == [{"item_id": 1, "edits": 0}]


def test_leaks_of_odd_rows(spark, monkeypatch):
    passage = "The quick brown fox jumps over the lazy dog, and then it sleeps for the rest of the day."
    docs = spark.createDataFrame(
        [(1, None, 5), (2, "", 5), (3, "Before. " + passage.upper().replace(" ", "\n") + " After.", 5), (3, passage, 5), (4, "dog " * 40_000, 5)],
        "doc_id long, text string, leaks int",
    )
    items = [(9, passage), (9, passage), (2, "short"), (None, passage), (3, None), (1, passage.replace("lazy", "hazy"))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = [(1, []), (2, []), (3, [(1, 1), (9, 0)]), (3, [(1, 1), (9, 0)]), (4, [])]

    def leaks(found):
        return sorted((r.doc_id, sorted(map(tuple, r.leaks))) for r in found.collect())

    assert leaks(find_leaks(docs, benchmark)) == want
    monkeypatch.setattr("blotter.llm.decontamination.BLOCK_CHARS", 50)
    assert leaks(find_leaks(docs, benchmark)) == want
    assert leaks(find_leaks(docs, benchmark.limit(0))) == [(i, []) for i in (1, 2, 3, 3, 4)]
    assert find_leaks(docs.limit(0), benchmark).count() == 0
