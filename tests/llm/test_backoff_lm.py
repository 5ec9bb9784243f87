import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import backoff_lm


def plain_scores(rows):
    """The definition, word by word."""
    split = [(key, (text or "").lower().split()) for key, text in rows]
    counts = Counter(g for _, words in split for g in grams(words))
    total = sum(len(words) for _, words in split)
    out = {}
    for key, words in split:
        own, score = Counter(grams(words)), 0.0
        for i in range(len(words)):
            share = 1.0
            for first in range(max(0, i - 2), i):
                gram = tuple(words[first : i + 1])
                if counts[gram] > own[gram]:
                    score += math.log(share * (counts[gram] - own[gram]) / counts[gram[:-1]])
                    break
                share *= 0.4
            else:
                # Second words back off once, later ones twice.
                score += math.log(share * counts[words[i],] / total)
        n, before = out.get(key, (0, 0.0))
        out[key] = (n + len(words), before + score)
    return out


def grams(words):
    return [tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("share", [1e-4, 0.01, 1.0])
def test_scores_follow_the_definition(spark, monkeypatch, share):
    # Made-up words, with copies, odd rows and one very long text.
    monkeypatch.setattr(backoff_lm, "PART_WORDS", int(share * 1e6))
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É"]
    rows = [(i, " ".join(rng.choices(words, weights=range(1, 62), k=rng.randrange(40)))) for i in range(80)]
    rows += [(100, rows[3][1]), (101, rows[3][1]), (102, None), (103, ""), (104, "W1\nw2"), (105, "w5 w6 " * 20_000), (106, "x" * 100 + " once")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, pair int").repartition(3)
    got = {r.doc_id: r for r in backoff_lm.score_likelihood(docs).collect()}
    want = plain_scores(rows)
    assert got.keys() == want.keys()
    for key, (n, score) in want.items():
        assert got[key].n_words == n and got[key].log_score == pytest.approx(score, rel=1e-9, abs=1e-9)
        assert (got[key].mean_log_score is None) == (n == 0)


def test_rare_words_stay_apart_and_word_order_counts_beyond_pairs(spark):
    # Made-up texts: 70,000 words that occur twice each, and new pairings of them.
    words = [f"{i:x}q" for i in range(70_000)]
    known = [" ".join(words[i : i + 100]) for i in range(0, len(words), 100)]
    mixed = " ".join(words[i * 613] for i in range(100))
    rows = [*enumerate(known), *enumerate(known, 1000), (5000, mixed), (5001, "a b c"), (5002, "a b c"), (5003, "a b d b c"), (5004, "x" * 70), (5005, "y" * 70 + " y")]
    got = {r.doc_id: r.log_score for r in backoff_lm.score_likelihood(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] / 100 > -1.5 and got[5000] / 100 < -10
    want = plain_scores(rows)
    assert all(got[key] == pytest.approx(want[key][1], rel=1e-9) for key in (0, 699, 5000, 5001, 5003, 5004, 5005))


def test_no_documents(spark):
    assert backoff_lm.score_likelihood(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_counting_takes_less_room_than_the_texts_of_rare_words(spark):
    # Made-up texts of words that hardly ever meet twice.
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, " ".join(f"{rng.randrange(10**6):x}" for _ in range(500))) for i in range(400)], "doc_id long, text string")
    parts = docs.selectExpr("text", "doc_id % 2 AS part")
    asked = backoff_lm.ask_for_counts(parts, 3)
    sizes = [df.selectExpr("sum(n)", f"sum({room})").first() for df, room in ((asked, "length(gaps) + length(times)"), (backoff_lm.answer(asked), "length(counts)"))]
    assert sizes[0][0] == sizes[1][0] > 500_000
    assert sizes[0][1] < 6 * sizes[0][0] and sizes[1][1] < sizes[1][0]
    plan = backoff_lm.score_likelihood(docs)
    plan.collect()
    # Texts are shuffled once, for counting and for scoring.
    assert "ReusedExchange" in plan._jdf.queryExecution().executedPlan().toString()


def test_scoring_a_part_holds_little_more_than_its_hashes():
    # Made-up texts, 400,000 words in all.
    rng = random.Random(6)
    texts = [" ".join(f"{rng.randrange(10**5):x}" for _ in range(200)) for _ in range(2000)]
    part = pa.table({"id": range(len(texts)), "text": texts})
    hashes = np.unique(np.concatenate([h for grams in backoff_lm.grams_of_part(part) for h in grams.hashes]))
    answers = pa.Table.from_pylist([{"part": 0, "range": 0, "n": len(hashes), "counts": backoff_lm.pack(np.full(len(hashes), 2))}])
    tracemalloc.start()
    try:
        scored = backoff_lm.score_part(part, answers, 400_000)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert scored["n_words"].to_pylist() == [200] * 2000
    # 24 bytes a word for its own hashes, as much for sorted ones and for counts.
    assert peak < 120 * 400_000
