import math
import random

import numpy as np

from blotter.llm import passage_quality
from blotter.llm.passage_quality import FEATURES, AttentionScorer, learn_quality, passages, score_quality


def test_gradients_agree_with_differences():
    rng = np.random.default_rng(0)
    scorer = AttentionScorer(np.zeros(FEATURES), np.ones(FEATURES))
    scorer.params = [p.astype(np.float64) for p in scorer.params]
    x, first, labels = rng.normal(size=(7, FEATURES)), np.array([0, 3, 4]), np.array([1.0, 0.0, 1.0])

    def loss():
        total = 0.0
        for part, y in zip(np.split(x, first[1:]), labels):
            hidden, _, _, attention = scorer.encode(part)
            s = attention @ hidden / attention.sum() @ scorer.params[5] + scorer.params[6][0]
            total += np.log1p(np.exp(-s if y else s))
        return total / len(labels)

    for p, g in zip(scorer.params, scorer.gradients(x, first, labels)):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        p[at] += 1e-5
        up = loss()
        p[at] -= 2e-5
        assert abs((up - loss()) / 2e-5 - g[at]) < 1e-5
        p[at] += 1e-5


def made_up(rng, good):
    """Made-up text: words, or words with one passage of shouted junk among them."""
    words = ["".join(rng.choices("aeinrst", k=rng.randrange(2, 9))) for _ in range(rng.randrange(80, 900))]
    if not good:
        at = rng.randrange(len(words))
        words[at:at] = ["BUY!! NOW!!"] * 90
    return " ".join(words)


def test_one_bad_passage_is_found_in_held_out_documents(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, i % 3 > 0), int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 600] + [(None, 1), (5000, None)], "doc_id long, quality int")
    scorer = learn_quality(docs, labels)
    held = {r.doc_id: r.score for r in score_quality(docs.where("doc_id >= 600"), scorer).collect()}
    assert sum((held[i] >= 0.5) == bool(y) for i, _, y in rows if i >= 600) >= 285


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, "é" * 3_000_000, "x")], "doc_id long, text string, score string")
    scorer = learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    got = [(r.doc_id, r.score) for r in score_quality(docs, scorer).collect()]
    assert len(got) == 4 and all(0 <= s <= 1 for _, s in got) and len({s for i, s in got if i < 3}) == 1
    assert sum(map(len, passages("é" * 3_000_000))) == 5860
    assert score_quality(docs.limit(0), scorer).count() == 0


def test_training_reads_no_more_than_allowed(spark, monkeypatch):
    # Made-up texts of 1,000 bytes each; with room for three of them, three are read.
    docs = spark.createDataFrame([(k, "x" * 1000) for k in range(9)] + [(9, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(9)], "doc_id long, quality int")
    read = []
    monkeypatch.setattr(passage_quality, "fit", lambda documents, labels: read.append(len(documents)))
    for room in (3500, 10**6):
        passage_quality.learn_quality(docs, labels, max_bytes=room)
    assert read == [3, 9]


def plain_score(scorer, text):
    """The definition, passage by passage."""
    w, b, v, u, a, out, bias = (p.astype(float) for p in scorer.params)
    encoded = [np.maximum(scorer.scaled(f) @ w + b, 0) for block in passage_quality.passages(text) for f in block]
    attention = np.array([math.exp(sum(np.tanh(h @ v) / (1 + np.exp(-(h @ u))) * a)) for h in encoded])
    whole = sum(share * h for share, h in zip(attention / attention.sum(), encoded))
    return 1 / (1 + math.exp(-(whole @ out + bias[0])))


def test_score_equals_the_definition():
    rng = np.random.default_rng(5)
    scorer = passage_quality.AttentionScorer(np.zeros(passage_quality.FEATURES), np.ones(passage_quality.FEATURES), 3)
    for size in (0, 1, 1023, 1024, 1025, 9000):
        text = "".join(map(chr, rng.integers(32, 127, size)))
        assert abs(scorer.score(text) - plain_score(scorer, text)) < 1e-4
