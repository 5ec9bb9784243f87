"""Document quality by multiple-instance learning: a network reads passages, but learns from document labels.

Every passage of a text is encoded. A gated attention gives each passage a
weight, so that a telling one can decide, and the weighted sum of the
passages is scored. Only whole documents need labels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.texts import with_text_columns

PASSAGE_BYTES = 1024
# Passages of a text that are encoded at once.
BLOCK_PASSAGES = 4096
# Labelled documents that training reads at most, drawn by a hash.
MAX_LABELLED = 6000
# Text that training reads at most; its features take as much room again.
MAX_BYTES = 64_000_000
HIDDEN, ATTENTION, EPOCHS, BATCH, RATE = 24, 12, 12, 64, 0.004
FEATURES = 258


def passages(text: str) -> list[np.ndarray]:
    """Feature blocks of all passages: how often each byte occurs, how much repeats, and how long the passage is."""
    data = np.frombuffer(text.encode("utf-8", "replace") or b" ", np.uint8)
    blocks = []
    for at in range(0, len(data), PASSAGE_BYTES * BLOCK_PASSAGES):
        part = data[at : at + PASSAGE_BYTES * BLOCK_PASSAGES]
        n = -(-len(part) // PASSAGE_BYTES)
        size = np.full(n, PASSAGE_BYTES)
        size[-1] = len(part) - (n - 1) * PASSAGE_BYTES
        rows = np.zeros((n, PASSAGE_BYTES), np.uint8)
        rows.ravel()[: len(part)] = part
        owner = np.arange(len(part)) // PASSAGE_BYTES
        out = np.zeros((n, FEATURES), np.float32)
        out[:, :256] = np.sqrt(np.bincount(owner * 256 + part, minlength=n * 256).reshape(n, 256) / size[:, None])
        # Eight bytes at each place as one number: few different ones mean repeats.
        eights = np.sort(np.lib.stride_tricks.sliding_window_view(rows, 8, axis=1).copy().view(np.uint64)[..., 0], axis=1)
        out[:, 256] = (1 + (eights[:, 1:] != eights[:, :-1]).sum(axis=1)) / size
        out[:, 257] = size / PASSAGE_BYTES
        blocks.append(out)
    return blocks


class AttentionScorer:
    """The network: an encoder, gated attention over the passages of a document, and a logistic output."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = mean, spread
        shapes = [(FEATURES, HIDDEN), (HIDDEN,), (HIDDEN, ATTENTION), (HIDDEN, ATTENTION), (ATTENTION,), (HIDDEN,), (1,)]
        self.params = [(rng.normal(0, s[0] ** -0.5, s) if len(s) > 1 or s[0] == ATTENTION else np.zeros(s)).astype(np.float32) for s in shapes]
        self.params[5] += rng.normal(0, 0.2, HIDDEN).astype(np.float32)

    def encode(self, features: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encoded passages, both halves of the gate, and attention before it is shared out.

        The gate lies between -1 and 1, so its exponential needs no scaling.
        """
        w, b, v, u, a, _, _ = self.params
        hidden = np.maximum(features @ w + b, 0)
        content, gate = np.tanh(hidden @ v), 1 / (1 + np.exp(-np.clip(hidden @ u, -30, 30)))
        return hidden, content, gate, np.exp(np.clip((content * gate) @ a, -30, 30))

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.spread, -8, 8)

    def score(self, text: str) -> float:
        """Probability of label 1."""
        weighted, total = np.zeros(HIDDEN), 0.0
        for block in passages(text):
            hidden, _, _, attention = self.encode(self.scaled(block))
            weighted += attention @ hidden
            total += float(attention.sum())
        return float(1 / (1 + np.exp(-np.clip(weighted / total @ self.params[5] + self.params[6][0], -30, 30))))

    def gradients(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss over documents, whose passages start at ``first``."""
        w, b, v, u, a, out, bias = self.params
        owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(features))))
        hidden, content, gate, attention = self.encode(features)
        share = attention / np.add.reduceat(attention, first)[owner]
        whole = np.add.reduceat(share[:, None] * hidden, first)
        error = (1 / (1 + np.exp(-np.clip(whole @ out + bias, -30, 30))) - labels) / len(labels)
        to_whole = error[:, None] * out
        to_share = (to_whole[owner] * hidden).sum(axis=1)
        to_attention = share * (to_share - np.add.reduceat(share * to_share, first)[owner])
        to_content = to_attention[:, None] * a * gate * (1 - content**2)
        to_gate = to_attention[:, None] * a * content * gate * (1 - gate)
        to_hidden = (share[:, None] * to_whole[owner] + to_content @ v.T + to_gate @ u.T) * (hidden > 0)
        return [features.T @ to_hidden, to_hidden.sum(0), hidden.T @ to_content, hidden.T @ to_gate, (content * gate).T @ to_attention, whole.T @ error, error.sum(keepdims=True)]


def fit(documents: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> AttentionScorer:
    """Train on the passage features and 0/1 labels of documents, with Adam."""
    every = np.concatenate(documents) if documents else np.zeros((1, FEATURES), np.float32)
    scorer = AttentionScorer(every.mean(0), every.std(0) + 0.01, seed)
    documents = [scorer.scaled(d) for d in documents]
    rng, step = np.random.default_rng(seed), 0
    mean, spread = [np.zeros_like(p) for p in scorer.params], [np.zeros_like(p) for p in scorer.params]
    for _ in range(EPOCHS):
        order = rng.permutation(len(documents))
        for at in range(0, len(order), BATCH):
            chosen = order[at : at + BATCH]
            first = np.cumsum([0, *(len(documents[k]) for k in chosen[:-1])])
            step += 1
            for p, g, m, v in zip(scorer.params, scorer.gradients(np.concatenate([documents[k] for k in chosen]), first, labels[chosen]), mean, spread):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return scorer


def learn_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", text: str = "text", limit: int = MAX_LABELLED, max_bytes: int = MAX_BYTES
) -> AttentionScorer:
    """Train on whole texts of at most ``limit`` rows of ``labels``, with at most ``max_bytes`` of text together.

    Rows are drawn by a hash; those with a NULL key or label don't count.
    Without labelled documents, every score is 0.5.
    """
    usable = labels.select(key, F.col(label).cast("int").alias("label")).dropna().where("label in (0, 1)")
    drawn = usable.orderBy(F.xxhash64(key), key, "label").limit(limit)
    # What training reads goes through one machine, so its size is known before any text moves.
    sizes = docs.select(key, F.coalesce(F.octet_length(text), F.lit(0)).alias("size")).join(F.broadcast(drawn), key).groupBy(key, "label").agg(F.sum("size").alias("size"))
    so_far = F.sum("size").over(Window.orderBy(F.xxhash64(key), key, "label"))
    drawn = sizes.withColumn("so_far", so_far).where(F.col("so_far") <= max_bytes).select(key, "label")

    def make(texts: list[str]) -> list[pa.Array]:
        return [pa.array([np.concatenate(passages(t)).tobytes() for t in texts], pa.binary())]

    chosen = docs.select(key, text).join(F.broadcast(drawn), key).select(text, "label")
    rows = with_text_columns(chosen, make, "features binary", text).select("features", "label").collect()
    rows.sort(key=lambda r: (bytes(r.features), r.label))
    return fit([np.frombuffer(r.features, np.float32).reshape(-1, FEATURES) for r in rows], np.array([r.label for r in rows], np.float32))


def score_quality(docs: DataFrame, scorer: AttentionScorer, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of label 1, to every row. NULL and empty texts are scored as one blank."""

    def make(texts: list[str]) -> list[pa.Array]:
        return [pa.array([scorer.score(t) for t in texts], pa.float64())]

    return with_text_columns(docs, make, "score double", text)
