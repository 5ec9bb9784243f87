import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from blotter.llm import token_alignment
from blotter.llm.token_alignment import Aligner, first_steps, link


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_links(a_ends, b_ends):
    """All overlaps, by comparing every token with every other."""
    a, b = ([(s, e) for s, e in zip([0, *ends], ends)] for ends in (a_ends, b_ends))
    return [(i, j) for i, (s, e) in enumerate(a) for j, (t, u) in enumerate(b) if max(s, t) < min(e, u)]


@pytest.mark.parametrize("piece", [1, 2, 7, 64])
def test_links_equal_all_overlaps(piece):
    rng = np.random.default_rng(4)
    for _ in range(50):
        size = int(rng.integers(1, 60))
        a, b = (np.append(np.flatnonzero(rng.random(size - 1) < 0.5) + 1, size) for _ in range(2))
        got = link(a, b, piece)
        assert sorted(zip(got.a.tolist(), got.b.tolist())) == plain_links(a, b)
        cuts = sorted(set(a.tolist()) & set(b.tolist()))
        assert got.group.tolist() == [int(np.searchsorted(cuts, a[i], "left")) if a[i] <= b[j] else int(np.searchsorted(cuts, b[j], "left")) for i, j in zip(got.a, got.b)]


def test_pieces_start_where_the_merge_would_be():
    a, b = np.array([1, 4, 4, 6, 9]), np.array([2, 4, 9])
    order = sorted([(e, 0) for e in a] + [(e, 1) for e in b])
    assert first_steps(a, b, np.arange(9)).tolist() == [sum(side == 0 for _, side in order[:n]) for n in range(9)]


def plain_alignment(texts, files):
    """The same measures text by text, with the libraries themselves."""
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    names = {i: t for t, i in first.get_vocab().items()}
    of = token_alignment.byte_characters()
    aligned = []
    for text in texts:
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        pieces = [bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(pieces) != (" " + text).encode():
            aligned.append(([], [], [], []))
            continue
        a_ends, b_ends = np.cumsum([len(bytes(of[c] for c in names[i])) for i in a]), np.cumsum([len(p) for p in pieces])
        groups, i, j = [], 0, 0
        for cut in sorted(set(a_ends.tolist()) & set(b_ends.tolist())):
            u, v = int(np.searchsorted(a_ends, cut)) + 1, int(np.searchsorted(b_ends, cut)) + 1
            groups.append(",".join(map(str, a[i:u])) + "|" + ",".join(map(str, b[j:v])))
            i, j = u, v
        aligned.append((a, b, groups, [(a[i], b[j]) for i, j in plain_links(a_ends, b_ends)]))
    counts = Counter(pair for *_, links in aligned for pair in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (len(a), len(b), len(g), len(links), ";".join(g), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links))
        for a, b, g, links in aligned
    ]


# With a share of 1 no pair is frequent, so all go through the join.
@pytest.mark.parametrize("share", [2e-6, 0.05, 1.0])
def test_measures_equal_the_plain_ones(spark, files, monkeypatch, share):
    monkeypatch.setattr(token_alignment, "FREQUENT_SHARE", share)
    texts = ["The cat sat.", "", None, "The cat sat.", "Ein Übermut 字🙂 <|endoftext|>", "▁ is a mark", "a" * 3000, " " * 7000 + "x", "  two\n\nlines ", "The catalogue sat there."]
    docs = spark.createDataFrame([(k % 9, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, groups string").repartition(3)
    aligner = Aligner(*files)
    tokens = aligner.encode(docs)
    aligned = aligner.align(tokens).join(aligner.rate(tokens, aligner.count_links(tokens)), "row")
    got = sorted((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in aligned.collect())
    assert got == sorted((k % 9, *row) for k, row in enumerate(plain_alignment([t or "" for t in texts], files)))


def test_encoding_equals_the_libraries(files):
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        vocabularies = token_alignment.TwoVocabularies(a.read(), b.read())
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    rng = random.Random(8)
    for _ in range(4000):
        text = "".join(rng.choice([" ", " ", "\n", "\t", "a", "the", "Wort", "é", "字", "7", ".", "'s", "▁", "\u00a0"]) for _ in range(rng.randrange(1, 14)))
        a, b = (np.frombuffer(ids, vocabularies.packed).tolist() for ids in vocabularies.encode(text))
        kept = "▁" not in text
        assert (a, b) == ((first.encode(" " + text, add_special_tokens=False).ids, vocabularies.b.encode(text)) if kept else ([], [])), repr(text)


def test_empty_table(spark, files):
    aligner = Aligner(*files)
    tokens = aligner.encode(spark.createDataFrame([], "doc_id long, text string"))
    assert aligner.align(tokens).join(aligner.rate(tokens, aligner.count_links(tokens)), "row").collect() == []
