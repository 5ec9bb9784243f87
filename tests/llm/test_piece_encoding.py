import os
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from blotter.llm.piece_encoding import PieceTable, encode_pieces, merge

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@cache
def both():
    return PieceTable(Path(MODEL).read_bytes()), SentencePieceProcessor(model_file=MODEL)


PARTS = st.one_of(st.sampled_from([" ", "  ", "the", "ing", "ation", "er", "==", "...", "\n", "\t", "\0", "▁", "é", "é", "😀", "12", "<s>", "<0x0A>"]), st.text(max_size=6))


@settings(max_examples=1500, deadline=None)
@given(st.lists(PARTS, max_size=12).map("".join))
def test_ids_and_text_equal_the_library(text):
    mine, library = both()
    ids, decoded = mine.encode_and_decode(text)
    want = library.encode(text)
    assert np.frombuffer(ids, np.int32).tolist() == want
    assert decoded == library.decode(want)


@settings(max_examples=300, deadline=None)
@given(st.text("▁aethinrs=", min_size=1, max_size=24))
def test_prefix_table_equals_merging(text):
    mine, _ = both()
    assert mine.split(text) == merge(text, mine.scores)


def test_whole_texts_need_no_word_cache(monkeypatch):
    mine = PieceTable(Path(MODEL).read_bytes())
    text = "one  two three   " * 50
    want = mine.encode_and_decode(text)
    mine.by_word = False
    assert mine.encode_and_decode(text) == want


def test_odd_rows(spark):
    long = "longword" * 20_000
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, long, "x"), (4, " a b ", "x"), (4, " a b ", "x")], "doc_id long, text string, decoded string")
    rows = encode_pieces(docs, MODEL).collect()
    assert sorted((r.doc_id, r.decoded) for r in rows) == [(1, ""), (2, ""), (3, long), (4, " a b "), (4, " a b ")]
    assert {r.doc_id: r.token_ids for r in rows}[3] == both()[1].encode(long)
    assert encode_pieces(docs.limit(0), MODEL).count() == 0


def test_models_of_another_kind_are_refused():
    with pytest.raises(Exception):
        PieceTable(b"not a model")
