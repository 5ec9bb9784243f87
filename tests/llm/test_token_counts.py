import os
import random

import pytest
from tokenizers import Tokenizer

from blotter.llm.token_counts import count_tokens, merge_counter


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(vocabulary_file):
    return Tokenizer.from_file(vocabulary_file)


def test_counts_equal_the_library(vocabulary_file, library):
    with open(vocabulary_file, encoding="utf-8") as f:
        counter = merge_counter(f.read())
    rng = random.Random(3)
    parts = [*"aeinrstAEß'.,!-  \n\t\x1c\x85 ", "'s", "Σ", "İ", "é", "한", "字", "🙂", "<|endoftext|>", "<|startoftext|>", "<|END", "|>"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) if rng.random() < 0.8 else chr(rng.randrange(0xD800)) for _ in range(rng.randrange(20)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_odd_rows(spark, vocabulary_file, library):
    texts = [None, "", " ", "a b", "a b", "abcdefghij" * 20000, "Ünicode"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, N_Tokens string")
    got = {r.doc_id: r for r in count_tokens(docs, vocabulary_file).collect()}
    assert [got[k].n_tokens for k in range(len(texts))] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert [got[k].n_bytes for k in range(len(texts))] == [len((t or "").encode()) for t in texts]
    assert [k for k in got if got[k].over_limit] == [5]
    assert count_tokens(docs.limit(0), vocabulary_file).collect() == []


def test_vocabulary_with_spaces_in_words_is_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        text = f.read()
    with pytest.raises(ValueError, match="reach across spaces"):
        merge_counter(text)
