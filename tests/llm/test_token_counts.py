"""Token counts, against the tokenizer itself."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from formtally.llm import token_counts
from formtally.llm.tokens import definition_of

# Made-up texts: an added token, scripts without spaces, long runs, letters of the newest Unicode versions.
ODD = ["", "<|endoftext|>", "a<|endoftext|><|endoftext|> b", "<|END|>don't we'll  \n\n x", "漢字かな交じり文" * 90, "a" * 5001,
       "ab" * 700, "-=" * 3000, " " * 2001 + "x", "꟎'s \U00033479 ՘", "é \x85\x1c z", "0123456789" * 80]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_are_those_of_the_tokenizer(path, monkeypatch):
    whole = Tokenizer.from_file(path)
    draw = np.random.default_rng(3)
    letters = list("aabcdeest ,.'\n\t0é漢Σ\U0001F600") + ["<|endoftext|>", "the ", "ing"]
    texts = ODD + ["".join(draw.choice(letters, draw.integers(1, 80))) for _ in range(3000)]
    want = [len(whole.encode(t, add_special_tokens=False).ids) for t in texts]
    assert token_counts.TokenCounter(definition_of(path)).count(texts) == want
    monkeypatch.setattr(token_counts, "_STRETCH", 20)
    monkeypatch.setattr(token_counts, "_LONG", 5)
    assert token_counts.TokenCounter(definition_of(path)).count(texts) == want


def test_counts_of_a_table(spark, path):
    rows = [(1, "two words", 7), (1, None, 7), (None, "é", 7), (2, "", 7), (3, "word " * 400_000, 7)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_tokens int")
    got = token_counts.count_tokens(docs, definition_of(path))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [(1, 9, 2), (1, 0, 0), (None, 2, 1), (2, 0, 0), (3, 2_000_000, 400_001)], key=repr)
    assert token_counts.count_tokens(docs.limit(0), definition_of(path)).collect() == []


def test_other_tokenizers_are_refused(path):
    with pytest.raises(ValueError):
        token_counts.TokenCounter(definition_of(path.replace("byte_bpe_50k", "word_bpe_49k")))
