"""Long texts and long words give the results of short ones, in bounded memory."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pytest

from formtally.llm import language, lattice, secrets


def peak_mb(work) -> float:
    tracemalloc.start()
    work()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak / 1e6


@pytest.fixture(scope="module")
def languages():
    texts = {"en": b"the cat and the dog went over the hill ", "de": b"der Hund und die Katze gingen durch den Wald "}
    return language.LanguageModel([t * 2 for t in texts.values()] * 20, list(texts) * 20)


def test_sections_of_a_text_are_read_as_one(languages, monkeypatch):
    draw = np.random.default_rng(4)
    words = b"the dog went and der Hund gingen durch 12 -- zz hill".split()
    texts = [b" ".join(draw.choice(words, 4000)) for _ in range(3)] + ["é ß\n".encode() * 3000 + b"  ", b"12 " * 4000]
    want = languages.languages_of(texts)
    monkeypatch.setattr(language, "_READ", 1)
    for text, (name, score) in zip(texts, want):
        assert len(text) > 2 * languages.section
        found = languages.language_of_long(text)
        assert found[0] == name and found[1] == pytest.approx(score, abs=1e-6)


def test_a_run_without_spaces_is_cut_between_characters():
    text = "日本語".encode() * 1000 + b" end"
    parts = list(language._sections(text, 4096))
    assert b"".join(parts) == text and all(p.decode() for p in parts) and max(map(len, parts)) <= 4096


def test_language_of_a_very_long_run_needs_bounded_memory(languages):
    text = b"the dog went " * 100_000 + b"x" * 10_000_000
    assert peak_mb(lambda: languages.language_of_long(text)) < 600


def test_pieces_of_a_run_respond_like_the_whole(monkeypatch):
    # Made-up key-like runs.
    draw = np.random.default_rng(5)
    runs = [secrets.in_context("".join(draw.choice(list("abcdef0123456789"), n)), 0, n) for n in (16, 200, 5000) * 8]
    labels = np.tile([1.0, 0.0, 1.0], 8)
    whole = secrets.KeyNetwork(runs, labels)
    monkeypatch.setattr(secrets, "_PIECE", 64)
    cut = secrets.KeyNetwork(runs, labels)
    assert cut._raw(runs) == pytest.approx(whole._raw(runs)) and cut.threshold == pytest.approx(whole.threshold)
    monkeypatch.undo()
    assert peak_mb(lambda: whole.accepts(["0f" * 5_000_000])) < 120


def test_words_are_split_in_groups_of_bounded_size(monkeypatch):
    pieces = lattice.PieceLattice.of_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    draw = np.random.default_rng(6)
    words = ["".join(draw.choice(list("thequickbrownfox+/é"), n)) for n in (3, 3, 3, 76, 76, 900)]
    times = np.arange(1, 7)
    chances, expected = pieces.log_chances(words), pieces.expected(words, times)
    monkeypatch.setattr(lattice, "_CHARACTERS", 100)
    assert pieces.log_chances(words) == pytest.approx(chances) and pieces.expected(words, times) == pytest.approx(expected)
    monkeypatch.undo()
    long = ["".join(row) for row in draw.choice(list("abcdefgh+/0123"), (10_000, 76))]
    assert peak_mb(lambda: pieces.expected(long, np.ones(len(long)))) < 150
