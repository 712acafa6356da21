"""Operators on documents, against brute force and on odd rows."""

from __future__ import annotations

import math
import os
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from formtally.llm import language, lattice, mixing, packing, quality, secrets, simhash
from formtally.llm.tokens import WordEncoder, definition_of

# Made up for the tests: prose, near copies, blank and null texts, one very long text.
BASE = " ".join(f"word{i % 97} and other{i % 31}" for i in range(150))
TEXTS = {1: BASE, 2: BASE, 3: BASE + " tail", 4: "", 5: None, 6: " \n\t ", 7: "Ein kurzer Satz.", 8: "short",
         9: "long text " * 40_000, 10: "Ein kurzer Satz.", 11: "ünï — 漢字 Σ'S don't <|endoftext|>"}
SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars bigint, size int, score double, target int"


def docs_of(spark, texts=None):
    """Documents with columns whose names clash with those the operators compute."""
    texts = TEXTS if texts is None else texts
    return spark.createDataFrame(
        [(i, t, None if i == 7 else "ab"[i % 2], ("en", "de", None)[i % 3], 1, 2, 3.0, 4) for i, t in texts.items()],
        SCHEMA)


def simple_fingerprint(text, size=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    texts = {i: t for i, t in TEXTS.items() if i != 9}
    prints = {i: simple_fingerprint(t) for i, t in texts.items()}
    want = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if (prints[i] ^ prints[j]).bit_count() <= 4:
                    want[i] = min(want[i], want[j])
    got = simhash.near_duplicates(docs_of(spark, texts)).collect()
    assert {r["doc_id"]: r["bits"] % (1 << 64) for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert simhash.near_duplicates(docs_of(spark, {})).collect() == []


def test_links_of_large_cells_connect_what_all_pairs_connect():
    draw = np.random.default_rng(1)
    bits = np.unique(np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (300, 5)).astype(np.uint64), axis=1))
    ids = np.arange(len(bits))
    a, b = simhash._links(ids, bits, np.array([0, len(ids)]), 4)
    assert len(a) < len(ids)

    def groups(pairs):
        label = list(ids)
        for _ in ids:
            for x, y in pairs:
                label[x] = label[y] = min(label[x], label[y])
        return label

    near = [(i, j) for i in ids for j in ids[:i]
            if np.bitwise_count(bits[i] ^ bits[j]) <= 4]
    assert groups(list(zip(a, b))) == groups(near)


def test_mix_meets_targets_and_is_repeatable(spark):
    rows = mixing.mix(docs_of(spark), mixing.turns(3, 1, 2), share=1.5, most=2.0, shards=4).collect()
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert r["size"] == len((TEXTS[r["doc_id"]] or "").encode().split())
        assert 0 <= r["taken"] <= 2 * r["size"] and r["taken"] == sum(d["words"] for d in r["draws"])
        taken[r["source"]] += r["taken"]
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source in target:
        assert abs(taken[source] - target[source]) < 1 and target[source] <= 2 * size[source]
    again = mixing.mix(docs_of(spark), mixing.turns(3, 1, 2), share=1.5, most=2.0, shards=4).collect()
    assert sorted(rows, key=str) == sorted(again, key=str)
    assert mixing.mix(docs_of(spark, {}), mixing.turns(1)).collect() == []


def test_capped_targets_share_the_excess_by_weight():
    assert mixing.capped_targets([10, 100, 100], [3, 1, 2], 1.0, 2.0) == pytest.approx([20, 190 / 3, 380 / 3])


def test_shard_quotas_add_up():
    quotas = mixing.shard_quotas([100, 7, 0, 33], 8, 1)
    assert quotas.sum(axis=1).tolist() == [100, 7, 0, 33] and quotas.min() >= 0
    assert quotas.sum(axis=0).max() - quotas.sum(axis=0).min() <= 1


def test_packing_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(docs_of(spark), definition_of(path), length=256, group_tokens=20_000).toPandas()
    whole = Tokenizer.from_file(path)
    for doc_id, text in TEXTS.items():
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
        assert (own.doc_tokens == len(ids)).all()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.length.cumsum() - sequence.length == sequence.offset).all()
        filled = int(sequence.length.sum())
        assert filled <= 256 and filled.bit_count() == 1


def test_word_ids_are_those_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, words = Tokenizer.from_file(path), WordEncoder(definition_of(path))
    # Made-up texts with added tokens, decomposed accents and punctuation.
    for text in ("one <|endoftext|> two", "one<|endoftext|>\ntwo", "<|ENDOFTEXT|> One <|EndOfText|> two",
                 "cafe\u0301 au lait", "CAFE\u0301, J\u030cA x\u0338. y", "a=\u0338 b", "end|> <|of. text|>. x",
                 "Well... (yes)! \u201cno\u201d, it's 5%; dogs' a_. b", "x<|endoftext|>. y <|startoftext|>, z", "İ. x"):
        assert np.frombuffer(words.encode(text), words.dtype).tolist() == \
            whole.encode(text, add_special_tokens=False).ids, text


def test_secrets_are_found_and_masked(spark):
    # Made-up credentials.
    texts = {1: 'x token = "abcdef123456" AKIA' + "Q7" * 9, 2: "api-key: no; password: a", 3: None, 4: "",
             5: "é secret: " + "0f" * 16}
    found = {r["doc_id"]: [tuple(s) for s in r["found"]] for r in secrets.scan(docs_of(spark, texts), None).collect()}
    assert found == {1: [("assign", 2, 23), ("access", 25, 47)], 2: [], 3: [], 4: [],
                     5: [("assign", 2, 42), ("hex", 10, 42)]}
    masked = secrets.redact(docs_of(spark, texts), None)
    assert masked.columns == docs_of(spark).columns
    assert {r["doc_id"]: r["text"] for r in masked.collect()} == {
        1: 'x [secret]" [secret]', 2: texts[2], 3: None, 4: "", 5: "é [secret]"}


def test_copies_of_a_line_take_one_place_among_the_examples(spark, monkeypatch):
    monkeypatch.setattr(secrets, "KeyNetwork", lambda shown, labels: (shown, labels))
    # Made-up keys and lines, each of them in ten copies.
    texts = [f"{i:032x}" for i in range(8)] + ["-" * (20 + i) for i in range(8)]
    shown, labels = secrets.fit(docs_of(spark, dict(enumerate(texts * 10))), fit_findings=8)
    assert len({s[16:] for s in shown}) == 16 and labels.sum() == 8


def test_threshold_comes_from_all_held_out_examples(spark, monkeypatch):
    counted = []
    calibrate = secrets.KeyNetwork._calibrate

    def watched(network, raw, labels, *counts):
        counted.append(sum(map(np.sum, counts)))
        calibrate(network, raw, labels, *counts)

    monkeypatch.setattr(secrets.KeyNetwork, "_calibrate", watched)
    # Made-up keys and lines.
    draw = np.random.default_rng(4)
    texts = ["".join(draw.choice(list(letters), 32)) for letters in ("0123456789abcdef", "GHIJKLMNOPQRSTUV") for _ in range(300)]
    network = secrets.fit(docs_of(spark, dict(enumerate(texts))), fit_findings=40)
    assert 80 < counted[-1] < 160
    right = network.accepts([secrets.in_context(t, 0, 32) for t in texts]) == np.repeat([True, False], 300)
    assert right.mean() > 0.95


def test_key_network_tells_keys_from_words():
    draw = np.random.default_rng(2)
    keys = ["".join(draw.choice(list("0123456789abcdef"), 32)) for _ in range(300)]
    words = ["".join(draw.choice(["the", "an", "er", "ing", "st", "on"], 9)) for _ in range(300)]
    shown = [secrets.in_context(f"see {w} here", 4, 4 + len(w)) for w in keys + words]
    network = secrets.KeyNetwork(shown[::2], np.repeat([1.0, 0.0], 150))
    right = network.accepts(shown[1::2]) == np.repeat([True, False], 150)
    assert right.mean() > 0.95


def test_key_threshold_keeps_the_recall_where_scores_overlap():
    draw = np.random.default_rng(6)
    network = secrets.KeyNetwork(["\0" * 20] * 10, np.tile([1.0, 0.0], 5))
    labels = np.repeat([1.0, 0.0], [500, 1500])
    raw = draw.normal(labels, 1)
    network._calibrate(raw, labels)
    found = network.chances_of(raw) >= network.threshold
    assert found[:500].mean() >= secrets.RECALL and network.precision == pytest.approx(labels[found].mean())


def test_language_and_quality_on_odd_rows(spark):
    got = language.identify(docs_of(spark), language.fit(docs_of(spark))).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        assert r["lang_pred"] in (("und",) if r["doc_id"] in (4, 5, 6) else ("en", "de")) and 0 <= r["score"] <= 1
    assert {r["lang_pred"] for r in language.identify(docs_of(spark), None).collect()} == {"und"}
    labels = spark.createDataFrame([(1, 1), (7, 0), (8, None)], "doc_id bigint, label int")
    for vote in (quality.fit(docs_of(spark), labels), None):
        scores = {r["doc_id"]: r["score"] for r in quality.score(docs_of(spark), vote).collect()}
        assert scores.keys() == TEXTS.keys() and all(0 <= s <= 1 for s in scores.values())
        assert scores[4] == scores[5] == scores[6] == 0
    assert quality.fit(docs_of(spark, {}), labels) is None


def test_quality_vote_needs_no_full_table_of_terms():
    draw = np.random.default_rng(8)
    labels = np.arange(quality.FIT_ROWS) % 2
    terms = [np.unique(draw.integers(label * 2000, label * 2000 + 2000, 50)) for label in labels]
    shares = [np.full(len(t), 0.02, np.float32) for t in terms]
    tracemalloc.start()
    vote = quality.NeighbourVote(terms, shares, labels)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < len(labels) * quality.TERMS * 4 / 4
    assert ((vote.scores(vote.vectors[:200]) > 0.5) == labels[:200]).mean() > 0.95


def test_languages_are_told_by_groups_inside_words():
    # Made-up languages without spaces, which share the beginnings and endings of all words.
    draw = np.random.default_rng(9)
    letters = {"aa": list("かきくけこさし"), "bb": list("たちつてとなに")}
    texts = [("xxxxx" + "".join(draw.choice(letters[lang], 40)) + "xxxxx", lang) for lang in letters for _ in range(60)]
    model = language.LanguageModel([t.encode() for t, _ in texts[::2]], [lang for _, lang in texts[::2]])
    assert [found for found, _ in model.languages_of([t.encode() for t, _ in texts[1::2]])] == \
        [lang for _, lang in texts[1::2]]


def test_rare_languages_are_learned(spark):
    # Made-up texts; one language has a single document, and it has no id.
    rows = [(i, f"the common words number {i}", "en") for i in range(300)] + [(None, "zwölf böse Füße", "de")]
    model = language.fit(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), fit_rows=5)
    assert model.languages == ["de", "en"]


def test_forward_backward_sums_over_all_labellings():
    draw = np.random.default_rng(3)
    evidence, moves = draw.uniform(0.1, 1, (5, 2)), draw.uniform(0.1, 1, (2, 2))
    found, _, _ = language.forward_backward(evidence, moves, np.array([True, False, False, True, False]))
    weight = np.zeros((5, 2))
    for code in range(32):
        labels = [code >> t & 1 for t in range(5)]
        chance = math.prod(evidence[t, x] for t, x in enumerate(labels))
        chance *= math.prod(moves[labels[t - 1], labels[t]] for t in (1, 2, 4))
        weight[range(5), labels] += chance
    assert found == pytest.approx(weight / weight.sum(axis=1, keepdims=True))


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    held = F.col("doc_id") % 3 == 1
    found = language.identify(docs.where(held), language.fit(docs.where(~held))).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    scored = quality.score(docs, quality.fit(docs, labels.where(~held))).join(labels.where(held), "doc_id")
    assert scored.agg(F.avg(((F.col("score") >= 0.7).cast("int") == F.col("label")).cast("int"))).first()[0] > 0.95


def test_text_scores_match_plain_counts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = {r["doc_id"]: r for r in lattice.score(docs_of(spark), F.col("doc_id") != 8, path).collect()}
    words = {i: (t or "").encode().lower().split() + [None] for i, t in TEXTS.items()}
    counts = Counter(w for i, own in words.items() if i != 8 for w in own)
    total = sum(counts.values())
    assert got.keys() == TEXTS.keys()
    for i, own in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["train_tokens"] == total
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(own), sum(w in counts for w in own))
        assert got[i]["score"] < 0 and got[i]["trained"] == (i != 8)
    assert lattice.score(docs_of(spark, {}), F.lit(True), path).collect() == []


def test_long_unseen_words_pay_for_their_whole_length(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # Made-up runs without spaces.
    texts = {1: BASE, 2: "q7" * 1250, 3: "q7" * 2500}
    got = {r["doc_id"]: r["score"] for r in lattice.score(docs_of(spark, texts), F.col("doc_id") == 1, path).collect()}
    assert got[3] < -2500 and got[3] == pytest.approx(2 * got[2], rel=0.01)


def test_lattice_sums_over_all_splits():
    pieces = lattice.PieceLattice.of_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    chance = dict(zip(pieces.pieces, np.exp(pieces.scores)))

    def splits(word):
        if not word:
            return 1.0
        out = sum(chance[word[:n]] * splits(word[n:]) for n in range(1, len(word) + 1) if word[:n] in chance)
        if word[0] not in chance:
            out += math.prod(chance[f"<0x{b:02X}>"] for b in word[0].encode()) * splits(word[1:])
        return out

    words = ["the", "erthan", "été", "\U0001F600z"]
    assert np.exp(pieces.log_chances(words)) == pytest.approx([splits("▁" + w) for w in words], rel=1e-9)


def test_folds_use_the_id_as_text(spark):
    from formtally.llm.jobs import fold
    got = spark.range(50).select("id", fold(F.col("id"), 7)).collect()
    assert all(f == zlib.crc32(str(i).encode()) % 7 for i, f in got)
