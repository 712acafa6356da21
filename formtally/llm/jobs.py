"""Jobs over a folder of corpus tables: each applies one operator to a whole table.

Every job takes a session and the folder that holds ``documents``,
``embeddings``, ``pages`` and ``labels`` as Parquet, and returns one row per
document, vector, page, piece or result, with the columns its docstring names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formtally.llm import (
    language, lattice, mixing, neighbours, packing, quality, secrets, simhash, token_counts, urls,
    vector_duplicates,
)
from formtally.llm.tokens import definition_of


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id, fingerprint, component_id``: near copies share a component."""
    found = simhash.near_duplicates(_table(spark, source_dir, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: words the mix takes of each document.

    Sources weigh 3, 1 and 2 in turn, share half as many words again as there
    are, and none gives more than two passes of its documents.
    """
    mixed = mixing.mix(_table(spark, source_dir, "documents"), mixing.turns(3, 1, 2), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``: pieces of sequences of 2,048 tokens.

    ``tokenizer`` is a tokenizer's JSON file, by default the word-level one in ``$TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(_table(spark, source_dir, "documents"), definition_of(path), length=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page's address."""
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    return urls.judge(_table(spark, source_dir, "pages"), rules)


def fold(doc_id, folds: int):
    """The fold of a document, the same in every run: CRC-32 of its id as text."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % folds


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted``; labels of held-out documents are never read."""
    docs = _table(spark, source_dir, "documents")
    labels = _table(spark, source_dir, "labels").where(fold(F.col("doc_id"), 4) != 2)
    scored = quality.score(docs, quality.fit(docs, labels.select("doc_id", F.col("quality").alias("label"))))
    return scored.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score``; languages of held-out documents are never read."""
    docs = _table(spark, source_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    found = language.identify(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` for every document.

    ``spans`` lists all secrets as ``kind:start:end``; ``base_sha256`` is the
    digest of those that patterns alone find.
    """
    docs = _table(spark, source_dir, "documents")
    found = secrets.scan(docs, secrets.fit(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "learned")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed("found").alias("spans"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: the five nearest vectors of every fiftieth one."""
    return neighbours.nearest(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: vectors at cosine 0.9 or more are linked, one per component is kept."""
    found = vector_duplicates.near_duplicates(_table(spark, source_dir, "embeddings"), least_cosine=0.9)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def text_likelihood(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    ``vocabulary`` is a subword vocabulary file, by default the 32,000-piece one in ``$TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = lattice.score(_table(spark, source_dir, "documents"), fold(F.col("doc_id"), 7) != 2, path)
    return found.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document; the limit is 1,024 tokens.

    ``tokenizer`` is a tokenizer's JSON file, by default the byte-level one in ``$TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(_table(spark, source_dir, "documents"), definition_of(path))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)
