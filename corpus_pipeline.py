"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  Its result is to be
written before the next stage starts, which removes the tables behind it:

1. ``quality``: texts that the quality vote rejects go.
2. ``near_duplicates``: one document of each group of near copies stays.
3. ``secrets``: passwords, keys and tokens are masked in the texts.
4. ``mixture``: sources are mixed to target weights.
5. ``packing``: texts become token sequences of fixed length.

Stages hand whole texts to Python, so they lower the session's Arrow batch size to
``TEXTS_AT_ONCE`` rows.  It stays lowered, as results are computed after a stage returns.
"""

from __future__ import annotations

import os
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formtally.llm import mixing, packing, quality, secrets, simhash
from formtally.llm.tokens import definition_of
from formtally.session import discard, materialize, remove_scratch, scratch_tables

#: Most texts in one Arrow batch.  Spark and its Python workers each hold a few batches per task.
TEXTS_AT_ONCE = 1024
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

_behind_last_stage: set[str] = set()


def _stage(work):
    """A stage that first removes the scratch tables of the one before it, unless ``docs`` still reads them.

    Its texts go to Python in small batches.
    """
    @wraps(work)
    def stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
        remove_scratch(_behind_last_stage, but_of=docs)
        _behind_last_stage.clear()
        if not 0 < int(spark.conf.get(_BATCH_ROWS)) <= TEXTS_AT_ONCE:
            spark.conf.set(_BATCH_ROWS, TEXTS_AT_ONCE)
        before = scratch_tables()
        out = work(spark, docs, source_dir)
        _behind_last_stage.update(scratch_tables() - before)
        return out

    return stage


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells all rows apart, also where ids repeat or are missing, and its name."""
    key = "row_key"
    while key in docs.columns:
        key += "_"
    return materialize(docs.withColumn(key, F.monotonically_increasing_id()), "rows"), key


@_stage
def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that score at least 0.7 for quality; labels come from the folder's ``labels``."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return quality.keep(docs, quality.fit(docs, labels), least=0.7)


@_stage
def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; a null id comes last.

    Different texts all stay, also if they share an id or have none.
    """
    rows, key = _numbered(docs)
    found = simhash.near_duplicates(rows, shingle=4, max_bits=4, doc_id=key)
    found = found.select(F.col("doc_id").alias("at"), "component_id")
    named = found.join(rows.select(F.col(key).alias("at"), "doc_id"), "at")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "at")).alias("first")
    kept = materialize(named.groupBy("component_id").agg(first).select(F.col("first.at").alias(key)), "kept")
    # The list of kept rows grows with the corpus, so it is never broadcast.
    return rows.join(kept.hint("merge"), key, "left_semi").select(*docs.columns)


@_stage
def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced and ``n_chars`` counted anew."""
    return secrets.redact(docs, secrets.fit(docs)).withColumn("n_chars", F.length("text").cast("bigint"))


@_stage
def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: sources weigh 3, 1 and 2 in turn."""
    rows, key = _numbered(docs)
    # The mix orders documents by id.  With the text in it, the order is the same however the
    # table is stored, and documents without an id are spread like all others.
    mixed = mixing.mix(rows.withColumn("doc_id", F.xxhash64("doc_id", "text")), mixing.turns(3, 1, 2),
                       share=1.5, most=2.0, carried=[key])
    return (mixing.mixed_documents(rows, mixed, key).select(*docs.columns)
            .withColumn("n_chars", F.length("text").cast("bigint")))


@_stage
def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of sequences of 2,048 tokens, with their token ids."""
    tokenizer = definition_of(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack(docs, tokenizer, length=2048, end_id=1)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        kept = materialize(stage(spark, docs, source_dir), name)
        discard(docs)
        docs = kept
    return docs
