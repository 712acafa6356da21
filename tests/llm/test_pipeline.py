"""The corpus pipeline, stage by stage on a small table."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from formtally.session import materialize


def test_every_stage_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumns({c: F.lit(1) for c in ("size", "draw", "row_key", "key")})
    columns, kept = docs.columns, {r[0] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf001))
        assert docs.columns == columns, name
        now = {r[0] for r in docs.select("doc_id").collect()}
        assert now <= kept and len(now) > 0.5 * len(kept), name
        kept = now
    pieces = corpus_pipeline.pack_sequences(spark, docs, sf001)
    assert {r[0] for r in pieces.select("doc_id").distinct().collect()} == kept


def test_documents_with_missing_or_repeated_ids_stay(spark):
    # Made-up texts of 40 words that share none.
    texts = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(6)]
    ids = [None, None, 5, 5, 5, 2]
    docs = spark.createDataFrame([*zip(ids, texts), (None, texts[5]), (9, texts[5]), (5, texts[2])],
                                 "doc_id bigint, text string").selectExpr("*", "'a' source", "length(text) n_chars")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").persist()
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter(zip(ids, texts))
    mixed = corpus_pipeline.mix_sources(spark, kept, "").collect()
    assert sum(len(r["text"].split()) for r in mixed) == 1.5 * 6 * 40
    whole = Counter((r["doc_id"], r["text"]) for r in mixed if len(r["text"].split()) == 40)
    assert whole.keys() == set(zip(ids, texts)) and max(whole.values()) <= 2


def test_stages_hand_texts_to_python_in_small_batches(spark):
    def sizes(batches):
        yield from (pa.record_batch([pa.array([len(b)], pa.int64())], ["rows"]) for b in batches)

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    stage = corpus_pipeline._stage(lambda spark, docs, source_dir: docs.mapInArrow(sizes, "rows bigint"))
    try:
        for given, most in (("10000", 1024), ("0", 1024), ("100", 100)):
            spark.conf.set(setting, given)
            rows = [r["rows"] for r in stage(spark, spark.range(0, 3000, 1, 1), "").collect()]
            assert sum(rows) == 3000 and max(rows) == most
    finally:
        spark.conf.set(setting, before)
