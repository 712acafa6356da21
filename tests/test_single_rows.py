"""Records that stand alone are neither sorted nor shuffled on the way to their latest version."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from formtally.operators import joins
from formtally.plans import erasure, history, refresh
from formtally.plans.records import latest_versions

EARLY, LATE = datetime(2024, 1, 1), datetime(2024, 2, 1)
SCHEMA = "submission_id bigint, submitted_at timestamp, Remarks string"


@pytest.mark.parametrize("mark_rows", [1, joins.MARK_ROWS])
def test_rows_set_apart_surely_have_no_partner(spark, monkeypatch, mark_rows):
    monkeypatch.setattr(joins, "MARK_ROWS", mark_rows)
    rows = spark.range(1000).withColumn("id", F.when(F.col("id") > 0, F.col("id")))
    keys = spark.range(0, 1000, 50).withColumn("id", F.when(F.col("id") > 0, F.col("id")))
    maybe, surely_not = joins.set_apart(rows, keys, "id")
    found, alone = [r["id"] for r in maybe.collect()], [r["id"] for r in surely_not.collect()]
    assert len(found) + len(alone) == 1000
    assert {r["id"] for r in keys.collect()} <= set(found) and not set(found) & set(alone)
    assert len(found) < 1000 if mark_rows == 1 else len(found) == 20


def test_only_repeated_records_are_grouped(spark):
    rows = spark.createDataFrame([(1, EARLY, "a"), (1, LATE, "b"), (2, EARLY, "c"), (2, EARLY, "c"), (3, LATE, "d")], SCHEMA)
    newest = latest_versions(rows)
    assert sorted(map(tuple, newest.collect())) == [(1, LATE, "b"), (2, EARLY, "c"), (3, LATE, "d")]
    alone = newest._jdf.queryExecution().optimizedPlan().children().apply(1).toString()
    assert "max_by" not in alone


def test_merged_exports_count_ids_once(spark, workdir):
    rows = [(1, EARLY, "a"), (1, LATE, "b"), (2, EARLY, "c"), (None, EARLY, "d"), (None, LATE, "e"), (4, None, "f")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{workdir}/export")
    export = spark.read.parquet(f"{workdir}/export")
    batch = spark.createDataFrame([(7, 2, LATE, "new"), (8, 2, LATE, "newer"), (9, 5, None, "undated")], "payload_id bigint, " + SCHEMA)
    merged = refresh.merge_exports(export, batch)
    assert sorted(((r["submission_id"], r["Remarks"]) for r in merged.collect()), key=repr) == [
        (1, "b"), (2, "newer"), (4, None), (None, "e")]
    assert "count(" not in merged._jdf.queryExecution().optimizedPlan().toString()


def test_merged_exports_and_history_agree_with_all_rows_grouped(spark):
    rows = spark.createDataFrame([(1, EARLY, "a"), (1, LATE, "b"), (2, EARLY, "c"), (3, LATE, "d"), (4, EARLY, "e")], SCHEMA)
    batch = spark.createDataFrame([(7, 2, EARLY, "tie"), (8, 3, EARLY, "older"), (9, 5, LATE, "new")],
                                  "payload_id bigint, " + SCHEMA)
    merged = refresh.merge_exports(rows, batch)
    want = {1: "b", 2: "tie", 3: "d", 4: "e", 5: "new"}
    assert {r["submission_id"]: r["Remarks"] for r in merged.collect()} == want
    told = history.with_validity(history.record_versions(rows, batch))
    assert sorted((r["submission_id"], r["version"], r["Remarks"], r["valid_to"]) for r in told.collect()) == [
        (1, 1, "a", LATE), (1, 2, "b", None), (2, 1, "tie", None), (3, 1, "older", LATE), (3, 2, "d", None),
        (4, 1, "e", None), (5, 1, "new", None)]
    named = rows.withColumns({c: F.lit("x") for c in erasure.ERASED if c != "Remarks"})
    gone = erasure.without_people(named, spark.createDataFrame([(1,)], "submission_id bigint"))
    assert {(r["submission_id"], r["erased"], r["Remarks"] is None) for r in gone.collect()} == {
        (1, True, True), (2, False, False), (3, False, False), (4, False, False)}
