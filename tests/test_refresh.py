"""Stored tables: refreshes are idempotent and match a full recomputation."""

from __future__ import annotations

import csv
import glob
import os
from datetime import datetime

import pytest

from pyspark.sql import functions as F

from formtally.plans import refresh, reports
from formtally.plans.records import latest_versions
from formtally.sources import export, ingest, tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_incremental_refresh_equals_full_and_is_idempotent(spark, sf001, workdir):
    subs = tables.submissions(spark, sf001)
    path = os.path.join(workdir, "daily")
    refresh.bootstrap_daily_revenue(subs, path, "2024-01-01 00:00:00")
    first = rows(refresh.refresh_daily_revenue(subs, path, "2024-01-01 00:00:00"))
    second = rows(refresh.refresh_daily_revenue(subs, path, "2024-01-01 00:00:00"))
    assert first == second == rows(reports.revenue_daily(subs))


def test_catalog_refresh_stores_every_report(spark, sf001, workdir):
    subs, counties = tables.submissions(spark, sf001), tables.counties(spark, sf001)
    out = refresh.report_catalog_refresh(subs, counties, workdir)
    counts = {r["report"]: r["row_count"] for r in out.collect()}
    assert set(counts) == set(refresh.CATALOG)
    for name, n in counts.items():
        assert spark.read.parquet(os.path.join(workdir, name)).count() == n
    again = {r["report"]: r["row_count"] for r in refresh.report_catalog_refresh(subs, counties, workdir).collect()}
    assert again == counts


def test_failed_report_keeps_previous_table(spark, sf001, workdir, monkeypatch):
    subs, counties = tables.submissions(spark, sf001), tables.counties(spark, sf001)
    refresh.report_catalog_refresh(subs, counties, workdir)
    before = rows(spark.read.parquet(os.path.join(workdir, "revenue_daily")))

    def broken(_):
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setattr(reports, "revenue_daily", broken)
    with pytest.raises(RuntimeError):
        refresh.report_catalog_refresh(subs, counties, workdir)
    assert rows(spark.read.parquet(os.path.join(workdir, "revenue_daily"))) == before


def test_ingest_round_trip_keeps_rows_and_order(spark, odd, workdir):
    subs, fields = tables.submissions(spark, odd), tables.form_fields(spark, odd)
    path = os.path.join(workdir, "typed")
    stored = ingest.ingest_submissions(subs, fields, path)
    assert stored.columns == subs.columns
    assert rows(stored) == rows(subs)
    again = ingest.ingest_submissions(subs, fields, path)
    assert again.count() == subs.count()


def test_ingest_of_text_export_types_values_and_nulls_bad_ones(spark, odd, workdir):
    fields = tables.form_fields(spark, odd)
    names = [r["field_name"] for r in fields.orderBy("field_pos").collect()]
    # A made-up CSV export with one bad number and one bad date.
    line = {n: "" for n in names}
    line.update(submission_id="5", submission_uuid="u", submitted_at="2024-01-02 03:04:05",
                form_version="v", Section="General_Sales", Sales_Date="2024-13-01",
                Sales_Total_Revenue="12.50", Quantity_Sold="lots", Receipt_number=" R-1 ")
    csv_dir = os.path.join(workdir, "csv")
    os.makedirs(csv_dir)
    with open(os.path.join(csv_dir, "part.csv"), "w") as fh:
        fh.write(",".join(names) + "\n" + ",".join(line[n] for n in names) + "\n")
    raw = ingest.read_export(spark, csv_dir, fields)
    stored = ingest.ingest_submissions(raw, fields, os.path.join(workdir, "typed"))
    r = stored.first()
    assert r["submission_id"] == 5 and r["Sales_Date"] is None and r["Quantity_Sold"] is None
    assert str(r["Sales_Total_Revenue"]) == "12.50" and r["Receipt_number"] == " R-1 "


def test_schema_check_blocks_moved_columns(spark, odd):
    subs, fields = tables.submissions(spark, odd), tables.form_fields(spark, odd)
    assert {r["status"] for r in ingest.export_schema_check(subs, fields).collect()} == {"ok"}
    moved = subs.select(*reversed(subs.columns))
    with pytest.raises(ValueError):
        ingest.require_loadable(moved, fields)
    extra = subs.withColumn("Extra", subs["Remarks"]).drop("Remarks")
    status = {r["field_name"]: r["status"] for r in ingest.export_schema_check(extra, fields).collect()}
    assert status["Extra"] == "extra" and status["Remarks"] == "missing"


def test_export_round_trip(spark, odd, workdir):
    subs = tables.submissions(spark, odd)
    out = {r["dataset"]: r for r in export.export_datasets(subs, workdir).collect()}
    assert len(out) == 7
    rev = spark.read.option("header", True).schema(
        spark.read.parquet(os.path.join(workdir, "Revenue", "parquet")).schema).csv(
        os.path.join(workdir, "Revenue", "csv"))
    pq = spark.read.parquet(os.path.join(workdir, "Revenue", "parquet"))
    assert rows(rev) == rows(pq) and out["Revenue"]["row_count"] == pq.count()
    assert out["Revenue"]["column_list"] == ",".join(pq.columns)


def test_exported_text_is_standard_csv(spark, odd, workdir):
    # Made-up remarks with quotes, commas, line breaks and spaces at the ends.
    typed = ['He said "hi", ok', '"', "two\nlines", " a, b ", "back\\slash\\", 'end"\n"']
    subs = tables.submissions(spark, odd)
    sales = spark.createDataFrame([(t,) for t in typed], "Receipt_number string")
    sales = sales.select(*[F.col(c) if c == "Receipt_number" else F.lit("General_Sales" if c == "Section" else None)
                           .cast(subs.schema[c].dataType).alias(c) for c in subs.columns])
    export.export_datasets(sales, workdir)
    found = []
    for name in glob.glob(os.path.join(workdir, "Revenue", "csv", "*.csv")):
        with open(name, newline="", encoding="utf-8") as file:
            found += [r["Receipt_number"] for r in csv.DictReader(file)]
    assert sorted(found) == sorted(typed)
    loaded = ingest.read_export(spark, os.path.join(workdir, "Revenue", "csv"), tables.form_fields(spark, odd))
    assert sorted(r["Receipt_number"] for r in loaded.collect()) == sorted(typed)


def test_catalog_tables_equal_direct_reports_on_odd_rows(spark, odd, workdir):
    # The snapshot is partitioned by raw record-type text (trailing spaces,
    # lower case, NULL); every stored report must still equal the report
    # computed straight from the submissions.
    subs, counties = tables.submissions(spark, odd), tables.counties(spark, odd)
    refresh.report_catalog_refresh(subs, counties, workdir)
    for name in refresh.CATALOG:
        direct = refresh.build_report(name, subs, counties)
        stored = spark.read.parquet(os.path.join(workdir, name)).select(*direct.columns)
        assert rows(stored) == rows(direct), name


def test_merging_does_not_shuffle_current_records_again(spark):
    early, late = datetime(2024, 1, 1), datetime(2024, 2, 1)
    rows = spark.createDataFrame([(1, early, "a"), (1, late, "b"), (2, early, "c"), (2, early, "c"), (3, late, "d")],
                                 "submission_id bigint, submitted_at timestamp, Remarks string")
    batch = spark.createDataFrame([(7, 1, early, "older"), (8, 2, early, "tie"), (9, 2, early, None), (6, 4, late, "new")],
                                  "payload_id bigint, submission_id bigint, submitted_at timestamp, Remarks string")
    merged = refresh.merge_versions(latest_versions(rows), batch)
    got = {r["submission_id"]: (r["Remarks"], r["origin"], r[refresh.PAYLOAD]) for r in merged.collect()}
    assert got == {1: ("b", "export", None), 2: (None, "payload", 9), 3: ("d", "export", None), 4: ("new", "payload", 6)}
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString().split("Join")[0]
