"""Datasets, search and paging: laws that must hold on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from formtally import jobs
from formtally.__main__ import parameters
from formtally.form import DATASETS
from formtally.operators.columns import resolve_columns, select_range
from formtally.operators import ordering
from formtally.operators.datasets import cell_text, dataset_by_name, page_rows, search_rows
from formtally.sources import tables


@pytest.fixture(scope="module")
def subs(spark, odd):
    return tables.submissions(spark, odd)


def test_datasets_are_disjoint_and_cover_known_sections(spark, subs):
    total = 0
    for name, spec in DATASETS.items():
        n = dataset_by_name(subs, name).count()
        assert n == subs.where(F.col("Section") == spec.section).count()
        total += n
    assert total == subs.where(F.col("Section").isin(*[s.section for s in DATASETS.values()])).count()


def test_dataset_columns_follow_form_order(subs):
    assert dataset_by_name(subs, "Visitors").columns == [
        "Date_of_Visit", "Visitor_s_name", "Visitor_s_Contact", "Visitor_s_County", "Visit_Purpose",
        "Visitor_Time_In", "Visitor_Time_Out"]


def test_unknown_dataset_and_bad_ranges_raise(subs):
    with pytest.raises(ValueError):
        dataset_by_name(subs, "revenue")
    with pytest.raises(ValueError):
        select_range(subs, ("Receipt_number", "Sales_Date"))
    with pytest.raises(ValueError):
        resolve_columns(subs.columns, ["No_Such_Column"])
    assert resolve_columns(["a", "b", "c"], ["b", ("a", "c")]) == ["b", "a", "c"]


def test_search_ignores_case_and_word_order(subs):
    visitors = dataset_by_name(subs, "Visitors")
    one = search_rows(visitors, "Karundi PURCHASE").collect()
    two = search_rows(visitors, "purchase   karundi").collect()
    assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, two), key=repr)
    assert search_rows(visitors, "   ").count() == visitors.count()
    for r in one:
        cells = " ".join("" if v is None else str(v) for v in r).lower()
        assert "karundi" in cells and "purchase" in cells


def test_search_matches_dates_as_text(spark):
    df = spark.createDataFrame([("2024-01-05", "x"), (None, "y")], "d string, s string") \
        .select(F.to_date("d").alias("d"), "s")
    assert search_rows(df, "2024-01").count() == 1


def test_pages_concatenate_to_the_sorted_dataset(subs):
    revenue = dataset_by_name(subs, "Revenue")
    n = revenue.count()
    size = max(1, n // 3 + 1)
    sort = [("Sales_Total_Revenue", False)]
    pages = []
    for p in range(4):
        pages += page_rows(revenue, sort, p, size).collect()
    assert [r["position"] for r in pages] == list(range(1, n + 1))
    amounts = [r["Sales_Total_Revenue"] for r in pages]
    present = [a for a in amounts if a is not None]
    assert present == sorted(present, reverse=True)
    assert amounts[len(present):] == [None] * (n - len(present))
    assert page_rows(revenue, sort, 10_000, size).count() == 0


def test_pages_of_crowded_values_sort_only_what_surrounds_them(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_SORTED_ROWS", 10)
    # One text in a third of the rows, identical rows, NULLs, and texts that begin like each other.
    rows = [("same", i % 7, None if i % 5 else i * 0.5) for i in range(100)] + [("same", 1, 1.0)] * 60
    rows += [(t, i, float(i)) for i in range(20) for t in ("a", "ab", "b", "", None, "\U0001F600", "\uffee")]
    table = spark.createDataFrame(rows, "t string, n int, x double")

    def key(r, descending):
        text = None if r[0] is None else [(-1 if descending else 1) * ord(c) for c in r[0]] + [9e9 if descending else -9e9]
        return (text is None, text or [], *((v is None, v or 0) for v in r[1:]))

    for descending in (True, False):
        want = sorted(rows, key=lambda r: key(r, descending))
        got = []
        for page in range(5):
            got += page_rows(table, [("t", not descending)], page, 67).collect()
        assert [tuple(r) for r in got] == [(i, *r) for i, r in enumerate(want, 1)]


def test_browsing_searches_sorts_and_pages(spark, sf001):
    everything = jobs.browse_dataset(spark, sf001, "Revenue", "", "-Sales_Date,Product_Sold", 0, 10_000).collect()
    word = next(r["Payment_Mode"] for r in everything if r["Payment_Mode"])
    rows = [r for r in everything if any(word.lower() in str(v).lower() for v in r[1:-2])]
    page = jobs.browse_dataset(spark, sf001, "Revenue", word.upper(), "-Sales_Date,Product_Sold", 1, 7).collect()
    assert [r["position"] for r in page] == list(range(8, 15))
    assert {(r["matches"], r["total"]) for r in page} == {(len(rows), len(everything))}
    assert [r["Sales_Date"] for r in page] == [r["Sales_Date"] for r in rows[7:14]]
    with pytest.raises(ValueError):
        jobs.browse_dataset(spark, sf001, "Revenue", "", "Pond")


def test_large_numbers_are_searched_in_plain_form(spark):
    df = spark.createDataFrame([(12_345_678.5,), (0.5,)], "x double")
    assert search_rows(df, "12345678.5").count() == 1 and search_rows(df, "e7").count() == 0
    values = [1e30, -1.25e9, 12345678.9, 1e-5, -2.5e-7, 3.0, 1.7e308, float("inf"), None]
    table = spark.createDataFrame([(v,) for v in values], "x double")
    shown = [r[0] for r in table.select(cell_text(table["x"], table.schema["x"].dataType)).collect()]
    assert shown[:6] == ["1" + "0" * 30 + ".0", "-1250000000.0", "12345678.9", "0.00001", "-0.00000025", "3.0"]
    assert shown[6] == "17" + "0" * 307 + ".0" and search_rows(table, "250000000").count() == 1


def test_job_parameters_from_text():
    assert parameters(jobs.browse_dataset, ["name=Orders", "page=3", "text=a=b"]) == {
        "name": "Orders", "page": 3, "text": "a=b"}
    with pytest.raises(ValueError):
        parameters(jobs.browse_dataset, ["pages=3"])
