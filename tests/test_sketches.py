"""Approximate answers stay within their stated error of the exact ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from formtally.functions.text import fold_lower, fold_upper
from formtally.plans import farmers, sales, visitors
from formtally.sources import tables


@pytest.fixture(scope="module")
def subs(spark, sf01):
    return tables.submissions(spark, sf01)


def within(est, exact):
    return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_distinct_farmers_per_month(subs):
    rows = subs.where((F.col("Section") == "Fingerlings_Sales") & F.col("Fingerling_Sale_Date").isNotNull())
    exact = {r[0]: r[1] for r in rows.groupBy(F.trunc("Fingerling_Sale_Date", "month"))
             .agg(F.count_distinct(fold_lower(F.col("Farmer_Name")))).collect()}
    for r in farmers.approx_distinct_farmers_monthly(subs).collect():
        assert within(r["farmers"], exact[r["month"]])


def test_distinct_visitors_per_county(subs):
    rows = subs.where(F.col("Section") == "Visitors").select(
        fold_upper(F.col("Visitor_s_County")).alias("c"),
        F.coalesce(F.col("Visitor_s_Contact"), fold_lower(F.col("Visitor_s_name"))).alias("v"))
    exact = {r[0]: r[1] for r in rows.where(F.col("v").isNotNull()).groupBy("c")
             .agg(F.count_distinct("v")).collect()}
    for r in visitors.approx_distinct_visitors_by_county(subs).collect():
        assert within(r["visitors"], exact[r["county"]])


def test_quantiles_have_small_rank_error(subs):
    rows = subs.where((F.col("Section") == "General_Sales") & F.col("Sales_Total_Revenue").isNotNull())
    values = {}
    for r in rows.select("Product_Sold", "Sales_Total_Revenue").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in sales.approx_revenue_quantiles_by_product(subs).collect():
        xs = sorted(values[r["Product_Sold"]])
        n = len(xs)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(subs):
    rows = subs.where((F.col("Section") == "Fingerlings_Sales") & F.col("Farmer_Name").isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(fold_lower(F.col("Farmer_Name"))).count().collect()}
    n = sum(counts.values())
    got = {r["farmer"]: r["records"] for r in farmers.heavy_hitter_farmers(subs).collect()}
    assert all(f in got for f, c in counts.items() if c >= 0.01 * n)
    assert all(counts[f] >= 0.005 * n and abs(c - counts[f]) <= 0.001 * n for f, c in got.items())
