"""Generic column and join operators, forecasting and anomaly flags."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from formtally.operators.joins import natural_left_join
from formtally.plans import forecast
from formtally.sources import tables


def test_natural_left_join_keeps_unmatched_and_matches_nulls(spark):
    left = spark.createDataFrame([("A", 1), ("B", 2), (None, 3)], "County string, x int")
    right = spark.createDataFrame([("A", 10), ("A", 11), (None, 12)], "County string, y int")
    got = sorted((r["County"] or "", r["x"], r["y"]) for r in natural_left_join(left, right).collect())
    assert got == [("", 3, 12), ("A", 1, 10), ("A", 1, 11), ("B", 2, None)]


def test_forecast_beats_same_week_last_year(spark, sf01):
    subs = tables.submissions(spark, sf01)
    fc = forecast.weekly_revenue_forecast(subs)
    weekly = forecast.weekly_revenue(subs)
    assert fc.where(F.col("forecast") < 0).count() == 0
    assert fc.select("week_start").distinct().count() == 26
    actual = fc.join(weekly, ["Product_Sold", "week_start"], "left").select(
        "Product_Sold", "week_start", "forecast", F.coalesce("revenue", F.lit(0.0)).alias("actual"))
    last_year = weekly.select("Product_Sold", F.date_add("week_start", 364).alias("week_start"),
                              F.col("revenue").alias("naive"))
    scored = actual.join(last_year, ["Product_Sold", "week_start"], "left").agg(
        F.sum(F.abs(F.col("actual") - F.col("forecast"))).alias("model"),
        F.sum(F.abs(F.col("actual") - F.coalesce("naive", F.lit(0.0)))).alias("baseline")).first()
    assert scored["model"] <= scored["baseline"]


def test_anomalies_flag_a_planted_spike(spark):
    rows = [("General_Sales", dt.date(2024, 1, 1) + dt.timedelta(days=i), "Feed",
             Decimal("100.00") + (i % 5)) for i in range(60)]
    # A made-up mistyped amount, a hundred times too large.
    rows.append(("General_Sales", dt.date(2024, 1, 10), "Feed", Decimal("10000.00")))
    df = spark.createDataFrame(rows, "Section string, Sales_Date date, Product_Sold string, "
                                     "Sales_Total_Revenue decimal(18,2)")
    flagged = forecast.revenue_anomaly_detection(df).collect()
    assert {(r["scope"], r["Sales_Date"], r["direction"]) for r in flagged} == {
        ("product", dt.date(2024, 1, 10), "high"), ("day", dt.date(2024, 1, 10), "high")}
