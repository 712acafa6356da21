"""Forecasting weekly revenue and flagging unusual revenue.

Both work per product on weekly or daily aggregates, so every group holds at
most one row per week or day of history, however many sales there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formtally import form
from formtally.operators.aggregates import lower_median_by
from formtally.operators.datasets import filter_section
from formtally.operators.joins import null_safe_join
from formtally.session import materialize

AMOUNT = "Sales_Total_Revenue"


def week_start(date: Column) -> Column:
    """The Monday on or before the date."""
    return F.date_sub(date, (F.dayofweek(date) + 5) % 7)


def weekly_revenue(submissions: DataFrame) -> DataFrame:
    """Revenue per product and Monday-starting week (non-NULL amounts; no zero weeks)."""
    rows = filter_section(submissions, form.GENERAL_SALES).where(
        F.col("Sales_Date").isNotNull() & F.col("Product_Sold").isNotNull())
    return rows.groupBy("Product_Sold", week_start(F.col("Sales_Date")).alias("week_start")).agg(
        F.coalesce(F.sum(AMOUNT), F.lit(0)).cast("double").alias("revenue"))


def weekly_revenue_forecast(submissions: DataFrame, cutoff: str = "2024-07-01",
                            last_week: str = "2024-12-23", history_weeks: int = 52) -> DataFrame:
    """Forecast each product's weekly revenue for the weeks from ``cutoff`` to ``last_week``.

    The forecast is the median weekly revenue over the product's last
    ``history_weeks`` training weeks, weeks without sales counting as 0.  A
    median is the value that minimises absolute error for a level series; on
    noisy sales with refunds and mistyped amounts it is steadier than last
    year's same week.  Only weeks starting before ``cutoff`` are used.
    """
    start = F.to_date(F.lit(cutoff))
    weekly = weekly_revenue(submissions).where(F.col("week_start") < start)
    first = weekly.groupBy("Product_Sold").agg(F.min("week_start").alias("first_week"))
    window_start = F.greatest(F.col("first_week"), F.date_sub(start, 7 * history_weeks))
    history = first.select("Product_Sold", F.explode(F.sequence(
        window_start, F.date_sub(start, 7), F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    filled = history.join(weekly, ["Product_Sold", "week_start"], "left").select(
        "Product_Sold", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    level = filled.groupBy("Product_Sold").agg(F.percentile("revenue", 0.5).alias("level"))
    horizon = F.sequence(start, F.to_date(F.lit(last_week)), F.expr("INTERVAL 7 DAYS"))
    return level.select("Product_Sold", F.explode(horizon).alias("week_start"),
                        F.greatest(F.col("level"), F.lit(0.0)).alias("forecast"))


# Scale factor turning a median absolute deviation into a normal standard deviation.
MAD_TO_SIGMA = 1.4826


def revenue_anomaly_detection(submissions: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Days whose revenue departs from the usual pattern, per product and for the whole farm.

    Each series (one per product, plus the farm's daily total under scope
    'day') is compared with its own median; the distance is measured in
    robust standard deviations (1.4826 x the median absolute deviation), so
    the outliers themselves do not widen the yardstick.  Rows beyond
    ``threshold`` are flagged 'high' or 'low'.
    """
    rows = filter_section(submissions, form.GENERAL_SALES).where(F.col("Sales_Date").isNotNull())
    value = F.coalesce(F.sum(AMOUNT), F.lit(0)).cast("double")
    per_product = rows.groupBy(F.lit("product").alias("scope"), "Product_Sold", "Sales_Date").agg(
        value.alias("revenue"))
    per_day = rows.groupBy(F.lit("day").alias("scope"), F.lit(None).cast("string").alias("Product_Sold"),
                           "Sales_Date").agg(value.alias("revenue"))
    series = materialize(per_product.unionByName(per_day))
    keys = ["scope", "Product_Sold"]
    med = lower_median_by(series, keys, "revenue", "typical")
    with_med = null_safe_join(series, med, keys)
    dev = with_med.withColumn("__dev", F.abs(F.col("revenue") - F.col("typical")))
    mad = lower_median_by(dev, keys, "__dev", "mad")
    scored = null_safe_join(dev, mad, keys)
    sigma = F.col("mad") * MAD_TO_SIGMA
    score = F.when(sigma > 0, (F.col("revenue") - F.col("typical")) / sigma)
    out = scored.withColumn("score", score).where(F.abs(F.col("score")) > threshold)
    return out.select("scope", "Product_Sold", "Sales_Date", "revenue", "typical", "score",
                      F.when(F.col("score") > 0, F.lit("high")).otherwise(F.lit("low")).alias("direction"))
