"""Sales revenue analytics over the General_Sales records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formtally import form
from formtally.functions.calendar import month_start, week_number
from formtally.functions.sums import strict_sum
from formtally.operators.aggregates import lower_median_by
from formtally.operators.datasets import filter_section
from formtally.operators.joins import null_safe_join
from formtally.operators.ordering import scalar, with_position
from formtally.plans.records import latest_versions
from formtally.session import materialize

AMOUNT = "Sales_Total_Revenue"


def _sales(submissions: DataFrame) -> DataFrame:
    return filter_section(submissions, form.GENERAL_SALES)


def _revenue():
    return F.coalesce(F.sum(F.col(AMOUNT)), F.lit(0)).cast("decimal(28,2)")


def product_revenue_share(submissions: DataFrame) -> DataFrame:
    """Revenue per product, its share of all revenue and its rank."""
    per_product = _sales(submissions).groupBy("Product_Sold").agg(_revenue().alias("revenue"))
    per_product = materialize(per_product)
    total = scalar(per_product.agg(F.sum("revenue")))
    share = (F.col("revenue") / F.lit(total)).cast("double") if total else F.lit(None).cast("double")
    ranked = with_position(per_product, [F.col("revenue").desc(), F.col("Product_Sold").asc_nulls_last()])
    return ranked.select("Product_Sold", "revenue", share.alias("share"),
                         F.col("position").cast("int").alias("position"))


def revenue_by_payment_mode_monthly(submissions: DataFrame) -> DataFrame:
    rows = _sales(submissions).where(F.col("Sales_Date").isNotNull())
    return rows.groupBy(month_start(F.col("Sales_Date")).alias("month"), "Payment_Mode").agg(
        F.count(F.lit(1)).alias("sales"),
        _revenue().alias("revenue"),
        F.count(F.when(F.col(AMOUNT) < 0, 1)).alias("refunds"),
    )


def _daily_revenue(submissions: DataFrame) -> DataFrame:
    rows = _sales(submissions).where(F.col("Sales_Date").isNotNull())
    return rows.groupBy(F.col("Sales_Date").alias("day")).agg(_revenue().alias("revenue"))


def daily_revenue_moving_average(submissions: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue over every calendar day of the sales period, with a trailing average.

    Each day's revenue is sent to itself and the next ``days - 1`` days and
    summed there, a partial aggregation instead of a window over one
    unpartitioned sequence of days.
    """
    daily = materialize(_daily_revenue(submissions))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if bounds["lo"] is None:
        return daily.select("day", "revenue", F.lit(None).cast("double").alias("avg_7d"))
    spark = daily.sparkSession
    calendar = spark.range(0, (bounds["hi"] - bounds["lo"]).days + 1).select(
        F.date_add(F.lit(bounds["lo"]), F.col("id").cast("int")).alias("day"))
    filled = calendar.join(daily, "day", "left").select(
        "day", F.coalesce("revenue", F.lit(0).cast("decimal(28,2)")).alias("revenue"))
    spread = daily.select(F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"), "day", "revenue") \
        .select(F.date_add("day", F.col("k")).alias("day"), "revenue")
    trailing = spread.groupBy("day").agg(F.sum("revenue").alias("__sum"))
    span = F.least(F.lit(days), F.datediff("day", F.lit(bounds["lo"])) + 1)
    return filled.join(trailing, "day", "left").select(
        "day", "revenue",
        (F.coalesce(F.col("__sum"), F.lit(0)).cast("double") / span).alias("avg_7d"))


def revenue_running_total_by_year(submissions: DataFrame) -> DataFrame:
    daily = _daily_revenue(submissions).withColumn("year", F.year("day"))
    w = (Window.partitionBy("year").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(F.col("day").alias("Sales_Date"), "year", "revenue",
                        F.sum("revenue").over(w).cast("decimal(28,2)").alias("year_to_date"))


def revenue_weekly_by_year(submissions: DataFrame) -> DataFrame:
    """Strict weekly revenue per product with the year kept as a key."""
    rows = _sales(submissions)
    return rows.groupBy(F.year("Sales_Date").alias("year"),
                        week_number(F.col("Sales_Date")).alias("week"), "Product_Sold").agg(
        strict_sum(F.col(AMOUNT)).alias("revenue"))


def revenue_week_over_week_change(submissions: DataFrame) -> DataFrame:
    rows = _sales(submissions).where(F.col("Sales_Date").isNotNull())
    weekly = rows.groupBy(F.year("Sales_Date").alias("year"),
                          week_number(F.col("Sales_Date")).alias("week"), "Product_Sold").agg(
        _revenue().alias("revenue"))
    w = Window.partitionBy("year", "Product_Sold").orderBy("week")
    prev_week, prev_rev = F.lag("week").over(w), F.lag("revenue").over(w)
    previous = F.when(prev_week == F.col("week") - 1, prev_rev)
    return weekly.withColumn("previous", previous.cast("decimal(28,2)")).withColumn(
        "change", (F.col("revenue") - F.col("previous")).cast("decimal(29,2)"))


def revenue_year_over_year_monthly(submissions: DataFrame) -> DataFrame:
    rows = _sales(submissions).where(F.col("Sales_Date").isNotNull())
    monthly = rows.groupBy(F.year("Sales_Date").alias("year"),
                           F.month("Sales_Date").alias("month")).agg(_revenue().alias("revenue"))
    w = Window.partitionBy("month").orderBy("year")
    last = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("revenue").over(w))
    out = monthly.withColumn("last_year", last.cast("decimal(28,2)"))
    growth = F.when(F.col("last_year").isNotNull() & (F.col("last_year") != 0),
                    F.col("revenue").cast("double") / F.col("last_year").cast("double") - 1)
    return out.withColumn("growth", growth)


def sales_amount_outliers(submissions: DataFrame, factor: int = 10) -> DataFrame:
    """Current sales records that are refunds or far above the product's median amount."""
    current = filter_section(latest_versions(submissions, ["Section", "Sales_Date", "Product_Sold", AMOUNT]),
                             form.GENERAL_SALES).select(
        form.RECORD_ID, "Sales_Date", "Product_Sold", AMOUNT)
    current = materialize(current)
    median = lower_median_by(current, ["Product_Sold"], AMOUNT, "product_median")
    joined = null_safe_join(current, median, ["Product_Sold"], "left")
    reason = (F.when(F.col(AMOUNT) < 0, F.lit("negative"))
              .when((F.col("product_median") > 0)
                    & (F.col(AMOUNT) > F.col("product_median") * factor), F.lit("over_10x_median")))
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        form.RECORD_ID, "Sales_Date", "Product_Sold", AMOUNT,
        F.col("product_median").cast("decimal(18,2)").alias("product_median"), "reason")


def approx_revenue_quantiles_by_product(submissions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile amount per product from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group and merges
    partial summaries, so a product with a third of all sales never gathers
    its amounts in one place; its rank error is about 1/accuracy of n.
    """
    rows = _sales(submissions).where(F.col(AMOUNT).isNotNull())
    q = F.percentile_approx(F.col(AMOUNT), [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("Product_Sold").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("Product_Sold", "n",
                      *[F.col("q")[i].cast("decimal(18,2)").alias(name)
                        for i, name in enumerate(("p50", "p90", "p99"))])
