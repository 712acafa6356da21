"""Farm operations: calls, pond pairings, harvests and the daily activity line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formtally import form
from formtally.functions.calendar import month_start
from formtally.functions.sums import strict_sum
from formtally.functions.text import fold_upper, strip
from formtally.operators.datasets import filter_section
from formtally.plans.records import event_date, latest_versions

# A stocking ratio typed as 1:k, with optional spaces around the colon.
PAIRING_RATIO = r"^1 *: *([0-9]+)$"


def official_coms_monthly_subjects(submissions: DataFrame) -> DataFrame:
    rows = (filter_section(latest_versions(submissions, ["Section", "Call_Date", "Call_Subject", "Call_Mode",
                                                         "Agreed_Delivery_Date"]), form.OFFICIAL_COMS)
            .where(F.col("Call_Date").isNotNull()))
    subject = strip(F.substring_index(F.col("Call_Subject"), ": ", 1))
    return rows.groupBy(month_start(F.col("Call_Date")).alias("month"), subject.alias("subject"),
                        "Call_Mode").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count("Agreed_Delivery_Date").alias("with_delivery"))


def pond_pairing_summary(submissions: DataFrame) -> DataFrame:
    rows = filter_section(latest_versions(submissions, ["Section", "Pond_Number", "Females_Stocked",
                                                        "Males_Stocked", "Stocking_Pairing_Ratio"]),
                          form.POND_PAIRING)
    ratio = F.col("Stocking_Pairing_Ratio")
    k = F.when(ratio.rlike(PAIRING_RATIO), F.regexp_extract(ratio, PAIRING_RATIO, 1).cast("bigint"))
    return rows.groupBy("Pond_Number").agg(
        F.count(F.lit(1)).alias("pairings"),
        F.coalesce(F.sum("Females_Stocked"), F.lit(0)).alias("females"),
        F.coalesce(F.sum("Males_Stocked"), F.lit(0)).alias("males"),
        F.avg(k).cast("double").alias("mean_ratio"),
        F.count(F.when(ratio.isNotNull() & k.isNull(), 1)).alias("unparsed"))


def pond_stocking_to_harvest(submissions: DataFrame) -> DataFrame:
    current = latest_versions(submissions, [
        "Section", "Pond_Number", "Pairing_Date", "Females_Stocked", "Males_Stocked", "Pond_Harvested",
        "Harvest_Date", "Total_Weight_Harvested", "Number_Harvested"])
    zero_kg = F.lit(0).cast("decimal(18,2)")
    stocking = (filter_section(current, form.POND_PAIRING)
                .where(F.col("Pond_Number").isNotNull() & F.col("Pairing_Date").isNotNull())
                .select(F.col("Pond_Number").alias("pond"), F.year("Pairing_Date").alias("year"),
                        (F.coalesce("Females_Stocked", F.lit(0))
                         + F.coalesce("Males_Stocked", F.lit(0))).alias("stocked"),
                        zero_kg.alias("kg"), F.lit(0).cast("bigint").alias("fish")))
    harvest = (filter_section(current, form.FOOD_FISH_HARVEST)
               .where(F.col("Pond_Harvested").isNotNull() & F.col("Harvest_Date").isNotNull())
               .select(F.col("Pond_Harvested").alias("pond"), F.year("Harvest_Date").alias("year"),
                       F.lit(0).cast("bigint").alias("stocked"),
                       F.coalesce("Total_Weight_Harvested", zero_kg).alias("kg"),
                       F.coalesce("Number_Harvested", F.lit(0)).cast("bigint").alias("fish")))
    return stocking.unionByName(harvest).groupBy("pond", "year").agg(
        F.sum("stocked").alias("stocked"),
        F.sum("kg").cast("decimal(28,2)").alias("harvested_kg"),
        F.sum("fish").alias("fish_harvested"))


def pond_cycle_yield(submissions: DataFrame) -> DataFrame:
    """Per pond cycle: fish stocked, what was harvested, and kilograms per fish stocked.

    A cycle starts at a pond's pairing date and takes in that pond's
    harvests up to its next pairing date; a harvest on the day of a new
    pairing closes the previous cycle (the pond is emptied, then restocked).
    Pairings of one pond on one day form one cycle, and harvests before the
    pond's first pairing belong to no cycle.  Rows are first reduced to one
    per (pond, day, kind), so the window per pond runs over calendar days,
    not records, even for a pond holding a large share of all rows.
    """
    current = latest_versions(submissions, [
        "Section", "Pond_Number", "Pairing_Date", "Females_Stocked", "Males_Stocked", "Pond_Harvested",
        "Harvest_Date", "Total_Weight_Harvested", "Number_Harvested"])
    zero_kg = F.lit(0).cast("decimal(18,2)")
    stocking = (filter_section(current, form.POND_PAIRING)
                .where(F.col("Pond_Number").isNotNull() & F.col("Pairing_Date").isNotNull())
                .select(F.col("Pond_Number").alias("pond"), F.col("Pairing_Date").alias("day"),
                        F.lit(1).alias("kind"),
                        (F.coalesce("Females_Stocked", F.lit(0))
                         + F.coalesce("Males_Stocked", F.lit(0))).alias("stocked"),
                        zero_kg.alias("kg"), F.lit(0).cast("bigint").alias("fish"),
                        F.lit(0).alias("harvest")))
    harvest = (filter_section(current, form.FOOD_FISH_HARVEST)
               .where(F.col("Pond_Harvested").isNotNull() & F.col("Harvest_Date").isNotNull())
               .select(F.col("Pond_Harvested").alias("pond"), F.col("Harvest_Date").alias("day"),
                       F.lit(0).alias("kind"), F.lit(0).cast("bigint").alias("stocked"),
                       F.coalesce("Total_Weight_Harvested", zero_kg).alias("kg"),
                       F.coalesce("Number_Harvested", F.lit(0)).cast("bigint").alias("fish"),
                       F.lit(1).alias("harvest")))
    days = stocking.unionByName(harvest).groupBy("pond", "day", "kind").agg(
        F.sum("stocked").alias("stocked"), F.sum("kg").alias("kg"), F.sum("fish").alias("fish"),
        F.sum("harvest").alias("harvests"))
    # Harvests sort before a pairing on the same day, so they close the earlier cycle.
    upto = (Window.partitionBy("pond").orderBy("day", "kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = F.last(F.when(F.col("kind") == 1, F.col("day")), ignorenulls=True).over(upto)
    cycles = (days.withColumn("pairing_date", start).where(F.col("pairing_date").isNotNull())
              .groupBy("pond", "pairing_date").agg(
                  F.sum("stocked").alias("stocked"),
                  F.sum("harvests").alias("harvests"),
                  F.sum("kg").cast("decimal(28,2)").alias("harvested_kg"),
                  F.sum("fish").alias("fish_harvested"),
                  F.max(F.when(F.col("kind") == 0, F.col("day"))).alias("last_harvest")))
    per_fish = F.when(F.col("stocked") > 0, F.col("harvested_kg").cast("double") / F.col("stocked"))
    return cycles.select("pond", "pairing_date", "stocked", "harvests", "last_harvest",
                         "harvested_kg", "fish_harvested", per_fish.alias("kg_per_fish_stocked"))


def species_sold_vs_harvested_monthly(submissions: DataFrame) -> DataFrame:
    current = latest_versions(submissions, [
        "Section", "Fingerling_Sale_Date", "Fingerlings_Sold", "Numbers_Sold", "Harvest_Date",
        "Species_Harvested", "Total_Weight_Harvested"])
    zero_kg = F.lit(0).cast("decimal(18,2)")
    sold = (filter_section(current, form.FINGERLINGS_SALES)
            .where(F.col("Fingerling_Sale_Date").isNotNull() & F.col("Fingerlings_Sold").isNotNull())
            .select(fold_upper(F.col("Fingerlings_Sold")).alias("species"),
                    month_start(F.col("Fingerling_Sale_Date")).alias("month"),
                    F.coalesce("Numbers_Sold", F.lit(0)).alias("sold"), zero_kg.alias("kg")))
    harvested = (filter_section(current, form.FOOD_FISH_HARVEST)
                 .where(F.col("Harvest_Date").isNotNull() & F.col("Species_Harvested").isNotNull())
                 .select(fold_upper(F.col("Species_Harvested")).alias("species"),
                         month_start(F.col("Harvest_Date")).alias("month"),
                         F.lit(0).cast("bigint").alias("sold"),
                         F.coalesce("Total_Weight_Harvested", zero_kg).alias("kg")))
    return sold.unionByName(harvested).groupBy("species", "month").agg(
        F.sum("sold").alias("fingerlings_sold"),
        F.sum("kg").cast("decimal(28,2)").alias("harvested_kg"))


def daily_activity_summary(submissions: DataFrame) -> DataFrame:
    """One line per day: rows of each record type and the day's fingerlings, revenue and kg."""
    rows = submissions.where(F.col("Section").isin(*form.SECTION_CODES)).withColumn(
        "day", event_date()).where(F.col("day").isNotNull())
    sec = F.col("Section")

    def count_of(code):
        return F.count(F.when(sec == code, 1))

    def total_of(code, column, dtype):
        return F.coalesce(F.sum(F.when(sec == code, F.col(column))), F.lit(0)).cast(dtype)

    return rows.groupBy("day").agg(
        count_of(form.VISITORS).alias("visits"),
        count_of(form.FINGERLINGS_SALES).alias("fingerling_sales"),
        count_of(form.GENERAL_SALES).alias("sales"),
        count_of(form.FOOD_FISH_HARVEST).alias("harvests"),
        count_of(form.PRE_ORDERS).alias("pre_orders"),
        count_of(form.OFFICIAL_COMS).alias("official_coms"),
        count_of(form.POND_PAIRING).alias("pairings"),
        total_of(form.FINGERLINGS_SALES, "Numbers_Sold", "bigint").alias("fingerlings"),
        total_of(form.GENERAL_SALES, "Sales_Total_Revenue", "decimal(28,2)").alias("revenue"),
        total_of(form.FOOD_FISH_HARVEST, "Total_Weight_Harvested", "decimal(28,2)").alias("harvested_kg"),
    )


def harvest_monthly_by_year(submissions: DataFrame) -> DataFrame:
    rows = filter_section(submissions, form.FOOD_FISH_HARVEST)
    return rows.groupBy(F.year("Harvest_Date").alias("year"), F.month("Harvest_Date").alias("month"),
                        "Species_Harvested").agg(
        strict_sum(F.col("Total_Weight_Harvested")).alias("weight"),
        F.count(F.lit(1)).alias("harvests"))
