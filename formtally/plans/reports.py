"""The farm's report catalog.

Daily series behind the bar charts, the county visit map, and the weekly and
monthly cross-tabs.  Each report is a function of the submissions DataFrame
(and the county table for the map), so the same snapshot can feed them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally import form
from formtally.functions.calendar import week_number
from formtally.functions.text import upper_key
from formtally.operators.aggregates import group_count, group_sum_strict, stack_bounds
from formtally.operators.crosstab import (FIRST_MONTH, LENIENT, MONTH, PEAK_TWO, STRICT, WEEK,
                                          CrosstabSpec, crosstab, crosstab_display)
from formtally.operators.datasets import filter_section

# The eight cross-tabs of the dashboard: record type, date, category, measure,
# grain and the rule of the row total.
CROSSTABS = {
    "fingerlings_weekly": CrosstabSpec(form.FINGERLINGS_SALES, "Fingerling_Sale_Date",
                                       "Fingerlings_Sold", "Numbers_Sold", WEEK, LENIENT),
    "fingerlings_monthly": CrosstabSpec(form.FINGERLINGS_SALES, "Fingerling_Sale_Date",
                                        "Fingerlings_Sold", "Numbers_Sold", MONTH, STRICT),
    "revenue_weekly": CrosstabSpec(form.GENERAL_SALES, "Sales_Date", "Product_Sold",
                                   "Sales_Total_Revenue", WEEK, LENIENT),
    "revenue_monthly": CrosstabSpec(form.GENERAL_SALES, "Sales_Date", "Product_Sold",
                                    "Sales_Total_Revenue", MONTH, STRICT),
    "harvest_weekly": CrosstabSpec(form.FOOD_FISH_HARVEST, "Harvest_Date", "Species_Harvested",
                                   "Total_Weight_Harvested", WEEK, LENIENT),
    "harvest_monthly": CrosstabSpec(form.FOOD_FISH_HARVEST, "Harvest_Date", "Species_Harvested",
                                    "Total_Weight_Harvested", MONTH, LENIENT),
    "harvest_monthly_as_written": CrosstabSpec(form.FOOD_FISH_HARVEST, "Harvest_Date",
                                               "Species_Harvested", "Total_Weight_Harvested",
                                               MONTH, FIRST_MONTH),
    "visits_weekly": CrosstabSpec(form.VISITORS, "Date_of_Visit", "Visitor_s_County", None,
                                  WEEK, LENIENT),
    "visits_monthly": CrosstabSpec(form.VISITORS, "Date_of_Visit", "Visitor_s_County", None,
                                   MONTH, LENIENT),
    "visits_monthly_as_written": CrosstabSpec(form.VISITORS, "Date_of_Visit", "Visitor_s_County",
                                              None, MONTH, PEAK_TWO),
}


def named_crosstab(submissions: DataFrame, name: str) -> DataFrame:
    return crosstab(submissions, CROSSTABS[name])


# Decimals shown in the footer of each cross-tab: whole numbers, except
# harvested weights, which show one decimal.
FOOTER_DECIMALS = {name: (1 if name.startswith("harvest") else 0) for name in CROSSTABS}


def display_crosstab(submissions: DataFrame, name: str) -> DataFrame:
    """A catalog cross-tab as display text: '-' for missing cells, formatted footer.

    Body cells of money and weight tables show two decimals, counts show
    whole numbers; footer numbers are rounded half to even with ',' between
    thousands.
    """
    spec = CROSSTABS[name]
    table = named_crosstab(submissions, name)
    decimals = 0 if spec.measure in (None, "Numbers_Sold") else 2
    return crosstab_display(table, spec.label or spec.category, decimals, FOOTER_DECIMALS[name])


def revenue_weekly_display(submissions: DataFrame) -> DataFrame:
    """Weekly revenue cross-tab as text: '-' for missing cells, grouped whole-number footer."""
    return display_crosstab(submissions, "revenue_weekly")


def visitors_by_week_county(submissions: DataFrame) -> DataFrame:
    """Visits per week and typed county, the data behind the weekly visitors chart."""
    rows = filter_section(submissions, form.VISITORS)
    keyed = rows.select(week_number(F.col("Date_of_Visit")).alias("Week"), "Visitor_s_County")
    return group_count(keyed, ["Week", "Visitor_s_County"], "Visitors")


def visitors_week_stack_bounds(submissions: DataFrame) -> DataFrame:
    return stack_bounds(visitors_by_week_county(submissions), "Week", "Visitor_s_County", "Visitors")


def fingerlings_daily(submissions: DataFrame) -> DataFrame:
    """Strict sum of fingerlings sold per sale date and species."""
    rows = filter_section(submissions, form.FINGERLINGS_SALES)
    return group_sum_strict(rows, ["Fingerling_Sale_Date", "Fingerlings_Sold"],
                            "Numbers_Sold", "Numbers_Sold")


def revenue_daily(submissions: DataFrame) -> DataFrame:
    """Strict sum of sales revenue per sale date and product."""
    rows = filter_section(submissions, form.GENERAL_SALES)
    return group_sum_strict(rows, ["Sales_Date", "Product_Sold"],
                            "Sales_Total_Revenue", "sales_Total_Revenue")


def harvest_daily(submissions: DataFrame) -> DataFrame:
    """Strict sum of harvested weight per harvest date and species."""
    rows = filter_section(submissions, form.FOOD_FISH_HARVEST)
    return group_sum_strict(rows, ["Harvest_Date", "Species_Harvested"],
                            "Total_Weight_Harvested", "Harvested_Weight")


def fingerlings_daily_stack_bounds(submissions: DataFrame) -> DataFrame:
    return stack_bounds(fingerlings_daily(submissions), "Fingerling_Sale_Date",
                        "Fingerlings_Sold", "Numbers_Sold")


def revenue_daily_stack_bounds(submissions: DataFrame) -> DataFrame:
    return stack_bounds(revenue_daily(submissions), "Sales_Date", "Product_Sold",
                        "sales_Total_Revenue")


def harvest_daily_stack_bounds(submissions: DataFrame) -> DataFrame:
    return stack_bounds(harvest_daily(submissions), "Harvest_Date", "Species_Harvested",
                        "Harvested_Weight")


def visitors_by_county(submissions: DataFrame, counties: DataFrame) -> DataFrame:
    """Every county with its visit count (NULL if none), typed names upper-cased.

    The county table is the small side: Spark broadcasts it and drops unknown
    counties inside the scan stage; visits are then counted
    per county with a partial aggregation, and the at-most-one-row-per-county
    result is joined back to the full county table.
    """
    dim = counties.select("County")
    visits = (filter_section(submissions, form.VISITORS)
              .select(upper_key(F.col("Visitor_s_County")).alias("County"))
              .join(dim, "County"))
    counts = group_count(visits, ["County"], "Visitors")
    return counties.join(counts, "County", "left").select(
        *counties.columns, "Visitors")


def visitors_by_county_as_written(submissions: DataFrame, counties: DataFrame) -> DataFrame:
    """The map as first computed: counts per typed spelling, upper-cased after
    counting, so a county typed in k case spellings appears k times."""
    rows = filter_section(submissions, form.VISITORS).where(F.col("Visitor_s_County").isNotNull())
    dim = counties.select("County")
    spelled = (group_count(rows, ["Visitor_s_County"], "Visitors")
               .withColumn("County", upper_key(F.col("Visitor_s_County")))
               .join(dim, "County")
               .select("County", "Visitors"))
    return counties.join(spelled, "County", "left").select(*counties.columns, "Visitors")
