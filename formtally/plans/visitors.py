"""The visitor log: who comes, from where, how often and for how long."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally import form
from formtally.functions.calendar import MONTH_LABELS, month_start
from formtally.functions.text import fold_lower, fold_upper, strip
from formtally.operators.aggregates import count_sorted, group_count, period_peak_rank
from formtally.operators.components import connected_components
from formtally.operators.datasets import filter_section
from formtally.operators.joins import match_county
from formtally.plans.records import latest_versions
from formtally.session import materialize

ID = form.RECORD_ID
# A clock time typed as HH:MM, 00:00 to 23:59.
CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"


def _visits(submissions: DataFrame) -> DataFrame:
    return filter_section(submissions, form.VISITORS)


def visitor_key():
    """A visitor: the phone number when given, else the trimmed lower-case name."""
    return F.coalesce(F.col("Visitor_s_Contact"), fold_lower(F.col("Visitor_s_name")))


def repeat_visitors(submissions: DataFrame) -> DataFrame:
    current = latest_versions(submissions, ["Section", "Date_of_Visit", "Visitor_s_Contact",
                                            "Visitor_s_name"])
    rows = (_visits(current)
            .where(F.col("Date_of_Visit").isNotNull())
            .select(visitor_key().alias("visitor"), "Date_of_Visit")
            .where(F.col("visitor").isNotNull()))
    per_day = rows.groupBy("visitor", "Date_of_Visit").agg(F.count(F.lit(1)).alias("__n"))
    return per_day.groupBy("visitor").agg(
        F.sum("__n").alias("visits"),
        F.count(F.lit(1)).alias("visit_days"),
        F.min("Date_of_Visit").alias("first_visit"),
        F.max("Date_of_Visit").alias("last_visit"),
    ).where(F.col("visit_days") >= 2)


def _minutes(clock):
    return (F.substring(clock, 1, 2).cast("int") * 60 + F.substring(clock, 4, 2).cast("int"))


def visit_duration_by_purpose(submissions: DataFrame) -> DataFrame:
    rows = _visits(latest_versions(submissions, ["Section", "Visit_Purpose", "Visitor_Time_In",
                                                 "Visitor_Time_Out"]))
    t_in, t_out = F.col("Visitor_Time_In"), F.col("Visitor_Time_Out")
    both = F.coalesce(t_in.rlike(CLOCK_TIME) & t_out.rlike(CLOCK_TIME), F.lit(False))
    span = F.when(both, _minutes(t_out) - _minutes(t_in))
    minutes = F.when(span >= 0, span)
    return rows.groupBy("Visit_Purpose").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(minutes).alias("timed"),
        F.avg(minutes).cast("double").alias("mean_minutes"),
        F.max(minutes).cast("int").alias("max_minutes"),
        F.count(F.when(span < 0, 1)).alias("bad_times"),
    )


def visit_month_peak_rank(submissions: DataFrame) -> DataFrame:
    """Months ranked by their busiest (month, typed county) cell, ties in calendar order."""
    rows = _visits(submissions).select(
        F.coalesce(F.month("Date_of_Visit"), F.lit(13)).alias("__m"), "Visitor_s_County")
    cells = group_count(rows, ["__m", "Visitor_s_County"], "__n")
    ranked = period_peak_rank(cells, "__m", "__n")
    labels = F.array(*[F.lit(m) for m in MONTH_LABELS], F.lit("NA"))
    return ranked.select(F.element_at(labels, F.col("__m")).alias("month"), "peak",
                         F.col("rank").alias("peak_rank"))


def visitor_county_frequency(submissions: DataFrame) -> DataFrame:
    return count_sorted(_visits(submissions).select("Visitor_s_County"), ["Visitor_s_County"],
                        "visits", "position")


def visits_by_region_monthly(submissions: DataFrame, counties: DataFrame) -> DataFrame:
    rows = _visits(submissions).where(F.col("Date_of_Visit").isNotNull()).select(
        "Date_of_Visit", "Visitor_s_County", "Visitor_Group_Size")
    matched = match_county(rows, counties, "Visitor_s_County", "__county", unmatched=None,
                           extra=("region_name",))
    region = F.when(F.col("__county").isNull(), F.lit("UNMATCHED")).otherwise(F.col("region_name"))
    return matched.groupBy(month_start(F.col("Date_of_Visit")).alias("month"),
                           region.alias("region")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.coalesce(F.sum("Visitor_Group_Size"), F.lit(0)).alias("people"))


def approx_distinct_visitors_by_county(submissions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct visitors per county estimated with HyperLogLog++."""
    rows = _visits(submissions).select(fold_upper(F.col("Visitor_s_County")).alias("county"),
                                       visitor_key().alias("visitor"))
    rows = rows.where(F.col("visitor").isNotNull())
    return rows.groupBy("county").agg(F.approx_count_distinct("visitor", rsd).alias("visitors"),
                                      F.count(F.lit(1)).alias("visits"))


def visitor_identity_clusters(submissions: DataFrame) -> DataFrame:
    """Visitor records of one person: shared phone, or shared name and county."""
    current = latest_versions(submissions, ["Section", "Visitor_s_Contact", "Visitor_s_name",
                                            "Visitor_s_County"])
    people = materialize(_visits(current).select(
        F.col(ID).alias("node"), "Visitor_s_Contact", "Visitor_s_name", "Visitor_s_County"))
    name_county = F.when(
        F.col("Visitor_s_name").isNotNull() & F.col("Visitor_s_County").isNotNull(),
        F.concat(F.lit("name:"), fold_lower(F.col("Visitor_s_name")), F.lit("\u0001"),
                 fold_upper(F.col("Visitor_s_County"))))
    phone = F.when(F.col("Visitor_s_Contact").isNotNull(),
                   F.concat(F.lit("phone:"), F.col("Visitor_s_Contact")))
    edges = people.select("node", F.explode(F.array(phone, name_county)).alias("key"))
    comp = connected_components(people.select("node"), edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias(ID), F.col("component").alias("cluster_id"), "cluster_size")


def _contact(col: str):
    """A phone number as typed, trimmed; blank means none."""
    return F.nullif(strip(F.col(col)), F.lit(""))


def visitor_to_buyer_conversion(submissions: DataFrame) -> DataFrame:
    """Per month of a visitor's first visit: visitors, and how many of them
    bought fingerlings or placed a pre-order on or after that first visit.

    A visitor is the phone number when given, else the trimmed lower-case
    name (as in the repeat-visitor report).  A purchase or order matches a
    visitor when its phone equals one of the visitor's phones or its name
    equals one of the visitor's names.  Buyers are reduced to their latest
    purchase date per phone and per name, and visitors to their distinct
    (visitor, phone, name) rows, so every join meets one row per key and no
    visitor is ever paired with each of a buyer's purchases.
    """
    current = latest_versions(submissions, ["Section", "Date_of_Visit", "Visitor_s_Contact",
                                            "Visitor_s_name", "Fingerling_Sale_Date", "Farmer_Name",
                                            "Farmer_Contact", "Order_Date", "Customer_Name",
                                            "Customer_Contact"])
    visits = (_visits(current).where(F.col("Date_of_Visit").isNotNull())
              .select(visitor_key().alias("visitor"), _contact("Visitor_s_Contact").alias("phone"),
                      fold_lower(F.col("Visitor_s_name")).alias("name"), "Date_of_Visit")
              .where(F.col("visitor").isNotNull()))
    first = visits.groupBy("visitor").agg(F.min("Date_of_Visit").alias("first_visit"))
    identities = visits.select("visitor", "phone", "name").distinct()

    buys = filter_section(current, form.FINGERLINGS_SALES).select(
        _contact("Farmer_Contact").alias("phone"), fold_lower(F.col("Farmer_Name")).alias("name"),
        F.col("Fingerling_Sale_Date").alias("day"))
    orders = filter_section(current, form.PRE_ORDERS).select(
        _contact("Customer_Contact").alias("phone"), fold_lower(F.col("Customer_Name")).alias("name"),
        F.col("Order_Date").alias("day"))
    bought = buys.unionByName(orders).where(F.col("day").isNotNull())
    by_phone = (bought.where(F.col("phone").isNotNull()).groupBy("phone")
                .agg(F.max("day").alias("__by_phone")))
    by_name = (bought.where(F.col("name").isNotNull()).groupBy("name")
               .agg(F.max("day").alias("__by_name")))

    last = (identities.join(by_phone, "phone", "left").join(by_name, "name", "left")
            .groupBy("visitor")
            .agg(F.greatest(F.max("__by_phone"), F.max("__by_name")).alias("last_purchase")))
    people = first.join(last, "visitor", "left").select(
        month_start(F.col("first_visit")).alias("month"),
        F.coalesce(F.col("last_purchase") >= F.col("first_visit"), F.lit(False)).alias("converted"))
    per_month = people.groupBy("month").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count(F.when(F.col("converted"), 1)).alias("converted"))
    return per_month.select("month", "visitors", "converted",
                            (F.col("converted") / F.col("visitors")).alias("share"))


def county_crosswalk_unmatched(submissions: DataFrame, counties: DataFrame) -> DataFrame:
    """Typed county values that match no county even after trimming and folding case."""
    typed = submissions.select(F.explode(F.array(
        F.when(F.col("Section") == form.VISITORS, F.struct(
            F.lit("Visitor_s_County").alias("field"), F.col("Visitor_s_County").alias("value"))),
        F.when(F.col("Section") == form.FINGERLINGS_SALES, F.struct(
            F.lit("Farmer_County").alias("field"), F.col("Farmer_County").alias("value"))),
    )).alias("t")).select("t.field", "t.value").where(F.col("value").isNotNull())
    counted = typed.groupBy("field", "value").agg(F.count(F.lit(1)).alias("occurrences"))
    dim = counties.select(F.col("County").alias("__key"))
    return counted.join(dim, fold_upper(F.col("value")) == F.col("__key"), "left_anti")
