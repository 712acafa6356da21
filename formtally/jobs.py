"""Runnable jobs: each takes a session and a folder of input tables.

Every job reads the tables it needs from ``source_dir`` and returns a lazy
DataFrame (jobs that store tables also write them).  The logic lives in
``formtally.plans``, ``formtally.sources`` and ``formtally.streaming``; these
functions only wire inputs to it.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession

from formtally import form
from formtally.operators import datasets
from formtally.plans import (browse, clean, erasure, farmers, forecast, history, operations, records, refresh, reports,
                             sales, validation, visitors)
from formtally.session import discard, materialize, warehouse_path
from formtally.sources import export, ingest, payloads, tables
from formtally.sources.store import replace_table, table_complete, table_exists
from formtally.streaming import deliveries


def _subs(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.submissions(spark, source_dir)


# --- the report catalog -------------------------------------------------------

def revenue_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales revenue per product and week (strict cells), lenient row total, sorted, with a footer."""
    return reports.named_crosstab(_subs(spark, source_dir), "revenue_weekly")


def revenue_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales revenue per product and month with the product's strict total, sorted, with a footer."""
    return reports.named_crosstab(_subs(spark, source_dir), "revenue_monthly")


def fingerlings_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerlings sold per species and week (strict cells), lenient row total, sorted, with a footer."""
    return reports.named_crosstab(_subs(spark, source_dir), "fingerlings_weekly")


def fingerlings_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerlings sold per species and month with the species' strict total, sorted, with a footer."""
    return reports.named_crosstab(_subs(spark, source_dir), "fingerlings_monthly")


def harvest_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Harvested kilograms per species and week (strict cells), lenient row total, sorted, with a footer."""
    return reports.named_crosstab(_subs(spark, source_dir), "harvest_weekly")


def harvest_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Harvested kilograms per species and month with a lenient all-month total, sorted, with a footer."""
    return reports.named_crosstab(_subs(spark, source_dir), "harvest_monthly")


def harvest_monthly_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly harvest cross-tab whose row total is the January cell alone, as first published."""
    return reports.named_crosstab(_subs(spark, source_dir), "harvest_monthly_as_written")


def visits_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits per typed county and week with a lenient row total, sorted, with a footer."""
    return reports.named_crosstab(_subs(spark, source_dir), "visits_weekly")


def visits_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits per typed county and month with a lenient all-month total, sorted, with a footer."""
    return reports.named_crosstab(_subs(spark, source_dir), "visits_monthly")


def visits_monthly_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly visits cross-tab whose row total covers the two months with the busiest cells, as first published."""
    return reports.named_crosstab(_subs(spark, source_dir), "visits_monthly_as_written")


def revenue_weekly_display(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weekly revenue cross-tab as display text: '-' for missing cells, grouped whole-number footer."""
    return reports.revenue_weekly_display(_subs(spark, source_dir))



def fingerlings_weekly_display(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weekly fingerlings cross-tab as display text."""
    return reports.display_crosstab(_subs(spark, source_dir), "fingerlings_weekly")

def fingerlings_monthly_display(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly fingerlings cross-tab as display text."""
    return reports.display_crosstab(_subs(spark, source_dir), "fingerlings_monthly")

def revenue_monthly_display(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly revenue cross-tab as display text."""
    return reports.display_crosstab(_subs(spark, source_dir), "revenue_monthly")

def harvest_weekly_display(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weekly harvest cross-tab as display text, footer with one decimal."""
    return reports.display_crosstab(_subs(spark, source_dir), "harvest_weekly")

def harvest_monthly_display(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly harvest cross-tab as display text, footer with one decimal."""
    return reports.display_crosstab(_subs(spark, source_dir), "harvest_monthly")

def harvest_monthly_as_written_display(spark: SparkSession, source_dir: str) -> DataFrame:
    """The January-total monthly harvest cross-tab as display text."""
    return reports.display_crosstab(_subs(spark, source_dir), "harvest_monthly_as_written")

def visits_weekly_display(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weekly visits cross-tab as display text."""
    return reports.display_crosstab(_subs(spark, source_dir), "visits_weekly")

def visits_monthly_display(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly visits cross-tab as display text."""
    return reports.display_crosstab(_subs(spark, source_dir), "visits_monthly")

def visits_monthly_as_written_display(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two-peak-month visits cross-tab as display text."""
    return reports.display_crosstab(_subs(spark, source_dir), "visits_monthly_as_written")


def visitors_by_week_county(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits per week and typed county: the data behind the weekly visitors chart."""
    return reports.visitors_by_week_county(_subs(spark, source_dir))


def visitors_week_stack_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment bounds of the stacked weekly-visits bars, counties stacked in code-point order."""
    return reports.visitors_week_stack_bounds(_subs(spark, source_dir))


def fingerlings_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerlings sold per sale day and species (strict sum): the daily sales chart's data."""
    return reports.fingerlings_daily(_subs(spark, source_dir))


def revenue_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales revenue per sale day and product (strict sum): the daily revenue chart's data."""
    return reports.revenue_daily(_subs(spark, source_dir))


def harvest_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Harvested kilograms per harvest day and species (strict sum): the daily harvest chart's data."""
    return reports.harvest_daily(_subs(spark, source_dir))


def fingerlings_daily_stack_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment bounds of the stacked daily fingerling-sales bars."""
    return reports.fingerlings_daily_stack_bounds(_subs(spark, source_dir))


def revenue_daily_stack_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment bounds of the stacked daily revenue bars."""
    return reports.revenue_daily_stack_bounds(_subs(spark, source_dir))


def harvest_daily_stack_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment bounds of the stacked daily harvest bars."""
    return reports.harvest_daily_stack_bounds(_subs(spark, source_dir))


def visitors_by_county(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every county of the county table with its visits, typed county names upper-cased first."""
    return reports.visitors_by_county(_subs(spark, source_dir), tables.counties(spark, source_dir))


def visitors_by_county_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """The county visit map as first published: counts per typed spelling, upper-cased after counting."""
    return reports.visitors_by_county_as_written(_subs(spark, source_dir),
                                                 tables.counties(spark, source_dir))


# --- datasets and browsing ----------------------------------------------------

def dataset_fingerlings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerling sales to farmers with the six columns the farm shows."""
    return datasets.dataset_by_name(_subs(spark, source_dir), "Fingerlings")


def dataset_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """General product sales: every form column from sale date through receipt number."""
    return datasets.dataset_by_name(_subs(spark, source_dir), "Revenue")


def dataset_food_fish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Harvest records: every form column from harvest date through total weight."""
    return datasets.dataset_by_name(_subs(spark, source_dir), "Food_Fish")


def dataset_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visitor log: visit date plus the columns from visitor name through time out."""
    return datasets.dataset_by_name(_subs(spark, source_dir), "Visitors")


def dataset_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pre-orders: every form column from order date through delivery date."""
    return datasets.dataset_by_name(_subs(spark, source_dir), "Orders")


def dataset_official_coms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Official calls and emails: every form column from call date through agreed delivery date."""
    return datasets.dataset_by_name(_subs(spark, source_dir), "Official_Coms")


def dataset_tilapia_pairing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pond pairings: every form column from pairing date through the stocking ratio."""
    return datasets.dataset_by_name(_subs(spark, source_dir), "Tilapia_Pairing")


def dataset_by_name(spark: SparkSession, source_dir: str, name: str = "Revenue") -> DataFrame:
    """The dataset a user names (default Revenue); unknown names raise ``ValueError``."""
    return datasets.dataset_by_name(_subs(spark, source_dir), name)


def search_dataset_rows(spark: SparkSession, source_dir: str, name: str = "Visitors",
                        text: str = "karundi purchase") -> DataFrame:
    """Rows of a named dataset holding every word of a search text in some column, ignoring case."""
    return browse.search_dataset_rows(_subs(spark, source_dir), name, text)


def page_dataset_rows(spark: SparkSession, source_dir: str, name: str = "Revenue",
                      sort=(("Sales_Total_Revenue", False),), page: int = 3,
                      size: int = 10) -> DataFrame:
    """One page of a named dataset in a chosen order, with each row's position in the full order."""
    return browse.page_dataset_rows(_subs(spark, source_dir), name, list(sort), page, size)


def browse_dataset(spark: SparkSession, source_dir: str, name: str = "Visitors", text: str = "karundi purchase",
                   sort: str = "-Date_of_Visit", page: int = 2, size: int = 10) -> DataFrame:
    """One page of the rows of a dataset that hold every word of ``text``, sorted, with both row counts.

    ``sort`` lists columns separated by commas, a minus before those that descend.
    """
    return browse.browse_dataset(_subs(spark, source_dir), name, text, sort, page, size)


def custom_crosstab(spark: SparkSession, source_dir: str, section: str = form.PRE_ORDERS,
                    date_column: str = "Order_Date", category: str = "Product_Ordered",
                    measure: str | None = "Order_Quantity", grain: str = "month",
                    total: str = "lenient", label: str | None = "Product") -> DataFrame:
    """A category-by-week or -month cross-tab for any record type, date, category and measure."""
    return browse.custom_crosstab(_subs(spark, source_dir), section, date_column, category,
                                  measure, grain, total, label)


# --- records and data quality ---------------------------------------------------

def latest_submission_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per record: its newest version, repeated copies removed."""
    return records.latest_versions(_subs(spark, source_dir))


def duplicate_submission_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records exported more than once, with copies, versions and their time span."""
    return records.duplicate_submission_report(_subs(spark, source_dir))


def section_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per raw record-type value, whether it is a known code and which code it folds to."""
    return records.section_census(_subs(spark, source_dir))


def category_value_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category values typed in several spellings that differ only in case or surrounding spaces."""
    return records.category_value_variants(_subs(spark, source_dir))


def event_date_anomalies(spark: SparkSession, source_dir: str,
                         start: str = "2022-01-01") -> DataFrame:
    """Record versions dated after their submission day or before record keeping began."""
    return records.event_date_anomalies(_subs(spark, source_dir), start)


def late_submissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record versions that reached the system more than thirty days after their event."""
    return records.late_submissions(_subs(spark, source_dir))


def submission_lateness_by_section(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late record versions arrive after their event, per record type."""
    return records.submission_lateness_by_section(_subs(spark, source_dir))


def enumerator_activity_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record versions per enumerator account and UTC day, with the record types covered."""
    return records.enumerator_activity_daily(_subs(spark, source_dir))


def receipt_number_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paper receipt numbers used by more than one sales record."""
    return records.receipt_number_collisions(_subs(spark, source_dir))


def stratified_audit_sample(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible one-percent sample of record versions of each record type, for audit."""
    return records.stratified_audit_sample(_subs(spark, source_dir), 0.01, seed)


def field_fill_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of filled values per form version and field, to watch how the form is used."""
    return validation.field_fill_rates(_subs(spark, source_dir), tables.form_fields(spark, source_dir))


def enumerator_data_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule violations per enumerator account and month, against the versions the account submitted."""
    return validation.enumerator_data_quality(_subs(spark, source_dir),
                                              tables.form_fields(spark, source_dir))


def validate_submissions(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the violations table and return it as stored."""
    found = validation.validate_submissions(_subs(spark, source_dir),
                                            tables.form_fields(spark, source_dir))
    return replace_table(found, f"{_out(spark, out_dir)}/submission_violations")


# --- sales ------------------------------------------------------------------------

def product_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per product, its share of all revenue and its rank."""
    return sales.product_revenue_share(_subs(spark, source_dir))


def revenue_by_payment_mode_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales, revenue and refunds per payment mode."""
    return sales.revenue_by_payment_mode_monthly(_subs(spark, source_dir))


def daily_revenue_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of every calendar day of the sales period with its trailing seven-day mean."""
    return sales.daily_revenue_moving_average(_subs(spark, source_dir))


def revenue_running_total_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue with its running total within the year."""
    return sales.revenue_running_total_by_year(_subs(spark, source_dir))


def revenue_weekly_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict weekly revenue per product with the year kept as a key."""
    return sales.revenue_weekly_by_year(_subs(spark, source_dir))


def revenue_week_over_week_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly revenue per product next to the previous week of the same year."""
    return sales.revenue_week_over_week_change(_subs(spark, source_dir))


def revenue_year_over_year_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue next to the same month of the previous year, with growth."""
    return sales.revenue_year_over_year_monthly(_subs(spark, source_dir))


def revenue_restatements_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's sales revenue grew or was corrected as late and edited records arrived."""
    return history.revenue_restatements_monthly(_subs(spark, source_dir))


def sales_amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current sales that are refunds or more than ten times the product's median amount."""
    return sales.sales_amount_outliers(_subs(spark, source_dir))


def approx_revenue_quantiles_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile sale amount per product, from a mergeable sketch."""
    return sales.approx_revenue_quantiles_by_product(_subs(spark, source_dir))


# --- farmers and customers ------------------------------------------------------------

def top_farmers_by_fingerlings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty farmers who bought the most fingerlings."""
    return farmers.top_farmers_by_fingerlings(_subs(spark, source_dir))


def farmer_purchase_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers by month of first purchase, and how many buy again in each later month."""
    return farmers.farmer_purchase_cohorts(_subs(spark, source_dir))


def heavy_hitter_farmers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Farmers with at least one percent of all fingerling sales rows."""
    return farmers.heavy_hitter_farmers(_subs(spark, source_dir))


def approx_distinct_farmers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct fingerling buyers per month, estimated with HyperLogLog++."""
    return farmers.approx_distinct_farmers_monthly(_subs(spark, source_dir))


def fingerlings_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerling sales and fingerlings sold per day of the week."""
    return farmers.fingerlings_by_weekday(_subs(spark, source_dir))


def fingerlings_species_by_county(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerling sales per matched farmer county and species."""
    return farmers.fingerlings_species_by_county(_subs(spark, source_dir),
                                                 tables.counties(spark, source_dir))


def farmer_county_fingerlings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every county with its fingerling sales, distinct farmers and fingerlings sold."""
    return farmers.farmer_county_fingerlings(_subs(spark, source_dir),
                                             tables.counties(spark, source_dir))


def preorder_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each current pre-order, the customer's first fingerling purchase within thirty days."""
    return farmers.preorder_conversion(_subs(spark, source_dir))


def order_delivery_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from pre-order to promised delivery, per product ordered."""
    return farmers.order_delivery_lead_time(_subs(spark, source_dir))


def farmer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """One customer identity across fingerling buyers and pre-order customers, linked by phone or name."""
    return farmers.farmer_identity_clusters(_subs(spark, source_dir))


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per fingerling customer: usual name, phone and county, purchases and pre-orders."""
    return farmers.customer_master(_subs(spark, source_dir))


def preorder_fulfilment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fingerling pre-order: fish delivered, fish still owed, and the day it was filled."""
    return farmers.preorder_fulfilment(_subs(spark, source_dir))


def farmer_repurchase_forecast(spark: SparkSession, source_dir: str, day: str = "2024-07-01") -> DataFrame:
    """Each fingerling buyer's chance of buying again in the three months from ``day`` on."""
    return farmers.farmer_repurchase_forecast(_subs(spark, source_dir), day)


# --- visitors -----------------------------------------------------------------------

def repeat_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors who came on more than one day, with their visit history span."""
    return visitors.repeat_visitors(_subs(spark, source_dir))


def visitor_to_buyer_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of first visit: visitors, how many later bought fingerlings or pre-ordered, and the share."""
    return visitors.visitor_to_buyer_conversion(_subs(spark, source_dir))


def visit_duration_by_purpose(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long visitors stay, per purpose of visit, and how many typed times are inconsistent."""
    return visitors.visit_duration_by_purpose(_subs(spark, source_dir))


def visit_month_peak_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months of the visitor log ranked by their busiest typed-county cell."""
    return visitors.visit_month_peak_rank(_subs(spark, source_dir))


def visitor_county_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits per typed county, largest first, with positions."""
    return visitors.visitor_county_frequency(_subs(spark, source_dir))


def visits_by_region_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits and visiting people per month and region of the matched county."""
    return visitors.visits_by_region_monthly(_subs(spark, source_dir),
                                             tables.counties(spark, source_dir))


def approx_distinct_visitors_by_county(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct visitors per county, estimated with HyperLogLog++."""
    return visitors.approx_distinct_visitors_by_county(_subs(spark, source_dir))


def visitor_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitor records of one person, linked by phone or by name and county."""
    return visitors.visitor_identity_clusters(_subs(spark, source_dir))


def county_crosswalk_unmatched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed county values that match no county even after trimming and folding case."""
    return visitors.county_crosswalk_unmatched(_subs(spark, source_dir),
                                               tables.counties(spark, source_dir))


# --- operations -----------------------------------------------------------------------

def official_coms_monthly_subjects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current official calls and emails per month, subject and contact mode."""
    return operations.official_coms_monthly_subjects(_subs(spark, source_dir))


def pond_pairing_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pond: pairings, fish stocked, the typical male-to-female ratio and unreadable ratios."""
    return operations.pond_pairing_summary(_subs(spark, source_dir))


def pond_stocking_to_harvest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pond and year: fish stocked against kilograms and fish harvested."""
    return operations.pond_stocking_to_harvest(_subs(spark, source_dir))


def pond_cycle_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pond cycle (a pairing up to the pond's next pairing): stocked, harvested, kg per fish stocked."""
    return operations.pond_cycle_yield(_subs(spark, source_dir))


def species_sold_vs_harvested_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per species and month: fingerlings sold next to kilograms harvested."""
    return operations.species_sold_vs_harvested_monthly(_subs(spark, source_dir))


def daily_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per event day with the rows of every record type and the day's totals."""
    return operations.daily_activity_summary(_subs(spark, source_dir))


def harvest_monthly_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict monthly harvested weight per species with the year kept as a key."""
    return operations.harvest_monthly_by_year(_subs(spark, source_dir))


# --- deliveries, loading and stored tables --------------------------------------------------

def _out(spark: SparkSession, out_dir: str | None) -> str:
    return (out_dir or warehouse_path(spark)).rstrip("/")


def decode_submission_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw JSON deliveries decoded into typed form rows, with counts of bad and unknown fields."""
    return _decoded(spark, source_dir)


def quarantine_bad_payloads(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine table and return it as stored."""
    rejects = payloads.quarantine_bad_payloads(tables.payloads(spark, source_dir))
    return replace_table(rejects, f"{_out(spark, out_dir)}/payload_quarantine")


def delivery_lag_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds from device submission to arrival, per delivery channel."""
    return payloads.delivery_lag_by_source(tables.payloads(spark, source_dir))


def retried_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery bodies received more than once, and how far apart the copies arrived."""
    return payloads.retried_deliveries(tables.payloads(spark, source_dir))


def export_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The export's columns compared with the form definition: missing, extra, moved or retyped."""
    return ingest.export_schema_check(_subs(spark, source_dir), tables.form_fields(spark, source_dir))


def ingest_submissions(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the export as a typed table in form order, partitioned by record type."""
    return ingest.ingest_submissions(_subs(spark, source_dir), tables.form_fields(spark, source_dir),
                                     f"{_out(spark, out_dir)}/submissions")


def load_text_export(spark: SparkSession, source_dir: str, export: str, fmt: str = "csv",
                     out_dir: str | None = None) -> DataFrame:
    """Load the form service's CSV or JSON export in the folder ``export`` into the typed table."""
    return ingest.load_text_export(spark, export, tables.form_fields(spark, source_dir),
                                   f"{_out(spark, out_dir)}/submissions", fmt)


def export_datasets(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all seven datasets in full, each to its own folder as CSV and Parquet."""
    return export.export_datasets(_subs(spark, source_dir), f"{_out(spark, out_dir)}/exports")


def upsert_submission_batch(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seed the records table from the export, then merge all decoded deliveries into it."""
    path = f"{_out(spark, out_dir)}/records"
    refresh.store_records(records.latest_versions(_subs(spark, source_dir)), path)
    return refresh.upsert_submission_batch(path, materialize(_decoded(spark, source_dir), "decoded"))


def _decoded(spark: SparkSession, source_dir: str) -> DataFrame:
    return payloads.decode_submission_payloads(tables.payloads(spark, source_dir),
                                               tables.form_fields(spark, source_dir))


def record_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each later version of a record changed, field by field, in exports and deliveries."""
    return history.record_change_log(_subs(spark, source_dir), materialize(_decoded(spark, source_dir), "decoded"))


def record_history(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every version of every record with the time it was valid.

    With an ``out_dir`` that holds a history, new versions are added to it; the same
    input adds nothing.
    """
    versions = history.record_versions(_subs(spark, source_dir), materialize(_decoded(spark, source_dir), "decoded"))
    path = f"{_out(spark, out_dir)}/record_history"
    if out_dir and table_exists(spark, path):
        earlier = spark.read.parquet(path).select(*versions.columns)
        versions = history.distinct_versions(earlier.unionByName(versions))
    versions = materialize(versions, "versions")
    stored = replace_table(history.with_validity(versions), path).drop(history.PAYLOAD)
    discard(versions)
    return stored


def forget_people(spark: SparkSession, source_dir: str, phones: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Erase the people with these phone numbers from records, history and raw deliveries; reports stay the same.

    ``phones`` has a column ``phone``.  One row per record, with ``erased``.
    """
    versions = history.record_versions(_subs(spark, source_dir), materialize(_decoded(spark, source_dir), "decoded"))
    return erasure.forget_people(versions, tables.payloads(spark, source_dir), phones, _out(spark, out_dir))


def double_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events entered twice as separate records, with the record each of them repeats."""
    return records.double_entries(_clean(spark, source_dir), tables.form_fields(spark, source_dir))


def nightly_refresh(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The night run: clean records, rejects, violations and reports, with row counts and control totals."""
    return refresh.nightly_refresh(_clean(spark, source_dir),
                                   payloads.quarantine_bad_payloads(tables.payloads(spark, source_dir)),
                                   tables.form_fields(spark, source_dir), tables.counties(spark, source_dir),
                                   f"{_out(spark, out_dir)}/nightly")


def clean_records_table(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store each current record once, with choices and counties in their official spelling."""
    return replace_table(_clean(spark, source_dir), f"{_out(spark, out_dir)}/clean_records")


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    merged = refresh.merge_exports(_subs(spark, source_dir),
                                   materialize(_decoded(spark, source_dir), "decoded")).drop(refresh.PAYLOAD)
    return clean.official_spellings(merged, tables.form_fields(spark, source_dir), tables.counties(spark, source_dir))


def deidentified_release(spark: SparkSession, source_dir: str, secret: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Store a copy of the current records for sharing, with pseudonyms in place of people.

    Releases made with the same ``secret`` can be linked.  Without one, a random
    secret is drawn and forgotten.
    """
    release = clean.deidentified_release(records.latest_versions(_subs(spark, source_dir)),
                                         secret or secrets.token_hex(32))
    return replace_table(release, f"{_out(spark, out_dir)}/release")


def incremental_daily_refresh(spark: SparkSession, source_dir: str, cutoff: str = "2024-07-01 00:00:00",
                              out_dir: str | None = None) -> DataFrame:
    """Store daily revenue as of ``cutoff``, then refresh it with rows submitted since."""
    path = f"{_out(spark, out_dir)}/revenue_daily_incremental"
    subs = _subs(spark, source_dir)
    refresh.bootstrap_daily_revenue(subs, path, cutoff)
    return refresh.refresh_daily_revenue(subs, path, cutoff)


def report_catalog_refresh(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build every catalog report from one snapshot and store each as its own table."""
    return refresh.report_catalog_refresh(_subs(spark, source_dir), tables.counties(spark, source_dir),
                                          f"{_out(spark, out_dir)}/catalog")


# --- streams ---------------------------------------------------------------------------

# Jobs that follow a stream keep their tables and progress in ``state_dir``.  Called
# again with the same folder, a job goes on where it stopped; without one it starts anew.

def _arrivals(source_dir: str) -> str:
    """The delivery table as a stream source, whether it is stored as a file or as a folder of files."""
    return f"{source_dir.rstrip('/')}/submission_payloads*.parquet"


def _state(spark: SparkSession, state_dir: str | None, job: str) -> str:
    return state_dir or f"{_out(spark, None)}/{job}/{uuid.uuid4().hex}"


def stream_ingest_payloads(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Seed records from the export, stream all deliveries into them, return the table.

    Deliveries that cannot be decoded go to ``stream_quarantine`` in the state folder.
    """
    base = _state(spark, state_dir, "stream_ingest")
    records_path = f"{base}/stream_records"
    if not table_complete(spark, records_path):
        deliveries.start_records_table(_subs(spark, source_dir), records_path)
    deliveries.stream_ingest_payloads(spark, _arrivals(source_dir), tables.form_fields(spark, source_dir),
                                      records_path, f"{base}/stream_quarantine", f"{base}/progress")
    return refresh.read_records(spark, records_path)


def stream_daily_revenue(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Keep daily revenue per product current from the delivery stream; returns the stored table."""
    base = _state(spark, state_dir, "stream_daily_revenue")
    deliveries.stream_daily_revenue(spark, _arrivals(source_dir), tables.form_fields(spark, source_dir),
                                    f"{base}/state", f"{base}/daily", f"{base}/progress")
    out = deliveries.read_daily(spark, f"{base}/daily",
                                ["Sales_Date", "Product_Sold", "revenue", "records"])
    return out if out is not None else spark.createDataFrame(
        [], "Sales_Date date, Product_Sold string, revenue decimal(28,2), records bigint")


def stream_visits_per_county(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Keep visits per day and matched county current from the delivery stream."""
    base = _state(spark, state_dir, "stream_visits")
    deliveries.stream_visits_per_county(spark, _arrivals(source_dir), tables.form_fields(spark, source_dir),
                                        tables.counties(spark, source_dir), f"{base}/state",
                                        f"{base}/daily", f"{base}/progress")
    out = deliveries.read_daily(spark, f"{base}/daily", ["Date_of_Visit", "county", "records"])
    if out is None:
        return spark.createDataFrame([], "Date_of_Visit date, county string, visits bigint")
    return out.withColumnRenamed("records", "visits")


def stream_watermarked_daily_deliveries(spark: SparkSession, source_dir: str,
                                        state_dir: str | None = None) -> DataFrame:
    """Deliveries per day of device submission time, written as the watermark closes each day."""
    base = _state(spark, state_dir, "stream_daily_deliveries")
    deliveries.stream_watermarked_daily_deliveries(spark, _arrivals(source_dir), f"{base}/daily", f"{base}/progress")
    if not table_exists(spark, f"{base}/daily"):
        return spark.createDataFrame([], "day date, deliveries bigint")
    return spark.read.parquet(f"{base}/daily")


# --- forecasting and anomalies ---------------------------------------------------------

def weekly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly revenue forecast per product for the second half of 2024."""
    return forecast.weekly_revenue_forecast(_subs(spark, source_dir))


def revenue_anomaly_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose revenue departs from the usual pattern, per product and for the farm."""
    return forecast.revenue_anomaly_detection(_subs(spark, source_dir))


def fingerling_price_by_species_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerling unit prices per sale month and species, with the value sold."""
    return farmers.fingerling_price_by_species_monthly(_subs(spark, source_dir))
