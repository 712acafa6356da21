"""Keeping stored tables current: record upserts, daily refreshes, the report catalog."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formtally import form
from formtally.functions.calendar import utc_instant
from formtally.operators.datasets import filter_section
from formtally.operators.joins import null_safe_join, set_apart
from formtally.plans import reports
from formtally.plans.records import newest_rows, repeated_ids
from formtally.plans.validation import validate_submissions
from formtally.session import discard, materialize, scratch_path
from formtally.sources.store import (read_table, remove_own_folder, replace_partitions,
                                     replace_table)

ID, TS = form.RECORD_ID, form.VERSION_TIME
# Number of hash buckets the records table is partitioned into; an upsert
# rewrites only the buckets its batch touches.
RECORD_BUCKETS = 64
BUCKET = "record_bucket"
# Stored with each record: the delivery it came from (NULL for export rows),
# so later deliveries with the same submission time are ranked consistently.
PAYLOAD = "source_payload_id"


def record_bucket():
    return F.pmod(F.xxhash64(F.col(ID)), F.lit(RECORD_BUCKETS)).cast("int")


def merge_versions(current: DataFrame, batch: DataFrame, undated: bool = False) -> DataFrame:
    """One row per record: the newest version among the table and a decoded batch.

    Ties on ``submitted_at`` go to deliveries over export rows, and among
    deliveries to the greater ``payload_id`` (also against deliveries merged
    earlier), so merging batches one by one equals merging them at once.
    Batch rows without ``submitted_at`` are ignored, or with ``undated`` rank
    before all others as the oldest.  ``origin`` tells whether
    the winner came from the export or a delivery.  ``current`` has one row per record.
    """
    hidden = ("origin", BUCKET, PAYLOAD)
    columns = [c for c in current.columns if c not in hidden]
    origin = F.col("origin") if "origin" in current.columns else F.lit("export")
    payload = F.col(PAYLOAD) if PAYLOAD in current.columns else F.lit(None).cast("bigint")
    table = current.select(*columns, origin.alias("origin"), payload.alias(PAYLOAD))
    fresh = (batch if undated else batch.where(F.col(TS).isNotNull())).select(
        *columns, F.lit("payload").alias("origin"), F.col("payload_id").alias(PAYLOAD))
    rest = [c for c in columns if c != ID] + ["origin", PAYLOAD]

    def rank(value) -> Column:
        """By time, then delivery over export, then delivery id."""
        return F.struct(value(TS), value("origin") == "payload", F.coalesce(value(PAYLOAD), F.lit(-1)))

    # max_by is combined map-side, so many retried copies of one record are reduced
    # inside each task before the shuffle on submission_id.
    newest = fresh.groupBy(ID).agg(F.max_by(F.struct(*rest), rank(F.col)).alias("__new"))
    # The table holds each record once, so it is joined, not grouped again, and records
    # that the batch does not bring stay where they are.
    table, unchanged = set_apart(table, fresh.select(ID), ID)
    both = table.select(ID, F.struct(*rest).alias("__old")).join(newest, ID, "full_outer")
    old, new = F.col("__old"), F.col("__new")
    replaced = new.isNotNull() & (old.isNull() | (rank(new.getField) >= rank(old.getField)))
    return both.select(ID, F.when(replaced, new).otherwise(old).alias("__newest")).select(
        ID, *[F.col("__newest")[c].alias(c) for c in rest]).unionByName(unchanged).select(*columns, "origin", PAYLOAD)


def merge_exports(submissions: DataFrame, batch: DataFrame) -> DataFrame:
    """What :func:`merge_versions` gives for the latest exported versions and a decoded batch.

    An exported row that is alone with its id is taken as it is.
    """
    # Written once: the two parts are read by different jobs, and each would count all ids again.
    shared = materialize(repeated_ids(submissions).unionByName(batch.select(ID)), "shared")
    several, single = set_apart(submissions, shared, ID)
    single = single.withColumns({"origin": F.lit("export"), PAYLOAD: F.lit(None).cast("bigint")})
    return merge_versions(materialize(newest_rows(several), "repeated"), batch).unionByName(single)


def upsert_submission_batch(records_path: str, batch: DataFrame, schema=None, undated: bool = False) -> DataFrame:
    """Merge a decoded batch into the stored records table, in place.

    The table is partitioned by a hash bucket of ``submission_id``; only the
    buckets holding a record of the batch are read, merged and rewritten.
    Merging the same batch again changes nothing.  ``undated`` is that of
    :func:`merge_versions`.
    """
    spark = batch.sparkSession
    stored = read_table(spark, records_path, schema)
    fresh = (batch if undated else batch.where(F.col(TS).isNotNull())).withColumn(BUCKET, record_bucket())
    touched = F.broadcast(fresh.select(BUCKET).distinct())  # at most RECORD_BUCKETS rows
    affected = stored.join(touched, BUCKET, "left_semi")
    merged = merge_versions(affected, fresh, undated).withColumn(BUCKET, record_bucket())
    replace_partitions(merged, records_path, (BUCKET,))
    return read_records(spark, records_path, schema)


def stored_layout(current: DataFrame) -> DataFrame:
    """Current records in the stored layout: origin, source delivery and hash bucket added."""
    columns = [c for c in current.columns if c not in (BUCKET, PAYLOAD)]
    if "origin" not in columns:
        current = current.withColumn("origin", F.lit("export"))
        columns.append("origin")
    current = current.withColumn(PAYLOAD, F.lit(None).cast("bigint"))
    return current.select(*columns, PAYLOAD).withColumn(BUCKET, record_bucket())


def store_records(current: DataFrame, records_path: str) -> DataFrame:
    """Store current records (one row per submission_id) as the records table."""
    laid_out = stored_layout(current)
    replace_table(laid_out, records_path, partition_by=(BUCKET,))
    return read_records(current.sparkSession, records_path, laid_out.schema)


def read_records(spark, records_path: str, schema=None) -> DataFrame:
    """The stored records table without its bookkeeping columns."""
    stored = read_table(spark, records_path, schema)
    return stored.drop(BUCKET, PAYLOAD)


# The daily revenue table is partitioned by year, so it has a handful of files.
SALE_YEAR = "sale_year"
DAILY_KEYS = ["Sales_Date", "Product_Sold"]


def _with_year(daily: DataFrame) -> DataFrame:
    return daily.withColumn(SALE_YEAR, F.coalesce(F.year("Sales_Date"), F.lit(0)))


def bootstrap_daily_revenue(submissions: DataFrame, path: str, before: str) -> DataFrame:
    """Store the daily revenue table as of ``before`` (rows submitted earlier)."""
    old = submissions.where(F.col(TS) < utc_instant(before))
    return replace_table(_with_year(reports.revenue_daily(old)), path, (SALE_YEAR,)).drop(SALE_YEAR)


def refresh_daily_revenue(submissions: DataFrame, path: str, since: str) -> DataFrame:
    """Bring the stored daily revenue table up to date with rows submitted since ``since``.

    Only the days and products touched by new rows are recomputed, over all
    their rows; other groups stay as stored.  Only the files of touched years
    are rewritten.  Re-running gives the same table.
    """
    sales = filter_section(submissions, form.GENERAL_SALES)
    touched = materialize(sales.where(F.col(TS) >= utc_instant(since)).select(*DAILY_KEYS).distinct())
    recomputed = _with_year(reports.revenue_daily(null_safe_join(sales, touched, DAILY_KEYS, "left_semi")))
    stored = read_table(submissions.sparkSession, path, recomputed.schema)
    same_years = stored.join(_with_year(touched).select(SALE_YEAR).distinct(), SALE_YEAR, "left_semi")
    kept = null_safe_join(same_years, touched, DAILY_KEYS, "left_anti")
    return replace_partitions(recomputed.unionByName(kept), path, (SALE_YEAR,)).drop(SALE_YEAR)


# The reports of the catalog, stored under their own names.
CATALOG = (
    "visitors_by_week_county", "visitors_by_county", "fingerlings_daily", "revenue_daily",
    "harvest_daily", "fingerlings_weekly", "fingerlings_monthly", "revenue_weekly",
    "revenue_monthly", "harvest_weekly", "harvest_monthly", "visits_weekly", "visits_monthly",
    "harvest_monthly_as_written", "visits_monthly_as_written", "visitors_by_county_as_written",
)

# Columns of the submissions any catalog report reads.
CATALOG_COLUMNS = (
    "Section", "Date_of_Visit", "Visitor_s_County", "Fingerling_Sale_Date", "Fingerlings_Sold",
    "Numbers_Sold", "Sales_Date", "Product_Sold", "Sales_Total_Revenue", "Harvest_Date",
    "Species_Harvested", "Total_Weight_Harvested",
)


def build_report(name: str, snapshot: DataFrame, counties: DataFrame) -> DataFrame:
    if name in reports.CROSSTABS:
        return reports.named_crosstab(snapshot, name)
    if name in ("visitors_by_county", "visitors_by_county_as_written"):
        return getattr(reports, name)(snapshot, counties)
    return getattr(reports, name)(snapshot)


# The reports of the nightly run: the catalog without the variants kept for comparison.
NIGHTLY = tuple(name for name in CATALOG if not name.endswith("_as_written"))


def control_total(name: str, stored: DataFrame):
    """One number that tells whether a report is whole: a cross-tab's grand total, or the sum of the last column."""
    if name in reports.CROSSTABS:
        value = F.max(F.when(F.col("is_total"), F.col("Total")))
    else:
        value = F.coalesce(F.sum(stored.columns[-1]), F.lit(0))
    return value.cast("decimal(38,2)")


def split_by_type(records: DataFrame) -> DataFrame:
    """The columns that reports read of the record types they cover, with each type stored on its own.

    A report asks for one record type, and Spark then leaves out the other types' tables.
    """
    def stored(section: str) -> DataFrame:
        rows = filter_section(records, section).select(*[c for c in CATALOG_COLUMNS if c != "Section"])
        return materialize(rows, "snapshot").withColumn("Section", F.lit(section))

    return reduce(DataFrame.unionByName, map(stored, sorted({spec.section for spec in reports.CROSSTABS.values()})))


def nightly_refresh(records: DataFrame, rejects: DataFrame, form_fields: DataFrame, counties: DataFrame, out_dir: str,
                    parallel: int = 4) -> DataFrame:
    """Store the night's tables, each under its own name, and return their row counts and control totals.

    ``records`` are the clean records and ``rejects`` the deliveries that cannot be
    decoded.  Both are stored first; the rule violations and all reports are built
    from the stored records, so they agree with each other.  Re-runs replace the tables.
    """
    out_dir = out_dir.rstrip("/")
    stored = replace_table(records, f"{out_dir}/records")
    snapshot, dim = split_by_type(stored), materialize(counties)

    def counted(name: str, table: DataFrame, total=F.lit(None).cast("decimal(38,2)")) -> tuple:
        return name, *table.agg(F.count(F.lit(1)), total).first()

    def report(name: str) -> tuple:
        table = replace_table(build_report(name, snapshot, dim), f"{out_dir}/{name}")
        return counted(name, table, control_total(name, table))

    found = validate_submissions(stored.select(*[c for c in stored.columns if c not in ("origin", "unresolved")]), form_fields)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        jobs = [pool.submit(counted, "records", stored),
                pool.submit(lambda: counted("rejects", replace_table(rejects, f"{out_dir}/rejects"))),
                pool.submit(lambda: counted("violations", replace_table(found, f"{out_dir}/violations"))),
                *(pool.submit(report, name) for name in NIGHTLY)]
        rows = [job.result() for job in jobs]
    discard(snapshot)
    return stored.sparkSession.createDataFrame(rows, "table_name string, row_count bigint, total decimal(38,2)")


def report_catalog_refresh(submissions: DataFrame, counties: DataFrame, out_dir: str,
                           parallel: int = 4) -> DataFrame:
    """Build every catalog report from one snapshot and store each as its own table.

    The input is read once: the columns the reports need are written to a
    snapshot partitioned by record type, and every report reads only its own
    record type's files from it.  Reports are independent, so up to
    ``parallel`` of them are submitted at once and Spark runs their jobs side
    by side.  A report replaces its table only once it is
    written, so a failing report leaves its previous table in place.  Returns one row per
    report with its row count.
    """
    spark = submissions.sparkSession
    keep = [c for c in CATALOG_COLUMNS if c in submissions.columns]
    snap_path = scratch_path(spark, "snapshot")
    submissions.select(*keep).write.partitionBy("Section").parquet(snap_path)
    snapshot = spark.read.parquet(snap_path).select(*keep)
    dim = materialize(counties)

    def store(name: str):
        stored = replace_table(build_report(name, snapshot, dim), f"{out_dir.rstrip('/')}/{name}")
        return stored.count()

    counts, failed = [], []
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(store, name) for name in CATALOG}
        for name in CATALOG:
            try:
                counts.append((name, futures[name].result()))
            except Exception as err:  # a failed report keeps its previous table
                failed.append((name, repr(err)))
    remove_own_folder(spark, snap_path)
    if failed:
        raise RuntimeError(f"reports failed and kept their previous tables: {failed}")
    return spark.createDataFrame(counts, "report string, row_count bigint")
