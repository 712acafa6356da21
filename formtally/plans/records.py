"""Record versions and data quality of the submissions export.

The export repeats rows (overlapping exports) and carries several versions of
edited records (same ``submission_id``, later ``submitted_at``).  These jobs
reduce it to current records, and report copies, late or impossible dates,
unknown record types, spelling variants and rule violations.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formtally import form
from formtally.functions.calendar import utc_date
from formtally.functions.text import fold_casefold, fold_lower, fold_upper
from formtally.operators.aggregates import lower_median_by
from formtally.operators.joins import set_apart
from formtally.session import materialize
from formtally.sources.form_schema import read_fields

ID, TS = form.RECORD_ID, form.VERSION_TIME


def latest_versions(df: DataFrame, columns: list | None = None) -> DataFrame:
    """One row per record: the version with the greatest ``submitted_at``.

    Rows equal in (submission_id, submitted_at) are identical copies, so any
    one of the newest rows will do.  The ids are counted first: a record with a
    single row is its own latest version, and that row is neither sorted nor
    shuffled.  For the others ``max_by`` is combined map-side, so even
    a group of copies holding a large share of all rows is reduced inside
    each task before the shuffle on submission_id.  ``columns`` keeps only
    those columns (plus the key and time) so the shuffle carries no more;
    Spark cannot prune inside the aggregate on its own.  Applying the
    function to its own output changes nothing.
    """
    if columns is not None:
        df = df.select(ID, TS, *[c for c in columns if c not in (ID, TS)])
    several, single = set_apart(df, repeated_ids(df), ID)
    return newest_rows(several).unionByName(single)


def repeated_ids(df: DataFrame) -> DataFrame:
    """Ids of the records with more than one row, or with no submission time."""
    counted = df.groupBy(ID).agg(F.count(F.lit(1)).alias("rows"), F.count(TS).alias("timed"))
    return counted.where("rows > 1 or timed = 0").select(ID)


def newest_rows(df: DataFrame) -> DataFrame:
    """One row per record, found by grouping all rows of ``df``."""
    rest = [c for c in df.columns if c != ID]
    newest = df.groupBy(ID).agg(F.max_by(F.struct(*rest), TS).alias("__newest"))
    return newest.select(ID, *[F.col("__newest")[c].alias(c) for c in rest]).select(*df.columns)


def known_section(section: Column | None = None) -> Column:
    """The record type if the value is exactly one of the seven codes, else NULL."""
    section = F.col("Section") if section is None else section
    return F.when(section.isin(*form.SECTION_CODES), section)


def event_date(section: Column | None = None) -> Column:
    """The event date of a row: its record type's own date column."""
    section = F.col("Section") if section is None else section
    expr = None
    for code, column in form.EVENT_DATE_COLUMN.items():
        expr = (F.when(section == code, F.col(column)) if expr is None
                else expr.when(section == code, F.col(column)))
    return expr


def distinct_versions(df: DataFrame) -> DataFrame:
    """Each (submission_id, submitted_at) once."""
    return df.dropDuplicates([ID, TS])


def duplicate_submission_report(submissions: DataFrame) -> DataFrame:
    """Records appearing in more than one row: copies, versions and time span."""
    per_version = submissions.groupBy(ID, TS).agg(F.count(F.lit(1)).alias("__rows"))
    per_record = per_version.groupBy(ID).agg(
        F.sum("__rows").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min(TS).alias("first_submitted_at"),
        F.max(TS).alias("last_submitted_at"),
    )
    return (per_record.where(F.col("copies") > 1)
            .withColumn("identical_copies", F.col("copies") - F.col("versions")))


def section_census(submissions: DataFrame) -> DataFrame:
    """Rows per raw record-type value, whether it is a known code, and the code it folds to."""
    folded = F.create_map(*[x for code in form.SECTION_CODES
                            for x in (F.lit(code.lower()), F.lit(code))])
    counts = submissions.groupBy(F.col("Section").alias("section")).agg(
        F.count(F.lit(1)).alias("row_count"))
    return counts.select(
        "section", "row_count",
        F.coalesce(F.col("section").isin(*form.SECTION_CODES), F.lit(False)).alias("known"),
        F.try_element_at(folded, fold_casefold(F.col("section"))).alias("folded"),
    )


# Category fields whose typed values are compared for spelling variants.
CATEGORY_FIELDS = ("Fingerlings_Sold", "Species_Harvested", "Product_Sold", "Product_Ordered",
                   "Visitor_s_County", "Farmer_County", "Section")


def category_value_variants(submissions: DataFrame, fields=CATEGORY_FIELDS) -> DataFrame:
    """Values typed in several spellings that differ only in case or surrounding space.

    Raw values are counted first (a partial aggregation that collapses the
    rows to distinct spellings), then grouped by normal form.
    """
    pairs = submissions.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("raw")) for f in fields
    ])).alias("p")).select("p.field", "p.raw").where(F.col("raw").isNotNull())
    spellings = pairs.groupBy("field", "raw").agg(F.count(F.lit(1)).alias("n"))
    return (spellings.groupBy("field", fold_upper(F.col("raw")).alias("normal_form"))
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("occurrences"))
            .where(F.col("spellings") > 1))


def _dated_versions(submissions: DataFrame) -> DataFrame:
    """Rows with a known record type, its event date and the UTC submission day."""
    return submissions.select(
        ID, TS, known_section().alias("section"), event_date().alias("event_date"),
        utc_date(F.col(TS)).alias("__submitted_day"),
    ).where(F.col("section").isNotNull() & F.col("event_date").isNotNull())


def event_date_anomalies(submissions: DataFrame, start: str = "2022-01-01") -> DataFrame:
    """Versions dated after their submission day or before record keeping began."""
    rows = _dated_versions(submissions)
    problem = (F.when(F.col("event_date") > F.col("__submitted_day"), F.lit("after_submission"))
               .when(F.col("event_date") < F.to_date(F.lit(start)), F.lit("before_start")))
    flagged = rows.withColumn("problem", problem).where(F.col("problem").isNotNull())
    return distinct_versions(flagged).select(ID, TS, "section", "event_date", "problem")


def late_submissions(submissions: DataFrame, days: int = 30) -> DataFrame:
    """Versions that reached the system more than ``days`` days after their event."""
    rows = _dated_versions(submissions).withColumn(
        "lateness_days", F.datediff(F.col("__submitted_day"), F.col("event_date")))
    late = rows.where(F.col("lateness_days") > days)
    return distinct_versions(late).select(ID, TS, "section", "event_date", "lateness_days")


def submission_lateness_by_section(submissions: DataFrame, days: int = 30) -> DataFrame:
    """Per record type: versions, late versions, lower median and largest lateness."""
    rows = distinct_versions(_dated_versions(submissions)).select(
        "section", F.datediff(F.col("__submitted_day"), F.col("event_date")).alias("lateness"))
    stats = rows.groupBy("section").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("lateness") > days, 1)).alias("late_records"),
        F.max("lateness").cast("int").alias("max_lateness"),
    )
    median = lower_median_by(rows, ["section"], "lateness", "median_lateness")
    return stats.join(median, "section").select(
        "section", "records", "late_records",
        F.col("median_lateness").cast("int").alias("median_lateness"), "max_lateness")


def enumerator_activity_daily(submissions: DataFrame) -> DataFrame:
    """Versions per enumerator account and UTC day, with the record types covered."""
    versions = distinct_versions(submissions.select(ID, TS, "submitted_by", "Section"))
    return versions.groupBy("submitted_by", utc_date(F.col(TS)).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(known_section()).cast("int").alias("sections"),
        F.min(TS).alias("first_at"),
        F.max(TS).alias("last_at"),
    )


def receipt_number_collisions(submissions: DataFrame) -> DataFrame:
    """Paper receipt numbers used by more than one sales record."""
    rows = submissions.where((F.col("Section") == form.GENERAL_SALES)
                             & F.col("Receipt_number").isNotNull())
    per_record = rows.groupBy("Receipt_number", ID).agg(
        F.min("Sales_Date").alias("first_sale"), F.max("Sales_Date").alias("last_sale"))
    return (per_record.groupBy("Receipt_number").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
    ).where(F.col("records") > 1))


def stratified_audit_sample(submissions: DataFrame, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """A Bernoulli sample of versions of each record type.

    Whether a version is kept depends only on a hash of (submission_id,
    submitted_at, seed), so copies of a version agree, the result does not
    depend on partitioning or retries, and the same seed gives the same rows.
    """
    scale = 1_000_000
    draw = F.pmod(F.xxhash64(F.col(ID), F.col(TS), F.lit(seed)), F.lit(scale))
    kept = submissions.where(F.col("Section").isin(*form.SECTION_CODES)
                             & (draw < F.lit(int(round(fraction * scale)))))
    return distinct_versions(kept).select(*submissions.columns)


def double_entries(records: DataFrame, form_fields: DataFrame) -> DataFrame:
    """Events that were entered again as separate records, with the record they repeat.

    Two records of one type describe the same event if all fields of that type
    agree: text without its outer white space and case, other values exactly.
    Records that lack a required field say too little to tell.  The earliest
    record of an event is the original (the smaller id among equals); once the
    others are removed, nothing is found.  Events are compared by digest, which is
    computed once; only rows whose digest may occur again are grouped and joined.
    """
    by_section: dict = {}
    for field in read_fields(form_fields):
        if field.section in form.SECTION_CODES:
            by_section.setdefault(field.section, []).append(field)

    def told(field) -> Column:
        value = F.col(field.name)
        return fold_lower(value) if field.sql_type == "string" else value.cast("string")

    def sized(text: Column) -> Column:
        return F.coalesce(F.concat(F.length(text), F.lit(":"), text), F.lit("-"))

    event, complete = F.lit(None).cast("string"), F.lit(False)
    for section, fields in by_section.items():
        own = F.col("Section") == section
        values = F.array_join(F.transform(F.array(*map(told, fields)), sized), "")
        event = F.when(own, F.sha2(F.concat(F.lit(f"{section} "), values), 256)).otherwise(event)
        filled = reduce(and_, [F.col(f.name).isNotNull() for f in fields if f.required], F.lit(True))
        complete = F.when(own, filled).otherwise(complete)
    rows = materialize(records.where(complete).select(ID, TS, "submitted_by", "Section", F.unhex(event).alias("event")),
                       "events").withColumn("mark", F.xxhash64("event"))
    marks = rows.groupBy("mark").agg(F.count(F.lit(1)).alias("entries")).where("entries > 1")
    rows, _ = set_apart(rows, marks, "mark")
    first = rows.groupBy("event").agg(F.count(F.lit(1)).alias("entries"),
                                      F.min(F.struct(TS, ID, "submitted_by")).alias("original"))
    repeated = rows.join(first.where(F.col("entries") > 1), "event").where(F.col(ID) != F.col("original")[ID])
    later = F.floor((F.unix_micros(TS) - F.unix_micros(F.col("original")[TS])) / 1_000_000)
    return repeated.select(ID, F.col("original")[ID].alias("original_id"), "Section", later.alias("seconds_after"),
                           F.col("submitted_by").eqNullSafe(F.col("original")["submitted_by"]).alias("same_account"))
