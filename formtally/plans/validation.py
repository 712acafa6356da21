"""Checking submissions against the form definition."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formtally import form
from formtally.functions.calendar import month_start, utc_date
from formtally.operators.datasets import cell_text
from formtally.operators.joins import null_safe_join
from formtally.sources.form_schema import read_fields

ID, TS = form.RECORD_ID, form.VERSION_TIME
NUMERIC_TYPES = ("integer", "decimal")


def _violation(cond, field: str, rule: str, value):
    return cond, F.when(cond, F.struct(F.lit(field).alias("field_name"), F.lit(rule).alias("rule"),
                                       value.alias("value")))


def _flag_words(conds: list) -> list:
    """The conditions packed into 62-bit words: non-zero where any holds."""
    words = []
    for start in range(0, len(conds), 62):
        bits = [F.when(c, F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(conds[start:start + 62])]
        words.append(reduce(lambda a, b: a.bitwiseOR(b), bits))
    return words


def validate_submissions(submissions: DataFrame, form_fields: DataFrame) -> DataFrame:
    """Every rule violation per record version and field.

    Rules: ``unknown_section`` (the record type is not a code),
    ``missing_required`` (a required field of the row's type is empty),
    ``bad_choice`` (a choice field holds a value outside its choices),
    ``foreign_field`` (a field of another record type is filled) and
    ``negative`` (a number below 0).  Each row yields an array of its
    violations, exploded and de-duplicated per (version, field, rule); only
    violations are shuffled, never the clean rows.
    """
    fields = [f for f in read_fields(form_fields) if f.name in submissions.columns]
    types = {f.name: f.dataType for f in submissions.schema.fields}
    section = F.col("Section")
    known = section.isin(*form.SECTION_CODES)
    checks = [_violation(~F.coalesce(known, F.lit(False)), "Section", "unknown_section",
                         section.cast("string"))]
    for f in fields:
        if f.section is None:
            continue
        col = F.col(f.name)
        text = cell_text(col, types[f.name])
        own = F.coalesce(known & (section == f.section), F.lit(False))
        other = F.coalesce(known & (section != f.section), F.lit(False))
        if f.required:
            checks.append(_violation(own & col.isNull(), f.name, "missing_required", text))
        if f.field_type == "select_one" and f.choices is not None:
            checks.append(_violation(own & col.isNotNull() & ~col.isin(*f.choices), f.name,
                                     "bad_choice", text))
        checks.append(_violation(other & col.isNotNull(), f.name, "foreign_field", text))
        if f.field_type in NUMERIC_TYPES and isinstance(types[f.name], T.NumericType):
            checks.append(_violation(F.coalesce(col < 0, F.lit(False)), f.name, "negative", text))
    # Violations are rare.  A few packed flag words (plain arithmetic, split
    # and compiled by Spark) say which rows have any; the array of violations
    # is only built for those rows.
    words = _flag_words([c for c, _ in checks])
    flagged = submissions.select("*", *[w.alias(f"__w{i}") for i, w in enumerate(words)])
    any_flag = reduce(lambda a, b: a | b, [F.col(f"__w{i}") != 0 for i in range(len(words))])
    found = F.when(any_flag, F.filter(F.array(*[v for _, v in checks]), lambda v: v.isNotNull()))
    rows = flagged.select(ID, TS, F.explode(found).alias("v"))
    flat = rows.select(ID, TS, "v.field_name", "v.rule", "v.value")
    return flat.dropDuplicates([ID, TS, "field_name", "rule"])


def enumerator_data_quality(submissions: DataFrame, form_fields: DataFrame) -> DataFrame:
    """Rule violations per enumerator account and UTC month of submission,
    against the record versions the account submitted.

    ``violations_per_record`` and ``share_flagged`` put busy and quiet
    accounts on one scale.  Versions are counted once however often they
    were copied.  Violations are first counted per version (they are rare),
    then joined to the versions, and both counts are combined map-side per
    (account, month), so a single account holding a large share of all
    rows is reduced before the shuffle.
    """
    versions = (submissions.select(ID, TS, "submitted_by").dropDuplicates([ID, TS])
                .select(ID, TS, "submitted_by", month_start(utc_date(F.col(TS))).alias("month")))
    found = (validate_submissions(submissions, form_fields).groupBy(ID, TS)
             .agg(F.count(F.lit(1)).alias("__violations")))
    per_account = null_safe_join(versions, found, [ID, TS], "left").groupBy("submitted_by", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("__violations").alias("flagged_records"),
        F.coalesce(F.sum("__violations"), F.lit(0)).alias("violations"))
    return per_account.select(
        "submitted_by", "month", "records", "flagged_records", "violations",
        (F.col("violations") / F.col("records")).alias("violations_per_record"),
        (F.col("flagged_records") / F.col("records")).alias("share_flagged"))


def field_fill_rates(submissions: DataFrame, form_fields: DataFrame) -> DataFrame:
    """Share of filled values per form version and field, over rows of the field's record type.

    Each row is first reduced to its version keys, record type and one
    "filled" flag per field, so the de-duplication of repeated copies
    shuffles compact rows and no free text.  A CASE on the record type then
    picks the array of that type's fields, and only those are unpivoted.
    """
    fields = [f for f in read_fields(form_fields)
              if f.section is not None and f.name in submissions.columns]
    flags = submissions.select(ID, TS, "form_version", "Section",
                               *[F.col(f.name).isNotNull().alias(f"__filled{i}")
                                 for i, f in enumerate(fields)])
    once = flags.dropDuplicates([ID, TS])
    by_section = {}
    for i, f in enumerate(fields):
        by_section.setdefault(f.section, []).append((i, f))
    entries = None
    for section, items in by_section.items():
        branch = F.array(*[F.struct(F.lit(f.name).alias("field_name"), F.lit(section).alias("section"),
                                    F.col(f"__filled{i}").alias("filled")) for i, f in items])
        cond = F.col("Section") == section
        entries = F.when(cond, branch) if entries is None else entries.when(cond, branch)
    rows = once.select("form_version", F.explode(entries).alias("e"))
    out = rows.groupBy("form_version", "e.field_name", "e.section").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("e.filled"), 1)).alias("filled"))
    return out.select("form_version", "field_name", "section", "records", "filled",
                      (F.col("filled") / F.col("records")).cast("double").alias("fill_rate"))
