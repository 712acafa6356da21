"""Category-by-period cross-tabs with row and column totals.

One operator covers every weekly and monthly report: rows of one record
type are bucketed by week or month of a date column, a measure is summed per
(category, period) -- strictly, so a missing value makes the cell missing --
and the long result is pivoted to one column per occurring period.  A
``Total`` column is added under one of several rules, body rows are sorted
by it, and a footer row holds each column's lenient sum.

Plan shape: the scan (section filter and three columns pushed into Parquet)
feeds a partial aggregation on (category, period); only the small long
aggregate is shuffled.  That aggregate is written once to the checkpoint
folder, so finding the occurring periods (at most 54) and building the pivot
never rescan the input.  A strict total comes from a window partitioned by
category over the long aggregate (at most 54 rows per category), before the
pivot, so an absent cell and a missing-sum cell stay distinguishable; the
other totals are horizontal sums of the pivoted cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formtally.functions.calendar import MONTH_LABELS, month_number, week_number
from formtally.functions.display import fixed_decimals, format_total, missing_text
from formtally.functions.sums import row_lenient_sum, row_strict_sum
from formtally.operators.aggregates import partition_total, period_peak_rank
from formtally.operators.datasets import filter_section
from formtally.operators.ordering import with_position
from formtally.session import materialize

# Period key used for a missing date: sorts after every real week or month.
NA_KEY = 99

LENIENT = "lenient"          # sum of the row's non-NULL cells, 0 if none
STRICT = "strict"            # sum of the category's measure, NULL if any is NULL
FIRST_MONTH = "first_month"  # the January cell alone (0 when no January occurs)
PEAK_TWO = "peak_two"        # lenient sum over the two months with the largest cells

WEEK = "week"
MONTH = "month"


@dataclass(frozen=True)
class CrosstabSpec:
    """Which rows, which period, which category, which measure, which total."""

    section: str
    date_column: str
    category: str
    measure: str | None = None   # None counts rows
    grain: str = WEEK
    total: str = LENIENT
    label: str | None = None     # output name of the category column


def period_key(date: Column, grain: str) -> Column:
    if grain not in (WEEK, MONTH):
        raise ValueError(f"unknown grain {grain!r}; choose {WEEK} or {MONTH}")
    base = week_number(date) if grain == WEEK else month_number(date)
    return F.coalesce(base, F.lit(NA_KEY))


def period_name(key: int, grain: str) -> str:
    if grain == WEEK:
        return "Week_NA" if key == NA_KEY else f"Week_{key}"
    return "NA" if key == NA_KEY else MONTH_LABELS[key - 1]


def long_cells(rows: DataFrame, spec: CrosstabSpec) -> DataFrame:
    """(category, period, cell, n_rows, n_values, value_sum) per occurring pair."""
    period = period_key(F.col(spec.date_column), spec.grain)
    if spec.measure is None:
        aggs = [F.count(F.lit(1)).alias("n_rows")]
    else:
        value = F.col(spec.measure)
        aggs = [F.count(F.lit(1)).alias("n_rows"), F.count(value).alias("n_values"),
                F.sum(value).alias("value_sum")]
    long = rows.groupBy(F.col(spec.category).alias("__cat"), period.alias("__period")).agg(*aggs)
    if spec.measure is None:
        return long.withColumn("__cell", F.col("n_rows"))
    return long.withColumn(
        "__cell", F.when(F.col("n_values") == F.col("n_rows"), F.col("value_sum")))


def crosstab(submissions: DataFrame, spec: CrosstabSpec) -> DataFrame:
    """The finished cross-tab: label, period columns, Total, is_total, row_order."""
    label = spec.label or spec.category
    rows = filter_section(submissions, spec.section)
    long = materialize(long_cells(rows, spec))
    cell_type = long.schema["__cell"].dataType

    # Occurring periods with their largest cell: at most 54 rows reach the driver.
    peaks = period_peak_rank(long, "__period", "__cell").collect()
    keys = sorted(r["__period"] for r in peaks)
    names = [period_name(k, spec.grain) for k in keys]
    pairs = [x for k, n in zip(keys, names) for x in (F.lit(k), F.lit(n))]
    long = long.withColumn("__name", F.element_at(F.create_map(*pairs), F.col("__period"))
                           if keys else F.lit(None).cast("string"))

    id_cols = ["__cat"]
    if spec.total == STRICT:
        # The category's strict total over its rows, computed before the pivot
        # so an absent cell and a missing-sum cell stay distinguishable.
        if spec.measure is None:
            long = long.withColumn("Total", F.sum("n_rows").over(Window.partitionBy("__cat")))
        else:
            long = partition_total(long, ["__cat"], "n_rows", "n_values", "value_sum", "Total")
        long = long.withColumn("Total", F.col("Total").cast(cell_type))
        id_cols.append("Total")

    wide = pivot_wide(long, id_cols, "__name", "__cell", names)
    cells = [F.col(n) for n in names]
    if spec.total == LENIENT:
        wide = row_total(wide, cells)
    elif spec.total == FIRST_MONTH:
        wide = row_total_strict(wide, [F.col("Jan")] if "Jan" in names else [])
    elif spec.total == PEAK_TWO:
        ranked = [period_name(r["__period"], spec.grain) for r in sorted(peaks, key=lambda r: r["rank"])]
        wide = row_total_first_n(wide, [F.col(n) for n in ranked], 2)
    wide = wide.withColumn("Total", F.col("Total").cast(cell_type))

    body = wide.select(F.col("__cat").alias(label), *cells, "Total")
    return sort_by_total(body, label).unionByName(column_totals(body, label, names + ["Total"]))


def pivot_wide(long: DataFrame, id_cols: list, names_from: str, values_from: str,
               values: list) -> DataFrame:
    """Long to wide: one column per value of ``names_from``; absent cells are NULL.

    ``values`` is passed explicitly, so Spark skips its own discovery job and
    the columns come in the given order.
    """
    if not values:
        return long.select(*id_cols).distinct()
    return long.groupBy(*id_cols).pivot(names_from, values).agg(F.first(values_from))


def row_total(wide: DataFrame, cells: list, name: str = "Total") -> DataFrame:
    """Horizontal lenient sum: NULL cells are skipped, all-NULL gives 0."""
    return wide.withColumn(name, row_lenient_sum(cells))


def row_total_strict(wide: DataFrame, cells: list, name: str = "Total") -> DataFrame:
    """Horizontal strict sum: NULL if any cell is NULL, 0 when there are no cells."""
    return wide.withColumn(name, row_strict_sum(cells))


def row_total_first_n(wide: DataFrame, ordered_cells: list, n: int, name: str = "Total") -> DataFrame:
    """Horizontal lenient sum of the first ``n`` columns of ``ordered_cells``."""
    return wide.withColumn(name, row_lenient_sum(ordered_cells[:n]))


def sort_by_total(body: DataFrame, label: str) -> DataFrame:
    """Body rows by Total descending (NULL last), then label by code point (NULL last),
    numbered from 1 in ``row_order``."""
    order = [F.col("Total").desc_nulls_last(), F.col(label).asc_nulls_last()]
    ranked = with_position(body, order, "row_order")
    return ranked.select(*body.columns, F.lit(False).alias("is_total"),
                         F.col("row_order").cast("int").alias("row_order"))


def column_totals(body: DataFrame, label: str, value_columns: list) -> DataFrame:
    """The footer row: label 'Total' and each column's lenient sum, after the body rows.

    Built from the finished body (a global aggregate over one row per
    category), so a missing strict Total stays missing in the body while the
    footer adds up what is there.
    """
    types = {f.name: f.dataType for f in body.schema.fields}
    footer = body.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(types[c]).alias(c) for c in value_columns],
        (F.count(F.lit(1)) + 1).cast("int").alias("row_order"))
    return footer.select(F.lit("Total").alias(label), *value_columns,
                         F.lit(True).alias("is_total"), "row_order")


def crosstab_display(table: DataFrame, label: str, body_decimals: int = 2,
                     footer_decimals: int = 0) -> DataFrame:
    """Display text of a cross-tab: body NULLs as '-', fixed decimals, footer grouped."""
    keep = {label, "is_total", "row_order"}
    out = []
    for c in table.columns:
        if c in keep:
            out.append(F.col(c))
            continue
        body = missing_text(F.col(c), fixed_decimals(F.col(c), body_decimals))
        foot = format_total(F.col(c), footer_decimals)
        out.append(F.when(F.col("is_total"), foot).otherwise(body).alias(c))
    return table.select(*out)
