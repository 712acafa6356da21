"""Named datasets of the submissions table, and browsing them.

A dataset is the rows of one record type with a fixed column selection, kept
exactly as exported: no de-duplication, no sorting.  Browsing adds a
case-insensitive word search and a sorted page with row positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formtally.form import DATASETS, DatasetSpec
from formtally.operators.columns import resolve_columns
from formtally.operators.ordering import rows_at


def filter_section(df: DataFrame, value: str, column: str = "Section") -> DataFrame:
    """Rows whose record type equals ``value`` exactly; NULL never matches."""
    return df.where(F.col(column) == F.lit(value))


def dataset(submissions: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The rows and columns of one named dataset."""
    names = resolve_columns(submissions.columns, spec.columns)
    return filter_section(submissions, spec.section).select(*[submissions[c] for c in names])


def dataset_by_name(submissions: DataFrame, name: str) -> DataFrame:
    """The dataset a user names; unknown names raise ``ValueError``."""
    spec = DATASETS.get(name)
    if spec is None:
        raise ValueError(f"unknown dataset {name!r}; choose one of {', '.join(DATASETS)}")
    return dataset(submissions, spec)


def cell_text(column: Column, data_type: T.DataType) -> Column:
    """A cell as the text a user would search for: dates yyyy-mm-dd, plain numbers."""
    if isinstance(data_type, T.DateType):
        return F.date_format(column, "yyyy-MM-dd")
    if isinstance(data_type, T.TimestampType):
        return F.date_format(column, "yyyy-MM-dd HH:mm:ss")
    text = column.cast("string")
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(text.contains("E"), _without_exponent(text)).otherwise(text)
    return text


def _without_exponent(text: Column) -> Column:
    """Text such as ``-1.25E9``, in which Spark writes large and tiny numbers, in plain decimals."""
    part = lambda group: F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+?)0*E(-?[0-9]+)$", group)
    exponent = part(4).cast("int")
    digits = F.concat(part(2), part(3))
    whole = F.concat(F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, F.lit("0")), F.lit("."),
                     F.coalesce(F.nullif(F.substring(digits, exponent + 2, F.length(digits)), F.lit("")), F.lit("0")))
    tiny = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), F.regexp_replace(digits, "0+$", ""))
    return F.concat(part(1), F.when(exponent < 0, tiny).otherwise(whole))


def search_rows(df: DataFrame, text: str) -> DataFrame:
    """Rows where every word of ``text`` occurs in some column, ignoring case.

    Words are split on white space; NULL cells match nothing; an empty text
    keeps every row.  One filter expression, evaluated in the scan stage.
    """
    words = [w.lower() for w in text.split()]
    if not words:
        return df
    cells = [F.lower(cell_text(df[f.name], f.dataType)) for f in df.schema.fields]
    cond = None
    for word in dict.fromkeys(words):
        any_col = None
        for cell in cells:
            hit = F.coalesce(cell.contains(F.lit(word)), F.lit(False))
            any_col = hit if any_col is None else (any_col | hit)
        cond = any_col if cond is None else (cond & any_col)
    return df.where(cond)


def page_rows(df: DataFrame, sort: list, page: int, size: int = 10,
              position: str = "position") -> DataFrame:
    """One page of ``df`` in a user-chosen order, with each row's 1-based position.

    ``sort`` holds ``(column, ascending)`` pairs; NULLs sort last, and every
    other column breaks ties in dataset order, so the order is total up to
    identical rows.  However deep the page, only the rows around it are sorted.
    """
    if page < 0 or size <= 0:
        raise ValueError("page must be >= 0 and size > 0")
    chosen = [c for c, _ in sort]
    every = [*sort, *((c, True) for c in df.columns if c not in chosen)]
    return rows_at(df, every, page * size + 1, page * size + size, position)
