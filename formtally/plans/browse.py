"""Browsing the named datasets: listing, search, paging and ad-hoc cross-tabs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally.operators.crosstab import LENIENT, MONTH, CrosstabSpec, crosstab
from formtally.operators.datasets import dataset_by_name, page_rows, search_rows


def search_dataset_rows(submissions: DataFrame, name: str, text: str) -> DataFrame:
    """Rows of a named dataset holding every word of ``text`` in some column."""
    return search_rows(dataset_by_name(submissions, name), text)


def page_dataset_rows(submissions: DataFrame, name: str, sort: list, page: int,
                      size: int = 10) -> DataFrame:
    """One sorted page of a named dataset with each row's position in the full order."""
    return page_rows(dataset_by_name(submissions, name), sort, page, size)


def browse_dataset(submissions: DataFrame, name: str, text: str, sort: str, page: int, size: int = 10) -> DataFrame:
    """One sorted page of the rows that hold every word of ``text``.

    ``sort`` lists columns separated by commas, a minus before those that
    descend.  ``matches`` and ``total`` count the rows found and the whole
    dataset.  Unknown datasets and columns raise ``ValueError``.
    """
    rows = dataset_by_name(submissions, name)
    order = [(c.strip().removeprefix("-"), not c.strip().startswith("-")) for c in sort.split(",") if c.strip()]
    unknown = [c for c, _ in order if c not in rows.columns]
    if unknown:
        raise ValueError(f"no column {', '.join(unknown)} in {name}; choose from {', '.join(rows.columns)}")
    found = search_rows(rows, text)
    return (page_rows(found, order, page, size)
            .withColumns({"matches": F.lit(found.count()).cast("bigint"), "total": F.lit(rows.count()).cast("bigint")}))


def custom_crosstab(submissions: DataFrame, section: str, date_column: str, category: str,
                    measure: str | None = None, grain: str = MONTH, total: str = LENIENT,
                    label: str | None = None) -> DataFrame:
    """A category-by-period cross-tab for any record type, date, category and measure."""
    spec = CrosstabSpec(section, date_column, category, measure, grain, total, label)
    out = crosstab(submissions, spec)
    return out.withColumnsRenamed({c: c.replace("_", " ") for c in out.columns if c.startswith("Week_")})
