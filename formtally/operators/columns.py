"""Column selection by name and by inclusive range.

Form exports are wide and their column order is part of the schema: a
dataset is "every column from Sales_Date through Receipt_number".  Ranges are
resolved against ``df.columns`` when the plan is built, never hard-coded, so
a field added to the form inside a range appears without a code change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def resolve_columns(columns: list, spec) -> list:
    """Expand names and ``(first, last)`` ranges into a list of column names.

    A column named twice is kept once, at its first place.  Raises
    ``ValueError`` for an unknown name or a range whose end comes before its
    start.
    """
    out = []
    for item in spec:
        if isinstance(item, tuple):
            first, last = item
            for name in (first, last):
                if name not in columns:
                    raise ValueError(f"unknown column {name!r} in range {first}:{last}")
            i, j = columns.index(first), columns.index(last)
            if j < i:
                raise ValueError(f"range {first}:{last} runs backwards")
            names = columns[i:j + 1]
        else:
            if item not in columns:
                raise ValueError(f"unknown column {item!r}")
            names = [item]
        for n in names:
            if n not in out:
                out.append(n)
    return out


def select_range(df: DataFrame, *spec) -> DataFrame:
    """Select names and inclusive ``(first, last)`` ranges in form order."""
    return df.select(*[df[c] for c in resolve_columns(df.columns, spec)])
