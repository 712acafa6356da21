"""Strict and lenient sums.

Reports mix two rules for missing values.  A *strict* sum is NULL as soon as
one input is NULL; a *lenient* sum skips NULLs and is 0 when nothing is left.
Both are plain aggregates (sum and count), so Spark still runs them as a
partial aggregation before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_sum(value: Column) -> Column:
    """Aggregate: sum of the group's values, NULL if any value is NULL."""
    return F.when(F.count(value) == F.count(F.lit(1)), F.sum(value))


def lenient_sum(value: Column) -> Column:
    """Aggregate: sum of the non-NULL values, 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def row_lenient_sum(columns: list) -> Column:
    """Horizontal sum of columns, skipping NULLs; 0 when all are NULL."""
    if not columns:
        return F.lit(0)
    return reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0)) for c in columns])


def row_strict_sum(columns: list) -> Column:
    """Horizontal sum of columns, NULL if any is NULL; 0 for no columns."""
    if not columns:
        return F.lit(0)
    return reduce(lambda a, b: a + b, columns)
