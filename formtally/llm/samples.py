"""Drawing bounded samples to learn from, without sending every task's share to one place."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LEAST, _SPAN = -(1 << 63), 1 << 64


def _bound(n: int, total: Column) -> Column:
    """The hash below which about ``n`` of ``total`` rows lie, and a little more so that they are hardly ever fewer."""
    share = F.least(F.lit((n + 6 * math.sqrt(n) + 6.0)) / total, F.lit(1.0))
    return F.lit(float(_LEAST)) + share * F.lit(float(_SPAN))


def drawn(rows: DataFrame, n: int, *keys: str, of: str | None = None) -> DataFrame:
    """Up to ``n`` rows, or up to ``n`` for each value of column ``of``, chosen evenly by a hash of ``keys``.

    The rows are counted first, so only those whose hash is low enough for the sample
    leave their task: what one task gets to sort depends on ``n`` alone.  The same
    rows give the same sample however they are stored.  ``rows`` is read twice.
    """
    groups = [of] if of else []
    totals = rows.groupBy(*(F.col(g).alias("drawn_of") for g in groups)).agg(F.count(F.lit(1)).alias("drawn_total"))
    hashed = rows.withColumn("drawn_at", F.xxhash64(*keys))
    if of:
        low = hashed.join(totals, F.col(of).eqNullSafe(F.col("drawn_of"))).where(F.col("drawn_at") <= _bound(n, F.col("drawn_total")))
        place = F.row_number().over(Window.partitionBy(of).orderBy("drawn_at", *keys))
        return low.withColumn("drawn_place", place).where(F.col("drawn_place") <= n).select(*rows.columns)
    total = max(1, totals.first()[0])
    return hashed.where(F.col("drawn_at") <= _bound(n, F.lit(total))).orderBy("drawn_at", *keys).limit(n).select(*rows.columns)
