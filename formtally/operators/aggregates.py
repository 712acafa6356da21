"""Grouped aggregates, stacked-bar bounds and frequency tables.

All of these aggregate first and window second: windows only ever run over
already-aggregated rows, so a hot key (one county with a third of all visits)
is collapsed by the partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formtally.functions.sums import strict_sum
from formtally.operators.joins import null_safe_join
from formtally.operators.ordering import with_position


def group_sum_strict(df: DataFrame, keys: list, value: str, name: str) -> DataFrame:
    """Per group: sum of ``value``, NULL if any of the group's values is NULL."""
    return df.groupBy(*keys).agg(strict_sum(F.col(value)).alias(name))


def group_count(df: DataFrame, keys: list, name: str = "n") -> DataFrame:
    """Rows per group (visits, not distinct visitors)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def stack_bounds(long: DataFrame, x: str, category: str, value: str) -> DataFrame:
    """Lower and upper edge of each segment of a stacked bar.

    Segments of one bar (one ``x``) stack in ascending category order, NULL
    last; rows with a NULL value draw nothing and are dropped.  The window is
    partitioned by ``x`` over already-aggregated rows.
    """
    w = (Window.partitionBy(x).orderBy(F.col(category).asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = long.where(F.col(value).isNotNull())
    upper = F.sum(value).over(w)
    value_type = long.schema[value].dataType
    return rows.select(
        x, category,
        (upper - F.col(value)).cast(value_type).alias("lower"),
        upper.cast(value_type).alias("upper"),
    )


def partition_total(long: DataFrame, keys: list, n_rows: str, n_values: str, value_sum: str,
                    name: str = "Total") -> DataFrame:
    """Attach each group's strict total to its rows.

    Works on pre-aggregated parts (rows, non-NULL values, sum per row), so
    the window runs over a few rows per group: the total is NULL as soon as
    any underlying value was NULL.
    """
    w = Window.partitionBy(*keys)
    total = F.when(F.sum(n_values).over(w) == F.sum(n_rows).over(w), F.sum(value_sum).over(w))
    return long.withColumn(name, total)


def period_peak_rank(long: DataFrame, period: str, value: str) -> DataFrame:
    """Periods ranked by their largest cell, descending, ties by period ascending.

    One row per period, with its number of cells; callers use it on calendar periods (at most 54), so
    the single ordered window is bounded.
    """
    peaks = long.groupBy(period).agg(F.max(value).alias("peak"), F.count(F.lit(1)).alias("cells"))
    rank = F.row_number().over(Window.orderBy(F.col("peak").desc_nulls_last(), F.col(period).asc()))
    return peaks.withColumn("rank", rank.cast("int"))


def count_sorted(df: DataFrame, keys: list, name: str = "n",
                 position: str = "position") -> DataFrame:
    """Frequency table, largest first, ties by the keys ascending with NULLs last."""
    counts = group_count(df, keys, name)
    order = [F.col(name).desc()] + [F.col(k).asc_nulls_last() for k in keys]
    return with_position(counts, order, position).withColumn(position, F.col(position).cast("int"))


# Buckets per doubling of |value| used to locate a group's median before
# its exact rank is taken; a group spans at most a few thousand buckets.
MEDIAN_BUCKETS_PER_OCTAVE = 16


def _magnitude_bucket(value: Column) -> Column:
    """A bucket number that never decreases as ``value`` grows.

    Zero is bucket 0; positive values get 1 and up by the logarithm of
    their size, negative values the mirror image, NaN the last bucket.
    """
    v = value.cast("double")
    size = F.greatest(F.floor(F.log2(F.abs(v)) * MEDIAN_BUCKETS_PER_OCTAVE) + 20000, F.lit(1))
    return (F.when(F.isnan(v), F.lit(1 << 20))
            .when(v > 0, size).when(v < 0, -size).otherwise(F.lit(0))).cast("int")


def lower_median_by(df: DataFrame, keys: list, value: str, name: str = "median") -> DataFrame:
    """Per group, the lower median of ``value``: the smallest value with at
    least half of the group's non-NULL values at or below it.  NULL keys form
    their own group; ``value`` is numeric.

    The result is exact, and no group's values are sorted as a whole:

    1. rows are counted per (group, value), combined map-side, so the
       shuffle is keyed by the value too and a hot group spreads over tasks;
    2. those counts are summed per (group, magnitude bucket), and a running
       count over the few thousand buckets of a group finds the bucket that
       holds the median and how many values lie below it;
    3. only the distinct values of that one bucket are ranked exactly.  They
       meet their bucket in a join keyed by (group, bucket), so the other
       buckets of a hot group are dropped where they lie.
    """
    rows = df.where(F.col(value).isNotNull())
    counted = (rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c"))
               .withColumn("__b", _magnitude_bucket(F.col(value))))
    hist = counted.groupBy(*keys, "__b").agg(F.sum("__c").alias("__bc"))
    w_all = Window.partitionBy(*keys)
    w_run = w_all.orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = (hist.withColumn("__n", F.sum("__bc").over(w_all))
            .withColumn("__run", F.sum("__bc").over(w_run)))
    first = F.min(F.struct(F.col("__b"), (F.col("__run") - F.col("__bc")).alias("__below"),
                           F.col("__n")))
    chosen = (hist.where(F.col("__run") * 2 >= F.col("__n")).groupBy(*keys)
              .agg(first.alias("__s")).select(*keys, "__s.__b", "__s.__below", "__s.__n"))
    in_bucket = null_safe_join(counted, chosen, keys + ["__b"])
    w_val = (Window.partitionBy(*keys).orderBy(value)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    run = F.sum("__c").over(w_val) + F.col("__below")
    hit = in_bucket.withColumn("__run", run).where(F.col("__run") * 2 >= F.col("__n"))
    return hit.groupBy(*keys).agg(F.min(value).alias(name))
