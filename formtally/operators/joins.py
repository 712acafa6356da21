"""Joins against small dimension tables.

No join here forces a broadcast of data that grows.  Spark broadcasts a side whose
measured bytes lie below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both
otherwise, splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally.functions.text import fold_upper

# Most rows of the bitmap that ``set_apart`` broadcasts; each marks 64 hash cells.
MARK_ROWS = 1 << 20


def natural_left_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left outer join on all shared column names; NULL keys match each other."""
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        raise ValueError("no shared columns to join on")
    cond = None
    for c in shared:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    rest = [right[c] for c in right.columns if c not in shared]
    return left.join(right, cond, "left").select(*[left[c] for c in left.columns], *rest)


def match_county(df: DataFrame, counties: DataFrame, typed: str, out: str = "county",
                 unmatched: str | None = "UNMATCHED", extra: tuple = ()) -> DataFrame:
    """Attach the county whose name equals ``typed`` trimmed and upper-cased.

    Rows that match nothing get ``unmatched`` (NULL typed values included).
    ``extra`` names more county columns to carry (e.g. ``region_name``).
    """
    dim = counties.select(F.col("County").alias("__county_key"), *extra)
    joined = df.join(dim, fold_upper(F.col(typed)) == F.col("__county_key"), "left")
    value = F.col("__county_key") if unmatched is None else F.coalesce(
        F.col("__county_key"), F.lit(unmatched))
    return joined.withColumn(out, value).drop("__county_key")


def set_apart(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` may occur in ``keys``, and those whose ``key`` surely does not.

    Wide rows that need no partner thus stay where they are, and only the others have
    to be shuffled.  The keys are marked in a bitmap of fixed size, so what is broadcast
    does not grow with the data; the more keys, the more rows land in the first part
    without need.  Both parts read ``rows``.
    """
    def cell(column: str) -> tuple:
        place = F.pmod(F.xxhash64(column), F.lit(64 * MARK_ROWS))
        return F.floor(place / 64).cast("bigint"), (place % 64).cast("int")

    line, bit = cell(key)
    marks = keys.groupBy(line.alias("__line")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("__marks"))
    marked = rows.join(F.broadcast(marks), line == F.col("__line"), "left")
    found = F.coalesce(F.getbit("__marks", bit) == 1, F.lit(False))
    return marked.where(found).select(*rows.columns), marked.where(~found).select(*rows.columns)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the keys appear once, from ``left``.

    The right side's keys are renamed first, so both sides may derive from
    the same DataFrame.
    """
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = e if cond is None else cond & e
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])
