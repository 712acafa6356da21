"""Global positions without pulling all rows into one task.

``row_number()`` over an unpartitioned window moves every row to a single
task.  Instead the rows are range-partitioned by the sort keys, each row is
tagged with its partition and its place inside it, and the tagged rows are
checkpointed to the shared checkpoint folder.  Per-partition counts (one row
per partition, a bound known from the configuration) then give each
partition's offset through a broadcast join.  Because the tagged rows are
written to the shared checkpoint folder before they are counted, a lost
executor cannot reshuffle them into a different order between the two
passes.

A single page needs no positions of the other rows: ``rows_at`` counts rows by
range and sorts only the range around the page.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formtally.session import materialize

# Upper bits of monotonically_increasing_id() hold the partition index.
_PARTITION_SHIFT = 33


def with_position(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Add ``name``: each row's 1-based place in ``order`` (a list of sort Columns)."""
    sorted_rows = df.orderBy(*order)
    tagged = materialize(sorted_rows
                         .withColumn("__part", F.spark_partition_id())
                         .withColumn("__row", F.monotonically_increasing_id()), "positions")
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    # The sort has at most spark.sql.shuffle.partitions partitions, one offset each.
    local = F.col("__row") - F.shiftleft(F.col("__part").cast("bigint"), _PARTITION_SHIFT)
    return (
        tagged.join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.col("__offset") + local + 1).cast("bigint"))
        .drop("__part", "__row", "__offset")
    )


# Values that mark the ranges of a column in which rows are counted, drawn anew for each range.
_MARKS = 15
# A range with no more rows than this is sorted as it is.
_SORTED_ROWS = 20_000


def _sort(order: list) -> list:
    return [F.col(c).asc_nulls_last() if ascending else F.col(c).desc_nulls_last() for c, ascending in order]


def _counts(df: DataFrame, column: str, marks: list, ascending: bool) -> list:
    """Rows by range of ``column``: before, at and between the sorted ``marks``, after the last one, and NULL."""
    value = F.col(column)
    ahead = [F.count_if(value < m if ascending else value > m) for m in marks]
    at = [F.count_if(value == m) for m in marks]
    *seen, present, nulls = df.agg(*ahead, *at, F.count(value), F.count_if(value.isNull())).first()
    ahead, at = [*seen[:len(marks)], present], seen[len(marks):]
    between = [ahead[0], *(n - ahead[i] - at[i] for i, n in enumerate(ahead[1:]))]
    return [n for pair in zip(between, [*at, nulls]) for n in pair]


def _in_ranges(column: str, marks: list, ascending: bool, a: int, b: int) -> Column:
    """Whether a value lies in the ranges ``a`` to ``b`` as :func:`_counts` lists them; scans can skip files by it."""
    value, null = F.col(column), 2 * len(marks) + 1
    after, before = (value.__gt__, value.__lt__) if ascending else (value.__lt__, value.__gt__)
    inside = value.isNotNull()
    if 0 < a < null:
        mark = marks[(a - 1) // 2]
        inside &= after(mark) | (value == mark) if a % 2 else after(mark)
    if b < null - 1:
        mark = marks[b // 2]
        inside &= before(mark) | (value == mark) if b % 2 else before(mark)
    if b == null:
        return value.isNull() if a == null else inside | value.isNull()
    return inside


def _pieces(df: DataFrame, order: list, first: int, last: int, before: int = 0) -> list:
    """Small parts of ``df`` that hold its rows ``first`` to ``last``: each sorted, with the rows before it."""
    if not order:
        return [(df.limit(last), before)]
    column, ascending = order[0]
    drawn = df.select(column).orderBy(F.rand(_MARKS)).limit(_MARKS).distinct().orderBy(*_sort(order[:1])).collect()
    marks = [r[0] for r in drawn if r[0] is not None]
    pieces, small, start = [], None, 0
    for at, n in enumerate(_counts(df, column, marks, ascending)):
        if n and start < last and start + n >= first:
            begin = at if small is None or n > _SORTED_ROWS else small
            rows = df.where(_in_ranges(column, marks, ascending, begin, at))
            if n > _SORTED_ROWS:
                # Rows that share the value are told apart by the next column.
                pieces += _pieces(rows, order[at % 2:], max(1, first - start), min(n, last - start), before + start)
                small = None
            elif small is None:
                pieces.append((rows, before + start))
                small = at
            else:
                pieces[-1] = (rows, pieces[-1][1])
        start += n
    return pieces


def rows_at(df: DataFrame, order: list, first: int, last: int, name: str = "position") -> DataFrame:
    """The rows at places ``first`` to ``last`` (from 1) of ``df`` in ``order``, with their place as ``name``.

    ``order`` names every column, as (column, ascending) pairs; NULLs sort last.
    A few values of the first column, drawn at random, mark ranges; rows are counted
    by range, and only the ranges that hold the wanted places are looked at again,
    until few enough rows are left to sort.  Many rows with one value are told apart
    by the next column; identical ones need no order.
    """
    places = []
    for rows, before in _pieces(df, order, first, last):
        place = (before + F.row_number().over(Window.orderBy(*_sort(order)))).cast("bigint")
        places.append(rows.select(place.alias(name), "*").where(F.col(name).between(first, last)))
    none = df.limit(0).select(F.lit(0).cast("bigint").alias(name), "*")
    return reduce(DataFrame.union, places or [none]).orderBy(name)


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate (a bounded collect)."""
    row = df.first()
    return None if row is None else row[0]
