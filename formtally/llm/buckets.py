"""Comparing the members of hash buckets without handing a large bucket to one task.

``deal`` prepares rows for pairwise comparison inside buckets.  A bucket with
more members than ``limit`` is cut into chunks, and every pair of chunks
becomes a cell of its own, so each pair of members still meets in some cell
while no cell holds more than about two chunks.  ``cells`` then walks the rows
of a sorted partition cell by cell, whatever the Arrow batch boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally.session import materialize


def deal(rows: DataFrame, keys: list[str], member: str, limit: int) -> DataFrame:
    """``rows`` plus ``cell``, ``chunk`` and ``own``, partitioned and sorted by cell.

    Rows with equal ``keys`` and equal ``cell`` are to be compared with each
    other.  Members of one chunk meet in several cells, but in only one of them
    ``own`` is true, so a pair is counted once where ``own`` holds or the chunks
    differ.  ``member`` is the id by which members are dealt to chunks.
    """
    hot = materialize(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit)
                      .select(*keys, F.ceil(F.col("n") / limit).cast("int").alias("chunks")), "hot")
    last = F.coalesce("chunks", F.lit(1)) - 1
    meets = F.transform(F.sequence(F.lit(0), last), lambda other: F.struct(
        F.xxhash64(*keys, F.least(F.col("chunk"), other), F.greatest(F.col("chunk"), other)).alias("cell"),
        (other == F.col("chunk")).alias("own")))
    return (rows.join(hot, keys, "left").withColumn("chunk", F.pmod(F.xxhash64(member), last + 1).cast("int"))
            .withColumn("meet", F.explode(meets)).select(*rows.columns, "chunk", "meet.cell", "meet.own")
            .repartition("cell").sortWithinPartitions("cell", *keys))


def cells(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole cells, each with the bounds of its cells: first rows, then the length."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        starts = _starts(table, keys)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]).combine_chunks(), starts
        rest = table.slice(starts[-1]) if len(starts) else table
    if rest is not None and rest.num_rows:
        yield rest.combine_chunks(), np.array([0, rest.num_rows])


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    if not table.num_rows:
        return np.array([], int)
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
