"""Writing tables so that re-runs replace them and failures leave them intact.

``replace_table`` writes the new rows once, into a fresh folder beside the
table, and only then puts that folder in the table's place.  A write that
fails at any point leaves the earlier table as it was, and a table may be
rebuilt from rows read out of itself.  The earlier version is removed if this
process wrote it; otherwise it stays beside the table under a name starting
with ``_``, which Spark's readers skip, for its owner to keep or delete.

``replace_partitions`` overwrites only the partitions the new rows fall in.
Spark stages them inside the table and moves them into place when all tasks
are done.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Tables stored by this process; only their earlier versions may be removed.
_stored_here: set[str] = set()


def _file_system(spark: SparkSession, path: str) -> tuple:
    hpath = spark._jvm.org.apache.hadoop.fs.Path
    return hpath(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def remove_own_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath(path), True)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A stored Parquet table; ``schema`` lets an empty table be read too."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: tuple = ()) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df``; returns the table as stored."""
    spark = df.sparkSession
    path = path.rstrip("/")
    folder, name = path.rsplit("/", 1)
    fresh = f"{folder}/_{name}-new-{uuid.uuid4().hex}"
    try:
        df.write.partitionBy(*partition_by).parquet(fresh)
        _put_in_place(spark, fresh, path, f"{folder}/_{name}-replaced-{uuid.uuid4().hex}")
    except Exception:
        remove_own_folder(spark, fresh)
        raise
    return spark.read.schema(df.schema).parquet(path)


def _put_in_place(spark: SparkSession, fresh: str, path: str, aside: str) -> None:
    fs, hpath = _file_system(spark, path)
    had_table = fs.exists(hpath(path))
    if had_table and not fs.rename(hpath(path), hpath(aside)):
        raise OSError(f"cannot move the earlier table at {path}")
    if not fs.rename(hpath(fresh), hpath(path)):
        if had_table:
            fs.rename(hpath(aside), hpath(path))
        raise OSError(f"cannot put the new table at {path}")
    if had_table and path in _stored_here:
        fs.delete(hpath(aside), True)
    _stored_here.add(path)


def replace_partitions(df: DataFrame, path: str, partition_by: tuple) -> DataFrame:
    """Overwrite only the partitions of ``path`` that ``df`` has rows for.

    ``df`` may read from the table itself.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath(path))


def table_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder was written to the end (its success marker exists)."""
    return table_exists(spark, f"{path.rstrip('/')}/_SUCCESS")
