"""Writing the named datasets out in full, one folder per dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame

from formtally.form import DATASETS
from formtally.operators.datasets import dataset_by_name


def export_dataset(df: DataFrame, name: str, out_dir: str) -> DataFrame:
    """Write one dataset as Parquet and as CSV with a header under ``out_dir/name``.

    The Parquet copy is written first and the CSV is written from it, so the
    submissions are scanned once per dataset.  Re-runs replace both folders.
    NULL is an empty CSV field, dates are written as yyyy-mm-dd and text is
    written exactly, surrounding spaces and line breaks included; a quote in it
    is doubled, as CSV readers expect.
    """
    spark = df.sparkSession
    base = f"{out_dir.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(f"{base}/parquet")
    stored = spark.read.parquet(f"{base}/parquet")
    (stored.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
     # Typed text keeps its surrounding spaces; Spark trims them by default.
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"')
     .csv(f"{base}/csv"))
    return stored


def export_datasets(submissions: DataFrame, out_dir: str) -> DataFrame:
    """Export all seven datasets; one row per dataset with its row count and columns."""
    spark = submissions.sparkSession
    rows = []
    for name in DATASETS:
        stored = export_dataset(dataset_by_name(submissions, name), name, out_dir)
        rows.append((name, stored.count(), ",".join(stored.columns)))
    return spark.createDataFrame(rows, "dataset string, row_count bigint, column_list string")
