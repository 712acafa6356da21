"""Reading the input tables.

A source folder holds one Parquet table per name (``submissions.parquet``,
``counties.parquet``, ...).  Reads are lazy: Catalyst pushes the section
filter and the column selection of each job into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of a source folder."""
    return spark.read.parquet(table_path(source_dir, name))


def submissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide table of form submissions, columns in form order."""
    return load_table(spark, source_dir, "submissions")


def counties(spark: SparkSession, source_dir: str) -> DataFrame:
    """The county dimension: upper-case ``County`` key, code, region and WKT boundary."""
    return load_table(spark, source_dir, "counties")


def form_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """The form definition: one row per field with position, section, type and choices."""
    return load_table(spark, source_dir, "form_fields")


def payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw JSON deliveries from data-collection devices."""
    return load_table(spark, source_dir, "submission_payloads")


def scan_submissions(spark: SparkSession, path: str, fmt: str = "parquet",
                     schema=None, **options) -> DataFrame:
    """Load exported submission files of any format Spark reads.

    JSON and CSV need an explicit schema: inferring one would sort or retype
    columns, and reports select column ranges in form order.
    """
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    elif fmt in ("json", "csv"):
        raise ValueError(f"reading {fmt} exports needs the form schema; pass schema=")
    return reader.load(path)
