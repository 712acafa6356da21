"""Loading exported submission files into a typed table.

The export's column order is part of its meaning (reports select column
ranges), so the load takes its columns from the form definition -- never
from inference or sorting -- checks the export against it first, converts
each value with ``try_cast`` (a bad value becomes NULL and never fails the
job), and stores the table partitioned by record type so each report reads
only its own section's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formtally.session import materialize
from formtally.sources.form_schema import read_fields
from formtally.sources.store import replace_table

# Partition key of the stored table.  ``Section`` itself stays in the files: as a
# partition key, empty text would come back as NULL.
RECORD_TYPE = "record_type"
# Column of a parsed text export that holds lines which could not be read.
UNREADABLE = "unreadable_line"

# Spark type names a declared field type may be stored as.
STORED_TYPES = {
    "integer": ("bigint",),
    "decimal": ("decimal(18,2)", "double"),
    "date": ("date",),
    "datetime": ("timestamp",),
}


def export_schema_check(export: DataFrame, form_fields: DataFrame) -> DataFrame:
    """Compare the export's columns (name, position, stored type) with the form.

    status: ``missing`` (only in the form), ``extra`` (only in the file),
    ``moved`` (positions differ), ``type`` (stored type differs), else ``ok``.
    Works on the schema alone; no data rows are read.
    """
    spark = export.sparkSession
    file_cols = [(f.name, i + 1, f.dataType.simpleString())
                 for i, f in enumerate(export.schema.fields)]
    stored = spark.createDataFrame(file_cols, "field_name string, file_pos int, stored string")
    declared = form_fields.select("field_name", F.col("field_pos").cast("int").alias("form_pos"),
                                  "field_type")
    both = declared.join(stored, "field_name", "full_outer")
    allowed = F.coalesce(*[F.when(F.col("field_type") == t, F.array(*[F.lit(x) for x in types]))
                           for t, types in STORED_TYPES.items()], F.array(F.lit("string")))
    status = (F.when(F.col("file_pos").isNull(), F.lit("missing"))
              .when(F.col("form_pos").isNull(), F.lit("extra"))
              .when(F.col("form_pos") != F.col("file_pos"), F.lit("moved"))
              .when(~F.array_contains(allowed, F.col("stored")), F.lit("type"))
              .otherwise(F.lit("ok")))
    return both.select("field_name", "form_pos", "file_pos", status.alias("status"))


def require_loadable(export: DataFrame, form_fields: DataFrame) -> None:
    """Raise ``ValueError`` when a form field is missing from the export or has moved."""
    report = export_schema_check(export, form_fields)
    problems = report.where(F.col("status").isin("missing", "moved")).collect()
    if problems:
        listed = ", ".join(f"{r['field_name']} ({r['status']})" for r in problems)
        raise ValueError(f"export does not match the form: {listed}")


def typed_submissions(export: DataFrame, form_fields: DataFrame) -> DataFrame:
    """The export with exactly the form's columns, in form order, typed by the form."""
    fields = read_fields(form_fields)
    present = set(export.columns)
    cols = []
    for f in fields:
        target = T._parse_datatype_string(f.sql_type)
        if f.name not in present:
            cols.append(F.lit(None).cast(target).alias(f.name))
        elif export.schema[f.name].dataType == target:
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).try_cast(target).alias(f.name))
    return export.select(*cols)


def ingest_submissions(export: DataFrame, form_fields: DataFrame, path: str,
                       check: bool = True) -> DataFrame:
    """Store the typed export at ``path`` partitioned by record type; re-runs replace it.

    Returns the stored table with its columns back in form order.
    """
    if check:
        require_loadable(export, form_fields)
    typed = typed_submissions(export, form_fields)
    stored = replace_table(typed.withColumn(RECORD_TYPE, F.col("Section")), path, (RECORD_TYPE,))
    return stored.select(*typed.columns)


def read_export(spark: SparkSession, path: str, form_fields: DataFrame, fmt: str = "csv") -> DataFrame:
    """A text export (``csv`` with a header, or ``json`` with an object a line) with every form column as text.

    Columns are matched by name: those the export lacks are NULL, unknown ones
    are left out, and so is the export's own order.  All CSV files of a folder
    must share one header; a file with another one stops the job.  A line that
    cannot be read is kept whole in the column ``UNREADABLE``.
    """
    names = [f.name for f in read_fields(form_fields)]
    present, options = names, {}
    if fmt == "csv":
        options = {"header": True, "multiLine": True, "escape": '"', "enforceSchema": False,
                   "columnPruning": False}
        present = spark.read.options(**options).csv(path).columns
    schema = T.StructType([T.StructField(n, T.StringType()) for n in (*present, UNREADABLE)])
    rows = (spark.read.format(fmt).schema(schema).options(**options)
            .option("columnNameOfCorruptRecord", UNREADABLE).load(path))
    return rows.select(*[F.nullif(F.col(n), F.lit("")).alias(n) if n in present
                         else F.lit(None).cast("string").alias(n) for n in names], UNREADABLE)


def load_text_export(spark: SparkSession, export: str, form_fields: DataFrame, path: str,
                     fmt: str = "csv") -> DataFrame:
    """Load a text export into the typed table at ``path``; re-runs replace it.

    Empty text and values that cannot be converted become NULL.  Unreadable
    lines go unchanged to the table ``<path>_unreadable``.
    """
    parsed = materialize(read_export(spark, export, form_fields, fmt))
    replace_table(parsed.where(F.col(UNREADABLE).isNotNull()).select(UNREADABLE), f"{path}_unreadable")
    return ingest_submissions(parsed.where(F.col(UNREADABLE).isNull()), form_fields, path, check=False)
