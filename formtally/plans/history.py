"""How records and their figures changed from version to version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formtally import form
from formtally.functions.calendar import month_start, utc_date
from formtally.operators.datasets import cell_text
from formtally.operators.joins import set_apart
from formtally.plans.records import repeated_ids

ID, TS = form.RECORD_ID, form.VERSION_TIME
# The delivery a version came in (NULL for exported rows).
PAYLOAD = "source_payload_id"


def revenue_restatements_monthly(submissions: DataFrame) -> DataFrame:
    """How each sales month's revenue grew or was corrected as versions arrived.

    A version adds its amount to its sales month and takes back the amount of
    the version it replaces.  ``change`` is the net of both per month of
    arrival, ``revenue`` the sales month's total by the end of it.  Copies of a
    version are reduced inside each task before any shuffle.
    """
    counts = (F.col("Section") == form.GENERAL_SALES) & F.col("Sales_Date").isNotNull()
    amount = F.coalesce("Sales_Total_Revenue", F.lit(0).cast("decimal(18,2)"))
    entry = F.when(counts, F.struct(month_start(F.col("Sales_Date")).alias("month"), amount.alias("amount")))
    versions = submissions.select(ID, TS, entry.alias("entry")).groupBy(ID, TS).agg(F.max("entry").alias("entry"))
    replaced = F.lag("entry").over(Window.partitionBy(ID).orderBy(TS))
    moves = versions.withColumn("replaced", replaced).select(
        month_start(utc_date(F.col(TS))).alias("arrival_month"),
        F.explode(F.array(
            F.struct(F.col("entry.month").alias("month"), F.col("entry.amount").alias("amount")),
            F.struct(F.col("replaced.month").alias("month"), (-F.col("replaced.amount")).alias("amount")),
        )).alias("move")).where(F.col("move.month").isNotNull())
    monthly = moves.groupBy(F.col("move.month").alias("sales_month"), "arrival_month").agg(
        F.sum("move.amount").cast("decimal(28,2)").alias("change"))
    so_far = Window.partitionBy("sales_month").orderBy("arrival_month")
    return monthly.withColumn("revenue", F.sum("change").over(so_far).cast("decimal(28,2)"))


def record_versions(submissions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every version of every record once, with its ``origin`` and the delivery it came in.

    ``deliveries`` are decoded deliveries; those without a submission time have no
    place among the versions.  Of versions sent at the same time a delivery counts
    before an exported row, and the later delivery first.  Copies are reduced
    inside each task before any shuffle; exported rows that are alone with their id
    are not shuffled at all.
    """
    exported = submissions.withColumns({"origin": F.lit("export"), PAYLOAD: F.lit(None).cast("bigint")})
    delivered = (deliveries.where(F.col(TS).isNotNull()).withColumn("origin", F.lit("payload"))
                 .withColumnRenamed("payload_id", PAYLOAD).select(*exported.columns))
    several, single = set_apart(exported, repeated_ids(submissions).unionByName(delivered.select(ID)), ID)
    return distinct_versions(several.unionByName(delivered)).unionByName(single)


def distinct_versions(versions: DataFrame) -> DataFrame:
    """One row per record and submission time of rows as :func:`record_versions` gives them."""
    rest = [c for c in versions.columns if c not in (ID, TS)]
    preferred = F.struct(F.col("origin") == "payload", F.coalesce(PAYLOAD, F.lit(-1)))
    counted = versions.groupBy(ID, TS).agg(F.max_by(F.struct(*rest), preferred).alias("v"))
    return counted.select(ID, TS, "v.*").select(*versions.columns)


def with_validity(versions: DataFrame) -> DataFrame:
    """Adds ``version``, from 1 by submission time, and ``valid_to``, when the next version took over.

    Only records with several versions are sorted.  ``versions`` is read more than once,
    so it should be a stored table.
    """
    by_time = Window.partitionBy(ID).orderBy(TS)
    several, single = set_apart(versions, repeated_ids(versions), ID)
    return several.withColumns({"version": F.row_number().over(by_time), "valid_to": F.lead(TS).over(by_time)}).unionByName(
        single.withColumns({"version": F.lit(1), "valid_to": F.lit(None).cast(versions.schema[TS].dataType)}))


def as_of(history: DataFrame, moment: Column) -> DataFrame:
    """The records as they stood at ``moment``: what a report of that time was made from."""
    valid = (F.col(TS) <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return history.where(valid).drop("version", "valid_to")


def field_text(column: Column, data_type: T.DataType) -> Column:
    """A field's value as text: dates yyyy-mm-dd, numbers plain, whole doubles without a point."""
    text = cell_text(column, data_type)
    return F.regexp_replace(text, r"\.0$", "") if isinstance(data_type, T.DoubleType) else text


def record_change_log(submissions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """What each later version of a record changed, one row per changed form field.

    ``deliveries`` are decoded deliveries; those without a submission time have
    no place among the versions and are left out.  Of versions sent at the same
    time a delivery counts before an exported row, the later delivery first.
    """
    # A row that is alone with its id changed nothing.
    submissions, _ = set_apart(submissions, repeated_ids(submissions).unionByName(deliveries.select(ID)), ID)
    names = submissions.columns
    tracked = names[names.index("Section"):]
    kept = [ID, TS, "submitted_by", *tracked]
    every = (submissions.select(*kept, F.lit(None).cast("bigint").alias("__delivery"))
             .unionByName(deliveries.where(F.col(TS).isNotNull())
                          .select(*kept, F.col("payload_id").alias("__delivery"))))
    content = F.struct("submitted_by", *[field_text(F.col(c), submissions.schema[c].dataType).alias(c)
                                         for c in tracked])
    preferred = F.struct(F.col("__delivery").isNotNull(), F.coalesce("__delivery", F.lit(0)))
    versions = every.groupBy(ID, TS).agg(F.max_by(content, preferred).alias("now"))
    earlier = Window.partitionBy(ID).orderBy(TS)
    compared = (versions.withColumn("before", F.lag("now").over(earlier))
                .withColumn("previous_at", F.lag(TS).over(earlier))
                .where(F.col("previous_at").isNotNull()))
    fields = F.array(*[F.struct(F.lit(c).alias("field_name"), F.col("before")[c].alias("old_value"),
                                F.col("now")[c].alias("new_value")) for c in tracked])
    return (compared.select(ID, TS, "previous_at", F.col("now.submitted_by").alias("submitted_by"),
                            F.explode(fields).alias("f"))
            .where(~F.col("f.old_value").eqNullSafe(F.col("f.new_value")))
            .select(ID, TS, "f.field_name", "previous_at", "submitted_by", "f.old_value", "f.new_value"))
