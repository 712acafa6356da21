"""Structured Streaming over arriving deliveries.

Deliveries are read with the file stream source; progress is kept in a
checkpoint location on shared storage, so a stopped query restarts where it
left off.  Each micro-batch is applied with ``foreachBatch`` through writes
that are idempotent per batch -- an upsert that keeps the newest version, a
partition overwrite keyed by batch id, a recomputation of touched days -- so
a batch replayed after a failure neither loses nor double-counts anything.
The result does not depend on how the deliveries are split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formtally import form
from formtally.functions.calendar import utc_date
from formtally.operators.joins import match_county
from formtally.plans.refresh import (read_records, store_records, stored_layout,
                                     upsert_submission_batch)
from formtally.plans.records import latest_versions
from formtally.session import materialize
from formtally.sources.payloads import (decode_submission_payloads, parse_bodies,
                                        quarantine_bad_payloads, utc_datetime)
from formtally.sources.store import replace_partitions, table_complete, table_exists

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("payload", T.StringType()),
])


def delivery_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                    files_per_batch: int | None = None) -> DataFrame:
    """Deliveries arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(stream: DataFrame, handler, checkpoint: str, once: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def ingest_handler(form_fields: DataFrame, records_path: str, quarantine_path: str):
    """foreachBatch handler: quarantine rejects and upsert decoded deliveries."""
    fields = materialize(form_fields)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        rejects = quarantine_bad_payloads(batch).withColumn("batch_id", F.lit(batch_id))
        replace_partitions(rejects, quarantine_path, ("batch_id",))
        upsert_submission_batch(records_path, materialize(decode_submission_payloads(batch, fields), "decoded"))

    return handle


def stream_ingest_payloads(spark: SparkSession, folder: str, form_fields: DataFrame,
                           records_path: str, quarantine_path: str, checkpoint: str,
                           glob: str = "*.parquet", files_per_batch: int | None = None,
                           once: bool = True):
    """Continuously decode deliveries into the records table (newest version wins).

    The records table must exist (see ``start_records_table``).  Rejected
    deliveries go to the quarantine table, one partition per batch.
    """
    stream = delivery_stream(spark, folder, glob, files_per_batch)
    return _run(stream, ingest_handler(form_fields, records_path, quarantine_path), checkpoint, once)


def start_records_table(submissions: DataFrame, records_path: str) -> DataFrame:
    """Seed the records table with the current version of every exported record."""
    return store_records(latest_versions(submissions), records_path)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    if not table_exists(spark, quarantine_path):
        return spark.createDataFrame([], "payload_id bigint, received_at timestamp, source string, "
                                         "reason string, payload string")
    return spark.read.parquet(quarantine_path).drop("batch_id")


# --- daily tables kept current from the latest delivered versions -------------

# A day whose last record moved away keeps one marker row with records = 0,
# so the day's partition is replaced too; readers skip these rows.
def _with_markers(groups: DataFrame, days: DataFrame, day: str, fill: dict) -> DataFrame:
    present = groups.select(day).distinct()
    empty = days.join(present, days[day].eqNullSafe(present[day]), "left_anti")
    markers = empty.select(day, *[F.lit(v).cast(t).alias(c) for c, (v, t) in fill.items()])
    return groups.unionByName(markers)


def daily_handler(form_fields: DataFrame, state_path: str, out_path: str, section: str,
                  day: str, build, fill: dict):
    """foreachBatch handler keeping a per-day table over the newest delivered versions.

    A delivery without a submission time counts until the record comes with one.
    """
    fields = materialize(form_fields)
    layout = state_schema(form_fields.sparkSession, fields)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = materialize(decode_submission_payloads(batch, fields))
        # The days this batch touches -- those of the versions it brings and of
        # the versions it replaces -- are recorded under the batch id before the
        # state changes.  A replay after a failure reuses the record, so days
        # of replaced versions are recomputed even if the state was already
        # updated by the failed attempt.
        touched_path = f"{out_path.rstrip('/')}_touched/batch_id={batch_id}"
        if not table_complete(spark, touched_path):
            ids = decoded.select(form.RECORD_ID).distinct()
            before = read_records(spark, state_path, layout).join(ids, form.RECORD_ID, "left_semi")
            old_days = before.where(F.col("Section") == section).select(day)
            new_days = decoded.where(F.col("Section") == section).select(day)
            old_days.unionByName(new_days).distinct().write.mode("overwrite").parquet(touched_path)
        touched = spark.read.schema(decoded.select(day).schema).parquet(touched_path)
        upsert_submission_batch(state_path, decoded, layout, undated=True)
        if touched.limit(1).count() == 0:
            return
        state = read_records(spark, state_path, layout).where(F.col("Section") == section)
        rows = state.join(touched, state[day].eqNullSafe(touched[day]), "left_semi")
        replace_partitions(_with_markers(build(rows), touched, day, fill), out_path, (day,))

    return handle


def state_schema(spark: SparkSession, form_fields: DataFrame):
    """Stored layout of the newest-delivered-version state table."""
    empty = decode_submission_payloads(spark.createDataFrame([], PAYLOAD_SCHEMA), form_fields)
    return stored_layout(empty.drop("payload_id", "received_at", "bad_fields", "unknown_fields")).schema


def _empty_state(spark: SparkSession, form_fields: DataFrame, state_path: str) -> None:
    empty = decode_submission_payloads(spark.createDataFrame([], PAYLOAD_SCHEMA), form_fields)
    store_records(empty.drop("payload_id", "received_at", "bad_fields", "unknown_fields"),
                  state_path)


def daily_revenue_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("Sales_Date", "Product_Sold").agg(
        F.coalesce(F.sum("Sales_Total_Revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.count(F.lit(1)).alias("records"))


def stream_daily_revenue(spark: SparkSession, folder: str, form_fields: DataFrame,
                         state_path: str, out_path: str, checkpoint: str,
                         glob: str = "*.parquet", files_per_batch: int | None = None,
                         once: bool = True):
    """Keep daily revenue per product current from the delivery stream.

    Later versions of a record replace earlier ones, retried deliveries
    count once and late deliveries are never dropped: each batch updates the
    newest-version state and recomputes only the sale days it touched.
    """
    if not table_exists(spark, state_path):
        _empty_state(spark, form_fields, state_path)
    handler = daily_handler(form_fields, state_path, out_path, form.GENERAL_SALES, "Sales_Date",
                            daily_revenue_rows,
                            {"Product_Sold": (None, "string"), "revenue": (0, "decimal(28,2)"),
                             "records": (0, "bigint")})
    return _run(delivery_stream(spark, folder, glob, files_per_batch), handler, checkpoint, once)


def read_daily(spark: SparkSession, out_path: str, columns: list) -> DataFrame:
    if not table_exists(spark, out_path):
        return None
    return spark.read.parquet(out_path).where(F.col("records") > 0).select(*columns)


def stream_visits_per_county(spark: SparkSession, folder: str, form_fields: DataFrame,
                             counties: DataFrame, state_path: str, out_path: str,
                             checkpoint: str, glob: str = "*.parquet",
                             files_per_batch: int | None = None, once: bool = True):
    """Keep visits per day and matched county current from the delivery stream."""
    if not table_exists(spark, state_path):
        _empty_state(spark, form_fields, state_path)
    dim = materialize(counties.select("County"))

    def build(rows: DataFrame) -> DataFrame:
        visits = match_county(rows.where(F.col("Date_of_Visit").isNotNull()), dim,
                              "Visitor_s_County", "county")
        return visits.groupBy("Date_of_Visit", "county").agg(F.count(F.lit(1)).alias("records"))

    handler = daily_handler(form_fields, state_path, out_path, form.VISITORS, "Date_of_Visit",
                            build, {"county": (None, "string"), "records": (0, "bigint")})
    return _run(delivery_stream(spark, folder, glob, files_per_batch), handler, checkpoint, once)


def watermarked_daily_deliveries(stream: DataFrame, delay: str = "2 days") -> DataFrame:
    """Deliveries per day of device submission time, final once the watermark passes the day.

    The watermark trails the newest submission time seen by ``delay``.  A
    day is written once the watermark passes its end; deliveries for a day
    that arrive after that (Spark compares with the previous micro-batch's
    watermark) are dropped, which bounds the state to the open days.
    """
    parsed = parse_bodies(stream).select(
        utc_datetime(F.coalesce(F.try_element_at("__body", F.lit("_submission_time")),
                                F.lit(""))).alias("sent_at"))
    counted = (parsed.where(F.col("sent_at").isNotNull())
               .withWatermark("sent_at", delay)
               .groupBy(F.window("sent_at", "1 day"))
               .agg(F.count(F.lit(1)).alias("deliveries")))
    return counted.select(utc_date(F.col("window.start")).alias("day"), "deliveries")


def stream_watermarked_daily_deliveries(spark: SparkSession, folder: str, out_path: str,
                                        checkpoint: str, delay: str = "2 days",
                                        glob: str = "*.parquet",
                                        files_per_batch: int | None = None, once: bool = True):
    """Append finished days to a Parquet table as the watermark passes them."""
    counted = watermarked_daily_deliveries(delivery_stream(spark, folder, glob, files_per_batch),
                                           delay)
    writer = (counted.writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query
