"""Streams survive stops and restarts and end where a single batch would."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from formtally.plans import records, refresh
from formtally.sources import payloads, tables
from formtally.streaming import deliveries


def split_deliveries(spark, source, folder, parts=4):
    """Write the delivery table as several arrival files, oldest first.

    Made-up deliveries without a submission time, of a record that later comes with one and of one that doesn't, go with it.
    """
    undated = [(-i, dt.datetime(2020, 1, i), "web-form", body) for i, body in enumerate([
        '{"_id":"-1","Section":"General_Sales","Sales_Date":"2024-02-01","Sales_Total_Revenue":"10"}',
        '{"_id":"-2","Section":"General_Sales","Sales_Date":"2024-02-02","Sales_Total_Revenue":"20"}',
        '{"_id":"-2","_submission_time":"2024-02-03T10:00:00","Section":"Visitors","Date_of_Visit":"2024-02-03"}'], 1)]
    given = tables.payloads(spark, source)
    raw = given.union(spark.createDataFrame(undated, given.schema))
    ordered = raw.withColumn("__part", F.ntile(parts).over(Window.orderBy("received_at", "payload_id")))
    os.makedirs(folder)
    for i in range(1, parts + 1):
        staging = folder + f"-staging-{i}"
        ordered.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(staging)
        part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        target = os.path.join(folder, f"arrival-{i:02d}.parquet")
        os.replace(os.path.join(staging, part), target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    return raw


def test_ingest_stream_with_restarts_equals_one_batch(spark, sf001, workdir):
    arrivals = os.path.join(workdir, "arrivals")
    raw = split_deliveries(spark, sf001, arrivals)
    fields = tables.form_fields(spark, sf001)
    subs = tables.submissions(spark, sf001)
    records_path = os.path.join(workdir, "records")
    quarantine_path = os.path.join(workdir, "quarantine")
    checkpoint = os.path.join(workdir, "checkpoint")
    deliveries.start_records_table(subs, records_path)
    # One file per micro-batch; each start processes what is there and stops.
    for _ in range(3):
        deliveries.stream_ingest_payloads(spark, arrivals, fields, records_path, quarantine_path,
                                          checkpoint, glob="*.parquet", files_per_batch=1)
    streamed = refresh.read_records(spark, records_path)

    once_path = os.path.join(workdir, "once")
    refresh.store_records(records.latest_versions(subs), once_path)
    once = refresh.upsert_submission_batch(once_path, payloads.decode_submission_payloads(raw, fields))
    cols = once.columns
    assert sorted(map(tuple, streamed.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, once.collect()), key=repr)
    rejects = deliveries.read_quarantine(spark, quarantine_path)
    assert sorted(r[0] for r in rejects.select("payload_id").collect()) == \
        sorted(r[0] for r in payloads.quarantine_bad_payloads(raw).select("payload_id").collect())


def test_daily_revenue_stream_equals_batch(spark, sf001, workdir):
    arrivals = os.path.join(workdir, "arrivals")
    raw = split_deliveries(spark, sf001, arrivals, parts=3)
    fields = tables.form_fields(spark, sf001)
    state, out, ck = (os.path.join(workdir, p) for p in ("state", "daily", "ck"))
    for _ in range(2):
        deliveries.stream_daily_revenue(spark, arrivals, fields, state, out, ck, files_per_batch=2)
    got = deliveries.read_daily(spark, out, ["Sales_Date", "Product_Sold", "revenue", "records"])

    decoded = payloads.decode_submission_payloads(raw, fields)
    w = Window.partitionBy("submission_id").orderBy(
        F.col("submitted_at").desc(), F.col("payload_id").desc())
    newest = decoded.withColumn("r", F.row_number().over(w)).where("r = 1")
    want = newest.where(F.col("Section") == "General_Sales").groupBy("Sales_Date", "Product_Sold").agg(
        F.coalesce(F.sum("Sales_Total_Revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.count(F.lit(1)).alias("records"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_watermark_drops_deliveries_older_than_the_watermark(spark, workdir):
    arrivals = os.path.join(workdir, "arrivals")
    os.makedirs(arrivals)
    received = __import__("datetime").datetime(2024, 3, 1)

    def body(i, day):
        # Made-up delivery bodies for the test.
        return (i, received, "web-form", '{"_id":"%d","_submission_time":"2024-01-%02dT10:00:00"}' % (i, day))

    batches = [[body(1, 1), body(2, 2), body(3, 5)], [body(4, 1), body(5, 9)],
               [body(6, 20), body(7, 1)]]
    for n, rows in enumerate(batches):
        staging = os.path.join(workdir, f"staging-{n}")
        spark.createDataFrame(rows, deliveries.PAYLOAD_SCHEMA).coalesce(1).write.parquet(staging)
        part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        target = os.path.join(arrivals, f"arrival-{n}.parquet")
        os.replace(os.path.join(staging, part), target)
        os.utime(target, (1_700_000_000 + n, 1_700_000_000 + n))
    out = os.path.join(workdir, "daily")
    deliveries.stream_watermarked_daily_deliveries(spark, arrivals, out, os.path.join(workdir, "ck"),
                                                   delay="1 day", files_per_batch=1)
    got = {r["day"].day: r["deliveries"] for r in spark.read.parquet(out).collect()}
    # Spark drops rows older than the watermark of the previous micro-batch:
    # delivery 4 (day 1) arrives in the batch that closes day 1 and counts;
    # delivery 7 (day 1) arrives after that and is dropped.  Day 20 is still
    # open when the input ends.
    assert got == {1: 2, 2: 1, 5: 1, 9: 1}


def test_visits_stream_equals_batch(spark, sf001, workdir):
    arrivals = os.path.join(workdir, "arrivals")
    raw = split_deliveries(spark, sf001, arrivals, parts=2)
    fields, counties = tables.form_fields(spark, sf001), tables.counties(spark, sf001)
    state, out, ck = (os.path.join(workdir, p) for p in ("state", "daily", "ck"))
    deliveries.stream_visits_per_county(spark, arrivals, fields, counties, state, out, ck,
                                        files_per_batch=1)
    got = deliveries.read_daily(spark, out, ["Date_of_Visit", "county", "records"])

    decoded = payloads.decode_submission_payloads(raw, fields)
    w = Window.partitionBy("submission_id").orderBy(F.col("submitted_at").desc(), F.col("payload_id").desc())
    newest = decoded.withColumn("r", F.row_number().over(w)).where("r = 1")
    visits = newest.where((F.col("Section") == "Visitors") & F.col("Date_of_Visit").isNotNull())
    names = {r[0] for r in counties.select("County").collect()}
    want = {}
    for r in visits.select("Date_of_Visit", "Visitor_s_County").collect():
        typed = r[1].strip().upper() if r[1] is not None else None
        key = (r[0], typed if typed in names else "UNMATCHED")
        want[key] = want.get(key, 0) + 1
    assert {(r[0], r[1]): r[2] for r in got.collect()} == want


def test_replayed_batch_after_a_failure_still_clears_old_days(spark, odd, workdir, monkeypatch):
    fields = tables.form_fields(spark, odd)
    received = __import__("datetime").datetime(2024, 3, 1)

    def body(pid, sent, day, amount):
        # Made-up deliveries for the test: one record moved to another sale day.
        return (pid, received, "web-form",
                '{"_id":"1","_submission_time":"2024-02-%02dT10:00:00","Section":"General_Sales",'
                '"Sales_Date":"2024-01-%02d","Product_Sold":"Feed","Sales_Total_Revenue":"%s"}'
                % (sent, day, amount))

    first = spark.createDataFrame([body(1, 1, 1, "10.00")], deliveries.PAYLOAD_SCHEMA)
    second = spark.createDataFrame([body(2, 2, 2, "20.00")], deliveries.PAYLOAD_SCHEMA)
    state, out = os.path.join(workdir, "state"), os.path.join(workdir, "daily")
    deliveries.store_records(
        payloads.decode_submission_payloads(spark.createDataFrame([], deliveries.PAYLOAD_SCHEMA), fields)
        .drop("payload_id", "received_at", "bad_fields", "unknown_fields"), state)
    handle = deliveries.daily_handler(fields, state, out, "General_Sales", "Sales_Date",
                                      deliveries.daily_revenue_rows,
                                      {"Product_Sold": (None, "string"), "revenue": (0, "decimal(28,2)"),
                                       "records": (0, "bigint")})
    handle(first, 0)
    real = deliveries.replace_partitions

    def fail(*args, **kwargs):
        raise RuntimeError("made-up executor loss for the test")

    monkeypatch.setattr(deliveries, "replace_partitions", fail)
    with __import__("pytest").raises(RuntimeError):
        handle(second, 1)
    monkeypatch.setattr(deliveries, "replace_partitions", real)
    handle(second, 1)
    got = deliveries.read_daily(spark, out, ["Sales_Date", "Product_Sold", "revenue", "records"]).collect()
    assert [(r[0].day, r[1], str(r[2]), r[3]) for r in got] == [(2, "Feed", "20.00", 1)]
