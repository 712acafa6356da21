"""Forgetting people: everything of theirs goes, nothing else changes."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from formtally import jobs
from formtally.plans import erasure, refresh
from formtally.sources import tables

PHONE_AND_NAMES = {"Visitors": ("Visitor_s_Contact", "Visitor_s_name", "Visitor_s_County"),
                   "Fingerlings_Sales": ("Farmer_Contact", "Farmer_Name"),
                   "Pre-Orders": ("Customer_Contact", "Customer_Name")}


def keys_of(r) -> list:
    """What links a record to others of the same person."""
    if r["Section"] not in PHONE_AND_NAMES:
        return []
    phone, *names = (r[c] for c in PHONE_AND_NAMES[r["Section"]])
    kind = r["Section"] == "Visitors"
    keys = [(kind, "phone", phone)] if phone is not None else []
    return keys + [(kind, "name", *(n.strip(" ").casefold() for n in names))] if None not in names else keys


def reached(records: list, start: set) -> set:
    """All records linked to ``start``, step by step."""
    members = defaultdict(set)
    for r in records:
        for key in keys_of(r):
            members[key].add(r["submission_id"])
    keys, found, todo = {r["submission_id"]: keys_of(r) for r in records}, set(start), list(start)
    while todo:
        for key in keys.get(todo.pop(), []):
            new = members.pop(key, set()) - found
            found |= new
            todo += new
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_people_are_gone_and_all_else_stays(spark, folder, workdir, request):
    source = request.getfixturevalue(folder)
    history = [r.asDict() for r in jobs.record_history(spark, source).collect()]
    before = {r["submission_id"]: r for r in history if r["valid_to"] is None}
    listed = {r[c] for r in history for c in erasure.CONTACTS if r[c] and r[c].endswith("7")}
    phones = spark.createDataFrame([(p,) for p in listed] + [(None,)], "phone string")
    after = jobs.forget_people(spark, source, phones, out_dir=workdir)

    want = reached(list(before.values()), {r["submission_id"] for r in history if listed & {r[c] for c in erasure.CONTACTS}})
    rows = {r["submission_id"]: r.asDict() for r in after.collect()}
    assert rows.keys() == before.keys() and 0 < len(want) < len(rows)
    assert {i for i, r in rows.items() if r["erased"]} == want
    for i, r in rows.items():
        assert r == {c: None if i in want and c in erasure.ERASED else v for c, v in before[i].items()
                     if c not in ("version", "valid_to")} | {"erased": i in want}

    versions = spark.read.parquet(f"{workdir}/record_history")
    assert versions.count() == len(history)
    assert versions.where(F.col("submission_id").isin(*want) & F.coalesce(*erasure.ERASED).isNotNull()).count() == 0
    raw = tables.payloads(spark, source)
    left = spark.read.parquet(f"{workdir}/deliveries")
    assert left.columns == raw.columns and left.count() <= raw.count()
    texts = [r["payload"] or "" for r in left.collect()]
    assert not [t for t in texts if any(f'"_id": "{i}"' in t or f'"_id":"{i}"' in t for i in want)]

    stored = refresh.read_records(spark, f"{workdir}/records")
    merged = refresh.merge_versions(stored, spark.createDataFrame([], stored.withColumn("payload_id", F.lit(1)).schema))
    assert merged.count() == len(rows)
    buckets = [file.rsplit("/", 1)[0] for file in spark.read.parquet(f"{workdir}/records").inputFiles()]
    assert len(buckets) == len(set(buckets))  # rows are dealt out by bucket before a task sorts and writes them


def test_deliveries_of_erased_people_go_even_if_broken(spark):
    # Made-up deliveries: whole ones, one without quotes around its id, and bodies that broke off.
    bodies = {1: '{"_id":"5","Farmer_Contact":"0700"}', 2: '{"_id": 5, "Remarks":"x"}', 3: '{"_id":"5","Remarks":"cut o',
              4: '{"_id":"55","Customer_Contact" : "0711","Rema', 5: '{"_id":"6","Farmer_Contact":"0711"}',
              6: '{"_id":"55","Remarks":"0711"}', 7: '{"_id":"5', 8: "<html>", 9: None}
    payloads = spark.createDataFrame(list(bodies.items()), "payload_id int, payload string")
    erased, phones = spark.createDataFrame([(5,)], "submission_id bigint"), spark.createDataFrame([("0711",)], "phone string")
    left = erasure.other_deliveries(payloads, erased, phones)
    assert sorted(r["payload_id"] for r in left.collect()) == [6, 7, 8, 9]


def test_no_report_reads_what_is_erased():
    assert not set(refresh.CATALOG_COLUMNS) & set(erasure.ERASED)
