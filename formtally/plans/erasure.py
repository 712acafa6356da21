"""Forgetting people: their names, phones and notes go, the records and every report stay.

Someone who asks to be forgotten gives a phone number.  The number leads to the
records that hold it now or held it in an earlier version, and from there to all
records of the same person, found by the rules that group visitors and customers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally import form
from formtally.operators.joins import null_safe_join, set_apart
from formtally.plans import history
from formtally.plans.farmers import farmer_identity_clusters
from formtally.plans.refresh import BUCKET, RECORD_BUCKETS, read_records, record_bucket
from formtally.plans.visitors import visitor_identity_clusters
from formtally.session import discard, materialize
from formtally.sources.payloads import stated_id, stated_text
from formtally.sources.store import replace_table

ID = form.RECORD_ID
CONTACTS = ("Visitor_s_Contact", "Farmer_Contact", "Customer_Contact")
# What an erased record loses.  No report reads any of these columns.
ERASED = (*CONTACTS, "Visitor_s_name", "Farmer_Name", "Customer_Name", "Visit_Note", "Remarks")


def records_to_erase(versions: DataFrame, phones: DataFrame) -> DataFrame:
    """Ids of all records of the people whose numbers are in ``phones`` (a column ``phone``, compared exactly).

    ``versions`` is a history with ``valid_to``.  A number in any version leads to its
    record, and a record to its whole cluster of visitors or customers.
    """
    contacts = versions.select(ID, F.explode(F.array(*CONTACTS)).alias("phone"))
    named = materialize(contacts.join(phones, "phone", "left_semi").select(ID).distinct(), "named")
    current = versions.where("valid_to is null")
    # A record is of one type, so visitors and customers never share a cluster's id.
    people = materialize(visitor_identity_clusters(current).select(ID, "cluster_id").unionByName(
        farmer_identity_clusters(current).select(ID, "cluster_id")), "people")
    theirs = people.join(named, ID, "left_semi").select("cluster_id").distinct()
    return people.join(theirs, "cluster_id", "left_semi").select(ID).unionByName(named).distinct()


def without_people(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """``rows`` with the personal columns emptied where the record is in ``erased``; ``erased`` tells where."""
    asked, others = set_apart(rows, erased, ID)
    marked = null_safe_join(asked, erased.withColumn("erased", F.lit(True)), [ID], "left")
    marked = marked.withColumn("erased", F.coalesce("erased", F.lit(False)))
    return marked.withColumns({c: F.when(~F.col("erased"), F.col(c)) for c in ERASED}).unionByName(
        others.withColumn("erased", F.lit(False)))


def other_deliveries(payloads: DataFrame, erased: DataFrame, phones: DataFrame) -> DataFrame:
    """Raw deliveries that neither belong to an erased record nor state a listed number.

    Bodies that cannot be decoded are searched too, as far as they reach.
    """
    gone = erased.select(F.col(ID).alias("__gone"))
    left = stated_id(payloads, "__id")
    left = left.join(gone, F.col("__id") == F.col("__gone"), "left_anti")
    listed = phones.select(F.col("phone").alias("__listed"))
    left = reduce(lambda rows, c: rows.join(listed, stated_text(c) == F.col("__listed"), "left_anti"), CONTACTS, left)
    return left.select(*payloads.columns)


def forget_people(versions: DataFrame, payloads: DataFrame, phones: DataFrame, out_dir: str) -> DataFrame:
    """Erase people from everything stored under ``out_dir``; returns the records, with ``erased``.

    Replaces ``records``, ``record_history`` (all versions) and ``deliveries`` (raw), and
    keeps the ids in ``erased_records``.  ``versions`` are all versions of the records as
    ``history.record_versions`` gives them.  Erasing again changes nothing.  A table that
    another process wrote is moved aside, not deleted, and so are the exports
    themselves left alone: their owner has to remove them.
    """
    out_dir = out_dir.rstrip("/")
    phones = materialize(phones.select(F.col("phone").cast("string")).where("phone is not null").distinct(), "phones")
    distinct = materialize(versions, "versions")
    every = materialize(history.with_validity(distinct), "history")
    discard(distinct)
    erased = replace_table(records_to_erase(every, phones), f"{out_dir}/erased_records")
    kept = replace_table(without_people(every, erased).drop("erased"), f"{out_dir}/record_history")
    discard(every)
    current = kept.where("valid_to is null").drop("version", "valid_to").withColumn(BUCKET, record_bucket())
    # Spark sorts what a task writes by bucket.  Dealt out by bucket first, a task sorts one
    # partition of advisory size instead of all rows of a large input split, and a bucket gets few files.
    replace_table(current.hint("rebalance", RECORD_BUCKETS, F.col(BUCKET)), f"{out_dir}/records", (BUCKET,))
    replace_table(other_deliveries(payloads, erased, phones), f"{out_dir}/deliveries")
    discard(phones)
    return without_people(read_records(versions.sparkSession, f"{out_dir}/records", current.schema), erased)
