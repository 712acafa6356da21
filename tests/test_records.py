"""Record versions, sampling and validation against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from formtally.form import SECTION_CODES
from formtally.plans import records, validation
from formtally.sources import tables


@pytest.fixture(scope="module")
def subs(spark, odd):
    return tables.submissions(spark, odd)


def test_latest_versions_laws(subs):
    latest = records.latest_versions(subs)
    assert latest.count() == subs.select("submission_id").distinct().count()
    again = records.latest_versions(latest)
    key = ["submission_id", "submitted_at"]
    assert sorted(map(tuple, again.select(*key).collect())) == sorted(map(tuple, latest.select(*key).collect()))
    newest = subs.groupBy("submission_id").agg(F.max("submitted_at").alias("m"))
    joined = latest.join(newest, "submission_id")
    assert joined.where(F.col("submitted_at") != F.col("m")).count() == 0
    assert latest.columns == subs.columns


def test_sample_is_deterministic_and_within_bounds(subs, spark, sf01):
    one = records.stratified_audit_sample(subs, seed=7)
    two = records.stratified_audit_sample(subs.repartition(5), seed=7)
    key = ["submission_id", "submitted_at"]
    assert sorted(map(tuple, one.select(*key).collect())) == sorted(map(tuple, two.select(*key).collect()))
    big = tables.submissions(spark, sf01)
    sample = records.stratified_audit_sample(big, seed=42)
    assert sample.count() == sample.select(*key).distinct().count()
    versions = big.where(F.col("Section").isin(*SECTION_CODES)).select("Section", *key).distinct()
    n = {r[0]: r[1] for r in versions.groupBy("Section").count().collect()}
    k = {r[0]: r[1] for r in sample.groupBy("Section").count().collect()}
    for section, count in n.items():
        assert abs(k.get(section, 0) - 0.01 * count) <= 3 * math.sqrt(0.0099 * count) + 1


# Made-up records for the test: one clean, one with several rule violations.
def test_validation_matches_a_plain_python_check(spark, odd):
    fields = tables.form_fields(spark, odd)
    schema = tables.submissions(spark, odd).schema
    base = {f.name: None for f in schema.fields}
    ts = dt.datetime(2024, 1, 2, 10, 0)
    clean = dict(base, submission_id=1, submission_uuid="u1", submitted_at=ts, form_version="v1",
                 Section="Pond_Pairing", Pairing_Date=dt.date(2024, 1, 1), Pond_Number=3,
                 Stocking_Pairing_Ratio="1:3")
    dirty = dict(base, submission_id=2, submission_uuid="u2", submitted_at=ts, form_version="v1",
                 Section="Pond_Pairing", Pond_Number=-4, Stocking_Pairing_Ratio="1:3",
                 Harvest_Date=dt.date(2024, 1, 1))
    odd_section = dict(base, submission_id=3, submission_uuid="u3", submitted_at=ts, form_version="v1",
                       Section="pond_pairing", Females_Stocked=-1)
    bad_choice = dict(base, submission_id=4, submission_uuid="u4", submitted_at=ts, form_version="v1",
                      Section="Visitors", Date_of_Visit=dt.date(2024, 1, 1), Visitor_s_name="A",
                      Visitor_s_County="X", Visit_Purpose="Fishing")
    rows = [clean, dirty, dirty, odd_section, bad_choice]
    df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    got = {(r["submission_id"], r["field_name"], r["rule"], r["value"])
           for r in validation.validate_submissions(df, fields).collect()}
    assert got == {
        (2, "Pairing_Date", "missing_required", None),
        (2, "Pond_Number", "negative", "-4"),
        (2, "Harvest_Date", "foreign_field", "2024-01-01"),
        (3, "Section", "unknown_section", "pond_pairing"),
        (3, "Females_Stocked", "negative", "-1"),
        (4, "Visit_Purpose", "bad_choice", "Fishing"),
    }
