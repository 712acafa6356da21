"""Violations per enumerator account and month, checked against a brute force."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from formtally import form
from formtally.plans.validation import enumerator_data_quality, validate_submissions
from formtally.sources import tables

ID, TS = form.RECORD_ID, form.VERSION_TIME


def utc_month(seconds):
    if seconds is None:
        return None
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)).date().replace(day=1)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_quality_matches_brute_force(spark, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    subs = tables.submissions(spark, source)
    fields = tables.form_fields(spark, source)
    versions = {}
    for r in subs.select(ID, TS, F.unix_seconds(TS).alias("s"), "submitted_by").collect():
        versions[(r[ID], r[TS])] = (r["submitted_by"], utc_month(r["s"]))
    counts = {}
    for r in validate_submissions(subs, fields).select(ID, TS).collect():
        counts[(r[ID], r[TS])] = counts.get((r[ID], r[TS]), 0) + 1
    want = {}
    for key, group in versions.items():
        n = counts.get(key, 0)
        rec, flagged, total = want.get(group, (0, 0, 0))
        want[group] = (rec + 1, flagged + (n > 0), total + n)
    got = {(r["submitted_by"], r["month"]): (r["records"], r["flagged_records"], r["violations"],
                                             r["violations_per_record"], r["share_flagged"])
           for r in enumerator_data_quality(subs, fields).collect()}
    assert got.keys() == want.keys()
    for group, (rec, flagged, total) in want.items():
        assert got[group][:3] == (rec, flagged, total)
        assert got[group][3] == pytest.approx(total / rec)
        assert got[group][4] == pytest.approx(flagged / rec)
