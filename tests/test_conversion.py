"""Visitors who later buy or pre-order, checked against a brute force."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from formtally import form
from formtally.plans.records import latest_versions
from formtally.plans.visitors import visitor_to_buyer_conversion
from formtally.sources import tables

# Java's \s: ASCII white space only.
EDGE_SPACE = re.compile(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$")


def strip(v):
    return None if v is None else EDGE_SPACE.sub("", v)


def contact(v):
    v = strip(v)
    return v if v else None


def name_key(v):
    v = strip(v)
    return None if v is None else v.lower()


def brute_conversion(rows):
    visits, purchases = [], []
    for r in rows:
        if r["Section"] == form.VISITORS and r["Date_of_Visit"] is not None:
            visitor = r["Visitor_s_Contact"] if r["Visitor_s_Contact"] is not None \
                else name_key(r["Visitor_s_name"])
            if visitor is not None:
                visits.append((visitor, contact(r["Visitor_s_Contact"]),
                               name_key(r["Visitor_s_name"]), r["Date_of_Visit"]))
        elif r["Section"] == form.FINGERLINGS_SALES and r["Fingerling_Sale_Date"] is not None:
            purchases.append((contact(r["Farmer_Contact"]), name_key(r["Farmer_Name"]),
                              r["Fingerling_Sale_Date"]))
        elif r["Section"] == form.PRE_ORDERS and r["Order_Date"] is not None:
            purchases.append((contact(r["Customer_Contact"]), name_key(r["Customer_Name"]),
                              r["Order_Date"]))
    first, phones, names = {}, {}, {}
    for visitor, phone, name, day in visits:
        first[visitor] = min(first.get(visitor, day), day)
        phones.setdefault(visitor, set()).add(phone)
        names.setdefault(visitor, set()).add(name)
    months = {}
    for visitor, day in first.items():
        hit = any(d >= day and ((p is not None and p in phones[visitor])
                                or (n is not None and n in names[visitor]))
                  for p, n, d in purchases)
        month = day.replace(day=1)
        seen, won = months.get(month, (0, 0))
        months[month] = (seen + 1, won + int(hit))
    return {m: (n, c, c / n) for m, (n, c) in months.items()}


def run(df):
    return {r["month"]: (r["visitors"], r["converted"], r["share"])
            for r in visitor_to_buyer_conversion(df).collect()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_conversion_matches_brute_force_on_tables(spark, folder):
    subs = tables.submissions(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    current = latest_versions(subs).collect()
    got = run(subs)
    want = brute_conversion(current)
    assert got.keys() == want.keys()
    for month in want:
        assert got[month][:2] == want[month][:2]
        assert got[month][2] == pytest.approx(want[month][2])


def test_conversion_edge_cases(spark):
    # made-up people and phone numbers for the test
    day = dt.date
    rows = [
        ("v1", "t", form.VISITORS, day(2024, 1, 5), "0700", "Ann", None, None, None, None, None, None),
        ("v2", "t", form.VISITORS, day(2024, 1, 9), None, " Bob ", None, None, None, None, None, None),
        ("v3", "t", form.VISITORS, day(2024, 2, 1), "0999", "Cy", None, None, None, None, None, None),
        ("v4", "t", form.VISITORS, day(2024, 2, 2), "  ", "Di", None, None, None, None, None, None),
        ("v5", "t", form.VISITORS, None, "0555", "Eve", None, None, None, None, None, None),
        # Ann buys by phone after her visit; Bob pre-orders by name; Cy bought only before
        ("s1", "t", form.FINGERLINGS_SALES, None, None, None, day(2024, 1, 5), "x", "0700", None, None, None),
        ("o1", "t", form.PRE_ORDERS, None, None, None, None, None, None, day(2024, 3, 1), "bob", None),
        ("s2", "t", form.FINGERLINGS_SALES, None, None, None, day(2024, 1, 1), "cy", None, None, None, None),
        ("s3", "t", form.FINGERLINGS_SALES, None, None, None, day(2024, 5, 1), "Di", None, None, None, None),
    ]
    schema = ("submission_id string, submitted_at string, Section string, Date_of_Visit date, "
              "Visitor_s_Contact string, Visitor_s_name string, Fingerling_Sale_Date date, "
              "Farmer_Name string, Farmer_Contact string, Order_Date date, Customer_Name string, "
              "Customer_Contact string")
    got = run(spark.createDataFrame(rows, schema))
    assert got == {day(2024, 1, 1): (2, 2, 1.0), day(2024, 2, 1): (2, 1, 0.5)}
