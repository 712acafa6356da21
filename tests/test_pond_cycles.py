"""Pond cycles from pairing to the next pairing, checked against a brute force."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from formtally import form
from formtally.plans.operations import pond_cycle_yield
from formtally.plans.records import latest_versions
from formtally.sources import tables


def brute_cycles(rows):
    cycles = {}
    for r in rows:
        if r["Section"] == form.POND_PAIRING and r["Pond_Number"] is not None \
                and r["Pairing_Date"] is not None:
            key = (r["Pond_Number"], r["Pairing_Date"])
            c = cycles.setdefault(key, [0, 0, None, Decimal(0), 0])
            c[0] += (r["Females_Stocked"] or 0) + (r["Males_Stocked"] or 0)
    for r in rows:
        if r["Section"] == form.FOOD_FISH_HARVEST and r["Pond_Harvested"] is not None \
                and r["Harvest_Date"] is not None:
            starts = [d for (p, d) in cycles if p == r["Pond_Harvested"] and d < r["Harvest_Date"]]
            if not starts:
                continue
            c = cycles[(r["Pond_Harvested"], max(starts))]
            c[1] += 1
            c[2] = r["Harvest_Date"] if c[2] is None else max(c[2], r["Harvest_Date"])
            c[3] += r["Total_Weight_Harvested"] or Decimal(0)
            c[4] += r["Number_Harvested"] or 0
    return {k: (s, n, last, kg, fish, float(kg) / s if s > 0 else None)
            for k, (s, n, last, kg, fish) in cycles.items()}


def run(df):
    return {(r["pond"], r["pairing_date"]): (r["stocked"], r["harvests"], r["last_harvest"],
                                            r["harvested_kg"], r["fish_harvested"],
                                            r["kg_per_fish_stocked"])
            for r in pond_cycle_yield(df).collect()}


def assert_same(got, want):
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:5] == want[k][:5], k
        assert got[k][5] == pytest.approx(want[k][5]), k


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_cycles_match_brute_force_on_tables(spark, folder):
    subs = tables.submissions(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    assert_same(run(subs), brute_cycles(latest_versions(subs).collect()))


def test_cycle_edges(spark):
    day = dt.date
    pair, crop = form.POND_PAIRING, form.FOOD_FISH_HARVEST
    rows = [
        ("a", pair, 1, day(2024, 1, 1), 10, 5, None, None, None, None),
        ("b", pair, 1, day(2024, 1, 1), None, 5, None, None, None, None),   # same day: one cycle
        ("c", crop, None, None, None, None, 1, day(2024, 3, 1), Decimal("12.50"), 40),
        ("d", crop, None, None, None, None, 1, day(2024, 6, 1), None, None),  # closes cycle 1
        ("e", pair, 1, day(2024, 6, 1), 0, 0, None, None, None, None),      # nothing stocked
        ("f", crop, None, None, None, None, 1, day(2024, 7, 1), Decimal("3.00"), 9),
        ("g", crop, None, None, None, None, 2, day(2024, 2, 1), Decimal("1.00"), 1),  # no pairing
    ]
    schema = ("submission_id string, Section string, Pond_Number bigint, Pairing_Date date, "
              "Females_Stocked bigint, Males_Stocked bigint, Pond_Harvested bigint, "
              "Harvest_Date date, Total_Weight_Harvested decimal(18,2), Number_Harvested bigint")
    df = spark.createDataFrame(rows, schema).selectExpr("*", "'t' AS submitted_at")
    got = run(df)
    assert got == {
        (1, day(2024, 1, 1)): (20, 2, day(2024, 6, 1), Decimal("12.50"), 40, 12.5 / 20),
        (1, day(2024, 6, 1)): (0, 1, day(2024, 7, 1), Decimal("3.00"), 9, None),
    }
