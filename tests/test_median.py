"""Exact lower medians per group, checked against a brute force."""

from __future__ import annotations

import random
from decimal import Decimal

import pandas as pd
from formtally.operators.aggregates import lower_median_by


def brute_lower_median(rows):
    groups = {}
    for key, value in rows:
        if value is not None:
            groups.setdefault(key, []).append(value)
    out = {}
    for key, values in groups.items():
        values.sort()
        out[key] = values[(len(values) - 1) // 2]
    return out


def median_rows(spark):
    rnd = random.Random(7)
    rows = []
    # one hot group holding most rows, with many ties and a long tail
    rows += [("hot", rnd.choice([5, 5, 5, 6, 7]) if rnd.random() < 0.7 else rnd.randint(-50, 5000))
             for _ in range(30000)]
    rows += [("pair", 1), ("pair", 2)]                 # even count: the lower of the two middles
    rows += [("one", -3)]                                # a single value
    rows += [("nulls", None), ("nulls", None)]           # no non-NULL value: no row at all
    rows += [(None, 4), (None, 9), (None, 1)]            # the NULL key is its own group
    rows += [("ties", 8)] * 5 + [("ties", 2)] * 5       # half at 2: the median is 2
    rows += [(f"g{i}", rnd.randint(0, 20)) for i in range(400) for _ in range(rnd.randint(1, 9))]
    return rows


def collect(df, name="median"):
    return {r["k"]: r[name] for r in df.collect()}


def test_lower_median_matches_brute_force(spark):
    rows = median_rows(spark)
    df = spark.createDataFrame(rows, "k string, v int")
    got = lower_median_by(df, ["k"], "v")
    assert got.count() == got.select("k").distinct().count()
    assert collect(got) == brute_lower_median(rows)


def test_lower_median_with_decimals_and_two_keys(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([1, 2]),
             None if rnd.random() < 0.1 else Decimal(rnd.randint(0, 9999)) / 100)
            for _ in range(5000)]
    df = spark.createDataFrame(rows, "k string, j int, v decimal(10,2)")
    got = {(r["k"], r["j"]): r["m"] for r in lower_median_by(df, ["k", "j"], "v", "m").collect()}
    want = brute_lower_median([((k, j), v) for k, j, v in rows])
    assert got == want


def test_lower_median_across_signs_zero_and_wide_ranges(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["p", "q"]), rnd.choice([0.0, -0.5, 1e-9, -1e9, 3.25, 1e12])
             * rnd.choice([1, 1, 2]) + (rnd.random() - 0.5) * rnd.choice([0, 1e-3, 1e6]))
            for _ in range(4000)]
    rows += [("zeros", 0.0)] * 3 + [("zeros", -0.0), ("zeros", 1.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    assert collect(lower_median_by(df, ["k"], "v")) == brute_lower_median(rows)


def test_lower_median_agrees_with_pandas_on_a_skewed_column(spark):
    values = [1] * 20000 + list(range(2, 20002))
    df = spark.createDataFrame([("x", v) for v in values], "k string, v int")
    expected = int(pd.Series(sorted(values)).iloc[(len(values) - 1) // 2])
    assert collect(lower_median_by(df, ["k"], "v")) == {"x": expected}
