"""Cross-tab rules on small hand-built rows, including the odd cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from formtally.operators.crosstab import (FIRST_MONTH, LENIENT, MONTH, PEAK_TWO, STRICT, WEEK,
                                          CrosstabSpec, crosstab, crosstab_display)

SCHEMA = "Section string, d date, cat string, v decimal(18,2)"
D = dt.date


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def table(df):
    rows = sorted(df.collect(), key=lambda r: r["row_order"])
    return [r.asDict() for r in rows]


ROWS = [
    ("S", D(2024, 1, 1), "b", Decimal("1.00")),
    ("S", D(2024, 1, 7), "b", Decimal("2.00")),   # still week 1 (1-7 January)
    ("S", D(2024, 1, 8), "b", Decimal("4.00")),   # week 2
    ("S", D(2023, 1, 2), "b", Decimal("8.00")),   # another year, same week: merged
    ("S", D(2024, 1, 8), "a", None),              # a missing measure makes the cell missing
    ("S", D(2024, 2, 1), "a", Decimal("16.00")),
    ("S", None, "a", Decimal("32.00")),           # missing date: its own period, last
    ("S", D(2024, 1, 1), None, Decimal("64.00")),  # missing category: its own row
    ("s", D(2024, 1, 1), "b", Decimal("99.00")),  # another record type (case matters)
    ("S ", D(2024, 1, 1), "b", Decimal("99.00")),
]


def test_weekly_lenient_total_footer_and_order(spark):
    spec = CrosstabSpec("S", "d", "cat", "v", WEEK, LENIENT, label="Label")
    out = crosstab(frame(spark, ROWS), spec)
    assert out.columns == ["Label", "Week_1", "Week_2", "Week_5", "Week_NA", "Total", "is_total",
                           "row_order"]
    t = table(out)
    assert [r["Label"] for r in t] == [None, "a", "b", "Total"]
    null_row, a, b, foot = t
    assert null_row["Week_1"] == Decimal("64.00") and null_row["Total"] == Decimal("64.00")
    assert a["Week_2"] is None and a["Week_5"] == Decimal("16.00") and a["Week_NA"] == Decimal("32.00")
    assert a["Total"] == Decimal("48.00")
    assert b["Week_1"] == Decimal("11.00") and b["Week_2"] == Decimal("4.00") and b["Total"] == Decimal("15.00")
    assert foot["Week_1"] == Decimal("75.00") and foot["Week_2"] == Decimal("4.00")
    assert foot["Total"] == Decimal("127.00") and foot["is_total"] and foot["row_order"] == 4


def test_monthly_strict_total_is_missing_when_any_value_is(spark):
    spec = CrosstabSpec("S", "d", "cat", "v", MONTH, STRICT)
    t = table(crosstab(frame(spark, ROWS), spec))
    by = {r["cat"]: r for r in t if not r["is_total"]}
    assert list(t[0].keys())[:5] == ["cat", "Jan", "Feb", "NA", "Total"]
    assert by["a"]["Total"] is None            # its January cell had a missing value
    assert by["b"]["Total"] == Decimal("15.00")
    assert [r["cat"] for r in t] == [None, "b", "a", "Total"]  # NULL totals sort last
    foot = t[-1]
    assert foot["Total"] == Decimal("79.00")   # the footer adds what is there


def test_first_month_total_and_no_january(spark):
    spec = CrosstabSpec("S", "d", "cat", "v", MONTH, FIRST_MONTH)
    t = table(crosstab(frame(spark, ROWS), spec))
    by = {r["cat"]: r for r in t if not r["is_total"]}
    assert by["a"]["Total"] is None and by["b"]["Total"] == Decimal("15.00")
    no_jan = [r for r in ROWS if r[1] is None or r[1].month != 1]
    t2 = table(crosstab(frame(spark, no_jan), spec))
    assert all(r["Total"] == 0 for r in t2)


def test_peak_two_total_uses_months_with_largest_cells(spark):
    rows = ([("S", D(2024, 3, 1), "x", None)] * 5 + [("S", D(2024, 1, 1), "y", None)] * 3
            + [("S", D(2024, 2, 1), "y", None)] * 4 + [("S", D(2024, 1, 1), "x", None)])
    spec = CrosstabSpec("S", "d", "cat", None, MONTH, PEAK_TWO)
    t = table(crosstab(frame(spark, rows), spec))
    by = {r["cat"]: r for r in t}
    # Peaks: Mar 5, Feb 4, Jan 3 -> the total covers Mar and Feb.
    assert by["x"]["Total"] == 5 and by["y"]["Total"] == 4


def test_empty_input_gives_only_a_zero_footer(spark):
    spec = CrosstabSpec("S", "d", "cat", "v", WEEK, LENIENT)
    t = table(crosstab(frame(spark, []), spec))
    assert len(t) == 1 and t[0]["Total"] == 0 and t[0]["is_total"] and t[0]["row_order"] == 1


def test_display_form(spark):
    rows = [("S", D(2024, 1, 1), "a", Decimal("1234.50")), ("S", D(2024, 1, 8), "b", Decimal("2.50")),
            ("S", D(2024, 1, 8), "c", Decimal("1.50"))]
    spec = CrosstabSpec("S", "d", "cat", "v", WEEK, LENIENT)
    t = table(crosstab_display(crosstab(frame(spark, rows), spec), "cat"))
    a = t[0]
    assert a["Week_1"] == "1234.50" and a["Week_2"] == "-"
    foot = t[-1]
    assert foot["Week_1"] == "1,234" and foot["Week_2"] == "4" and foot["Total"] == "1,238"
    two = table(crosstab_display(crosstab(frame(spark, rows[1:2]), spec), "cat"))
    assert two[-1]["Total"] == "2"            # 2.5 rounds half to even


@pytest.mark.parametrize("grain", [WEEK, MONTH])
def test_repartitioning_changes_nothing(spark, grain):
    spec = CrosstabSpec("S", "d", "cat", "v", grain, LENIENT)
    df = frame(spark, ROWS * 3)
    assert table(crosstab(df, spec)) == table(crosstab(df.repartition(7), spec))


def test_body_order_puts_missing_totals_last_and_breaks_ties_by_label(spark):
    from formtally.operators.crosstab import sort_by_total
    body = spark.createDataFrame([("a", 3), ("b", None), ("c", 3), (None, 7), ("d", 1)],
                                 "cat string, Total bigint")
    ranked = sorted(sort_by_total(body, "cat").collect(), key=lambda r: r["row_order"])
    assert [r["cat"] for r in ranked] == [None, "a", "c", "d", "b"]
    assert [r["row_order"] for r in ranked] == [1, 2, 3, 4, 5]
