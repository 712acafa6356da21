"""Calendar, text and sum functions against plain Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from formtally.functions import calendar, sums, text


def test_week_month_weekday_over_two_years(spark):
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(731)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select("d", calendar.week_number(F.col("d")).alias("w"),
                    calendar.month_label(F.col("d")).alias("m"),
                    calendar.weekday_label(F.col("d")).alias("wd"),
                    calendar.weekday_number(F.col("d")).alias("wn")).collect()
    for r in got:
        d = r["d"]
        assert r["w"] == (d.timetuple().tm_yday - 1) // 7 + 1
        assert r["m"] == d.strftime("%b")
        assert r["wd"] == d.strftime("%a")
        assert r["wn"] == (d.isoweekday() % 7) + 1


def test_utc_date_ignores_session_time_zone(spark):
    ts = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Africa/Nairobi")
        assert df.select(calendar.utc_date(F.col("t"))).first()[0] == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_folding_keys(spark):
    df = spark.createDataFrame([("  Kirèma ",), ("nyeri",), (None,)], "s string")
    got = df.select(text.fold_upper(F.col("s")), text.fold_lower(F.col("s")),
                    text.upper_key(F.col("s"))).collect()
    assert tuple(got[0]) == ("KIRÈMA", "kirèma", "  KIRÈMA ")
    assert tuple(got[1]) == ("NYERI", "nyeri", "NYERI")
    assert tuple(got[2]) == (None, None, None)


def test_every_white_space_is_stripped_and_nothing_else(spark):
    edges = [chr(c) for c in range(1, 0x3100)]
    df = spark.createDataFrame([(e, f"{e}a b{e}") for e in edges] + [("\r\n", " \r\na b\r\n"), ("", "")], "edge string, s string")
    got = {r["edge"]: r["t"] for r in df.select("edge", text.strip(F.col("s")).alias("t")).collect()}
    # Python also strips the separators U+001C to U+001F, which are no white space in Unicode.
    space = {e for e in edges if e.isspace() and not "\x1c" <= e <= "\x1f"} | {"\r\n"}
    assert got == {e: "a b" if e in space else f"{e}a b{e}" for e in [*edges, "\r\n"]} | {"": ""}


def test_strict_and_lenient_sums(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 2), ("b", 3), ("c", None)], "k string, v bigint")
    got = {r["k"]: (r["s"], r["l"]) for r in df.groupBy("k").agg(
        sums.strict_sum(F.col("v")).alias("s"), sums.lenient_sum(F.col("v")).alias("l")).collect()}
    assert got == {"a": (None, 1), "b": (5, 5), "c": (None, 0)}
