"""Calendar functions for period keys.

Weeks here are seven-day blocks counted from 1 January (1 to 53), not ISO
weeks: 1 to 7 January is always week 1.  Months carry their three-letter
English label.  All are built-in expressions and stay inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month labels in calendar order.
MONTH_LABELS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
# Weekday labels, Sunday first (weekday number 1 is Sunday).
WEEKDAY_LABELS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def week_number(date: Column) -> Column:
    """Seven-day block of the year counted from 1 January, 1 to 53."""
    return (F.floor((F.dayofyear(date) - 1) / 7) + 1).cast("int")


def month_number(date: Column) -> Column:
    return F.month(date)


def month_label(date: Column) -> Column:
    """``Jan`` ... ``Dec``; independent of the session locale."""
    labels = F.array(*[F.lit(m) for m in MONTH_LABELS])
    return F.element_at(labels, F.month(date))


def weekday_number(date: Column) -> Column:
    """1 for Sunday to 7 for Saturday."""
    return F.dayofweek(date)


def weekday_label(date: Column) -> Column:
    labels = F.array(*[F.lit(d) for d in WEEKDAY_LABELS])
    return F.element_at(labels, F.dayofweek(date))


def month_start(date: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(date, "month")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_instant(text: str) -> Column:
    """An instant from ``yyyy-mm-dd[ hh:mm[:ss]]`` text read as UTC, whatever the
    session time zone."""
    value = text.strip()
    if len(value) == 10:
        value += " 00:00:00"
    elif len(value) == 16:
        value += ":00"
    return F.to_timestamp(F.lit(value.replace("T", " ") + "Z"), "yyyy-MM-dd HH:mm:ssX")
