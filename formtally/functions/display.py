"""Display forms of report numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def missing_text(value: Column, shown: Column | None = None, text: str = "-") -> Column:
    """Show a missing cell as a dash, else ``shown`` (default: its plain text)."""
    shown = value.cast("string") if shown is None else shown
    return F.when(value.isNull(), F.lit(text)).otherwise(shown)


def fixed_decimals(value: Column, decimals: int = 2) -> Column:
    """Number with fixed decimals and no thousands separator (1234.50)."""
    return value.cast(f"decimal(38,{decimals})").cast("string")


def format_total(value: Column, decimals: int = 0) -> Column:
    """Rounded (ties to even) with ',' between thousands (1,234)."""
    return F.format_number(value, decimals)
