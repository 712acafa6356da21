"""Normalising typed text into matching keys.

Values are typed by hand, so the same county or species arrives in several
spellings.  Keys fold case and strip surrounding white space; the raw text is
never changed in place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(text: Column) -> Column:
    """Remove leading and trailing white space of any kind, no-break spaces included.

    Text that begins and ends with a visible ASCII character has none, so it is
    not searched.
    """
    bare = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(bare, text).otherwise(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def upper_key(text: Column) -> Column:
    """Upper-case a key with no trimming."""
    return F.upper(text)


def fold_upper(text: Column) -> Column:
    """Trim, then full Unicode upper case: the key for counties and species."""
    return F.upper(strip(text))


def fold_lower(text: Column) -> Column:
    """Trim, then lower case: the key for people's names."""
    return F.lower(strip(text))


def fold_casefold(text: Column) -> Column:
    """Trim, then ignore case: for comparing codes that differ only in case."""
    return F.lower(F.upper(strip(text)))
