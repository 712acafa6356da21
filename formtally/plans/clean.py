"""Clean copies of the records: official spellings, and a release without personal data."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formtally.functions.text import fold_lower, fold_upper
from formtally.session import materialize
from formtally.sources.form_schema import read_fields

COUNTY_FIELDS = ("Visitor_s_County", "Farmer_County")

# Columns of the release that name a person, a phone or an account.
PERSONAL = ("submitted_by", "Visitor_s_name", "Visitor_s_Contact", "Farmer_Name", "Farmer_Contact",
            "Customer_Name", "Customer_Contact")
# Left out of the release: a device's own id and free text.
WITHHELD = ("submission_uuid", "Visit_Note", "Remarks")


def official_spellings(records: DataFrame, form_fields: DataFrame, counties: DataFrame) -> DataFrame:
    """Choices and counties as the form and the county table spell them.

    A value stands for an official one if both are equal after trimming and
    upper-casing; an exactly equal one wins, then the first in code-point
    order.  Values that fit nothing stay as typed and are counted in
    ``unresolved``.  Applying the function to its own output changes nothing.
    """
    spelled = [(f.name, choice) for f in read_fields(form_fields) if f.field_type == "select_one"
               for choice in f.choices or ()]
    fields = dict.fromkeys(name for name, _ in spelled)
    official = records.sparkSession.createDataFrame(spelled, "field string, value string").unionByName(
        counties.select(F.explode(F.array(*map(F.lit, COUNTY_FIELDS))).alias("field"),
                        F.col("County").alias("value")))
    # Written first, so that Spark sees how small it is and broadcasts it.
    by_key = materialize(official.groupBy("field", fold_upper(F.col("value")).alias("key")).agg(
        F.array_sort(F.collect_set("value")).alias("fits")))

    out, missed = records, F.lit(0)
    for name in [*fields, *COUNTY_FIELDS]:
        fits = by_key.where(F.col("field") == name).select(
            F.col("key").alias(f"__key_{name}"), F.col("fits").alias(f"__fits_{name}"))
        out = out.join(fits, fold_upper(F.col(name)) == F.col(f"__key_{name}"), "left")
        missed += (F.col(name).isNotNull() & F.col(f"__fits_{name}").isNull()).cast("int")

    def spelling(name: str) -> Column:
        fits = F.col(f"__fits_{name}")
        exact = F.array_contains(fits, F.col(name))
        return F.when(fits.isNull() | exact, F.col(name)).otherwise(fits[0]).alias(name)

    changed = {*fields, *COUNTY_FIELDS}
    return out.select(*[spelling(c) if c in changed else F.col(c) for c in records.columns],
                      missed.alias("unresolved"))


def pseudonym(value: Column, secret: str) -> Column:
    """A keyed hash (HMAC-SHA256, 32 hex digits) of the trimmed, lower-cased value.

    Without the secret nobody can test guesses against it.
    """
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(fold_lower(value), "UTF-8")), 256))
    return F.substring(F.sha2(F.concat(outer, digest), 256), 1, 32)


def deidentified_release(records: DataFrame, secret: str) -> DataFrame:
    """The records without personal data: pseudonyms for people, phones and accounts, no free text.

    Equal people keep equal pseudonyms in every column and, with the same
    secret, in every release.  Call subjects keep the topic before ``': '``.
    """
    if not secret:
        raise ValueError("a release needs a secret")
    replaced = {c: pseudonym(F.col(c), secret) for c in PERSONAL}
    replaced["Call_Subject"] = F.substring_index("Call_Subject", ": ", 1)
    return records.drop(*WITHHELD).withColumns(replaced)
