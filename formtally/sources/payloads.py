"""Decoding raw JSON deliveries into typed form rows.

Devices deliver each record as a JSON object of string values keyed by form
field name, plus ``_id``, ``_uuid``, ``_submission_time`` and
``_submitted_by``.  Bodies are parsed once into a string map with the
built-in JSON reader (numbers keep their text), each form field is typed by
the form definition with pattern checks and ``try_cast``, and every delivery
ends up either decoded or quarantined with a reason -- never both, never
neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formtally.functions.sums import row_lenient_sum
from formtally.operators.aggregates import lower_median_by
from formtally.sources.form_schema import read_fields

# Keys the collection service adds to every body, and the columns they fill.
META_KEYS = {"_id": "submission_id", "_uuid": "submission_uuid",
             "_submission_time": "submitted_at", "_submitted_by": "submitted_by"}
META_COLUMNS = ("submission_id", "submission_uuid", "submitted_at", "submitted_by", "form_version")

# Accepted text of typed values.
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
# How the JSON reader writes numbers that have a point or an exponent.
FLOAT_TEXT = r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

BODY = "__body"


# Standard JSON only: Spark's reader would otherwise accept single quotes and NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
               "allowUnquotedFieldNames": "false", "allowComments": "false"}


def parse_bodies(payloads: DataFrame) -> DataFrame:
    """Add the body as a string map; NULL when it is not a JSON object.

    The reader stops where an object ends, whatever follows.  So the body is read
    as the first of two elements of an array; the second is a mark that no body
    can hold, the hash of the body itself.  The map is added as a generated column,
    since Spark would read the body again for a filter on a computed one.
    """
    mark = F.concat(F.lit("end "), F.xxhash64("payload").cast("string"))
    framed = F.concat(F.lit("["), F.col("payload"), F.lit(',{"'), mark, F.lit('":""}]'))
    read = payloads.select("*", F.explode(F.array(
        F.from_json(framed, "array<map<string,string>>", STRICT_JSON))).alias(BODY))
    return read.withColumn(BODY, F.when((F.size(BODY) == 2) & F.map_contains_key(F.col(BODY)[1], mark), F.col(BODY)[0]))


def _get(key: str) -> Column:
    return F.try_element_at(F.col(BODY), F.lit(key))


def _is_number(key: str) -> Column:
    """Whether the value of ``key`` is a JSON number with a point or an exponent, not text that looks like one.

    The reader writes both alike, so the body itself is asked: inside a text every
    quote has a backslash, so a bare key is only found where it is one.
    """
    return F.when(_get(key).rlike(FLOAT_TEXT),
                  F.col("payload").rlike(rf'[{{,]\s*"\Q{key}\E"\s*:\s*-?[0-9]')).otherwise(F.lit(False))


def stated_text(key: str) -> Column:
    """The text a parsed delivery states for ``key``, also if its body broke off later."""
    found = F.regexp_extract("payload", rf'"\Q{key}\E"\s*:\s*"([^"]*)"', 1)
    return F.coalesce(_get(key), F.nullif(found, F.lit("")))


def stated_id(payloads: DataFrame, name: str) -> DataFrame:
    """Parsed deliveries with the record each belongs to as column ``name``, also if its body broke off later."""
    found = F.regexp_extract("payload", r'"_id"\s*:\s*"?(-?[0-9]+)["\s,}]', 1)
    return parse_bodies(payloads).withColumn(name, F.coalesce(typed_value("_id", "bigint"), found.try_cast("bigint")))


def utc_datetime(text: Column) -> Column:
    """``yyyy-mm-ddThh:mm:ss`` read as UTC; NULL for any other text."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return F.when(text.rlike(DATETIME_TEXT), parsed)


def rejection_reason() -> Column:
    """Why a delivery cannot be decoded at all, or NULL when it can."""
    rid = typed_value("_id", "bigint")
    return (F.when(F.col(BODY).isNull(), F.lit("not_json"))
            .when(_get("_id").isNull(), F.lit("no_id"))
            .when(rid.isNull(), F.lit("bad_id")))


def typed_value(key: str, sql_type: str) -> Column:
    """The value of ``key`` in the field's type, NULL when it does not fit.

    Numbers are plain decimal text, or JSON numbers in any notation; a whole-number
    field takes every JSON number without a fraction.
    """
    raw = _get(key)
    if sql_type == "bigint":
        number = raw.try_cast("decimal(38,6)")
        return (F.when(raw.rlike(INTEGER_TEXT), raw.try_cast("bigint"))
                .when(_is_number(key) & (number == F.floor(number)), number.try_cast("bigint")))
    if sql_type.startswith("decimal") or sql_type == "double":
        return F.when(raw.rlike(DECIMAL_TEXT) | _is_number(key), raw.try_cast(sql_type))
    if sql_type == "date":
        return F.when(raw.rlike(DATE_TEXT), raw.try_cast("date"))
    if sql_type == "timestamp":
        return utc_datetime(raw)
    return raw


def quarantine_bad_payloads(payloads: DataFrame) -> DataFrame:
    """Deliveries that cannot be decoded at all, unchanged, with the reason."""
    parsed = parse_bodies(payloads).withColumn("reason", rejection_reason())
    return parsed.where(F.col("reason").isNotNull()).select(
        "payload_id", "received_at", "source", "reason", "payload")


def decode_submission_payloads(payloads: DataFrame, form_fields: DataFrame) -> DataFrame:
    """Decoded deliveries: one typed row per delivery with an integer ``_id``.

    ``bad_fields`` counts present values that do not fit their field's type;
    ``unknown_fields`` counts keys that are not form fields.
    """
    fields = read_fields(form_fields)
    names = [f.name for f in fields]
    parsed = parse_bodies(payloads).where(rejection_reason().isNull())
    cols = []
    bad = []
    for f in fields:
        if f.name == "submission_id":
            cols.append(typed_value("_id", "bigint").alias(f.name))
        elif f.name == "submission_uuid":
            cols.append(_get("_uuid").alias(f.name))
        elif f.name == "submitted_at":
            cols.append(utc_datetime(_get("_submission_time")).alias(f.name))
        elif f.name == "submitted_by":
            cols.append(_get("_submitted_by").alias(f.name))
        elif f.name == "form_version":
            cols.append(F.lit(None).cast("string").alias(f.name))
        else:
            value = typed_value(f.name, f.sql_type)
            cols.append(value.cast(f.sql_type).alias(f.name))
            bad.append(F.when(_get(f.name).isNotNull() & value.isNull(), F.lit(1)).otherwise(F.lit(0)))
    known = names + list(META_KEYS)
    unknown = F.size(F.filter(F.map_keys(F.col(BODY)), lambda key: ~key.isin(known)))
    return parsed.select(
        "payload_id", "received_at", *cols,
        row_lenient_sum(bad).cast("int").alias("bad_fields"),
        unknown.cast("int").alias("unknown_fields"),
    )


def delivery_lag_by_source(payloads: DataFrame) -> DataFrame:
    """Seconds from device submission to arrival, per delivery channel."""
    parsed = parse_bodies(payloads)
    sent = utc_datetime(F.coalesce(_get("_submission_time"), F.lit("")))
    rows = parsed.select("source", (F.unix_seconds("received_at") - F.unix_seconds(sent))
                         .alias("lag"))
    stats = rows.groupBy("source").agg(
        F.count("lag").alias("deliveries"),
        F.count(F.when(F.col("lag") > 86400, 1)).alias("over_day"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("negative"),
        F.count(F.when(F.col("lag").isNull(), 1)).alias("unreadable"))
    median = lower_median_by(rows, ["source"], "lag", "median_lag")
    return stats.join(median, "source", "left").select(
        "source", "deliveries", F.col("median_lag").cast("bigint").alias("median_lag"),
        "over_day", "negative", "unreadable")


def retried_deliveries(payloads: DataFrame) -> DataFrame:
    """Bodies received more than once, compared byte for byte.

    Bodies are first grouped by a SHA-256 digest (only 32 bytes per row
    cross the shuffle); the few digests seen more than once are then grouped
    by the full text, so equality stays exact.
    """
    digest = payloads.select("payload_id", "received_at", "source", "payload",
                             F.sha2(F.col("payload"), 256).alias("__digest"))
    repeated = digest.groupBy("__digest").agg(F.count(F.lit(1)).alias("__n")) \
        .where(F.col("__n") > 1).select("__digest")
    candidates = digest.join(repeated, "__digest", "left_semi")
    out = candidates.groupBy("payload").agg(
        F.min("payload_id").alias("first_payload_id"),
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count_distinct("source").cast("int").alias("sources"))
    return out.where(F.col("copies") > 1).drop("payload")
