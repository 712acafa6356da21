"""Decoding deliveries: every delivery is decoded or quarantined, never both."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from formtally.sources import payloads, tables


def test_every_payload_lands_exactly_once(spark, sf01):
    raw = tables.payloads(spark, sf01)
    decoded = payloads.decode_submission_payloads(raw, tables.form_fields(spark, sf01))
    rejected = payloads.quarantine_bad_payloads(raw)
    ids = [r[0] for r in decoded.select("payload_id").collect()] + \
          [r[0] for r in rejected.select("payload_id").collect()]
    assert sorted(ids) == sorted(r[0] for r in raw.select("payload_id").collect())


def test_a_body_is_parsed_once(spark, sf001):
    raw = tables.payloads(spark, sf001)
    for job in (payloads.decode_submission_payloads(raw, tables.form_fields(spark, sf001)), payloads.quarantine_bad_payloads(raw)):
        assert job._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def _python_reason(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return "not_json"
    if not isinstance(doc, dict):
        return "not_json"
    if doc.get("_id") is None:
        return "no_id"
    text = str(doc["_id"])
    return None if text.lstrip("-").isdigit() else "bad_id"


# Made-up delivery bodies for the test, including broken ones.
BODIES = [
    '{"_id":"17","_uuid":"u-17","_submission_time":"2024-02-03T04:05:06","_submitted_by":"e1",'
    '"Section":"General_Sales","Sales_Date":"2024-02-01","Sales_Total_Revenue":"1,2500",'
    '"Quantity_Sold":3.5,"Numbers_Sold":"12","Product_Sold":" Fish feed ","Favourite":"x"}',
    '{"_id":18,"_submission_time":"03/02/2024","Section":"Visitors","Date_of_Visit":"2024-02-30",'
    '"Visitor_Group_Size":"about 3"}',
    '{"_id":"1.5","Section":"Visitors"}',
    '{"Section":"Visitors"}',
    '{"_id":null}',
    '<html>502 upstream error</html>',
    '{"_id":"19","Section":"Visitors","Date_of_Visit":"2024-02-',
    '[1, 2]',
]


def test_decoding_made_up_bodies(spark, odd):
    ts = dt.datetime(2024, 2, 3, 5, 0)
    raw = spark.createDataFrame([(i, ts, "web-form", b) for i, b in enumerate(BODIES)],
                                "payload_id bigint, received_at timestamp, source string, payload string")
    reasons = {r["payload_id"]: r["reason"] for r in payloads.quarantine_bad_payloads(raw).collect()}
    for i, body in enumerate(BODIES):
        assert reasons.get(i) == _python_reason(body), body
    rows = {r["payload_id"]: r for r in
            payloads.decode_submission_payloads(raw, tables.form_fields(spark, odd)).collect()}
    assert set(rows) == {0, 1}
    a, b = rows[0], rows[1]
    assert a["submission_id"] == 17 and a["submission_uuid"] == "u-17" and a["submitted_by"] == "e1"
    assert a["Sales_Date"] == dt.date(2024, 2, 1) and a["Sales_Total_Revenue"] is None
    assert a["Quantity_Sold"] == 3.5 and a["Numbers_Sold"] == 12 and a["Product_Sold"] == " Fish feed "
    assert a["bad_fields"] == 1 and a["unknown_fields"] == 1 and a["form_version"] is None
    assert b["submission_id"] == 18 and b["submitted_at"] is None and b["Date_of_Visit"] is None
    assert b["Visitor_Group_Size"] is None and b["bad_fields"] == 2 and b["unknown_fields"] == 0


def test_submission_time_is_read_as_utc(spark, odd):
    raw = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "s", '{"_id":"1","_submission_time":"2024-01-01T23:30:00"}')],
                                "payload_id bigint, received_at timestamp, source string, payload string")
    out = payloads.decode_submission_payloads(raw, tables.form_fields(spark, odd))
    assert out.select(F.unix_seconds("submitted_at")).first()[0] == int(
        dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc).timestamp())


def test_text_around_values_makes_them_bad(spark):
    # Made-up bodies: text after the object, and values that end in a line break.
    bodies = ['{"_id":"1"} junk', '{"_id":"2\\n"}', '{"_id":"3"} \n']
    raw = spark.createDataFrame([(i, None, "web-form", b) for i, b in enumerate(bodies)],
                                "payload_id bigint, received_at timestamp, source string, payload string")
    rejected = {r["payload_id"]: r["reason"] for r in payloads.quarantine_bad_payloads(raw).collect()}
    assert rejected == {0: "not_json", 1: "bad_id"}


def test_bodies_hold_one_object_and_numbers_in_any_notation(spark, odd):
    # Made-up bodies: two objects, an array's end, and numbers beside text that looks like them.
    bodies = ['{"_id":"1"} {"_id":"2"}', '{"_id":"3"} junk}', '{"_id":"4"},{"_id":"5"}', '{"_id":"6"}] {"x":1}', '"_id"', "",
              '{"_id":7.0,"Numbers_Sold":1e3,"Visitor_Group_Size": 12.0 ,"Sales_Total_Revenue":1.5e2,"Quantity_Sold":2E-1}',
              '{"_id":"8","Numbers_Sold":"1000.0","Visitor_Group_Size":12.5,"Sales_Total_Revenue":"1.5E2"}',
              '{"_id":8.5}', '{"_id":"9","Remarks":"{\\"Numbers_Sold\\": 1.0}","Numbers_Sold":"1.0"}']
    raw = spark.createDataFrame([(i, None, "web-form", b) for i, b in enumerate(bodies)],
                                "payload_id bigint, received_at timestamp, source string, payload string")
    rejected = {r["payload_id"]: r["reason"] for r in payloads.quarantine_bad_payloads(raw).collect()}
    assert rejected == {**dict.fromkeys(range(6), "not_json"), 8: "bad_id"}
    fields = ("submission_id", "Numbers_Sold", "Visitor_Group_Size", "Sales_Total_Revenue", "Quantity_Sold", "bad_fields")
    decoded = payloads.decode_submission_payloads(raw, tables.form_fields(spark, odd))
    assert {r["payload_id"]: tuple(r[f] for f in fields) for r in decoded.collect()} == {
        6: (7, 1000, 12, 150, 0.2, 0), 7: (8, None, None, None, None, 3), 9: (9, None, None, None, None, 1)}
