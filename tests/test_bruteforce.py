"""Jobs without reference SQL against plain-Python versions on the test tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formtally.plans import farmers, records, reports, visitors
from formtally.sources import payloads, tables

# --- decoding deliveries ---------------------------------------------------------------


def python_value(raw, sql_type):
    if raw is None:
        return None, False
    if isinstance(raw, bool) or isinstance(raw, (dict, list)):
        text = json.dumps(raw, separators=(",", ":")) if not isinstance(raw, bool) else str(raw).lower()
    else:
        text = str(raw)
    if sql_type == "bigint":
        ok = re.fullmatch(r"-?[0-9]+", text) is not None and abs(int(text)) < 2 ** 63
        return (int(text) if ok else None), not ok
    if sql_type in ("decimal(18,2)", "double"):
        if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) is None:
            return None, True
        if sql_type == "double":
            return float(text), False
        try:
            return Decimal(text).quantize(Decimal("0.01")), False
        except InvalidOperation:
            return None, True
    if sql_type == "date":
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) is None:
            return None, True
        try:
            return dt.date.fromisoformat(text), False
        except ValueError:
            return None, True
    return text, False


def test_decoder_matches_python_on_the_delivery_table(spark, sf01):
    raw = tables.payloads(spark, sf01)
    fields = tables.form_fields(spark, sf01)
    spec = {r["field_name"]: r for r in fields.collect()}
    types = {f.name: f.dataType.simpleString() for f in tables.submissions(spark, sf01).schema.fields}
    got = {r["payload_id"]: r.asDict() for r in payloads.decode_submission_payloads(raw, fields).collect()}
    meta = {"_id", "_uuid", "_submission_time", "_submitted_by"}
    checked = 0
    for r in raw.collect():
        try:
            doc = json.loads(r["payload"])
        except ValueError:
            assert r["payload_id"] not in got
            continue
        if not isinstance(doc, dict) or doc.get("_id") is None or \
                re.fullmatch(r"-?[0-9]+", str(doc["_id"])) is None:
            assert r["payload_id"] not in got
            continue
        row = got[r["payload_id"]]
        bad = 0
        for name in spec:
            if name in ("submission_id", "submission_uuid", "submitted_at", "submitted_by", "form_version"):
                continue
            value, wrong = python_value(doc.get(name), types[name])
            bad += wrong
            assert row[name] == value, (r["payload_id"], name, row[name], value)
        assert row["bad_fields"] == bad
        assert row["unknown_fields"] == len([k for k in doc if k not in spec and k not in meta])
        assert row["submission_id"] == int(doc["_id"])
        checked += 1
    assert checked > 1000

# --- identity clusters ---------------------------------------------------------------


def components(nodes, keys_of):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for n in nodes:
        for k in keys_of[n]:
            if k in owner:
                a, b = find(owner[k]), find(n)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = n
    return {n: find(n) for n in nodes}


def test_visitor_clusters_match_union_find(spark, sf001):
    subs = tables.submissions(spark, sf001)
    current = records.latest_versions(subs).where(F.col("Section") == "Visitors").collect()
    keys = {}
    for r in current:
        k = set()
        if r["Visitor_s_Contact"] is not None:
            k.add(("phone", r["Visitor_s_Contact"]))
        if r["Visitor_s_name"] is not None and r["Visitor_s_County"] is not None:
            k.add(("name", r["Visitor_s_name"].strip().lower(), r["Visitor_s_County"].strip().upper()))
        keys[r["submission_id"]] = k
    want = components(sorted(keys), keys)
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r["submission_id"]: (r["cluster_id"], r["cluster_size"])
           for r in visitors.visitor_identity_clusters(subs).collect()}
    assert got == {n: (c, sizes[c]) for n, c in want.items()}


def test_farmer_clusters_match_union_find(spark, sf001):
    subs = tables.submissions(spark, sf001)
    current = records.latest_versions(subs).where(
        F.col("Section").isin("Fingerlings_Sales", "Pre-Orders")).collect()
    keys, section = {}, {}
    for r in current:
        buyer = r["Section"] == "Fingerlings_Sales"
        name = r["Farmer_Name"] if buyer else r["Customer_Name"]
        phone = r["Farmer_Contact"] if buyer else r["Customer_Contact"]
        k = set()
        if phone is not None:
            k.add(("phone", phone))
        if name is not None:
            k.add(("name", name.strip().lower()))
        keys[r["submission_id"]] = k
        section[r["submission_id"]] = r["Section"]
    want = components(sorted(keys), keys)
    members = {}
    for n, c in want.items():
        members.setdefault(c, []).append(n)
    got = {r["submission_id"]: (r["section"], r["cluster_id"], r["cluster_size"], r["sections_in_cluster"])
           for r in farmers.farmer_identity_clusters(subs).collect()}
    assert got == {n: (section[n], c, len(members[c]), len({section[m] for m in members[c]}))
                   for n, c in want.items()}

# --- display form ------------------------------------------------------------------------


def test_display_form_of_weekly_revenue(spark, sf001):
    subs = tables.submissions(spark, sf001)
    table = {r["row_order"]: r.asDict() for r in reports.named_crosstab(subs, "revenue_weekly").collect()}
    shown = {r["row_order"]: r.asDict() for r in reports.revenue_weekly_display(subs).collect()}
    assert table.keys() == shown.keys()
    for k, row in table.items():
        for c, v in row.items():
            if c in ("Product_Sold", "is_total", "row_order"):
                assert shown[k][c] == v
            elif row["is_total"]:
                whole = v.quantize(Decimal("1"), rounding="ROUND_HALF_EVEN")
                assert shown[k][c] == f"{whole:,}"
            else:
                assert shown[k][c] == ("-" if v is None else f"{v:.2f}")

# --- grand totals agree when nothing is missing ---------------------------------------------

DAYS = st.dates(min_value=dt.date(2022, 1, 1), max_value=dt.date(2024, 12, 31))
ROWS = st.lists(st.tuples(DAYS, st.sampled_from(["Feed", "Fillet", " feed"]),
                          st.integers(min_value=-500, max_value=100000)), min_size=1, max_size=40)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS)
def test_daily_weekly_monthly_totals_agree(spark, rows):
    df = spark.createDataFrame(
        [("General_Sales", d, p, Decimal(v) / 100) for d, p, v in rows],
        "Section string, Sales_Date date, Product_Sold string, Sales_Total_Revenue decimal(18,2)")
    daily = sum(r[0] for r in reports.revenue_daily(df).select("sales_Total_Revenue").collect())
    footers = []
    for name in ("revenue_weekly", "revenue_monthly"):
        out = reports.named_crosstab(df, name).where("is_total").first()
        footers.append(out["Total"])
    assert footers == [daily, daily]


def test_scan_requires_a_schema_for_text_exports(spark, odd, workdir):
    with pytest.raises(ValueError):
        tables.scan_submissions(spark, workdir, "json")
    subs = tables.scan_submissions(spark, f"{odd}/submissions.parquet")
    assert subs.columns[:6] == ["submission_id", "submission_uuid", "submitted_at", "submitted_by",
                                "form_version", "Section"]

# --- validation over a whole table -----------------------------------------------------

CODES = ("Visitors", "Fingerlings_Sales", "General_Sales", "Food_Fish_Harvest", "Pre-Orders",
         "Official_Calls_and_Emails", "Pond_Pairing")


def as_text(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def test_validation_matches_python_on_a_table(spark, odd):
    from formtally.plans import validation
    subs = tables.submissions(spark, odd)
    spec = [r.asDict() for r in tables.form_fields(spark, odd).orderBy("field_pos").collect()]
    numeric = {f.name for f in subs.schema.fields
               if f.dataType.simpleString() in ("bigint", "double", "decimal(18,2)")}
    want = set()
    for r in subs.collect():
        sec = r["Section"]
        known = sec in CODES
        key = (r["submission_id"], r["submitted_at"])
        if not known:
            want.add((*key, "Section", "unknown_section", sec))
        for f in spec:
            if f["section"] is None:
                continue
            name, v = f["field_name"], r[f["field_name"]]
            if known and sec == f["section"]:
                if f["required"] and v is None:
                    want.add((*key, name, "missing_required", None))
                if f["field_type"] == "select_one" and f["choices"] is not None and v is not None \
                        and v not in f["choices"]:
                    want.add((*key, name, "bad_choice", as_text(v)))
            if known and sec != f["section"] and v is not None:
                want.add((*key, name, "foreign_field", as_text(v)))
            if f["field_type"] in ("integer", "decimal") and name in numeric and v is not None and v < 0:
                want.add((*key, name, "negative", as_text(v)))
    got = {(r[0], r[1], r[2], r[3], r[4]) for r in
           validation.validate_submissions(subs, tables.form_fields(spark, odd)).collect()}
    assert got == want

# --- upsert ----------------------------------------------------------------------------------


def test_upsert_matches_python_merge(spark, sf001, workdir):
    from formtally.plans import refresh
    subs = tables.submissions(spark, sf001)
    fields = tables.form_fields(spark, sf001)
    path = f"{workdir}/records"
    refresh.store_records(records.latest_versions(subs), path)
    batch = payloads.decode_submission_payloads(tables.payloads(spark, sf001), fields)
    cols = [c for c in subs.columns]
    merged = refresh.upsert_submission_batch(path, batch).select(*cols, "origin").collect()
    again = refresh.upsert_submission_batch(path, batch).select(*cols, "origin").collect()
    best = {}
    for r in records.latest_versions(subs).collect():
        best[r["submission_id"]] = ((r["submitted_at"], 0, -1), tuple(r[c] for c in cols) + ("export",))
    for r in batch.where(F.col("submitted_at").isNotNull()).collect():
        rank = (r["submitted_at"], 1, r["payload_id"])
        cur = best.get(r["submission_id"])
        if cur is None or rank > cur[0]:
            best[r["submission_id"]] = (rank, tuple(r[c] for c in cols) + ("payload",))
    want = sorted((v[1] for v in best.values()), key=repr)
    for out in (merged, again):
        assert sorted((tuple(r) for r in out), key=repr) == want
