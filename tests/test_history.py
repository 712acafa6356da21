"""Change logs, clean records, releases and customers against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from formtally import jobs
from formtally.plans import clean, history


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_changes_lead_to_the_current_record(spark, folder, request, workdir):
    source = request.getfixturevalue(folder)
    log = jobs.record_change_log(spark, source).collect()
    last, chain = {}, {}
    for r in sorted(log, key=lambda r: r["submitted_at"]):
        key = r["submission_id"], r["field_name"]
        assert r["old_value"] != r["new_value"] and r["previous_at"] < r["submitted_at"]
        assert key not in chain or chain[key] == r["old_value"]
        chain[key] = last[key] = r["new_value"]
    current = jobs.upsert_submission_batch(spark, source, out_dir=workdir)
    text = current.select("submission_id", *[
        history.field_text(current[f.name], f.dataType).alias(f.name) for f in current.schema.fields
        if f.name != "submission_id"])
    found = {r["submission_id"]: r for r in text.collect()}
    assert log and all(found[i][field] == value for (i, field), value in last.items())


def test_clean_records_use_official_spellings(spark, odd, workdir):
    fields = spark.createDataFrame([("kind", 1, None, "select_one", True, ["Carp", "carp", "Tilapia"])],
                                   "field_name string, field_pos int, section string, field_type string, "
                                   "required boolean, choices array<string>")
    counties = spark.createDataFrame([("NAKURU",)], "County string")
    records = spark.createDataFrame(
        [(1, "carp", " nakuru", None), (2, "CARP ", "Nowhere", "NAKURU"), (3, None, None, None), (4, "eel", "", "x")],
        "submission_id bigint, kind string, Visitor_s_County string, Farmer_County string")
    once = clean.official_spellings(records, fields, counties)
    assert sorted(map(tuple, once.collect())) == [
        (1, "carp", "NAKURU", None, 0), (2, "Carp", "Nowhere", "NAKURU", 1), (3, None, None, None, 0),
        (4, "eel", "", "x", 3)]
    again = clean.official_spellings(once.drop("unresolved"), fields, counties)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))
    table = jobs.clean_records_table(spark, odd, out_dir=workdir)
    assert table.count() == table.select("submission_id").distinct().count()


def test_release_hides_people_but_keeps_them_apart(spark, sf001, workdir):
    import hashlib
    import hmac
    source = jobs.latest_submission_versions(spark, sf001)
    # A made-up secret for the test.
    out = jobs.deidentified_release(spark, sf001, "made-up secret", workdir)
    assert out.columns == [c for c in source.columns if c not in clean.WITHHELD]
    released = {r["submission_id"]: r for r in out.collect()}
    key = hashlib.sha256(b"made-up secret").digest()
    for r in source.collect():
        for c in clean.PERSONAL:
            want = None if r[c] is None else hmac.new(
                key, r[c].strip().lower().encode(), hashlib.sha256).hexdigest()[:32]
            assert released[r["submission_id"]][c] == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_customer_master_sums_up_its_records(spark, folder, request):
    source = request.getfixturevalue(folder)
    cluster = {r["submission_id"]: r["cluster_id"] for r in jobs.farmer_identity_clusters(spark, source).collect()}
    names, fish, types = defaultdict(Counter), Counter(), Counter()
    for r in jobs.latest_submission_versions(spark, source).collect():
        c = cluster.get(r["submission_id"])
        if c is not None:
            sale = r["Section"] == "Fingerlings_Sales"
            name = r["Farmer_Name"] if sale else r["Customer_Name"]
            types[c, sale] += 1
            fish[c] += (r["Numbers_Sold"] or 0) if sale else 0
            if name is not None:
                names[c][name.strip().lower()] += 1
    out = jobs.customer_master(spark, source).collect()
    assert sorted(r["customer_id"] for r in out) == sorted(set(cluster.values()))
    for r in out:
        c = r["customer_id"]
        usual = min(names[c], key=lambda n: (-names[c][n], n)) if names[c] else None
        assert (r["name"], r["purchases"], r["orders"], r["fingerlings"]) == (
            usual, types[c, True], types[c, False], fish[c])


BODY = {"fingerlings": 0, "revenue": 2, "harvest": 2, "visits": 0}
FOOTER = {"fingerlings": 0, "revenue": 0, "harvest": 1, "visits": 0}


@pytest.mark.parametrize("name", [
    "fingerlings_weekly", "fingerlings_monthly", "revenue_monthly", "harvest_weekly", "harvest_monthly",
    "harvest_monthly_as_written", "visits_weekly", "visits_monthly", "visits_monthly_as_written"])
def test_display_tables_show_the_numbers_of_their_cross_tab(spark, sf001, name):
    numbers = {r["row_order"]: r for r in getattr(jobs, name)(spark, sf001).collect()}
    shown = getattr(jobs, f"{name}_display")(spark, sf001).collect()
    subject = name.split("_")[0]
    assert len(shown) == len(numbers)
    for r in shown:
        for c, value in numbers[r["row_order"]].asDict().items():
            if c in ("is_total", "row_order") or isinstance(value, (str, bool)) or c == r.__fields__[0]:
                continue
            if r["is_total"]:
                want = f"{value:,.{FOOTER[subject]}f}"
            else:
                want = "-" if value is None else f"{value:.{BODY[subject]}f}"
            assert r[c] == want, (c, value)
