"""The history of all versions, events entered twice, and the nightly run."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from formtally import jobs
from formtally.plans import history, records, refresh
from formtally.session import materialize
from formtally.sources import payloads, tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_history_gives_the_records_of_any_moment(spark, odd, workdir):
    stored = jobs.record_history(spark, odd, out_dir=workdir)
    subs, fields = tables.submissions(spark, odd), tables.form_fields(spark, odd)
    decoded = materialize(payloads.decode_submission_payloads(tables.payloads(spark, odd), fields))

    def merged(until=None):
        upto = F.lit(True) if until is None else F.col("submitted_at") <= until
        return refresh.merge_versions(records.latest_versions(subs.where(upto)), decoded.where(upto)).drop(refresh.PAYLOAD)

    assert rows(stored.where("valid_to is null").drop("version", "valid_to")) == rows(merged())
    moment = F.lit("2023-06-15 12:00:00").cast("timestamp")
    assert rows(history.as_of(stored, moment)) == rows(merged(moment))
    again = jobs.record_history(spark, odd, out_dir=workdir)
    assert again.columns == stored.columns and rows(again) == rows(spark.read.parquet(f"{workdir}/record_history").drop(history.PAYLOAD))
    assert again.groupBy("submission_id", "submitted_at").count().where("count > 1").count() == 0
    assert again.count() == again.agg(F.sum(F.when(F.col("valid_to").isNull(), F.col("version")))).first()[0]


def test_double_entries_are_found_and_gone_once_removed(spark, odd):
    subs, fields = tables.submissions(spark, odd), tables.form_fields(spark, odd)
    once = records.latest_versions(subs)
    # Made-up second entries: other id, account and time, text in other case and with spaces.
    retyped = {f.name: F.concat(F.lit(" "), F.upper(f.name)) for f in subs.schema.fields[6:] if f.dataType.typeName() == "string"}
    later = once.where("submission_id % 3 = 0").withColumns({
        **retyped, "submission_id": F.col("submission_id") + 10_000_000, "submitted_by": F.lit("second"),
        "submitted_at": F.col("submitted_at") + F.expr("interval 90 seconds")})
    every = materialize(once.unionByName(later))
    found = materialize(records.double_entries(every, fields))

    by_event = defaultdict(list)
    asked = [(r["field_name"], r["section"], r["required"]) for r in fields.collect()]
    for r in every.collect():
        own = [(name, required) for name, section, required in asked if section is not None and section == r["Section"]]
        if own and all(r[name] is not None for name, required in own if required):
            by_event[r["Section"], *(v.strip().lower() if isinstance(v := r[name], str) else v for name, _ in own)].append(r)
    want = []
    for same in by_event.values():
        first, *others = sorted(same, key=lambda r: (r["submitted_at"], r["submission_id"]))
        want += [(r["submission_id"], first["submission_id"], r["Section"], int((r["submitted_at"] - first["submitted_at"]).total_seconds()),
                  r["submitted_by"] == first["submitted_by"]) for r in others]
    assert rows(found) == sorted(want, key=repr) and len(want) > 50
    left = every.join(found.select("submission_id"), "submission_id", "left_anti")
    assert records.double_entries(left, fields).count() == 0


def test_events_are_digested_once(spark, odd):
    found = records.double_entries(tables.submissions(spark, odd), tables.form_fields(spark, odd))
    assert "sha2(" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_nightly_reports_read_one_record_type(spark, odd):
    every, counties = tables.submissions(spark, odd), tables.counties(spark, odd)
    snapshot = refresh.split_by_type(every)
    for name in refresh.NIGHTLY:
        assert rows(refresh.build_report(name, snapshot, counties)) == rows(refresh.build_report(name, every, counties))
    for section in ("Visitors", "Fingerlings_Sales", "General_Sales"):
        files = snapshot.where(F.col("Section") == section).inputFiles()
        assert len({file.rsplit("/", 1)[0] for file in files}) == 1


def test_nightly_run_agrees_with_itself(spark, sf001, workdir):
    night = {r["table_name"]: r for r in jobs.nightly_refresh(spark, sf001, out_dir=workdir).collect()}
    again = {r["table_name"]: r for r in jobs.nightly_refresh(spark, sf001, out_dir=workdir).collect()}
    assert len(night) == 16 and again == night
    assert len({night[n]["total"] for n in ("visitors_by_week_county", "visits_weekly", "visits_monthly")}) == 1
    stored = {n: spark.read.parquet(f"{workdir}/nightly/{n}") for n in night}
    assert {n: t.count() for n, t in stored.items()} == {n: r["row_count"] for n, r in night.items()}
    clean = stored["records"]
    assert clean.count() == clean.select("submission_id").distinct().count()
    revenue = clean.where("Section = 'General_Sales'").groupBy("Sales_Date", "Product_Sold").agg(
        F.when(F.count("Sales_Total_Revenue") == F.count(F.lit(1)), F.sum("Sales_Total_Revenue")).alias("r"))
    assert night["revenue_daily"]["total"] == revenue.agg(F.sum("r")).first()[0].quantize(Decimal("0.01"))
    assert night["records"]["total"] is night["rejects"]["total"] is night["violations"]["total"] is None
