"""Plan shape: filters and column choices reach the scan, aggregates combine
map-side, small dimensions are broadcast, and no job evaluates Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from formtally import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_section_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(jobs.revenue_daily(spark, sf001))
    assert "EqualTo(Section,General_Sales)" in text
    schema = re.search(r"ReadSchema: struct<(.*)>", text).group(1)
    assert sorted(re.findall(r"(\w+):", schema)) == \
        ["Product_Sold", "Sales_Date", "Sales_Total_Revenue", "Section"]


def test_aggregation_combines_before_the_shuffle(spark, sf001):
    text = plan_text(jobs.visitors_by_week_county(spark, sf001))
    assert "partial_count" in text


def test_county_map_broadcasts_the_small_sides(spark, sf001):
    text = plan_text(jobs.visitors_by_county(spark, sf001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


@pytest.mark.parametrize("name", [
    "revenue_weekly", "visits_monthly_as_written", "latest_submission_versions", "validate_submissions",
    "decode_submission_payloads", "preorder_conversion", "weekly_revenue_forecast",
    "search_dataset_rows", "page_dataset_rows", "sales_amount_outliers", "field_fill_rates",
])
def test_no_python_evaluation(spark, sf001, name, workdir):
    job = getattr(jobs, name)
    params = job.__code__.co_varnames[: job.__code__.co_argcount]
    df = job(spark, sf001, out_dir=workdir) if "out_dir" in params else job(spark, sf001)
    text = plan_text(df)
    assert "EvalPython" not in text and "PythonUDF" not in text and "FlatMapGroupsInPandas" not in text
