"""Pre-orders filled by sales, and the forecast of repeat purchases."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from formtally.plans import farmers, records
from formtally.sources import tables


def filled_one_by_one(submissions):
    """Each order's delivered fish and day of completion, sale by sale."""
    customer = {r["submission_id"]: r["cluster_id"] for r in farmers.farmer_identity_clusters(submissions).collect()}
    orders, sales = defaultdict(list), defaultdict(list)
    for r in records.latest_versions(submissions).collect():
        if r["Section"] == "Pre-Orders" and (r["Product_Ordered"] or "").strip().lower() == "fingerlings" \
                and r["Order_Date"] and (r["Order_Quantity"] or 0) > 0:
            orders[customer[r["submission_id"]]].append([r["Order_Date"], r["submission_id"], r["Order_Quantity"], 0, None])
        if r["Section"] == "Fingerlings_Sales" and r["Fingerling_Sale_Date"] and (r["Numbers_Sold"] or 0) > 0:
            sales[customer[r["submission_id"]]].append((r["Fingerling_Sale_Date"], r["Numbers_Sold"]))
    for who, own in orders.items():
        own.sort()
        for day, fish in sorted(sales[who]):
            for order in own:
                if order[0] <= day and fish and order[3] < order[2]:
                    given = min(fish, order[2] - order[3])
                    order[3], fish = order[3] + given, fish - given
                    order[4] = day if order[3] == order[2] else None
    return {(i, who, day, n, given, n - given, done) for who, own in orders.items() for day, i, n, given, done in own}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_orders_are_filled_as_sale_by_sale(spark, request, folder):
    subs = tables.submissions(spark, request.getfixturevalue(folder))
    found = farmers.preorder_fulfilment(subs).collect()
    assert set(map(tuple, found)) == filled_one_by_one(subs) and len(found) == len({r["submission_id"] for r in found})


def test_random_orders_and_sales_of_few_customers(spark, sf001):
    # Made-up orders and sales, many on the same days.
    schema, draw = tables.submissions(spark, sf001).schema, np.random.default_rng(12)
    rows = []
    for i in range(300):
        who, day, fish = f"Buyer {draw.integers(4)}", dt.date(2024, 1, 1 + int(draw.integers(25))), int(draw.integers(0, 40))
        own = ({"Section": "Pre-Orders", "Customer_Name": who, "Order_Date": day, "Order_Quantity": fish,
                "Product_Ordered": " Fingerlings"} if i % 2 else
               {"Section": "Fingerlings_Sales", "Farmer_Name": who, "Fingerling_Sale_Date": day, "Numbers_Sold": fish})
        rows.append({"submission_id": i, "submitted_at": dt.datetime(2024, 2, 1), **own})
    subs = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
    want = filled_one_by_one(subs)
    assert set(map(tuple, farmers.preorder_fulfilment(subs).collect())) == want
    assert {done is None for *_, done in want} == {True, False}


def test_repurchase_forecast_beats_the_overall_share(spark, sf01):
    subs = tables.submissions(spark, sf01)
    forecast = {r["farmer"]: r for r in farmers.farmer_repurchase_forecast(subs).collect()}
    again = {r["Farmer_Name"].strip().lower() for r in records.latest_versions(subs).where(
        "Section = 'Fingerlings_Sales' and Fingerling_Sale_Date between '2024-07-01' and '2024-09-30' and Farmer_Name is not null").collect()}
    outcome = np.array([float(f in again) for f in forecast])
    chance = np.array([r["probability"] for r in forecast.values()])
    assert len(forecast) >= 300 and ((0 <= chance) & (chance <= 1)).all()
    assert np.mean((chance - outcome) ** 2) <= np.mean((outcome.mean() - outcome) ** 2)
    known = subs.where(F.col("submitted_at") < F.lit("2024-07-01").cast("timestamp"))
    assert {r["farmer"]: r for r in farmers.farmer_repurchase_forecast(known).collect()} == forecast
    assert farmers.farmer_repurchase_forecast(subs.limit(0)).collect() == []
