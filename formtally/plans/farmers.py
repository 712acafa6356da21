"""Fingerling buyers and pre-order customers."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formtally import form
from formtally.functions.calendar import month_start, utc_instant, weekday_label, weekday_number
from formtally.functions.text import fold_lower, fold_upper
from formtally.operators.components import connected_components
from formtally.operators.datasets import filter_section
from formtally.operators.joins import match_county
from formtally.operators.ordering import scalar
from formtally.plans.records import latest_versions
from formtally.session import materialize

ID = form.RECORD_ID


def _buyers(submissions: DataFrame) -> DataFrame:
    """Current fingerling sales with a farmer name, keyed by the normalised name."""
    current = filter_section(latest_versions(submissions, ["Section", "Farmer_Name", "Numbers_Sold",
                                                         "Fingerling_Sale_Date"]),
                             form.FINGERLINGS_SALES)
    return current.where(F.col("Farmer_Name").isNotNull()).withColumn(
        "farmer", fold_lower(F.col("Farmer_Name")))


def top_farmers_by_fingerlings(submissions: DataFrame, top: int = 20) -> DataFrame:
    """The farmers who bought the most fingerlings (a top-k report)."""
    per_farmer = _buyers(submissions).groupBy("farmer").agg(
        F.coalesce(F.sum("Numbers_Sold"), F.lit(0)).alias("fingerlings"),
        F.count(F.lit(1)).alias("purchases"))
    order = [F.col("fingerlings").desc(), F.col("farmer").asc()]
    best = per_farmer.orderBy(*order).limit(top)
    # At most ``top`` rows remain, so a single ordered window is bounded.
    return best.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def farmer_purchase_cohorts(submissions: DataFrame) -> DataFrame:
    """Buyers grouped by month of first purchase, and how many buy in each later month."""
    months = (_buyers(submissions).where(F.col("Fingerling_Sale_Date").isNotNull())
              .select("farmer", month_start(F.col("Fingerling_Sale_Date")).alias("month"))
              .distinct())
    first = months.withColumn("cohort", F.min("month").over(Window.partitionBy("farmer")))
    active = first.select("farmer", "cohort",
                          F.months_between("month", "cohort").cast("int").alias("months_since"))
    counts = active.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("farmers"))
    sizes = counts.where(F.col("months_since") == 0).select(
        "cohort", F.col("farmers").alias("cohort_size"))
    return counts.join(sizes, "cohort")


def _fingerling_rows(submissions: DataFrame) -> DataFrame:
    return filter_section(submissions, form.FINGERLINGS_SALES)


def heavy_hitter_farmers(submissions: DataFrame, share: float = 0.01) -> DataFrame:
    """Farmers with at least ``share`` of all fingerling sales rows that name a farmer.

    Counts are exact: a grouped count with map-side combining keeps one row
    per farmer per task, which is as small as any sketch and has no error.
    """
    rows = _fingerling_rows(submissions).where(F.col("Farmer_Name").isNotNull())
    per_farmer = materialize(rows.groupBy(fold_lower(F.col("Farmer_Name")).alias("farmer")).agg(
        F.count(F.lit(1)).alias("records")))
    n = scalar(per_farmer.agg(F.sum("records"))) or 0
    return per_farmer.where(F.col("records") >= F.lit(share * n)).select(
        "farmer", "records", (F.col("records") / F.lit(max(n, 1))).cast("double").alias("share"))


def approx_distinct_farmers_monthly(submissions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct buyers per month estimated with HyperLogLog++ (mergeable, fixed memory)."""
    rows = _fingerling_rows(submissions).where(F.col("Fingerling_Sale_Date").isNotNull())
    return rows.groupBy(month_start(F.col("Fingerling_Sale_Date")).alias("month")).agg(
        F.approx_count_distinct(fold_lower(F.col("Farmer_Name")), rsd).alias("farmers"),
        F.count(F.lit(1)).alias("sales"))


def fingerlings_by_weekday(submissions: DataFrame) -> DataFrame:
    rows = _fingerling_rows(submissions).where(F.col("Fingerling_Sale_Date").isNotNull())
    day = F.col("Fingerling_Sale_Date")
    return rows.groupBy(weekday_label(day).alias("weekday"),
                        weekday_number(day).alias("weekday_number")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum("Numbers_Sold"), F.lit(0)).alias("fingerlings"))


def fingerlings_species_by_county(submissions: DataFrame, counties: DataFrame) -> DataFrame:
    rows = match_county(_fingerling_rows(submissions).select("Farmer_County", "Fingerlings_Sold",
                                                             "Numbers_Sold"),
                        counties, "Farmer_County", "county")
    return rows.groupBy("county", "Fingerlings_Sold").agg(
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum("Numbers_Sold"), F.lit(0)).alias("fingerlings"))


def farmer_county_fingerlings(submissions: DataFrame, counties: DataFrame) -> DataFrame:
    """Every county with its fingerling sales, distinct farmers and fingerlings sold."""
    rows = match_county(_fingerling_rows(submissions).select("Farmer_County", "Farmer_Name",
                                                             "Numbers_Sold"),
                        counties, "Farmer_County", "County", unmatched=None)
    per_county = rows.where(F.col("County").isNotNull()).groupBy("County").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_distinct(fold_lower(F.col("Farmer_Name"))).alias("farmers"),
        F.coalesce(F.sum("Numbers_Sold"), F.lit(0)).alias("fingerlings"))
    return counties.select("County").join(per_county, "County", "left").select(
        "County", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                    for c in ("sales", "farmers", "fingerlings")])


def preorder_conversion(submissions: DataFrame, days: int = 30) -> DataFrame:
    """For each current pre-order, the customer's first fingerling purchase within ``days``.

    An as-of lookup without pairing every order with every purchase: orders
    and purchases are first reduced to distinct (name, day), interleaved in
    one window per name (bounded by the number of calendar days), and the
    answer is joined back to the orders on (name, day).
    """
    current = latest_versions(submissions, ["Section", "Order_Date", "Customer_Name",
                                            "Fingerling_Sale_Date", "Farmer_Name"])
    orders = (filter_section(current, form.PRE_ORDERS)
              .where(F.col("Order_Date").isNotNull() & F.col("Customer_Name").isNotNull())
              .select(ID, "Order_Date", fold_lower(F.col("Customer_Name")).alias("customer")))
    buys = (filter_section(current, form.FINGERLINGS_SALES)
            .where(F.col("Fingerling_Sale_Date").isNotNull() & F.col("Farmer_Name").isNotNull())
            .select(fold_lower(F.col("Farmer_Name")).alias("customer"),
                    F.col("Fingerling_Sale_Date").alias("day"), F.lit(1).alias("kind")))
    order_days = orders.select("customer", F.col("Order_Date").alias("day"),
                               F.lit(0).alias("kind")).distinct()
    events = order_days.unionByName(buys.distinct())
    ahead = (Window.partitionBy("customer").orderBy("day", "kind")
             .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    nxt = F.min(F.when(F.col("kind") == 1, F.col("day"))).over(ahead)
    answered = (events.withColumn("__next", nxt).where(F.col("kind") == 0)
                .select("customer", F.col("day").alias("Order_Date"),
                        F.when(F.col("__next") <= F.date_add("day", days), F.col("__next"))
                        .alias("first_purchase")))
    return orders.join(answered, ["customer", "Order_Date"], "left").select(
        ID, "Order_Date", "customer", "first_purchase",
        F.col("first_purchase").isNotNull().alias("converted"))


def order_delivery_lead_time(submissions: DataFrame) -> DataFrame:
    rows = (filter_section(latest_versions(submissions, ["Section", "Product_Ordered", "Order_Date",
                                                         "Order_Delivery_Date"]), form.PRE_ORDERS)
            .where(F.col("Order_Date").isNotNull() & F.col("Order_Delivery_Date").isNotNull())
            .withColumn("lead", F.datediff("Order_Delivery_Date", "Order_Date")))
    return rows.groupBy("Product_Ordered").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("lead").cast("double").alias("mean_lead"),
        F.min("lead").cast("int").alias("min_lead"),
        F.max("lead").cast("int").alias("max_lead"),
        F.count(F.when(F.col("lead") < 0, 1)).alias("negative_leads"))


def _identified(submissions: DataFrame, also: tuple = (), **extra) -> DataFrame:
    """Current sales and pre-orders with the customer (``component``) each belongs to.

    Records link through a shared phone or a shared normalised name.
    ``extra`` adds columns by name, which may read the form columns ``also``.
    """
    current = latest_versions(submissions, ["Section", "Farmer_Name", "Farmer_Contact", "Farmer_County",
                                            "Numbers_Sold", "Fingerling_Sale_Date", "Customer_Name",
                                            "Customer_Contact", "Order_Date", *also])
    people = materialize(current.where(F.col("Section").isin(form.FINGERLINGS_SALES, form.PRE_ORDERS)).select(
        F.col(ID).alias("node"), F.col("Section").alias("section"),
        _by_type("Farmer_Name", "Customer_Name").alias("name"),
        _by_type("Farmer_Contact", "Customer_Contact").alias("phone"),
        *[column.alias(c) for c, column in extra.items()]))
    edges = people.select("node", F.explode(F.array(
        F.when(F.col("phone").isNotNull(), F.concat(F.lit("phone:"), F.col("phone"))),
        F.when(F.col("name").isNotNull(), F.concat(F.lit("name:"), fold_lower(F.col("name")))),
    )).alias("key"))
    return people.join(connected_components(people.select("node"), edges), "node")


def _by_type(of_sale: str, of_order: str):
    return F.when(F.col("Section") == form.FINGERLINGS_SALES, F.col(of_sale)).otherwise(F.col(of_order))


def farmer_identity_clusters(submissions: DataFrame) -> DataFrame:
    """One customer identity across fingerling buyers and pre-order customers."""
    labelled = _identified(submissions)
    sizes = labelled.groupBy("component").agg(
        F.count(F.lit(1)).alias("cluster_size"),
        F.count_distinct("section").cast("int").alias("sections_in_cluster"))
    return labelled.join(sizes, "component").select(
        F.col("node").alias(ID), "section", F.col("component").alias("cluster_id"),
        "cluster_size", "sections_in_cluster")


def customer_master(submissions: DataFrame) -> DataFrame:
    """One row per customer: usual name, phone and county, and what they bought and ordered.

    The usual value is the most frequent one, the first in code-point order
    among equals.  Values are counted inside each task first, so a customer with
    very many records costs no more than one with few.
    """
    sale = F.col("Section") == form.FINGERLINGS_SALES
    records = materialize(_identified(
        submissions, county=F.when(sale, fold_upper(F.col("Farmer_County"))),
        fish=F.when(sale, F.col("Numbers_Sold")), day=_by_type("Fingerling_Sale_Date", "Order_Date")))
    usual = {"name": fold_lower(F.col("name")), "phone": F.col("phone"), "county": F.col("county")}
    values = records.select("component", F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), value.alias("value")) for c, value in usual.items()])).alias("v"))
    counted = values.where(F.col("v.value").isNotNull()).groupBy("component", "v.field", "v.value").agg(
        (-F.count(F.lit(1))).alias("rarity"))
    best = counted.groupBy("component").agg(*[
        F.min(F.when(F.col("field") == c, F.struct("rarity", "value")))["value"].alias(c) for c in usual])
    totals = records.groupBy("component").agg(
        F.count(F.when(F.col("section") == form.FINGERLINGS_SALES, 1)).alias("purchases"),
        F.count(F.when(F.col("section") == form.PRE_ORDERS, 1)).alias("orders"),
        F.coalesce(F.sum("fish"), F.lit(0)).alias("fingerlings"),
        F.min("day").alias("first_date"), F.max("day").alias("last_date"))
    return totals.join(best, "component", "left").select(
        F.col("component").alias("customer_id"), *usual, "purchases", "orders", "fingerlings",
        "first_date", "last_date")


def fingerling_price_by_species_monthly(submissions: DataFrame) -> DataFrame:
    """Unit prices of fingerlings per sale month and species, with the value sold.

    Rows are fingerling sales with a sale date, no de-duplication.  priced
    counts rows with a unit price; mean, lowest and highest price cover
    those; value sums price times number sold where both are present.
    """
    rows = _fingerling_rows(submissions).where(F.col("Fingerling_Sale_Date").isNotNull())
    price = F.col("Fingerling_Unit_Price")
    return rows.groupBy(month_start(F.col("Fingerling_Sale_Date")).alias("month"),
                        "Fingerlings_Sold").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(price).alias("priced"),
        F.avg(price).cast("double").alias("mean_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.coalesce(F.sum("Numbers_Sold"), F.lit(0)).alias("fingerlings"),
        F.coalesce(F.sum(price * F.col("Numbers_Sold")), F.lit(0)).cast("decimal(38,2)").alias("value"))


def preorder_fulfilment(submissions: DataFrame) -> DataFrame:
    """Which fingerling pre-orders have been delivered, and how many fish are still owed.

    A sale fills the customer's orders placed up to its day, oldest first; what is
    left of it fills no later order.  So by the end of a day the fish delivered are
    all fish sold so far, less the most that sales were ever ahead of orders.  An
    order is filled once that number reaches its own place in the line of orders.
    Sales and orders are summed by day first, so windows see a row per customer
    and day, however many sales there are.
    """
    is_order = F.col("Section") == form.PRE_ORDERS
    wanted = fold_lower(F.col("Product_Ordered")) == "fingerlings"
    found = materialize(_identified(
        submissions, also=("Product_Ordered", "Order_Quantity"), day=_by_type("Fingerling_Sale_Date", "Order_Date"),
        fish=F.when(~is_order, F.col("Numbers_Sold")).when(wanted, F.col("Order_Quantity")))
        .where(F.col("day").isNotNull() & (F.col("fish") > 0)))
    orders = found.where(F.col("section") == form.PRE_ORDERS).select("component", "node", "day", "fish")
    ordered = F.sum(F.when(F.col("section") == form.PRE_ORDERS, F.col("fish")).otherwise(0))
    days = found.groupBy("component", "day").agg(ordered.alias("ordered"), (F.sum("fish") - ordered).alias("sold"))

    so_far = Window.partitionBy("component").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.select("component", "day", F.sum("ordered").over(so_far).alias("in_line"),
                       (F.sum("ordered").over(so_far) - F.col("ordered")).alias("earlier"), F.sum("sold").over(so_far).alias("sold"))
    ahead = F.greatest(F.max(F.col("sold") - F.col("in_line")).over(so_far), F.lit(0))
    days = materialize(days.withColumn("delivered", F.col("sold") - ahead), "days")

    within = Window.partitionBy("component", "day").orderBy("node").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lined = (orders.withColumn("up_to", F.sum("fish").over(within))
             .join(days.select("component", "day", "earlier"), ["component", "day"])
             .withColumn("up_to", F.col("up_to") + F.col("earlier")))
    # The first day on which at least so many fish were delivered: days and orders in one line by that number.
    reached = days.groupBy("component", F.col("delivered").alias("up_to")).agg(F.min("day").alias("reached"))
    both = lined.select("component", "up_to", "node", "day", "fish", F.lit(None).cast("date").alias("reached")).unionByName(
        reached.select("component", "up_to", *(F.lit(None).cast(t).alias(c) for c, t in (("node", "bigint"), ("day", "date"), ("fish", "bigint"))),
                       "reached"))
    later = (Window.partitionBy("component").orderBy("up_to", F.col("node").isNull())
             .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = days.groupBy("component").agg(F.max("delivered").alias("total"))
    filled = both.withColumn("filled_on", F.min("reached").over(later)).where(F.col("node").isNotNull()).join(total, "component")
    delivered = F.greatest(F.least("fish", F.col("total") - F.col("up_to") + F.col("fish")), F.lit(0))
    return filled.select(F.col("node").alias(ID), F.col("component").alias("customer_id"), F.col("day").alias("Order_Date"),
                         F.col("fish").alias("ordered"), delivered.alias("delivered"), (F.col("fish") - delivered).alias("owed"),
                         "filled_on")


def _habits(sales: DataFrame, day: str) -> DataFrame:
    """Per farmer: purchases before ``day``, and how often and how lately they bought, in doubling steps."""
    known = sales.where(F.col("day") < F.lit(day).cast("date")).groupBy("farmer").agg(
        F.count(F.lit(1)).alias("purchases"), F.datediff(F.lit(day).cast("date"), F.max("day")).alias("ago"))
    step = lambda n: F.floor(F.log2(n.cast("double"))).cast("int")
    return known.select("farmer", "purchases", F.least(step(F.col("purchases")), F.lit(6)).alias("often"),
                        F.least(step(F.col("ago")), F.lit(10)).alias("lately"))


def farmer_repurchase_forecast(submissions: DataFrame, day: str = "2024-07-01", months: int = 3, periods: int = 4,
                               weight: float = 20.0) -> DataFrame:
    """Each fingerling buyer's chance of buying again within ``months`` from ``day`` on.

    Farmers who bought as often and as lately are alike: the chance is the share
    of such farmers who bought again in the last ``periods`` stretches of the same
    length before ``day``, drawn towards the overall share as if by ``weight`` more
    farmers.  Only rows submitted before ``day`` are read.
    """
    known = submissions.where(F.col(form.VERSION_TIME) < utc_instant(day))
    sales = materialize(_buyers(known).select("farmer", F.col("Fingerling_Sale_Date").alias("day"))
                        .where(F.col("day") < F.lit(day).cast("date")), "sales")
    start, past = date.fromisoformat(day), []
    for back in range(1, periods + 1):
        begin, end = (_months_before(start, months * n).isoformat() for n in (back, back - 1))
        bought = sales.where(F.col("day").between(F.lit(begin).cast("date"), F.date_sub(F.lit(end).cast("date"), 1)))
        again = bought.select("farmer").distinct().withColumn("again", F.lit(1.0))
        past.append(_habits(sales, begin).join(again, "farmer", "left"))
    seen = (reduce(DataFrame.unionByName, past).groupBy("often", "lately")
            .agg(F.sum(F.coalesce("again", F.lit(0.0))).alias("again"), F.count(F.lit(1)).alias("farmers")))
    seen = materialize(seen, "habits")
    overall = scalar(seen.agg(F.sum("again") / F.sum("farmers"))) or 0.0
    chance = ((F.coalesce("again", F.lit(0.0)) + weight * overall) / (F.coalesce("farmers", F.lit(0)) + weight))
    return _habits(sales, day).join(seen, ["often", "lately"], "left").select("farmer", "purchases", chance.alias("probability"))


def _months_before(day: date, months: int) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, day.day)
