"""What the farm's electronic form looks like.

The submissions table is one wide row per form submission; the ``Section``
column says which of seven record types a row is, and only that record
type's columns are filled.  Everything here is data about the form, kept in
one place so the operators stay generic.
"""

from __future__ import annotations

from dataclasses import dataclass

# The seven record-type codes of the form's ``Section`` field, compared exactly
# (case-sensitive, untrimmed).
VISITORS = "Visitors"
FINGERLINGS_SALES = "Fingerlings_Sales"
GENERAL_SALES = "General_Sales"
FOOD_FISH_HARVEST = "Food_Fish_Harvest"
PRE_ORDERS = "Pre-Orders"
OFFICIAL_COMS = "Official_Calls_and_Emails"
POND_PAIRING = "Pond_Pairing"

SECTION_CODES = (
    VISITORS,
    FINGERLINGS_SALES,
    GENERAL_SALES,
    FOOD_FISH_HARVEST,
    PRE_ORDERS,
    OFFICIAL_COMS,
    POND_PAIRING,
)

# The event date of each record type: the day the record describes.
EVENT_DATE_COLUMN = {
    VISITORS: "Date_of_Visit",
    FINGERLINGS_SALES: "Fingerling_Sale_Date",
    GENERAL_SALES: "Sales_Date",
    FOOD_FISH_HARVEST: "Harvest_Date",
    PRE_ORDERS: "Order_Date",
    OFFICIAL_COMS: "Call_Date",
    POND_PAIRING: "Pairing_Date",
}

# Identity and bookkeeping columns every record carries.
RECORD_ID = "submission_id"
VERSION_TIME = "submitted_at"


@dataclass(frozen=True)
class DatasetSpec:
    """A named dataset: the rows of one record type and a column selection.

    ``columns`` holds column names and ``(first, last)`` inclusive ranges in
    form order; ranges are resolved against the table's columns when used,
    so columns added to the form inside a range show up automatically.
    """

    name: str
    section: str
    columns: tuple


# The seven datasets users browse and export, by name.
DATASETS = {
    "Fingerlings": DatasetSpec(
        "Fingerlings",
        FINGERLINGS_SALES,
        ("Fingerling_Sale_Date", "Farmer_Name", "Farmer_Contact", "Farmer_County",
         "Fingerlings_Sold", "Numbers_Sold"),
    ),
    "Revenue": DatasetSpec("Revenue", GENERAL_SALES, (("Sales_Date", "Receipt_number"),)),
    "Food_Fish": DatasetSpec(
        "Food_Fish", FOOD_FISH_HARVEST, (("Harvest_Date", "Total_Weight_Harvested"),)
    ),
    "Visitors": DatasetSpec(
        "Visitors", VISITORS, ("Date_of_Visit", ("Visitor_s_name", "Visitor_Time_Out"))
    ),
    "Orders": DatasetSpec("Orders", PRE_ORDERS, (("Order_Date", "Order_Delivery_Date"),)),
    "Official_Coms": DatasetSpec(
        "Official_Coms", OFFICIAL_COMS, (("Call_Date", "Agreed_Delivery_Date"),)
    ),
    "Tilapia_Pairing": DatasetSpec(
        "Tilapia_Pairing", POND_PAIRING, (("Pairing_Date", "Stocking_Pairing_Ratio"),)
    ),
}

# Spark types for the form's declared field types.
FIELD_TYPE_SQL = {
    "integer": "bigint",
    "decimal": "decimal(18,2)",
    "date": "date",
    "datetime": "timestamp",
    "time": "string",
    "text": "string",
    "select_one": "string",
}

# Fields whose declared type is decimal but which are stored as double.
DOUBLE_FIELDS = frozenset({"Quantity_Sold"})


def field_sql_type(field_name: str, field_type: str) -> str:
    """Spark SQL type of a form field."""
    if field_name in DOUBLE_FIELDS:
        return "double"
    return FIELD_TYPE_SQL.get(field_type, "string")
