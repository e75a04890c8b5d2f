"""Schema definitions for the vendor feeds and star schema tables, plus shared constants."""

from collections.abc import Mapping
from dataclasses import dataclass

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(18,2)"
FRACTION = "decimal(10,4)"
FRACTION_TOTAL = "decimal(18,4)"

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
# Non-model layers: raw feeds, quarantined rows, job metadata and reports.
RAW = "raw"
QUARANTINE = "quarantine"
LEDGER = "ledger"
REPORT = "report"

# Table stored alongside the star schema, with the source till row for each transaction.
ACCEPTED_TILL = "accepted_till"

# Placeholder keys and labels, which let every sale join to a customer and an item.
GUEST_ID = "__guest__"
UNKNOWN_ID = "__unknown__"
PLACEHOLDER_IDS = (GUEST_ID, UNKNOWN_ID)
UNKNOWN_ITEM = "UNKNOWN_ITEM"
UNKNOWN_LABEL = "Unknown"
NO_TIER = "None"

# Allowed values for the categorical columns.
TIERS = ("Gold", "Silver", NO_TIER)
CONTACT_TYPES = ("email", "invalid", "guest")
CUSTOMER_TYPES = ("member", "inferred", "guest", "unknown")


@dataclass(frozen=True)
class Feed:
    """A vendor feed whose columns are all strings.

    ``merge_column`` is the column known to contain unquoted commas in the vendor's files.
    """

    name: str
    bronze_table: str
    columns: tuple[str, ...]
    merge_column: str | None = None


CATALOG = Feed("catalog", "brz_catalog", ("item_code", "description", "unit_price"))
LOYALTY = Feed(
    "loyalty",
    "brz_customers",
    ("cust_email", "full_name", "tier", "updated_at"),
    merge_column="full_name",
)
TILL = Feed(
    "till",
    "brz_pos_system",
    ("tx_id", "sale_timestamp", "customer_contact", "items_sold", "store_metadata"),
)
FEEDS = (CATALOG, LOYALTY, TILL)


@dataclass(frozen=True)
class TableSpec:
    """A table's ordered columns, their Spark SQL types, and its primary key."""

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )


DIM_ITEM = TableSpec(
    "dim_item",
    {
        "item_code": "string",
        "item_category": "string",
        "item_category_sub": "string",
        "unit_price": MONEY,
    },
    key=("item_code",),
)
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    {
        "customer_id": "string",
        "cust_email": "string",
        "full_name": "string",
        "tier": "string",
        "updated_at": "timestamp_ntz",
        "customer_type": "string",
    },
    key=("customer_id",),
)
DIM_STORE = TableSpec(
    "dim_store",
    {"store_id": "string", "city": "string", "region": "string"},
    key=("store_id",),
)
DIM_DATE = TableSpec(
    "dim_date",
    {
        "date_day": "date",
        "year": "int",
        "month": "int",
        "month_name": "string",
        "week_start_date": "date",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
    },
    key=("date_day",),
)
FCT_ORDER_ITEMS = TableSpec(
    "fct_order_items",
    {
        "tx_id": "string",
        "item_code": "string",
        "sale_timestamp": "timestamp_ntz",
        "date_day": "date",
        "customer_id": "string",
        "store_id": "string",
        "quantity": "int",
        "is_return": "boolean",
        "unit_price": MONEY,
        "line_revenue": MONEY,
        "order_fraction": FRACTION,
    },
    key=("tx_id", "item_code"),
)
FCT_ORDERS = TableSpec(
    "fct_orders",
    {
        "tx_id": "string",
        "sale_timestamp": "timestamp_ntz",
        "date_day": "date",
        "customer_id": "string",
        "store_id": "string",
        "line_count": "int",
        "unit_count": "int",
        "order_revenue": MONEY,
        "is_return_order": "boolean",
    },
    key=("tx_id",),
)
STAR_TABLES = {
    spec.name: spec
    for spec in (
        DIM_ITEM,
        DIM_CUSTOMER,
        DIM_STORE,
        DIM_DATE,
        FCT_ORDER_ITEMS,
        FCT_ORDERS,
    )
}
REVENUE_COLUMNS = {
    FCT_ORDER_ITEMS.name: "line_revenue",
    FCT_ORDERS.name: "order_revenue",
}
