"""Gold layer: four dimension tables and two fact tables.

The builders do not resolve conflicts. Duplicate transaction ids or catalog codes cause join
fan-out, and a store with two addresses gets two rows. These are left for the data quality checks
to detect. ``screening`` removes such rows upstream.
"""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, isnotnull, lit, struct, when

from tillhouse.functions import text, times
from tillhouse.models import silver
from tillhouse.operators import dimensions
from tillhouse.operators.frames import union_all
from tillhouse.operators.sizing import (
    with_lookup_join_hint,
    estimate_partitions,
    estimate_partitions_for_lines,
)
from tillhouse.operators.skew import find_hot_keys, salted_join
from tillhouse.operators.timeline import build_date_spine
from tillhouse.schemas import (
    DIM_CUSTOMER,
    DIM_ITEM,
    DIM_STORE,
    FCT_ORDER_ITEMS,
    FCT_ORDERS,
    GUEST_ID,
    MONEY,
    NO_TIER,
    PLACEHOLDER_IDS,
    UNKNOWN_ID,
    UNKNOWN_ITEM,
    UNKNOWN_LABEL,
)

HEADER_COLUMNS = ("tx_id", "sale_timestamp", "date_day", "customer_id", "store_id")
# A unique tx_id determines date_day. Grouping by both lets date filters skip entire baskets.
TRANSACTION_KEY = ("tx_id", "date_day")
_PASSTHROUGH_HEADER_COLUMNS = ("sale_timestamp", "customer_id", "store_id")

DEFAULT_ITEM = {
    "item_code": UNKNOWN_ITEM,
    "item_category": UNKNOWN_LABEL,
    "item_category_sub": UNKNOWN_LABEL,
    "unit_price": Decimal("0.00"),
}
INFERRED_CUSTOMER = {
    "full_name": UNKNOWN_LABEL,
    "tier": NO_TIER,
    "customer_type": "inferred",
}
PLACEHOLDER_CUSTOMERS = (
    {
        "customer_id": GUEST_ID,
        "full_name": "Guest",
        "tier": NO_TIER,
        "customer_type": "guest",
    },
    {
        "customer_id": UNKNOWN_ID,
        "full_name": UNKNOWN_LABEL,
        "tier": NO_TIER,
        "customer_type": "unknown",
    },
)


def dim_item(catalog: DataFrame) -> DataFrame:
    """Build the item dimension from the cleaned catalog and a default member for unknown codes."""
    return dimensions.ensure_member(
        catalog.select(DIM_ITEM.columns), "item_code", DEFAULT_ITEM
    )


def build_member_customers(latest_records: DataFrame) -> DataFrame:
    """Build one customer per current loyalty record, excluding emails equal to a placeholder id."""
    return (
        latest_records.filter(~col("cust_email").isin(*PLACEHOLDER_IDS))
        .withColumns({"customer_id": col("cust_email"), "customer_type": lit("member")})
        .select(DIM_CUSTOMER.columns)
    )


def build_inferred_customers(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Infer one customer per email found only in orders, dated by its first transaction."""
    email_orders = orders.filter(col("contact_type") == "email").select(
        col("customer_contact").alias("customer_id"),
        col("sale_timestamp").alias("updated_at"),
    )
    return (
        dimensions.infer_members(email_orders, members, "customer_id", "updated_at")
        .withColumns(
            {column: lit(value) for column, value in INFERRED_CUSTOMER.items()}
        )
        .withColumn("cust_email", col("customer_id"))
        .select(DIM_CUSTOMER.columns)
    )


def dim_customer(latest_records: DataFrame, orders: DataFrame) -> DataFrame:
    """Combine loyalty members, inferred customers, and the guest and unknown placeholders."""
    members = build_member_customers(latest_records)
    customers = members.unionByName(build_inferred_customers(orders, members))
    return dimensions.append_members(customers, PLACEHOLDER_CUSTOMERS)


def dim_store(orders: DataFrame) -> DataFrame:
    """Return the distinct combinations of store, city and region in the orders."""
    return orders.select(DIM_STORE.columns).distinct()


def dim_date(orders: DataFrame) -> DataFrame:
    """Build one row per day from the first sale to the last, with calendar attributes."""
    days = build_date_spine(orders, "sale_timestamp", "date_day")
    return days.withColumns(times.calendar_attributes("date_day"))


def with_header_keys(orders: DataFrame) -> DataFrame:
    """Add the date and customer foreign keys to cleaned order headers."""
    customer_id = text.customer_key(col("customer_contact"), col("contact_type"))
    return orders.withColumns(
        {"date_day": times.day_of("sale_timestamp"), "customer_id": customer_id}
    )


def conform_items(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Map lines with an unparseable or unknown item code to the default item."""
    return dimensions.conform_key(lines, items, "item_code", UNKNOWN_ITEM)


def price_lines(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Add the current price, the revenue and the return flag to conformed lines."""
    derived_columns = {
        "is_return": col("quantity") < 0,
        "line_revenue": (col("quantity") * col("unit_price")).try_cast(MONEY),
    }
    return lines.join(items.select("item_code", "unit_price"), "item_code").withColumns(
        derived_columns
    )


def fct_order_items(orders: DataFrame, lines: DataFrame, items: DataFrame) -> DataFrame:
    """Build one row per transaction and conformed item, with its header, price and order fraction.

    ``orders`` and ``lines`` are both counted to size the partitions, so should be materialized.
    """
    num_partitions = max(
        estimate_partitions(orders), estimate_partitions_for_lines(lines.count())
    )
    return union_all(
        _build_line_fact_parts(orders, lines.where, lines, items, num_partitions)
    )


def build_fct_order_items_from_till(till: DataFrame, items: DataFrame) -> DataFrame:
    """Build ``fct_order_items`` directly from till rows when Silver is not materialized."""
    return union_all(build_line_fact_parts_from_till(till, items))


def build_line_fact_parts_from_till(
    till: DataFrame, items: DataFrame
) -> list[DataFrame]:
    """Build the line fact from till rows, as DataFrames with disjoint transaction ids.

    Baskets are shuffled once, by ``tx_id``. Both net quantity aggregations, the order fraction
    windows and the join reuse that partitioning.
    """
    num_partitions = silver.estimate_basket_partitions(till)

    def get_unskewed_lines(is_unskewed: Column) -> DataFrame:
        baskets = silver.select_till_baskets(till).filter(is_unskewed)
        return silver.basket_lines(baskets.repartition(num_partitions, "tx_id"))

    lines = dimensions.net_quantities(
        silver.explode_till_tokens(till), ["tx_id", "item_code"]
    )
    return _build_line_fact_parts(
        silver.stg_pos_orders(till), get_unskewed_lines, lines, items, num_partitions
    )


def _build_line_fact_parts(
    orders: DataFrame,
    get_unskewed_lines: Callable[[Column], DataFrame],
    lines: DataFrame,
    items: DataFrame,
    num_partitions: int,
) -> list[DataFrame]:
    """Join headers to lines, isolating hot keys caused by a faulty till resending the same id.

    A hot key has at most one netted line per item code, but any number of headers. Its tokens are
    therefore aggregated before the shuffle, and its headers are only counted and then salted.
    All other ids are repartitioned into ``num_partitions``, and again after each join with
    ``items``. Spark eliminates those shuffles when ``items`` is broadcast and the lines keep their
    partitioning.
    """
    headers = with_header_keys(orders).select(*HEADER_COLUMNS).dropna(subset="tx_id")
    is_hot_key = find_hot_keys(headers, ["tx_id"])
    count_per_tx = count("*").over(Window.partitionBy("tx_id"))
    items = with_lookup_join_hint(items)

    def repartition_by_tx(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, "tx_id")

    def net_and_price(conformed: DataFrame) -> DataFrame:
        return price_lines(
            dimensions.net_quantities(conformed, ["tx_id", "item_code"]), items
        )

    is_unskewed = isnotnull("tx_id") & (True if is_hot_key is None else ~is_hot_key)
    unskewed_headers = repartition_by_tx(headers.filter(is_unskewed)).withColumn(
        "count", count_per_tx
    )
    unskewed_lines = repartition_by_tx(
        net_and_price(
            repartition_by_tx(conform_items(get_unskewed_lines(is_unskewed), items))
        )
    )
    parts = [
        unskewed_headers.join(unskewed_lines.withColumn("lines", count_per_tx), "tx_id")
    ]
    if is_hot_key is not None:
        hot_headers = headers.filter(is_hot_key)
        hot_lines = net_and_price(
            conform_items(lines.filter(is_hot_key), items)
        ).withColumn("lines", count_per_tx)
        hot_lines = hot_lines.join(hot_headers.groupBy("tx_id").count(), "tx_id")
        parts.append(salted_join(hot_headers, hot_lines, ["tx_id"]))
    fraction = dimensions.reciprocal(col("lines") * col("count"))
    return [
        p.withColumn("order_fraction", fraction).select(FCT_ORDER_ITEMS.columns)
        for p in parts
    ]


def transaction_lines(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Build ``fct_order_items`` from transactions with unique ids, as produced by ``screening``.

    Baskets are exploded with their header columns, so no header join is needed. Input that is
    already partitioned by ``tx_id`` is not shuffled again.
    """
    tokens = conform_items(
        silver.explode_basket_tokens(transactions, HEADER_COLUMNS), items
    )
    netted = dimensions.net_quantities(
        tokens, [*TRANSACTION_KEY, "item_code"], _PASSTHROUGH_HEADER_COLUMNS
    )
    fraction = dimensions.equal_share(TRANSACTION_KEY)
    lines = price_lines(netted, items).withColumn("order_fraction", fraction)
    return lines.select(FCT_ORDER_ITEMS.columns)


def repartition_by_date(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Range-partition by date, keeping each transaction in a single partition.

    Facts built from the result need no further shuffle, and date filters can skip unrelated files.
    If ``num_partitions`` is omitted, the rows are counted to estimate it.
    """
    return df.repartitionByRange(
        num_partitions or estimate_partitions(df), "date_day", "tx_id"
    )


def fct_orders(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per distinct header. An order is a return only if all its lines are."""
    return lines.groupBy(*HEADER_COLUMNS).agg(*_order_totals())


def transaction_orders(lines: DataFrame, **aggregates: Column) -> DataFrame:
    """Build ``fct_orders`` with any extra ``aggregates``, assuming one header per ``tx_id``."""
    extra_aggs = [column.alias(name) for name, column in aggregates.items()]
    header_aggs = dimensions.passthrough_aggregates(_PASSTHROUGH_HEADER_COLUMNS)
    orders = lines.groupBy(*TRANSACTION_KEY).agg(
        *header_aggs, *_order_totals(), *extra_aggs
    )
    return orders.select(*FCT_ORDERS.columns, *aggregates)


def with_order_totals_on_first_line(lines: DataFrame) -> DataFrame:
    """Add order totals to each transaction's first line while its lines are still co-located."""
    order_window = Window.partitionBy(*TRANSACTION_KEY)
    totals = struct(*_order_totals(lambda aggregate: aggregate.over(order_window)))
    is_first = col("item_code") == F.min("item_code").over(order_window)
    return lines.withColumn("_order", when(is_first, totals))


def extract_orders_from_first_lines(lines: DataFrame) -> DataFrame:
    """Extract ``fct_orders`` from ``with_order_totals_on_first_line`` output without a shuffle."""
    return lines.filter(isnotnull("_order")).select(*HEADER_COLUMNS, "_order.*")


def _order_totals(
    apply_window: Callable[[Column], Column] = lambda total: total,
) -> list[Column]:
    return [
        apply_window(count("*")).try_cast("int").alias("line_count"),
        apply_window(F.sum("quantity")).try_cast("int").alias("unit_count"),
        apply_window(F.sum("line_revenue")).try_cast(MONEY).alias("order_revenue"),
        apply_window(bool_and("is_return")).alias("is_return_order"),
    ]
