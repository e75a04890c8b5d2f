"""Silver layer: cleaned and typed feeds.

No rows are dropped here. Unparseable values become null and duplicates are retained so that the
data quality checks can detect them. ``keep`` lists extra input columns to pass through, such as
the delivery date.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, struct, trim

from tillhouse.functions import baskets, stores, text, times
from tillhouse.functions.numbers import parse_money, total
from tillhouse.operators.dimensions import net_quantities
from tillhouse.operators.sizing import (
    reduce_per_key,
    estimate_partitions,
    estimate_partitions_for_lines,
)
from tillhouse.operators.versions import first_per_key, flag_first
from tillhouse.schemas import NO_TIER


def stg_catalog(catalog: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each catalog row into its item code, category, sub-category and price."""
    category, sub_category = text.split_category(col("description"))
    return catalog.select(
        text.normalize_code(col("item_code")).alias("item_code"),
        category.alias("item_category"),
        sub_category.alias("item_category_sub"),
        parse_money(col("unit_price")).alias("unit_price"),
        *keep,
    )


def loyalty_records(loyalty: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one cleaned row per version of a member's record."""
    return loyalty.select(
        text.normalize_member_email(col("cust_email")).alias("cust_email"),
        text.normalize_name(col("full_name")).alias("full_name"),
        text.normalize_label(col("tier"), NO_TIER).alias("tier"),
        times.parse_iso_time(col("updated_at")).alias("updated_at"),
        *keep,
    )


def record_precedence() -> Column:
    """Return an ascending sort key that puts a member's latest record first.

    Ties on ``updated_at`` are broken by name, then tier. Nulls sort last.
    """
    age = lit("1970-01-01").cast("timestamp_ntz") - col("updated_at")
    return struct(
        col("updated_at").isNull().alias("is_undated"),
        age.alias("age"),
        col("full_name").isNull().alias("is_unnamed"),
        "full_name",
        "tier",
    )


def stg_customers(loyalty: DataFrame) -> DataFrame:
    """Return the full loyalty history, with ``is_latest`` set on exactly one record per email."""
    return flag_first(
        loyalty_records(loyalty),
        ["cust_email"],
        [record_precedence()],
        flag="is_latest",
        eligible=col("cust_email").isNotNull(),
    )


def latest_records(records: DataFrame) -> DataFrame:
    """Return only the latest record per email, which is cheaper than flagging the full history."""
    with_email = records.filter(col("cust_email").isNotNull())
    return first_per_key(with_email, ["cust_email"], [record_precedence()])


def header_columns(sold_at: Column, store: Column) -> list[Column]:
    """Return the cleaned timestamp, contact and store columns, given a parsed time and store."""
    contact = text.normalize_email(col("customer_contact"))
    return [
        sold_at.alias("sale_timestamp"),
        contact.alias("customer_contact"),
        text.classify_contact(contact).alias("contact_type"),
        *stores.clean_store(store),
    ]


def stg_pos_orders(till: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one order header per till row, with its id, timestamp, contact and store."""
    parsed = till.withColumn("store", stores.parse_store(col("store_metadata")))
    sold_at = times.parse_sale_time(col("sale_timestamp"))
    header_cols = header_columns(sold_at, col("store"))
    return parsed.select(trim("tx_id").alias("tx_id"), *header_cols, *keep)


def explode_basket_tokens(rows: DataFrame, keep: Sequence[Column | str]) -> DataFrame:
    """Explode ``items_sold`` into one ``item_code`` and ``quantity`` per token, without netting."""
    tokens = rows.select(
        *keep, explode(baskets.split_basket(col("items_sold"))).alias("token")
    )
    quantity, code = baskets.parse_token(col("token"))
    return tokens.withColumns({"item_code": code, "quantity": quantity}).drop("token")


def select_till_baskets(till: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the trimmed transaction id and unparsed basket from raw till rows."""
    return till.select(trim("tx_id").alias("tx_id"), "items_sold", *keep)


def estimate_basket_partitions(till: DataFrame) -> int:
    """Estimate a partition count that limits both till rows and basket tokens per partition."""
    token_count = till.agg(total(baskets.token_count(col("items_sold")))).first()[0]
    return max(estimate_partitions(till), estimate_partitions_for_lines(token_count))


def explode_till_tokens(till: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode raw till rows into basket tokens, each with its trimmed transaction id."""
    return explode_basket_tokens(till, [trim("tx_id").alias("tx_id"), *keep])


def basket_lines(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode ``select_till_baskets`` output and net quantities per transaction and item code."""
    return net_quantities(
        explode_basket_tokens(rows, ["tx_id", *keep]), ["tx_id", "item_code", *keep]
    )


def stg_pos_order_items(till: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one order line per transaction and source item code, with its net quantity."""
    aggregate_lines = partial(basket_lines, keep=keep)
    return reduce_per_key(
        select_till_baskets(till, keep),
        ["tx_id"],
        aggregate_lines,
        estimate_basket_partitions(till),
    )
