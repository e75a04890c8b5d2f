"""Reconciliation checks that recompute metrics from upstream layers independently of the models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    trim,
    when,
)

from tillhouse.functions.baskets import is_readable_basket, loose_quantities
from tillhouse.functions.numbers import money_total, total
from tillhouse.models.lineage import Tables
from tillhouse.operators.frames import union_all
from tillhouse.operators.skew import salted_join
from tillhouse.schemas import MONEY_TOTAL, UNKNOWN_ITEM


def order_count_mismatch(till: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row if the distinct raw ``tx_id`` count differs from the order row count."""
    return _compare_scalars(
        till.agg(count_distinct(trim("tx_id")).alias("bronze_orders")),
        orders.agg(count("*").alias("gold_orders")),
    )


def quantity_mismatch(till: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row if total quantity differs between the raw baskets and ``fct_order_items``."""
    quantities_df = till.select(
        explode(loose_quantities(col("items_sold"))).alias("quantity")
    )
    return _compare_scalars(
        quantities_df.agg(F.sum("quantity").alias("bronze_qty")),
        lines.agg(F.sum("quantity").alias("gold_qty")),
    )


def revenue_mismatch(
    silver_lines: DataFrame, catalog: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row if ``fct_orders`` revenue differs from Silver quantities at catalog prices.

    Item codes without a price fall back to the catalog's unknown-item price, then to 0.
    """
    quantities_df = silver_lines.groupBy("item_code").agg(
        F.sum("quantity").alias("quantity")
    )
    revenue_df = quantities_df.join(catalog, "item_code", "left").select(
        _list_value(catalog).alias("value")
    )
    return _compare_scalars(
        revenue_df.agg(money_total("value").alias("silver_revenue")),
        orders.agg(money_total("order_revenue").alias("gold_revenue")),
    )


def find_gaps_by_transaction(tables: Tables) -> DataFrame:
    """Return transactions that fail order, quantity or revenue reconciliation, with the cause.

    This exposes differences that cancel out in the totals. Null IDs are grouped as one transaction.
    """
    till = tables["brz_pos_system"]
    catalog = tables["stg_catalog"]
    basket = col("items_sold")
    tx_id = trim("tx_id").alias("tx_id")
    duplicate_codes_df = (
        tables["dim_item"].groupBy("item_code").count().filter("count > 1")
    )
    gold_lines = salted_join(
        tables["fct_order_items"], duplicate_codes_df, ["item_code"], "left"
    )
    silver_lines = salted_join(
        tables["stg_pos_order_items"], catalog, ["item_code"], "left"
    )
    metric_dfs = [
        till.select(tx_id, is_readable_basket(basket).alias("is_readable")),
        till.select(tx_id, explode(loose_quantities(basket)).alias("bronze_qty")),
        silver_lines.select("tx_id", _list_value(catalog).alias("silver_revenue")),
        gold_lines.selectExpr("tx_id", "quantity AS gold_qty", "count AS listings"),
        tables["fct_orders"].selectExpr(
            "tx_id", "1 AS orders", "order_revenue AS gold_revenue"
        ),
    ]
    till_row_count = count("is_readable")
    cause = (
        when(isnull("tx_id"), "missing_id")
        .when(till_row_count > 1, "repeated_id")
        .when(~bool_and("is_readable"), "bad_basket")
        .when(count("listings") > 0, "repeated_code")
        .otherwise("other")
    )
    grouped_by_tx = union_all(metric_dfs).groupBy("tx_id")
    return grouped_by_tx.agg(
        cause.alias("cause"),
        till_row_count.alias("till_rows"),
        isnotnull("tx_id").cast("long").alias("bronze_orders"),
        total("orders").alias("gold_orders"),
        *(total(name).alias(name) for name in ("bronze_qty", "gold_qty")),
        *(money_total(name).alias(name) for name in ("silver_revenue", "gold_revenue")),
    ).filter(
        "(bronze_orders, bronze_qty, silver_revenue) != (gold_orders, gold_qty, gold_revenue)"
    )


def order_total_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders whose revenue differs from their transaction's ``line_total``.

    Line items count once per order row with the same ID and revenue, which exposes duplicate orders.
    """
    order_counts_df = orders.groupBy("tx_id", "order_revenue").count()
    line_sums_df = lines.groupBy("tx_id").agg(
        F.sum("line_revenue").cast(MONEY_TOTAL).alias("lines")
    )
    line_total = (col("lines") * col("count")).try_cast(MONEY_TOTAL).alias("line_total")
    joined_df = order_counts_df.join(line_sums_df, "tx_id").select(
        "tx_id", "order_revenue", line_total
    )
    return joined_df.filter(col("line_total") != col("order_revenue"))


def member_mismatches(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Return emails whose member row in the dimension is missing, stale or has no loyalty record."""
    members_df = customers.filter(col("customer_type") == "member").select(
        col("customer_id").alias("cust_email"),
        "updated_at",
        lit(True).alias("is_member"),
    )
    silver_df = records.select(
        "cust_email", "updated_at", lit(False).alias("is_member")
    )
    is_member = col("is_member")
    updated_at = col("updated_at")
    is_stale = F.max(when(is_member, updated_at)) != F.max(when(~is_member, updated_at))
    reason = when(bool_and(is_member), "member without Silver email").when(
        ~bool_or(is_member) | is_stale, "missing or stale member"
    )
    combined_df = members_df.unionByName(silver_df).dropna(subset=["cust_email"])
    results_df = combined_df.groupBy(col("cust_email").alias("problem_id")).agg(
        reason.alias("problem")
    )
    return results_df.dropna(subset=["problem"])


def _list_value(catalog: DataFrame) -> Column:
    fallback_price_df = catalog.filter(col("item_code") == UNKNOWN_ITEM).agg(
        F.max("unit_price")
    )
    return col("quantity") * coalesce("unit_price", fallback_price_df.scalar())


def _compare_scalars(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return both scalar results in one row if they differ under a null-safe comparison."""
    combined_df = union_all([expected_df, actual_df])
    expected_col, actual_col = combined_df.columns
    comparison_df = combined_df.agg(
        F.max(expected_col).alias(expected_col), F.max(actual_col).alias(actual_col)
    )
    return comparison_df.filter(~col(expected_col).eqNullSafe(col(actual_col)))
