"""Returns reports: revenue lost to returns and matching of returns to purchases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, date_diff, least, when

from tillhouse.functions import baskets, times
from tillhouse.functions.numbers import percent, total
from tillhouse.models import gold, silver
from tillhouse.models.lineage import Tables
from tillhouse.operators.timeline import as_of_join
from tillhouse.reports.measures import is_identified, measure
from tillhouse.schemas import MONEY_TOTAL, UNKNOWN_ITEM
from tillhouse.scratch import checkpoint


def return_value(star: Tables) -> DataFrame:
    """Compute sold value, returned value and return rate per store and category."""
    measure_names = ["sold_value", "return_value", "units_returned"]
    report_df = measure(star, measure_names, by=["store_id", "item_category"])
    return report_df.withColumn(
        "return_rate_pct", percent(report_df.return_value, report_df.sold_value)
    )


def hidden_return_value(star: Tables) -> DataFrame:
    """Compute returned units and value per item that were offset by a sale in the same transaction.

    These are netted out of the fact tables, so ``star`` must include ``transactions``.
    """
    items_df = star["dim_item"]
    quantity = col("quantity").cast("bigint")
    transactions_df = star["transactions"].filter(baskets.has_return(col("items_sold")))
    tokens_df = gold.conform_items(
        silver.explode_basket_tokens(transactions_df, ["tx_id"]), items_df
    )
    netted_units = least(
        total(when(quantity > 0, quantity)), total(when(quantity < 0, -quantity))
    )
    per_item_df = (
        tokens_df.groupBy("tx_id", "item_code")
        .agg(netted_units.alias("hidden"))
        .filter(col("hidden") > 0)
        .groupBy("item_code")
        .agg(count("*").alias("transactions"), total("hidden").alias("hidden_units"))
    )
    netted_value = (col("hidden_units") * col("unit_price")).try_cast(MONEY_TOTAL)
    return per_item_df.join(items_df, "item_code").select(
        *per_item_df.columns, netted_value.alias("hidden_value")
    )


def match_returns_to_purchases(star: Tables) -> DataFrame:
    """Match each return by an identified customer to their latest prior purchase of that item."""
    join_keys = ["customer_id", "item_code"]
    lines_df = checkpoint(
        star["fct_order_items"]
        .filter(is_identified() & (col("item_code") != UNKNOWN_ITEM))
        .select(*join_keys, "sale_timestamp", "tx_id", "store_id", "quantity")
    )
    matched_df = as_of_join(
        lines_df.filter(col("quantity") < 0),
        lines_df.filter(col("quantity") > 0).drop("quantity"),
        join_keys,
        "sale_timestamp",
        match="purchase",
        strictly_before=True,
    )
    days_since_purchase = date_diff(
        times.day_of("sale_timestamp"), times.day_of("purchase.sale_timestamp")
    )
    return matched_df.select(
        "tx_id",
        "item_code",
        "customer_id",
        (-col("quantity").cast("bigint")).alias("units_returned"),
        col("purchase.tx_id").alias("purchase_tx_id"),
        days_since_purchase.alias("days_since_purchase"),
        (col("store_id") == col("purchase.store_id")).alias("same_store"),
    )
