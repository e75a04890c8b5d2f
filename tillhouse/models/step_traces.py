"""Intermediate model results, for tracing a value in the star schema back to the source feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode, trim, when

from tillhouse.functions import baskets, times
from tillhouse.models import gold, silver
from tillhouse.models.lineage import plan_star, plan_warehouse
from tillhouse.operators import dimensions
from tillhouse.operators.sizing import with_lookup_join_hint, reduce_per_key
from tillhouse.operators.timeline import build_date_spine
from tillhouse.sources.feeds import read_feed

_LINE_KEY = ["tx_id", "item_code"]


def explode_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode baskets into trimmed tokens with 1-based positions, including empty tokens."""
    till = read_feed(spark, data_dir, "till_feed")
    tokens = till.select("tx_id", posexplode(baskets.split_basket(till.items_sold)))
    return tokens.select(
        trim("tx_id").alias("tx_id"),
        (col("pos") + 1).alias("token_no"),
        trim("col").alias("token"),
    )


def net_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net quantity per transaction, item code and delivery, which exposes resends."""
    till = read_feed(spark, data_dir, "till_feed")
    return silver.stg_pos_order_items(till, keep=["delivered_on"])


def lookup_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every Silver order line with its source and conformed item codes."""
    tables = plan_warehouse(spark, data_dir)
    lines = tables["stg_pos_order_items"].withColumn("sold_code", col("item_code"))
    conformed = gold.conform_items(lines, tables["dim_item"])
    return conformed.select("tx_id", "sold_code", "item_code", "quantity")


def net_unknown_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with each transaction's unknown item codes netted into a single line."""
    tables = plan_warehouse(spark, data_dir)
    till = tables["brz_pos_system"]
    items = with_lookup_join_hint(tables["dim_item"])
    num_partitions = silver.estimate_basket_partitions(till)

    def net_conformed_lines(df: DataFrame) -> DataFrame:
        conformed = gold.conform_items(silver.basket_lines(df), items)
        return dimensions.net_quantities(
            conformed.repartition(num_partitions, "tx_id"), _LINE_KEY
        )

    return reduce_per_key(
        silver.select_till_baskets(till), ["tx_id"], net_conformed_lines, num_partitions
    )


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the netted lines with price, revenue and return flag, before the header join."""
    items = with_lookup_join_hint(plan_warehouse(spark, data_dir)["dim_item"])
    priced = gold.price_lines(net_unknown_lines(spark, data_dir), items)
    return priced.select(
        *_LINE_KEY, "quantity", "is_return", "unit_price", "line_revenue"
    )


def enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted lines with their price and the header's timestamp, customer and store."""
    lines = plan_star(spark, data_dir)["fct_order_items"]
    return lines.drop("date_day", "is_return", "line_revenue", "order_fraction")


def allocate_order_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of the order allocated to each accepted line."""
    return plan_star(spark, data_dir)["fct_order_items"].select(
        *_LINE_KEY, "order_fraction"
    )


def flag_latest_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record and the total record count for each email address."""
    records = plan_warehouse(spark, data_dir)["stg_customers"].dropna(
        subset=["cust_email"]
    )
    latest_values = [
        F.max(when(col("is_latest"), col(column))).alias(column)
        for column in ("full_name", "tier", "updated_at")
    ]
    return records.groupBy("cust_email").agg(
        *latest_values, count("*").alias("records")
    )


def infer_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers found only in the till feed, dated by their first transaction."""
    members = gold.build_member_customers(plan_star(spark, data_dir)["members"])
    return gold.build_inferred_customers(
        plan_warehouse(spark, data_dir)["stg_pos_orders"], members
    )


def append_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension without inferred customers: members and two placeholders."""
    members = gold.build_member_customers(plan_star(spark, data_dir)["members"])
    return dimensions.append_members(members, gold.PLACEHOLDER_CUSTOMERS)


def ensure_default_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item dimension used to price accepted sales, including the default member."""
    return plan_star(spark, data_dir)["dim_item"]


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every date from the first sale to the last, including dates without sales."""
    orders = plan_warehouse(spark, data_dir)["stg_pos_orders"]
    return build_date_spine(orders, "sale_timestamp", "date_day")


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale date with its till row count and calendar attributes."""
    orders = gold.with_header_keys(plan_warehouse(spark, data_dir)["stg_pos_orders"])
    daily_counts = orders.groupBy("date_day").agg(count("date_day").alias("till_rows"))
    return daily_counts.filter(col("till_rows") > 0).withColumns(
        times.calendar_attributes("date_day")
    )
