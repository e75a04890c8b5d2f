"""Queries that build the Silver, Gold and history tables from the feeds in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import accounts, history, silver
from tillhouse.models.lineage import plan_warehouse
from tillhouse.sources.feeds import read_feed


def stg_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with normalised codes, split descriptions and parsed prices."""
    return plan_warehouse(spark, data_dir)["stg_catalog"]


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned loyalty records, flagging the latest one per email address."""
    return plan_warehouse(spark, data_dir)["stg_customers"]


def stg_pos_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transaction headers with a parsed timestamp, contact type and store details."""
    return plan_warehouse(spark, data_dir)["stg_pos_orders"]


def stg_pos_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one order line per transaction and item code, with its signed net quantity."""
    return plan_warehouse(spark, data_dir)["stg_pos_order_items"]


def dim_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item dimension, with a default member for codes missing from the catalog."""
    return plan_warehouse(spark, data_dir)["dim_item"]


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension: loyalty members, inferred customers and two placeholders."""
    return plan_warehouse(spark, data_dir)["dim_customer"]


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store dimension. A store with conflicting attributes has multiple rows."""
    return plan_warehouse(spark, data_dir)["dim_store"]


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, spanning the first sale to the last."""
    return plan_warehouse(spark, data_dir)["dim_date"]


def fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order-line fact table built from the unscreened feeds."""
    return plan_warehouse(spark, data_dir)["fct_order_items"]


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table built from the unscreened feeds."""
    return plan_warehouse(spark, data_dir)["fct_orders"]


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price validity periods per item, built from the weekly catalog revisions."""
    return history.build_price_history(read_feed(spark, data_dir, "catalog_revisions"))


def customer_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier validity periods per member, built from the loyalty record history."""
    return history.build_tier_history(read_feed(spark, data_dir, "loyalty_feed"))


def link_member_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each loyalty account to the person it most likely belongs to."""
    records = silver.loyalty_records(read_feed(spark, data_dir, "loyalty_feed"))
    return accounts.link_accounts(records)
