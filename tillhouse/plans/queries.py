"""Wrappers that run the batch jobs on a directory of feed tables, using a scratch warehouse.

Each returns the job's output or report. To persist the tables, call the underlying jobs with your
own warehouse.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillhouse import scratch
from tillhouse.models.lineage import WAREHOUSE_MODELS, plan_star, override_tables
from tillhouse.operators.frames import union_all
from tillhouse.operators.skew import salted_join
from tillhouse.plans import bronze, export, star, weekly
from tillhouse.plans.layers import build_layers, query_warehouse
from tillhouse.plans.refresh import REFRESH_LOG, refresh_warehouse
from tillhouse.quality.deliveries import DAYS_BETWEEN_DELIVERIES
from tillhouse.schemas import (
    ACCEPTED_TILL,
    FCT_ORDER_ITEMS,
    FCT_ORDERS,
    FEEDS,
    STAR_TABLES,
)
from tillhouse.sources.feeds import (
    FeedFolder,
    get_latest_delivery_date,
    read_feed,
    split_by_delivery_date,
)
from tillhouse.sources.warehouse import Draft, Warehouse

RECALLED_DELIVERY_DATE = date(2026, 3, 2)

CUSTOMER_PROFILES_SQL = """
    WITH records AS (
        SELECT cust_email, count(*) AS loyalty_records FROM silver.stg_customers GROUP BY ALL
    ), spellings AS (
        SELECT lower(trim(cust_email)) AS cust_email, count(DISTINCT cust_email) AS raw_spellings
        FROM bronze.brz_customers
        GROUP BY 1
    ), sales AS (
        SELECT customer_id, count_if(NOT is_return_order) AS orders, sum(order_revenue) AS revenue
        FROM gold.fct_orders
        GROUP BY ALL
    )
    SELECT customer_id, customer_type, tier,
        coalesce(loyalty_records, 0) AS loyalty_records,
        coalesce(raw_spellings, 0) AS raw_spellings,
        coalesce(orders, 0) AS orders,
        CAST(coalesce(revenue, 0) AS DECIMAL(18, 2)) AS net_revenue
    FROM gold.dim_customer
    LEFT JOIN records USING (cust_email)
    LEFT JOIN spellings USING (cust_email)
    LEFT JOIN sales USING (customer_id)
"""


def materialize_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers without checks and count each model's rows via its temp view."""
    warehouse = _create_scratch_warehouse(spark)
    build_layers(FeedFolder(spark, data_dir), warehouse)
    return union_all(
        spark.table(name).agg(
            lit(name).alias("table_name"),
            lit(model.layer).alias("layer"),
            lit("table" if name in warehouse else "view").alias("kind"),
            count("*").alias("row_count"),
        )
        for name, model in WAREHOUSE_MODELS.items()
    )


def query_stored_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse, then query customer profiles across its layers from a new session."""
    warehouse = _create_scratch_warehouse(spark)
    build_layers(FeedFolder(spark, data_dir), warehouse)
    return query_warehouse(
        spark.newSession(), warehouse.root.url, CUSTOMER_PROFILES_SQL
    )


def gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the warehouse, and report which tables passed, failed or were skipped."""
    return refresh_warehouse(
        FeedFolder(spark, data_dir), _create_scratch_warehouse(spark)
    ).frame(spark)


def retry_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the raw feeds, quarantine the rejected rows, and retry with the rest."""
    feeds = FeedFolder(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    refresh_warehouse(feeds, warehouse)
    first_run_df = warehouse[REFRESH_LOG].select(
        "table_name", col("status").alias("first_status")
    )
    draft = warehouse.draft()
    validated_feeds = star.screen_feeds(draft, feeds)
    draft.publish()
    return first_run_df.join(
        refresh_warehouse(validated_feeds, warehouse).frame(spark), "table_name"
    )


def screen_till_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accepted and quarantined till rows, and return both with their ``verdict``."""
    till = read_feed(spark, data_dir, "till_feed")
    draft = _create_scratch_warehouse(spark).draft()
    star.screen_till(draft, till)
    draft.publish()
    stored_df = union_all(map(draft.read, [ACCEPTED_TILL, star.QUARANTINED_TILL]))
    return stored_df.select(*till.columns, "verdict")


def screen_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accepted and quarantined catalog rows, and return both with their ``verdict``."""
    draft = _create_scratch_warehouse(spark).draft()
    star.screen_catalog(draft, read_feed(spark, data_dir, "catalog_feed"))
    draft.publish()
    return union_all(
        map(draft.read, [star.ACCEPTED_CATALOG, star.QUARANTINED_CATALOG])
    ).drop("raw")


def accepted_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and return its orders with each customer's tier and type."""
    warehouse = _publish_scratch_star(spark, data_dir)
    orders = salted_join(
        warehouse["fct_orders"], warehouse["dim_customer"], ["customer_id"]
    )
    return orders.select(*FCT_ORDERS.columns, "tier", "customer_type")


def parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and export the star schema, and return a summary of the exported files."""
    return export.describe_export(_export_scratch_star(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard report tables from one export and return their control totals."""
    dashboard = _create_scratch_warehouse(spark)
    export.refresh_dashboard(_export_scratch_star(spark, data_dir), dashboard)
    return export.describe_dashboard(dashboard)


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch.create_scratch_dir(spark, "warehouse"))


def _publish_scratch_star(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _create_scratch_warehouse(spark)
    star.publish_star(FeedFolder(spark, data_dir), warehouse)
    return warehouse


def _export_scratch_star(spark: SparkSession, data_dir: str) -> Warehouse:
    export_warehouse = _create_scratch_warehouse(spark)
    export.export_gold(_publish_scratch_star(spark, data_dir), export_warehouse)
    return export_warehouse


def _merge_latest_delivery(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    merge_fn: Callable[[Draft, DataFrame, DataFrame], object],
) -> tuple[DataFrame, DataFrame, date | None]:
    """Return table snapshots before and after merging the latest delivery, plus its date."""
    till = read_feed(spark, data_dir, "till_feed")
    warehouse = _create_scratch_warehouse(spark)
    items = scratch.written(plan_star(spark, data_dir)["dim_item"])
    latest_date = get_latest_delivery_date(till)
    snapshots = []
    for batch_df in split_by_delivery_date(till, latest_date):
        draft = warehouse.draft()
        merge_fn(draft, batch_df, items)
        draft.publish()
        snapshots.append(warehouse[table_name])
    return *snapshots, latest_date
