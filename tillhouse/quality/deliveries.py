"""Diagnostics that trace data quality issues to a delivery, store or mistyped item code."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_diff,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.functions import stores, times
from tillhouse.functions.numbers import total
from tillhouse.models import screening, silver
from tillhouse.models.lineage import upstream
from tillhouse.operators.dimensions import net_quantities
from tillhouse.operators.frames import union_all, with_columns_once
from tillhouse.operators.sizing import small_tasks
from tillhouse.operators.spelling import find_nearest_spelling
from tillhouse.quality.checks import ERROR, failure_counters
from tillhouse.quality.suite import WAREHOUSE_CHECKS
from tillhouse.schemas import STAR_TABLES
from tillhouse.scratch import checkpoint, written
from tillhouse.session import map_concurrently

DAYS_BETWEEN_DELIVERIES = 7


def find_blocked_tables(
    catalog: DataFrame, loyalty: DataFrame, till: DataFrame
) -> DataFrame:
    """Count the Silver check errors that would block each Gold table, per delivery.

    Each delivery is validated independently. The delivery date is added as a grouping column so
    all deliveries are checked together and the number of Spark jobs stays constant.
    """
    spark = till.sparkSession
    group_cols = ["delivered_on"]
    staging_dfs = {
        "stg_catalog": silver.stg_catalog(catalog, keep=group_cols),
        "stg_customers": silver.loyalty_records(loyalty, keep=group_cols),
        "stg_pos_orders": silver.stg_pos_orders(till, keep=group_cols),
        "stg_pos_order_items": silver.stg_pos_order_items(till, keep=group_cols),
    }
    tables = dict(
        zip(
            staging_dfs,
            map_concurrently(spark, written, staging_dfs.values()),
            strict=True,
        )
    )
    checks = [c for c in WAREHOUSE_CHECKS if c.table in tables and c.severity == ERROR]
    with small_tasks(till):
        counts_df = written(
            union_all(
                counter() for counter in failure_counters(tables, checks, group_cols)
            )
        )

    def summarize_failures(table: str) -> Column:
        check_indices = [
            i for i, check in enumerate(checks) if check.table in upstream(table)
        ]
        failures = when(
            col("check").isin(check_indices) & (col("failures") > 0), col("failures")
        )
        return struct(
            lit(table).alias("table_name"),
            count(failures).cast("int").alias("failed_checks"),
            total(failures).alias("failures"),
            (count(failures) > 0).alias("held_back"),
        )

    summaries = array(*(summarize_failures(table) for table in STAR_TABLES)).alias(
        "verdicts"
    )
    return (
        counts_df.groupBy(*group_cols)
        .agg(summaries)
        .select(*group_cols, inline("verdicts"))
    )


def lateness_by_store(till: DataFrame) -> DataFrame:
    """Return each store's max and p99 arrival delay in days and its late and resent counts."""
    first_delivery = F.min("delivered_on")
    last_delivery = F.max("delivered_on")
    tx_df = screening.accepted_transactions(
        till, arrived_on=first_delivery, is_resent=first_delivery < last_delivery
    )
    delay = col("delay")
    tx_count = col("transactions")
    histogram_df = tx_df.groupBy(
        "store_id",
        date_diff("arrived_on", times.day_of("sale_timestamp")).alias("delay"),
    ).agg(count("*").alias("transactions"), count_if("is_resent").alias("resent"))

    store_window = Window.partitionBy("store_id")
    covers_p99 = 100 * F.sum(tx_count).over(store_window.orderBy(delay)) >= 99 * F.sum(
        tx_count
    ).over(store_window)
    return (
        histogram_df.withColumn("covers_p99", covers_p99)
        .groupBy("store_id")
        .agg(
            total(tx_count).alias("transactions"),
            total(when(delay > DAYS_BETWEEN_DELIVERIES, tx_count)).alias(
                "late_transactions"
            ),
            total("resent").alias("resent_transactions"),
            F.max(delay).alias("max_delay_days"),
            F.min(when(col("covers_p99"), delay)).alias("p99_delay_days"),
        )
    )


def find_conflicting_stores(till: DataFrame) -> DataFrame:
    """Return the city/region pairs of stores with more than one, flagging the most frequent."""
    parsed_df = with_columns_once(till, store=stores.parse_store(col("store_metadata")))
    sold_at = times.parse_sale_time(col("sale_timestamp")).alias("sold_at")
    locations_df = (
        parsed_df.filter(stores.is_complete_store(col("store")))
        .select(*stores.clean_store(col("store")), sold_at)
        .groupBy("store_id", "city", "region")
        .agg(
            count("*").alias("till_rows"),
            F.min("sold_at").alias("first_seen"),
            F.max("sold_at").alias("last_seen"),
        )
    )
    store_window = Window.partitionBy("store_id")
    is_most_frequent = (
        row_number().over(store_window.orderBy(desc("till_rows"), "city", "region"))
        == 1
    )
    ranked_df = locations_df.withColumns(
        {"is_prevailing": is_most_frequent, "rivals": count("*").over(store_window)}
    )
    return ranked_df.filter(col("rivals") > 1).drop("rivals")


def find_unlisted_codes(till: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return sold codes missing from the cleaned catalog, with sales volume and closest match."""
    catalog_codes_df = catalog.filter(col("item_code") != "").select("item_code")
    tokens_df = silver.explode_basket_tokens(
        screening.accepted_transactions(till), ["tx_id"]
    )
    unmatched_df = net_quantities(
        tokens_df.join(catalog_codes_df, "item_code", "left_anti"),
        ["tx_id", "item_code"],
    )
    volumes_df = checkpoint(
        unmatched_df.groupBy("item_code").agg(
            count("*").alias("transactions"), total("quantity").alias("net_units")
        )
    )
    suggestions_df = find_nearest_spelling(
        volumes_df.select("item_code"), catalog_codes_df
    )
    return volumes_df.join(
        suggestions_df.toDF("item_code", "suggested_code", "edit_distance"),
        "item_code",
        "left",
    )
