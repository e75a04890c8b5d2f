"""Approximate aggregates from fixed-size sketches, which merge without rescanning the sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from tillhouse.functions import times
from tillhouse.functions.numbers import total
from tillhouse.models.lineage import Tables
from tillhouse.operators.rollups import roll_up
from tillhouse.reports.measures import is_identified, is_purchase
from tillhouse.schemas import MONEY

# 2 ** 14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_LOG_SIZE = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (25, 50, 75, 90, 99)


def build_customer_sketches(transactions_df: DataFrame) -> DataFrame:
    """Build a transaction count and HyperLogLog sketch of identified customers per store and month."""
    month = times.month_start("date_day").alias("month_start")
    sketch = hll_sketch_agg("customer_id", SKETCH_LOG_SIZE).alias("customers")
    identified_df = transactions_df.filter(is_identified())
    return identified_df.groupBy("store_id", month).agg(
        count("*").alias("transactions"), sketch
    )


def estimate_distinct_customers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers per store and month, per store, per month and for the chain."""
    grouping_sets = {
        "store_month": ["store_id", "month_start"],
        "store": ["store_id"],
        "month": ["month_start"],
        "chain": [],
    }
    aggregates = [
        total("transactions").alias("transactions"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
    ]
    return roll_up(sketches_df, "row_level", grouping_sets, aggregates).filter(
        col("transactions") > 0
    )


def order_value_quantiles(
    star: Tables, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate purchase value percentiles per store and across all stores."""
    purchases_df = star["fct_orders"].filter(
        is_purchase() & col("order_revenue").isNotNull()
    )
    cents = (col("order_revenue") * 100).cast("bigint")
    estimates = percentile_approx(
        cents, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    rollup_df = purchases_df.rollup("store_id").agg(
        grouping("store_id").cast("boolean").alias("is_total"),
        count("*").alias("orders"),
        map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
    )
    return rollup_df.select(
        "*", explode("estimates").alias("percentile_rank", "cents")
    ).select(
        "is_total",
        "store_id",
        "percentile_rank",
        "orders",
        (col("cents").cast("decimal(10,0)") / 100).cast(MONEY).alias("order_value"),
    )
