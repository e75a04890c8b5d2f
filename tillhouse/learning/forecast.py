"""Forecast daily net revenue per store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    element_at,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from tillhouse.functions import times
from tillhouse.functions.numbers import money_total
from tillhouse.learning.training import days_before_holdout
from tillhouse.models.lineage import Tables
from tillhouse.scratch import checkpoint

# Half-life of the exponentially weighted average of a store's daily transaction count.
HALF_LIFE_DAYS = 28
# Transaction count at which a store's own data has the same weight as the chain-wide prior.
CHAIN_PRIOR_WEIGHT = 2_000


def forecast_store_revenue(star: Tables, holdout_days: int = 28) -> DataFrame:
    """Return actual and forecast revenue per holdout day for each store with earlier sales.

    The forecast is recent daily transactions * weekday factor * revenue per transaction. Using
    transaction counts stops an outlier, such as a catering order, from being treated as a trend.
    For small stores, weekday factors and revenue per transaction shrink towards the chain average.
    """
    daily_sales = checkpoint(
        star["fct_orders"]
        .groupBy("store_id", "date_day")
        .agg(count("*").alias("sales"), money_total("order_revenue").alias("revenue"))
    )
    history = daily_sales.withColumn(
        "age", days_before_holdout(daily_sales, holdout_days)
    ).filter("age > 0")
    last_day = daily_sales.agg(F.max("date_day")).scalar()
    forecasts = (
        _estimate_weekday_revenue(history)
        .withColumn("days_left", explode(sequence(lit(0), lit(holdout_days - 1))))
        .withColumn("date_day", date_sub(last_day, "days_left"))
    )
    return forecasts.join(daily_sales, ["store_id", "date_day"], "left").select(
        "store_id",
        "date_day",
        coalesce("revenue", lit(0)).alias("actual_revenue"),
        element_at("by_weekday", times.iso_weekday("date_day")).alias(
            "forecast_revenue"
        ),
    )


def _estimate_weekday_revenue(history: DataFrame) -> DataFrame:
    """Estimate each store's revenue for Monday to Sunday as the array column ``by_weekday``."""
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    sales = col("sales")
    weekday = times.iso_weekday("date_day")
    totals = struct(
        F.sum(sales).alias("sales"),
        F.sum("revenue").cast("double").alias("revenue"),
        *(
            F.sum(when(weekday == d, sales).otherwise(0)).alias(f"on_{d}")
            for d in range(1, 8)
        ),
    )
    # Days without sales have no row, so compute the total weight as a geometric series.
    total_weight = (1 - F.pow(lit(decay), F.max("age"))) / (1 - decay)
    avg_daily_transactions = (
        F.sum(sales * F.pow(lit(decay), col("age") - 1)) / total_weight
    )
    store_stats = (
        history.groupBy("store_id")
        .agg(totals.alias("own"), avg_daily_transactions.alias("footfall"))
        .withColumn("chain", history.agg(totals).scalar())
    )

    def estimate_per_sale(field: str) -> Column:
        store_totals = col("own")
        chain_totals = col("chain")
        prior = CHAIN_PRIOR_WEIGHT * chain_totals[field] / chain_totals["sales"]
        return (store_totals[field] + prior) / (
            store_totals["sales"] + CHAIN_PRIOR_WEIGHT
        )

    weekly_revenue = 7 * col("footfall") * estimate_per_sale("revenue")
    by_weekday = array(
        *(weekly_revenue * estimate_per_sale(f"on_{d}") for d in range(1, 8))
    )
    return store_stats.select("store_id", by_weekday.alias("by_weekday"))
