"""Store time series reports: revenue trends, sales gaps and peak hours.

Sales are aggregated per store and day before windowing, so the date range bounds partition size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    date_diff,
    date_sub,
    desc,
    hour,
    lag,
    lead,
    posexplode,
    row_number,
    sequence,
    when,
)

from tillhouse.functions import times
from tillhouse.functions.numbers import percent, ratio
from tillhouse.models.lineage import Tables
from tillhouse.reports.measures import with_order_components, totals
from tillhouse.reports.sales import daily_store_revenue
from tillhouse.schemas import MONEY_TOTAL
from tillhouse.scratch import checkpoint


def store_revenue_trend(star: Tables) -> DataFrame:
    """Return daily, rolling 7-day and month-to-date revenue per store, zero-filling missing days."""
    store_window = Window.partitionBy("store_id").orderBy("date_day")
    day = col("date_day")
    revenue = col("net_revenue")
    revenue_7d = col("revenue_7d")
    fill_dates = sequence(day, coalesce(date_sub(lead(day).over(store_window), 1), day))
    filled_df = (
        daily_store_revenue(star)
        .withColumn("stretch", fill_dates)
        .select(
            "store_id", revenue, posexplode("stretch").alias("days_after", "date_day")
        )
        .withColumn("net_revenue", when(col("days_after") == 0, revenue).otherwise(0))
    )
    month_window = Window.partitionBy("store_id", times.month_start(day)).orderBy(day)
    running_totals_df = filled_df.select(
        "store_id",
        day,
        revenue,
        F.sum(revenue)
        .over(store_window.rowsBetween(-6, 0))
        .cast(MONEY_TOTAL)
        .alias("revenue_7d"),
        F.sum(revenue).over(month_window).cast(MONEY_TOTAL).alias("revenue_mtd"),
    )
    previous_7d = lag(revenue_7d, 7).over(store_window)
    return running_totals_df.withColumn(
        "week_change_pct", percent(revenue_7d - previous_7d, F.abs(previous_7d))
    )


def store_sales_gaps(transactions_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Find each store's gaps of at least ``min_days`` consecutive days without a transaction.

    The search runs from the store's first transaction date to the latest date across all stores.
    A gap that reaches that date is open. ``transactions_df`` needs ``store_id`` and ``date_day``.
    """
    active_days_df = checkpoint(
        transactions_df.select("store_id", "date_day").distinct()
    )
    next_day = lead("date_day").over(Window.partitionBy("store_id").orderBy("date_day"))
    last_day = active_days_df.agg(F.max("date_day")).scalar()
    gap_end = coalesce(date_sub("next_day", 1), last_day)
    gaps_df = active_days_df.withColumn("next_day", next_day).select(
        "store_id",
        date_add("date_day", 1).alias("gap_start"),
        gap_end.alias("gap_end"),
        date_diff(gap_end, "date_day").alias("gap_days"),
        col("next_day").isNull().alias("is_open"),
    )
    return gaps_df.filter(col("gap_days") >= min_days)


def weekday_hour_profile(star: Tables) -> DataFrame:
    """Return orders and revenue per store, weekday and hour, flagging each weekday's peak hour."""
    time_cols = [
        times.iso_weekday("date_day").alias("day_of_week"),
        hour("sale_timestamp").alias("sale_hour"),
    ]
    components_df = with_order_components(star["fct_orders"])
    hourly_df = components_df.groupBy("store_id", *time_cols).agg(
        *totals("orders", "net_revenue")
    )
    weekday_counts_df = (
        star["dim_date"].groupBy("day_of_week").agg(count("*").alias("days"))
    )
    peak_window = Window.partitionBy("store_id", "day_of_week").orderBy(
        desc("orders"), "sale_hour"
    )
    return hourly_df.join(broadcast(weekday_counts_df), "day_of_week").select(
        *hourly_df.columns,
        ratio(col("orders"), col("days")).alias("orders_per_day"),
        (row_number().over(peak_window) == 1).alias("is_peak"),
    )
