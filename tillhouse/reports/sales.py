"""Sales reports: revenue and orders overall, per store, per day and per region."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    get,
    lit,
    row_number,
    shiftright,
    when,
)

from tillhouse.functions import times
from tillhouse.functions.numbers import money_total, total
from tillhouse.models.lineage import Tables
from tillhouse.operators.rollups import roll_up
from tillhouse.reports import measures
from tillhouse.reports.attributes import with_attributes
from tillhouse.reports.measures import (
    HEADLINE_MEASURES,
    ORDER_MEASURES,
    measure,
    subtotal,
    totals,
)
from tillhouse.schemas import UNKNOWN_LABEL

PRODUCT_CATEGORIES = ("Brews", "Chillers", "Bakes", "Meals", "Beans", "Gear")


def kpi_overview(star: Tables) -> DataFrame:
    """Return the headline KPIs as a single row."""
    return measure(star, HEADLINE_MEASURES)


def store_scorecard(star: Tables) -> DataFrame:
    """Return net revenue, order count and average order value per store."""
    return measure(star, ORDER_MEASURES, by=["store_id"])


def revenue_by_store(star: Tables) -> DataFrame:
    """Rank stores by net revenue, breaking ties by lowest store ID."""
    stores_df = measure(star, ["net_revenue"], by=["store_id"])
    # An unpartitioned window is safe here: there is one row per store regardless of sales volume.
    rank_window = Window.orderBy(desc("net_revenue"), "store_id")
    return stores_df.withColumn("revenue_rank", row_number().over(rank_window))


def store_orders_aov(star: Tables) -> DataFrame:
    """Return order count and average order value per store."""
    return store_scorecard(star).drop("net_revenue")


def store_category_matrix(
    star: Tables, categories: Sequence[str] = PRODUCT_CATEGORIES
) -> DataFrame:
    """Pivot each store's line revenue by category, with columns for unknown and other categories."""
    category = col("item_category")
    conditions = {
        **{name.lower(): category == name for name in categories},
        "unknown_category": category == UNKNOWN_LABEL,
        "other_category": ~category.isin(*categories, UNKNOWN_LABEL),
    }
    components_df = measures.aggregate_measure_components(
        star, ["line_revenue"], by=["store_id", "item_category"]
    )
    return components_df.groupBy("store_id").agg(
        *(
            money_total(when(condition, col("line_revenue"))).alias(n)
            for n, condition in conditions.items()
        )
    )


def daily_revenue(star: Tables) -> DataFrame:
    """Return net revenue and order count for each day with a transaction."""
    return measure(star, ["net_revenue", "orders"], by=["date_day"])


def daily_store_metrics(star: Tables) -> DataFrame:
    """Return net revenue and order count for each day and store with a transaction."""
    return measure(star, ["net_revenue", "orders"], by=["date_day", "store_id"])


def daily_store_revenue(star: Tables) -> DataFrame:
    """Return net revenue per day and store."""
    return daily_store_metrics(star).drop("orders")


def daily_summary(star: Tables) -> DataFrame:
    """Return headline KPIs per day, plus a grand total row whose average is over all purchases."""
    components_df = measures.aggregate_measure_components(
        star, HEADLINE_MEASURES, by=["date_day"]
    )
    return roll_up(
        components_df,
        "is_total",
        {False: ["date_day"], True: []},
        totals(*HEADLINE_MEASURES),
    )


def region_rollup(star: Tables) -> DataFrame:
    """Return monthly order measures at the chain, region, city and store levels.

    Each sale is attributed to the location on its source till row, so ``star`` must include
    ``transactions``. A store with conflicting locations is split across them, not double-counted.
    """
    locations_df = star["transactions"].select("tx_id", "region", "city")
    hierarchy = ["month_start", "region", "city", "store_id"]
    orders_df = measures.with_order_components(star["fct_orders"]).join(
        locations_df, "tx_id"
    )
    components_df = subtotal(
        orders_df.withColumn("month_start", times.month_start("date_day")), *hierarchy
    )
    grouping_sets = {
        "chain": hierarchy[:1],
        "region": hierarchy[:2],
        "city": hierarchy[:3],
        "store": hierarchy,
    }
    report_df = roll_up(
        components_df, "geo_level", grouping_sets, totals(*ORDER_MEASURES)
    )
    return report_df.select("month_start", "geo_level", *hierarchy[1:], *ORDER_MEASURES)


def measure_cube(star: Tables) -> DataFrame:
    """Return a cube of headline KPIs and distinct customers over week, store and customer type.

    ``rolled_up`` is a bitmask of rolled-up columns: 4 for week, 2 for store, 1 for customer type.

    Distinct counts are not additive, and counting per level would shuffle every row eight times.
    Instead, one row per customer is flagged in each group at each level, and the flags are summed.
    """
    grouping_bits = {"week_start_date": 4, "store_id": 2, "customer_type": 1}
    week = times.week_start("date_day").alias("week_start_date")
    components_df = subtotal(
        measures.get_fact_components(star, HEADLINE_MEASURES),
        week,
        "store_id",
        "customer_id",
    )
    per_customer_df = with_attributes(
        components_df.repartition("customer_id"), star, ["customer_type"]
    )

    def is_first_customer_row(*columns: str) -> Column:
        window = Window.partitionBy("customer_id", *columns).orderBy(
            "week_start_date", "store_id"
        )
        return row_number().over(window) == 1

    # Ordered by ``rolled_up // 2``. Each customer has one type, so customer type needs no flag.
    flags = {
        "in_week_and_store": lit(True),
        "in_week": is_first_customer_row("week_start_date"),
        "in_store": is_first_customer_row("store_id"),
        "in_all": is_first_customer_row(),
    }
    is_identified = measures.is_identified()
    flagged_df = per_customer_df.withColumns(
        {name: flag & is_identified for name, flag in flags.items()}
    )
    subtotals_df = subtotal(
        flagged_df, *grouping_bits, also=[count_if(name).alias(name) for name in flags]
    )
    grouping_sets = {
        sum(
            bit for column, bit in grouping_bits.items() if column not in group_cols
        ): group_cols
        for size in range(len(grouping_bits) + 1)
        for group_cols in combinations(grouping_bits, size)
    }
    customer_counts = array(*(total(name) for name in flags)).alias("customers")
    cube_df = roll_up(
        subtotals_df,
        "rolled_up",
        grouping_sets,
        [*totals(*HEADLINE_MEASURES), customer_counts],
    )
    return cube_df.withColumn("customers", get("customers", shiftright("rolled_up", 1)))
