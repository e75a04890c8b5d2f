"""Report entry points that build the star schema from the accepted feed rows in a directory.

Each call plans the star again. To run many reports, publish the star once and pass the warehouse
to the report functions instead.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse import scratch
from tillhouse.models import history
from tillhouse.models.lineage import plan_star
from tillhouse.reports import customers, returns, sales, sketches, slicing, trends
from tillhouse.reports.measures import measure, with_percent_of_total

SPRING_BREAKFAST_REGULARS = slicing.Selection(
    first_day=date(2026, 3, 1),
    last_day=date(2026, 5, 31),
    values={
        "region": ["QA1", "QB2"],
        "customer_type": ["member", "inferred"],
        "item_category": ["Brews", "Bakes"],
    },
)


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline KPIs: net revenue, orders, average order value, units sold and returned."""
    return sales.kpi_overview(plan_star(spark, data_dir))


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue, order count and average order value per store."""
    return sales.store_scorecard(plan_star(spark, data_dir))


def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by net revenue."""
    return sales.revenue_by_store(plan_star(spark, data_dir))


def store_orders_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and average order value per store."""
    return sales.store_orders_aov(plan_star(spark, data_dir))


def store_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line revenue per store, pivoted by product category."""
    return sales.store_category_matrix(plan_star(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue and orders per day."""
    return sales.daily_revenue(plan_star(spark, data_dir))


def daily_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue per day and store."""
    return sales.daily_store_revenue(plan_star(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline KPIs per day, with a grand total row."""
    return sales.daily_summary(plan_star(spark, data_dir))


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order measures at the chain, region, city and store levels."""
    return sales.region_rollup(plan_star(spark, data_dir))


def measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of headline KPIs over week, store and customer type."""
    return sales.measure_cube(plan_star(spark, data_dir))


def return_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value lost to returns per store and category."""
    return returns.return_value(plan_star(spark, data_dir))


def hidden_return_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-item returns that are netted within a transaction and absent from other reports."""
    return returns.hidden_return_value(plan_star(spark, data_dir))


def returns_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's latest prior purchase of the item, if any."""
    return returns.match_returns_to_purchases(plan_star(spark, data_dir))


def tier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue and average order value per current loyalty tier."""
    return customers.tier_performance(plan_star(spark, data_dir))


def orders_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts for members, inferred customers, guests and unknown contacts."""
    return customers.orders_by_customer_type(plan_star(spark, data_dir))


def tier_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order measures per tier and customer type, with subtotals."""
    return customers.tier_breakdown(plan_star(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five identified customers by net revenue."""
    return customers.top_customers(plan_star(spark, data_dir))


def signup_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's identified buyers who have not joined the loyalty programme."""
    return customers.signup_targets(plan_star(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each identified buyer by recency, frequency and spend."""
    return customers.customer_rfm(plan_star(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention by first-purchase cohort and customer type."""
    return customers.cohort_retention(plan_star(spark, data_dir))


def store_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per store with rolling, month-to-date and week-on-week metrics."""
    return trends.store_revenue_trend(plan_star(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly sales per store and weekday, with peak hours flagged."""
    return trends.weekday_hour_profile(plan_star(spark, data_dir))


def store_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more consecutive days in which a store reported no sales."""
    return trends.store_sales_gaps(plan_star(spark, data_dir)["transactions"])


def slice_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Brews and Bakes order lines for identified customers in two regions in spring 2026."""
    star = slicing.slice_star(plan_star(spark, data_dir), SPRING_BREAKFAST_REGULARS)
    return star["fct_order_items"]


def revenue_by_tier_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order measures by tier at the time of sale and current tier."""
    star = plan_star(spark, data_dir)
    return customers.revenue_by_tier_at_sale(
        star, history.get_tier_observations(star["loyalty_feed"])
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers at four levels from one stored sketch per store and month."""
    sketches_df = sketches.build_customer_sketches(
        plan_star(spark, data_dir)["transactions"]
    )
    return sketches.estimate_distinct_customers(scratch.written(sketches_df))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per store."""
    return sketches.order_value_quantiles(plan_star(spark, data_dir))


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue per week."""
    return measure(plan_star(spark, data_dir), ["net_revenue"], by=["week_start_date"])


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count per weekday."""
    return measure(
        plan_star(spark, data_dir), ["orders"], by=["day_of_week", "day_name"]
    )


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average order value per customer type."""
    return measure(
        plan_star(spark, data_dir), ["average_order_value"], by=["customer_type"]
    )


def units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold per category and day."""
    return measure(
        plan_star(spark, data_dir), ["units_sold"], by=["item_category", "date_day"]
    )


def units_returned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units returned per store and item."""
    return measure(
        plan_star(spark, data_dir), ["units_returned"], by=["store_id", "item_code"]
    )


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line revenue per region and category."""
    return measure(
        plan_star(spark, data_dir), ["line_revenue"], by=["region", "item_category"]
    )


def fractional_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fractional orders per tier and category."""
    return measure(
        plan_star(spark, data_dir), ["fractional_orders"], by=["tier", "item_category"]
    )


def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's percentage of total line revenue."""
    categories_df = measure(
        plan_star(spark, data_dir), ["line_revenue"], by=["item_category"]
    )
    return with_percent_of_total(categories_df, "line_revenue", "revenue_share_pct")
