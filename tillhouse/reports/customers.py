"""Customer reports: loyalty tiers, customer types, top customers and retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    coalesce,
    col,
    date_diff,
    desc,
    lit,
    months_between,
    struct,
    when,
)

from tillhouse.functions import times
from tillhouse.functions.numbers import ratio
from tillhouse.models.lineage import Tables
from tillhouse.operators.ranking import get_top_n, with_rank, with_exclusive_prefix_sum
from tillhouse.operators.rollups import roll_up
from tillhouse.operators.timeline import as_of_join
from tillhouse.reports.attributes import with_attributes
from tillhouse.reports.measures import (
    ORDER_MEASURES,
    is_identified,
    is_purchase,
    measure,
    aggregate_measure_components,
    with_order_components,
    subtotal,
    totals,
    with_percent_of_total,
)
from tillhouse.schemas import NO_TIER
from tillhouse.scratch import checkpoint

RFM_SCORES = 5


def tier_performance(star: Tables) -> DataFrame:
    """Return net revenue and average order value per current tier."""
    return measure(star, ["net_revenue", "average_order_value"], by=["tier"])


def orders_by_customer_type(star: Tables) -> DataFrame:
    """Return order count and share for members, inferred customers, guests and unknown contacts."""
    return with_percent_of_total(
        measure(star, ["orders"], by=["customer_type"]), "orders", "order_share_pct"
    )


def tier_breakdown(star: Tables) -> DataFrame:
    """Return the order measures per tier and customer type, with subtotals and a grand total."""
    grouping_sets = {"type": ["tier", "customer_type"], "tier": ["tier"], "total": []}
    components_df = aggregate_measure_components(
        star, ORDER_MEASURES, by=grouping_sets["type"]
    )
    return roll_up(components_df, "row_level", grouping_sets, totals(*ORDER_MEASURES))


def top_customers(star: Tables, count: int = 5) -> DataFrame:
    """Return the top identified customers by net revenue, breaking ties by lowest customer ID."""
    spend_df = measure(star, ["net_revenue"], by=["customer_id"]).filter(
        is_identified()
    )
    top_df = get_top_n(
        spend_df, "spend_rank", [desc("net_revenue"), asc("customer_id")], count
    )
    attributes = ["full_name", "tier", "customer_type"]
    enriched_df = with_attributes(top_df, star, attributes)
    return enriched_df.select("customer_id", *attributes, "net_revenue", "spend_rank")


def signup_targets(star: Tables) -> DataFrame:
    """Rank identified non-member buyers by total spend within their most frequent store."""
    last_purchase = F.max(when(is_purchase(), col("sale_timestamp"))).alias(
        "last_purchase_at"
    )
    components_df = with_order_components(star["fct_orders"].filter(is_identified()))
    customers_df = (
        subtotal(components_df, "customer_id", "store_id", also=[last_purchase])
        .groupBy("customer_id")
        .agg(
            F.min(struct(-col("orders"), "store_id"))["store_id"].alias(
                "usual_store_id"
            ),
            *totals("orders", "net_revenue"),
            F.max("last_purchase_at").alias("last_purchase_at"),
        )
    )
    members_df = star["dim_customer"].filter(col("customer_type") == "member")
    targets_df = customers_df.filter(col("orders") > 0).join(
        members_df, "customer_id", "left_anti"
    )
    sort_order = [desc("net_revenue"), asc("customer_id")]
    return with_rank(targets_df, "store_rank", sort_order, by=["usual_store_id"])


def revenue_by_tier_at_sale(star: Tables, tier_observations_df: DataFrame) -> DataFrame:
    """Return the order measures by tier at the time of sale and current tier."""
    history_df = tier_observations_df.withColumnsRenamed(
        {"cust_email": "customer_id", "updated_at": "sale_timestamp"}
    )
    sales_df = star["fct_orders"].select(
        "customer_id", "sale_timestamp", "order_revenue", "is_return_order"
    )
    joined_df = as_of_join(
        checkpoint(sales_df),
        checkpoint(history_df.filter(is_identified())),
        ["customer_id"],
        "sale_timestamp",
        match="held",
    )
    tier_at_sale = coalesce("held.tier", lit(NO_TIER)).alias("tier_at_sale")
    return (
        with_attributes(
            subtotal(with_order_components(joined_df), "customer_id", tier_at_sale),
            star,
            ["tier"],
        )
        .groupBy("tier_at_sale", col("tier").alias("current_tier"))
        .agg(*totals(*ORDER_MEASURES))
    )


def customer_activity(star: Tables) -> DataFrame:
    """Return recency, order count and net revenue for each identified customer with a purchase.

    Recency is measured from the latest transaction date across all customers.
    """
    date_aggregates = [
        F.max("date_day").alias("last_seen"),
        F.max(when(is_purchase(), col("date_day"))).alias("last_purchase"),
    ]
    customers_df = checkpoint(
        subtotal(
            with_order_components(star["fct_orders"]),
            "customer_id",
            also=date_aggregates,
        )
    )
    recency = date_diff(customers_df.agg(F.max("last_seen")).scalar(), "last_purchase")
    buyers_df = customers_df.filter(is_identified() & (col("orders") > 0))
    return buyers_df.select(
        "customer_id", recency.alias("recency_days"), "orders", "net_revenue"
    )


def customer_rfm(star: Tables) -> DataFrame:
    """Score recency, frequency and spend from 1 to 5, by the share of customers ranked lower.

    Only the minimum threshold for each score is needed. Deriving the thresholds from value counts
    avoids sorting customers or joining on a skewed value that a third of them may share.
    """
    customers_df = customer_activity(star)
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("orders"),
        "spend_score": col("net_revenue"),
    }
    unpivoted_df = customers_df.withColumns(metrics).unpivot(
        [], list(metrics), "scale", "merit"
    )
    counts_df = unpivoted_df.groupBy("scale", "merit").count()
    ranked_df = with_exclusive_prefix_sum(
        counts_df, "worse", col("count"), [asc("merit")], by=["scale"]
    )
    customer_count = customers_df.agg(F.count("*")).scalar()
    band = call_function("div", RFM_SCORES * col("worse"), customer_count).alias("band")
    thresholds = (
        ranked_df.select("*", band)
        .groupBy("scale", "band")
        .agg(F.min("merit"))
        .collect()
    )

    def build_score(name: str) -> Column:
        score = lit(1)
        for metric_name, band_index, threshold in sorted(thresholds):
            if metric_name == name:
                score = when(metrics[name] >= threshold, band_index + 1).otherwise(
                    score
                )
        return score

    return customers_df.withColumns({name: build_score(name) for name in metrics})


def cohort_retention(star: Tables) -> DataFrame:
    """Return monthly retention by first-purchase cohort and customer type."""
    purchases_df = with_order_components(
        star["fct_orders"].filter(is_purchase() & is_identified())
    )
    month = col("month")
    cohort = col("cohort_month")
    monthly_df = subtotal(
        purchases_df, "customer_id", times.month_start("date_day").alias("month")
    )
    active_df = (
        with_attributes(monthly_df, star, ["customer_type"])
        .withColumn(
            "cohort_month", F.min(month).over(Window.partitionBy("customer_id"))
        )
        .withColumn("months_since", months_between(month, cohort).cast("int"))
        .groupBy(cohort, "customer_type", "months_since")
        .agg(F.count("*").alias("active_customers"), *totals("purchase_revenue"))
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(
        Window.partitionBy(cohort, "customer_type")
    )
    return active_df.select(
        cohort,
        "customer_type",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "purchase_revenue",
        ratio(col("active_customers"), cohort_size).alias("retention"),
    )
