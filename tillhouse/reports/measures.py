"""Dashboard measure definitions, shared by all groupings.

Each measure is built from additive *components*. Facts are pre-aggregated to the grain of their
foreign keys before joining dimensions, so skewed keys such as the guest customer or the busiest
store contribute only a few rows. The two facts are unioned, never joined, to avoid fan-out that
would count an order's revenue once per line.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, when

from tillhouse.functions.numbers import money_per, percent, total
from tillhouse.models import gold
from tillhouse.models.lineage import PlannedStar, Tables
from tillhouse.operators.frames import union_all
from tillhouse.reports.attributes import (
    DIMENSIONS,
    LOCATION_COLUMNS,
    find_dimension,
    get_sale_locations,
    with_attributes,
)
from tillhouse.reports.slicing import Selection, slice_star
from tillhouse.schemas import DIM_ITEM, FRACTION_TOTAL, MONEY_TOTAL, PLACEHOLDER_IDS
from tillhouse.scratch import checkpoint

ORDER_MEASURES = ("net_revenue", "orders", "average_order_value")
LINE_MEASURES = (
    "units_sold",
    "units_returned",
    "sold_value",
    "return_value",
    "line_revenue",
    "fractional_orders",
)
HEADLINE_MEASURES = (*ORDER_MEASURES, "units_sold", "units_returned")

_COMPONENT_TYPES = {
    "net_revenue": MONEY_TOTAL,
    "orders": "bigint",
    "purchase_revenue": MONEY_TOTAL,
    "units_sold": "bigint",
    "units_returned": "bigint",
    "sold_value": MONEY_TOTAL,
    "return_value": MONEY_TOTAL,
    "line_revenue": MONEY_TOTAL,
    "fractional_orders": FRACTION_TOTAL,
}


def is_purchase() -> Column:
    """True unless the transaction contains only returns."""
    return ~col("is_return_order")


def is_identified() -> Column:
    """True unless the customer is the guest or the unknown placeholder."""
    return ~col("customer_id").isin(*PLACEHOLDER_IDS)


def with_order_components(orders_df: DataFrame) -> DataFrame:
    """Add the order measure components to each transaction."""
    revenue = col("order_revenue")
    return orders_df.withColumns(
        {
            "net_revenue": revenue,
            "orders": is_purchase().cast("int"),
            "purchase_revenue": when(is_purchase(), revenue),
        }
    )


def with_line_components(lines_df: DataFrame) -> DataFrame:
    """Add the line measure components to each line. Returns are reported as positive values."""
    is_return = col("is_return")
    quantity = col("quantity")
    revenue = col("line_revenue")
    return lines_df.withColumns(
        {
            "units_sold": when(~is_return, quantity),
            "units_returned": when(is_return, -quantity.cast("bigint")),
            "sold_value": when(~is_return, revenue),
            "return_value": when(is_return, -revenue),
        }
    )


def totals(*names: str) -> list[Column]:
    """Build expressions that aggregate component columns into the named measures or components."""

    def sum_component(component: str) -> Column:
        return total(component, _COMPONENT_TYPES[component])

    def build_aggregate(name: str) -> Column:
        if name == "average_order_value":
            return money_per(sum_component("purchase_revenue"), sum_component("orders"))
        return sum_component(name)

    return [build_aggregate(name).alias(name) for name in names]


def subtotal(
    components_df: DataFrame, *by: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    """Sum the available component columns per group, and compute the aggregates in ``also``."""
    component_cols = [
        name for name in _COMPONENT_TYPES if name in components_df.columns
    ]
    return components_df.groupBy(*by).agg(*totals(*component_cols), *also)


def get_fact_components(star: Tables, names: Sequence[str]) -> DataFrame:
    """Return fact rows with their keys and the components needed for the named measures.

    A planned star derives its orders from its lines, so reading both would compute the lines twice.
    If both facts are needed, its line components are summed while grouping lines by transaction.
    """
    if unknown := set(names) - {*ORDER_MEASURES, *LINE_MEASURES}:
        raise ValueError(f"unknown measures: {sorted(unknown)}")
    line_measures = [name for name in names if name in LINE_MEASURES]
    if not line_measures:
        return with_order_components(star["fct_orders"])
    lines_df = with_line_components(star["fct_order_items"])
    if "fractional_orders" in names:
        lines_df = _with_fractional_orders(lines_df, star)
    if len(line_measures) == len(names):
        return lines_df
    if isinstance(star, PlannedStar):
        return with_order_components(
            gold.transaction_orders(lines_df, **{n: F.sum(n) for n in line_measures})
        )
    return union_all([with_order_components(star["fct_orders"]), lines_df])


def aggregate_measure_components(
    star: Tables, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate the components of the named measures and add the dimension columns in ``by``.

    Each sale is attributed to the city and region on its source till row.
    """
    _require_grain(names, by)
    location_cols = [
        name
        for name in by
        if name in LOCATION_COLUMNS and get_sale_locations(star) is not None
    ]
    by = [name for name in by if name not in location_cols]
    required_dimensions = [find_dimension(attribute) for attribute in by]
    dimensions = [
        dimension for dimension in DIMENSIONS if dimension in required_dimensions
    ]
    join_keys = [dimension.key[0] for dimension in dimensions]
    df = get_fact_components(star, names)
    df = subtotal(
        df.join(get_sale_locations(star), "tx_id") if location_cols else df,
        *join_keys,
        *location_cols,
    )
    for dimension, key in zip(dimensions, join_keys, strict=True):
        if attributes := [
            name for name in by if name in dimension.types and name != key
        ]:
            df = with_attributes(df, star, attributes)
    return df


def measure(
    star: Tables,
    names: Sequence[str],
    by: Sequence[str] = (),
    selection: Selection | None = None,
) -> DataFrame:
    """Compute the named measures by any dimension columns, optionally filtered by a selection.

    Groups without sales are omitted. If ``by`` is empty, the result always has one row.
    """
    if selection:
        _require_grain(names, selection.values_on(DIM_ITEM))
        star = slice_star(star, selection)
    return (
        aggregate_measure_components(star, names, by).groupBy(*by).agg(*totals(*names))
    )


def with_percent_of_total(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add each row's percentage of a column's total; null if the total is 0."""
    checkpointed_df = checkpoint(df)
    return checkpointed_df.withColumn(
        output_col,
        percent(col(value_col), checkpointed_df.agg(F.sum(value_col)).scalar()),
    )


def _require_grain(names: Sequence[str], attributes: Iterable[str]) -> None:
    if set(names) & set(ORDER_MEASURES) and set(attributes) & set(DIM_ITEM.columns):
        raise ValueError(
            "an order has no single item; use line_revenue and fractional_orders"
        )


def _with_fractional_orders(lines_df: DataFrame, star: Tables) -> DataFrame:
    """Add each line's share of its purchase; null for lines of return-only transactions."""
    if isinstance(star, PlannedStar):
        in_purchase = ~bool_and("is_return").over(
            Window.partitionBy(*gold.TRANSACTION_KEY)
        )
    else:
        # Non-purchases are rare, so they make a much smaller join input than purchases.
        non_purchases_df = star["fct_orders"].filter(~is_purchase().eqNullSafe(True))
        # A non-return line always belongs to a purchase, so it can skip the join.
        is_sale = col("is_return").eqNullSafe(False)
        return_lines_df = lines_df.filter(~is_sale).join(
            non_purchases_df.select("tx_id", "line_count"), "tx_id", "left"
        )
        lines_df = union_all([lines_df.filter(is_sale), return_lines_df])
        in_purchase = col("line_count").isNull()
    return lines_df.withColumn(
        "fractional_orders", when(in_purchase, col("order_fraction"))
    )
