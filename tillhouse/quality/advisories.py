"""Warning-level data quality checks for issues that do not invalidate the metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col

from tillhouse.functions.baskets import has_return
from tillhouse.models.silver import explode_basket_tokens, select_till_baskets
from tillhouse.schemas import UNKNOWN_ITEM, UNKNOWN_LABEL


def unlisted_items(silver_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return transaction IDs with item codes missing from the catalog, including unparsable ones."""
    return silver_lines.join(catalog, "item_code", "left_anti").select(
        "tx_id", "item_code"
    )


def unsplit_descriptions(catalog: DataFrame) -> DataFrame:
    """Return items in the ``Unknown`` category, excluding the placeholder item."""
    is_uncategorized = (col("item_category") == UNKNOWN_LABEL) & (
        col("item_code") != UNKNOWN_ITEM
    )
    return catalog.filter(is_uncategorized).select(
        "item_code", "item_category", "item_category_sub"
    )


def sold_and_returned(till: DataFrame) -> DataFrame:
    """Find item codes both sold and returned in one transaction, which net quantities hide.

    Baskets only need to be exploded for transaction IDs with a return in at least one row.
    """
    baskets = select_till_baskets(till)
    return_tx_ids = baskets.filter(has_return(col("items_sold"))).selectExpr(
        "tx_id AS returning"
    )
    candidate_baskets = baskets.join(
        return_tx_ids, col("tx_id").eqNullSafe(col("returning")), "left_semi"
    )
    nonzero_lines = explode_basket_tokens(candidate_baskets, ["tx_id"]).filter(
        col("quantity") != 0
    )
    is_return = col("quantity") < 0
    is_mixed = (bool_or(is_return) & bool_or(~is_return)).alias("is_mixed")
    return (
        nonzero_lines.groupBy("tx_id", "item_code")
        .agg(is_mixed)
        .filter("is_mixed")
        .drop("is_mixed")
    )
