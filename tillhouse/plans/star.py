"""Build and publish the reporting star schema from validated rows."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse.models import gold, screening
from tillhouse.models.lineage import PlannedStar, Tables, override_tables
from tillhouse.plans.daily_figures import (
    DAILY_FIGURES,
    restate_daily_figures,
    week_of_sale,
)
from tillhouse.schemas import ACCEPTED_TILL, DIM_ITEM, GOLD, QUARANTINE, SILVER
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Draft, Warehouse

QUARANTINED_TILL = "quarantined_till"
ACCEPTED_CATALOG = "accepted_catalog"
QUARANTINED_CATALOG = "quarantined_catalog"


def screen_till(draft: Draft, till: DataFrame) -> None:
    """Validate till rows and split them into ``accepted_till`` and ``quarantined_till``."""
    _write_accepted_and_quarantined(
        draft, screening.screen_till_rows(till), "key", ACCEPTED_TILL, QUARANTINED_TILL
    )


def screen_catalog(draft: Draft, catalog: DataFrame) -> None:
    """Validate catalog rows and split them into ``accepted_catalog`` and ``quarantined_catalog``."""
    validated_df = screening.screen_catalog_rows(catalog)
    _write_accepted_and_quarantined(
        draft, validated_df, "item_code", ACCEPTED_CATALOG, QUARANTINED_CATALOG
    )


def screen_feeds(draft: Draft, feeds: Tables) -> dict[str, DataFrame]:
    """Validate the till and catalog feeds, and return all three raw feeds without rejected rows."""
    till = feeds["till_feed"]
    run_concurrently(
        till.sparkSession,
        partial(screen_till, draft, till),
        partial(screen_catalog, draft, feeds["catalog_feed"]),
    )
    return {
        "catalog_feed": draft.read(ACCEPTED_CATALOG).select("raw.*"),
        "loyalty_feed": feeds["loyalty_feed"],
        "till_feed": draft.read(ACCEPTED_TILL).select(till.columns),
    }


def publish_star(feeds: Tables, warehouse: Warehouse) -> None:
    """Quarantine rejected rows and overwrite the six Gold tables in a single commit.

    Later deliveries can be merged into the result; see ``incremental``.
    """
    draft = warehouse.draft()
    screen_feeds(draft, feeds)
    transactions = screening.to_transactions(draft.read(ACCEPTED_TILL))
    star = PlannedStar(
        {"loyalty_feed": feeds["loyalty_feed"], "transactions": transactions}
    )

    def write_dimension(name: str) -> None:
        draft.replace(name, star[name], GOLD)

    dimension_jobs = [
        partial(write_dimension, name)
        for name in ("dim_customer", "dim_store", "dim_date")
    ]
    run_concurrently(
        warehouse.spark,
        lambda: _rebuild_facts(draft, _store_items(draft)),
        *dimension_jobs
    )
    draft.publish()


def apply_catalog(warehouse: Warehouse, catalog: DataFrame) -> None:
    """Replace a stored star schema's catalog and reprice all past sales in a single commit.

    The fact tables are rebuilt from the stored baskets, which retain the original item codes.
    The rebuild is skipped if the new catalog has the same codes and prices.
    """
    warehouse.require_published()
    draft = warehouse.draft()
    screen_catalog(draft, catalog)
    items = _store_items(draft)
    combined_items = items.unionByName(draft.published("dim_item", items))
    if (
        not combined_items.groupBy("item_code", "unit_price")
        .count()
        .filter("count = 1")
        .isEmpty()
    ):
        _rebuild_facts(draft, items)
    draft.publish()


def save_facts(
    write_table: Callable[[str, DataFrame], DataFrame],
    transactions: DataFrame,
    items: DataFrame,
    num_partitions: int | None = None,
) -> None:
    """Build both fact tables with one shuffle. ``write_table`` writes a table and reads it back."""
    # Repartition before exploding baskets into line items to shuffle less data.
    lines = gold.transaction_lines(
        gold.repartition_by_date(transactions, num_partitions), items
    )
    stored_lines = write_table(
        "fct_order_items", gold.with_order_totals_on_first_line(lines)
    )
    write_table("fct_orders", gold.extract_orders_from_first_lines(stored_lines))


def open_star(spark: SparkSession, warehouse_dir: str) -> Tables:
    """Load the tables written by ``publish_star``, plus the ``transactions`` some reports need."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.require_published()
    transactions = screening.to_transactions(warehouse[ACCEPTED_TILL])
    return override_tables(warehouse, {"transactions": transactions})


def get_orders_with_delivery_date(warehouse: Warehouse) -> DataFrame:
    """Return the stored orders, each with the delivery date of its accepted version."""
    deliveries = warehouse[ACCEPTED_TILL].select(
        col("key").alias("tx_id"), "delivered_on"
    )
    return warehouse["fct_orders"].join(deliveries, "tx_id")


def _store_items(draft: Draft) -> DataFrame:
    catalog_items = draft.read(ACCEPTED_CATALOG).select(DIM_ITEM.columns)
    return draft.replace("dim_item", gold.dim_item(catalog_items), GOLD)


def _rebuild_facts(draft: Draft, items: DataFrame) -> None:
    transactions = screening.to_transactions(draft.read(ACCEPTED_TILL))
    save_facts(
        partial(draft.replace, layer=GOLD, partition=week_of_sale()),
        transactions,
        items,
    )
    if DAILY_FIGURES in draft.warehouse:
        restate_daily_figures(draft)


def _write_accepted_and_quarantined(
    draft: Draft,
    validated_df: DataFrame,
    key: str,
    accepted_table: str,
    quarantine_table: str,
) -> None:
    target_table = when(col("verdict") == screening.ACCEPTED, accepted_table).otherwise(
        quarantine_table
    )
    draft.replace_several(
        {accepted_table: SILVER, quarantine_table: QUARANTINE},
        validated_df,
        target_table,
        [key],
    )
