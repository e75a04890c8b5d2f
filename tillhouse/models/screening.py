"""Screen out rows that would fail the data quality checks, and deduplicate the rest by key.

A row is *valid* if it has no rejection reason (``fault``). Among the valid rows for a transaction
id or item code, exactly one is *accepted* and the rest are *superseded*. An invalid resend never
replaces a valid row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, trim, when

from tillhouse.functions import baskets, stores, text, times
from tillhouse.models import gold, silver
from tillhouse.operators.frames import with_columns_once
from tillhouse.operators.versions import first_per_key, flag_first
from tillhouse.schemas import CATALOG

ACCEPTED = "accepted"
SUPERSEDED = "superseded"

# Deduplication keeps the first version of a transaction, sorted descending by these raw columns.
TILL_VERSION_ORDER = (
    "delivered_on",
    "items_sold",
    "sale_timestamp",
    "customer_contact",
    "store_metadata",
    "tx_id",
)
# Deduplication keeps the first listing of an item code, sorted ascending by these cleaned columns.
LISTING_ORDER = ("unit_price", "item_category", "item_category_sub")


def inspect_till_rows(till: DataFrame) -> DataFrame:
    """Add the parsed ``sold_at`` and ``store``, and the first failed check, if any, as ``fault``."""
    parsed = with_columns_once(
        till,
        sold_at=times.parse_sale_time(col("sale_timestamp")),
        store=stores.parse_store(col("store_metadata")),
    )
    rejection_reason = (
        when(text.is_missing(trim("tx_id")), "missing_id")
        .when(col("sold_at").isNull(), "bad_time")
        .when(~stores.is_complete_store(col("store")), "bad_store")
        .when(~baskets.is_readable_basket(col("items_sold")), "bad_basket")
    )
    return parsed.withColumn("fault", rejection_reason)


def to_transactions(inspected: DataFrame) -> DataFrame:
    """Convert inspected rows to cleaned headers with dimension keys, basket and delivery date."""
    return _build_transactions(inspected, trim("tx_id"))


def get_valid_transactions(till: DataFrame) -> DataFrame:
    """Return all valid till rows as transactions, including resends."""
    return to_transactions(inspect_till_rows(till).filter(col("fault").isNull()))


def accepted_transactions(till: DataFrame, **aggregates: Column) -> DataFrame:
    """Deduplicate valid till rows to one accepted transaction per id.

    Versions are aggregated map-side before a single shuffle, which leaves the result partitioned
    by ``tx_id``. ``aggregates`` are computed over all valid rows for each id.
    """
    accepted_version = F.max(struct(*TILL_VERSION_ORDER, "sold_at", "store")).alias(
        "winner"
    )
    deduplicated = (
        inspect_till_rows(till)
        .filter(col("fault").isNull())
        .groupBy(trim("tx_id").alias("key"))
        .agg(
            accepted_version,
            *(column.alias(name) for name, column in aggregates.items())
        )
        .select("key", "winner.*", *aggregates)
    )
    return _build_transactions(deduplicated, col("key"), *aggregates)


def screen_till_rows(till: DataFrame) -> DataFrame:
    """Return every inspected till row with its cleaned id as ``key`` and its ``verdict``.

    ``verdict`` holds the rejection reason for invalid rows, and accepted or superseded otherwise.
    """
    keyed = till.withColumn("key", trim("tx_id"))
    order_by = [col(column).desc_nulls_last() for column in TILL_VERSION_ORDER]
    screened = _with_verdict(keyed, "key", order_by, inspect_till_rows)
    return screened.select(*screened.drop("key", "verdict").columns, "key", "verdict")


def accepted_listings(catalog: DataFrame) -> DataFrame:
    """Clean the catalog and deduplicate its valid rows to one accepted listing per item code."""
    valid_listings = silver.stg_catalog(catalog).filter(
        _listing_rejection_reason().isNull()
    )
    return first_per_key(
        valid_listings, ["item_code"], [col(column) for column in LISTING_ORDER]
    )


def screen_catalog_rows(catalog: DataFrame) -> DataFrame:
    """Return every cleaned catalog row with its ``raw`` values as a struct and its ``verdict``."""
    with_raw = catalog.withColumn("raw", struct(*CATALOG.columns))
    return _with_verdict(
        silver.stg_catalog(with_raw, keep=["raw"]),
        "item_code",
        [col(column) for column in LISTING_ORDER],
        lambda df: df.withColumn("fault", _listing_rejection_reason()),
    )


def _build_transactions(inspected: DataFrame, tx_id: Column, *keep: str) -> DataFrame:
    header_cols = silver.header_columns(col("sold_at"), col("store"))
    cleaned = inspected.select(
        tx_id.alias("tx_id"), *header_cols, "items_sold", "delivered_on", *keep
    )
    return gold.with_header_keys(cleaned)


def _listing_rejection_reason() -> Column:
    return (
        when(text.is_missing(col("item_code")), "missing_code")
        .when(col("item_category_sub").isNull(), "missing_description")
        .when(col("unit_price").isNull(), "bad_price")
    )


def _with_verdict(
    df: DataFrame,
    key: str,
    order_by: list[Column],
    validate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    flagged = flag_first(df, [key], order_by, "wins", col("fault").isNull(), validate)
    verdict = coalesce("fault", when(col("wins"), ACCEPTED).otherwise(SUPERSEDED))
    return flagged.withColumn("verdict", verdict).drop("fault", "wins")
