"""The warehouse's data quality suite, organized by table."""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillhouse.models.lineage import BUILT_TABLES, PlannedWarehouse, Tables
from tillhouse.operators.sizing import small_tasks
from tillhouse.quality import advisories, reconciliation
from tillhouse.quality.checks import (
    WARN,
    AcceptedValues,
    Assertion,
    Check,
    FractionSums,
    NotNull,
    CheckOutcome,
    Relationship,
    Unique,
    run_checks,
    count_by_status,
)
from tillhouse.schemas import CONTACT_TYPES, CUSTOMER_TYPES, DIM_ITEM, DIM_STORE, TIERS

log = logging.getLogger(__name__)

_DIMENSION_BY_KEY = {
    "date_day": "dim_date",
    "customer_id": "dim_customer",
    "store_id": "dim_store",
}


def _not_null_checks(table: str, *columns: str) -> list[Check]:
    return [NotNull(table, column) for column in columns]


def _foreign_key_checks(fact_table: str) -> list[Check]:
    relationships = [
        Relationship(fact_table, column, parent)
        for column, parent in _DIMENSION_BY_KEY.items()
    ]
    return [*_not_null_checks(fact_table, *_DIMENSION_BY_KEY), *relationships]


WAREHOUSE_CHECKS: tuple[Check, ...] = (
    # Silver
    Unique("stg_catalog", ("item_code",)),
    *_not_null_checks("stg_catalog", *DIM_ITEM.columns),
    Assertion(
        "stg_catalog",
        "warn_unsplit_descriptions",
        advisories.unsplit_descriptions,
        ("stg_catalog",),
        WARN,
    ),
    NotNull("stg_customers", "updated_at"),
    AcceptedValues("stg_customers", "tier", TIERS),
    Unique("stg_pos_orders", ("tx_id",)),
    *_not_null_checks("stg_pos_orders", "tx_id", "sale_timestamp", "store_id"),
    AcceptedValues("stg_pos_orders", "contact_type", CONTACT_TYPES),
    Unique("stg_pos_order_items", ("tx_id", "item_code")),
    *_not_null_checks("stg_pos_order_items", "tx_id", "item_code", "quantity"),
    Relationship("stg_pos_order_items", "tx_id", "stg_pos_orders"),
    Assertion(
        "stg_pos_order_items",
        "warn_unknown_items",
        advisories.unlisted_items,
        ("stg_pos_order_items", "stg_catalog"),
        WARN,
    ),
    Assertion(
        "stg_pos_order_items",
        "warn_sale_and_return",
        advisories.sold_and_returned,
        ("brz_pos_system",),
        WARN,
    ),
    # Dimensions
    Unique("dim_item", ("item_code",)),
    *_not_null_checks("dim_item", *DIM_ITEM.columns),
    Unique("dim_customer", ("customer_id",)),
    *_not_null_checks("dim_customer", "customer_id", "full_name", "tier"),
    AcceptedValues("dim_customer", "tier", TIERS),
    AcceptedValues("dim_customer", "customer_type", CUSTOMER_TYPES),
    Unique("dim_store", ("store_id",)),
    *_not_null_checks("dim_store", *DIM_STORE.columns),
    Unique("dim_date", ("date_day",)),
    NotNull("dim_date", "date_day"),
    # Facts
    Unique("fct_order_items", ("tx_id", "item_code")),
    *_not_null_checks(
        "fct_order_items",
        "tx_id",
        "item_code",
        "quantity",
        "unit_price",
        "line_revenue",
    ),
    *_foreign_key_checks("fct_order_items"),
    Relationship("fct_order_items", "item_code", "dim_item"),
    Relationship("fct_order_items", "tx_id", "fct_orders"),
    FractionSums("fct_order_items", "tx_id", "order_fraction"),
    Unique("fct_orders", ("tx_id",)),
    *_not_null_checks("fct_orders", "tx_id", "order_revenue"),
    *_foreign_key_checks("fct_orders"),
    # Reconciliation of Gold against upstream layers
    Assertion(
        "dim_customer",
        "check_members_latest",
        reconciliation.member_mismatches,
        ("stg_customers", "dim_customer"),
    ),
    Assertion(
        "fct_order_items",
        "reconcile_quantity",
        reconciliation.quantity_mismatch,
        ("brz_pos_system", "fct_order_items"),
    ),
    Assertion(
        "fct_orders",
        "reconcile_order_count",
        reconciliation.order_count_mismatch,
        ("brz_pos_system", "fct_orders"),
    ),
    Assertion(
        "fct_orders",
        "reconcile_revenue",
        reconciliation.revenue_mismatch,
        ("stg_pos_order_items", "stg_catalog", "fct_orders"),
    ),
)


def get_checks_by_name(name: str) -> list[Check]:
    """Return the warehouse checks matching a check type (e.g. ``unique``) or an assertion name."""
    return [check for check in WAREHOUSE_CHECKS if check.name == name]


@dataclass(frozen=True)
class QualityReport:
    """The outcome of each check, with counts by status in ``totals``."""

    outcomes: list[CheckOutcome]
    totals: dict[str, int]


def check_feeds(spark: SparkSession, feeds: Tables) -> QualityReport:
    """Build every table in scratch space and run every check. Nothing is skipped or published."""
    tables = PlannedWarehouse(feeds)
    with small_tasks(tables["brz_pos_system"]):
        outcomes = run_checks(
            spark, tables.store(spark, BUILT_TABLES), WAREHOUSE_CHECKS
        )
    report = QualityReport(outcomes, count_by_status(outcomes))
    log.info("checks by status: %s", report.totals)
    return report
