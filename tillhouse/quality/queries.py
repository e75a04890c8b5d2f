"""Queries that run quality checks and diagnostics on a warehouse built from a feed directory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from tillhouse import scratch
from tillhouse.models import gold, silver
from tillhouse.models.lineage import PlannedWarehouse, plan_warehouse, override_tables
from tillhouse.operators.frames import union_all
from tillhouse.operators.sizing import small_tasks
from tillhouse.quality import deliveries, reconciliation, rules
from tillhouse.quality.checks import Check, outcomes_to_df, run_checks
from tillhouse.quality.suite import check_feeds, get_checks_by_name
from tillhouse.schemas import DIM_ITEM, FCT_ORDERS, STAR_TABLES, TIERS
from tillhouse.sources.feeds import (
    FeedFolder,
    get_latest_delivery_date,
    read_feed,
    split_by_delivery_date,
)

# Tables that are expensive to compute and have several downstream dependents.
_SHARED_TABLES = ("stg_pos_orders", "stg_pos_order_items", "fct_order_items")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full suite on a single build and return each check's failure count."""
    return outcomes_to_df(
        spark, check_feeds(spark, FeedFolder(spark, data_dir)).outcomes
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column."""
    tables = plan_warehouse(spark, data_dir).store(spark, _SHARED_TABLES)
    outcomes_df = outcomes_to_df(
        spark, run_checks(spark, tables, get_checks_by_name("not_null"))
    )
    return outcomes_df.select(
        "table_name", "column_name", col("failures").alias("null_rows")
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate key values found by each uniqueness check."""
    tables = plan_warehouse(spark, data_dir).store(spark, _SHARED_TABLES)
    return _listing("unique", "key_value", lambda check: check.violations(tables))


def check_unique_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (transaction, item) keys in ``fct_order_items``."""
    lines = plan_warehouse(spark, data_dir)["fct_order_items"]
    return rules.repeated_keys(lines, STAR_TABLES["fct_order_items"].key)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tiers, contact types and customer types that are not among the accepted values."""
    tables = plan_warehouse(spark, data_dir)
    return _listing(
        "accepted_values", "bad_value", lambda check: check.violations(tables)
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys with no match in the parent tables built before the latest delivery.

    Reports would drop these rows if the facts were refreshed without their parent tables.
    """
    feeds = FeedFolder(spark, data_dir)
    latest_date = get_latest_delivery_date(feeds["till_feed"])
    previous_tables = PlannedWarehouse(
        {
            "catalog_feed": feeds["catalog_feed"],
            "loyalty_feed": split_by_delivery_date(feeds["loyalty_feed"], latest_date)[
                0
            ],
            "till_feed": split_by_delivery_date(feeds["till_feed"], latest_date)[0],
        }
    )
    # A tx_id has an order if and only if it has a line item, so skip building the previous facts.
    parent_tables = override_tables(
        previous_tables, {"fct_orders": previous_tables["stg_pos_order_items"]}
    )
    current_tables = PlannedWarehouse(feeds)

    def find_orphans(check: Check) -> DataFrame:
        child, parent = check.reads
        return check.violations(
            {child: current_tables[child], parent: parent_tables[parent]}
        )

    with small_tasks(feeds["till_feed"]):
        current_tables.store(spark, ["fct_order_items", "fct_orders"])
        return scratch.written(_listing("relationships", "missing_value", find_orphans))


def check_table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the persisted Gold tables and two similar inputs against the star schema specs."""
    tables = plan_warehouse(spark, data_dir)
    scratch_dir = scratch.create_scratch_dir(spark, "audit")

    def round_trip_parquet(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{scratch_dir}/{name}")
        return spark.read.parquet(f"{scratch_dir}/{name}")

    tables.store(spark, [*STAR_TABLES, *_SHARED_TABLES], round_trip_parquet)
    table_specs = {
        **STAR_TABLES,
        "catalog_feed": DIM_ITEM,
        "stg_pos_orders": FCT_ORDERS,
    }
    return union_all(
        rules.audit_table(tables[name], spec).select(lit(name).alias("table_name"), "*")
        for name, spec in table_specs.items()
    )


def check_one_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emails that would have two ``is_latest`` rows if the latest delivery were appended."""
    loyalty = read_feed(spark, data_dir, "loyalty_feed")
    batches = split_by_delivery_date(loyalty, get_latest_delivery_date(loyalty))
    appended_df = union_all(silver.stg_customers(batch) for batch in batches)
    invalid_df = rules.find_invalid_flag_counts(appended_df, "cust_email", "is_latest")
    return invalid_df.withColumnsRenamed(
        {"flagged": "latest_records", "rows": "records"}
    )


def check_members_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare members built before the latest delivery with the current valid loyalty records."""
    loyalty = read_feed(spark, data_dir, "loyalty_feed")
    previous_df, _ = split_by_delivery_date(loyalty, get_latest_delivery_date(loyalty))
    members_df = gold.build_member_customers(
        silver.latest_records(silver.loyalty_records(previous_df))
    )
    is_valid = col("updated_at").isNotNull() & col("tier").isin(*TIERS)
    valid_df = silver.loyalty_records(loyalty).filter(is_valid)
    return reconciliation.member_mismatches(valid_df, members_df)


def reconcile_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row if the order count differs from the distinct raw transaction count."""
    return _run_assertion(spark, data_dir, "reconcile_order_count")


def reconcile_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row if total quantity differs between ``fct_order_items`` and the raw baskets."""
    return _run_assertion(spark, data_dir, "reconcile_quantity")


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row if ``fct_orders`` revenue differs from Silver quantities at catalog prices."""
    return _run_assertion(spark, data_dir, "reconcile_revenue")


def trace_reconciliation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that fail order, quantity or revenue reconciliation, with the cause."""
    tables = plan_warehouse(spark, data_dir).store(spark, _SHARED_TABLES)
    return reconciliation.find_gaps_by_transaction(tables)


def check_fraction_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose line item fractions do not sum to 1."""
    (check,) = get_checks_by_name("check_fraction_sums")
    tables = plan_warehouse(spark, data_dir)
    return tables.per_transaction(lambda lines: check.violations({check.table: lines}))


def check_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose revenue differs from the sum of their line items."""
    tables = plan_warehouse(spark, data_dir).store(spark, ["fct_order_items"])
    orders = tables["fct_orders"]
    lines = tables["fct_order_items"]
    with small_tasks(tables["till_feed"]):
        return scratch.written(reconciliation.order_total_mismatches(orders, lines))


def warn_unknown_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with item codes missing from the catalog."""
    return _run_assertion(spark, data_dir, "warn_unknown_items")


def warn_unsplit_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog items that defaulted to the ``Unknown`` category."""
    return _run_assertion(spark, data_dir, "warn_unsplit_descriptions")


def warn_sale_and_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that contain both a sale and a return of the same item."""
    return _run_assertion(spark, data_dir, "warn_sale_and_return")


def delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which Gold tables would be blocked by each weekly delivery's check failures."""
    feeds = FeedFolder(spark, data_dir)
    return deliveries.find_blocked_tables(
        feeds["catalog_revisions"], feeds["loyalty_feed"], feeds["till_feed"]
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per store, showing how long late-arriving data can change metrics."""
    return deliveries.lateness_by_store(read_feed(spark, data_dir, "till_feed"))


def store_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when and how often stores appeared with conflicting cities or regions."""
    return deliveries.find_conflicting_stores(read_feed(spark, data_dir, "till_feed"))


def unknown_code_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sold item codes missing from the catalog, each with its closest catalog match."""
    tables = plan_warehouse(spark, data_dir)
    return deliveries.find_unlisted_codes(tables["till_feed"], tables["stg_catalog"])


def _run_assertion(spark: SparkSession, data_dir: str, check_name: str) -> DataFrame:
    (check,) = get_checks_by_name(check_name)
    return check.violations(plan_warehouse(spark, data_dir))


def _listing(
    check_name: str, output_col: str, get_violations: Callable[[Check], DataFrame]
) -> DataFrame:
    """Union the violating values (as strings) and counts of all checks named ``check_name``."""

    def format_violations(check: Check) -> DataFrame:
        violations_df = get_violations(check)
        *value_cols, count_col = violations_df.columns
        return violations_df.select(
            *_label_columns(check),
            _concat_as_string(value_cols).alias(output_col),
            count_col,
        )

    return union_all(
        format_violations(check) for check in get_checks_by_name(check_name)
    )


def _label_columns(check: Check) -> tuple[Column, Column]:
    return lit(check.table).alias("table_name"), lit(check.column_name).alias(
        "column_name"
    )


def _concat_as_string(columns: list[str]) -> Column:
    return concat_ws("|", *(col(column).cast("string") for column in columns))
