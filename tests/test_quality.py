"""Test that data quality checks pass on a clean warehouse and detect the defects they target."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.support import feeds, make_loyalty_record, make_sale
from tillhouse.models.lineage import WAREHOUSE_MODELS, PlannedWarehouse
from tillhouse.operators.frames import get_schema_ddl, create_literal_df
from tillhouse.quality import rules
from tillhouse.quality.checks import NotNull, run_checks, count_by_status
from tillhouse.quality.suite import WAREHOUSE_CHECKS, get_checks_by_name
from tillhouse.schemas import DIM_ITEM


@pytest.fixture(scope="module")
def clean(spark):
    sales = [
        make_sale("1", "1x TEA|2x BUN|1x POT", contact="a@mail.example"),
        make_sale("2", "-1x TEA"),
    ]
    tables = PlannedWarehouse(
        feeds(spark, sales, [make_loyalty_record("a@mail.example")])
    )
    return {
        name: create_literal_df(
            spark, tables[name].collect(), get_schema_ddl(tables[name])
        )
        for name in WAREHOUSE_MODELS
    }


def overwrite_column(column, value):
    return lambda df: df.withColumn(column, lit(value).cast(dict(df.dtypes)[column]))


def test_suite_has_65_distinct_checks():
    counts_by_type = Counter(
        check.name if check.column_name else "other" for check in WAREHOUSE_CHECKS
    )
    assert counts_by_type == Counter(
        not_null=35, unique=9, accepted_values=4, relationships=9, other=8
    )
    assert len({(c.table, c.name, c.column_name) for c in WAREHOUSE_CHECKS}) == 65


def test_clean_warehouse_passes_all_checks(spark, clean):
    results = run_checks(spark, clean, WAREHOUSE_CHECKS)
    assert count_by_status(results) == {"pass": 65, "warn": 0, "error": 0}


@pytest.mark.parametrize(
    ("check", "table", "damage", "failures", "status"),
    [
        ("not_null", "fct_orders", overwrite_column("store_id", None), 2, "error"),
        ("unique", "fct_order_items", lambda df: df.union(df).union(df), 4, "error"),
        (
            "accepted_values",
            "dim_customer",
            overwrite_column("tier", "gold"),
            1,
            "error",
        ),
        (
            "relationships",
            "fct_order_items",
            overwrite_column("item_code", "GONE"),
            4,
            "error",
        ),
        (
            "check_fraction_sums",
            "fct_order_items",
            overwrite_column("order_fraction", 1),
            1,
            "error",
        ),
        (
            "check_members_latest",
            "dim_customer",
            overwrite_column("updated_at", "2020-01-01"),
            1,
            "error",
        ),
        (
            "check_members_latest",
            "stg_customers",
            overwrite_column("cust_email", "b@b.example"),
            2,
            "error",
        ),
        (
            "reconcile_order_count",
            "fct_orders",
            lambda df: df.filter("tx_id = '1'"),
            1,
            "error",
        ),
        (
            "reconcile_quantity",
            "fct_order_items",
            overwrite_column("quantity", None),
            1,
            "error",
        ),
        (
            "reconcile_revenue",
            "stg_catalog",
            overwrite_column("unit_price", 1),
            1,
            "error",
        ),
        (
            "warn_unknown_items",
            "stg_catalog",
            overwrite_column("item_code", "TEA"),
            2,
            "warn",
        ),
        (
            "warn_unsplit_descriptions",
            "stg_catalog",
            overwrite_column("item_category", "Unknown"),
            3,
            "warn",
        ),
        (
            "warn_sale_and_return",
            "brz_pos_system",
            overwrite_column("items_sold", "2x A|-1x a"),
            2,
            "warn",
        ),
    ],
)
def test_check_detects_injected_defect(
    spark, clean, check, table, damage, failures, status
):
    results = run_checks(
        spark, {**clean, table: damage(clean[table])}, get_checks_by_name(check)
    )
    assert [(r.failures, r.status) for r in results if r.failures] == [
        (failures, status)
    ]


def test_check_returns_violating_rows(clean):
    invalid_tables = {
        "stg_customers": overwrite_column("tier", None)(clean["stg_customers"])
    }
    (row,) = NotNull("stg_customers", "tier").violations(invalid_tables).collect()
    assert row.cust_email == "a@mail.example"


def test_share_sum_tolerance_is_inclusive(spark):
    shares = [
        ("edge", "1.0010"),
        *[("three", "0.3333")] * 3,
        *[("many", "0.0323")] * 31,
    ]
    rows = [(key, Decimal(share)) for key, share in shares]
    df = create_literal_df(spark, rows, "id string, share decimal(10,4)")
    assert rules.find_invalid_share_sums(df, "id", "share").collect() == [
        ("many", Decimal("1.0013"))
    ]
    assert rules.find_invalid_share_sums(df, "id", "share", Decimal("0.002")).isEmpty()


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        (lambda df: df, (True, True, 0, 0, True)),
        (lambda df: df.select(df.columns[::-1]), (False, True, 0, 0, False)),
        (lambda df: df.withColumn("unit_price", lit(1.5)), (True, False, 0, 0, False)),
        (lambda df: df.drop("item_code"), (False, False, 4, 0, False)),
        (overwrite_column("item_code", "SAME"), (True, True, 0, 1, False)),
    ],
)
def test_audit_table_validates_declared_schema_and_key(clean, change, expected):
    assert rules.audit_table(change(clean["dim_item"]), DIM_ITEM).first() == (
        "dim_item",
        *expected,
    )
