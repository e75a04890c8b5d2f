"""Test the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date

import pytest

from tests.support import get_physical_plan
from tillhouse.learning.recommendations import recommend_items
from tillhouse.models import gold, screening, silver
from tillhouse.models.lineage import BUILT_TABLES, plan_star, plan_warehouse
from tillhouse.plans.star import save_facts
from tillhouse.quality.checks import failure_counters
from tillhouse.quality.suite import WAREHOUSE_CHECKS
from tillhouse.reports import queries
from tillhouse.reports.measures import measure
from tillhouse.reports.slicing import Selection
from tillhouse.scratch import written


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def test_validated_facts_use_one_shuffle_and_no_python_udfs(spark, folder):
    star = plan_star(spark, folder)
    lines_df = gold.transaction_lines(star["transactions"], written(star["dim_item"]))
    plan = get_physical_plan(gold.transaction_orders(lines_df))
    assert len(re.findall(r"\bExchange ", plan)) == 1
    assert "partial_max" in plan
    assert "Python" not in plan


def test_filtering_valid_transactions_parses_json_once(spark, folder):
    valid_df = screening.get_valid_transactions(plan_star(spark, folder)["till_feed"])
    assert get_physical_plan(valid_df).count("$.store_id") == 1


def test_report_on_both_facts_scans_pos_feed_once(spark, folder):
    assert (
        get_physical_plan(queries.kpi_overview(spark, folder)).count(
            "FileScan parquet [tx_id"
        )
        == 1
    )


def test_date_dimension_scan_prunes_unused_columns(spark, folder):
    plan = get_physical_plan(plan_warehouse(spark, folder)["dim_date"])
    assert "ReadSchema: struct<sale_timestamp:string>" in plan


def test_loyalty_records_are_partially_deduplicated_before_shuffle(spark, folder):
    loyalty_df = silver.loyalty_records(plan_star(spark, folder)["loyalty_feed"])
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(silver.latest_records(loyalty_df)),
    )


def test_date_filter_is_pushed_down_to_stored_fact_scan(spark, folder):
    star = plan_star(spark, folder)
    stored_facts = {
        name: written(star[name]) for name in ("fct_orders", "fct_order_items")
    }
    report_df = measure(
        stored_facts, ["orders"], selection=Selection(first_day=date(2026, 3, 1))
    )
    assert "GreaterThanOrEqual(date_day,2026-03-01)" in get_physical_plan(report_df)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_feed_is_read_without_shuffle_at_each_scale(spark, data_root, scale):
    assert "Exchange" not in get_physical_plan(
        plan_star(spark, str(data_root / scale))["till_feed"]
    )


def test_unvalidated_facts_shuffle_headers_and_baskets_once_each(spark, data_root):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    tables = plan_warehouse(session, str(data_root / "sf0.1")).store(
        session, ["dim_item"]
    )
    plan = get_physical_plan(tables["fct_orders"])
    assert (
        len(re.findall(r"\bExchange ", plan))
        == plan.count("FileScan parquet [tx_id")
        == 2
    )


def test_save_facts_uses_one_shuffle_in_total(spark, folder):
    star = plan_star(spark, folder)
    shuffle_counts = {}

    def save_table(name, df):
        shuffle_counts[name] = len(re.findall(r"\bExchange ", get_physical_plan(df)))
        return written(df)

    save_facts(save_table, written(star["transactions"]), written(star["dim_item"]))
    assert shuffle_counts == {"fct_order_items": 1, "fct_orders": 0}


def test_check_suite_scans_order_items_three_times_and_shuffles_them_once(
    spark, folder
):
    tables = plan_warehouse(spark, folder).store(spark, BUILT_TABLES)
    marked_tables = {
        **tables,
        "fct_order_items": tables["fct_order_items"].filter("store_id != 'mark'"),
    }
    plans = [
        get_physical_plan(counter())
        for counter in failure_counters(marked_tables, WAREHOUSE_CHECKS)
    ]
    order_item_plans = [plan for plan in plans if "= mark)" in plan]
    assert len(plans) == 8
    assert len(re.findall(r"- Filter .*= mark\)", "".join(order_item_plans))) == 3
    shuffles = re.findall(
        r"Exchange hashpartitioning\((?!grouping#\d+, \d)", "".join(order_item_plans)
    )
    assert len(shuffles) == 1


def test_recommendations_are_never_partitioned_by_taste_column_alone(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_physical_plan(recommend_items(plan_star(session, folder)))
    assert re.search(r"hashpartitioning\(taste#\d+, place#", plan)
    assert not re.search(r"hashpartitioning\(taste#\d+, \d|Broadcast", plan)
