"""Test that task sizes stay bounded as data grows and that jobs avoid unnecessary shuffles and I/O."""

import re
from decimal import Decimal
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.support import (
    SAMPLE_CATALOG,
    to_multiset,
    make_feed_df,
    feeds,
    get_physical_plan,
    make_sale,
    write_feed_folder,
)
from tillhouse.models import gold, screening, silver
from tillhouse.models import queries as models
from tillhouse.models.lineage import PlannedStar, plan_warehouse
from tillhouse.operators import sizing, skew
from tillhouse.plans import export
from tillhouse.plans import queries as jobs
from tillhouse.quality import advisories
from tillhouse.quality import queries as quality
from tillhouse.reports.measures import measure
from tillhouse.schemas import GOLD
from tillhouse.scratch import written
from tillhouse.sources.warehouse import Warehouse

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SALES = [make_sale(f"T{n}", "1x TEA|2x BUN|1x NEW|1x OLD") for n in range(52)]


@pytest.fixture
def folder(tmp_path, monkeypatch):
    """Return a feed directory whose POS rows require 13 tasks."""
    monkeypatch.setattr(sizing, "MAX_TASK_ROWS", 4)
    return str(
        write_feed_folder(
            tmp_path / "feeds", till_feed=SALES, catalog_feed=SAMPLE_CATALOG
        )
    )


def test_sale_and_return_check_explodes_only_transactions_with_returns(spark):
    rows = [
        make_sale("A"),
        make_sale(" A", "1x BUN| -1x tea"),
        make_sale(None),
        make_sale(None, "-2x TEA"),
    ]
    pos_df = make_feed_df(
        spark, "till_feed", [*rows, make_sale("B"), make_sale("C", "-1x TEA")]
    )
    result_df = advisories.sold_and_returned(pos_df)
    assert re.search(
        r"Generate explode.*LeftSemi", get_physical_plan(result_df), re.DOTALL
    )
    assert to_multiset(result_df) == to_multiset([("A", "TEA"), (None, "TEA")])


def test_hot_key_is_partially_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_MIN_ROWS", 20)
    pos_df = make_feed_df(
        spark,
        "till_feed",
        [make_sale("A"), make_sale(None)] * 30 + [make_sale("B", "1x TEA|2x tea")],
    )
    lines_df = silver.stg_pos_order_items(pos_df)
    plan = get_physical_plan(lines_df)
    assert re.search(
        r"Exchange hashpartitioning\(tx_id#\d+, item_code.*\n.*partial_sum", plan
    )
    assert to_multiset(lines_df) == to_multiset(
        [("A", "TEA", 30), (None, "TEA", 30), ("B", "TEA", 3)]
    )


@pytest.mark.parametrize(
    ("query", "step"),
    [
        (jobs.gated_refresh, "plans.refresh.run_checks"),
        (quality.delivery_gate, "quality.deliveries.failure_counters"),
        (quality.quality_report, "quality.suite.run_checks"),
        (quality.check_order_totals, "quality.reconciliation.order_total_mismatches"),
        (quality.check_relationships, "quality.queries._listing"),
    ],
)
def test_checks_limit_task_size_and_restore_session_config(spark, folder, query, step):
    session = spark.newSession()
    session.conf.set(ADVISORY_PARTITION_SIZE_KEY, "1m")

    def get_config():
        return [
            session.conf.get(key)
            for key in (
                MAX_PARTITION_BYTES_KEY,
                ADVISORY_PARTITION_SIZE_KEY,
                SHUFFLE_PARTITIONS_KEY,
            )
        ]

    def raise_with_config(*_):
        raise InterruptedError(get_config())

    original_config = get_config()
    with mock.patch(f"tillhouse.{step}", raise_with_config), pytest.raises(
        InterruptedError
    ) as exc_info:
        query(session, folder)
    assert exc_info.value.args[0] == [str(sizing.MAX_TASK_BYTES), str(1 << 20), "13"]
    assert get_config() == original_config


def test_pos_validation_limits_task_size_and_parses_json_after_shuffle(spark, folder):
    validated_df = screening.screen_till_rows(
        spark.read.parquet(f"{folder}/till_feed.parquet")
    )
    post_shuffle, pre_shuffle = re.split(
        r"Exchange hashpartitioning\(key#\d+, 13\)", get_physical_plan(validated_df)
    )
    assert "$.store_id" in post_shuffle and "$.store_id" not in pre_shuffle
    assert validated_df.columns[-4:] == ["sold_at", "store", "key", "verdict"]


def test_stored_and_exported_tables_use_zstd_compression(spark, warehouse, tmp_path):
    draft = warehouse.draft()
    df = spark.range(0, 4, numPartitions=1)
    draft.replace("plain", df, GOLD)
    draft.replace("divided", df, GOLD, partition=df.id % 2)
    draft.publish()
    export.export_gold(warehouse, Warehouse(spark, str(tmp_path / "export")))
    row_groups = [
        pq.read_metadata(file).row_group(0) for file in tmp_path.rglob("*.parquet")
    ]
    assert {group.column(0).compression for group in row_groups} == {"ZSTD"}


def test_facts_are_range_partitioned_by_date_with_bounded_task_size(spark, folder):
    transactions_df = screening.get_valid_transactions(
        spark.read.parquet(f"{folder}/till_feed.parquet")
    )
    plan = get_physical_plan(gold.repartition_by_date(transactions_df))
    assert re.search(r"rangepartitioning\(date_day.*, 13\), REPARTITION_BY_NUM", plan)


def test_fractional_orders_look_up_order_type_only_for_return_lines(spark):
    star = PlannedStar(
        feeds(
            spark,
            [
                make_sale("A"),
                make_sale("B", "1x TEA|-1x BUN"),
                make_sale("C", "-1x TEA"),
            ],
        )
    )
    stored_facts = {
        name: written(star[name]) for name in ("fct_orders", "fct_order_items")
    }
    report_df = measure(stored_facts, ["fractional_orders"], by=["item_code"])
    assert re.search(
        r"LeftOuter.*Filter NOT \(is_return", get_physical_plan(report_df), re.DOTALL
    )
    assert dict(report_df.collect()) == {"TEA": 1.5, "BUN": 0.5}


def build_order_items_from_silver(spark, feed_dir):
    silver_tables = ["stg_pos_orders", "stg_pos_order_items"]
    return plan_warehouse(spark, feed_dir).store(spark, silver_tables)[
        "fct_order_items"
    ]


@pytest.fixture
def stuck_folder(tmp_path, monkeypatch):
    """Return a feed directory that requires 13 tasks and has two hot tx_id values: "S" and null."""
    monkeypatch.setattr(sizing, "MAX_TASK_ROWS", 9)
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_MIN_ROWS", 20)
    hot_key_sales = [make_sale("S", at=f"2026-03-02 09:00:0{n % 3}") for n in range(31)]
    sales = [*SALES, *hot_key_sales, *[make_sale(None, "1x NEW|2x OLD")] * 30]
    return str(
        write_feed_folder(
            tmp_path / "feeds", till_feed=sales, catalog_feed=SAMPLE_CATALOG
        )
    )


def find_shuffles_after_union(df):
    return re.findall(r"\bExchange .*", get_physical_plan(df).split("Union")[0])


def test_fraction_sum_check_avoids_extra_shuffle_with_hot_keys(spark, stuck_folder):
    invalid_sums_df = quality.check_fraction_sums(spark, stuck_folder)
    assert find_shuffles_after_union(invalid_sums_df) == []
    assert invalid_sums_df.collect() == [("S", Decimal("1.0013"))]


def test_order_items_are_repartitioned_after_large_catalog_join(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 3)
    plan = get_physical_plan(models.fct_order_items(spark, folder))
    shuffles = re.findall(r"Exchange hashpartitioning\(tx_id.*, (\d+)\), (\w+)", plan)
    assert shuffles == [("13", "REPARTITION_BY_NUM")] * 4
