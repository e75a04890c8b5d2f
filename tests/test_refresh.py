"""End-to-end batch job tests on synthetic sales: quality gates, resumed runs, exports and the weekly refresh."""

from decimal import Decimal
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    SAMPLE_CATALOG,
    to_multiset,
    feeds,
    make_loyalty_record,
    make_sale,
    store,
    write_vendor_files,
)
from tillhouse.models.lineage import BUILT_TABLES, WAREHOUSE_MODELS
from tillhouse.plans import export, star, weekly
from tillhouse.plans.layers import build_layers, query_warehouse
from tillhouse.plans.refresh import RefreshError, refresh_warehouse
from tillhouse.schemas import GOLD, SILVER, STAR_TABLES
from tillhouse.sources.filesystem import Location
from tillhouse.sources.warehouse import Warehouse

SALES = [
    make_sale("1", "2x TEA|1x BUN", contact="a@mail.example"),
    make_sale("2", "1x NEW"),
]
MEMBERS = [make_loyalty_record("a@mail.example")]


def get_non_passing_tables(run):
    return {
        name: result.status
        for name, result in run.tables.items()
        if result.status != "passed"
    }


def test_errors_block_downstream_tables_until_resumed_with_valid_data(spark, warehouse):
    initial_run = refresh_warehouse(feeds(spark, SALES, MEMBERS), warehouse)
    initial_run.raise_for_errors()
    assert len(initial_run.outcomes) == 65
    assert initial_run.tables["stg_pos_order_items"].warnings == 1

    catalog = [*SAMPLE_CATALOG, ("JAM", "Bakes - Jam", "1")]
    invalid_feeds = feeds(
        spark,
        [*SALES, make_sale("3"), make_sale("4", at="02.03.2026 09:00")],
        MEMBERS,
        catalog,
    )
    failed_run = refresh_warehouse(invalid_feeds, warehouse)
    expected_skipped = dict.fromkeys(set(STAR_TABLES) - {"dim_item"}, "skipped")
    assert get_non_passing_tables(failed_run) == {
        "stg_pos_orders": "failed",
        **expected_skipped,
    }
    with pytest.raises(RefreshError, match="stg_pos_orders failed"):
        failed_run.raise_for_errors()

    reopened = Warehouse(spark, warehouse.root.url)
    assert [
        reopened[t].count() for t in ("dim_item", "stg_pos_orders", "fct_orders")
    ] == [5, 2, 2]
    refresh_log_df = reopened["refresh_log"].filter("version = 2").drop("version")
    assert to_multiset(refresh_log_df) == to_multiset(failed_run.frame(spark))
    errors_df = (
        reopened["check_log"]
        .filter("status = 'error'")
        .select("version", "column_name")
    )
    assert errors_df.collect() == [(2, "sale_timestamp")]

    resumed_run = refresh_warehouse(
        feeds(spark, [*SALES, make_sale("3")], MEMBERS, catalog), reopened
    )
    assert not resumed_run.has_errors
    assert resumed_run.reused == {"stg_catalog", "stg_customers", "dim_item"}
    assert reopened["fct_orders"].count() == 3


def test_checks_run_against_failed_tables_but_not_skipped_tables(spark, warehouse):
    sales = [*SALES, make_sale("3", where=store(city="Elsewhere"))]
    run = refresh_warehouse(
        feeds(spark, sales, [make_loyalty_record("a@mail.example", tier="Tin")]),
        warehouse,
    )
    expected = {
        "stg_customers": "failed",
        "dim_customer": "skipped",
        "dim_store": "failed",
    }
    assert get_non_passing_tables(run) == expected
    referenced_tables = {
        table for result in run.outcomes for table in result.check.reads[1:]
    }
    assert "dim_store" in referenced_tables and "dim_customer" not in referenced_tables
    assert set(BUILT_TABLES) - set(warehouse) == set(expected)
    session = spark.newSession()
    assert (
        query_warehouse(session, warehouse.root.url, "TABLE gold.fct_orders").count()
        == 3
    )
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        query_warehouse(session, warehouse.root.url, "TABLE gold.dim_store")


def test_build_layers_is_idempotent_and_exposes_all_models_to_sql(spark, warehouse):
    for _ in range(2):
        build_layers(feeds(spark, SALES, MEMBERS), warehouse)
    assert set(warehouse) & set(WAREHOUSE_MODELS) == set(STAR_TABLES)
    assert all(spark.catalog.tableExists(name) for name in WAREHOUSE_MODELS)
    revenue_query = (
        "SELECT sum(order_revenue) FROM fct_orders JOIN stg_pos_orders USING (tx_id)"
    )
    assert spark.sql(revenue_query).collect() == [(Decimal("7.50"),)]

    layer_qualified_query = """
        SELECT 'gold.fct_orders', sum(GOLD.fct_orders.order_revenue), count(items_sold) -- it's all
        FROM `gold`.`fct_orders`
        JOIN silver.stg_pos_orders USING (tx_id) JOIN bronze.brz_pos_system USING (tx_id)
    """
    result_df = query_warehouse(
        spark.newSession(), warehouse.root.url, layer_qualified_query
    )
    assert result_df.collect() == [("gold.fct_orders", Decimal("7.50"), 2)]
    with pytest.raises(FileNotFoundError):
        query_warehouse(spark, f"{warehouse.root.url}/nowhere", "SELECT 1")


def test_export_contains_only_gold_tables_and_preserves_rows_and_types(
    spark, warehouse, tmp_path
):
    star.publish_star(
        feeds(spark, [*SALES, make_sale("2", "1x NEW"), make_sale(None)], MEMBERS),
        warehouse,
    )
    quarantined_df = warehouse[star.QUARANTINED_TILL].select("tx_id", "verdict")
    assert to_multiset(quarantined_df) == to_multiset(
        [("2", "superseded"), (None, "missing_id")]
    )

    export_target = Warehouse(spark, str(tmp_path / "export"))
    for _ in range(2):
        export.export_gold(warehouse, export_target)
    assert set(export_target) == set(STAR_TABLES)
    for name, table_spec in STAR_TABLES.items():
        (table_dir,) = export_target.paths(export_target.tables[name])
        assert spark.read.parquet(table_dir).dtypes == list(table_spec.types.items())
        assert to_multiset(spark.read.parquet(table_dir)) == to_multiset(
            warehouse[name]
        )


def publish_gold(warehouse, row_count):
    draft = warehouse.draft()
    for name in ("dim_date", "fct_orders"):
        draft.replace(name, warehouse.spark.range(row_count), GOLD)
    draft.publish()


def test_export_overwrites_previous_export_at_same_paths(spark, warehouse, tmp_path):
    export_target = Warehouse(spark, str(tmp_path / "export"))
    publish_gold(warehouse, 3)
    export.export_gold(warehouse, export_target)
    (tmp_path / "export" / "notes.txt").write_text("mine")
    publish_gold(warehouse, 5)
    original_move_to = Location.move_to

    def fail_on_last_table(source, target):
        if target.url.endswith("export/fct_orders"):
            raise OSError("simulated stop")
        original_move_to(source, target)

    with mock.patch.object(Location, "move_to", fail_on_last_table), pytest.raises(
        OSError
    ):
        export.export_gold(warehouse, export_target)
    with pytest.raises(RuntimeError, match="unfinished"):
        export.require_complete(export_target)

    export.export_gold(warehouse, export_target)
    export.require_complete(export_target)
    assert [
        spark.read.parquet(f"{tmp_path}/export/{name}").count()
        for name in export_target
    ] == [5, 5]
    assert (tmp_path / "export" / "notes.txt").read_text() == "mine"


def test_export_does_not_overwrite_unmanaged_directories(spark, warehouse, tmp_path):
    (tmp_path / "export" / "fct_orders").mkdir(parents=True)
    publish_gold(warehouse, 1)
    with pytest.raises(FileExistsError, match="fct_orders"):
        export.export_gold(warehouse, Warehouse(spark, str(tmp_path / "export")))


def test_export_fails_without_gold_tables(spark, warehouse, tmp_path):
    export_target = Warehouse(spark, str(tmp_path / "export"))
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        export.export_gold(warehouse, export_target)
    draft = warehouse.draft()
    draft.replace("stg_catalog", spark.range(1), SILVER)
    draft.publish()
    with pytest.raises(LookupError, match="no Gold table"):
        export.export_gold(warehouse, export_target)


def test_failed_table_blocks_entire_export(spark, tmp_path):
    landing_dir = write_vendor_files(
        tmp_path / "inbox", [make_sale("1", at="noon")], MEMBERS
    )
    export_dir = str(tmp_path / "export")
    run = weekly.run_weekly_refresh(
        spark, str(landing_dir), str(tmp_path / "warehouse"), export_dir
    )
    summary_df = weekly.describe_weekly_refresh(spark, run, export_dir)
    assert set(summary_df.select("exported", "exported_revenue").collect()) == {
        (False, None)
    }
    assert not Warehouse(spark, export_dir)
