"""End-to-end CLI tests, from ingesting synthetic vendor files to querying a measure."""

from decimal import Decimal

from tests.support import (
    SAMPLE_CATALOG,
    make_loyalty_record,
    make_sale,
    write_feed_folder,
    write_vendor_files,
)
from tillhouse.cli import main
from tillhouse.sources.warehouse import Warehouse


def run(command, *args, output=None, **paths):
    options = [
        token for name, path in paths.items() for token in (f"--{name}", str(path))
    ]
    return main(
        [*(["--output", str(output)] if output else []), command, *args, *options]
    )


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "daily_revenue: Net revenue and orders per day.\n" in capsys.readouterr().out


def test_weekly_load_exports_tables_for_measure_queries(spark, tmp_path, capsys):
    till = [
        make_sale("1", "2x TEA|1x BUN", contact="a@mail.example"),
        make_sale("2", "1x POT"),
    ]
    inbox = write_vendor_files(
        tmp_path / "inbox", till, [make_loyalty_record("a@mail.example")]
    )
    export_dir = tmp_path / "export"
    result_dir = tmp_path / "result"
    assert (
        run("weekly", inbox=inbox, warehouse=tmp_path / "warehouse", export=export_dir)
        == 0
    )
    assert run("tables", warehouse=export_dir) == 0
    assert f"fct_orders\tgold\t{export_dir}/" in capsys.readouterr().out

    measure_args = [
        "line_revenue",
        "--by",
        "item_code",
        "--where",
        "tier",
        "Gold",
        "Silver",
    ]
    assert run("measure", *measure_args, output=result_dir, star=export_dir) == 0
    assert dict(spark.read.parquet(str(result_dir)).collect()) == {
        "TEA": 4,
        "BUN": Decimal("3.50"),
    }


def test_commands_exit_with_status_one_when_checks_fail(spark, tmp_path):
    feed_dir = write_feed_folder(
        tmp_path / "feeds", till_feed=[make_sale(None)], catalog_feed=SAMPLE_CATALOG
    )
    assert run("refresh", feeds=feed_dir, warehouse=tmp_path / "warehouse") == 1
    assert run("check", feeds=feed_dir) == 1
    assert run("query", "dim_item", feeds=feed_dir) == 0


def test_star_schema_is_published_exported_and_filtered_for_dashboard(spark, tmp_path):
    till = [
        make_sale("1", "1x POT", "3/2/2026 9:00"),
        make_sale("2", "1x TEA", "3/3/2026 9:00"),
        make_sale(None),
    ]
    feed_dir = write_feed_folder(
        tmp_path / "feeds", till_feed=till, catalog_feed=SAMPLE_CATALOG
    )
    star_dir, export_dir, dashboard_dir = (
        tmp_path / name for name in ("star", "export", "dashboard")
    )
    assert run("publish", feeds=feed_dir, warehouse=star_dir) == 0
    assert run("export", warehouse=star_dir, export=export_dir) == 0
    assert (
        run(
            "dashboard",
            "--first-day",
            "2026-03-03",
            export=export_dir,
            dashboard=dashboard_dir,
        )
        == 0
    )
    assert Warehouse(spark, str(dashboard_dir))["kpi_overview"].collect() == [
        (2, 1, 2, 1, 0)
    ]


def test_repair_writes_vendor_files_to_new_directory(spark, tmp_path):
    inbox = write_vendor_files(tmp_path / "inbox", [make_sale("1")])
    repaired_dir = tmp_path / "repaired"
    assert run("repair", "--strict", inbox=inbox, repaired=repaired_dir) == 0
    (part_file,) = repaired_dir.glob("loyalty/file_name=week.csv/*/part-*")
    assert part_file.read_bytes() == b"cust_email,full_name,tier,updated_at\n"
