"""Run the warehouse's jobs, queries and reports from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import union_all
from tillhouse.plans import export, incremental, weekly
from tillhouse.plans.layers import query_warehouse
from tillhouse.plans.refresh import refresh_warehouse
from tillhouse.plans.star import apply_catalog, publish_star
from tillhouse.quality.checks import ERROR, outcomes_to_df
from tillhouse.quality.suite import check_feeds
from tillhouse.query_index import discover_queries
from tillhouse.reports.measures import LINE_MEASURES, ORDER_MEASURES, measure
from tillhouse.reports.slicing import Selection
from tillhouse.schemas import FEEDS
from tillhouse.session import build_session
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.vendor_files import read_vendor_files
from tillhouse.sources.warehouse import Warehouse

Command = Callable[[SparkSession, argparse.Namespace], int | None]

MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a data quality check found errors."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    return options.run(build_session(options.master), options) or 0


def _weekly(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load vendor CSV files, build and validate the warehouse, and export the star schema."""
    result = weekly.run_weekly_refresh(
        spark, options.inbox, options.warehouse, options.export, options.strict
    )
    _write_or_show(
        weekly.describe_weekly_refresh(spark, result, options.export), options
    )
    return int(result.has_errors)


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite loadable vendor CSV files to a new folder with a consistent column count."""
    reports = []
    for feed in FEEDS:
        files = read_vendor_files(
            spark, f"{options.inbox}/{feed.name}", feed, options.strict
        )
        files.write_repaired(f"{options.repaired}/{feed.name}")
        reports.append(files.report())
    _write_or_show(union_all(reports).orderBy("status", "file_name"), options)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Build and validate the warehouse from loaded feed tables."""
    result = refresh_warehouse(
        FeedFolder(spark, options.feeds), Warehouse(spark, options.warehouse)
    )
    _write_or_show(result.frame(spark), options)
    return int(result.has_errors)


def _check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run all data quality checks on loaded feed tables without publishing."""
    report = check_feeds(spark, FeedFolder(spark, options.feeds))
    _write_or_show(outcomes_to_df(spark, report.outcomes), options)
    return int(report.totals[ERROR] > 0)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Quarantine invalid feed rows and publish the star schema from the valid rows."""
    publish_star(FeedFolder(spark, options.feeds), Warehouse(spark, options.warehouse))


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge newly loaded till and loyalty rows into a published star schema."""
    feeds = FeedFolder(spark, options.feeds)
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.require_published()
    incremental.merge_delivery(
        warehouse, feeds["till_feed"], loyalty=feeds["loyalty_feed"]
    )


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove one day's till delivery from a published star schema."""
    incremental.withdraw_delivery(Warehouse(spark, options.warehouse), options.day)


def _reprice(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply a newly loaded catalog to all sales in a published star schema."""
    catalog = FeedFolder(spark, options.feeds)["catalog_feed"]
    apply_catalog(Warehouse(spark, options.warehouse), catalog)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL query against a stored warehouse."""
    _write_or_show(
        query_warehouse(spark, options.warehouse, options.statement), options
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a warehouse's Gold tables."""
    target = Warehouse(spark, options.export)
    export.export_gold(Warehouse(spark, options.warehouse), target, options.suffix)
    _write_or_show(export.describe_export(target), options)


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Materialise the dashboard tables from an export."""
    dashboard = Warehouse(spark, options.dashboard)
    export.refresh_dashboard(
        Warehouse(spark, options.export), dashboard, _build_selection(options)
    )
    _write_or_show(export.describe_dashboard(dashboard), options)


def _measure(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute measures over a stored star schema, grouped by any dimension columns."""
    star = Warehouse(spark, options.star)
    export.require_complete(star)
    report = measure(star, options.measures, options.by, _build_selection(options))
    _write_or_show(report.orderBy(*options.by) if options.by else report, options)


def _tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print each current table's layer and Parquet folders. Other tools should read an export."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.require_published()
    for name, table in sorted(warehouse.tables.items()):
        print(name, table.layer, *warehouse.paths(table), sep="\t")


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the listed queries on loaded feed tables."""
    _write_or_show(discover_queries()[options.name](spark, options.feeds), options)


def _build_selection(options: argparse.Namespace) -> Selection:
    filters = {column: values for column, *values in options.where}
    return Selection(options.first_day, options.last_day, filters)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler: Command, *folder_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for folder_arg in folder_args:
            subparser.add_argument(f"--{folder_arg}", required=True, metavar="FOLDER")
        return subparser

    def add_filter_args(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument("--first-day", type=date.fromisoformat)
        subparser.add_argument("--last-day", type=date.fromisoformat)
        subparser.add_argument(
            "--where",
            nargs="+",
            action="append",
            default=[],
            metavar=("COLUMN", "VALUE"),
        )

    def add_strict_flag(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--strict", action="store_true", help="stop at a file that is refused"
        )

    add_strict_flag(add_command("weekly", _weekly, "inbox", "warehouse", "export"))
    add_strict_flag(add_command("repair", _repair, "inbox", "repaired"))
    add_command("refresh", _refresh, "feeds", "warehouse")
    add_command("check", _check, "feeds")
    add_command("publish", _publish, "feeds", "warehouse")
    add_command("merge", _merge, "feeds", "warehouse")
    add_command("withdraw", _withdraw, "warehouse").add_argument(
        "day", type=date.fromisoformat
    )
    add_command("reprice", _reprice, "feeds", "warehouse")
    add_command("sql", _sql, "warehouse").add_argument("statement")
    export_parser = add_command("export", _export, "warehouse", "export")
    export_parser.add_argument(
        "--suffix", default="", help="ending of each folder, such as .parquet"
    )
    add_filter_args(add_command("dashboard", _dashboard, "export", "dashboard"))
    measure_parser = add_command("measure", _measure, "star")
    measure_parser.add_argument(
        "measures", nargs="+", choices=(*ORDER_MEASURES, *LINE_MEASURES)
    )
    measure_parser.add_argument("--by", nargs="+", default=[], metavar="COLUMN")
    add_filter_args(measure_parser)
    add_command("tables", _tables, "warehouse")
    add_command("query", _query, "feeds").add_argument(
        "name", choices=discover_queries(), metavar="NAME"
    )
    return parser
