"""Handing the star to the dashboard: the Parquet export, and the tables behind its pages."""

import uuid
from collections.abc import Callable
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillhouse.functions.numbers import money_total
from tillhouse.models.lineage import Tables
from tillhouse.operators.frames import union_all
from tillhouse.reports import customers, products, sales
from tillhouse.reports.slicing import Selection, slice_star
from tillhouse.schemas import GOLD, MONEY_TOTAL, REPORT
from tillhouse.session import map_concurrently
from tillhouse.sources.warehouse import (
    COMPRESSION,
    DEFAULT_PARTITION,
    StoredTable,
    Warehouse,
)

Report = Callable[[Tables], DataFrame]

_STAGED, _REPLACED = "_staged", "_replaced"

DASHBOARD_PAGES: dict[str, tuple[Report, ...]] = {
    "overview": (sales.kpi_overview, sales.revenue_by_store),
    "items": (products.category_mix, products.item_performance, products.top_items),
    "stores": (sales.store_orders_aov, sales.store_category_matrix),
    "daily": (sales.daily_revenue, sales.daily_store_revenue, sales.daily_summary),
    "customers": (
        customers.tier_performance,
        customers.orders_by_customer_type,
        customers.tier_breakdown,
        customers.top_customers,
    ),
}


def export_gold(warehouse: Warehouse, export: Warehouse, suffix: str = "") -> None:
    """Put each Gold table, types kept, in the plain Parquet folder ``<export>/<table><suffix>``.

    All tables are written aside first and then take their places by renaming, so a reader of such
    a folder never finds two exports in it. What they replace is kept under ``_replaced``. Only
    folders that an earlier export made are replaced; any other in the way is an error.
    """
    warehouse.require_published()
    places = {name: f"{name}{suffix}" for name in warehouse.names_in(GOLD)}
    if not places:
        raise LookupError(
            f"the warehouse at {warehouse.root.url} has no Gold table to export"
        )
    root = export.root
    own = set(export.notes.get("places", []))
    if foreign := set(root.child_names()).intersection(places.values()) - own:
        raise FileExistsError(
            f"{root.url} has {sorted(foreign)}, which no export has written"
        )

    version = export.version + 1
    run = f"{version:08d}-{uuid.uuid4().hex[:8]}"
    staged = root.child(f"{_STAGED}/{run}")

    def stage(name: str) -> StoredTable:
        warehouse[name].write.parquet(
            staged.child(places[name]).url, compression=COMPRESSION
        )
        return StoredTable(
            GOLD, warehouse.tables[name].ddl, {DEFAULT_PARTITION: [places[name]]}
        )

    tables = dict(
        zip(places, map_concurrently(export.spark, stage, places), strict=True)
    )
    export.publish(
        version, tables, {"places": sorted(own.union(places.values())), "run": run}
    )
    for place in places.values():
        if root.child(place).exists():
            root.child(place).move_to(root.child(f"{_REPLACED}/{run}/{place}"))
        staged.child(place).move_to(root.child(place))


def list_replaced_files(export: Warehouse, name: str) -> DataFrame:
    """The files that stood in a table's place until the latest export replaced them."""
    (place,) = export.tables[name].folders[DEFAULT_PARTITION]
    folder = export.root.child(f"{_REPLACED}/{export.notes['run']}/{place}")
    return export.spark.read.parquet(folder.url)


def require_complete(export: Warehouse) -> None:
    """Raise unless the folder holds tables, and no export has stopped while exchanging them."""
    export.require_published()
    run = export.notes.get("run")
    if run and export.root.child(f"{_STAGED}/{run}").child_names():
        raise RuntimeError(
            f"the last export to {export.root.url} is unfinished; run it again"
        )


def describe_export(export: Warehouse) -> DataFrame:
    """Each exported table in name order, with the rows and columns that its files really hold."""

    def describe(position: int, name: str) -> DataFrame:
        files = export.read_files(name)
        return files.agg(
            lit(name).alias("table_name"),
            lit(position).alias("export_order"),
            count("*").alias("row_count"),
            lit(",".join(files.columns)).alias("column_names"),
        )

    return union_all(
        describe(*entry) for entry in enumerate(export.names_in(GOLD), start=1)
    )


def refresh_dashboard(
    export: Warehouse, dashboard: Warehouse, selection: Selection | None = None
) -> None:
    """Replace all report tables together, each computed from the same version of the export."""
    require_complete(export)
    star = slice_star(export, selection) if selection else export
    draft = dashboard.draft()

    def store(report: Report) -> None:
        draft.replace(report.__name__, report(star), REPORT)

    map_concurrently(
        dashboard.spark, store, chain.from_iterable(DASHBOARD_PAGES.values())
    )
    draft.publish()


def describe_dashboard(dashboard: Warehouse) -> DataFrame:
    """Each stored report with its page, its rows and the sum of its revenue column, if any."""

    def describe(name: str, page: str) -> DataFrame:
        rows = dashboard[name]
        revenue = {"net_revenue", "line_revenue"}.intersection(rows.columns)
        control = money_total(revenue.pop()) if revenue else lit(None).cast(MONEY_TOTAL)
        return rows.agg(
            lit(name).alias("report"),
            lit(page).alias("page"),
            count("*").alias("row_count"),
            control.alias("control_total"),
        )

    return union_all(
        describe(report.__name__, page)
        for page, reports in DASHBOARD_PAGES.items()
        for report in reports
    )
