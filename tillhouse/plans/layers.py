"""Build the warehouse without data quality checks, and query a stored warehouse with SQL."""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.lineage import WAREHOUSE_MODELS, PlannedWarehouse, Tables
from tillhouse.schemas import FEEDS, GOLD, RAW, STAR_TABLES
from tillhouse.session import map_concurrently
from tillhouse.sources.warehouse import Warehouse

_RAW_FEEDS = tuple(f"{feed.name}_feed" for feed in FEEDS)

# Matches qualified names. Comments and string literals match first so their contents are skipped.
_QUALIFIED_NAME_PATTERN = re.compile(
    r"""--[^\n]* | /\*.*?\*/ | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*"
    | (?<![\w.`]) `?(?P<layer>\w+)`? \s*\.\s* `?(?P<name>\w+)`?""",
    re.DOTALL | re.VERBOSE,
)


def build_layers(feeds: Tables, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Atomically overwrite the raw feeds and Gold tables, then register and return all models.

    Bronze and Silver remain views, recomputed from the stored feeds on every read.
    """
    spark, draft = warehouse.spark, warehouse.draft()
    raw_dfs = map_concurrently(
        spark, lambda name: draft.replace(name, feeds[name], RAW), _RAW_FEEDS
    )
    tables = PlannedWarehouse(dict(zip(_RAW_FEEDS, raw_dfs, strict=True)))
    tables.store(spark, STAR_TABLES, partial(draft.replace, layer=GOLD))
    draft.publish()
    models = {name: tables[name] for name in WAREHOUSE_MODELS}
    register_views(models)
    return models


def register_views(tables: Tables) -> None:
    """Register temp views. Prefixes mark the layer: brz (Bronze), stg (Silver), dim/fct (Gold)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def query_warehouse(spark: SparkSession, warehouse_dir: str, sql: str) -> DataFrame:
    """Run a Spark SQL query against a published warehouse without rebuilding it.

    Table names may be qualified with their layer, as in ``gold.fct_orders``. The tables are
    registered as session temp views, so no catalog or metastore is modified.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.require_published()
    layers = {name: table.layer for name, table in warehouse.tables.items()}
    if all(name in warehouse for name in _RAW_FEEDS):
        layers |= {name: model.layer for name, model in WAREHOUSE_MODELS.items()}
    tables = PlannedWarehouse(warehouse)
    register_views({name: tables[name] for name in layers})

    def resolve_view_name(match: re.Match) -> str:
        layer, name = map(str.lower, match.groups(""))
        return name if layers.get(name) == layer else match[0]

    return spark.sql(_QUALIFIED_NAME_PATTERN.sub(resolve_view_name, sql))
