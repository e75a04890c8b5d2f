"""Table lineage for the unscreened warehouse and the star schema built from screened rows."""

from collections import ChainMap
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import gold, screening, silver
from tillhouse.operators.frames import union_all
from tillhouse.schemas import BRONZE, FEEDS, GOLD, SILVER, Feed
from tillhouse.scratch import written
from tillhouse.session import map_concurrently
from tillhouse.sources.feeds import FeedFolder

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Model:
    """A table defined by its input tables and a transform that takes them in the same order."""

    name: str
    layer: str
    inputs: tuple[str, ...]
    transform: Callable[..., DataFrame]

    def build(self, tables: Tables) -> DataFrame:
        return self.transform(*(tables[name] for name in self.inputs))


def _index_by_name(*models: Model) -> dict[str, Model]:
    return {model.name: model for model in models}


def _make_bronze_model(feed: Feed) -> Model:
    source = f"{feed.name}_feed"
    return Model(
        feed.bronze_table, BRONZE, (source,), lambda df: df.select(*feed.columns)
    )


def _build_customers_from_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return gold.dim_customer(customers.filter("is_latest"), orders)


def _get_latest_records(loyalty: DataFrame) -> DataFrame:
    return silver.latest_records(silver.loyalty_records(loyalty))


WAREHOUSE_MODELS = _index_by_name(
    *(_make_bronze_model(feed) for feed in FEEDS),
    Model("stg_catalog", SILVER, ("brz_catalog",), silver.stg_catalog),
    Model("stg_customers", SILVER, ("brz_customers",), silver.stg_customers),
    Model("stg_pos_orders", SILVER, ("brz_pos_system",), silver.stg_pos_orders),
    Model(
        "stg_pos_order_items", SILVER, ("brz_pos_system",), silver.stg_pos_order_items
    ),
    Model("dim_item", GOLD, ("stg_catalog",), gold.dim_item),
    Model(
        "dim_customer",
        GOLD,
        ("stg_customers", "stg_pos_orders"),
        _build_customers_from_history,
    ),
    Model("dim_store", GOLD, ("stg_pos_orders",), gold.dim_store),
    Model("dim_date", GOLD, ("stg_pos_orders",), gold.dim_date),
    Model(
        "fct_order_items",
        GOLD,
        ("stg_pos_orders", "stg_pos_order_items", "dim_item"),
        gold.fct_order_items,
    ),
    Model("fct_orders", GOLD, ("fct_order_items",), gold.fct_orders),
)

# Build order for Silver and Gold. Tables within a stage don't depend on each other.
BUILD_STAGES = (
    ("stg_pos_order_items", "stg_pos_orders", "stg_customers", "stg_catalog"),
    ("dim_item",),
    ("fct_order_items", "dim_customer", "dim_store", "dim_date"),
    ("fct_orders",),
)
BUILT_TABLES = tuple(
    name for name, model in WAREHOUSE_MODELS.items() if model.layer != BRONZE
)

ACCEPTED_MODELS = _index_by_name(
    Model("listings", SILVER, ("catalog_feed",), screening.accepted_listings),
    Model("members", SILVER, ("loyalty_feed",), _get_latest_records),
    Model("transactions", SILVER, ("till_feed",), screening.accepted_transactions),
    Model("dim_item", GOLD, ("listings",), gold.dim_item),
    Model("dim_customer", GOLD, ("members", "transactions"), gold.dim_customer),
    Model("dim_store", GOLD, ("transactions",), gold.dim_store),
    Model("dim_date", GOLD, ("transactions",), gold.dim_date),
    Model(
        "fct_order_items", GOLD, ("transactions", "dim_item"), gold.transaction_lines
    ),
    Model("fct_orders", GOLD, ("fct_order_items",), gold.transaction_orders),
)


class DerivedTables(Mapping[str, DataFrame]):
    """A mapping of ``source_tables`` and their derived models, each planned on first access."""

    models: ClassVar[Mapping[str, Model]]

    def __init__(self, source_tables: Tables):
        self._given = ChainMap({}, source_tables)
        self._planned: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._planned:
            is_source = name in self._given
            self._planned[name] = self._given[name] if is_source else self._plan(name)
        return self._planned[name]

    def __contains__(self, name: object) -> bool:
        return name in self._given or name in self.models

    def __iter__(self) -> Iterator[str]:
        return iter(dict.fromkeys([*self._given, *self.models]))

    def __len__(self) -> int:
        return len({*self._given, *self.models})

    def _plan(self, name: str) -> DataFrame:
        return self.models[name].build(self)


class PlannedWarehouse(DerivedTables):
    """Bronze, Silver and Gold tables built from unscreened feeds, including invalid rows."""

    models = WAREHOUSE_MODELS

    def store(
        self,
        spark: SparkSession,
        names: Collection[str],
        save: Callable[[str, DataFrame], DataFrame] | None = None,
    ) -> "PlannedWarehouse":
        """Materialize the named models in dependency order, so later reads reuse the results.

        ``save`` writes a named table and reads it back. By default, tables go to scratch storage.
        """

        def materialize_table(name: str) -> None:
            materialized = save(name, self[name]) if save else written(self[name])
            self._planned[name] = self._given[name] = materialized

        for stage in BUILD_STAGES:
            map_concurrently(
                spark, materialize_table, [name for name in stage if name in names]
            )
        return self

    def per_transaction(self, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``aggregate`` to the line fact. Its groups must not span transaction ids.

        Lines built directly from till rows are aggregated in the tasks that build them. Aggregating
        after the union with hot-key lines would reshuffle all rows into fewer, larger partitions.
        """
        if not self._builds_lines_from_till():
            return aggregate(self["fct_order_items"])
        parts = gold.build_line_fact_parts_from_till(
            self["brz_pos_system"], self["dim_item"]
        )
        return union_all(map(aggregate, parts))

    def _builds_lines_from_till(self) -> bool:
        table_names = ("stg_pos_orders", "stg_pos_order_items", "fct_order_items")
        return not any(name in self._given for name in table_names)

    def _plan(self, name: str) -> DataFrame:
        if name == "fct_order_items" and self._builds_lines_from_till():
            return gold.build_fct_order_items_from_till(
                self["brz_pos_system"], self["dim_item"]
            )
        if name == "fct_orders":
            return self.per_transaction(self.models[name].transform)
        return super()._plan(name)


class PlannedStar(DerivedTables):
    """A star schema of accepted rows, so invalid or duplicate rows cannot block or inflate it."""

    models = ACCEPTED_MODELS


def plan_warehouse(spark: SparkSession, data_dir: str) -> PlannedWarehouse:
    """Plan the unscreened warehouse from the feeds in ``data_dir``."""
    return PlannedWarehouse(FeedFolder(spark, data_dir))


def plan_star(spark: SparkSession, data_dir: str) -> PlannedStar:
    """Plan the star schema from the accepted rows of the feeds in ``data_dir``."""
    return PlannedStar(FeedFolder(spark, data_dir))


def override_tables(tables: Tables, overrides: Tables) -> Tables:
    """Return ``tables`` with ``overrides`` applied, without planning the remaining tables."""
    return ChainMap(dict(overrides), tables)


def upstream(name: str) -> set[str]:
    """Return the names of a warehouse table and its transitive dependencies, including feeds."""
    inputs = WAREHOUSE_MODELS[name].inputs if name in WAREHOUSE_MODELS else ()
    return {name}.union(*map(upstream, inputs))
