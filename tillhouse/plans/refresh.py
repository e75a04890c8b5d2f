"""Write-audit-publish refresh: build and validate each table, and publish only those that pass."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse import __version__
from tillhouse.models.lineage import (
    BUILD_STAGES,
    BUILT_TABLES,
    WAREHOUSE_MODELS,
    PlannedWarehouse,
    Tables,
    upstream,
)
from tillhouse.operators.changes import fingerprint_of
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.sizing import small_tasks
from tillhouse.quality.checks import (
    ERROR,
    WARN,
    Check,
    CheckOutcome,
    outcomes_to_df,
    run_checks,
)
from tillhouse.quality.suite import WAREHOUSE_CHECKS
from tillhouse.schemas import FEEDS, LEDGER
from tillhouse.session import map_concurrently
from tillhouse.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"
REFRESH_LOG = "refresh_log"
CHECK_LOG = "check_log"


class RefreshError(RuntimeError):
    """Raised when a refresh leaves tables unpublished."""


@dataclass(frozen=True)
class TableResult:
    """The refresh result for one table. Counts are ``None`` if the table was skipped."""

    table_name: str
    status: str
    row_count: int | None = None
    failed_checks: int | None = None
    warnings: int | None = None


@dataclass(frozen=True)
class RefreshResult:
    """The result of one refresh run. ``reused`` lists the tables that did not need rebuilding."""

    tables: Mapping[str, TableResult]
    outcomes: Sequence[CheckOutcome]
    reused: frozenset[str]

    @property
    def has_errors(self) -> bool:
        """True if any table failed or was skipped."""
        return any(result.status != PASSED for result in self.tables.values())

    def raise_for_errors(self) -> None:
        """Raise ``RefreshError`` unless every table passed."""
        if self.has_errors:
            raise RefreshError(self.summary())

    def summary(self) -> str:
        return ", ".join(
            f"{name} {result.status}" for name, result in self.tables.items()
        )

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per table."""
        return create_literal_df(
            spark,
            map(astuple, self.tables.values()),
            "table_name string, status string, row_count bigint, failed_checks int, warnings int",
        )


def refresh_warehouse(
    feeds: Tables, warehouse: Warehouse, checks: Sequence[Check] = WAREHOUSE_CHECKS
) -> RefreshResult:
    """Build Silver and Gold from feeds or stored Bronze tables, and publish the tables that pass.

    A table fails if any of its error-level checks fails, and its downstream tables are skipped.
    Both keep their last published version. A published table with unchanged inputs is validated
    but not rebuilt, so a rerun after a fix rebuilds only what is needed. Every run is recorded in
    the ``refresh_log`` and ``check_log`` tables.
    """
    spark, draft = warehouse.spark, warehouse.draft()
    planned = PlannedWarehouse(feeds)
    tables = {feed.bronze_table: planned[feed.bronze_table] for feed in FEEDS}
    fingerprints = _origins(spark, tables, feeds)
    reused = frozenset(
        name for name in BUILT_TABLES if warehouse.origin(name) == fingerprints[name]
    )
    row_counts: dict[str, int] = {}

    def build_table(name: str) -> None:
        model = WAREHOUSE_MODELS[name]
        if name in reused:
            tables[name] = warehouse[name]
            row_counts[name] = tables[name].count()
        else:
            observation = Observation()
            df = model.build(tables).observe(observation, count("*").alias("rows"))
            tables[name] = draft.replace(
                name, df, model.layer, origin=fingerprints[name]
            )
            row_counts[name] = observation.get["rows"]

    outcomes: list[CheckOutcome] = []
    pending_checks = list(checks)
    with small_tasks(tables["brz_pos_system"]):
        for stage in BUILD_STAGES:
            table_results = _build_table_results(row_counts, outcomes)
            map_concurrently(
                spark,
                build_table,
                [name for name in stage if _inputs_passed(name, table_results)],
            )
            ready_checks = [
                check for check in pending_checks if set(check.reads) <= set(tables)
            ]
            pending_checks = [
                check for check in pending_checks if check not in ready_checks
            ]
            outcomes += run_checks(spark, tables, ready_checks)

    refresh_result = RefreshResult(
        _build_table_results(row_counts, outcomes), outcomes, reused
    )
    _publish(spark, draft, refresh_result)
    return refresh_result


def _origins(spark: SparkSession, bronze: Tables, source: Tables) -> dict[str, str]:
    """Return a fingerprint of each built table's upstream feed data and the library version."""

    def get_feed_fingerprint(name: str) -> str:
        stored_fingerprint = (
            source.origin(name) if isinstance(source, Warehouse) else None
        )
        return f"{name}:{stored_fingerprint or bronze[name].agg(fingerprint_of(bronze[name])).first()[0]}"

    fingerprints = dict(
        zip(bronze, map_concurrently(spark, get_feed_fingerprint, bronze), strict=True)
    )

    def build_table_fingerprint(name: str) -> str:
        feeds = sorted(upstream(name).intersection(bronze))
        return " ".join([__version__, *(fingerprints[feed] for feed in feeds)])

    return {name: build_table_fingerprint(name) for name in BUILT_TABLES}


def _inputs_passed(name: str, results: Mapping[str, TableResult]) -> bool:
    inputs = [table for table in WAREHOUSE_MODELS[name].inputs if table in BUILT_TABLES]
    return all(results[table].status == PASSED for table in inputs)


def _build_table_results(
    row_counts: Mapping[str, int], outcomes: Iterable[CheckOutcome]
) -> dict[str, TableResult]:
    check_statuses = [(outcome.check.table, outcome.status) for outcome in outcomes]
    results: dict[str, TableResult] = {}
    for name in BUILT_TABLES:
        if name in row_counts and _inputs_passed(name, results):
            errors = check_statuses.count((name, ERROR))
            warnings = check_statuses.count((name, WARN))
            status = FAILED if errors else PASSED
            results[name] = TableResult(
                name, status, row_counts[name], errors, warnings
            )
        else:
            results[name] = TableResult(name, SKIPPED)
    return results


def _publish(spark: SparkSession, draft: Draft, refresh_result: RefreshResult) -> None:
    for name, result in refresh_result.tables.items():
        if result.status != PASSED:
            draft.withdraw(name)
    logs = {
        REFRESH_LOG: refresh_result.frame(spark),
        CHECK_LOG: outcomes_to_df(spark, refresh_result.outcomes),
    }

    def append_log(name: str) -> None:
        entries = logs[name].select(lit(draft.version).alias("version"), "*")
        draft.append(name, entries.hint("rebalance"), LEDGER)

    map_concurrently(spark, append_log, logs)
    draft.publish()
    if refresh_result.has_errors:
        log.warning("the refresh left tables unpublished: %s", refresh_result.summary())
