"""Data quality check definitions and a runner that evaluates them in batches.

Every check can return its violations. Most can also be evaluated from per-key sums, so their
failures can be counted together with two scans of each table and a single shuffle.
"""

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial, reduce
from itertools import zip_longest
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.numbers import total
from tillhouse.models.lineage import Tables
from tillhouse.operators.frames import create_literal_df
from tillhouse.quality import rules
from tillhouse.session import map_concurrently

PASS, WARN, ERROR = "pass", "warn", "error"

_FRACTION_SCALE = 10_000


@dataclass(frozen=True)
class Check(ABC):
    """A data quality check on ``table``. Failures block the table unless severity is ``WARN``."""

    table: str

    @property
    @abstractmethod
    def name(self) -> str: ...

    @property
    def column_name(self) -> str:
        return ""

    @property
    def severity(self) -> str:
        return ERROR

    @property
    def reads(self) -> tuple[str, ...]:
        """The tables that must exist for the check to run."""
        return (self.table,)

    @abstractmethod
    def violations(self, tables: Tables, group_cols: Sequence[str] = ()) -> DataFrame:
        """Return the check's violations, evaluated separately for each ``group_cols`` group."""


class KeyedSum(NamedTuple):
    """A per-key sum of an integer-valued SQL expression over a table."""

    table: str
    amount: str = "1"


class KeyedCheck(Check, ABC):
    """A check evaluated per key from the sums declared in ``tallies``."""

    @property
    def key_columns(self) -> tuple[str, ...]:
        return (self.column_name,)

    @property
    def tallies(self) -> tuple[KeyedSum, ...]:
        return (KeyedSum(self.table),)

    @abstractmethod
    def failures(self, key_cols: Sequence[Column], *sums: Column) -> Column:
        """Return the failure count for a key cast to strings. A sum is null if no row has the key."""


@dataclass(frozen=True)
class ColumnCheck(Check, ABC):
    column: str

    @property
    def column_name(self) -> str:
        return self.column


@dataclass(frozen=True)
class NotNull(ColumnCheck):
    name = "not_null"

    def violations(self, tables: Tables, group_cols: Sequence[str] = ()) -> DataFrame:
        return rules.null_rows(tables[self.table], self.column)


@dataclass(frozen=True)
class AcceptedValues(ColumnCheck, KeyedCheck):
    allowed: tuple[str, ...]
    name = "accepted_values"

    def violations(self, tables: Tables, group_cols: Sequence[str] = ()) -> DataFrame:
        return rules.find_unexpected_values(
            tables[self.table], self.column, self.allowed, group_cols
        )

    def failures(self, key_cols: Sequence[Column], row_count: Column) -> Column:
        return when(row_count.isNotNull() & ~key_cols[0].isin(*self.allowed), 1)


@dataclass(frozen=True)
class Relationship(ColumnCheck, KeyedCheck):
    parent: str
    name = "relationships"

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.table, self.parent)

    @property
    def tallies(self) -> tuple[KeyedSum, ...]:
        return (KeyedSum(self.table), KeyedSum(self.parent))

    def violations(self, tables: Tables, group_cols: Sequence[str] = ()) -> DataFrame:
        return rules.find_orphan_keys(
            tables[self.table], tables[self.parent], self.column, group_cols
        )

    def failures(
        self, key_cols: Sequence[Column], child_count: Column, parent_count: Column
    ) -> Column:
        return when(key_cols[0].isNotNull() & parent_count.isNull(), child_count)


@dataclass(frozen=True)
class Unique(KeyedCheck):
    key: tuple[str, ...]
    name = "unique"

    @property
    def column_name(self) -> str:
        return "|".join(self.key)

    @property
    def key_columns(self) -> tuple[str, ...]:
        return self.key

    def violations(self, tables: Tables, group_cols: Sequence[str] = ()) -> DataFrame:
        return rules.repeated_keys(tables[self.table], self.key, group_cols)

    def failures(self, key_cols: Sequence[Column], row_count: Column) -> Column:
        return when(reduce(and_, map(isnotnull, key_cols)) & (row_count > 1), 1)


@dataclass(frozen=True)
class FractionSums(KeyedCheck):
    """Check that the fractions in ``share`` (four decimal places) sum to 1 for each ``key``."""

    key: str
    share: str
    tolerance: Decimal = rules.SHARE_TOLERANCE
    name = "check_fraction_sums"

    @property
    def key_columns(self) -> tuple[str, ...]:
        return (self.key,)

    @property
    def tallies(self) -> tuple[KeyedSum, ...]:
        return (KeyedSum(self.table, f"`{self.share}` * {_FRACTION_SCALE}"),)

    def violations(self, tables: Tables, group_cols: Sequence[str] = ()) -> DataFrame:
        return rules.find_invalid_share_sums(
            tables[self.table], self.key, self.share, self.tolerance, group_cols
        )

    def failures(self, key_cols: Sequence[Column], scaled_sum: Column) -> Column:
        return when(
            F.abs(scaled_sum - _FRACTION_SCALE) > int(self.tolerance * _FRACTION_SCALE),
            1,
        )


@dataclass(frozen=True)
class Assertion(Check):
    """A custom check whose ``rule`` takes the tables in ``inputs`` and returns violating rows."""

    label: str
    rule: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    level: str = ERROR

    @property
    def name(self) -> str:
        return self.label

    @property
    def severity(self) -> str:
        return self.level

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.table, *self.inputs)

    def violations(self, tables: Tables, group_cols: Sequence[str] = ()) -> DataFrame:
        if group_cols:
            raise ValueError(f"{self.label} only runs on whole tables")
        return self.rule(*(tables[name] for name in self.inputs))


@dataclass(frozen=True)
class CheckOutcome:
    check: Check
    failures: int

    @property
    def status(self) -> str:
        return self.check.severity if self.failures else PASS


def failure_counters(
    tables: Tables, checks: Sequence[Check], group_cols: Sequence[str] = ()
) -> list[Callable[[], DataFrame]]:
    """Return builders for independent queries that count ``failures`` per ``check`` index.

    With ``group_cols``, failures are counted per group, and groups that pass may be omitted.
    """

    def count_violations(check_index: int, check: Check) -> DataFrame:
        counts_df = (
            check.violations(tables, group_cols)
            .groupBy(*group_cols)
            .agg(F.count("*").alias("failures"))
        )
        return counts_df.withColumn("check", lit(check_index))

    batched = {
        i: check
        for i, check in enumerate(checks)
        if isinstance(check, NotNull | KeyedCheck)
    }
    standalone = [
        partial(count_violations, *item)
        for item in enumerate(checks)
        if item[0] not in batched
    ]
    return (
        [partial(_GroupingSets(batched).count, tables, group_cols), *standalone]
        if batched
        else standalone
    )


class _GroupingSets:
    """Compute the sums for many checks in one aggregation, like GROUPING SETS across tables.

    Each distinct list of key columns gets a grouping ID, and each of its ``KeyedSum`` entries gets
    a sum column. Rows are exploded once per grouping that uses their table. Each not-null check
    has its own grouping, with a negative ID and no key, that counts only violating rows.
    """

    def __init__(self, checks: dict[int, Check]):
        self._nulls = {
            ~i: check for i, check in checks.items() if isinstance(check, NotNull)
        }
        self._checks: dict[tuple[str, ...], dict[int, KeyedCheck]] = {}
        for check_index, check in checks.items():
            if isinstance(check, KeyedCheck):
                self._checks.setdefault(check.key_columns, {})[check_index] = check
        self._tallies = {
            columns: list(
                dict.fromkeys(
                    spec for check in grouping_checks.values() for spec in check.tallies
                )
            )
            for columns, grouping_checks in self._checks.items()
        }
        self._tables = dict.fromkeys(
            table for check in checks.values() for table in check.reads
        )
        self._keys = [
            f"key_{i}" for i in range(max(map(len, self._tallies), default=0))
        ]
        self._sums = [
            f"sum_{i}" for i in range(max(map(len, self._tallies.values()), default=1))
        ]

    def count(self, tables: Tables, group_cols: Sequence[str]) -> DataFrame:
        """Return the ``failures`` count for each ``check`` index."""
        input_dfs = (
            df
            for name in self._tables
            for df in self._entries(name, tables[name], group_cols)
        )
        combined_df = reduce(lambda acc, df: acc.union(df), input_dfs)
        sums_df = combined_df.groupBy(*group_cols, "grouping", *self._keys).agg(
            *(F.sum(name).alias(name) for name in self._sums)
        )
        # The n-th checks of all groupings share one aggregate to keep the per-key cost low.
        totals = []
        for cases in zip_longest(*self._verdicts()):
            check_index, failure_count = (
                coalesce(*exprs) for exprs in zip(*filter(None, cases), strict=True)
            )
            totals.append(
                struct(
                    check_index.alias("check"), total(failure_count).alias("failures")
                )
            )
        totals_df = sums_df.groupBy(*group_cols, "grouping").agg(
            array(*totals).alias("totals")
        )
        return totals_df.select(*group_cols, inline("totals")).dropna(subset="check")

    def _verdicts(self) -> Iterator[list[tuple[Column, Column]]]:
        """Yield each grouping's (check index, failure count) expressions, null in other groupings."""
        grouping = col("grouping")
        yield [(when(grouping < 0, -1 - grouping), when(grouping < 0, col("sum_0")))]
        for grouping_id, (columns, grouping_checks) in enumerate(self._checks.items()):
            key_cols = [col(name) for name in self._keys[: len(columns)]]
            sum_cols = dict(
                zip(self._tallies[columns], map(col, self._sums), strict=False)
            )
            when_grouping = partial(when, grouping == grouping_id)
            yield [
                (
                    when_grouping(check_index),
                    when_grouping(
                        check.failures(key_cols, *map(sum_cols.get, check.tallies))
                    ),
                )
                for check_index, check in grouping_checks.items()
            ]

    def _entries(
        self, table: str, df: DataFrame, group_cols: Sequence[str]
    ) -> Iterator[DataFrame]:
        keyed_exprs = {
            grouping_id: {
                **{
                    f"key_{i}": f"string(`{column}`)"
                    for i, column in enumerate(columns)
                },
                **{
                    f"sum_{i}": spec.amount
                    for i, spec in enumerate(sum_specs)
                    if spec.table == table
                },
            }
            for grouping_id, (columns, sum_specs) in enumerate(self._tallies.items())
            if any(spec.table == table for spec in sum_specs)
        }
        if keyed_exprs:
            yield self._once_per_grouping(df, keyed_exprs, group_cols)
        if null_exprs := {
            i: f"`{check.column}` IS NULL"
            for i, check in self._nulls.items()
            if check.table == table
        }:
            invalid_df = df.filter(" OR ".join(null_exprs.values()))
            yield self._once_per_grouping(
                invalid_df,
                {i: {"sum_0": null_exprs[i]} for i in null_exprs},
                group_cols,
            )

    def _once_per_grouping(
        self,
        df: DataFrame,
        grouping_exprs: dict[int, dict[str, str]],
        group_cols: Sequence[str],
    ) -> DataFrame:
        def build_case_expr(name: str) -> str:
            cases = [
                f"WHEN {i} THEN {exprs[name]}"
                for i, exprs in grouping_exprs.items()
                if name in exprs
            ]
            case_expr = f"CASE grouping {' '.join(cases)} END" if cases else "NULL"
            return f"CAST({case_expr} AS {'string' if name in self._keys else 'bigint'}) AS {name}"

        exploded_df = df.selectExpr(
            "*", f"explode(array({','.join(map(str, grouping_exprs))})) AS grouping"
        )
        return exploded_df.selectExpr(
            *group_cols, "grouping", *map(build_case_expr, self._keys + self._sums)
        )


def run_checks(
    spark: SparkSession, tables: Tables, checks: Sequence[Check]
) -> list[CheckOutcome]:
    """Run all checks, even if some fail. Materialize the tables first, as they are read repeatedly."""
    counters = failure_counters(tables, checks)
    results = map_concurrently(spark, lambda counter: counter().collect(), counters)
    failure_counts = {row.check: row.failures for rows in results for row in rows}
    return [
        CheckOutcome(check, failure_counts.get(i, 0)) for i, check in enumerate(checks)
    ]


def count_by_status(outcomes: Iterable[CheckOutcome]) -> dict[str, int]:
    """Count check outcomes by status: pass, warn and error."""
    counts = Counter(outcome.status for outcome in outcomes)
    return {status: counts[status] for status in (PASS, WARN, ERROR)}


def outcomes_to_df(spark: SparkSession, outcomes: Iterable[CheckOutcome]) -> DataFrame:
    """Convert check outcomes to a DataFrame with one row per outcome."""
    rows = [
        (
            o.check.table,
            o.check.name,
            o.check.column_name,
            o.check.severity,
            o.failures,
            o.status,
        )
        for o in outcomes
    ]
    return create_literal_df(
        spark,
        rows,
        "table_name string, check_name string, column_name string, severity string, "
        "failures bigint, status string",
    )
