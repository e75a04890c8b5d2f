"""Star schema helpers for default and inferred members, conformed keys, netting and allocation."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, coalesce, col, lit

from tillhouse.operators.frames import get_schema_ddl, create_literal_df
from tillhouse.schemas import FRACTION


def append_members(
    dimension: DataFrame, members: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Append static members to a dimension, filling unspecified columns with null."""
    return dimension.unionByName(_create_members_df(dimension, members))


def ensure_member(
    dimension: DataFrame, key: str, member: Mapping[str, Any]
) -> DataFrame:
    """Add a default member unless its key already exists in the dimension."""
    existing = dimension.filter(col(key) == member[key]).select(key)
    return dimension.unionByName(
        _create_members_df(dimension, [member]).join(existing, key, "left_anti")
    )


def infer_members(
    facts: DataFrame, dimension: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Return the keys in ``facts`` missing from ``dimension``, with their earliest ``time_col``."""
    first_seen = facts.groupBy(key).agg(F.min(time_col).alias(time_col))
    return first_seen.join(dimension.select(key), key, "left_anti")


def conform_key(
    df: DataFrame, dimension: DataFrame, key: str, fallback: str
) -> DataFrame:
    """Replace keys that are null or missing from the dimension with ``fallback``.

    No rows are dropped. As in any join, duplicate dimension keys fan out the matching rows.
    """
    dimension_keys = dimension.select(key, col(key).alias("_listed"))
    conformed = coalesce("_listed", lit(fallback))
    return (
        df.join(dimension_keys, key, "left")
        .withColumn(key, conformed)
        .select(*df.columns)
    )


def net_quantities(
    df: DataFrame, keys: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum the signed ``quantity`` per key. Zero sums are kept; 32-bit overflow yields null."""
    net_quantity = F.sum("quantity").try_cast("int").alias("quantity")
    return df.groupBy(*keys).agg(
        *passthrough_aggregates(passthrough_cols), net_quantity
    )


def passthrough_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return aggregates that pass through columns functionally dependent on the grouping key.

    Spark would compute and compare these columns in every query if they were part of the key. As
    aggregates, they are pruned when unused.
    """
    return [any_value(column).alias(column) for column in columns]


def equal_share(keys: Sequence[str]) -> Column:
    """Return the allocation factor 1 / n, where n is the number of rows with the same key."""
    return reciprocal(F.count("*").over(Window.partitionBy(*keys)))


def reciprocal(count: Column) -> Column:
    """Return ``1 / count`` rounded to four decimal places."""
    return (lit(1).cast("decimal(1,0)") / count).cast(FRACTION)


def _create_members_df(
    dimension: DataFrame, members: Iterable[Mapping[str, Any]]
) -> DataFrame:
    rows = [[member.get(column) for column in dimension.columns] for member in members]
    return create_literal_df(dimension.sparkSession, rows, get_schema_ddl(dimension))
