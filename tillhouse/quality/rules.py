"""Generic data quality rules. Pass ``group_cols`` to evaluate a rule separately for each group."""

from collections.abc import Collection, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, count, count_if, lit, when

from tillhouse.functions.numbers import total
from tillhouse.schemas import FRACTION_TOTAL, TableSpec

SHARE_TOLERANCE = Decimal("0.001")


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null, which includes values that failed to parse."""
    return df.filter(col(column).isNull())


def repeated_keys(
    df: DataFrame, key_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate keys and their ``occurrences``, ignoring keys that contain a null."""
    counts_df = (
        df.dropna(subset=list(key_cols))
        .groupBy(*group_cols, *key_cols)
        .agg(count("*").alias("occurrences"))
    )
    return counts_df.filter(col("occurrences") > 1)


def find_unexpected_values(
    df: DataFrame, column: str, allowed: Collection[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return non-null values that are not in ``allowed``, with their ``occurrences``."""
    unexpected_df = df.filter(~col(column).isin(*allowed))
    return unexpected_df.groupBy(*group_cols, column).agg(
        count("*").alias("occurrences")
    )


def find_orphan_keys(
    child_df: DataFrame,
    parent_df: DataFrame,
    column: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return non-null foreign keys missing from the parent, with their ``orphan_rows`` count.

    Both sides are deduplicated on the join keys first, so hot keys do not skew the join.
    """
    join_keys = [*group_cols, column]
    counts_df = (
        child_df.dropna(subset=[column])
        .groupBy(*join_keys)
        .agg(count("*").alias("orphan_rows"))
    )
    return counts_df.join(
        parent_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def find_invalid_share_sums(
    df: DataFrame,
    key_col: str,
    share_col: str,
    tolerance: Decimal = SHARE_TOLERANCE,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return keys whose share sum (``total_fraction``) differs from 1 by more than ``tolerance``."""
    sums_df = df.groupBy(*group_cols, key_col).agg(
        F.sum(share_col).cast(FRACTION_TOTAL).alias("total_fraction")
    )
    return sums_df.filter(F.abs(col("total_fraction") - 1) > lit(tolerance))


def find_invalid_flag_counts(df: DataFrame, key_col: str, flag_col: str) -> DataFrame:
    """Return non-null keys whose ``flagged`` row count is not 1, with their total ``rows``."""
    count_exprs = (count_if(flag_col).alias("flagged"), count("*").alias("rows"))
    return (
        df.dropna(subset=[key_col])
        .groupBy(key_col)
        .agg(*count_exprs)
        .filter(col("flagged") != 1)
    )


def audit_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate column names, order, types and primary key against ``spec``, returning one row.

    A missing key column is treated as null in every row.
    """
    actual_types = dict(df.dtypes)
    names_ok = df.columns == spec.columns
    types_ok = spec.types.items() <= actual_types.items()
    key_cols = [col(c) if c in actual_types else lit(None).alias(c) for c in spec.key]
    has_null = array_contains(array(*(col(c).isNull() for c in spec.key)), True)
    key_violations_df = (
        df.groupBy(*key_cols)
        .count()
        .agg(
            total(when(has_null, col("count"))).alias("null_key_rows"),
            count_if(~has_null & (col("count") > 1)).alias("repeated_keys"),
        )
    )
    key_ok = (col("null_key_rows") == 0) & (col("repeated_keys") == 0)
    return key_violations_df.select(
        lit(spec.name).alias("declared_as"),
        lit(names_ok).alias("names_ok"),
        lit(types_ok).alias("types_ok"),
        "*",
        (key_ok & lit(names_ok and types_ok)).alias("passed"),
    )
