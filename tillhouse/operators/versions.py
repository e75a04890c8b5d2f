"""Ranking and deduplication of rows that share a key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tillhouse.operators.sizing import estimate_partitions
from tillhouse.operators.skew import find_hot_keys
from tillhouse.session import get_shuffle_partitions


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so a hot key
    contributes at most ``limit`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def flag_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    flag: str,
    eligible: Column,
    add_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Keep all rows and set ``flag`` on the first eligible row per key, even among duplicates.

    Hot keys are ranked in two phases: first within each input partition, then across only the
    top rows of those partitions in one task. ``eligible`` must not be null. ``add_columns`` derives
    columns that ``eligible`` and ``order_by`` may use. It runs after the shuffle where possible,
    to reduce shuffle size.
    """

    def is_first(is_candidate: Column, *salt_cols: str) -> Column:
        window = Window.partitionBy(*keys, *salt_cols).orderBy(
            is_candidate.desc(), *order_by
        )
        return is_candidate & (F.row_number().over(window) == 1)

    def flag_salted(
        input_df: DataFrame, salt: Column, is_candidate: Column
    ) -> DataFrame:
        # Pin the partition count: duplicates compress so well that AQE would undo the salting.
        num_partitions = get_shuffle_partitions(df.sparkSession)
        salted_df = input_df.withColumn("_heat", salt).repartition(
            num_partitions, *keys, "_heat"
        )
        return salted_df.withColumn(flag, is_first(is_candidate, "_heat"))

    def flag_unsalted(input_df: DataFrame) -> DataFrame:
        return add_columns(
            input_df.repartition(estimate_partitions(df), *keys)
        ).withColumn(flag, is_first(eligible))

    is_hot = find_hot_keys(df, keys)
    if is_hot is None:
        return flag_unsalted(df)
    partial_df = flag_salted(
        add_columns(df.filter(is_hot)), spark_partition_id(), eligible
    )
    flagged_hot_df = flag_salted(partial_df, when(~col(flag), col("_heat")), col(flag))
    return flag_unsalted(df.filter(~is_hot)).unionByName(flagged_hot_df.drop("_heat"))
