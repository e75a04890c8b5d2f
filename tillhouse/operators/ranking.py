"""Distributed ranks and running totals for groups or tables too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from tillhouse.scratch import checkpoint


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order_by: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``weight`` over the group's preceding rows. ``order_by`` must have no ties.

    Rows are split into range partitions of similar size. Each partition computes a local prefix
    sum, offset by the group's total from the preceding partitions.
    """
    range_partitioned = df.repartitionByRange(*by, *order_by)
    # Range boundaries are sampled, so checkpoint to give both consumers below the same partitions.
    checkpointed = checkpoint(
        range_partitioned.withColumn("_slice", spark_partition_id())
    )

    def sum_preceding(
        amount: Column, partition_cols: Sequence[str], sort_cols: Sequence[Column]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        total = F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return coalesce(total, lit(0))

    join_key = struct("_slice", *by).alias("_part")
    # Only one group can span each partition boundary, so this has at most one row per partition.
    offsets = (
        checkpointed.groupBy("_slice", *by)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            join_key,
            sum_preceding(col("_weight"), by, [col("_slice")]).alias("_offset"),
        )
        .filter(col("_offset") != 0)
    )
    local_sums = checkpointed.select(
        "*",
        join_key,
        sum_preceding(weight, ["_slice", *by], order_by).alias(output_col),
    )
    total = (col(output_col) + coalesce("_offset", lit(0))).alias(output_col)
    return local_sums.join(broadcast(offsets), "_part", "left").select(
        *df.columns, total
    )


def with_rank(
    df: DataFrame, output_col: str, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based rank within each group. ``order_by`` must have no ties."""
    ranked = with_exclusive_prefix_sum(df, output_col, lit(1), order_by, by)
    return ranked.withColumn(output_col, (col(output_col) + 1).cast("int"))


def get_top_n(
    df: DataFrame, output_col: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows with a 1-based rank. Each partition emits at most ``n`` rows."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(output_col, row_number().over(Window.orderBy(*order_by)))
