"""Multi-level aggregation using named grouping sets."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, grouping_id, lit, when

from tillhouse.operators.frames import create_literal_df, union_all


def roll_up(
    df: DataFrame,
    level_col: str,
    levels: Mapping[Any, Sequence[str]],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate by the columns of each level, storing the level name in ``level_col``.

    The finest level must include all grouping columns; columns outside a coarser level are null in
    its rows. Unlike Spark's built-in rollup, a grand total level returns a row even if ``df`` is
    empty. An all-null seed row guarantees this, so aggregates must ignore nulls.
    """
    columns = list(max(levels.values(), key=len))

    def get_grouping_id(by: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, column in enumerate(reversed(columns)) if column not in by
        )

    level_name = coalesce(
        *(
            when(grouping_id() == get_grouping_id(by), name)
            for name, by in levels.items()
        )
    )
    keep_group = bool_or("_is_real") | (grouping_id() == get_grouping_id([]))
    seed = create_literal_df(df.sparkSession, [(False,)], "_is_real boolean")
    grouped = (
        union_all([df.withColumn("_is_real", lit(True)), seed])
        .groupingSets([list(by) for by in levels.values()], *columns)
        .agg(level_name.alias(level_col), keep_group.alias("_is_wanted"), *aggregates)
    )
    return grouped.filter("_is_wanted").select(
        level_col, *columns, *grouped.columns[-len(aggregates) :]
    )
