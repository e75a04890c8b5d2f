"""Time series operators: date spines, validity periods, as-of joins and sessionization.

A window over a key's whole history would sort a hot key in one task. These operators partition by
key and day or hour, so only a few rows per partition are compared across the key's full history.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from tillhouse.functions.times import day_of, hour_start, interval
from tillhouse.operators.frames import union_all
from tillhouse.operators.skew import find_hot_keys


def build_date_spine(df: DataFrame, time_col: str, date_col: str) -> DataFrame:
    """Return one row per date from the min to the max ``time_col``, or no rows if all are null."""
    days = sequence(day_of(F.min(time_col)), day_of(F.max(time_col))).alias("days")
    return df.agg(days).select(explode("days").alias(date_col))


def build_validity_periods(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Build SCD Type 2 validity periods from observations that are unique per key and time.

    A period starts at each value change. Its ``valid_to`` is the next period's ``valid_from``, or
    null for the last. Only each day's first and last periods need to be compared across days.
    """
    observations = df.select(*keys, col(time_col).alias("valid_from"), value_col)
    return _merge_periods_across_days(
        _build_intraday_periods(observations, keys, value_col), keys, value_col
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    match: str,
    strictly_before: bool = False,
) -> DataFrame:
    """Join each row to the latest history entry for its key at or before its timestamp.

    Both sides must have the non-null columns ``keys`` and ``time_col``. The ``match`` column is a
    struct of the entry's timestamp and payload, or null if unmatched; ties use the greatest struct.
    The inputs are unioned and sorted rather than joined, so cost scales with the sum of their sizes,
    not the product. Both are scanned for hot keys, so they should be stored or cheap to compute.
    """
    payload_cols = [
        column for column in history.columns if column not in (*keys, time_col)
    ]
    entries = history.select(
        *keys, time_col, struct(time_col, *payload_cols).alias(match)
    )
    events = union_all([df.withColumn("_is_row", lit(True)), entries])
    partition_cols = list(keys)
    is_hot = find_hot_keys(events, keys)
    if is_hot is not None:
        events = events.withColumn("_hour", when(is_hot, hour_start(time_col)))
        events = union_all(
            [events, _forward_fill_hours(events.filter(is_hot), keys, match)]
        )
        partition_cols.append("_hour")
    rows_first = asc_nulls_last("_is_row")
    entries_first = asc_nulls_first("_is_row")
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(
            asc_nulls_first(time_col), rows_first if strictly_before else entries_first
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = events.withColumn(match, F.max(match).over(running_window))
    return matched.filter("_is_row").select(*df.columns, match)


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    weight_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart, summing weights.

    Intervals are first merged per start date, which leaves at most one per ``max_gap`` of time,
    and then across days.
    """

    def merge_within_groups(
        intervals: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(start_col, end_col)
        previous_max_end = F.max(end_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "_opens", col(start_col) > previous_max_end + interval(max_gap)
            )
            .withColumn("_run", count_if("_opens").over(window))
            .groupBy(*group_cols, "_run")
            .agg(
                F.min(start_col).alias(start_col),
                F.max(end_col).alias(end_col),
                F.sum(weight_col).alias(weight_col),
            )
            .select(*keys, start_col, end_col, weight_col)
        )

    return merge_within_groups(
        merge_within_groups(df.withColumn("_day", day_of(start_col)), [*keys, "_day"]),
        keys,
    )


def _build_intraday_periods(
    observations: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Build validity periods per key and day. Each day's last period has a null ``valid_to``."""
    day_window = Window.partitionBy(*keys, "_day").orderBy("valid_from")
    flags = {
        "_opens_day": row_number().over(day_window) == 1,
        "_changes": _has_changed(value_col, day_window),
    }
    return (
        observations.withColumn("_day", day_of("valid_from"))
        .withColumns(flags)
        .filter("_changes")
        .withColumn("valid_to", lead("valid_from").over(day_window))
    )


def _merge_periods_across_days(
    periods: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Close each day's last period at the next period's start, or merge them if values match."""
    # Each day's first and last periods share one window partition per key; the rest stay per day.
    is_boundary = col("_opens_day") | col("valid_to").isNull()
    group_window = Window.partitionBy(*keys, "_group").orderBy("valid_from")
    boundary_cols = {
        "valid_to": coalesce("valid_to", lead("valid_from").over(group_window)),
        "_starts": ~col("_opens_day") | _has_changed(value_col, group_window),
    }
    return (
        periods.withColumn("_group", when(~is_boundary, col("_day")))
        .withColumns(boundary_cols)
        .withColumn("_period", count_if("_starts").over(group_window))
        .groupBy(*keys, "_group", "_period", value_col)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .select(*keys, "valid_from", "valid_to", value_col)
    )


def _forward_fill_hours(
    events: DataFrame, keys: Sequence[str], match: str
) -> DataFrame:
    """Return a seed row per key and hour, with no timestamp and the latest match of prior hours."""
    hour_window = Window.partitionBy(*keys).orderBy("_hour")
    previous_match = F.max(match).over(
        hour_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.groupBy(*keys, "_hour")
        .agg(F.max(match).alias(match))
        .withColumn(match, previous_match)
    )


def _has_changed(value_col: str, window: WindowSpec) -> Column:
    """Return true for a window's first row and wherever the value differs from the previous row."""
    return ~lag(struct(value_col)).over(window).eqNullSafe(struct(value_col))
