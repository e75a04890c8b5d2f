"""Partition sizing that keeps task size bounded as data volume grows.

By default, Spark sizes partitions by compressed bytes. A till row compresses to a few dozen bytes,
but takes kilobytes in a stage's hash tables and sort buffers once its basket is exploded.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillhouse.operators.skew import find_hot_keys
from tillhouse.session import get_shuffle_partitions

MAX_TASK_ROWS = 150_000
MIN_TASK_ROWS = 10_000
MAX_TASK_LINES = 500_000
MAX_TASK_BYTES = 16 << 20
MAX_BROADCAST_ROWS = 200_000

_PARTITION_SIZE_CONFIGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def estimate_partitions(df: DataFrame) -> int:
    """Estimate a partition count for ``df``, which should be materialised or cheap to count."""
    row_count = df.count()
    parallelism = min(
        row_count // MIN_TASK_ROWS, df.sparkSession.sparkContext.defaultParallelism
    )
    return max(-(-row_count // MAX_TASK_ROWS), parallelism, 1)


def estimate_partitions_for_lines(line_count: int) -> int:
    """Estimate the partitions needed to net and sort the lines, regardless of source row count."""
    return -(-line_count // MAX_TASK_LINES)


def reduce_per_key(
    df: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    num_partitions: int,
) -> DataFrame:
    """Aggregate with ``reduce_fn`` over ``num_partitions`` partitions. No group may span keys.

    Rows are shuffled without pre-aggregation, except those of hot keys, which are aggregated
    map-side to avoid sending them all to one task.
    """
    is_hot = find_hot_keys(df, keys)
    if is_hot is None:
        return reduce_fn(df.repartition(num_partitions, *keys))
    return reduce_fn(df.filter(~is_hot).repartition(num_partitions, *keys)).unionByName(
        reduce_fn(df.filter(is_hot))
    )


def with_lookup_join_hint(dimension: DataFrame) -> DataFrame:
    """Add a join hint that avoids sorting fact rows. ``dimension`` should be cheap to count.

    A sort-merge join would buffer all rows of a hot key in one task. Instead, small dimensions are
    broadcast and larger ones use a shuffle hash join, which streams the fact rows.
    """
    return dimension.hint(
        "broadcast" if dimension.count() <= MAX_BROADCAST_ROWS else "shuffle_hash"
    )


@contextmanager
def small_tasks(df: DataFrame) -> Iterator[None]:
    """Temporarily use small scan and shuffle partitions for actions on ``df`` or derived tables.

    Intended for aggregations that rely on map-side partial sums, which a repartition would prevent.
    Settings that already give smaller partitions are kept, and all are restored on exit.
    """
    conf = df.sparkSession.conf
    overrides = {
        name: min(_parse_byte_size(conf.get(name)), MAX_TASK_BYTES)
        for name in _PARTITION_SIZE_CONFIGS
    }
    overrides["spark.sql.shuffle.partitions"] = max(
        get_shuffle_partitions(df.sparkSession), estimate_partitions(df)
    )
    original_values = {name: conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            conf.set(name, value)


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as ``64MB``, ``8m`` or ``512``, into bytes."""
    text = size.strip().lower().removesuffix("b")
    return int(text.rstrip("kmgtp")) << 10 * ("kmgtp".find(text[-1]) + 1)
