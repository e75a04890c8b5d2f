"""Hot key detection and salted joins for skewed data.

Adaptive query execution only splits a skewed join when both sides come directly from a shuffle. It
does not handle joins against the direct output of an aggregation, or window functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.session import get_shuffle_partitions

PROBE_FRACTION = 0.01
HOT_KEY_MIN_ROWS = 5_000
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000

_SALT_COLUMN = "_salt"


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the rows of hot keys, or None if there are no hot keys.

    Runs a small sampling job over the key columns, so ``df`` should be materialised or cheap to
    compute. The predicate only affects partitioning, never query results.
    """
    key_hash = xxhash64(*keys)
    sampled = df.select(key_hash.alias("digest")).sample(PROBE_FRACTION, seed=0)
    key_counts = sampled.groupBy("digest").count()
    hot_keys = key_counts.filter(col("count") >= HOT_KEY_MIN_ROWS * PROBE_FRACTION)
    hot_hashes = [
        row.digest for row in hot_keys.orderBy(desc("count")).take(MAX_HOT_KEYS)
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def salted_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to ``lookup``, which has few rows per key.

    Hot keys are salted by input partition id, which also spreads exact duplicates, and only their
    lookup rows are replicated. The join keys must have the same types on both sides, and ``how``
    must not keep unmatched lookup rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched lookup rows")
    is_hot = find_hot_keys(rows, join_keys)
    if is_hot is None:
        return rows.join(lookup, list(join_keys), how)
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn(
        _SALT_COLUMN, when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    salt_values = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    replicated = lookup.withColumn(_SALT_COLUMN, explode(salt_values))
    return salted.join(replicated, [*join_keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)
