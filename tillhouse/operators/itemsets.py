"""Exact item co-occurrence counts and frequent itemset mining.

A basket is a row whose ``items`` array holds distinct strings in ascending order.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    posexplode,
)

from tillhouse.operators.frames import union_all
from tillhouse.operators.skew import salted_join
from tillhouse.scratch import checkpoint, written

# Bytes of basket data per partial matrix product, which bounds task memory.
_BYTES_PER_PRODUCT = 16 << 20


def count_items(baskets: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain each ``item``."""
    items = baskets.select(explode("items").alias("item"))
    return items.groupBy("item").agg(count("*").alias("baskets"))


def count_item_pairs(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Count ``baskets`` per pair ``item_a < item_b``, keeping counts of at least ``min_baskets``.

    The counts are the product of the sparse basket-item matrix with its transpose. Each task
    computes the product for its partition, one matrix row at a time, and emits only non-zero sums.
    Baskets are never exploded into pairs, so shuffle size depends on the catalog, not sales volume.
    """

    # Nested functions are pickled by value, so the workers don't need this package installed.
    def read_next_chunk(batches: Iterator[pa.RecordBatch]) -> list[pa.Array]:
        chunk, chunk_bytes = [], 0
        while (
            chunk_bytes < _BYTES_PER_PRODUCT
            and (batch := next(batches, None)) is not None
        ):
            chunk.append(batch["items"])
            chunk_bytes += batch.nbytes
        return chunk

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := read_next_chunk(batches):
            item_lists = pa.concat_arrays(chunk)
            encoded = item_lists.flatten().dictionary_encode()
            names = encoded.dictionary
            item_ids = encoded.indices.to_numpy()
            sizes = item_lists.value_lengths().to_numpy()
            suffix_lengths = (
                np.repeat(np.cumsum(sizes), sizes) - np.arange(len(item_ids)) - 1
            )
            positions_by_item = np.split(
                np.argsort(item_ids), np.cumsum(np.bincount(item_ids))
            )[:-1]
            for item_id, positions in enumerate(positions_by_item):
                lengths = suffix_lengths[positions]
                suffix_indices = np.arange(lengths.sum()) + np.repeat(
                    positions + 1 + lengths - np.cumsum(lengths), lengths
                )
                paired_ids, counts = np.unique(
                    item_ids[suffix_indices], return_counts=True
                )
                columns = [
                    pa.repeat(names[item_id], len(paired_ids)),
                    names.take(paired_ids),
                    counts,
                ]
                yield pa.record_batch(columns, names=["item_a", "item_b", "baskets"])

    return (
        baskets.filter(array_size("items") > 1)
        .select("items")
        .mapInArrow(
            compute_partial_counts, "item_a string, item_b string, baskets bigint"
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )


def find_frequent_itemsets(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Find every ``item_set``, of any size, that occurs in at least ``min_baskets`` ``baskets``.

    Itemsets grow one item at a time. Within each basket, only frequent itemsets are extended, and
    only with items that formed a frequent extension at the previous level, so a large basket is not
    expanded into all its subsets. Unlike FP-growth, no task has to hold all baskets for one item.
    """
    singletons = written(count_items(baskets).filter(col("baskets") >= min_baskets))
    # At a minimum support of 1/n, this collects at most n times the average basket size.
    frequent_items = [row.item for row in singletons.collect()]
    baskets = baskets.select(
        F.filter("items", lambda item: item.isin(frequent_items)).alias("items")
    )
    pairs = count_item_pairs(baskets, min_baskets)
    levels = [
        singletons.select(array("item").alias("item_set"), "baskets"),
        written(pairs.select(array("item_a", "item_b").alias("item_set"), "baskets")),
    ]
    empty_set = array().cast("array<string>").alias("item_set")
    candidates = _extend_itemsets(
        baskets.filter(array_size("items") > 2).select(empty_set, "items")
    )
    while not levels[-1].isEmpty():
        candidates = checkpoint(
            _extend_itemsets(_prune_infrequent_items(candidates, levels[-1]))
        )
        counts = (
            _extend_itemsets(candidates)
            .groupBy("item_set")
            .agg(count("*").alias("baskets"))
        )
        levels.append(written(counts.filter(col("baskets") >= min_baskets)))
    return union_all(levels)


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Extend ``item_set`` with each element of ``items``, keeping only the subsequent items."""
    exploded = candidates.select("*", posexplode("items").alias("position", "item"))
    return exploded.select(
        concat("item_set", array("item")).alias("item_set"),
        F.slice("items", col("position") + 2, array_size("items")).alias("items"),
    )


def _prune_infrequent_items(
    candidates: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Keep only the items that extend each candidate to a frequent itemset."""
    prefix = F.slice("item_set", 1, array_size("item_set") - 1).alias("item_set")
    last_items = collect_list(element_at("item_set", -1))
    extensions = frequent_itemsets.groupBy(prefix).agg(last_items.alias("next"))
    pruned = salted_join(candidates, extensions, ["item_set"]).select(
        "item_set", array_intersect("items", "next").alias("items")
    )
    return pruned.filter(array_size("items") > 1)
