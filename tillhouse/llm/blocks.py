"""Block-wise corpus processing, with corpus-wide aggregates for the keys in each block.

Operators that process every shingle or anchor in a corpus produce hundreds of keys per document.
One Spark row per key would be several times larger than the text, so keys are shuffled in packed
*cells*: one binary value per source and destination.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nvl, octet_length, pmod, xxhash64

from tillhouse.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    lengths_to_segment_ids,
    find_runs,
)
from tillhouse.llm.documents import DOCUMENT_KEY, select_keyed_text
from tillhouse.llm.tasks import ROW_BYTES, Columns, map_cogroups, map_groups

BLOCK_BYTES = 2 << 20

_BLOCKS_PER_BUCKET = 4


def pack_cells(
    destinations: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct destinations and one cell of records for each, preserving input order."""
    order = np.argsort(destinations, kind="stable")
    starts, _ = find_runs(destinations[order])
    cells = to_binary_column(records.take(order), np.append(starts, len(order)))
    return destinations[order[starts]].astype(np.int64), cells


def unpack_cells(
    cells: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated records of all cells and the record offset of each cell."""
    data, offsets = flatten_binary_column(cells)
    return data.view(dtype), offsets // dtype.itemsize


@dataclass(frozen=True)
class KeyedAggregation:
    """An aggregation over all occurrences of each key in the corpus.

    ``occurrences`` takes a block and returns 64-bit key hashes, a value for each, and any
    intermediate state to reuse later. ``combine`` reduces the runs of values that start at the
    given offsets, and must be associative and commutative.

    Keys are truncated to 32 bits within their bucket, so about one in 5,000 collides with another
    and shares its total. Totals may therefore guide a search, but must not determine its result.
    """

    dtype: np.dtype
    occurrences: Callable[[pa.Table], tuple[np.ndarray, np.ndarray, Any]]
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def reduced(self, keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the sorted distinct keys, their aggregated values, and the inverse indices."""
        order = np.argsort(keys)
        starts, sizes = find_runs(keys[order])
        inverse = np.empty(len(keys), np.int64)
        inverse[order] = lengths_to_segment_ids(sizes)
        return keys[order[starts]], self.combine(values.take(order), starts), inverse


class DocumentBlocks:
    """The distinct documents of a table, hash-partitioned into blocks of about ``block_bytes``.

    Block assignment is independent of the input partitioning, so a block recomputed after executor
    loss contains the same documents. The texts are shuffled once, unless a row has too many
    duplicates to fit in one block, in which case duplicates are pre-aggregated.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        df = select_keyed_text(docs)
        row_bytes = nvl(octet_length("text"), lit(0)) + ROW_BYTES
        doc_sizes = df.groupBy(*DOCUMENT_KEY).agg(
            F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
        )
        total_bytes, max_duplicate_bytes = doc_sizes.agg(
            F.sum("all"), F.max(col("all") - col("one"))
        ).first()
        if (max_duplicate_bytes or 0) > block_bytes:
            df = df.groupBy(*df.columns).agg(count("*").alias("rows"))
        else:
            df = df.withColumn("rows", lit(1).cast("long"))
        self.count = -(-(total_bytes or 1) // block_bytes)
        self._rows = df.withColumn(
            "block", pmod(xxhash64(*DOCUMENT_KEY), lit(self.count))
        )

    def map_with_totals(
        self,
        aggregation: KeyedAggregation,
        func: Callable[[pa.Table, np.ndarray, Any], Columns],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with each block, the corpus-wide total for each occurrence, and its state.

        Keys are pre-aggregated within each block, so a key that appears in every document adds only
        one record per block to its bucket. Each bucket returns its totals in request order.
        """
        num_buckets = -(-self.count // _BLOCKS_PER_BUCKET)

        def aggregate_block(block: pa.Table) -> tuple[Any, ...]:
            hashes, values, state = aggregation.occurrences(block)
            keys = ((hashes >> 32) * np.uint64(num_buckets) >> 32 << 32) | (
                hashes & 0xFFFFFFFF
            )
            return *aggregation.reduced(keys, values), state

        def build_requests(block: pa.Table) -> Columns:
            keys, values, _, _ = aggregate_block(_sort_and_deduplicate(block))
            starts, _ = find_runs(keys >> 32)
            offsets = np.append(starts, len(keys))
            bucket_ids = (keys[starts] >> 32).view(np.int64)
            cells = [
                to_binary_column(column, offsets)
                for column in (values, keys.astype(np.uint32))
            ]
            return [pa.repeat(block["block"][0], len(bucket_ids)), bucket_ids, *cells]

        def aggregate_bucket(requests: pa.Table) -> Columns:
            keys, offsets = unpack_cells(requests["keys"], np.dtype(np.uint32))
            _, totals, inverse = aggregation.reduced(
                keys, unpack_cells(requests["values"], aggregation.dtype)[0]
            )
            cells = to_binary_column(totals.take(inverse), offsets)
            return [requests["block"], requests["bucket"], cells]

        def apply_with_totals(block: pa.Table, responses: pa.Table) -> Columns:
            _, _, inverse, state = aggregate_block(block)
            totals, _ = unpack_cells(
                responses.sort_by("bucket")["values"], aggregation.dtype
            )
            return func(block, totals.take(inverse), state)

        cell_schema = "block long, bucket long, values binary"
        requests = map_groups(
            self._dealt(), ["block"], build_requests, f"{cell_schema}, keys binary"
        )
        return self.map_with(
            map_groups(requests, ["bucket"], aggregate_bucket, cell_schema),
            apply_with_totals,
            schema,
        )

    def map_with(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with ``messages`` on ``block`` and apply ``func`` to each group.

        A block's documents are deduplicated and sorted by key, with their row count in ``rows``.
        """
        return map_cogroups(
            self._dealt(),
            messages,
            "block",
            lambda block, block_messages: func(
                _sort_and_deduplicate(block), block_messages
            ),
            schema,
        )

    def _dealt(self) -> DataFrame:
        return self._rows.repartition("block")


def _sort_and_deduplicate(block: pa.Table) -> pa.Table:
    indexed = block.append_column("place", pa.array(np.arange(len(block))))
    grouped = indexed.group_by(DOCUMENT_KEY, use_threads=False)
    distinct = grouped.aggregate([("place", "min"), ("rows", "sum")])
    distinct = distinct.sort_by([(column, "ascending") for column in DOCUMENT_KEY])
    deduplicated = block.drop_columns("rows").take(distinct["place_min"])
    return deduplicated.append_column("rows", distinct["rows_sum"])
