"""Helpers for running this package's Python code in Spark tasks, on size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillhouse
from tillhouse.llm.arrays import slices_by_weight
from tillhouse.scratch import create_scratch_dir, written
from tillhouse.sources.filesystem import Location

Columns = Sequence[pa.Array | pa.ChunkedArray | np.ndarray | list]

CHUNK_BYTES = 1 << 20
ROW_BYTES = 64
# At under 100 bytes per row, this keeps a broadcast below 20 MB.
MAX_BROADCAST_ROWS = 200_000

_PACKAGE_FILE = "tillhouse-tasks.zip"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def ship_package(spark: SparkSession) -> None:
    """Make the library importable on executors that don't have it installed."""
    if any(url.endswith(_PACKAGE_FILE) for url in spark.sparkContext.listFiles):
        return
    package_dir = Path(tillhouse.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    scratch_dir = Location(spark, create_scratch_dir(spark, "code"))
    scratch_dir.create_child(_PACKAGE_FILE, buffer.getvalue())
    spark.sparkContext.addPyFile(scratch_dir.child(_PACKAGE_FILE).qualified_url())


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in shared scratch storage and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return written(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast a materialised table of narrow rows if it is small, to avoid shuffling text."""
    return keys.hint("broadcast") if keys.count() <= MAX_BROADCAST_ROWS else keys


def _make_table_builder(
    df: DataFrame, schema: str | StructType
) -> Callable[[Columns], pa.Table]:
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda columns: pa.Table.from_arrays(list(columns), schema=arrow_schema)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    size_column: str = "text",
    limit: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``limit`` bytes, or list elements, in ``size_column``."""
    for batch in batches:
        column = batch[size_column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        )
        weights = length_fn(column).fill_null(0).to_numpy() + ROW_BYTES
        yield from (batch[row_slice] for row_slice in slices_by_weight(weights, limit))


def map_chunks(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str | StructType,
    size_column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``function``, which yields output columns, to each chunk of about ``chunk_bytes``."""
    build_table = _make_table_builder(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, size_column, chunk_bytes):
            for columns in function(chunk):
                yield from build_table(columns).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``function``, which returns columns, to each group. Group sizes must be bounded."""
    build_table = _make_table_builder(df, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return build_table(function(group))

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_packs(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but batch small groups of texts together, never splitting a group."""
    build_table = _make_table_builder(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for chunk in split_batches(batches):
            last_group = chunk["_group"][-1]
            split_idx = pc.index(chunk["_group"], last_group).as_py()
            if split_idx or buffered and buffered[0]["_group"][0] != last_group:
                complete_groups = pa.Table.from_batches([*buffered, chunk[:split_idx]])
                buffered = []
                yield from build_table(function(complete_groups)).to_batches()
            buffered.append(chunk[split_idx:])
        if buffered:
            yield from build_table(
                function(pa.Table.from_batches(buffered))
            ).to_batches()

    partitioned = df.withColumn("_group", xxhash64(*keys)).repartition("_group")
    return partitioned.sortWithinPartitions("_group").mapInArrow(
        process_partition, schema
    )


def map_cogroups(
    df: DataFrame,
    other: DataFrame,
    key: str,
    function: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but also pass ``function`` the rows of ``other`` with the same key."""
    build_table = _make_table_builder(df, schema)
    cogrouped = df.groupBy(key).cogroup(other.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left, right: build_table(function(left, right)), schema
    )


def with_computed_columns(
    df: DataFrame,
    source_column: str,
    function: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns that ``function`` computes from ``source_column``."""
    added_schema = StructType.fromDDL(schema)
    retained_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in added_schema.names
    ]
    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    source_alias = f"_{df.columns.index(source_column)}"

    def append_columns(chunk: pa.RecordBatch) -> Iterator[Columns]:
        yield [*chunk.select(retained_indices).columns, *function(chunk[source_alias])]

    output_schema = StructType(
        [*(positional_df.schema[i] for i in retained_indices), *added_schema]
    )
    result = map_chunks(
        positional_df, append_columns, output_schema, source_alias, chunk_bytes
    )
    return result.toDF(*(df.columns[i] for i in retained_indices), *added_schema.names)
