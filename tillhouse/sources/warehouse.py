"""A versioned Parquet warehouse with atomic multi-table commits.

Overwriting a Parquet directory leaves it empty or incomplete if the job fails. Every change is
therefore written to new directories, and a manifest, written last, lists those of each table::

    <root>/v00000007-1f3a9c2e/fct_orders/part=2026-08-24/*.parquet
    <root>/_manifests/00000007.json

Updates are merge-on-read: they append the new row and a *tombstone* for the old row's key, which
readers use to filter it out. When a partition has too many directories, the small ones are
compacted into one. Large ones are rewritten only once later changes reach a comparable size.

This module never deletes files, so readers get snapshot isolation. ``unused_folders`` tells a
retention job what the current version no longer needs. Only one writer at a time is supported.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, nvl

from tillhouse.operators.frames import get_schema_ddl, create_literal_df
from tillhouse.sources.filesystem import Location

PartitionDirs = dict[str, list[str]]

# Partition value used for unpartitioned tables.
DEFAULT_PARTITION = "whole"
MAX_DIRS = 8
# Every version stays on disk, so use a codec with a better compression ratio than Snappy.
COMPRESSION = "zstd"

_MANIFESTS_DIR = "_manifests"
_PARTITION_COLUMN = "part"
_VERSION_COLUMN = "_version"
_COMPACTION_RATIO = 4


@dataclass(frozen=True)
class StoredTable:
    """A table's entry in the manifest.

    ``folders`` and ``retired`` map each partition to its data and tombstone directories, relative
    to the root. Tombstones identify deleted rows by the ``key`` columns. ``origin`` is an opaque
    fingerprint that the writing job uses to detect unchanged inputs.
    """

    layer: str
    ddl: str
    folders: PartitionDirs
    origin: str | None = None
    key: list[str] = field(default_factory=list)
    retired: PartitionDirs = field(default_factory=dict)


class Warehouse(Mapping[str, DataFrame]):
    """A snapshot of the published tables under ``root``, taken when opened and keyed by name.

    ``notes`` holds metadata that jobs publish along with their tables, such as the last
    micro-batch applied.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.version = 0
        self.tables: dict[str, StoredTable] = {}
        self.notes: dict[str, Any] = {}
        self._manifests = self.root.child(_MANIFESTS_DIR)
        manifest_files = [
            name for name in self._manifests.child_names() if name.endswith(".json")
        ]
        if manifest_files:
            manifest = json.loads(self._manifests.child(manifest_files[-1]).read_text())
            self.version = manifest["version"]
            self.notes = manifest["notes"]
            self.tables = {
                name: StoredTable(**entry) for name, entry in manifest["tables"].items()
            }

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(self.tables[name])

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def require_published(self) -> None:
        """Raise ``FileNotFoundError`` if no version has been published."""
        if self.version == 0:
            raise FileNotFoundError(f"nothing has been published at {self.root.url}")

    def names_in(self, layer: str) -> list[str]:
        """Return the sorted table names in a layer."""
        return sorted(
            name for name, table in self.tables.items() if table.layer == layer
        )

    def origin(self, name: str) -> str | None:
        """Return a table's input fingerprint, or None if the table or fingerprint is missing."""
        return self.tables[name].origin if name in self else None

    def paths(self, table: StoredTable) -> list[str]:
        """Return a table's Parquet directories, which may still contain tombstoned rows."""
        return self._paths(table.folders)

    def read(
        self, table: StoredTable, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table or selected partitions, applying tombstones. Pruned paths aren't listed."""
        if not self._paths(table.retired, partitions):
            return self.scan(table.folders, table.ddl, partitions)
        df = self.scan(table.folders, _add_version_column(table.ddl), partitions)
        tombstones_df = self.scan(
            table.retired, _add_version_column(table.ddl), partitions
        )
        is_older = nvl(df[_VERSION_COLUMN], lit(0)) < tombstones_df[_VERSION_COLUMN]
        keys_match = [df[column] == tombstones_df[column] for column in table.key]
        return df.join(tombstones_df, [*keys_match, is_older], "left_anti").drop(
            _VERSION_COLUMN
        )

    def scan(
        self, dirs: PartitionDirs, ddl: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given directories without applying tombstones."""
        if paths := self._paths(dirs, partitions):
            return self.spark.read.schema(ddl).parquet(*paths)
        return create_literal_df(self.spark, [], ddl)

    def read_files(self, name: str) -> DataFrame:
        """Read a table's raw Parquet files with their physical schema, as external tools would."""
        return self.spark.read.parquet(*self.paths(self.tables[name]))

    def draft(self) -> "Draft":
        """Start a draft of the next version."""
        return Draft(self)

    def publish(
        self, version: int, tables: Mapping[str, StoredTable], notes: Mapping[str, Any]
    ) -> None:
        """Commit staged tables by writing a manifest. Fails if ``version`` is already published."""
        tables, notes = {**self.tables, **tables}, {**self.notes, **notes}
        entries = {name: asdict(table) for name, table in tables.items()}
        manifest = {"version": version, "tables": entries, "notes": notes}
        self._manifests.create_child(
            f"{version:08d}.json", json.dumps(manifest, indent=1)
        )
        self.version, self.tables, self.notes = version, tables, notes

    def unused_folders(self) -> list[str]:
        """Return old or abandoned table directories that the current version doesn't reference."""
        referenced_dirs = {
            tuple(path.split("/")[:2])
            for table in self.tables.values()
            for dirs in [*table.folders.values(), *table.retired.values()]
            for path in dirs
        }
        return [
            f"{self.root.url}/{version}/{name}"
            for version in self.root.child_names()
            if _format_version_prefix(1)
            < version
            < _format_version_prefix(self.version + 1)
            for name in self.root.child(version).child_names()
            if (version, name) not in referenced_dirs
        ]

    def _paths(
        self, dirs: PartitionDirs, partitions: Collection[str] | None = None
    ) -> list[str]:
        selected_partitions = (
            part for part in dirs if partitions is None or part in partitions
        )
        return [
            f"{self.root.url}/{path}"
            for part in selected_partitions
            for path in dirs[part]
        ]


class Draft:
    """A transaction whose staged writes are invisible to readers until ``publish``.

    A draft writes each table at most once, and different tables may be written concurrently. A
    ``partition`` expression must evaluate to a non-null date or number. Every task writes one file
    per partition value it holds, so repartition first. Columns prefixed with an underscore are
    stored and returned to the caller, but excluded from the table schema.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.version = warehouse.version + 1
        self.notes: dict[str, Any] = {}
        self._folder = f"{_format_version_prefix(self.version)}{uuid.uuid4().hex[:8]}"
        self._tables: dict[str, StoredTable] = {}

    def replace(
        self,
        name: str,
        df: DataFrame,
        layer: str,
        origin: str | None = None,
        partition: Column | None = None,
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the rows read back from storage."""
        dirs = self._write(name, df, partition)
        self._tables[name] = StoredTable(layer, _get_public_ddl(df), dirs, origin)
        return self.warehouse.scan(dirs, get_schema_ddl(df))

    def replace_several(
        self,
        layers: Mapping[str, str],
        df: DataFrame,
        table: Column,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the tables in ``layers`` in one pass. ``table`` names each row's target."""
        dirs = self._write("-".join(layers), df, table, sort_by)
        for name, layer in layers.items():
            self._tables[name] = StoredTable(
                layer, get_schema_ddl(df), {DEFAULT_PARTITION: dirs.get(name, [])}
            )

    def append(
        self,
        name: str,
        df: DataFrame,
        layer: str,
        partition: Column | None = None,
        drop_partitions: Collection[str] = (),
        retiring: DataFrame | None = None,
    ) -> DataFrame:
        """Append ``df`` to a table and return the new rows read back from storage.

        First drop ``drop_partitions`` and tombstone existing rows that match a row of ``retiring``
        on all of its columns. These key columns must determine the partition and never change.
        """
        existing = self.warehouse.tables.get(name) or StoredTable(layer, "", {})
        if partition is None:
            partition = lit(DEFAULT_PARTITION)
        elif DEFAULT_PARTITION in existing.folders:
            raise ValueError(
                f"{name} was written whole, so it has no partitions to merge into"
            )
        key_columns, tombstone_dirs = existing.key, {}
        if retiring is not None:
            key_columns = retiring.columns
            if existing.folders:
                keys_df = rebalance_partitions(self._stamped(retiring), partition)
                tombstone_dirs = self._write(f"{name}-retired", keys_df, partition)
        new_dirs = self._write(name, self._stamped(df), partition, key_columns)
        table = StoredTable(
            layer,
            _get_public_ddl(df),
            _merge_partition_dirs(existing.folders, new_dirs, drop_partitions),
            key=key_columns,
            retired=_merge_partition_dirs(
                existing.retired, tombstone_dirs, drop_partitions
            ),
        )
        self._tables[name] = self._folded(name, table, partition)
        return self.warehouse.scan(new_dirs, get_schema_ddl(df))

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, including this draft's staged changes."""
        return self.warehouse.read(self._table(name), partitions)

    def partitions(self, name: str) -> list[str]:
        """Return a table's sorted partition values, including staged changes."""
        return sorted(self._table(name).folders)

    def published(
        self,
        name: str,
        template_df: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a table as last published. A new table is empty, with ``template_df``'s schema."""
        table = self.warehouse.tables.get(name) or StoredTable(
            "", get_schema_ddl(template_df), {}
        )
        return self.warehouse.read(table, partitions)

    def set_origin(self, name: str, origin: str) -> None:
        """Record an input fingerprint that only became known during the write."""
        self._tables[name] = replace(self._tables[name], origin=origin)

    def withdraw(self, name: str) -> None:
        """Discard a table's staged changes, leaving its published data unchanged."""
        self._tables.pop(name, None)

    def publish(self) -> None:
        self.warehouse.publish(self.version, self._tables, self.notes)

    def _table(self, name: str) -> StoredTable:
        return self._tables.get(name) or self.warehouse.tables[name]

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_VERSION_COLUMN, lit(self.version))

    def _folded(self, name: str, table: StoredTable, partition: Column) -> StoredTable:
        """Compact small directories in partitions over ``MAX_DIRS``; return the updated entry."""
        large_dirs = {
            part: dirs[: self._count_large(dirs, table.retired.get(part, []))]
            for part, dirs in table.folders.items()
            if len(dirs) + len(table.retired.get(part, [])) > MAX_DIRS
        }
        if not large_dirs:
            return table

        def write_compacted(suffix: str, df: DataFrame) -> PartitionDirs:
            return self._write(
                f"{name}-{suffix}",
                rebalance_partitions(df, partition),
                partition,
                table.key,
            )

        small_dirs = {
            part: table.folders[part][len(dirs) :] for part, dirs in large_dirs.items()
        }
        df = self._stamped(
            self.warehouse.read(replace(table, folders=small_dirs), small_dirs)
        )
        data_dirs = _merge_partition_dirs(large_dirs, write_compacted("folded", df))
        tombstone_dirs = {}
        if tombstone_partitions := [
            part for part in table.retired if large_dirs.get(part)
        ]:
            keys_df = self.warehouse.scan(
                table.retired, _add_version_column(table.ddl), tombstone_partitions
            )
            tombstone_dirs = write_compacted(
                "retired-folded", keys_df.select(*table.key, _VERSION_COLUMN)
            )
        return replace(
            table,
            folders=_merge_partition_dirs(table.folders, data_dirs, large_dirs),
            retired=_merge_partition_dirs(table.retired, tombstone_dirs, large_dirs),
        )

    def _count_large(self, data_dirs: list[str], tombstone_dirs: list[str]) -> int:
        """Count the oldest directories that are each far larger than newer data plus tombstones."""
        sizes = [
            self.warehouse.root.child(path).size()
            for path in [*data_dirs, *tombstone_dirs]
        ]
        limit = min(len(data_dirs), MAX_DIRS // 2)
        return next(
            (
                n
                for n in range(limit)
                if sizes[n] <= _COMPACTION_RATIO * sum(sizes[n + 1 :])
            ),
            limit,
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition: Column | None,
        sort_by: Sequence[str] = (),
    ) -> PartitionDirs:
        table_dir = f"{self._folder}/{name}"
        target = self.warehouse.root.child(table_dir)
        if partition is None:
            df.write.parquet(target.url, compression=COMPRESSION)
            return {DEFAULT_PARTITION: [table_dir]}
        with_partition_df = df.withColumn(_PARTITION_COLUMN, partition)
        sorted_df = with_partition_df.sortWithinPartitions(_PARTITION_COLUMN, *sort_by)
        sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            target.url, compression=COMPRESSION
        )
        prefix = f"{_PARTITION_COLUMN}="
        return {
            child.removeprefix(prefix): [f"{table_dir}/{child}"]
            for child in target.child_names()
            if child.startswith(prefix)
        }


def get_partition_values(df: DataFrame, partition: Column) -> set[str]:
    """Collect the distinct partition values of ``df``. There is at most one per calendar day."""
    return {str(value) for (value,) in df.select(partition).distinct().collect()}


def rebalance_partitions(df: DataFrame, partition: Column) -> DataFrame:
    """Rebalance ``df`` for writing, coalescing small partitions and splitting skewed ones."""
    with_partition_df = df.withColumn(_PARTITION_COLUMN, partition)
    return with_partition_df.hint("rebalance", _PARTITION_COLUMN).drop(
        _PARTITION_COLUMN
    )


def _merge_partition_dirs(
    existing: PartitionDirs, added: PartitionDirs, drop_partitions: Collection[str] = ()
) -> PartitionDirs:
    retained = {
        part: dirs for part, dirs in existing.items() if part not in drop_partitions
    }
    merged = {
        part: retained.get(part, []) + added.get(part, [])
        for part in {**retained, **added}
    }
    return {part: dirs for part, dirs in merged.items() if dirs}


def _get_public_ddl(df: DataFrame) -> str:
    return get_schema_ddl(
        df.drop(*(column for column in df.columns if column.startswith("_")))
    )


def _add_version_column(ddl: str) -> str:
    return f"{ddl}, {_VERSION_COLUMN} int"


def _format_version_prefix(version: int) -> str:
    return f"v{version:08d}-"
