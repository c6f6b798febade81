"""A store of named Parquet tables with atomic multi-table commits.

Spark's overwrite deletes a table before writing the new one, and no transaction spans two writes.
A warehouse needs atomicity in both cases: dimension and fact tables must switch together because a
rebuild changes the keys, and appended rows must be committed with the record of that append.

Each batch of rows is therefore written to a new folder, and a small numbered manifest then lists the
folders that make up each table. A job that fails midway leaves only unreferenced folders.
The store never deletes data; ``unused_folders`` lists what a retention job can remove.
"""

from __future__ import annotations

import json
import math
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.schemas import validate_schema
from tillhouse.session import create_small_dataframe, new_temp_path
from tillhouse.sources.filesystem import SharedPath

INTERNAL_TABLE_PREFIX = "_"
PARTITION_PREFIX = "part="
# Appended folders below this size are compacted once this many accumulate in the same size tier.
SMALL_FOLDER_BYTES = 8 * 1024**3
FOLDERS_PER_COMPACTION = 8


class MissingTableError(LookupError):
    """Raised when a required table doesn't exist in the store."""


class WriteConflictError(RuntimeError):
    """Raised when another job modified a table while this job was writing to it."""


@dataclass(frozen=True)
class TableVersion:
    """A table's data folders, its schema as JSON, writer-supplied metadata, and the sizes of small appends."""

    folders: list[str]
    schema: dict[str, Any]
    notes: dict[str, Any] = field(default_factory=dict)
    small: dict[str, int] = field(default_factory=dict)


class TableStore:
    """The tables stored under ``root``. The folder is created by the first write."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._lock = threading.RLock()
        self._tables: dict[str, TableVersion] = {}
        manifests = [
            name
            for name in SharedPath(spark, f"{self.root}/manifests").children()
            if name.endswith(".json")
        ]
        self._next_manifest = (
            int(manifests[-1].removesuffix(".json")) if manifests else 1
        )

    @classmethod
    def temporary(cls, spark: SparkSession, purpose: str = "warehouse") -> TableStore:
        """Create an empty store in the session's temporary folder."""
        return cls(spark, new_temp_path(spark, purpose))

    def __contains__(self, name: str) -> bool:
        return name in self.versions()

    def __getitem__(self, name: str) -> DataFrame:
        return self.snapshot([name])[name]

    def names(self) -> list[str]:
        """Return the sorted table names, excluding internal tables."""
        return sorted(
            name
            for name in self.versions()
            if not name.startswith(INTERNAL_TABLE_PREFIX)
        )

    def snapshot(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Return a consistent snapshot of the given tables, unaffected by later commits."""
        versions = self.versions()
        if missing := [name for name in names if name not in versions]:
            raise MissingTableError(f"{self.root} has no table {', '.join(missing)}")
        return {name: self.read(versions[name]) for name in names}

    def register_views(self) -> None:
        """Register the current snapshot of each table as a temporary view of the same name."""
        for name, df in self.snapshot(self.names()).items():
            df.createOrReplaceTempView(name)

    def folders(self, name: str) -> list[str]:
        """Return the table's current data paths, for tools that read the Parquet files directly."""
        return [self.path(folder) for folder in self.versions()[name].folders]

    def notes(self, name: str) -> dict[str, Any]:
        """Return the metadata from the table's last write, or an empty dict if the table doesn't exist."""
        version = self.versions().get(name)
        return version.notes if version else {}

    def versions(self) -> dict[str, TableVersion]:
        """Return the current version of every table."""
        with self._lock:
            while (manifest := self._upcoming_manifest()).exists():
                self._tables = {
                    name: TableVersion(**entry)
                    for name, entry in json.loads(manifest.read_text()).items()
                }
                self._next_manifest += 1
            return self._tables

    def read(self, version: TableVersion) -> DataFrame:
        """Read a specific version of a table."""
        schema = StructType.fromJson(version.schema)
        if not version.folders:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self.path, version.folders))

    def path(self, folder: str) -> str:
        """Resolve a table version's folder to a full path. Linked folders are already fully qualified."""
        return folder if ":/" in folder else f"{self.root}/tables/{folder}"

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction, and commit its writes atomically if the block exits without an error."""
        txn = Transaction(self)
        yield txn
        with self._lock:
            current_versions = self.versions()
            if conflicts := [
                name
                for name in txn.written
                if current_versions.get(name) != txn.base.get(name)
            ]:
                raise WriteConflictError(
                    f"{', '.join(conflicts)} in {self.root} changed during this job; run it again"
                )
            if txn.written:
                tables = {
                    name: asdict(version)
                    for name, version in {**current_versions, **txn.written}.items()
                }
                self._upcoming_manifest().create_text(json.dumps(tables))

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **metadata: Any,
    ) -> DataFrame:
        """Overwrite a single table and return the stored result."""
        with self.change() as txn:
            return txn.replace(name, rows, partition_by, **metadata)

    def ensure(self, name: str, schema: StructType, **metadata: Any) -> None:
        """Create an empty table if it doesn't already exist."""
        with self.change() as txn:
            if name not in txn.base:
                txn.create(name, schema, **metadata)

    def compact(self, name: str) -> None:
        """Compact a table built from many small appends into evenly sized files."""
        with self.change() as txn:
            rows, version = txn[name], txn.base[name]
            # Tables written by replace_parts are rewritten incrementally, and their partitions must stay separate.
            if len(version.folders) > 1 and PARTITION_PREFIX not in version.folders[0]:
                txn.replace(name, rows.hint("rebalance"), **version.notes)

    def unused_folders(self) -> list[str]:
        """List folders from superseded versions and uncommitted writes. They can be deleted once no job is running."""
        referenced = {
            tuple(folder.split("/")[:2])
            for version in self.versions().values()
            for folder in version.folders
        }
        return [
            self.path(f"{table}/{batch}")
            for table in SharedPath(self.spark, self.path("")).children()
            for batch in SharedPath(self.spark, self.path(table)).children()
            if (table, batch) not in referenced
        ]

    def _upcoming_manifest(self) -> SharedPath:
        return SharedPath(
            self.spark, f"{self.root}/manifests/{self._next_manifest:012d}.json"
        )


class Transaction:
    """A set of writes that commit atomically. Each write runs eagerly, so later ones can read its rows."""

    def __init__(self, store: TableStore) -> None:
        self._store = store
        self.base = store.versions()
        self.written: dict[str, TableVersion] = {}

    def __contains__(self, name: str) -> bool:
        return name in self.written or name in self.base

    def __getitem__(self, name: str) -> DataFrame:
        version = self.written.get(name) or self.base.get(name)
        if version is None:
            raise MissingTableError(f"{self._store.root} has no table {name}")
        return self._store.read(version)

    def create(self, name: str, schema: StructType, **metadata: Any) -> None:
        """Create an empty table, replacing any existing one."""
        self.written[name] = TableVersion([], schema.jsonValue(), metadata)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **metadata: Any,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        self.written[name] = TableVersion(
            [self._write(name, rows, partition_by)], rows.schema.jsonValue(), metadata
        )
        return self[name]

    def append(
        self, name: str, rows: DataFrame, sort_by: Sequence[str] = (), **metadata: Any
    ) -> None:
        """Append ``rows``, sorting each file by ``sort_by``.

        Size-tiered compaction of small appends keeps the folder count low regardless of the number of batches,
        and rewrites a row once per eightfold growth. Large appends and rows written by ``replace`` are never rewritten.
        """
        previous = self._extendable(name, rows)
        folders, small_folder_sizes = list(previous.folders), dict(previous.small)
        while True:
            folders.append(
                self._write(
                    name, rows.sortWithinPartitions(*sort_by) if sort_by else rows
                )
            )
            size = SharedPath(self._store.spark, self._store.path(folders[-1])).size()
            if size < SMALL_FOLDER_BYTES:
                small_folder_sizes[folders[-1]] = size
            tier_folders = [
                folder
                for folder, folder_size in small_folder_sizes.items()
                if _get_size_tier(folder_size) == _get_size_tier(size)
            ]
            if len(tier_folders) < FOLDERS_PER_COMPACTION:
                break
            rows = self._store.read(TableVersion(tier_folders, previous.schema)).hint(
                "rebalance"
            )
            folders = [folder for folder in folders if folder not in tier_folders]
            small_folder_sizes = {
                folder: folder_size
                for folder, folder_size in small_folder_sizes.items()
                if folder not in tier_folders
            }
        self.written[name] = TableVersion(
            folders, previous.schema, previous.notes | metadata, small_folder_sizes
        )

    def link(self, name: str, path: str) -> None:
        """Add external Parquet files to the table without copying them. Missing columns are read as null.

        The store treats these files as read-only and never includes them in ``unused_folders``.
        """
        previous = self.written.get(name) or self.base[name]
        folders = [*previous.folders, SharedPath(self._store.spark, path).qualified()]
        self.written[name] = TableVersion(
            folders, previous.schema, previous.notes, previous.small
        )

    def parts(self, name: str, partition_values: Sequence[str]) -> DataFrame:
        """Read only the given partitions of a table."""
        version = self.written.get(name) or self.base[name]
        folders = [
            folder
            for folder in version.folders
            if folder.rpartition(PARTITION_PREFIX)[2] in partition_values
        ]
        return self._store.read(TableVersion(folders, version.schema))

    def replace_parts(
        self, name: str, rows: DataFrame, partition_expr: Column, **metadata: Any
    ) -> None:
        """Overwrite only the partitions present in ``rows``. The table must always be written with this method."""
        previous = self._extendable(name, rows)
        batch_folder = self._write(
            name,
            rows.withColumn("part", partition_expr).hint("rebalance", "part"),
            ["part"],
        )
        entries = SharedPath(
            self._store.spark, self._store.path(batch_folder)
        ).children()
        partitions = [entry for entry in entries if entry.startswith(PARTITION_PREFIX)]
        unchanged_folders = [
            folder
            for folder in previous.folders
            if folder.rpartition("/")[2] not in partitions
        ]
        folders = unchanged_folders + [
            f"{batch_folder}/{entry}" for entry in partitions
        ]
        self.written[name] = TableVersion(
            folders, previous.schema, previous.notes | metadata
        )

    def promote(self, draft_table: str, name: str) -> None:
        """Publish the internal table ``draft_table`` as ``name``, without copying its rows."""
        self.written[name] = self.base[draft_table]
        self.note(draft_table)

    def note(self, name: str, **metadata: Any) -> None:
        """Store metadata in an internal table that has no rows."""
        self.create(name, StructType(), **metadata)

    def _extendable(self, name: str, rows: DataFrame) -> TableVersion:
        version = (
            self.written.get(name)
            or self.base.get(name)
            or TableVersion([], rows.schema.jsonValue())
        )
        validate_schema(rows, StructType.fromJson(version.schema), name)
        return version

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(self._store.path(folder))
        return folder


def _get_size_tier(size: int) -> int:
    return int(math.log(max(size, 1), FOLDERS_PER_COMPACTION))
