"""A Parquet table store with atomic multi-table commits.

Plain Parquet supports neither updates nor transactions, and overwriting a folder breaks concurrent
readers. Every write therefore goes to a new folder, and each snapshot of the store, an *edition*,
has a small numbered JSON manifest listing the folders that make up each table::

    <store>/editions/0000000007.json
    <store>/fact_sales/write=00000007-3f9c2a1b/calendar_year=2013/part-*.parquet

Publishing the manifest commits all tables atomically. An interrupted job leaves only orphaned
folders, which readers never see. A store supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import NotLoadedError, StaleSnapshotError
from tallyhouse.operators.constraints import ConstraintCheck, validate_all_constraints
from tallyhouse.operators.narrowing import KEY_BLOCK, key_block, build_key_filter
from tallyhouse.operators.packing import pack_money_columns, unpack_money_columns
from tallyhouse.operators.ranges import RANGE
from tallyhouse.operators.reshape import latest_per_key
from tallyhouse.operators.sizing import (
    estimate_input_bytes,
    shuffle_partitions,
    required_partitions,
)
from tallyhouse.sources.folder import Folder, create_scratch_folder
from tallyhouse.sources.table import Table

MERGE_EVERY = 16
MERGED_FILE_BYTES = 128 * 1024 * 1024

_WRITE_PARTITION = "write"

# Zstandard already compresses repeated values, so dictionary encoding would add no benefit.
_COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class _TableFiles:
    """A table's manifest entry. Rows in ``updates`` supersede those in ``folders`` by key."""

    ddl: str
    key: Sequence[str] = ()
    writes: int = 0
    folders: Sequence[str] = ()
    updates: Sequence[str] = ()
    bytes_until_compaction: int = 0


class Store:
    """A root folder containing table data and edition manifests."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Store:
        """Return the store at ``path``, which need not exist yet."""
        return cls(Folder(spark, path))

    @classmethod
    def temporary(cls, spark: SparkSession, purpose: str) -> Store:
        """Create an empty store in shared scratch space, deleted when the application exits."""
        return cls(create_scratch_folder(spark, purpose))

    def latest(self) -> int:
        """Return the latest edition number.

        Edition numbers are contiguous, so a binary search avoids a directory listing.
        """

        def is_missing(version: int) -> bool:
            return not (self.folder / "editions" / _edition_filename(version)).is_file()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def open(self, version: int | None = None) -> Edition:
        """Load the given edition, defaulting to the latest. Edition 0 is the empty store."""
        if version is None:
            version = self.latest()
        if version == 0:
            return Edition(self)
        manifest = json.loads(
            (self.folder / "editions").read_text(_edition_filename(version))
        )
        tables = {
            name: _TableFiles(**files) for name, files in manifest["tables"].items()
        }
        return Edition(self, version, manifest["notes"], tables)

    def write_files(self, table: Table, rows: DataFrame, folder: Folder) -> None:
        """Write rows to a new folder using the table's partitioning, clustering and sort order.

        Rows with a ``RANGE`` column are already clustered and are not shuffled again.
        """
        partition_columns = [table.partition_by] if table.partition_by else []
        needs_clustering = table.clustered and RANGE not in rows.columns
        rows = table.conform(rows)
        if table.by_key_block:
            partition_columns.append(KEY_BLOCK)
            rows = rows.withColumn(KEY_BLOCK, key_block(table.key[0]))
            rows = unpack_money_columns(
                pack_money_columns(rows).hint("rebalance", KEY_BLOCK)
            )
        if needs_clustering:
            range_columns = [*table.sort_by, *table.key]
            num_partitions = required_partitions(rows)
            partition_args = (
                [num_partitions]
                if num_partitions > shuffle_partitions(self.spark)
                else []
            )
            rows = unpack_money_columns(
                pack_money_columns(rows, but=range_columns).repartitionByRange(
                    *partition_args, *range_columns
                )
            )
        if table.sort_by:
            rows = rows.sortWithinPartitions(*partition_columns, *table.sort_by)
        # The manifest records completed writes, so no _SUCCESS marker is needed.
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.options(**_COMPRESSION_OPTIONS).partitionBy(*partition_columns).parquet(
            folder.path
        )

    def unused_folders(self, keep_editions: int = 7) -> list[str]:
        """Return the data folders not referenced by the last ``keep_editions`` editions.

        Intended for retention jobs. Call this only between loads, since the folders of a running
        load are also unreferenced until it publishes.
        """
        retained = [
            self.open(version) for version in range(self.latest() + 1)[-keep_editions:]
        ]
        referenced = {
            (name, folder.split("/")[0])
            for edition in retained
            for name, files in edition.tables.items()
            for folder in (*files.folders, *files.updates)
        }
        return [
            f"{self.folder.path}/{name}/{folder}"
            for name in self.folder.names()
            for folder in (self.folder / name).names()
            if folder.startswith(f"{_WRITE_PARTITION}=")
            and (name, folder) not in referenced
        ]


@dataclass
class Edition:
    """A snapshot of a store. It sees its own writes immediately; others see them after ``publish``.

    Different tables may be written from different threads. Writes never delete files.
    """

    store: Store
    number: int = 0
    notes: dict = field(default_factory=dict)
    tables: dict[str, _TableFiles] = field(default_factory=dict)

    def is_loaded(self, table: Table) -> bool:
        """Return whether the table has been written, even with no rows, since its last clear."""
        return bool(self._files(table).folders)

    def read(self, table: Table | str) -> DataFrame:
        """Read the table. Raise ``NotLoadedError`` if it does not exist in the store."""
        name = table if isinstance(table, str) else table.name
        if name not in self.tables:
            raise NotLoadedError(f"{name}: not loaded in {self.store.folder.path}")
        return self._current_rows(name, narrow=lambda rows: rows)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist in the store."""
        if table.name in self.tables:
            return self.read(table)
        return self._scan(table.name, table.ddl, [])

    def read_near(self, table: Table, batch_df: DataFrame) -> DataFrame:
        """Read the rows matching ``batch_df`` on the first key column, avoiding a full scan."""
        if not self.is_loaded(table):
            return self.read_or_empty(table)
        return self._current_rows(table.name, build_key_filter(batch_df, table.key[0]))

    def partitions(self, table: Table) -> dict[int, str] | None:
        """Map each partition value to its folder, which changes when the partition is rewritten.

        Return None if there are uncompacted upserts, since those may affect any partition.
        """
        files = self._files(table)
        partition_folders = {
            int(name.rpartition("=")[2]): name
            for name in files.folders
            if _partition(name)
        }
        return None if files.updates else partition_folders

    def fingerprint(self) -> str:
        """Return a hash of the data folder names. Any write, in any store, yields a new hash."""
        folders = [
            [*files.folders, *files.updates] for _, files in sorted(self.tables.items())
        ]
        return sha256(json.dumps(folders).encode()).hexdigest()

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self._set(table, folders=[], updates=[])

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        self._set(table, folders=self._write(table, rows), updates=[])
        return self.read(table)

    def validate(
        self, tables: Sequence[Table], *extra_checks: ConstraintCheck
    ) -> dict[str, int]:
        """Check key and not-null constraints in one query and return each table's row count."""
        checks = [
            ConstraintCheck(
                self.read(table),
                table.name,
                table.key,
                table.required_columns,
                table.partition_by,
            )
            for table in tables
        ]
        counts = validate_all_constraints([*checks, *extra_checks])
        return {table.name: counts[index] for index, table in enumerate(tables)}

    def replace_partitions(
        self, table: Table, rows: DataFrame, values: Sequence[int]
    ) -> None:
        """Overwrite the given partitions with ``rows``, leaving other partitions unchanged."""
        if self._files(table).updates:
            self.compact(table)
        replaced = {f"{table.partition_by}={value}" for value in values}
        retained = [
            folder
            for folder in self._files(table).folders
            if _partition(folder) not in replaced
        ]
        new_folders = self._write(table, rows)
        self._set(
            table,
            folders=[name for name in retained + new_folders if _partition(name)]
            or new_folders,
        )

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows to an unpartitioned table and return them as stored."""
        new_folders = self._write(table, rows)
        self._set(
            table,
            folders=self._merge_recent(
                table, [*self._files(table).folders, *new_folders]
            ),
        )
        return self._scan(table.name, table.ddl, new_folders)

    def insert_missing(self, table: Table, rows: DataFrame) -> DataFrame:
        """Deduplicate by key, append the rows with new keys and return the inserted rows."""
        key = list(table.key)
        new_df = rows.dropDuplicates(key).join(
            self.read_near(table, rows), key, "left_anti"
        )
        return self.append(table, new_df)

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return them as stored.

        Uses merge-on-read: only these rows are written, and ``read`` merges them with existing
        data. The table is compacted once its updates exceed the size of its base files, so the
        amortized write cost is proportional to the batch size rather than the table size.
        """
        if not self.is_loaded(table):
            return self.replace(table, rows)
        unpartitioned = replace(table, partition_by=None, clustered=False)
        new_folders = self._write(unpartitioned, rows)
        files = self._files(table)
        remaining_bytes = (
            files.bytes_until_compaction
            if files.updates
            else self._size(table, files.folders)
        )
        remaining_bytes -= self._size(table, new_folders)
        updates = self._merge_recent(
            unpartitioned, [*files.updates, *new_folders], table.key
        )
        self._set(table, updates=updates, bytes_until_compaction=remaining_bytes)
        if remaining_bytes < 0:
            self.compact(table)
        return self._scan(table.name, table.ddl, new_folders)

    def compact(self, table: Table) -> None:
        """Rewrite the table as a single write, merging its appends and updates."""
        self.replace(table, self.read(table))

    def publish(self, **notes: object) -> Edition:
        """Commit all pending writes as a new edition, with ``notes`` as its metadata."""
        self.notes.update(notes)
        tables = {name: asdict(files) for name, files in sorted(self.tables.items())}
        manifest_json = json.dumps({"notes": self.notes, "tables": tables}, indent=1)
        try:
            (self.store.folder / "editions").add_text(
                _edition_filename(self.number + 1), manifest_json
            )
        except FileExistsError as error:
            raise StaleSnapshotError(f"another writer has published {error}") from error
        self.number += 1
        return self

    def _files(self, table: Table) -> _TableFiles:
        return self.tables.get(table.name, _TableFiles(table.ddl))

    def _current_rows(
        self, name: str, narrow: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        files = self.tables[name]
        base_df = self._scan(name, files.ddl, files.folders, narrow=narrow)
        if not files.updates:
            return base_df
        updates_df = self._scan(name, files.ddl, files.updates, files.key, narrow)
        unchanged_df = base_df.join(updates_df, list(files.key), "left_anti").select(
            *base_df.columns
        )
        return unchanged_df.unionByName(updates_df)

    def _set(self, table: Table, **changes: object) -> None:
        files = self._files(table)
        self.tables[table.name] = replace(
            files, ddl=table.ddl, key=table.key, writes=files.writes + 1, **changes
        )

    def _write(self, table: Table, rows: DataFrame) -> list[str]:
        """Write to a new folder that sorts after earlier writes; return paths for the manifest."""
        name = (
            f"{_WRITE_PARTITION}={self._files(table).writes + 1:08d}-{uuid4().hex[:8]}"
        )
        folder = self.store.folder / table.name / name
        self.store.write_files(table, rows, folder)
        partitions = folder.names() if table.partition_by else []
        return [f"{name}/{partition}" for partition in partitions] or [name]

    def _merge_recent(
        self, table: Table, folders: list[str], dedup_keys: Sequence[str] = ()
    ) -> list[str]:
        """Apply tiered compaction to limit the number of folders a stream accumulates.

        Every 16th write merges the last 16 writes, every 256th the last 256, and so on.
        """
        last_write, window_size = _parse_write_number(folders[-1]), 1
        while last_write % (window_size * MERGE_EVERY) == 0:
            window_size *= MERGE_EVERY
        recent = [
            folder
            for folder in folders
            if _parse_write_number(folder) > last_write - window_size
        ]
        if len(recent) == 1:
            return folders
        df = self._scan(table.name, table.ddl, recent, dedup_keys)
        merged = self._write(
            table, df.coalesce(estimate_input_bytes(df) // MERGED_FILE_BYTES + 1)
        )
        return folders[: -len(recent)] + merged

    def _scan(
        self,
        name: str,
        ddl: str,
        folders: Sequence[str],
        dedup_keys: Sequence[str] = (),
        narrow: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the given folders. With ``dedup_keys``, keep only the last written row per key."""
        if not folders:
            return self.store.spark.read.schema(ddl).parquet().limit(0)
        root = (self.store.folder / name).path
        reader = self.store.spark.read.schema(
            f"{ddl}, {_WRITE_PARTITION} string"
        ).option("basePath", root)
        df = narrow(reader.parquet(*[f"{root}/{folder}" for folder in folders])).drop(
            KEY_BLOCK
        )
        if dedup_keys and len(folders) > 1:
            df = latest_per_key(df, dedup_keys, _WRITE_PARTITION)
        return df.drop(_WRITE_PARTITION)

    def _size(self, table: Table, folders: Sequence[str]) -> int:
        return sum(
            (self.store.folder / table.name / folder).size() for folder in folders
        )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the shared scratch space and read them back.

    This avoids recomputation when the result is reused or an executor is lost.
    """
    path = (create_scratch_folder(rows.sparkSession, purpose) / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _edition_filename(version: int) -> str:
    return f"{version:010d}.json"


def _parse_write_number(folder: str) -> int:
    return int(folder.removeprefix(f"{_WRITE_PARTITION}=").partition("-")[0])


def _partition(folder: str) -> str:
    return folder.partition("/")[2]
