"""Readers for the operational source: Parquet folders, catalog tables and JDBC databases."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from itertools import pairwise
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.errors import SourceError
from tallyhouse.session import map_concurrently
from tallyhouse.sources.folder import Folder
from tallyhouse.sources.table import ID, Table


class TableReader(Protocol):
    """Interface for reading declared tables, implemented by sources and store editions."""

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` as a DataFrame."""


class Source(ABC):
    """An operational source system. Its ``name`` is recorded on every row ingested from it."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    @abstractmethod
    def open(self, table: Table) -> DataFrame:
        """Read the table with its source schema."""

    def read(self, table: Table) -> DataFrame:
        """Read the table and conform it to its declared schema."""
        return table.conform(self.open(table))

    def require(self, tables: Iterable[Table]) -> None:
        """Raise ``SourceError`` unless every table exists and has all its declared columns."""
        map_concurrently(self.spark, self._require, tables)

    def _require(self, table: Table) -> None:
        try:
            source_columns = {name.lower() for name in self.open(table).columns}
        except (PySparkException, Py4JJavaError) as error:
            raise SourceError(
                f"{table.name}: table is missing or unreadable in source '{self.name}'"
            ) from error
        if missing := [name for name in table.columns if name not in source_columns]:
            raise SourceError(f"{table.name}: missing column(s) {', '.join(missing)}")


class ParquetSource(Source):
    """A folder containing one ``<table>.parquet`` file or directory per table.

    Streaming reads process at most ``files_per_batch`` files per micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str = "oltp",
        files_per_batch: int = 1000,
    ):
        super().__init__(spark, name)
        self.folder = str(folder).rstrip("/")
        self.files_per_batch = files_per_batch

    def open(self, table: Table) -> DataFrame:
        return self.spark.read.parquet(self._path(table))

    def read(self, table: Table) -> DataFrame:
        return _select_declared_columns(
            self.spark.read.schema(table.ddl).parquet(self._path(table)), table
        )

    def stream(self, table: Table) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        path = self._path(table)
        if Folder(self.spark, path).is_file():
            # The file stream source needs a directory or glob, so wrap the file name in braces.
            path = f"{self.folder}/{{{table.name}.parquet}}"
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return _select_declared_columns(reader.schema(table.ddl).parquet(path), table)

    def stamp(self, table: Table) -> list[int]:
        """Return a fingerprint that changes whenever the table's files change."""
        return Folder(self.spark, self._path(table)).stamp()

    def _path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"


class FilteredSource(Source):
    """A source wrapper that applies per-table row filters, e.g. to read as of an earlier date."""

    def __init__(self, source: Source, conditions: Mapping[Table, Column]):
        super().__init__(source.spark, source.name)
        self.whole = source
        self.conditions = conditions

    def open(self, table: Table) -> DataFrame:
        return self.whole.open(table)

    def read(self, table: Table) -> DataFrame:
        return self.whole.read(table).filter(self.conditions.get(table, "true"))


class CatalogSource(Source):
    """Tables or views in the session's catalog, named ``<prefix><table>``."""

    def __init__(self, spark: SparkSession, prefix: str = "", name: str = "oltp"):
        super().__init__(spark, name)
        self.prefix = prefix

    def open(self, table: Table) -> DataFrame:
        return self.spark.table(f"{self.prefix}{table.name}")


class JdbcSource(Source):
    """A live relational database, read with up to ``connections`` JDBC connections per table.

    Reads are partitioned into key ranges with similar row counts. Projections and filters are
    pushed down. ``options`` are passed to Spark's JDBC reader; supply credentials there. Run the
    JVMs in UTC, since most of Spark's JDBC dialects read timestamps in the JVM's time zone.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str = "oltp",
        prefix: str = "",
        connections: int = 8,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, name)
        self.prefix = prefix
        self.connections = connections
        defaults = {"url": url, "preferTimestampNTZ": "true", "fetchsize": "10000"}
        self._options = {**defaults, **(options or {})}

    def open(self, table: Table) -> DataFrame:
        return self._load(dbtable=f"{self.prefix}{table.name}")

    def read(self, table: Table) -> DataFrame:
        name = f"{self.prefix}{table.name}"
        (key,) = table.pick(table.key[0])
        splits = (
            self._even_cuts(name, key.name)
            if key.type == ID and self.connections > 1
            else []
        )
        if not splits:
            return table.conform(self._load(dbtable=name))
        predicates = [
            f"({key.name} <= {splits[0]} OR {key.name} IS NULL)",
            *(
                f"{key.name} > {low} AND {key.name} <= {high}"
                for low, high in pairwise(splits)
            ),
            f"{key.name} > {splits[-1]}",
        ]
        url, options = self._options["url"], self._options
        return table.conform(
            self.spark.read.jdbc(url, name, predicates=predicates, properties=options)
        )

    def _even_cuts(self, name: str, key: str) -> list[int]:
        """Return balanced partition boundaries: equal strides, or binary search for skewed keys."""
        stats_query = f"SELECT MIN({key}) AS low_key, MAX({key}) AS high_key, COUNT(*) AS n FROM {name}"
        min_key, max_key, row_count = self._load(query=stats_query).first()
        if min_key is None:
            return []
        min_key, max_key, target_rows = (
            int(min_key),
            int(max_key),
            int(row_count) / self.connections,
        )
        bounds = dict.fromkeys(range(1, self.connections), (min_key, max_key))
        splits = {
            n: min_key + (max_key - min_key) * n // self.connections for n in bounds
        }
        while bounds:
            count_exprs = [
                f"COUNT(CASE WHEN {key} <= {splits[n]} THEN 1 END) AS n{n}"
                for n in bounds
            ]
            cumulative_counts = self._load(
                query=f"SELECT {', '.join(count_exprs)} FROM {name}"
            ).first()
            for n, count in zip(list(bounds), map(int, cumulative_counts), strict=True):
                low, high = bounds.pop(n)
                low, high = (
                    (splits[n] + 1, high)
                    if count < n * target_rows
                    else (low, splits[n] - 1)
                )
                if (
                    abs(count - n * target_rows) > max(target_rows / 2, 1)
                    and low <= high
                ):
                    bounds[n], splits[n] = (low, high), (low + high) // 2
        return sorted(splits.values())

    def _load(self, **options: object) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self._options, **options).load()


def _select_declared_columns(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns in order, as partition discovery can add or reorder columns."""
    return df if df.columns == table.columns else df.select(*table.columns)
