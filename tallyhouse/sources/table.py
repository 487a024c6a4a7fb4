"""Table definitions: schema, primary key and constraints."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

ID = "bigint"
TEXT = "string"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A column definition with its Spark SQL type and, for strings, its maximum length."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None


def required(name: str, sql_type: str, max_length: int | None = None) -> Field:
    """Define a non-nullable column."""
    return Field(name, sql_type, True, max_length)


def optional(name: str, sql_type: str, max_length: int | None = None) -> Field:
    """Define a nullable column."""
    return Field(name, sql_type, False, max_length)


@dataclass(frozen=True)
class Table:
    """A table's schema, key and file layout.

    Data is partitioned by ``partition_by`` or, with ``by_key_block``, by ranges of the first key
    column. Each file is sorted by ``sort_by``; if the table is ``clustered``, its files cover
    non-overlapping ranges.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    by_key_block: bool = False
    clustered: bool = False

    @classmethod
    def like(cls, name: str, df: DataFrame, partition_by: str | None = None) -> Table:
        """Define a table with the columns of ``df`` and no key."""
        fields = tuple(optional(column, sql_type) for column, sql_type in df.dtypes)
        return cls(name, (), fields, partition_by)

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [field.name for field in self.fields if field.required]

    @property
    def max_lengths(self) -> dict[str, int]:
        """The maximum length of each string column that declares one."""
        return {
            field.name: field.max_length for field in self.fields if field.max_length
        }

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields, for reuse in another table definition."""
        by_name = {field.name: field for field in self.fields}
        return tuple(by_name[name] for name in names)

    def plus(self, *fields: Field) -> Table:
        """Return a copy of this table definition with ``fields`` appended."""
        return replace(self, fields=self.fields + fields)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns by name and cast them; a missing column is an error."""
        return df.selectExpr(
            *[
                f"CAST(`{field.name}` AS {field.type}) AS `{field.name}`"
                for field in self.fields
            ]
        )
