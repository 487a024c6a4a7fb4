"""Bronze layer: a raw copy of the source with audit columns for load time and source name."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import NotLoadedError, SourceError
from tallyhouse.functions.dates import utc_now, timestamp_ntz_literal
from tallyhouse.operators.constraints import (
    ConstraintCheck,
    validate_all_constraints,
    validate_max_lengths,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import map_concurrently
from tallyhouse.sources import operational as oltp
from tallyhouse.sources.readers import ParquetSource, Source, TableReader
from tallyhouse.sources.store import Edition
from tallyhouse.sources.table import TEXT, TIME, Table, required

AUDIT_FIELDS = (
    required("bronze_load_date", TIME),
    required("bronze_source", TEXT, 100),
)

COPIED_TABLES = (
    oltp.ORDER_LINES,
    oltp.ORDER_HEADERS,
    oltp.CUSTOMER_EXTRACTS,
    oltp.PERSON_EXTRACTS,
    oltp.SALES_PERSONS,
    oltp.PRODUCTS,
    oltp.SUBCATEGORIES,
    oltp.CATEGORIES,
    oltp.TERRITORIES,
    oltp.COUNTRIES,
)


def load_bronze(
    source: Source,
    warehouse: Warehouse,
    load_time: datetime | None = None,
    extra_tables: Sequence[Table] = (),
    strict_lengths: bool = False,
) -> int:
    """Replace the bronze snapshot and return the number of rows copied.

    ``load_time`` selects the customer and person extract to load and defaults to the latest.
    Nothing is written if a table is missing, and nothing is published if a constraint fails.
    With ``strict_lengths``, declared maximum string lengths are also enforced.
    """
    tables = [*COPIED_TABLES, *extra_tables]
    source.require(tables)
    if isinstance(source, ParquetSource):
        _validate_source_orders(source)
    load_time = load_time or get_extract_time_range(source)[1]
    snapshot = warehouse.bronze.open()

    def copy_table(table: Table) -> Table:
        source_df = (
            extract(source, table, load_time)
            if table in oltp.EXTRACTS
            else source.read(table)
        )
        bronze_table = table.plus(*AUDIT_FIELDS)
        bronze_df = snapshot.replace(
            bronze_table, stamp(source_df, load_time, source.name)
        )
        if strict_lengths:
            validate_max_lengths(bronze_df, table.name, table.max_lengths)
        return bronze_table

    row_counts = snapshot.validate(
        map_concurrently(warehouse.spark, copy_table, tables)
    )
    customers = oltp.CUSTOMER_EXTRACTS
    if not row_counts[customers.name] and not source.read(customers).isEmpty():
        raise SourceError(f"{customers.name}: no extract was taken at {load_time}")
    snapshot.publish(load_time=load_time.isoformat(), row_counts=row_counts)
    return sum(row_counts.values())


def get_extract_time_range(source: TableReader) -> tuple[datetime, datetime]:
    """Return the earliest and latest customer extract times, or the current time if none exist."""
    extracts = source.read(oltp.CUSTOMER_EXTRACTS)
    earliest, latest = extracts.agg(F.min("extract_ts"), F.max("extract_ts")).collect()[
        0
    ]
    now = utc_now()
    return earliest or now, latest or now


def extract(source: TableReader, table: Table, extract_time: datetime) -> DataFrame:
    """Read one extract of a table, dropping exact duplicates but keeping conflicting rows."""
    return (
        source.read(table)
        .filter(F.col("extract_ts") == timestamp_ntz_literal(extract_time))
        .distinct()
    )


def stamp(df: DataFrame, load_time: datetime, source_name: str) -> DataFrame:
    """Add the bronze audit columns for load time and source name."""
    return df.withColumns(
        {
            "bronze_load_date": timestamp_ntz_literal(load_time),
            "bronze_source": F.lit(source_name),
        }
    )


def get_load_time(snapshot: Edition) -> datetime:
    """Return the load time of a bronze snapshot."""
    if "load_time" not in snapshot.notes:
        raise NotLoadedError("bronze is not loaded")
    return datetime.fromisoformat(snapshot.notes["load_time"])


def _validate_source_orders(source: ParquetSource) -> None:
    """Fail fast on constraint violations in the two largest tables before copying anything.

    For Parquet this reads only the key columns and footers, a small fraction of the cost of a copy.
    The copy is still validated afterwards, since the source may change in between.
    """
    tables = (oltp.ORDER_LINES, oltp.ORDER_HEADERS)
    validate_all_constraints(
        [
            ConstraintCheck(source.read(t), t.name, t.key, t.required_columns)
            for t in tables
        ]
    )
