"""Gold layer: build the star schema from silver, in one run or in steps, or from the source."""

from __future__ import annotations

import time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import ConstraintError, NotLoadedError
from tallyhouse.functions.dates import utc_now
from tallyhouse.operators.constraints import ConstraintCheck
from tallyhouse.plans import bronze, dimensions, fact, silver, web_orders
from tallyhouse.plans.calendar import DEFAULT_CALENDAR, Calendar
from tallyhouse.plans.dimensions import (
    DIM_DATE,
    DIM_PRODUCT,
    SURROGATE_KEYS,
    DimensionInputs,
)
from tallyhouse.plans.fact import FACT_SALES
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import map_concurrently, run_concurrently
from tallyhouse.sources import operational as oltp
from tallyhouse.sources.readers import Source, TableReader
from tallyhouse.sources.store import Edition, Store
from tallyhouse.sources.table import Table

DIMENSIONS = (DIM_DATE, *SURROGATE_KEYS)
TABLES = (*DIMENSIONS, FACT_SALES)
STEPS = ("clear", *(table.name for table in TABLES))

_SOURCE_TABLES = (oltp.EMPLOYEES, oltp.TERRITORIES)


def load_gold(source: Source, warehouse: Warehouse, incremental: bool = False) -> int:
    """Rebuild the star schema from stored silver tables, audit it, and return the fact row count.

    The fact and dimension tables are published together, and only if all keys are unique, each
    product has one current row, and all five foreign keys resolve for every fact. An
    ``incremental`` load preserves existing surrogate keys and the files of unchanged years.
    """
    start_time = time.monotonic()
    source.require(_SOURCE_TABLES)
    silver_edition = warehouse.silver.open()
    inputs = _open_dimension_inputs(silver_edition, warehouse, source)
    star = warehouse.gold.open()

    write_dimension = partial(_write_dimension, star, inputs, keep_keys=incremental)
    map_concurrently(warehouse.spark, write_dimension, DIMENSIONS)
    _write_fact(star, silver_edition, incremental)
    fact_count, violations = _audit(star)

    warehouse.gold_audit.add(
        run_time=utc_now(),
        duration_ms=int((time.monotonic() - start_time) * 1000),
        fact_rows=fact_count,
        ri_violations=violations,
    )
    if violations:
        raise ConstraintError(FACT_SALES.name, "references", violations)
    star.publish(silver_edition=silver_edition.number)
    return fact_count


def run_step(source: Source, warehouse: Warehouse, step: str) -> int:
    """Run and publish one of ``STEPS`` as part of a manual rebuild of the star schema.

    Returns the number of rows added. Unlike ``load_gold``, each step is visible to readers.
    ``clear`` pins the silver edition for subsequent steps, regardless of when they run. Reloading
    a dimension with surrogate keys truncates the fact table, whose foreign keys would be stale.
    """
    if step not in STEPS:
        raise ValueError(f"unknown step '{step}'; choose from {', '.join(STEPS)}")
    star = warehouse.gold.open()
    if step == "clear":
        for table in (FACT_SALES, *SURROGATE_KEYS):
            star.clear(table)
        star.publish(silver_edition=warehouse.silver.open().number)
        return 0

    silver_edition = warehouse.silver.open(star.notes.get("silver_edition"))
    table = next(table for table in TABLES if table.name == step)
    retained_count = star.read_or_empty(DIM_DATE).count() if table is DIM_DATE else 0
    if table is FACT_SALES:
        _write_fact(star, silver_edition)
    else:
        _write_dimension(
            star, _open_dimension_inputs(silver_edition, warehouse, source), table
        )
        if table in SURROGATE_KEYS:
            star.clear(FACT_SALES)
    added_count = star.validate([table])[table.name] - retained_count
    star.publish(silver_edition=silver_edition.number)
    return added_count


def build_star(
    source: Source, store: Store, calendar: Calendar = DEFAULT_CALENDAR
) -> Edition:
    """Build and publish the star schema from all extracts without persisting bronze or silver."""
    star = store.open()
    build_dimensions(source, star, calendar)
    star.replace(FACT_SALES, build_facts_from_source(source, star, clustered=True))
    star.validate([FACT_SALES])
    return star.publish()


def build_dimensions(
    source: Source, star: Edition, calendar: Calendar = DEFAULT_CALENDAR
) -> None:
    """Write all dimensions to an edition directly from the source, preserving existing keys."""
    inputs = DimensionInputs(
        calendar, _OnDemandSilver(source, calendar), raw=source, source=source
    )
    write_dimension = partial(_write_dimension, star, inputs, keep_keys=True)
    map_concurrently(source.spark, write_dimension, DIMENSIONS)
    star.validate(DIMENSIONS)


def validate_star(star: Edition) -> None:
    """Raise ``ConstraintError`` if the star schema violates any load-time constraint."""
    if violations := _audit(star)[1]:
        raise ConstraintError(FACT_SALES.name, "references", violations)


def build_facts_from_source(
    source: TableReader, star: TableReader, clustered: bool = False
) -> DataFrame:
    """Build facts for all source orders using the existing dimensions."""
    lines = source.read(oltp.ORDER_LINES)
    headers = source.read(oltp.ORDER_HEADERS)
    return fact.build_facts_from_orders(lines, headers, star, clustered)


class _OnDemandSilver:
    """Table reader that computes silver tables from the source on demand."""

    def __init__(self, source: Source, calendar: Calendar):
        self.source = source
        self.calendar = calendar
        self.load_time = bronze.get_extract_time_range(source)[1]

    def read(self, table: Table) -> DataFrame:
        if table is silver.CUSTOMER:
            return dimensions.materialize_history(self.source, self.calendar)
        return silver.conformed(table, self.source, self.load_time)


def _open_dimension_inputs(
    silver_edition: Edition, warehouse: Warehouse, source: Source
) -> DimensionInputs:
    """Return dimension inputs for a silver edition and the bronze edition it was loaded from."""
    if "bronze_edition" not in silver_edition.notes:
        raise NotLoadedError("silver is not loaded")
    bronze_edition = warehouse.bronze.open(silver_edition.notes["bronze_edition"])
    return DimensionInputs(warehouse.calendar, silver_edition, bronze_edition, source)


def _write_dimension(
    star: Edition, inputs: DimensionInputs, table: Table, keep_keys: bool = False
) -> None:
    """Write one dimension table. The date dimension is append-only.

    With ``keep_keys``, a surrogate key is never reassigned, even after its row is deleted.
    """
    df = inputs.rows_of(table)
    if table is DIM_DATE and star.is_loaded(table):
        if not df.join(star.read(table), list(table.key), "left_anti").isEmpty():
            star.insert_missing(table, df)
    elif keep_keys and star.is_loaded(table):
        stored = star.read(table)
        metadata_key = f"highest_{SURROGATE_KEYS[table]}"
        max_key = stored.agg(F.max(SURROGATE_KEYS[table])).first()[0] or 0
        star.notes[metadata_key] = max_key = max(
            max_key, star.notes.get(metadata_key, 0)
        )
        star.replace(table, dimensions.with_stored_keys(table, df, stored, max_key))
    else:
        star.replace(table, df)


def _write_fact(
    star: Edition, silver_reader: TableReader, incremental: bool = False
) -> None:
    if missing := [table.name for table in DIMENSIONS if not star.is_loaded(table)]:
        raise NotLoadedError(f"{FACT_SALES.name}: load {', '.join(missing)} first")
    if star.is_loaded(web_orders.ORDERS):
        # Reset the CDC state, since the rebuilt fact table does not include earlier corrections.
        star.clear(web_orders.ORDERS)
    facts = fact.build_facts_from_silver(silver_reader.read(silver.SALES_ORDER), star)
    if incremental and star.is_loaded(FACT_SALES):
        fact.rewrite_changed_years(star, facts)
    else:
        star.replace(FACT_SALES, facts)


def _audit(star: Edition) -> tuple[int, int]:
    """Validate all keys and required columns, and return the total and orphan fact row counts."""
    checks = [
        ConstraintCheck(star.read(table), table.name, [key])
        for table, key in SURROGATE_KEYS.items()
    ]
    current_products = star.read(DIM_PRODUCT).filter("is_current")
    checks.append(ConstraintCheck(current_products, DIM_PRODUCT.name, ["product_id"]))
    counts, violations = run_concurrently(
        star.store.spark,
        lambda: star.validate(TABLES, *checks),
        lambda: fact.count_orphan_facts(star),
    )
    return counts[FACT_SALES.name], violations
