"""Near-real-time updates of the sales fact from streamed order lines and, optionally, headers.

No line is dropped. A line that produces no fact row is stored with the reason and retried when
headers arrive or the dimension sources change. Any edition can be queried as a ``StoredStar``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.narrowing import build_key_filter
from tallyhouse.plans import fact, gold
from tallyhouse.plans.calendar import DEFAULT_CALENDAR, Calendar
from tallyhouse.plans.fact import FACT_SALES
from tallyhouse.session import map_concurrently, run_concurrently
from tallyhouse.sources import operational as oltp
from tallyhouse.sources.readers import ParquetSource
from tallyhouse.sources.store import Edition, Store, materialize
from tallyhouse.sources.table import TEXT, Table, required
from tallyhouse.streaming.runner import start_job

_ORDER = "sales_order_id"
_LINE = "sales_order_detail_id"

# All lines received so far. Lines without a fact row are still allocated a share of the charges.
ARRIVED_LINES = Table(
    "arrived_lines",
    key=(_ORDER, _LINE),
    fields=oltp.ORDER_LINES.pick(
        _ORDER,
        _LINE,
        "product_id",
        "order_qty",
        "unit_price",
        "unit_price_discount",
        "line_total",
    ),
    sort_by=(_ORDER,),
    by_key_block=True,
)

ARRIVED_HEADERS = replace(
    ARRIVED_LINES,
    name="arrived_headers",
    key=(_ORDER,),
    fields=oltp.ORDER_HEADERS.pick(
        _ORDER,
        "order_date",
        "customer_id",
        "territory_id",
        "sales_person_id",
        "tax_amt",
        "freight",
    ),
)

# All lines that have ever been pending. Those since loaded into the fact have the state ``fact``.
PENDING_LINES = replace(
    ARRIVED_LINES,
    name="held_lines",
    fields=oltp.ORDER_LINES.pick(_ORDER, _LINE, "product_id", "line_total"),
).plus(required("line_state", TEXT))

_DIMENSION_SOURCES = (
    *oltp.EXTRACTS,
    oltp.SALES_PERSONS,
    oltp.EMPLOYEES,
    oltp.PRODUCTS,
    oltp.SUBCATEGORIES,
    oltp.CATEGORIES,
    oltp.TERRITORIES,
    oltp.COUNTRIES,
)


def start_fact_sales(
    source: ParquetSource,
    store: Store,
    every: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
    loaded_lines: DataFrame | None = None,
) -> StreamingQuery:
    """Upsert the fact rows of each order that receives a line, reallocating its charges.

    If the store holds a batch-loaded star schema, its fact rows count as received lines. If the
    stream no longer has the lines that load excluded, pass the bronze lines as ``loaded_lines``.
    """
    loader = _StreamingFactLoader(source, calendar, streams_headers=False)
    loader.prepare(store, loaded_lines)
    return start_job(source.stream(oltp.ORDER_LINES), store, loader.apply, every)


def start_fact_with_headers(
    source: ParquetSource,
    store: Store,
    every: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
    loaded_lines: DataFrame | None = None,
) -> StreamingQuery:
    """Like ``start_fact_sales``, but also stream headers. Lines without one stay pending."""
    loader = _StreamingFactLoader(source, calendar, streams_headers=True)
    loader.prepare(store, loaded_lines)
    lines = source.stream(oltp.ORDER_LINES)
    headers = source.stream(oltp.ORDER_HEADERS)
    return start_job(
        lines.unionByName(headers, allowMissingColumns=True), store, loader.apply, every
    )


def held_lines(edition: Edition) -> DataFrame:
    """Return the received lines that currently have no fact row, with their ``line_state``."""
    return edition.read_or_empty(PENDING_LINES).filter("line_state <> 'fact'")


@dataclass(frozen=True)
class _StreamingFactLoader:
    source: ParquetSource
    calendar: Calendar
    streams_headers: bool

    def prepare(self, store: Store, loaded_lines: DataFrame | None) -> None:
        """Bootstrap from any batch load and apply source changes made while the job was stopped."""
        edition = store.open()
        if "dimension_stamps" not in edition.notes and edition.is_loaded(FACT_SALES):
            lines = edition.read(FACT_SALES) if loaded_lines is None else loaded_lines
            edition.replace(ARRIVED_LINES, lines)
            if self.streams_headers:
                edition.replace(ARRIVED_HEADERS, self.source.read(oltp.ORDER_HEADERS))
        if self._catch_up(edition):
            edition.publish()

    def apply(self, edition: Edition, batch_df: DataFrame) -> None:
        """Store a micro-batch and recompute the fact rows of the affected orders."""
        self._catch_up(edition)
        is_initial_load = not edition.is_loaded(ARRIVED_LINES)
        lines = batch_df.filter(f"{_LINE} IS NOT NULL")
        order_ids = edition.upsert(ARRIVED_LINES, lines).select(_ORDER)
        if self.streams_headers:
            headers = edition.upsert(
                ARRIVED_HEADERS, batch_df.filter(f"{_LINE} IS NULL")
            )
            order_ids = order_ids.union(headers.select(_ORDER))
        if is_initial_load:
            # A new job's initial backlog affects every order, so skip the lookup by order key.
            self._upsert(
                edition,
                edition.read(ARRIVED_LINES),
                self._headers(edition),
                held_lines(edition),
            )
        else:
            self._restate(edition, order_ids)

    def _catch_up(self, edition: Edition) -> bool:
        """Apply changes from the non-streamed tables and return whether their files changed.

        A new cost or customer version can affect any fact row, so a dimension change rewrites
        every year that differs as a result. New headers only affect lines waiting for a header.
        """
        fingerprints = {
            "dimension_stamps": list(map(self.source.stamp, _DIMENSION_SOURCES))
        }
        if not self.streams_headers:
            fingerprints["header_stamp"] = self.source.stamp(oltp.ORDER_HEADERS)
        changed = {
            name
            for name in fingerprints
            if fingerprints[name] != edition.notes.get(name)
        }
        if "dimension_stamps" in changed:
            gold.build_dimensions(self.source, edition, self.calendar)
            self._restate_all(edition)
        elif changed:
            self._restate(edition, held_lines(edition).filter("line_state = 'waiting'"))
        edition.notes.update(fingerprints)
        return bool(changed)

    def _restate(self, edition: Edition, orders: DataFrame) -> None:
        lines = edition.read_near(ARRIVED_LINES, orders)
        if self.streams_headers:
            headers = edition.read_near(ARRIVED_HEADERS, orders)
        else:
            headers = build_key_filter(orders, _ORDER)(
                self.source.read(oltp.ORDER_HEADERS)
            )
        # Both are read several times, so materialize them to avoid repeating the order lookup.
        lines, headers = map_concurrently(
            self.source.spark,
            lambda df: materialize(df, "touched-orders"),
            [lines, ARRIVED_HEADERS.conform(headers)],
        )
        self._upsert(edition, lines, headers, edition.read_near(PENDING_LINES, orders))

    def _upsert(
        self, edition: Edition, lines: DataFrame, headers: DataFrame, pending: DataFrame
    ) -> None:
        def upsert_facts() -> None:
            clustered = not edition.is_loaded(FACT_SALES)
            edition.upsert(
                FACT_SALES,
                fact.build_facts_from_orders(lines, headers, edition, clustered),
            )

        run_concurrently(
            self.source.spark,
            upsert_facts,
            lambda: _upsert_pending_lines(edition, lines, headers, pending),
        )

    def _restate_all(self, edition: Edition) -> None:
        if not edition.is_loaded(ARRIVED_LINES):
            edition.clear(FACT_SALES)
            return
        lines = edition.read(ARRIVED_LINES)
        headers = self._headers(edition)
        fact.rewrite_changed_years(
            edition, fact.build_facts_from_orders(lines, headers, edition)
        )
        _upsert_pending_lines(edition, lines, headers, held_lines(edition))

    def _headers(self, edition: Edition) -> DataFrame:
        if self.streams_headers:
            return edition.read(ARRIVED_HEADERS)
        return self.source.read(oltp.ORDER_HEADERS)


def _upsert_pending_lines(
    edition: Edition,
    lines: DataFrame,
    headers: DataFrame,
    previously_pending: DataFrame,
) -> None:
    """Upsert the state of lines without a fact row and of previously pending lines now resolved."""
    pending_flags = previously_pending.selectExpr(_LINE, "true AS was_held")
    states = fact.classify_lines(lines, headers, edition).join(
        pending_flags, _LINE, "left"
    )
    edition.upsert(PENDING_LINES, states.filter("was_held OR line_state <> 'fact'"))
