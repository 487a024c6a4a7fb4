"""Apply order header CDC events to the stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import LookupChain
from tallyhouse.operators.narrowing import build_key_filter
from tallyhouse.plans import fact, gold, web_orders
from tallyhouse.plans.fact import FACT_SALES
from tallyhouse.sources import operational as oltp
from tallyhouse.sources.readers import TableReader
from tallyhouse.sources.store import Edition, materialize

_ORDER = "sales_order_id"
_LINE = "sales_order_detail_id"
_REPORT_COLUMNS = (
    "order_date_key",
    "customer_id",
    "version_no",
    "territory_id",
    "sales_person_id",
    "line_total",
    "tax_amt",
    "freight",
    "gross_margin",
)


def correct_orders(star: Edition, source: TableReader, changes: DataFrame) -> list[int]:
    """Restate the facts of changed orders, publish the star, and return the rewritten years.

    Lines of deleted orders are removed from the fact table. Other lines take their date, customer,
    territory and charges from the latest change, and keep the original header's salesperson. Each
    order's log position is stored, so duplicate or stale changes have no effect. The next gold
    load rebuilds from the source headers.
    """
    _, changed_orders = web_orders.merge_changes(star, changes)
    key_filter = build_key_filter(changed_orders, _ORDER)
    sales_reps = key_filter(
        source.read(oltp.ORDER_HEADERS).select(_ORDER, "sales_person_id")
    )
    headers = changed_orders.filter("NOT is_deleted").join(sales_reps, _ORDER, "left")
    restated = fact.build_facts_from_orders(
        key_filter(source.read(oltp.ORDER_LINES)), headers, star
    )
    years = fact.reload_years(star, restated, in_place_of=changed_orders.select(_ORDER))
    gold.validate_star(star)
    star.publish()
    return years


def correction_report(before: Edition, after: Edition) -> DataFrame:
    """Return the action and new values for each fact row of a changed order in either edition."""
    orders = after.read(web_orders.ORDERS).select(_ORDER, "change_seq")
    fact_order_ids = (
        before.read(FACT_SALES).union(after.read(FACT_SALES)).select(_ORDER).distinct()
    )
    # Keep only orders with facts; they may be few enough to avoid shuffling both fact tables.
    changed_orders = materialize(orders.join(fact_order_ids, _ORDER), "changed-orders")

    def read_changed_facts(star: Edition, alias: str) -> DataFrame:
        lines = (
            LookupChain.of(star.read(FACT_SALES), _LINE)
            .inner(changed_orders, _ORDER)
            .rows
        )
        return lines.select(
            _LINE, *changed_orders.columns, F.struct(*_REPORT_COLUMNS).alias(alias)
        )

    joined = read_changed_facts(before, "was").join(
        read_changed_facts(after, "now"), [_LINE, *changed_orders.columns], "full"
    )
    action_expr = """CASE WHEN was IS NULL THEN 'inserted' WHEN now IS NULL THEN 'deleted'
                     WHEN was = now THEN 'unchanged' ELSE 'updated' END AS fact_action"""
    return joined.selectExpr(_LINE, *changed_orders.columns, action_expr, "now.*")
