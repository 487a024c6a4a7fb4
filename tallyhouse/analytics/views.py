"""Expose the star schema and its analytical views to ``spark.sql``."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.analytics import products, reps, rfm, sales
from tallyhouse.cube import Star, StoredStar
from tallyhouse.functions.money import MONEY_SUM
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.plans import gold
from tallyhouse.session import map_concurrently
from tallyhouse.sources.store import Edition, Store
from tallyhouse.sources.table import Table

# Maps each view name to its revenue column.
REVENUE_COLUMNS = {
    "sales_by_region": "revenue",
    "top_products": "revenue",
    "customer_rfm": "monetary",
    "sales_rep_performance": "revenue_all",
    "monthly_sales_trend": "revenue",
}


def analytical_views(star: Star, as_of: date) -> dict[str, DataFrame]:
    """Return the five analytical views, keyed by name."""
    return {
        "sales_by_region": sales.sales_by_region(star),
        "top_products": products.top_products(star),
        "customer_rfm": rfm.customer_rfm(star, as_of),
        "sales_rep_performance": reps.sales_rep_performance(star, as_of),
        "monthly_sales_trend": sales.monthly_sales_trend(star),
    }


def publish_views(star: Edition, as_of: date) -> None:
    """Create or replace temp views for the six gold tables and the five analytical views.

    The views are not materialized. They stay pinned to the given edition until republished.
    """
    tables = {table.name: star.read(table) for table in gold.TABLES}
    for name, df in (tables | analytical_views(StoredStar(star), as_of)).items():
        df.createOrReplaceTempView(name)


def materialize_views(star: Star, store: Store, as_of: date) -> Edition:
    """Materialize all views in one edition to avoid scanning a large fact table on every read."""
    edition = store.open()
    views = analytical_views(star, as_of)

    def write_view(name: str) -> None:
        edition.replace(Table.like(name, views[name]), views[name])

    map_concurrently(store.spark, write_view, views)
    return edition.publish()


def summarize_views(read_view: Callable[[str], DataFrame]) -> DataFrame:
    """Return row count and total revenue for each view, read by name from a session or store."""
    totals = {
        view_name: read_view(view_name).selectExpr(
            "count(*) AS row_count",
            f"CAST(sum({revenue_col}) AS {MONEY_SUM}) AS revenue",
        )
        for view_name, revenue_col in REVENUE_COLUMNS.items()
    }
    return union_with_label("view_name", totals)
