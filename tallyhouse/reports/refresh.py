"""Refresh the datasets for all five report pages together."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cube import Between, Star, StoredStar, SummarizedStar, Summary
from tallyhouse.cube.access import apply_row_level_security
from tallyhouse.cube.measures import GROSS_MARGIN, REVENUE
from tallyhouse.cube.model import ORDER_ID, TERRITORY_HIERARCHY
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.reports import datasets
from tallyhouse.session import map_concurrently
from tallyhouse.sources.store import Edition, Store
from tallyhouse.sources.table import Table

# Maps each revenue breakdown visual to its group-by attributes.
BREAKDOWNS = {
    "region": ("region_group",),
    "category": ("category_name",),
    "country": ("country_name",),
    "product_mix": ("category_name", "subcategory_name"),
}

# Twelve of the visuals are served from these two pre-aggregations instead of the fact table.
_DATE_AND_TERRITORY_COLUMNS = (
    "full_date",
    "calendar_year",
    "calendar_month",
    *TERRITORY_HIERARCHY.levels,
)
_SHARED_GRAINS = (
    (*_DATE_AND_TERRITORY_COLUMNS, "category_name", "subcategory_name"),
    (
        *_DATE_AND_TERRITORY_COLUMNS,
        ORDER_ID,
        "customer_id",
        "version_no",
        "sales_person_id",
    ),
)


def get_dataset_builders(as_of: date) -> dict[str, Callable[[Star], DataFrame]]:
    """Return the dataset builder for each of the sixteen visuals, keyed by name."""
    breakdowns = {
        name: lambda star, grain=grain: datasets.revenue_breakdown(star, *grain)
        for name, grain in BREAKDOWNS.items()
    }
    return {
        "kpi_cards": datasets.kpi_cards,
        "ytd_trend": datasets.ytd_trend,
        "sales_matrix": datasets.sales_matrix,
        "product_matrix": datasets.product_matrix,
        "product_scatter": datasets.product_scatter,
        "category_waterfall": lambda star: datasets.category_waterfall(star, as_of),
        "top_territories": lambda star: datasets.rankings(star, ["territory"]),
        "top_products": lambda star: datasets.rankings(star, ["product"]),
        "top_customers": datasets.top_customers,
        "geography": datasets.geography,
        "customer_histogram": datasets.customer_histogram,
        "new_returning": datasets.new_and_returning,
        **breakdowns,
    }


def refresh_reports(
    gold_edition: Edition,
    report_store: Store,
    as_of: date,
    dates: Between | None = None,
    categories: Sequence[str] | None = None,
    region_groups: Sequence[str] | None = None,
) -> Edition:
    """Rebuild all datasets from one gold edition and publish them together, replacing the old ones.

    The three optional filters apply to all pages. The waterfall runs through ``as_of``, or
    through the end of ``dates`` if that is earlier.
    """
    star = _build_summarized_star(gold_edition, categories, region_groups)
    return _write_datasets(star, report_store, as_of, dates).publish(
        gold_edition=gold_edition.number
    )


def refresh_reader_reports(
    gold_edition: Edition,
    report_store: Store,
    grants_df: DataFrame,
    as_of: date,
    dates: Between | None = None,
    categories: Sequence[str] | None = None,
    region_groups: Sequence[str] | None = None,
    readers: Sequence[str] | None = None,
) -> dict[str, Edition]:
    """Like ``refresh_reports``, but per reader, with row-level security by region group.

    ``readers`` defaults to all readers in ``grants_df``. Each gets a separate store under
    ``report_store``. All share one gold edition and one set of pre-aggregations.
    """
    if readers is None:
        readers = [
            name
            for (name,) in grants_df.select("reader_name").dropna().distinct().collect()
        ]
    star = _build_summarized_star(gold_edition, categories, region_groups)

    def write_reader_datasets(reader: str) -> Edition:
        secured_star = apply_row_level_security(star, grants_df, reader)
        return _write_datasets(
            secured_star, get_reader_store(report_store, reader), as_of, dates
        )

    pending = {reader: write_reader_datasets(reader) for reader in readers}
    return {
        name: edition.publish(gold_edition=gold_edition.number)
        for name, edition in pending.items()
    }


def get_reader_store(report_store: Store, reader: str) -> Store:
    """Return a reader's dataset store, hex-escaping characters unsafe in a directory name."""
    safe_name = re.sub(r"[^a-z0-9_]", lambda match: f"~{ord(match[0]):x}~", reader)
    return Store(report_store.folder / "readers" / f"for-{safe_name}")


def read_monthly_metrics(edition: Edition) -> DataFrame:
    """Read the revenue KPI, YTD trend and new and returning customers for each month with sales."""
    month_columns = ["calendar_year", "calendar_month"]
    card_revenue = (
        edition.read("kpi_cards").select("revenue").scalar().alias("card_revenue")
    )
    trend_df = edition.read("ytd_trend").select(
        *month_columns, card_revenue, "ytd_revenue", "pytd_revenue"
    )
    return trend_df.join(edition.read("new_returning"), month_columns)


def read_breakdowns(edition: Edition) -> DataFrame:
    """Read and union the four stored revenue breakdowns. Each sums to the same total."""

    def read_breakdown(
        name: str, member_col: str, sub_member_col: str | None = None
    ) -> DataFrame:
        sub_member = (
            F.col(sub_member_col) if sub_member_col else F.lit(None).cast("string")
        )
        return edition.read(name).select(
            F.col(member_col).alias("member_name"),
            sub_member.alias("sub_member_name"),
            "revenue",
        )

    return union_with_label(
        "dataset",
        {name: read_breakdown(name, *grain) for name, grain in BREAKDOWNS.items()},
    )


def _build_summarized_star(
    gold_edition: Edition,
    categories: Sequence[str] | None,
    region_groups: Sequence[str] | None,
) -> Star:
    filters = {"category_name": categories, "region_group": region_groups}
    star = StoredStar(gold_edition).slice(
        **{name: f for name, f in filters.items() if f is not None}
    )
    summarize = partial(Summary.of, star, totals=[REVENUE, GROSS_MARGIN])
    return SummarizedStar(
        star, map_concurrently(gold_edition.store.spark, summarize, _SHARED_GRAINS)
    )


def _write_datasets(
    star: Star, report_store: Store, as_of: date, dates: Between | None
) -> Edition:
    if dates is not None:
        star, as_of = star.slice(full_date=dates), min(as_of, dates.high)
    builders = get_dataset_builders(as_of)
    edition = report_store.open()

    def write_dataset(name: str) -> None:
        df = builders[name](star)
        edition.replace(Table.like(name, df), df)

    map_concurrently(report_store.spark, write_dataset, builders)
    return edition
