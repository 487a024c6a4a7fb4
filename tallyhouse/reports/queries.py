"""Predefined report datasets over a directory of source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cube import Between, LiveStar
from tallyhouse.plans.gold import build_star
from tallyhouse.reports import datasets
from tallyhouse.reports.refresh import refresh_reports, read_breakdowns
from tallyhouse.sources.readers import ParquetSource
from tallyhouse.sources.store import Store

HALF_YEAR_CLOSE = date(2014, 6, 30)


def report_refresh(
    spark: SparkSession,
    source_dir: str,
    as_of: date = HALF_YEAR_CLOSE,
    dates: Between | None = None,
    categories: Sequence[str] | None = None,
    region_groups: Sequence[str] | None = None,
) -> DataFrame:
    """Build the star schema, write all sixteen datasets, and read back the revenue breakdowns."""
    gold_edition = build_star(
        ParquetSource(spark, source_dir), Store.temporary(spark, "star")
    )
    store = Store.temporary(spark, "reports")
    return read_breakdowns(
        refresh_reports(gold_edition, store, as_of, dates, categories, region_groups)
    )


def report_kpi_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the executive page's four headline KPIs with their display text."""
    return datasets.kpi_cards(LiveStar.over(spark, source_dir))


def report_ytd_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the executive page's monthly year-to-date trend compared with the prior year."""
    return datasets.ytd_trend(LiveStar.over(spark, source_dir))


def report_sales_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue, margin ratio and orders by territory, country and rep, with subtotals."""
    return datasets.sales_matrix(LiveStar.over(spark, source_dir))


def report_product_scatter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return units, margin ratio and revenue per product, overall and for each sales rep."""
    return datasets.product_scatter(LiveStar.over(spark, source_dir))


def report_category_waterfall(
    spark: SparkSession, source_dir: str, as_of: date = HALF_YEAR_CLOSE
) -> DataFrame:
    """Return each category's contribution to year-to-date revenue, with a running total."""
    return datasets.category_waterfall(LiveStar.over(spark, source_dir), as_of)


def report_rankings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 territories and the top 20 products by revenue."""
    return datasets.rankings(LiveStar.over(spark, source_dir))


def report_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue, order value, margin ratio and customer count by country and territory."""
    return datasets.geography(LiveStar.over(spark, source_dir))


def report_customer_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customers per revenue bucket, using a bucket width of 500."""
    return datasets.customer_histogram(LiveStar.over(spark, source_dir))


def report_new_returning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new and returning customers per month."""
    return datasets.new_and_returning(LiveStar.over(spark, source_dir))


def report_top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 20 customers by revenue, with country, order count and margin ratio."""
    return datasets.top_customers(LiveStar.over(spark, source_dir))
