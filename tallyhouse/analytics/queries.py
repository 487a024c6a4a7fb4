"""Predefined analytics queries over a directory of source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import customers, products, reps, rfm, sales, views
from tallyhouse.cube import LiveStar
from tallyhouse.defaults import AS_OF
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.plans.bronze import get_extract_time_range
from tallyhouse.plans.gold import build_star
from tallyhouse.sources.readers import ParquetSource
from tallyhouse.sources.store import Store


def revenue_by_year_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by calendar year and region group."""
    return sales.revenue_by_year_region(LiveStar.over(spark, source_dir))


def sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units, margin and line count by region group, country and territory."""
    return sales.sales_by_region(LiveStar.over(spark, source_dir))


def aov_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average order value by territory."""
    return sales.aov_by_territory(LiveStar.over(spark, source_dir))


def territory_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each territory's revenue and its share of its region group."""
    return sales.territory_share(LiveStar.over(spark, source_dir))


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, margin, orders and customer versions over the whole history."""
    return sales.monthly_sales_trend(LiveStar.over(spark, source_dir))


def recent_monthly_trend(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Monthly revenue and margin for the current and prior calendar years."""
    return sales.recent_monthly_trend(LiveStar.over(spark, source_dir), as_of)


def rolling_monthly_trend(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Monthly revenue and year-over-year growth for the trailing 24 months."""
    return sales.rolling_monthly_trend(LiveStar.over(spark, source_dir), as_of)


def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and order count by year and day of the week."""
    return sales.sales_by_weekday(LiveStar.over(spark, source_dir))


def year_vs_prior(spark: SparkSession, source_dir: str, year: int = 2014) -> DataFrame:
    """Revenue for a given year and the prior year."""
    return sales.year_vs_prior(LiveStar.over(spark, source_dir), year)


def monthly_running_total(
    spark: SparkSession, source_dir: str, year: int = 2013
) -> DataFrame:
    """Monthly and year-to-date revenue for one year, including months with no sales."""
    return sales.monthly_running_total(LiveStar.over(spark, source_dir), year)


def allocated_charges_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-level tax and freight by year and product category."""
    return sales.allocated_charges_by_category(LiveStar.over(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 100 products by revenue, with their hierarchy, units and margin."""
    return products.top_products(LiveStar.over(spark, source_dir))


def top_ten_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest revenue, with category and units."""
    return products.top_products_by_revenue(LiveStar.over(spark, source_dir), n=10)


def top_products_in_quarter(
    spark: SparkSession, source_dir: str, year: int = 2013, quarter: int = 2
) -> DataFrame:
    """Top 5 products by revenue in a given quarter."""
    return products.top_products_in_quarter(
        LiveStar.over(spark, source_dir), year, quarter
    )


def top_product_flag(
    spark: SparkSession, source_dir: str, product_names: Sequence[str] | None = None
) -> DataFrame:
    """Products flagged as Top 10 or Other per year, optionally filtered by name after ranking."""
    star = LiveStar.over(spark, source_dir)
    if product_names is not None:
        star = star.slice(product_name=product_names)
    return products.top_product_flag(star, within=["calendar_year"])


def category_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product category's share of total revenue."""
    return products.category_contribution(LiveStar.over(spark, source_dir))


def category_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year revenue growth by product category."""
    return products.category_yoy_growth(LiveStar.over(spark, source_dir))


def subcategory_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin and margin ratio by product subcategory."""
    return products.subcategory_margin(LiveStar.over(spark, source_dir))


def spend_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and their revenue in four tiers of lifetime spend."""
    return customers.spend_tiers(LiveStar.over(spark, source_dir))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year customer retention rate."""
    return customers.customer_retention(LiveStar.over(spark, source_dir))


def acquisition_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers and revenue by acquisition year and calendar year."""
    return customers.acquisition_cohorts(LiveStar.over(spark, source_dir))


def customers_over_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count of customer names with revenue above 10,000."""
    return customers.customers_over_threshold(LiveStar.over(spark, source_dir))


def revenue_as_was_as_is(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by the customer's country at order time and their current country."""
    return customers.revenue_as_was_as_is(LiveStar.over(spark, source_dir))


def customer_rfm(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Recency, frequency and monetary (RFM) quintiles and segment for each customer with orders."""
    return rfm.customer_rfm(LiveStar.over(spark, source_dir), as_of)


def rfm_segment_summary(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Customer count per RFM segment, under both default and reversed scoring."""
    return rfm.segment_summary(LiveStar.over(spark, source_dir), as_of)


def approx_rfm_cutpoints(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Approximate quintile boundaries of recency, frequency and spend."""
    return rfm.approximate_cutpoints(LiveStar.over(spark, source_dir), as_of)


def sales_rep_performance(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Each rep's current-year and lifetime revenue, orders and margin ratio."""
    return reps.sales_rep_performance(LiveStar.over(spark, source_dir), as_of)


def quota_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rep's revenue as a share of quota."""
    return reps.quota_attainment(LiveStar.over(spark, source_dir))


def rep_attribute_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, orders and quota grouped separately by rep id, quota, hire date and territory."""
    return reps.rep_attribute_totals(LiveStar.over(spark, source_dir))


def gold_views_publish(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the star schema, register its tables and views for SQL, and summarize each view."""
    star = build_star(ParquetSource(spark, source_dir), Store.temporary(spark, "star"))
    views.publish_views(star, as_of)
    return views.summarize_views(spark.table)


def gold_views_materialize(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Materialize the five analytical views and summarize each resulting table."""
    store = Store.temporary(spark, "views")
    edition = views.materialize_views(LiveStar.over(spark, source_dir), store, as_of)
    return views.summarize_views(edition.read)
