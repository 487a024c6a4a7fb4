"""Sales analytics by time and geography. Territory always refers to the order's territory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cube import Between, Calculated, Star, evaluate
from tallyhouse.cube import measures as m
from tallyhouse.cube.model import TERRITORY_HIERARCHY
from tallyhouse.functions.dates import month_label
from tallyhouse.operators.ranking import share_of_parent

MONTH = ("calendar_year", "calendar_month")


def revenue_by_year_region(star: Star) -> DataFrame:
    """Return revenue by year and region group, highest revenue first within each year."""
    totals = evaluate(star, [m.REVENUE], ["calendar_year", "region_group"])
    return totals.orderBy("calendar_year", F.desc("revenue"))


def sales_by_region(star: Star) -> DataFrame:
    """Return revenue, units, margin and line count by region group, country and territory."""
    measures = [m.REVENUE, m.UNITS_SOLD, m.GROSS_MARGIN, m.LINE_COUNT]
    return evaluate(star, measures, TERRITORY_HIERARCHY.levels)


def aov_by_territory(star: Star) -> DataFrame:
    """Return average order value by territory, highest first."""
    measures = [m.ORDER_COUNT, m.REVENUE, m.AVG_ORDER_VALUE]
    totals = evaluate(star, measures, ["territory_name", "region_group"])
    return totals.orderBy(F.desc("avg_order_value"))


def territory_share(star: Star) -> DataFrame:
    """Return each territory's revenue and its share of the region group total."""
    totals = evaluate(star, [m.REVENUE], ["region_group", "territory_name"])
    return totals.withColumn(
        "share_of_region", share_of_parent("revenue", ["region_group"])
    )


def monthly_sales_trend(star: Star) -> DataFrame:
    """Return revenue, margin, order count and customer version count for each month with sales."""
    measures = [m.REVENUE, m.GROSS_MARGIN, m.ORDER_COUNT, m.CUSTOMER_COUNT]
    monthly_totals = _with_month_label(evaluate(star, measures, MONTH))
    return monthly_totals.select(
        *MONTH, "month_label", *(measure.name for measure in measures)
    )


def recent_monthly_trend(star: Star, as_of: date) -> DataFrame:
    """Return monthly revenue and margin for the full ``as_of`` year and the prior year."""
    filtered_star = star.slice(full_date=Between.years(as_of.year - 1, as_of.year))
    monthly_totals = _with_month_label(
        evaluate(filtered_star, [m.REVENUE, m.GROSS_MARGIN], MONTH)
    )
    return monthly_totals.select("month_label", "revenue", "gross_margin").orderBy(
        "month_label"
    )


def rolling_monthly_trend(star: Star, as_of: date, months: int = 24) -> DataFrame:
    """Return revenue and year-over-year growth for the last ``months`` months through ``as_of``.

    Includes months with no sales. A partial month is compared with the same days of the prior year.
    """
    start_year, month_index = divmod(as_of.year * 12 + as_of.month - months, 12)
    filtered_star = star.slice(
        full_date=Between(date(start_year, month_index + 1, 1), as_of)
    )
    measures = [m.REVENUE, m.PYTD_REVENUE.named("prior_revenue"), m.REVENUE_GROWTH_PCT]
    trend = _with_month_label(evaluate(filtered_star, measures, MONTH))
    return trend.select("month_label", *(measure.name for measure in measures)).orderBy(
        "month_label"
    )


def sales_by_weekday(star: Star) -> DataFrame:
    """Return revenue, order count and share of annual revenue by year and day of the week."""
    group_cols = ["calendar_year", "day_of_week", "day_name", "is_weekend"]
    totals = evaluate(star, [m.REVENUE, m.ORDER_COUNT], group_cols)
    return totals.withColumn(
        "share_of_year", share_of_parent("revenue", ["calendar_year"])
    )


def year_vs_prior(star: Star, year: int) -> DataFrame:
    """Return one row with revenue for ``year`` and the prior year (null if a year has no sales)."""
    yearly_totals = evaluate(
        star.slice(full_date=Between.years(year - 1, year)), by=["calendar_year"]
    )
    return yearly_totals.agg(
        F.lit(year).alias("calendar_year"),
        F.sum(F.when(F.col("calendar_year") == year, F.col("revenue"))).alias(
            "revenue"
        ),
        F.sum(F.when(F.col("calendar_year") < year, F.col("revenue"))).alias(
            "prior_revenue"
        ),
    )


def monthly_running_total(star: Star, year: int) -> DataFrame:
    """Return monthly and year-to-date revenue for all twelve months of ``year``."""
    filtered_star = star.slice(full_date=Between.years(year, year))
    return evaluate(filtered_star, [m.REVENUE, m.YTD_REVENUE], MONTH)


def allocated_charges_by_category(star: Star) -> DataFrame:
    """Return revenue and the tax and freight allocated to order lines, by year and category."""
    components = (m.REVENUE, m.TAX, m.FREIGHT)
    billed_total = Calculated(
        "billed_total",
        components,
        lambda revenue, tax, freight: revenue + tax + freight,
    )
    return evaluate(
        star, [*components, billed_total], ["calendar_year", "category_name"]
    )


def _with_month_label(months: DataFrame) -> DataFrame:
    return months.withColumn("month_label", month_label(*map(F.col, MONTH)))
