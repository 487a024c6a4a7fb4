"""Product and category analytics. Grouping is by name, so members sharing a name are combined."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cube import Between, Star, evaluate
from tallyhouse.cube import measures as m
from tallyhouse.cube.model import PRODUCT_HIERARCHY
from tallyhouse.operators.ranking import value_at_period_offset, share_of_parent, top_n


def top_products(star: Star, n: int = 100) -> DataFrame:
    """Return the top ``n`` products by revenue, with their hierarchy, units and margin."""
    levels = PRODUCT_HIERARCHY.levels
    totals = evaluate(star, [m.REVENUE, m.UNITS_SOLD, m.GROSS_MARGIN], levels)
    return top_n(totals, "revenue", n, ties=levels)


def top_products_by_revenue(star: Star, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue, with their category and units."""
    group_cols = ["product_name", "category_name"]
    return top_n(
        evaluate(star, [m.REVENUE, m.UNITS_SOLD], group_cols),
        "revenue",
        n,
        ties=group_cols,
    )


def top_products_in_quarter(
    star: Star, year: int, quarter: int, n: int = 5
) -> DataFrame:
    """Return the top ``n`` products by revenue in a calendar quarter."""
    next_quarter_start = date(year + quarter // 4, quarter % 4 * 3 + 1, 1)
    date_range = Between(
        date(year, quarter * 3 - 2, 1), next_quarter_start - timedelta(days=1)
    )
    totals = evaluate(star.slice(full_date=date_range), by=["product_name"])
    return top_n(totals, "revenue", n, ties=["product_name"])


def top_product_flag(star: Star, within: Sequence[str] = (), n: int = 10) -> DataFrame:
    """Rank products by revenue within each group and flag the top ``n``.

    Ties share a rank, so more than ``n`` may be flagged. Filters on product name are applied
    after ranking, so they do not affect ranks.
    """
    totals = evaluate(star.without("product_name"), by=[*within, "product_name"])
    rank = F.rank().over(Window.partitionBy(*within).orderBy(F.desc("revenue")))
    flag = F.when(F.col("revenue_rank") <= n, f"Top {n}").otherwise("Other")
    flagged = totals.withColumn("revenue_rank", rank).withColumn("top_flag", flag)
    return star.apply_filters(flagged, ["product_name"])


def category_contribution(star: Star) -> DataFrame:
    """Return each category's share of total revenue, largest first."""
    totals = evaluate(star, by=["category_name"])
    return totals.withColumn("pct_of_total", share_of_parent("revenue")).orderBy(
        F.desc("revenue")
    )


def category_yoy_growth(star: Star) -> DataFrame:
    """Return year-over-year revenue growth by category.

    Growth is null for uncategorized products, as that group is not comparable across years.
    """
    totals = evaluate(star, by=["category_name", "calendar_year"])
    prior_revenue = value_at_period_offset(
        "revenue", "calendar_year", -1, by=["category_name"]
    )
    return (
        totals.withColumn(
            "prior_revenue", F.when(F.isnotnull("category_name"), prior_revenue)
        )
        .withColumn("growth_pct", m.growth(F.col("revenue"), F.col("prior_revenue")))
        .orderBy("category_name", "calendar_year")
    )


def subcategory_margin(star: Star) -> DataFrame:
    """Return gross margin and margin ratio by subcategory, highest gross margin first."""
    measures = [m.REVENUE, m.GROSS_MARGIN, m.MARGIN_PCT]
    totals = evaluate(star, measures, ["category_name", "subcategory_name"])
    return totals.orderBy(F.desc("gross_margin"))
