"""Report datasets, one per visual. Unlike in the cube, ratios with no denominator default to 0."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cube import Between, Calculated, Hierarchy, Star, evaluate
from tallyhouse.cube import measures as m
from tallyhouse.cube.evaluate import rollup
from tallyhouse.cube.kpis import MARGIN_STATUS
from tallyhouse.cube.model import DATE, PRODUCT_HIERARCHY
from tallyhouse.functions.money import bucket_lower_bound
from tallyhouse.functions.text import count_text, currency_text, percent_text
from tallyhouse.operators.ranking import top_n
from tallyhouse.operators.reshape import union_with_label, sum_by

# Maps each ranking name to the attribute to rank and its top-N limit.
RANKING_SPECS = {"territory": ("territory_name", 10), "product": ("product_name", 20)}

_MONTH_COLUMNS = ("calendar_year", "calendar_month")
_MARGIN_PCT = m.MARGIN_PCT.or_zero()


def kpi_cards(star: Star) -> DataFrame:
    """Return one row with the four headline KPIs and their display text."""
    revenue = m.REVENUE.or_zero()
    text_measures = [
        Calculated("revenue_text", (revenue,), currency_text),
        Calculated("margin_text", (m.GROSS_MARGIN, m.REVENUE), percent_text),
        Calculated("order_count_text", (m.ORDER_COUNT,), count_text),
    ]
    return evaluate(
        star, [revenue, _MARGIN_PCT, m.ORDER_COUNT, m.CUSTOMER_COUNT, *text_measures]
    )


def ytd_trend(star: Star) -> DataFrame:
    """Return year-to-date revenue by month, with monthly and cumulative prior-year revenue."""
    return evaluate(
        star, [m.YTD_REVENUE, m.PYTD_REVENUE, m.PRIOR_YTD_REVENUE], _MONTH_COLUMNS
    )


def revenue_breakdown(star: Star, *attributes: str) -> DataFrame:
    """Return revenue by ``attributes``, descending, for a bar chart, donut, map or treemap."""
    return evaluate(star, [m.REVENUE], attributes).orderBy(F.desc("revenue"))


def sales_matrix(star: Star) -> DataFrame:
    """Return revenue, margin ratio and orders by territory, country and rep, with subtotals."""
    hierarchy = Hierarchy(
        "matrix", ("territory_name", "country_name", "sales_person_id")
    )
    return rollup(star, hierarchy, [m.REVENUE, _MARGIN_PCT, m.ORDER_COUNT])


def product_matrix(star: Star) -> DataFrame:
    """Roll up the cube's drill-down measures over the product hierarchy."""
    return rollup(star, PRODUCT_HIERARCHY, m.DRILL_DOWN_MEASURES)


def product_scatter(star: Star) -> DataFrame:
    """Return units, revenue and margin ratio by product and rep. A null rep means all reps."""
    measures = [m.UNITS_SOLD, m.REVENUE, _MARGIN_PCT]
    metrics_df = evaluate(
        star, measures, ["product_name"], [Hierarchy("rep", ("sales_person_id",))]
    )
    return metrics_df.select(
        "sales_person_id", "product_name", *(measure.name for measure in measures)
    )


def category_waterfall(star: Star, as_of: date) -> DataFrame:
    """Return year-to-date revenue per category through ``as_of``, with a running total."""
    ytd_star = star.without(*DATE.attributes).slice(
        full_date=Between(date(as_of.year, 1, 1), as_of)
    )
    category_window = Window.orderBy("category_name")
    return evaluate(ytd_star, by=["category_name"]).select(
        "category_name",
        F.row_number().over(category_window).alias("bar_no"),
        F.col("revenue").alias("ytd_revenue"),
        F.sum("revenue").over(category_window).alias("running_total"),
    )


def rankings(
    star: Star, ranking_names: Sequence[str] = tuple(RANKING_SPECS)
) -> DataFrame:
    """Compute top-N revenue rankings, each numbered from 1, in one pass over the fact table."""
    revenue_df = evaluate(star, by=[RANKING_SPECS[name][0] for name in ranking_names])

    def rank_members(attribute: str, limit: int) -> DataFrame:
        totals_df = sum_by(revenue_df, [attribute], ["revenue"]).toDF(
            "member_name", "revenue"
        )
        top_df = top_n(totals_df, "revenue", limit, ties=["member_name"])
        rank_no = F.row_number().over(Window.orderBy(F.desc("revenue"), "member_name"))
        return top_df.select(rank_no.alias("rank_no"), "member_name", "revenue")

    return union_with_label(
        "ranking", {name: rank_members(*RANKING_SPECS[name]) for name in ranking_names}
    )


def geography(star: Star) -> DataFrame:
    """Return sales metrics by country and territory, with a KPI status that flags low margins."""
    measures = [
        m.REVENUE,
        m.AVG_ORDER_VALUE,
        _MARGIN_PCT,
        m.CUSTOMER_COUNT,
        MARGIN_STATUS,
    ]
    return evaluate(star, measures, ["country_name", "territory_name"])


def customer_histogram(star: Star, width: int = 500) -> DataFrame:
    """Count the customers with purchases in each revenue bucket."""
    bucket = bucket_lower_bound(F.col("revenue"), width).alias("bucket_start")
    return (
        evaluate(star, by=["customer_id"])
        .groupBy(bucket)
        .agg(F.count("*").alias("customers"))
    )


def new_and_returning(star: Star) -> DataFrame:
    """Count new and returning customers per month.

    Date filters select the customers to count, but are ignored when finding their first purchase.
    """
    grain = ["customer_id", *_MONTH_COLUMNS]
    is_new = (
        F.row_number().over(Window.partitionBy("customer_id").orderBy(*_MONTH_COLUMNS))
        == 1
    )
    customer_months_df = (
        star.without(*DATE.attributes).totals(grain).withColumn("is_new", is_new)
    )
    if DATE.among(star.filtered):
        customer_months_df = customer_months_df.join(
            star.totals(grain), grain, "left_semi"
        )
    return customer_months_df.groupBy(*_MONTH_COLUMNS).agg(
        F.count_if("is_new").alias("new_customers"),
        F.count_if(~F.col("is_new")).alias("returning_customers"),
    )


def top_customers(star: Star, n: int = 20) -> DataFrame:
    """Return the top ``n`` customers by revenue, grouped by name and country at order time."""
    grain = ["customer_name", "customer_country_name"]
    top_df = top_n(
        evaluate(star, [m.REVENUE, m.ORDER_COUNT, _MARGIN_PCT], grain),
        "revenue",
        n,
        grain,
    )
    return top_df.withColumnRenamed("customer_country_name", "country_name")
