"""Predefined cube queries over a directory of source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.cube import kpis, model
from tallyhouse.cube import measures as m
from tallyhouse.cube.evaluate import evaluate, rollup
from tallyhouse.cube.live_star import LiveStar
from tallyhouse.cube.model import Hierarchy
from tallyhouse.cube.star import Between
from tallyhouse.cube.stored_star import StoredStar
from tallyhouse.defaults import ARRIVALS_FROM
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.money import ratio
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.plans import fact, gold
from tallyhouse.sources.readers import ParquetSource
from tallyhouse.sources.store import Store

TIME_MEASURES = (
    m.REVENUE,
    m.YTD_REVENUE,
    m.PYTD_REVENUE,
    m.REVENUE_GROWTH_PCT.or_zero(),
)

DRILL_REQUESTS = {
    "day": {"full_date": Between(date(2012, 2, 29), date(2012, 2, 29))},
    "period_product": {
        "full_date": Between(date(2013, 12, 16), date(2014, 1, 15)),
        "subcategory_name": "Dry Bags",
    },
    "product": {"subcategory_name": "Spares"},
}

_LIST_VALUE = m.Total(
    "list_value", ("unit_price", "order_qty"), lambda price, units: price * units
)
_PRICE_REALISED = m.Calculated("price_realised", (m.REVENUE, _LIST_VALUE), ratio)


def measures_by_grain(
    spark: SparkSession,
    source_dir: str,
    measures: Sequence[m.Measure] = (
        m.REVENUE,
        m.TOTAL_COST,
        m.GROSS_MARGIN,
        m.MARGIN_PCT.or_zero().named("gross_margin_pct"),
        m.ORDER_COUNT,
        m.AVG_ORDER_VALUE.or_zero(),
        m.CUSTOMER_COUNT,
        m.REVENUE_PER_CUSTOMER.or_zero(),
        m.UNITS_SOLD,
        m.MARGIN_PER_UNIT.or_zero(),
    ),
    by: Sequence[str] = ("calendar_year", "category_name", "region_group"),
) -> DataFrame:
    """Compute base and calculated measures at a single grain."""
    return evaluate(LiveStar.over(spark, source_dir), measures, by)


def adhoc_measure_request(
    spark: SparkSession,
    source_dir: str,
    measures: Sequence[m.Measure | str] = (
        "revenue",
        _LIST_VALUE,
        _PRICE_REALISED,
        "order_count",
    ),
    by: Sequence[str] = ("calendar_year", "is_weekend", "color", "region_group"),
    filters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run an ad hoc query using standard measure names or custom ``Measure`` objects.

    The default query computes price realisation (revenue over undiscounted value) by year,
    weekend flag, product colour and region group. ``filters`` are passed to ``Star.slice``.
    """
    resolved = [
        m.STANDARD_MEASURES[spec] if isinstance(spec, str) else spec
        for spec in measures
    ]
    return evaluate(
        LiveStar.over(spark, source_dir).slice(**filters or {}), resolved, by
    )


def time_measures_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute current, YTD and prior-year revenue and growth by day and region group."""
    return evaluate(
        LiveStar.over(spark, source_dir), TIME_MEASURES, ["region_group", "full_date"]
    )


def time_measures_sliced(
    spark: SparkSession,
    source_dir: str,
    start_date: date = date(2013, 2, 1),
    end_date: date = date(2013, 8, 15),
    categories: Sequence[str] = ("Watercraft", "Winter Gear"),
    region_groups: Sequence[str] = ("Boreal", "Meridian"),
) -> DataFrame:
    """Compute monthly time measures per category, filtered by date, category and region group."""
    star = LiveStar.over(spark, source_dir).slice(
        full_date=Between(start_date, end_date),
        category_name=categories,
        region_group=region_groups,
    )
    monthly_df = evaluate(
        star, TIME_MEASURES, ["category_name", "calendar_year", "calendar_month"]
    )
    month_start = F.make_date("calendar_year", "calendar_month", F.lit(1)).alias(
        "month_start"
    )
    return monthly_df.select(
        "category_name", month_start, *(measure.name for measure in TIME_MEASURES)
    )


def kpi_revenue_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue, quota and KPI status overall, by rep territory and by rep."""
    return kpis.revenue_target_kpi(LiveStar.over(spark, source_dir))


def kpi_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the year-over-year revenue trend for each region group."""
    return kpis.revenue_trend_kpi(LiveStar.over(spark, source_dir), ["region_group"])


def kpi_gross_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the margin ratio, goal and KPI status by year and category."""
    star = LiveStar.over(spark, source_dir)
    return kpis.gross_margin_kpi(star, ["calendar_year", "category_name"])


def hierarchy_time_kpis(
    spark: SparkSession,
    source_dir: str,
    hierarchy: Hierarchy = model.PRODUCT_HIERARCHY,
    period: str = "month",
    filters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Return YTD and prior-year revenue, growth, trend and margin status per hierarchy level."""
    star = LiveStar.over(spark, source_dir).slice(**filters or {})
    return kpis.hierarchy_kpis(star, hierarchy, period)


def rollup_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up measures by year, quarter, month and day, with a grand total and YTD revenue."""
    star = LiveStar.over(spark, source_dir)
    cells = rollup(
        star, model.CALENDAR_HIERARCHY, [*m.DRILL_DOWN_MEASURES, m.AVG_ORDER_VALUE]
    )
    year_col, *period_cols = model.CALENDAR_HIERARCHY.levels
    ytd = F.sum("revenue").over(
        Window.partitionBy("level_no", year_col).orderBy(*period_cols)
    )
    return cells.withColumn("ytd_revenue", F.when(F.col("level_no") > 0, ytd))


def rollup_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up measures by category, subcategory and product, with a grand total."""
    return rollup(
        LiveStar.over(spark, source_dir), model.PRODUCT_HIERARCHY, m.DRILL_DOWN_MEASURES
    )


def rollup_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up measures by customer country, territory and name as of the order date."""
    cells = rollup(
        LiveStar.over(spark, source_dir),
        model.CUSTOMER_HIERARCHY,
        m.DRILL_DOWN_MEASURES,
    )
    return cells.withColumnsRenamed(dict(model.CUSTOMER.attributes))


def rollup_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up measures by region group, country and territory, with a grand total."""
    star = LiveStar.over(spark, source_dir)
    return rollup(
        star, model.TERRITORY_HIERARCHY, [*m.DRILL_DOWN_MEASURES, m.AVG_ORDER_VALUE]
    )


def cube_cross_hierarchies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute subtotals for all combinations of the top calendar, product and territory levels."""
    hierarchies = (
        model.CALENDAR_HIERARCHY,
        model.PRODUCT_HIERARCHY,
        model.TERRITORY_HIERARCHY,
    )
    return evaluate(
        LiveStar.over(spark, source_dir),
        [m.REVENUE, m.GROSS_MARGIN, m.ORDER_COUNT],
        subtotals=[Hierarchy(h.name, h.levels[:2]) for h in hierarchies],
    )


def fact_drill_down(
    spark: SparkSession,
    source_dir: str,
    requests: Mapping[str, Mapping[str, object]] = DRILL_REQUESTS,
) -> DataFrame:
    """Materialize the star and query it by day and product for each filter set in ``requests``."""
    store = gold.build_star(
        ParquetSource(spark, source_dir), Store.temporary(spark, "star")
    )
    measures = [m.LINE_COUNT, m.REVENUE, m.UNITS_SOLD, m.GROSS_MARGIN]
    results = {
        name: evaluate(
            StoredStar(store).slice(**filters), measures, ["date_key", "product_id"]
        )
        for name, filters in requests.items()
    }
    return union_with_label("request_name", results).withColumnRenamed(
        "date_key", "order_date_key"
    )
