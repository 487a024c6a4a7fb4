"""Sales KPIs. Status is 1 (on target), 0 (warning) or -1 (off target). Comparisons are exact."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cube.evaluate import evaluate
from tallyhouse.cube.measures import (
    GROSS_MARGIN,
    MARGIN_PCT,
    PYTD_REVENUE,
    QUOTA_TOTAL,
    REVENUE,
    REVENUE_GROWTH_PCT,
    YTD_REVENUE,
    Calculated,
)
from tallyhouse.cube.model import Hierarchy
from tallyhouse.cube.star import Star
from tallyhouse.functions.money import ratio_at_least, share_at_least
from tallyhouse.operators.ranking import value_at_period_offset
from tallyhouse.operators.reshape import sum_by

# KPI goals and the lower bounds of the warning status.
MARGIN_GOAL = Decimal("0.30")
MARGIN_WARNING_THRESHOLD = Decimal("0.20")
QUOTA_WARNING_THRESHOLD = Decimal("0.9")

TREND_GRAINS = ("year", "quarter", "month")

# Maps each time grain to its grouping attributes and a SQL expression for the period start date.
PERIODS = {
    "day": (("full_date",), "full_date"),
    "month": (
        ("calendar_year", "calendar_month"),
        "make_date(calendar_year, calendar_month, 1)",
    ),
    "quarter": (
        ("calendar_year", "calendar_quarter"),
        "make_date(calendar_year, 3 * calendar_quarter - 2, 1)",
    ),
    "year": (("calendar_year",), "make_date(calendar_year, 1, 1)"),
}


def margin_status(margin: Column, revenue: Column) -> Column:
    """Return the KPI status of the margin ratio. With no revenue, the status is off target."""
    return (
        F.when(ratio_at_least(margin, revenue, MARGIN_GOAL), 1)
        .when(ratio_at_least(margin, revenue, MARGIN_WARNING_THRESHOLD), 0)
        .otherwise(-1)
    )


def quota_status(revenue: Column, quota: Column) -> Column:
    """Return the quota KPI status, or null if ``quota`` is null. Null revenue counts as 0."""
    actual = F.coalesce(revenue, F.lit(0))
    meets_threshold = share_at_least(actual, QUOTA_WARNING_THRESHOLD, quota)
    return (
        F.when(actual >= quota, 1).when(meets_threshold, 0).when(quota.isNotNull(), -1)
    )


def trend(revenue: Column, prior: Column) -> Column:
    """Return the sign of the change, or null if ``prior`` is null. Null revenue counts as 0."""
    return F.signum(F.zeroifnull(revenue) - prior).cast("int")


REVENUE_TREND = Calculated("trend", (REVENUE, PYTD_REVENUE), trend)
MARGIN_STATUS = Calculated("margin_status", (GROSS_MARGIN, REVENUE), margin_status)
QUOTA_STATUS = Calculated("quota_status", (REVENUE, QUOTA_TOTAL), quota_status)


def gross_margin_kpi(star: Star, by: Sequence[str]) -> DataFrame:
    """Compare each cell's margin ratio with the goal."""
    goal = Calculated("margin_goal", (), lambda: F.lit(float(MARGIN_GOAL)))
    measures = [
        REVENUE,
        GROSS_MARGIN,
        MARGIN_PCT,
        goal,
        MARGIN_STATUS.named("kpi_status"),
    ]
    return evaluate(star, measures, by)


def revenue_target_kpi(star: Star) -> DataFrame:
    """Compare revenue with quota overall, by rep territory and by rep, including reps with no sales."""
    levels = ["rep_territory_name", "sales_person_id"]
    rep_totals = evaluate(star, [REVENUE.or_zero(), QUOTA_TOTAL], levels)
    cells = rep_totals.rollup(*levels).agg(
        (len(levels) - F.bit_count(F.grouping_id())).alias("level_no"),
        F.sum("revenue").alias("revenue"),
        F.sum("quota_total").alias("quota_goal"),
    )
    return cells.select(
        "level_no",
        F.col("rep_territory_name").alias("territory_name"),
        F.col("sales_person_id").alias("business_entity_id"),
        "revenue",
        "quota_goal",
        quota_status(F.col("revenue"), F.col("quota_goal")).alias("kpi_status"),
    )


def revenue_trend_kpi(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Compute the year-over-year revenue trend for each year, quarter and month with facts."""
    monthly_df = evaluate(star, [REVENUE], ["calendar_year", "calendar_month", *by])
    exploded_df = monthly_df.withColumn(
        "grain", F.explode(F.lit(list(TREND_GRAINS)))
    ).withColumn(
        "period_start",
        F.expr("trunc(make_date(calendar_year, calendar_month, 1), grain)"),
    )
    period_totals = sum_by(exploded_df, ["grain", "period_start", *by], ["revenue"])
    month_index = F.year("period_start") * 12 + F.month("period_start")
    prior = value_at_period_offset("revenue", month_index, -12, by=["grain", *by])
    direction = trend(F.col("revenue"), F.col("prior_revenue"))
    return period_totals.withColumn("prior_revenue", prior).withColumn(
        "trend", direction
    )


def hierarchy_kpis(star: Star, hierarchy: Hierarchy, period: str) -> DataFrame:
    """Compute time measures, trend and margin status at every level of a hierarchy.

    ``period`` is a key of ``PERIODS``. Periods in which no measure has a value are omitted.
    """
    by, period_start_sql = PERIODS[period]
    growth = REVENUE_GROWTH_PCT.or_zero()
    measures = [
        REVENUE,
        YTD_REVENUE,
        PYTD_REVENUE,
        growth,
        REVENUE_TREND,
        MARGIN_STATUS,
    ]
    return evaluate(star, measures, by, [hierarchy], empty_periods=False).select(
        F.col(hierarchy.level_column).alias("level_no"),
        *hierarchy.levels,
        F.expr(period_start_sql).alias(f"{period}_start"),
        *(measure.name for measure in measures),
    )
