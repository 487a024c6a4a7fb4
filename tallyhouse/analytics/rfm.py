"""Customer segmentation by recency, frequency and monetary value (RFM).

A score of 1 is the best quintile for each metric. However, the segment rules assign the best
labels to high scores, so by default "Champions" are the least recent and least frequent buyers.
Reports that depend on those labels use the default; ``best_is_high`` reverses the scores so
that the labels match customer behavior.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cube import Star
from tallyhouse.cube.measures import REVENUE
from tallyhouse.cube.model import ORDER_ID
from tallyhouse.functions.dates import date_literal
from tallyhouse.functions.money import MONEY_SUM
from tallyhouse.operators.numbering import exact_ntile
from tallyhouse.sources.store import materialize

QUINTILES = 5

# Sign applied to each metric so that its best value sorts first in ascending order.
_SORT_SIGNS = {"recency_days": "+", "frequency": "-", "monetary": "-"}
RFM_METRICS = list(_SORT_SIGNS)
SCORES = ["r_score", "f_score", "m_score"]


def customer_figures(star: Star, as_of: date) -> DataFrame:
    """Return days since last order, order count and total spend for each customer with orders."""
    orders = star.totals([ORDER_ID, "customer_id", "full_date"], [REVENUE])
    return orders.groupBy("customer_id").agg(
        F.datediff(date_literal(as_of), F.max("full_date")).alias("recency_days"),
        F.count("*").alias("frequency"),
        F.sum("revenue").cast(MONEY_SUM).alias("monetary"),
    )


def with_scores(metrics: DataFrame) -> DataFrame:
    """Add the exact quintile score for each RFM metric, breaking ties by customer id.

    The three metrics are unpivoted so they can share a single distributed ranking.
    """
    signed_values = F.array(
        *[F.expr(f"{sign}{name}") for name, sign in _SORT_SIGNS.items()]
    )
    unpivoted = metrics.select(
        "customer_id", F.posexplode(signed_values).alias("axis", "value")
    )
    ranked = exact_ntile(
        unpivoted, "score", QUINTILES, ["value", "customer_id"], by=["axis"]
    )

    def pivot_axis(axis: int, expression: str) -> Column:
        return F.expr(f"max({expression}) FILTER (WHERE axis = {axis})")

    values = [
        pivot_axis(axis, f"{sign}value").cast(metrics.schema[name].dataType).alias(name)
        for axis, (name, sign) in enumerate(_SORT_SIGNS.items())
    ]
    scores = [
        pivot_axis(axis, "score").alias(score) for axis, score in enumerate(SCORES)
    ]
    return ranked.groupBy("customer_id").agg(*values, *scores)


def segment(r: Column, f: Column, m: Column) -> Column:
    """Return the label of the first segment rule that matches the RFM scores."""
    return (
        F.when((r >= 4) & (f >= 4), "Champions")
        .when((r >= 3) & (f >= 3), "Loyal")
        .when((r >= 4) & (m <= 2), "At risk")
        .when((r <= 2) & (m >= 4), "Cannot lose them")
        .otherwise("Standard")
    )


def customer_rfm(star: Star, as_of: date, best_is_high: bool = False) -> DataFrame:
    """Return each buyer's RFM metrics, scores and segment, with their current name and country."""
    scores = _oriented_scores(best_is_high)
    return (
        with_scores(customer_figures(star, as_of))
        .join(star.customers_today(), "customer_id", "left")
        .select(
            "customer_id",
            "customer_name",
            "country_name",
            *RFM_METRICS,
            *(score.alias(name) for name, score in zip(SCORES, scores, strict=True)),
            segment(*scores).alias("segment"),
        )
    )


def segment_summary(star: Star, as_of: date) -> DataFrame:
    """Summarize customer count and RFM metrics per segment, under default and reversed scoring."""
    segments_by_scoring = F.create_map(
        F.lit("best_is_low"),
        segment(*_oriented_scores(best_is_high=False)),
        F.lit("best_is_high"),
        segment(*_oriented_scores(best_is_high=True)),
    )
    return (
        with_scores(customer_figures(star, as_of))
        .select(
            F.explode(segments_by_scoring).alias("scoring", "segment"), *RFM_METRICS
        )
        .groupBy("scoring", "segment")
        .agg(
            F.count("*").alias("customers"),
            F.sum("monetary").alias("revenue"),
            F.avg("recency_days").alias("avg_recency_days"),
            F.avg("frequency").alias("avg_frequency"),
        )
    )


def approximate_cutpoints(
    star: Star, as_of: date, percentiles: Sequence[int] = (20, 40, 60, 80)
) -> DataFrame:
    """Estimate each metric's quintile boundaries with a quantile sketch, without ranking customers.

    The rank error is at most 0.1%. The sketch uses doubles, so a second pass maps each estimate
    back to an exact value in the data.
    """
    metrics = materialize(customer_figures(star, as_of), "customer-figures")
    fractions = [percentile / 100 for percentile in percentiles]
    double_cols = {name: F.col(name).cast("double") for name in RFM_METRICS}
    sketches = [
        F.percentile_approx(value, fractions, 1000) for value in double_cols.values()
    ]

    def resolve_exact_values(name: str, estimates: list[float] | None) -> Column:
        values = [
            F.min(F.when(double_cols[name] >= estimate, F.col(name)))
            for estimate in estimates or ()
        ]
        return (F.array(*values) if values else F.lit(None)).cast(f"array<{MONEY_SUM}>")

    cutpoint_cols = map(
        resolve_exact_values, RFM_METRICS, metrics.agg(*sketches).first()
    )
    summary = metrics.agg(
        F.map_from_arrays(F.lit(RFM_METRICS), F.array(*cutpoint_cols)).alias("cuts"),
        F.count("*").alias("customers"),
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "cut_values")
    cutpoints = summary.select(
        F.explode("cuts").alias("metric_name", "cut_values"), "customers"
    )
    return cutpoints.select(
        "metric_name",
        F.explode(percentile_map).alias("percent_point", "cut_value"),
        "customers",
    )


def _oriented_scores(best_is_high: bool) -> list[Column]:
    return [
        QUINTILES + 1 - F.col(name) if best_is_high else F.col(name) for name in SCORES
    ]
