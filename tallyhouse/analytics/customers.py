"""Customer value and retention. Customers are identified by ``customer_id`` across SCD versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cube import Star, evaluate
from tallyhouse.cube import measures as m

# (tier name, minimum lifetime spend), ordered from highest to lowest.
SPEND_TIERS = (("Platinum", 100_000), ("Gold", 25_000), ("Silver", 5_000))
LOWEST_TIER = "Bronze"


def spend_tiers(
    star: Star, tiers: Sequence[tuple[str, int]] = SPEND_TIERS
) -> DataFrame:
    """Return customer count and revenue per lifetime spend tier, highest revenue first."""
    tier_cases = [
        F.when(F.col("revenue") >= min_spend, name) for name, min_spend in tiers
    ]
    return (
        evaluate(star, by=["customer_id"])
        .groupBy(F.coalesce(*tier_cases, F.lit(LOWEST_TIER)).alias("spend_tier"))
        .agg(F.count("*").alias("customers"), F.sum("revenue").alias("tier_revenue"))
        .orderBy(F.desc("tier_revenue"))
    )


def customer_retention(star: Star) -> DataFrame:
    """Return the share of each year's buyers, new or returning, who buy again the next year."""
    customer_years = star.totals(["customer_id", "calendar_year"])
    next_active_year = F.lead("calendar_year").over(
        Window.partitionBy("customer_id").orderBy("calendar_year")
    )
    return (
        customer_years.withColumn(
            "retained", next_active_year == F.col("calendar_year") + 1
        )
        .groupBy(F.col("calendar_year").alias("cohort_year"))
        .agg(
            F.count("*").alias("customers"),
            F.count_if("retained").alias("retained_customers"),
        )
        .withColumn("retention_rate", F.col("retained_customers") / F.col("customers"))
        .orderBy("cohort_year")
    )


def acquisition_cohorts(star: Star) -> DataFrame:
    """Return active customers and revenue by acquisition year and calendar year."""
    first_year = F.min("calendar_year").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_year"))
    return (
        evaluate(star, by=["customer_id", "calendar_year"])
        .withColumn("cohort_year", first_year)
        .groupBy("cohort_year", "calendar_year")
        .agg(F.count("*").alias("customers"), F.sum("revenue").alias("revenue"))
        .withColumn("active_share", F.col("customers") / cohort_size)
    )


def customers_over_threshold(star: Star, threshold: int = 10_000) -> DataFrame:
    """Return a single-row count of customer names with revenue strictly above ``threshold``.

    Facts use the customer's name as of the order date. Customers sharing a name are combined.
    """
    revenue_by_name = evaluate(star, by=["customer_name"])
    return revenue_by_name.agg(
        F.count_if(F.col("revenue") > threshold).alias("names_over_threshold")
    )


def revenue_as_was_as_is(star: Star) -> DataFrame:
    """Return yearly sales by the customer's country at order time and their current country."""
    country_aliases = {
        "customer_country_name": "country_then",
        "current_country_name": "country_now",
    }
    totals = evaluate(
        star,
        [m.REVENUE, m.ORDER_COUNT, m.CUSTOMERS],
        ["calendar_year", *country_aliases],
    )
    return totals.withColumnsRenamed(country_aliases)
