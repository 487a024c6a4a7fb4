"""Sales rep analytics. Includes reps with no sales and uses the rep's assigned territory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cube import Star, evaluate
from tallyhouse.cube import measures as m
from tallyhouse.cube.model import ORDER_ID, SALES_PERSON
from tallyhouse.functions.money import MONEY_SUM, ratio
from tallyhouse.plans.dimensions import UNKNOWN_ID

_REP_ID = "sales_person_id"
_FLAT_ATTRIBUTES = (_REP_ID, "sales_quota", "hire_date", "rep_territory_name")


def sales_rep_performance(star: Star, as_of: date) -> DataFrame:
    """Return revenue for the full ``as_of`` year and lifetime revenue, orders and margin by rep."""
    star = _exclude_unknown_rep(star)
    orders = star.totals(
        [ORDER_ID, _REP_ID, "calendar_year"], [m.REVENUE, m.GROSS_MARGIN]
    )
    current_year_revenue = F.when(
        F.col("calendar_year") == as_of.year, F.col("revenue")
    )
    rep_metrics = orders.groupBy(_REP_ID).agg(
        F.sum(current_year_revenue).cast(MONEY_SUM).alias("revenue_ytd"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue_all"),
        F.count("*").alias("order_count"),
        ratio(F.sum("gross_margin"), F.sum("revenue")).alias("margin_pct"),
    )
    reps = _join_to_all_reps(star, rep_metrics, "rep_territory_name", "sales_quota")
    return reps.fillna({"revenue_ytd": 0, "order_count": 0})


def quota_attainment(star: Star) -> DataFrame:
    """Return each rep's revenue as a share of quota, highest revenue first."""
    star = _exclude_unknown_rep(star)
    reps = _join_to_all_reps(
        star, evaluate(star, by=[_REP_ID]), "rep_territory_name", "sales_quota"
    )
    attainment = ratio(F.col("revenue"), F.col("sales_quota"))
    return reps.withColumn("attainment_pct", attainment).orderBy(F.desc("revenue"))


def rep_attribute_totals(star: Star) -> DataFrame:
    """Aggregate rep count, quota, revenue and orders with one grouping set per flat attribute.

    Includes the unknown member. Order counts are additive across reps, as each order has one rep.
    """
    rep_metrics = evaluate(star, [m.REVENUE, m.ORDER_COUNT], [_REP_ID])
    reps = _join_to_all_reps(star, rep_metrics, *_FLAT_ATTRIBUTES[1:])
    columns = [SALES_PERSON.attributes[name] for name in _FLAT_ATTRIBUTES]
    grouping_attribute = F.coalesce(
        *[F.when(F.grouping(name) == 0, name) for name in columns]
    )
    totals = reps.groupingSets([[name] for name in columns], *columns).agg(
        grouping_attribute.alias("attribute_name"),
        F.count("*").alias("rep_count"),
        F.sum("sales_quota").cast(MONEY_SUM).alias("quota_total"),
        F.sum("revenue").alias("revenue"),
        F.coalesce(F.sum("order_count"), F.lit(0)).alias("order_count"),
    )
    return totals.select("attribute_name", *totals.drop("attribute_name").columns)


def _exclude_unknown_rep(star: Star) -> Star:
    return star.slice(sales_person_id=lambda rep_id: rep_id != UNKNOWN_ID)


def _join_to_all_reps(
    star: Star, rep_metrics: DataFrame, *attributes: str
) -> DataFrame:
    """Left join the rep dimension to ``rep_metrics``, using the dimension table's column names."""
    reps = star.members(SALES_PERSON, _REP_ID, *attributes).join(
        rep_metrics, _REP_ID, "left"
    )
    return reps.withColumnsRenamed(dict(SALES_PERSON.attributes))
