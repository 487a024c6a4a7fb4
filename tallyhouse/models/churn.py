"""Which of a year's buyers will not buy in the next."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cube import Star
from tallyhouse.cube.measures import REVENUE
from tallyhouse.cube.model import ORDER_ID
from tallyhouse.functions.money import MONEY_SUM
from tallyhouse.sources.store import materialize


def churn_features(star: Star, as_of: date) -> DataFrame:
    """Each customer at the end of each year in which they bought, and whether they then stopped.

    No later fact affects a row's features. ``churned`` is null until the next year has ended
    by ``as_of``.
    """
    orders = star.totals(
        [ORDER_ID, "customer_id", "calendar_year", "full_date"], [REVENUE]
    )
    years = orders.groupBy("customer_id", "calendar_year").agg(
        F.min("full_date").alias("first_day"),
        F.max("full_date").alias("last_day"),
        F.count("*").alias("frequency"),
        F.sum("revenue").cast(MONEY_SUM).alias("monetary"),
    )
    so_far = Window.partitionBy("customer_id").orderBy("calendar_year")
    year = F.col("calendar_year")
    year_end = F.expr("make_date(calendar_year, 12, 31)")
    returns = F.lead("calendar_year").over(so_far).eqNullSafe(year + 1)
    last_whole_year = (
        as_of.year if as_of == date(as_of.year, 12, 31) else as_of.year - 1
    )
    return years.select(
        "customer_id",
        "calendar_year",
        F.datediff(year_end, "last_day").alias("recency_days"),
        "frequency",
        "monetary",
        F.datediff(year_end, F.min("first_day").over(so_far)).alias("tenure_days"),
        F.sum("frequency").over(so_far).alias("lifetime_orders"),
        F.when(year < last_whole_year, ~returns).alias("churned"),
    )


def churn_scores(features: DataFrame, scored_year: int) -> DataFrame:
    """Fit a logistic regression on the years before ``scored_year``, and score that year.

    The training labels reach no further than ``scored_year``, so nothing after it leaks into a
    score. With only one outcome to learn from, everybody gets its rate; with none, one half.
    """
    year = F.col("calendar_year")
    known = materialize(features.filter(year <= scored_year), "churn-features")
    training = known.filter((year < scored_year) & F.isnotnull("churned")).select(
        array_to_vector(F.array(*_feature_columns())).alias("features"),
        F.col("churned").cast("double").alias("label"),
    )
    probability = _fit_probability_expression(training).alias("churn_probability")
    return known.filter(year == scored_year).select(
        "customer_id", probability, "churned"
    )


def _fit_probability_expression(training: DataFrame) -> Column:
    """The fitted model as a plain expression, so that scoring stays in generated code."""
    (churn_rate,) = training.agg(F.avg("label")).collect()[0]
    if churn_rate in (None, 0.0, 1.0):
        return F.lit(0.5 if churn_rate is None else churn_rate)
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(training)
    weights = model.coefficients.toArray().tolist()
    terms = (
        predictor * weight
        for predictor, weight in zip(_feature_columns(), weights, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _feature_columns() -> list[Column]:
    """Tenure and lifetime orders grow with the years, so they enter only as 'bought before'."""
    return [
        F.col("recency_days") / 365,
        F.log1p("frequency"),
        F.log1p(F.greatest("monetary", F.lit(0))),
        (F.col("lifetime_orders") > F.col("frequency")).cast("double"),
    ]
