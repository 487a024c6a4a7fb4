"""Top-N rankings, shares of total and period-over-period comparisons on aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import ratio


def top_n(df: DataFrame, measure: str, n: int, ties: Sequence[str]) -> DataFrame:
    """Return the top ``n`` rows by descending ``measure``, using ``ties`` as tie-breakers."""
    return df.orderBy(F.desc(measure), *ties).limit(n)


def share_of_parent(measure: str, parent_cols: Sequence[str] = ()) -> Column:
    """Return each row's share of its parent group's total, or null if that total is 0.

    Each parent group is processed in a single task, so use this only on aggregates over
    low-cardinality dimensions.
    """
    return ratio(F.col(measure), F.sum(measure).over(Window.partitionBy(*parent_cols)))


def value_at_period_offset(
    value_col: str, period: Column | str, offset: int, by: Sequence[str]
) -> Column:
    """Return ``value_col`` from the row whose integer ``period`` is exactly ``offset`` away.

    Unlike ``lag``, this returns null for a missing period instead of skipping over it.
    """
    offset_window = Window.partitionBy(*by).orderBy(period).rangeBetween(offset, offset)
    return F.first(value_col).over(offset_window)
