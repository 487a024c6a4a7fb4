"""Measure types and the standard sales measures.

To define an ad hoc measure, instantiate one of these classes::

    discount = Total("discount", ("unit_price", "order_qty", "unit_price_discount"),
                     lambda price, quantity, rate: price * quantity * rate)
    discount_rate = Calculated("discount_rate", (discount, REVENUE), ratio)
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.cube.model import ORDER_ID, SALES_PERSON, Dimension
from tallyhouse.functions.money import MONEY_SUM, ratio


@dataclass(frozen=True)
class Measure:
    """A named metric that can be computed for any group of facts."""

    name: str

    def value(self) -> Column:
        """Return the measure expression, which expects a column for each of its ``aggregates``."""
        return F.col(self.name)

    def aggregates(self) -> Iterator[Measure]:
        """Yield the base measures that must be aggregated to compute this one."""
        yield self

    def named(self, name: str) -> Calculated:
        """Return this measure aliased as ``name``."""
        return Calculated(name, (self,), lambda value: value)

    def or_zero(self) -> Calculated:
        """Return this measure with nulls replaced by 0 for reporting."""
        return Calculated(self.name, (self,), lambda value: F.coalesce(value, F.lit(0)))


@dataclass(frozen=True)
class Total(Measure):
    """A fully additive measure that sums an expression over order lines."""

    columns: tuple[str, ...]
    formula: Callable[..., Column] = lambda amount: amount
    type: str = MONEY_SUM

    def per_line(self) -> Column:
        """Return the line-level expression to sum."""
        return self.formula(*map(F.col, self.columns))

    def value(self) -> Column:
        return F.col(self.name).cast(self.type)


@dataclass(frozen=True)
class DistinctCount(Measure):
    """An exact count of distinct value combinations, computed independently for each cell."""

    attributes: tuple[str, ...]

    def value(self) -> Column:
        return F.coalesce(self.name, F.lit(0))


@dataclass(frozen=True)
class OverTime(Measure):
    """A total over an extended or shifted date range. Non-date filters still apply.

    ``to_date`` extends the range back to 1 January; ``prior_year`` shifts it back one year.
    """

    total: Total
    to_date: bool = False
    prior_year: bool = False

    def value(self) -> Column:
        return F.col(self.name).cast(self.total.type)


@dataclass(frozen=True)
class MemberTotal(Measure):
    """The sum of an attribute over dimension members rather than fact rows.

    When grouped by another dimension, the full total is repeated in every cell.
    """

    dimension: Dimension
    attribute: str

    def value(self) -> Column:
        return F.col(self.name).cast(MONEY_SUM)


@dataclass(frozen=True)
class Calculated(Measure):
    """A measure derived from other measures, evaluated for each cell after aggregation."""

    inputs: tuple[Measure, ...]
    formula: Callable[..., Column]

    def value(self) -> Column:
        return self.formula(*(measure.value() for measure in self.inputs))

    def aggregates(self) -> Iterator[Measure]:
        for measure in self.inputs:
            yield from measure.aggregates()


def growth(current: Column, prior: Column) -> Column:
    """Return the change as a fraction of ``prior``. A null ``current`` counts as 0."""
    return ratio(F.coalesce(current, F.lit(0)) - prior, prior)


REVENUE = Total("revenue", ("line_total",))
TOTAL_COST = Total("total_cost", ("standard_cost", "order_qty"), operator.mul)
GROSS_MARGIN = Total("gross_margin", ("gross_margin",))
TAX = Total("tax_amt", ("tax_amt",))
FREIGHT = Total("freight", ("freight",))
UNITS_SOLD = Total("units_sold", ("order_qty",), type="bigint")
LINE_COUNT = Total("line_count", (), lambda: F.lit(1), "bigint")

ORDER_COUNT = DistinctCount("order_count", (ORDER_ID,))
# A customer with orders under two SCD versions counts twice in customer_count, once in customers.
CUSTOMER_COUNT = DistinctCount("customer_count", ("customer_id", "version_no"))
CUSTOMERS = DistinctCount("customers", ("customer_id",))

QUOTA_TOTAL = MemberTotal("quota_total", SALES_PERSON, "sales_quota")

YTD_REVENUE = OverTime("ytd_revenue", REVENUE, to_date=True)
# Despite its conventional name, this is the same period in the prior year and is not cumulative.
PYTD_REVENUE = OverTime("pytd_revenue", REVENUE, prior_year=True)
PRIOR_YTD_REVENUE = OverTime(
    "prior_ytd_revenue", REVENUE, to_date=True, prior_year=True
)

MARGIN_PCT = Calculated("margin_pct", (GROSS_MARGIN, REVENUE), ratio)
AVG_ORDER_VALUE = Calculated("avg_order_value", (REVENUE, ORDER_COUNT), ratio)
REVENUE_PER_CUSTOMER = Calculated(
    "revenue_per_customer", (REVENUE, CUSTOMER_COUNT), ratio
)
MARGIN_PER_UNIT = Calculated("margin_per_unit", (GROSS_MARGIN, UNITS_SOLD), ratio)
REVENUE_GROWTH_PCT = Calculated("revenue_growth_pct", (REVENUE, PYTD_REVENUE), growth)

# Measures reported at every level of a hierarchy.
DRILL_DOWN_MEASURES = (REVENUE, UNITS_SOLD, GROSS_MARGIN, MARGIN_PCT, ORDER_COUNT)

STANDARD_MEASURES = {
    measure.name: measure
    for measure in (
        REVENUE,
        TOTAL_COST,
        GROSS_MARGIN,
        TAX,
        FREIGHT,
        UNITS_SOLD,
        LINE_COUNT,
        ORDER_COUNT,
        CUSTOMER_COUNT,
        CUSTOMERS,
        QUOTA_TOTAL,
        YTD_REVENUE,
        PYTD_REVENUE,
        PRIOR_YTD_REVENUE,
        MARGIN_PCT,
        AVG_ORDER_VALUE,
        REVENUE_PER_CUSTOMER,
        MARGIN_PER_UNIT,
        REVENUE_GROWTH_PCT,
    )
}
