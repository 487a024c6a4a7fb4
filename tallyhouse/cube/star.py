"""Query interface for the star schema: facts and dimension members under a set of filters."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cube.measures import Total
from tallyhouse.cube.model import CUSTOMER, DATE, Dimension, require_known_columns
from tallyhouse.operators.reshape import sum_by
from tallyhouse.plans.calendar import DAY_ATTRIBUTES

_CURRENT_VERSION_ATTRIBUTES = {
    "current_customer_name": "customer_name",
    "current_country_name": "country_name",
}


@dataclass(frozen=True)
class Between:
    """An inclusive range."""

    low: object
    high: object

    @classmethod
    def years(cls, start_year: int, end_year: int) -> Between:
        """Return the date range covering ``start_year`` through ``end_year``."""
        return cls(date(start_year, 1, 1), date(end_year, 12, 31))


@dataclass(frozen=True)
class Star(ABC):
    """An immutable star schema view that joins only the requested or filtered dimensions."""

    filters: tuple[tuple[str, object], ...] = field(default=(), kw_only=True)

    def slice(self, **selections: object) -> Self:
        """Return a copy with more filters. They are ANDed with existing ones, never replacing them.

        A selection is a value, a list of values (``None`` for null), a ``Between``, a single-column
        DataFrame of values, or a function that maps the attribute's column to a predicate.
        """
        require_known_columns(selections)
        return replace(self, filters=(*self.filters, *selections.items()))

    def without(self, *attributes: str) -> Self:
        """Return a copy without the filters on ``attributes``, for measures that ignore them."""
        return replace(
            self, filters=tuple(f for f in self.filters if f[0] not in attributes)
        )

    @abstractmethod
    def facts(self, *columns: str) -> DataFrame:
        """Return one row per selected order line, with the given attributes and line amounts."""

    def line_amounts(
        self, attributes: Sequence[str], totals: Sequence[Total]
    ) -> DataFrame:
        """Return one row per selected order line, with its contribution to each total."""
        return select_measure_inputs(
            self.facts(*get_required_columns(attributes, totals)), attributes, totals
        )

    def totals(self, by: Sequence[str], totals: Sequence[Total] = ()) -> DataFrame:
        """Group the facts by the ``by`` attributes and compute one column per total."""
        return sum_by(
            self.line_amounts(by, totals), by, [total.name for total in totals]
        )

    @abstractmethod
    def has_huge_orders(self) -> bool:
        """Return whether any order has too many lines for a single task to process."""

    @abstractmethod
    def members(self, dimension: Dimension, *attributes: str) -> DataFrame:
        """Return the members matching the dimension's own filters, even those without facts."""

    def customers_today(self) -> DataFrame:
        """Return each customer's current ``customer_name`` and ``country_name``, unfiltered."""
        current_star = self.without(*CUSTOMER.attributes).slice(is_current_version=True)
        customers_df = current_star.members(
            CUSTOMER, "customer_id", "customer_name", "customer_country_name"
        )
        return customers_df.withColumnRenamed("customer_country_name", "country_name")

    @property
    def filtered(self) -> list[str]:
        """The names of the filtered attributes."""
        return [attribute for attribute, _ in self.filters]

    def apply_filters(self, df: DataFrame, attributes: Iterable[str]) -> DataFrame:
        """Apply the filters on ``attributes`` to ``df``, which must contain those columns."""
        attributes = set(attributes)
        for attribute, selection in self.filters:
            if attribute in attributes:
                df = df.filter(_build_filter_condition(F.col(attribute), selection))
        return df

    def date_range(self) -> Between | None:
        """Return the intersection of the range filters on ``full_date``, if there are any."""
        ranges = [
            s
            for name, s in self.filters
            if name == "full_date" and isinstance(s, Between)
        ]
        if not ranges:
            return None
        return Between(max(r.low for r in ranges), min(r.high for r in ranges))

    def listed_values(self, attribute: str) -> list[object] | None:
        """Return the distinct values of the first IN-list filter on ``attribute``, if any."""
        for name, selection in self.filters:
            if name == attribute and isinstance(
                selection, (list, tuple, set, frozenset)
            ):
                return list(dict.fromkeys(selection))
        return None


def get_required_columns(by: Sequence[str], totals: Sequence[Total]) -> list[str]:
    """Return the columns needed to group by ``by`` and compute ``totals``."""
    return list(
        dict.fromkeys([*by, *(name for total in totals for name in total.columns)])
    )


def select_measure_inputs(
    lines_df: DataFrame, keep_columns: Sequence[str], totals: Sequence[Total]
) -> DataFrame:
    """Select ``keep_columns`` and each order line's contribution to each total."""
    return lines_df.select(
        *keep_columns, *[total.per_line().alias(total.name) for total in totals]
    )


def select_attributes(
    dim_df: DataFrame,
    dimension: Dimension,
    attributes: Sequence[str],
    *keep_columns: str,
) -> DataFrame:
    """Select ``keep_columns`` and the dimension's columns aliased to their attribute names."""

    def resolve_attribute(attribute: str) -> Column:
        if attribute in _CURRENT_VERSION_ATTRIBUTES:
            latest = F.max_by(_CURRENT_VERSION_ATTRIBUTES[attribute], "version_no")
            return latest.over(Window.partitionBy("customer_id"))
        return F.col(dimension.attributes[attribute])

    return dim_df.select(
        *keep_columns, *[resolve_attribute(name).alias(name) for name in attributes]
    )


def with_date_attributes(
    df: DataFrame, day: Column, attributes: Iterable[str]
) -> DataFrame:
    """Derive missing date attributes from ``day``. This is cheaper than a date dimension join."""
    missing = [name for name in DATE.among(attributes) if name not in df.columns]
    return df.withColumns({name: DAY_ATTRIBUTES[name](day) for name in missing})


def _build_filter_condition(column: Column, selection: object) -> Column:
    if isinstance(selection, Between):
        return column.between(selection.low, selection.high)
    if isinstance(selection, DataFrame):
        return column.isin(selection)
    if callable(selection):
        return selection(column)
    values = (
        selection
        if isinstance(selection, (list, tuple, set, frozenset))
        else [selection]
    )
    is_in_values = column.isin([value for value in values if value is not None])
    return is_in_values | column.isNull() if None in values else is_in_values
