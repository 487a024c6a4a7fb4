"""A star schema that serves queries from precomputed aggregates when possible."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tallyhouse.cube.measures import Total
from tallyhouse.cube.model import ORDER_ID, Dimension, varies_within_order
from tallyhouse.cube.star import Star
from tallyhouse.operators.reshape import sum_by
from tallyhouse.sources.store import materialize


@dataclass(frozen=True)
class Summary:
    """A materialized aggregate whose ``rows`` contain ``totals`` at the given ``grain``."""

    grain: tuple[str, ...]
    totals: tuple[Total, ...]
    rows: DataFrame

    @classmethod
    def of(cls, star: Star, grain: Sequence[str], totals: Sequence[Total]) -> Summary:
        """Eagerly materialize a summary for the lifetime of the application."""
        return cls(
            tuple(grain),
            tuple(totals),
            materialize(star.totals(grain, totals), "summary"),
        )

    def holds(self, attributes: Sequence[str], totals: Sequence[Total]) -> bool:
        """Return whether this summary covers the given attributes and totals."""
        return set(attributes) <= set(self.grain) and set(totals) <= set(self.totals)

    def is_unique_by(self, attributes: Sequence[str]) -> bool:
        """Return whether ``attributes`` form a unique key, so no further aggregation is needed."""
        omitted_attributes = set(self.grain) - set(attributes)
        if ORDER_ID in attributes:
            return not any(map(varies_within_order, omitted_attributes))
        return not omitted_attributes


@dataclass(frozen=True)
class SummarizedStar(Star):
    """Avoids a fact scan by using the first summary that covers a query. Falls back to ``base``."""

    base: Star
    summaries: Sequence[Summary]

    def totals(self, by: Sequence[str], totals: Sequence[Total] = ()) -> DataFrame:
        required_columns = [*by, *self.filtered]
        summary = next(
            (s for s in self.summaries if s.holds(required_columns, totals)), None
        )
        if summary is None:
            return self._sliced_base().totals(by, totals)
        df = self.apply_filters(summary.rows, required_columns)
        total_names = [total.name for total in totals]
        return (
            df.select(*by, *total_names)
            if summary.is_unique_by(by)
            else sum_by(df, by, total_names)
        )

    def facts(self, *columns: str) -> DataFrame:
        return self._sliced_base().facts(*columns)

    def has_huge_orders(self) -> bool:
        return self._sliced_base().has_huge_orders()

    def members(self, dimension: Dimension, *attributes: str) -> DataFrame:
        return self._sliced_base().members(dimension, *attributes)

    def _sliced_base(self) -> Star:
        return replace(self.base, filters=(*self.base.filters, *self.filters))
