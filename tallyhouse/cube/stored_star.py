"""A star schema backed by the gold tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cube import model
from tallyhouse.cube.measures import Total
from tallyhouse.cube.star import Star, select_attributes, with_date_attributes
from tallyhouse.functions.dates import date_key, date_literal, date_from_key
from tallyhouse.operators.joins import LookupChain
from tallyhouse.operators.reshape import sum_by
from tallyhouse.operators.sizing import fits_broadcast
from tallyhouse.operators.skew import hot_keys
from tallyhouse.plans import dimensions as dims
from tallyhouse.plans.fact import FACT_SALES
from tallyhouse.sources.store import Edition

_TABLES = {
    model.DATE: dims.DIM_DATE,
    model.PRODUCT: dims.DIM_PRODUCT,
    model.TERRITORY: dims.DIM_TERRITORY,
    model.SALES_PERSON: dims.DIM_SALES_PERSON,
    model.CUSTOMER: dims.DIM_CUSTOMER,
}
_CUSTOMER_VERSION_KEY = ("customer_id", "version_no")


@dataclass(frozen=True)
class StoredStar(Star):
    """Reads a single edition of the gold store, so all results come from the same load."""

    edition: Edition

    def facts(self, *columns: str) -> DataFrame:
        model.require_known_columns(columns)
        required_columns = [*columns, *self.filtered]
        lookups = LookupChain.of(self._lines_in_date_range(), model.LINE_ID)
        for dimension, table in _TABLES.items():
            if table in dims.SURROGATE_KEYS and (
                attributes := _get_dimension_only_attributes(
                    dimension, required_columns
                )
            ):
                join_key = dims.SURROGATE_KEYS[table]
                dim_df = select_attributes(
                    self.edition.read(table), dimension, attributes, join_key
                )
                lookups = lookups.inner(dim_df, join_key)
        facts_df = with_date_attributes(
            lookups.rows, date_from_key(F.col("order_date_key")), required_columns
        )
        return self.apply_filters(facts_df, required_columns).select(*columns)

    def totals(self, by: Sequence[str], totals: Sequence[Total] = ()) -> DataFrame:
        """Compute totals, pre-aggregating by customer version before a customer shuffle join."""
        attributes = _get_dimension_only_attributes(
            model.CUSTOMER, [*by, *self.filtered]
        )
        if not attributes or fits_broadcast(self.edition.read(dims.DIM_CUSTOMER)):
            return super().totals(by, totals)
        grain = [
            name
            for name in dict.fromkeys([*by, *_CUSTOMER_VERSION_KEY])
            if name not in attributes
        ]
        partial_totals_df = self.without(*attributes).totals(grain, totals)
        versions_df = self.members(model.CUSTOMER, *_CUSTOMER_VERSION_KEY, *attributes)
        lookups = LookupChain.of(
            partial_totals_df, *grain, origin=self._lines_in_date_range()
        )
        return sum_by(
            lookups.inner(versions_df, *_CUSTOMER_VERSION_KEY).rows,
            by,
            [total.name for total in totals],
        )

    def has_huge_orders(self) -> bool:
        return bool(hot_keys(self._lines_in_date_range(), [model.ORDER_ID]))

    def members(self, dimension: model.Dimension, *attributes: str) -> DataFrame:
        required_columns = dimension.among([*attributes, *self.filtered])
        dim_df = select_attributes(
            self.edition.read(_TABLES[dimension]), dimension, required_columns
        )
        return self.apply_filters(dim_df, required_columns).select(*attributes)

    def _lines_in_date_range(self) -> DataFrame:
        """Read the facts, applying any date range to columns that prune files and row groups."""
        lines_df = self.edition.read(FACT_SALES)
        if (date_range := self.date_range()) is None:
            return lines_df
        start_date = date_literal(date_range.low)
        end_date = date_literal(date_range.high)
        return lines_df.filter(
            F.col("calendar_year").between(date_range.low.year, date_range.high.year)
            & F.col("order_date_key").between(date_key(start_date), date_key(end_date))
        )


def _get_dimension_only_attributes(
    dimension: model.Dimension, names: Sequence[str]
) -> list[str]:
    return [name for name in dimension.among(names) if name not in FACT_SALES.columns]
