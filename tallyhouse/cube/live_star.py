"""A star schema computed directly from the source tables, equivalent to a full load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cube import model
from tallyhouse.cube.measures import Total
from tallyhouse.cube.model import LINE_ID, ORDER_ID
from tallyhouse.cube.star import (
    Star,
    select_attributes,
    get_required_columns,
    select_measure_inputs,
    with_date_attributes,
)
from tallyhouse.operators.joins import LookupChain
from tallyhouse.operators.reshape import sum_by
from tallyhouse.operators.sizing import (
    broadcast_if_fits,
    fits_broadcast,
    explicit_partitions,
    repartition_if_needed,
)
from tallyhouse.operators.skew import SALT, hot_keys
from tallyhouse.plans import customers, fact, silver
from tallyhouse.plans import dimensions as dims
from tallyhouse.plans.calendar import DEFAULT_CALENDAR, Calendar
from tallyhouse.sources import operational as oltp
from tallyhouse.sources.readers import ParquetSource, Source

# Maps each optional dimension to its foreign key in the order header and its unknown member.
_OPTIONAL_DIMENSIONS = {
    model.TERRITORY: ("territory_id", dims.UNKNOWN_TERRITORY),
    model.SALES_PERSON: ("sales_person_id", dims.UNKNOWN_SALES_PERSON),
}
_ORDER_KEYS = (ORDER_ID, "order_date", "customer_id", "territory_id", "sales_person_id")
_ALLOCATED_COLUMNS = {"allocated_tax_amt": "tax_amt", "allocated_freight": "freight"}


@dataclass(frozen=True)
class LiveStar(Star):
    """A star that returns the same results as the stored star without requiring a load.

    Only what a query needs is computed: customer history is built only when a version or one
    of its attributes is requested, and charges are allocated only for tax or freight.
    """

    source: Source
    calendar: Calendar = DEFAULT_CALENDAR

    @classmethod
    def over(cls, spark: SparkSession, source_dir: str) -> LiveStar:
        """Create a star from a directory of Parquet source tables."""
        return cls(ParquetSource(spark, source_dir))

    def facts(self, *columns: str) -> DataFrame:
        model.require_known_columns(columns)
        required_cols = [*columns, *self.filtered]
        orders = self._with_customer(self._headers(required_cols), required_cols)
        return self._order_lines(orders, required_cols).select(*columns)

    def totals(self, by: Sequence[str], totals: Sequence[Total] = ()) -> DataFrame:
        """Compute ``Star.totals``, pre-aggregating lines by order before a shuffle join to headers.

        When grouping by customer, customers are joined last so that the join and downstream
        aggregations by customer share one shuffle.
        """
        required_cols = [*get_required_columns(by, totals), *self.filtered]
        model.require_known_columns(required_cols)
        needs_lines = any(map(model.varies_within_order, by)) or _needs_allocation(
            required_cols
        )
        needs_shuffle = ORDER_ID in by or not fits_broadcast(
            self.source.read(oltp.ORDER_HEADERS)
        )
        if needs_lines or not needs_shuffle:
            num_partitions = (
                explicit_partitions(self.source.read(oltp.ORDER_LINES))
                if ORDER_ID in by
                else None
            )
            if num_partitions and self.has_huge_orders():
                return self._totals_in_pieces(by, totals, num_partitions)
            return super().totals(by, totals)

        sum_cols = [total.name for total in totals]
        lines = self._with_product(
            LookupChain.of(self.source.read(oltp.ORDER_LINES), LINE_ID), required_cols
        )
        order_totals = sum_by(
            select_measure_inputs(lines, [ORDER_ID], totals), [ORDER_ID], sum_cols
        )
        headers = self._headers(required_cols)
        if "customer_id" in by:
            joined = order_totals.join(broadcast_if_fits(headers.rows), ORDER_ID)
            orders = self._with_customer(replace(headers, rows=joined), required_cols)
        else:
            matched_headers = self._with_customer(headers, required_cols)
            orders = order_totals.join(broadcast_if_fits(matched_headers), ORDER_ID)
        return (
            orders.select(*by, *sum_cols)
            if ORDER_ID in by
            else sum_by(orders, by, sum_cols)
        )

    def has_huge_orders(self) -> bool:
        return bool(hot_keys(self.source.read(oltp.ORDER_LINES), [ORDER_ID]))

    def members(self, dimension: model.Dimension, *attributes: str) -> DataFrame:
        required_cols = dimension.among([*attributes, *self.filtered])
        dim_df = self._real_members(dimension, required_cols)
        if dimension in _OPTIONAL_DIMENSIONS:
            dim_df = dims.append_member(dim_df, _OPTIONAL_DIMENSIONS[dimension][1])
        df = select_attributes(dim_df, dimension, required_cols)
        return self.apply_filters(df, required_cols).select(*attributes)

    def customers_today(self) -> DataFrame:
        """Return current customers from their latest extracts, without building the history."""
        latest = customers.get_latest_staged(self.source).withColumn(
            "is_active", F.lit(True)
        )
        enriched = customers.with_country_name(
            dims.with_display_attributes(latest), self.source, "customer_id"
        )
        return enriched.select("customer_id", "customer_name", "country_name")

    def _totals_in_pieces(
        self, by: Sequence[str], totals: Sequence[Total], num_partitions: int
    ) -> DataFrame:
        """Sum by order with a two-stage salted aggregation to bound task size.

        The preceding salted join leaves skewed orders split across partitions.
        """
        sum_cols = [total.name for total in totals]
        lines = self.line_amounts(list(dict.fromkeys([*by, LINE_ID])), totals)
        salted = lines.withColumn(
            SALT, F.pmod(F.xxhash64(LINE_ID), F.lit(num_partitions))
        )
        partial_sums = sum_by(
            repartition_if_needed(salted, num_partitions, *by, SALT),
            [*by, SALT],
            sum_cols,
        )
        return sum_by(
            repartition_if_needed(partial_sums, num_partitions, *by), by, sum_cols
        )

    def _headers(self, required_cols: Sequence[str]) -> LookupChain:
        """Return order headers with the required date, territory and rep attributes and filters."""
        df = self.source.read(oltp.ORDER_HEADERS).select(
            *_ORDER_KEYS, *_ALLOCATED_COLUMNS.values()
        )
        day = _order_day()
        dated_df = with_date_attributes(
            df.filter(self.calendar.holds(day)), day, required_cols
        )
        headers = LookupChain.of(
            self.apply_filters(dated_df, model.DATE.attributes), ORDER_ID
        )
        for dimension, (join_key, unknown_member) in _OPTIONAL_DIMENSIONS.items():
            if dimension.among(required_cols):
                attributes = dimension.among([join_key, *required_cols])
                defaults = {
                    name: unknown_member.get(dimension.attributes[name])
                    for name in attributes
                }
                members = self._attributes(dimension, attributes)
                enriched = headers.or_default(members, join_key, default=defaults).rows
                headers = replace(
                    headers, rows=self.apply_filters(enriched, attributes)
                )
        return headers

    def _with_customer(
        self, orders: LookupChain, required_cols: Sequence[str]
    ) -> DataFrame:
        """Join orders to customers and apply their filters. Skip history if only the ID is needed."""
        attributes = model.CUSTOMER.among(["customer_id", *required_cols])
        if attributes == ["customer_id"]:
            matched = orders.existing(
                self.source.read(oltp.CUSTOMER_EXTRACTS), "customer_id"
            )
        else:
            versions = self._attributes(
                model.CUSTOMER, attributes, "valid_from", "valid_to"
            )
            matched = orders.as_of(versions, "customer_id", day=_order_day())
        return self.apply_filters(matched.rows, attributes)

    def _order_lines(
        self, orders: DataFrame, required_cols: Sequence[str]
    ) -> DataFrame:
        """Return the filtered lines of ``orders`` with their product attributes.

        Products are joined last to keep their names out of the shuffle, unless they are too large
        to broadcast. In that case they are joined first, which leaves the lines in bounded
        partitions by order, so orders can be counted without another shuffle.
        """
        source_lines = self.source.read(oltp.ORDER_LINES)
        if _needs_allocation(required_cols):
            allocated = silver.allocate_charges(
                source_lines, orders
            ).withColumnsRenamed(_ALLOCATED_COLUMNS)
            return self._with_product(
                LookupChain.of(allocated, LINE_ID, origin=source_lines), required_cols
            )
        lines = LookupChain.of(source_lines, LINE_ID)
        products = self._real_members(model.PRODUCT, model.PRODUCT.among(required_cols))
        if not fits_broadcast(products, beside=source_lines):
            enriched = replace(lines, rows=self._with_product(lines, required_cols))
            return enriched.inner(orders, ORDER_ID).rows
        if model.PRODUCT.among(self.filtered):
            lines = lines.existing(
                self.members(model.PRODUCT, "product_id"), "product_id"
            )
        return self._with_product(lines.inner(orders, ORDER_ID), required_cols)

    def _with_product(
        self, lines: LookupChain, required_cols: Sequence[str]
    ) -> DataFrame:
        attributes = model.PRODUCT.among(["product_id", *required_cols])
        products = self._attributes(model.PRODUCT, attributes, "standard_cost")
        joined = lines.inner(products, "product_id").rows
        with_margin = joined.withColumn("gross_margin", fact.gross_margin())
        return self.apply_filters(
            with_margin, filter(model.varies_within_order, required_cols)
        )

    def _attributes(
        self, dimension: model.Dimension, attributes: Sequence[str], *extra_cols: str
    ) -> DataFrame:
        return select_attributes(
            self._real_members(dimension, attributes),
            dimension,
            attributes,
            *extra_cols,
        )

    def _real_members(
        self, dimension: model.Dimension, attributes: Sequence[str]
    ) -> DataFrame:
        """Build a dimension without surrogate keys or an unknown member, skipping unneeded joins."""
        columns = {dimension.attributes[name] for name in attributes}
        if dimension is model.DATE:
            return self.calendar.days(self.source.spark)
        if dimension is model.PRODUCT:
            category_cols = columns & {"category_name", "subcategory_name"}
            return (
                silver.flat_products(self.source)
                if category_cols
                else self.source.read(oltp.PRODUCTS)
            )

        if dimension is model.TERRITORY:
            df = self.source.read(oltp.TERRITORIES)
            id_col = "territory_id"
        elif dimension is model.SALES_PERSON:
            df = self.source.read(oltp.SALES_PERSONS)
            id_col = "business_entity_id"
        else:
            versions = customers.versions(self.source, self.calendar, columns=columns)
            df = dims.with_display_attributes(versions)
            id_col = "customer_id"
        if "territory_name" in columns and dimension is not model.TERRITORY:
            df = dims.with_territory_name(
                df, self.source.read(oltp.TERRITORIES), id_col
            )
        if columns & {"country_name", "current_country_name"}:
            df = customers.with_country_name(df, self.source, id_col)
        if "hire_date" in columns:
            df = dims.with_hire_date(df, self.source)
        return df


def _order_day() -> Column:
    return F.col("order_date").cast("date")


def _needs_allocation(required_cols: Sequence[str]) -> bool:
    return any(name in required_cols for name in _ALLOCATED_COLUMNS.values())
