"""The cube's dimensions and hierarchies.

Attribute names are unique across the cube. Orders, customers and reps each have a territory: the
order's attributes are unprefixed, and the others use the ``customer_`` and ``rep_`` prefixes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from tallyhouse.errors import RequestError
from tallyhouse.plans.calendar import DAY_ATTRIBUTES

ORDER_ID = "sales_order_id"
LINE_ID = "sales_order_detail_id"

LINE_AMOUNTS = (
    "order_qty",
    "unit_price",
    "unit_price_discount",
    "line_total",
    "standard_cost",
    "tax_amt",
    "freight",
    "gross_margin",
)


@dataclass(frozen=True, eq=False)
class Dimension:
    """A cube dimension that maps attribute names to dimension table columns."""

    name: str
    attributes: Mapping[str, str]

    def among(self, names: Iterable[str]) -> list[str]:
        """Return the ``names`` that belong to this dimension, deduplicated in input order."""
        return [name for name in dict.fromkeys(names) if name in self.attributes]


@dataclass(frozen=True)
class Hierarchy:
    """Attributes from coarse to fine. Level 0 is the grand total; level n groups by the first n."""

    name: str
    levels: tuple[str, ...]

    @property
    def level_column(self) -> str:
        """Name of the output column that distinguishes subtotals from members with a null name."""
        return f"{self.name}_level"


def _build_dimension(name: str, *columns: str, **aliases: str) -> Dimension:
    return Dimension(name, {**{column: column for column in columns}, **aliases})


DATE = _build_dimension("date", *DAY_ATTRIBUTES)

PRODUCT = _build_dimension(
    "product",
    "product_id",
    "product_name",
    "product_number",
    "color",
    "list_price",
    "subcategory_name",
    "category_name",
)

TERRITORY = _build_dimension(
    "territory",
    "territory_id",
    "territory_name",
    "country_region_code",
    "country_name",
    "region_group",
)

SALES_PERSON = _build_dimension(
    "sales_person",
    "sales_quota",
    "bonus",
    "commission_pct",
    "hire_date",
    sales_person_id="business_entity_id",
    rep_territory_name="territory_name",
)

# Customer attributes are resolved as of the order date, except for the two current_ attributes.
CUSTOMER = _build_dimension(
    "customer",
    "customer_id",
    "version_no",
    "account_number",
    "person_type",
    "customer_name",
    "email_promotion",
    "current_customer_name",
    "current_country_name",
    customer_territory_name="territory_name",
    customer_country_name="country_name",
    is_current_version="is_current",
)

DIMENSIONS = (DATE, PRODUCT, TERRITORY, SALES_PERSON, CUSTOMER)

CALENDAR_HIERARCHY = Hierarchy(
    "date", ("calendar_year", "calendar_quarter", "calendar_month", "date_key")
)
PRODUCT_HIERARCHY = Hierarchy(
    "product", ("category_name", "subcategory_name", "product_name")
)
TERRITORY_HIERARCHY = Hierarchy(
    "territory", ("region_group", "country_name", "territory_name")
)
CUSTOMER_HIERARCHY = Hierarchy(
    "customer", ("customer_country_name", "customer_territory_name", "customer_name")
)


def varies_within_order(name: str) -> bool:
    """Return whether this column can differ between lines of the same order."""
    return name in PRODUCT.attributes or name in (LINE_ID, *LINE_AMOUNTS)


def require_known_columns(names: Iterable[str]) -> None:
    """Raise ``RequestError`` if any name is neither a dimension attribute nor a fact column."""
    known = {ORDER_ID, LINE_ID, *LINE_AMOUNTS}.union(
        *(dim.attributes for dim in DIMENSIONS)
    )
    if unknown := sorted(set(names) - known):
        raise RequestError(
            f"unknown attribute(s) {unknown}; choose from {sorted(known)}"
        )
