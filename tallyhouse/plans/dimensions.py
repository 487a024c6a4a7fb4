"""The five dimension tables of the gold star schema.

A full load reassigns surrogate keys. Incremental and streaming loads preserve existing keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import LookupChain
from tallyhouse.operators.numbering import assign_dense_keys, assign_unique_keys
from tallyhouse.plans import silver
from tallyhouse.plans.calendar import DEFAULT_CALENDAR, Calendar
from tallyhouse.plans.customers import build_history, with_country_name
from tallyhouse.sources import operational as oltp
from tallyhouse.sources.readers import Source, TableReader
from tallyhouse.sources.store import materialize
from tallyhouse.sources.table import ID, TEXT, Table, optional, required

UNKNOWN_ID = -1
UNKNOWN_KEY = 1

# Unknown members, referenced by facts whose territory or salesperson is null or unmatched.
UNKNOWN_TERRITORY = {
    "territory_id": UNKNOWN_ID,
    "territory_name": "Unknown",
    "country_region_code": "UNK",
    "country_name": "Unknown",
    "region_group": "Unknown",
}
UNKNOWN_SALES_PERSON = {
    "business_entity_id": UNKNOWN_ID,
    "bonus": 0,
    "commission_pct": 0,
    "territory_name": "Unknown / Not assigned",
}

_VALIDITY_FIELDS = (
    required("valid_from", "date"),
    required("valid_to", "date"),
    required("is_current", "boolean"),
)

DIM_DATE = Table(
    "dim_date",
    key=("date_key",),
    fields=(
        required("date_key", "int"),
        required("full_date", "date"),
        required("calendar_year", "int"),
        required("calendar_quarter", "int"),
        required("calendar_month", "int"),
        required("month_name", TEXT, 15),
        required("week_of_year", "int"),
        required("day_of_month", "int"),
        required("day_of_week", "int"),
        required("day_name", TEXT, 15),
        required("is_weekend", "boolean"),
        required("is_holiday", "boolean"),
    ),
)

DIM_TERRITORY = Table(
    "dim_territory",
    key=("territory_id",),
    fields=(
        required("territory_key", ID),
        *silver.TERRITORY.pick("territory_id", "territory_name", "country_region_code"),
        optional("country_name", TEXT, 50),
        *silver.TERRITORY.pick("region_group"),
    ),
)

DIM_SALES_PERSON = Table(
    "dim_sales_person",
    key=("business_entity_id",),
    fields=(
        required("sales_person_key", ID),
        *silver.SALES_PERSON.pick(
            "business_entity_id", "sales_quota", "bonus", "commission_pct"
        ),
        optional("hire_date", "date"),
        optional("territory_id", ID),
        optional("territory_name", TEXT, 50),
    ),
)

DIM_PRODUCT = Table(
    "dim_product",
    key=("product_id",),
    fields=(
        required("product_key", ID),
        *silver.PRODUCT.pick("product_id", "product_name", "product_number", "color"),
        *silver.PRODUCT.pick("product_category_id", "category_name"),
        *silver.PRODUCT.pick("product_subcategory_id", "subcategory_name"),
        *silver.PRODUCT.pick("list_price", "standard_cost"),
        *_VALIDITY_FIELDS,
    ),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    key=("customer_id", "version_no"),
    fields=(
        required("customer_key", ID),
        *silver.CUSTOMER.pick(
            "customer_id", "version_no", "account_number", "person_type"
        ),
        required("customer_name", TEXT, 101),
        *silver.CUSTOMER.pick("email_promotion", "territory_id"),
        optional("territory_name", TEXT, 50),
        *silver.CUSTOMER.pick(
            "country_region_code", "country_name", "silver_customer_sk"
        ),
        *_VALIDITY_FIELDS,
    ),
)

# Surrogate key column for each dimension that is rebuilt on every load.
SURROGATE_KEYS = {
    DIM_TERRITORY: "territory_key",
    DIM_SALES_PERSON: "sales_person_key",
    DIM_PRODUCT: "product_key",
    DIM_CUSTOMER: "customer_key",
}


@dataclass(frozen=True)
class DimensionInputs:
    """Dimension inputs: silver tables, country names from bronze and employees from the source."""

    calendar: Calendar
    conformed: TableReader
    raw: TableReader
    source: Source

    def rows_of(self, table: Table) -> DataFrame:
        """Build the DataFrame for the given dimension table."""
        read = self.conformed.read
        builders = {
            DIM_DATE: lambda: self.calendar.days(self.source.spark),
            DIM_TERRITORY: lambda: dim_territory(read(silver.TERRITORY), self.raw),
            DIM_SALES_PERSON: lambda: dim_sales_person(
                read(silver.SALES_PERSON), self.source
            ),
            DIM_PRODUCT: lambda: dim_product(read(silver.PRODUCT)),
            DIM_CUSTOMER: lambda: dim_customer(
                read(silver.CUSTOMER), read(silver.TERRITORY)
            ),
        }
        return builders[table]()


def dim_territory(territories: DataFrame, raw_reader: TableReader) -> DataFrame:
    """Build the territory dimension with country names. The unknown member gets the first key."""
    enriched = with_country_name(territories, raw_reader, "territory_id")
    return _with_surrogate_keys(DIM_TERRITORY, enriched, UNKNOWN_TERRITORY)


def dim_sales_person(sales_reps: DataFrame, source: TableReader) -> DataFrame:
    """Build the salesperson dimension with hire dates and assigned territory names.

    The unknown member gets the first key.
    """
    enriched = with_territory_name(
        sales_reps, source.read(oltp.TERRITORIES), "business_entity_id"
    )
    return _with_surrogate_keys(
        DIM_SALES_PERSON, with_hire_date(enriched, source), UNKNOWN_SALES_PERSON
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Build the SCD Type 1 product dimension: one current row per product, at its current cost."""
    return _with_surrogate_keys(
        DIM_PRODUCT, products.withColumn("is_current", F.lit(True))
    )


def dim_customer(history: DataFrame, territories: DataFrame) -> DataFrame:
    """Build the customer dimension: all versions, with display and current territory names."""
    enriched = with_territory_name(history, territories, "customer_id")
    return _with_surrogate_keys(DIM_CUSTOMER, with_display_attributes(enriched))


def with_stored_keys(
    table: Table, df: DataFrame, stored: DataFrame, max_key: int
) -> DataFrame:
    """Reuse stored surrogate keys and assign keys greater than ``max_key`` to new rows."""
    surrogate_key = SURROGATE_KEYS[table]
    natural_key = list(table.key)
    joined = df.drop(surrogate_key).join(
        stored.select(surrogate_key, *natural_key), natural_key, "left"
    )
    new_rows = assign_unique_keys(
        joined.filter(F.isnull(surrogate_key)),
        surrogate_key,
        natural_key[0],
        natural_key[1:],
        max_key,
    )
    return joined.filter(F.isnotnull(surrogate_key)).unionByName(new_rows)


def materialize_history(
    source: TableReader, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Materialize the history columns that ``dim_customer`` needs, since it reads them twice."""
    shared_columns = [
        name for name in DIM_CUSTOMER.columns if name in silver.CUSTOMER.columns
    ]
    history = build_history(source, calendar)
    return materialize(
        history.select(*shared_columns, "first_name", "last_name", "is_active"),
        "history",
    )


def with_display_attributes(history: DataFrame) -> DataFrame:
    """Add ``customer_name`` (empty for customers with no person record) and ``is_current``."""
    display_name = F.trim(F.concat_ws(" ", "first_name", "last_name"))
    return history.withColumns(
        {"customer_name": display_name, "is_current": F.col("is_active")}
    )


def with_territory_name(
    df: DataFrame, territories: DataFrame, id_column: str
) -> DataFrame:
    """Add ``territory_name`` by looking up ``territory_id``."""
    territory_names = territories.select("territory_id", "territory_name")
    return LookupChain.of(df, id_column).left(territory_names, "territory_id").rows


def with_hire_date(sales_reps: DataFrame, source: TableReader) -> DataFrame:
    """Add hire dates from the source employee table, which is not stored in the warehouse."""
    return sales_reps.join(source.read(oltp.EMPLOYEES), "business_entity_id", "left")


def append_member(df: DataFrame, member: Mapping[str, object]) -> DataFrame:
    """Append one row with the given values and nulls in the remaining columns."""
    values = [
        F.lit(value).alias(name) for name, value in member.items() if name in df.columns
    ]
    member_df = df.sparkSession.range(1, numPartitions=1).select(*values)
    return df.unionByName(member_df, allowMissingColumns=True)


def _with_surrogate_keys(
    table: Table, df: DataFrame, unknown_member: Mapping[str, object] | None = None
) -> DataFrame:
    is_unknown = None
    if unknown_member is not None:
        df = append_member(df, unknown_member)
        is_unknown = F.col(table.key[0]) == UNKNOWN_ID
    return table.conform(
        assign_dense_keys(df, SURROGATE_KEYS[table], table.key, is_unknown)
    )
