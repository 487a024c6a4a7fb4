"""Silver layer: four conformed tables overwritten on each load, plus SCD2 customer history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import WarehouseError
from tallyhouse.functions.dates import (
    OPEN_END_DATE,
    date_literal,
    utc_now,
    timestamp_ntz_literal,
)
from tallyhouse.functions.money import MONEY
from tallyhouse.operators.allocation import allocate_pro_rata
from tallyhouse.operators.joins import LookupChain
from tallyhouse.plans import bronze, customers
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import map_concurrently
from tallyhouse.sources import operational as oltp
from tallyhouse.sources.readers import TableReader
from tallyhouse.sources.store import Edition
from tallyhouse.sources.table import ID, TEXT, Table, optional, required

CUSTOMER = customers.HISTORY

_AUDIT_FIELDS = CUSTOMER.pick("silver_load_date", "is_active", "valid_from", "valid_to")

SALES_ORDER = Table(
    "sales_order",
    key=("sales_order_detail_id",),
    fields=(
        *oltp.ORDER_LINES.pick("sales_order_id", "sales_order_detail_id"),
        *oltp.ORDER_HEADERS.pick("order_date", "due_date", "ship_date"),
        *oltp.ORDER_HEADERS.pick("order_status", "online_order_flag"),
        *oltp.ORDER_HEADERS.pick("customer_id", "sales_person_id", "territory_id"),
        *oltp.ORDER_HEADERS.pick("bill_to_address_id", "ship_to_address_id"),
        *oltp.ORDER_LINES.pick("product_id", "special_offer_id", "order_qty"),
        *oltp.ORDER_LINES.pick("unit_price", "unit_price_discount", "line_total"),
        required("header_sub_total", MONEY),
        required("header_tax_amt", MONEY),
        required("header_freight", MONEY),
        required("allocated_tax_amt", MONEY),
        required("allocated_freight", MONEY),
        *oltp.ORDER_LINES.pick("carrier_tracking_number"),
        *oltp.ORDER_HEADERS.pick("currency_rate_id"),
        *oltp.ORDER_LINES.pick("modified_date"),
        *_AUDIT_FIELDS,
    ),
)

PRODUCT = Table(
    "product",
    key=("product_id",),
    fields=(
        *oltp.PRODUCTS.pick("product_id", "product_name", "product_number", "color"),
        *oltp.PRODUCTS.pick("standard_cost", "list_price", "product_subcategory_id"),
        optional("subcategory_name", TEXT, 50),
        optional("product_category_id", ID),
        optional("category_name", TEXT, 50),
        required("sell_start_date", "date"),
        optional("sell_end_date", "date"),
        *oltp.PRODUCTS.pick("finished_goods_flag"),
        *_AUDIT_FIELDS,
    ),
)

TERRITORY = Table(
    "territory",
    key=("territory_id",),
    fields=(
        *oltp.TERRITORIES.pick("territory_id", "territory_name", "country_region_code"),
        *oltp.TERRITORIES.pick("region_group", "sales_ytd", "sales_last_year"),
        *_AUDIT_FIELDS,
    ),
)

SALES_PERSON = Table(
    "sales_person",
    key=("business_entity_id",),
    fields=(
        *oltp.SALES_PERSONS.pick(
            "business_entity_id", "territory_id", "sales_quota", "bonus"
        ),
        *oltp.SALES_PERSONS.pick("commission_pct", "sales_ytd", "sales_last_year"),
        *_AUDIT_FIELDS,
    ),
)

TABLES = (SALES_ORDER, CUSTOMER, PRODUCT, TERRITORY, SALES_PERSON)


def load_silver(warehouse: Warehouse, edition: Edition | None = None) -> int:
    """Load silver from the stored bronze snapshot and return the order line count.

    Uses the snapshot's load time and builds on ``edition``, which defaults to the latest
    published one. The volume check result is recorded but never fails the load.
    """
    raw = warehouse.bronze.open()
    load_time = bronze.get_load_time(raw)
    edition = edition or warehouse.silver.open()

    def write_table(table: Table) -> None:
        if table is CUSTOMER:
            staged_df = customers.stage_customers(
                *map(raw.read, (*oltp.EXTRACTS, oltp.TERRITORIES))
            )
            enriched_df = customers.enrich_staged(staged_df, raw)
            customers.merge_extract(edition, enriched_df, warehouse.calendar, load_time)
        else:
            edition.replace(table, conformed(table, raw, load_time))

    map_concurrently(warehouse.spark, write_table, TABLES)
    line_count = edition.validate(list(_TABLE_BUILDERS))[SALES_ORDER.name]
    edition.publish(bronze_edition=raw.number)

    bronze_counts = raw.notes["row_counts"]
    bronze_rows = (
        bronze_counts[oltp.ORDER_LINES.name]
        + bronze_counts[oltp.CUSTOMER_EXTRACTS.name]
    )
    warehouse.volume_checks.add(
        run_time=utc_now(),
        bronze_rows=bronze_rows,
        silver_rows=line_count,
        dq_status=volume_status(bronze_rows, line_count),
    )
    return line_count


def backfill_customers(
    source: TableReader, warehouse: Warehouse, before: datetime | None = None
) -> Edition:
    """Backfill a new warehouse's customer history from past extracts. The caller publishes it."""
    edition = warehouse.silver.open()
    require_no_history(edition)
    history_df = customers.build_history(source, warehouse.calendar, before)
    customers.write_history(edition, history_df)
    return edition


def require_no_history(edition: Edition) -> None:
    """Raise ``WarehouseError`` if customer history exists, since a backfill would overwrite it."""
    if edition.is_loaded(CUSTOMER):
        raise WarehouseError(
            f"{CUSTOMER.name}: a backfill would discard the stored history"
        )


def volume_status(bronze_rows: int, silver_rows: int) -> str:
    """Check that silver's line count is positive and at most twice bronze's lines plus customers."""
    return "PASS" if 0 < silver_rows <= 2 * bronze_rows else "INVESTIGATE"


def conformed(table: Table, raw: TableReader, load_time: datetime) -> DataFrame:
    """Build one of the four full-refresh tables from bronze or directly from the source."""
    load_timestamp = timestamp_ntz_literal(load_time)
    audit_columns = {
        "silver_load_date": load_timestamp,
        "is_active": F.lit(True),
        "valid_from": load_timestamp.cast("date"),
        "valid_to": date_literal(OPEN_END_DATE),
    }
    return table.conform(_TABLE_BUILDERS[table](raw).withColumns(audit_columns))


def allocate_charges(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Join order lines to their headers and allocate tax and freight pro rata by line total.

    The denominator is the sum of the order's lines, not the header's subtotal, which may differ.
    """
    orders_df = headers_df.drop("rowguid", "modified_date").withColumnsRenamed(
        {name: f"header_{name}" for name in ("sub_total", "tax_amt", "freight")}
    )
    return allocate_pro_rata(
        lines_df,
        orders_df,
        key="sales_order_id",
        line_id="sales_order_detail_id",
        weight="line_total",
        shares={
            "allocated_tax_amt": "header_tax_amt",
            "allocated_freight": "header_freight",
        },
    )


def order_lines(raw: TableReader) -> DataFrame:
    """Return all order lines that have a header, regardless of status, with allocated charges."""
    return allocate_charges(raw.read(oltp.ORDER_LINES), raw.read(oltp.ORDER_HEADERS))


def flat_products(raw: TableReader) -> DataFrame:
    """Denormalize products with their subcategory and category, which are null if unmatched."""
    subcategories_df = raw.read(oltp.SUBCATEGORIES).select(
        "product_subcategory_id", "subcategory_name", "product_category_id"
    )
    categories_df = raw.read(oltp.CATEGORIES).select(
        "product_category_id", "category_name"
    )
    hierarchy_df = subcategories_df.join(categories_df, "product_category_id", "left")
    products = LookupChain.of(raw.read(oltp.PRODUCTS), "product_id")
    return products.left(hierarchy_df, "product_subcategory_id").rows


_TABLE_BUILDERS = {
    SALES_ORDER: order_lines,
    PRODUCT: flat_products,
    TERRITORY: lambda raw: raw.read(oltp.TERRITORIES),
    SALES_PERSON: lambda raw: raw.read(oltp.SALES_PERSONS),
}
