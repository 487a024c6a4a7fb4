"""Expected schemas of the source tables in the operational (OLTP) sales system."""

from __future__ import annotations

from tallyhouse.functions.money import MONEY
from tallyhouse.sources.table import ID, TEXT, TIME, Table, optional, required

_AUDIT_FIELDS = (required("rowguid", TEXT), required("modified_date", TIME))

ORDER_LINES = Table(
    "sales_order_detail",
    key=("sales_order_detail_id",),
    fields=(
        required("sales_order_detail_id", ID),
        required("sales_order_id", ID),
        optional("carrier_tracking_number", TEXT, 25),
        required("order_qty", "smallint"),
        required("product_id", ID),
        required("special_offer_id", ID),
        required("unit_price", MONEY),
        required("unit_price_discount", MONEY),
        required("line_total", MONEY),
        *_AUDIT_FIELDS,
    ),
)

ORDER_HEADERS = Table(
    "sales_order_header",
    key=("sales_order_id",),
    fields=(
        required("sales_order_id", ID),
        required("revision_number", "smallint"),
        required("order_date", TIME),
        required("due_date", TIME),
        optional("ship_date", TIME),
        required("order_status", "smallint"),
        required("online_order_flag", "boolean"),
        required("sales_order_number", TEXT, 25),
        optional("purchase_order_number", TEXT, 25),
        optional("account_number", TEXT, 15),
        required("customer_id", ID),
        optional("sales_person_id", ID),
        optional("territory_id", ID),
        required("bill_to_address_id", ID),
        required("ship_to_address_id", ID),
        required("ship_method_id", ID),
        optional("credit_card_id", ID),
        optional("credit_card_approval_code", TEXT, 15),
        optional("currency_rate_id", ID),
        required("sub_total", MONEY),
        required("tax_amt", MONEY),
        required("freight", MONEY),
        required("total_due", MONEY),
        optional("order_comment", TEXT, 128),
        *_AUDIT_FIELDS,
    ),
)

CUSTOMER_EXTRACTS = Table(
    "customer_extract",
    key=("customer_id", "extract_ts"),
    fields=(
        required("customer_id", ID),
        required("extract_ts", TIME),
        optional("person_id", ID),
        optional("store_id", ID),
        optional("territory_id", ID),
        required("account_number", TEXT, 15),
        *_AUDIT_FIELDS,
    ),
)

PERSON_EXTRACTS = Table(
    "person_extract",
    key=("business_entity_id", "extract_ts"),
    fields=(
        required("business_entity_id", ID),
        required("extract_ts", TIME),
        required("person_type", TEXT, 2),
        required("name_style", "boolean"),
        optional("title", TEXT, 8),
        required("first_name", TEXT, 50),
        optional("middle_name", TEXT, 50),
        required("last_name", TEXT, 50),
        optional("suffix", TEXT, 10),
        required("email_promotion", "int"),
        optional("additional_contact_info", TEXT),
        optional("demographics", TEXT),
        *_AUDIT_FIELDS,
    ),
)

WEB_ORDER_CHANGES = Table(
    "web_order_changes",
    key=("change_seq",),
    fields=(
        required("change_seq", ID),
        required("change_op", TEXT),
        required("commit_ts", TIME),
        required("arrival_ts", TIME),
        required("sales_order_id", ID),
        optional("order_date", TIME),
        optional("ship_date", TIME),
        optional("order_status", "smallint"),
        optional("customer_id", ID),
        optional("territory_id", ID),
        optional("sub_total", MONEY),
        optional("tax_amt", MONEY),
        optional("freight", MONEY),
        optional("order_comment", TEXT, 128),
    ),
)

SALES_PERSONS = Table(
    "sales_person",
    key=("business_entity_id",),
    fields=(
        required("business_entity_id", ID),
        optional("territory_id", ID),
        optional("sales_quota", MONEY),
        required("bonus", MONEY),
        required("commission_pct", "decimal(10,4)"),
        required("sales_ytd", MONEY),
        required("sales_last_year", MONEY),
        *_AUDIT_FIELDS,
    ),
)

EMPLOYEES = Table(
    "employee",
    key=("business_entity_id",),
    fields=(required("business_entity_id", ID), optional("hire_date", "date")),
)

PRODUCTS = Table(
    "product",
    key=("product_id",),
    fields=(
        required("product_id", ID),
        required("product_name", TEXT, 50),
        required("product_number", TEXT, 25),
        required("make_flag", "boolean"),
        required("finished_goods_flag", "boolean"),
        optional("color", TEXT, 15),
        required("safety_stock_level", "smallint"),
        required("reorder_point", "smallint"),
        required("standard_cost", MONEY),
        required("list_price", MONEY),
        optional("product_size", TEXT, 5),
        optional("size_unit_measure_code", TEXT, 3),
        optional("weight_unit_measure_code", TEXT, 3),
        optional("product_weight", "decimal(8,2)"),
        required("days_to_manufacture", "int"),
        optional("product_line", TEXT, 2),
        optional("product_class", TEXT, 2),
        optional("product_style", TEXT, 2),
        optional("product_subcategory_id", ID),
        optional("product_model_id", ID),
        required("sell_start_date", TIME),
        optional("sell_end_date", TIME),
        optional("discontinued_date", TIME),
        *_AUDIT_FIELDS,
    ),
)

SUBCATEGORIES = Table(
    "product_subcategory",
    key=("product_subcategory_id",),
    fields=(
        required("product_subcategory_id", ID),
        required("product_category_id", ID),
        required("subcategory_name", TEXT, 50),
        *_AUDIT_FIELDS,
    ),
)

CATEGORIES = Table(
    "product_category",
    key=("product_category_id",),
    fields=(
        required("product_category_id", ID),
        required("category_name", TEXT, 50),
        *_AUDIT_FIELDS,
    ),
)

TERRITORIES = Table(
    "sales_territory",
    key=("territory_id",),
    fields=(
        required("territory_id", ID),
        required("territory_name", TEXT, 50),
        required("country_region_code", TEXT, 3),
        required("region_group", TEXT, 50),
        required("sales_ytd", MONEY),
        required("sales_last_year", MONEY),
        required("cost_ytd", MONEY),
        required("cost_last_year", MONEY),
        *_AUDIT_FIELDS,
    ),
)

COUNTRIES = Table(
    "country_region",
    key=("country_region_code",),
    fields=(
        required("country_region_code", TEXT, 3),
        required("country_name", TEXT, 50),
        required("modified_date", TIME),
    ),
)

# No downstream layer reads addresses, so bronze ingests them only on request.
ADDRESSES = Table(
    "address",
    key=("address_id",),
    fields=(
        required("address_id", ID),
        required("address_line1", TEXT, 60),
        optional("address_line2", TEXT, 60),
        required("city", TEXT, 30),
        required("state_province_id", ID),
        required("postal_code", TEXT, 15),
        optional("spatial_location", "binary"),
        *_AUDIT_FIELDS,
    ),
)

# Tables that hold one full snapshot per load, identified by extract_ts.
EXTRACTS = (CUSTOMER_EXTRACTS, PERSON_EXTRACTS)

ALL_TABLES = (
    ORDER_LINES,
    ORDER_HEADERS,
    *EXTRACTS,
    WEB_ORDER_CHANGES,
    SALES_PERSONS,
    EMPLOYEES,
    PRODUCTS,
    SUBCATEGORIES,
    CATEGORIES,
    TERRITORIES,
    COUNTRIES,
)
