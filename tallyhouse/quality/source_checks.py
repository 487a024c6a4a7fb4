"""Source data checks for column constraints, primary keys and referential integrity."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import MONEY_SUM
from tallyhouse.operators.constraints import column_report, key_report
from tallyhouse.operators.joins import LookupChain
from tallyhouse.operators.reshape import union_with_label, sum_by
from tallyhouse.operators.sizing import broadcast_if_fits
from tallyhouse.plans.calendar import DEFAULT_CALENDAR, Calendar
from tallyhouse.plans.web_orders import ORDER_VALUE_COLUMNS
from tallyhouse.session import map_concurrently
from tallyhouse.sources import operational as oltp
from tallyhouse.sources.readers import Source, TableReader
from tallyhouse.sources.table import Field, Table

# Columns whose constraints matter most downstream. Web order changes use the header's constraints.
CRITICAL_COLUMNS = {
    oltp.ORDER_HEADERS: oltp.ORDER_HEADERS.pick(*ORDER_VALUE_COLUMNS),
    oltp.WEB_ORDER_CHANGES: oltp.ORDER_HEADERS.pick(*ORDER_VALUE_COLUMNS),
    oltp.ORDER_LINES: oltp.ORDER_LINES.pick(
        "sales_order_id",
        "product_id",
        "order_qty",
        "line_total",
        "carrier_tracking_number",
    ),
    oltp.CUSTOMER_EXTRACTS: oltp.CUSTOMER_EXTRACTS.pick("account_number"),
    oltp.PERSON_EXTRACTS: oltp.PERSON_EXTRACTS.pick("first_name", "last_name"),
    oltp.PRODUCTS: oltp.PRODUCTS.pick("product_name"),
}

LARGE_TABLES = (
    oltp.ORDER_LINES,
    oltp.ORDER_HEADERS,
    *oltp.EXTRACTS,
    oltp.WEB_ORDER_CHANGES,
    oltp.SALES_PERSONS,
    oltp.PRODUCTS,
)


def check_fields(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Count nulls in required fields and values that exceed their maximum length."""
    required_columns = [field.name for field in fields if field.required]
    max_lengths = {field.name: field.max_length for field in fields if field.max_length}
    return column_report(df, required_columns, max_lengths)


def check_columns(source: TableReader) -> DataFrame:
    """Return one row per critical column constraint. CDC deletes have no values and are skipped."""
    reports = {}
    for table, fields in CRITICAL_COLUMNS.items():
        df = source.read(table)
        if table is oltp.WEB_ORDER_CHANGES:
            df = df.filter("NOT change_op <=> 'D'")
        reports[table.name] = check_fields(df, fields)
    return union_with_label("table_name", reports)


def check_unique_keys(
    source: Source, tables: Iterable[Table] = LARGE_TABLES
) -> DataFrame:
    """Report primary key uniqueness, one row per table. Identical rows count as duplicate keys."""

    def check_table(table: Table) -> tuple[str, DataFrame]:
        return table.name, key_report(source.read(table), table.key)

    return union_with_label(
        "table_name", dict(map_concurrently(source.spark, check_table, tables))
    )


def check_line_references(
    source: TableReader, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return one row counting unmatched order lines for each dimension and for any dimension.

    These violations are not visible in the fact table, where such lines are dropped or mapped
    to an unknown member. A null territory or sales rep is allowed.
    """
    line_counts_df = (
        lines_with_product_flag(source)
        .rows.groupBy("sales_order_id")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count_if(NOT has_product) AS without_product"),
        )
    )
    sales_persons_df = source.read(oltp.SALES_PERSONS).selectExpr(
        "business_entity_id AS sales_person_id"
    )
    orders_df = (
        headers_with_flags(source, calendar)
        .flag(source.read(oltp.TERRITORIES), "territory_id", name="has_territory")
        .flag(sales_persons_df, "sales_person_id", name="has_rep")
        .rows.selectExpr(
            "sales_order_id",
            "NOT has_date AS no_date",
            "NOT has_customer AS no_customer",
            "territory_id IS NOT NULL AND NOT has_territory AS no_territory",
            "sales_person_id IS NOT NULL AND NOT has_rep AS no_rep",
        )
    )
    has_header_violation = "no_date OR no_customer OR no_territory OR no_rep"
    count_exprs = {
        "checked_lines": "lines",
        "missing_date": "if(no_date, lines, 0)",
        "missing_customer": "if(no_customer, lines, 0)",
        "missing_product": "without_product",
        "missing_territory": "if(no_territory, lines, 0)",
        "missing_rep": "if(no_rep, lines, 0)",
        "violations": f"if({has_header_violation}, lines, without_product)",
    }
    return line_counts_df.join(
        broadcast_if_fits(orders_df), "sales_order_id"
    ).selectExpr(
        *[f"coalesce(sum({expr}), 0) AS {name}" for name, expr in count_exprs.items()]
    )


def check_order_totals(source: TableReader) -> DataFrame:
    """Return orders whose subtotal differs from their line sum, or whose total is inconsistent.

    The warehouse derives revenue from the lines, so for these orders it differs from the invoice.
    """
    line_totals_df = sum_by(
        source.read(oltp.ORDER_LINES), ["sales_order_id"], ["line_total"]
    )
    return (
        source.read(oltp.ORDER_HEADERS)
        .join(broadcast_if_fits(line_totals_df), "sales_order_id", "left")
        .selectExpr(
            "sales_order_id",
            "line_total IS NOT NULL AS has_lines",
            f"CAST(sub_total - coalesce(line_total, 0) AS {MONEY_SUM}) AS sub_total_gap",
            f"CAST(total_due - sub_total - tax_amt - freight AS {MONEY_SUM}) AS total_due_gap",
        )
        .filter("sub_total_gap <> 0 OR total_due_gap <> 0")
    )


def headers_with_flags(source: TableReader, calendar: Calendar) -> LookupChain:
    """Flag order headers with ``has_date`` (in calendar) and ``has_customer`` (in any extract)."""
    in_calendar = calendar.holds(F.col("order_date").cast("date"))
    headers_df = source.read(oltp.ORDER_HEADERS).withColumn("has_date", in_calendar)
    customers_df = source.read(oltp.CUSTOMER_EXTRACTS).select("customer_id").distinct()
    return LookupChain.of(headers_df, "sales_order_id").flag(
        customers_df, "customer_id", name="has_customer"
    )


def lines_with_product_flag(source: TableReader) -> LookupChain:
    """Flag order lines with ``has_product``, which is true if the product exists."""
    lines = LookupChain.of(source.read(oltp.ORDER_LINES), "sales_order_detail_id")
    return lines.flag(source.read(oltp.PRODUCTS), "product_id", name="has_product")
