"""Reconcile order lines and amounts between the source and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import MONEY, MONEY_SUM
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.plans import silver
from tallyhouse.plans.calendar import DEFAULT_CALENDAR, Calendar
from tallyhouse.plans.fact import FACT_SALES
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.source_checks import headers_with_flags, lines_with_product_flag
from tallyhouse.sources import operational as oltp
from tallyhouse.sources.readers import TableReader


def reconcile_layers(source: TableReader, warehouse: Warehouse) -> DataFrame:
    """Report line count and revenue for the source and each layer, with the loss at each step.

    Bronze and silver pass if no lines are lost. Gold drops lines by design, so it passes if it
    is non-empty; use ``dropped_order_lines`` to list the excluded lines.
    """
    layers = {
        "source": source.read(oltp.ORDER_LINES),
        "bronze": warehouse.bronze.open().read(oltp.ORDER_LINES),
        "silver": warehouse.silver.open().read(silver.SALES_ORDER),
        "gold": warehouse.gold.open().read(FACT_SALES),
    }
    layer_totals = {
        name: lines_df.selectExpr(
            f"{position} AS position",
            "count(*) AS line_count",
            f"CAST(coalesce(sum(line_total), 0) AS {MONEY_SUM}) AS revenue",
        )
        for position, (name, lines_df) in enumerate(layers.items())
    }
    layer_window = Window.orderBy("position")
    loss_columns = {
        name: F.coalesce(F.lag(metric).over(layer_window), metric) - F.col(metric)
        for name, metric in (("lost_lines", "line_count"), ("lost_revenue", "revenue"))
    }
    passed = F.expr("if(layer_name = 'gold', line_count > 0, lost_lines = 0)")
    comparison_df = (
        union_with_label("layer_name", layer_totals)
        .withColumns(loss_columns)
        .drop("position")
    )
    return comparison_df.withColumn("passed", passed)


def dropped_order_lines(
    source: TableReader, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the order lines excluded from the fact table, with the first matching drop reason."""
    orders_df = headers_with_flags(source, calendar).rows.select(
        "sales_order_id", "customer_id", "order_date", "has_date", "has_customer"
    )
    drop_reason = F.expr("""CASE WHEN has_customer IS NULL THEN 'no_header'
                WHEN NOT has_date THEN 'outside_calendar'
                WHEN NOT has_customer THEN 'no_customer'
                WHEN NOT has_product THEN 'no_product' END AS drop_reason""")
    lines_df = lines_with_product_flag(source).left(orders_df, "sales_order_id").rows
    return lines_df.select(
        "sales_order_detail_id",
        "sales_order_id",
        "product_id",
        "customer_id",
        "order_date",
        "line_total",
        drop_reason,
    ).filter("drop_reason IS NOT NULL")


def reconcile_allocations(source: TableReader) -> DataFrame:
    """Return orders whose allocated tax or freight does not sum to the header's, with the cause."""
    allocated_df = (
        silver.order_lines(source)
        .groupBy("sales_order_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum("line_total").alias("lines_total"),
            F.sum("allocated_tax_amt").alias("lines_tax"),
            F.sum("allocated_freight").alias("lines_freight"),
        )
    )
    return (
        source.read(oltp.ORDER_HEADERS)
        .join(allocated_df, "sales_order_id", "left")
        .selectExpr(
            "sales_order_id",
            "coalesce(lines, 0) AS line_count",
            f"CAST(tax_amt - coalesce(lines_tax, 0) AS {MONEY}) AS tax_gap",
            f"CAST(freight - coalesce(lines_freight, 0) AS {MONEY}) AS freight_gap",
            """CASE WHEN lines IS NULL THEN 'no_lines'
                    WHEN lines_total = 0 THEN 'zero_total'
                    ELSE 'rounding' END AS gap_cause""",
        )
        .filter("tax_gap <> 0 OR freight_gap <> 0")
    )
