"""Validate web order change data capture (CDC) events and merge them into the orders table.

For each order, the valid change with the highest sequence number is applied. Stored orders
retain that sequence number and deletes leave a tombstone, so late, duplicate or out-of-order
events do not affect the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.reshape import latest_per_key
from tallyhouse.sources import operational as oltp
from tallyhouse.sources.store import Edition
from tallyhouse.sources.table import ID, Table, optional, required

# Header columns included in a CDC event. They must satisfy the header's constraints.
ORDER_VALUE_COLUMNS = [
    name
    for name in oltp.WEB_ORDER_CHANGES.columns
    if name in oltp.ORDER_HEADERS.columns and name != "sales_order_id"
]

ORDERS = Table(
    "orders",
    key=("sales_order_id",),
    fields=(
        required("sales_order_id", ID),
        optional("change_seq", ID),
        *oltp.WEB_ORDER_CHANGES.pick(*ORDER_VALUE_COLUMNS),
        required("is_deleted", "boolean"),
    ),
    sort_by=("sales_order_id",),
    by_key_block=True,
)


def reject_reason() -> Column:
    """Return the reason a change cannot be applied to an order header, or null if it is valid."""
    fields = oltp.ORDER_HEADERS.pick(*ORDER_VALUE_COLUMNS)
    missing_value = " OR ".join(
        f"{field.name} IS NULL" for field in fields if field.required
    )
    too_long = " OR ".join(
        f"length({field.name}) > {field.max_length}"
        for field in fields
        if field.max_length
    )
    return F.expr(f"""CASE WHEN change_op = 'D' THEN NULL
                 WHEN change_op IS NULL OR change_op NOT IN ('I', 'U') THEN 'bad_op'
                 WHEN {missing_value} THEN 'missing_value'
                 WHEN {too_long} THEN 'too_long' END""")


def valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that pass validation."""
    return changes.filter(reject_reason().isNull())


def seed_orders(edition: Edition, headers_df: DataFrame) -> None:
    """Initialize the orders table from a full snapshot of the headers."""
    cdc_defaults = {"change_seq": F.lit(None), "is_deleted": F.lit(False)}
    edition.replace(ORDERS, headers_df.withColumns(cdc_defaults))


def merge_changes(
    edition: Edition,
    changes: DataFrame,
    refine: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> tuple[DataFrame, DataFrame]:
    """Upsert changes into the orders table, writing only the affected orders.

    ``refine`` can transform the latest valid change for each order before it is written. Returns
    the affected orders' stored rows before and after the merge.
    """
    valid_df = valid_changes(changes).withColumn(
        "is_deleted", F.col("change_op") == "D"
    )
    latest_df = refine(
        latest_per_key(ORDERS.conform(valid_df), ORDERS.key, "change_seq")
    )
    existing_df = edition.read_near(ORDERS, changes)
    applied_seq_df = existing_df.select(
        "sales_order_id", F.col("change_seq").alias("applied_seq")
    )
    updates_df = latest_df.join(applied_seq_df, "sales_order_id", "left").filter(
        "applied_seq IS NULL OR change_seq > applied_seq"
    )
    after_df = edition.upsert(ORDERS, updates_df)
    return existing_df.join(after_df, "sales_order_id", "left_semi"), after_df


def current_orders(edition: Edition) -> DataFrame:
    """Return the stored orders, excluding tombstones."""
    return edition.read(ORDERS).filter("NOT is_deleted").drop("is_deleted")


def merge_report(
    changes: DataFrame, before_df: DataFrame, merged_edition: Edition
) -> DataFrame:
    """Report the merge action and resulting values for each order with a valid change."""
    change_counts_df = (
        valid_changes(changes)
        .groupBy("sales_order_id")
        .agg(F.count_distinct("change_seq").alias("valid_changes"))
    )
    existing_keys_df = before_df.select(
        "sales_order_id", F.lit(True).alias("was_stored")
    )
    merge_action = F.expr(
        """CASE WHEN was_stored THEN if(is_deleted, 'deleted', 'updated')
                ELSE if(is_deleted, 'ignored', 'inserted') END AS merge_action"""
    )
    values = [
        F.expr(f"if(is_deleted, NULL, {name}) AS {name}")
        for name in ORDER_VALUE_COLUMNS
    ]
    changed_df = merged_edition.read(ORDERS).filter("change_seq IS NOT NULL")
    return (
        change_counts_df.join(changed_df, "sales_order_id")
        .join(existing_keys_df, "sales_order_id", "left")
        .select("sales_order_id", merge_action, "change_seq", "valid_changes", *values)
    )
