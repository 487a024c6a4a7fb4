"""Checks on slowly changing dimensions for join fan-out and the causes of version growth."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import version_report
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.plans.customers import TRACKED_COLUMNS
from tallyhouse.plans.dimensions import DIM_CUSTOMER, DIM_PRODUCT
from tallyhouse.sources.readers import TableReader


def check_versions(dimensions: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Report on current rows and overlapping versions, with one row per dimension.

    ``dimensions`` maps each dimension name to its DataFrame and natural key.
    """
    reports = {name: version_report(df, key) for name, (df, key) in dimensions.items()}
    return union_with_label("dimension_name", reports)


def check_star_versions(star: TableReader) -> DataFrame:
    """Run ``check_versions`` on the customer and product dimensions of a gold edition."""
    return check_versions(
        {
            "customer": (star.read(DIM_CUSTOMER), "customer_id"),
            "product": (star.read(DIM_PRODUCT), "product_id"),
        }
    )


def count_version_causes(history_df: DataFrame) -> DataFrame:
    """Count the customer versions created by changes to each tracked attribute, per load.

    A spike in one attribute usually indicates a source data issue that is inflating the history.
    """
    version_window = Window.partitionBy("customer_id").orderBy("version_no")
    changed_attributes = [
        F.when(~F.col(name).eqNullSafe(F.lag(name).over(version_window)), name)
        for name in TRACKED_COLUMNS
    ]
    return (
        history_df.withColumn("changed", F.array_compact(F.array(*changed_attributes)))
        .filter("version_no > 1")
        .select(
            F.col("opened_at").alias("load_time"),
            F.explode("changed").alias("attribute_name"),
        )
        .groupBy("load_time", "attribute_name")
        .agg(F.count("*").alias("versions_opened"))
    )
