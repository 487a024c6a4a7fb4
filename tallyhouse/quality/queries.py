"""Predefined data quality reports over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import customers
from tallyhouse.quality import dimension_checks, reconciliation, source_checks
from tallyhouse.sources.readers import ParquetSource


def check_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check for nulls in required columns and strings that exceed their maximum length."""
    return source_checks.check_columns(ParquetSource(spark, source_dir))


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the uniqueness of single and composite primary keys in the large source tables."""
    return source_checks.check_unique_keys(ParquetSource(spark, source_dir))


def check_line_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the unmatched order lines for each of the five dimensions."""
    return source_checks.check_line_references(ParquetSource(spark, source_dir))


def check_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose header amounts are inconsistent with their lines or with each other."""
    return source_checks.check_order_totals(ParquetSource(spark, source_dir))


def customer_version_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the customer versions created by changes to each tracked attribute, per load."""
    return dimension_checks.count_version_causes(
        customers.versions(ParquetSource(spark, source_dir))
    )


def dropped_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order lines excluded from the fact table, each with its drop reason."""
    return reconciliation.dropped_order_lines(ParquetSource(spark, source_dir))


def reconcile_allocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose allocated tax or freight does not sum to the header amount."""
    return reconciliation.reconcile_allocations(ParquetSource(spark, source_dir))
