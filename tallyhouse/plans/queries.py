"""Predefined load jobs over a directory of source tables.

Each job runs in a temporary warehouse and returns its output or a summary of it, so it serves
as a dry run of a nightly job. To persist the result, call ``refresh`` with your own warehouse.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import ARRIVALS_FROM, LOAD_TIME
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.money import MONEY_SUM
from tallyhouse.operators.constraints import validate_constraints
from tallyhouse.plans import (
    bronze,
    corrections,
    customers,
    dimensions,
    fact,
    gold,
    silver,
    web_orders,
)
from tallyhouse.plans.fact import FACT_SALES
from tallyhouse.session import run_concurrently
from tallyhouse.sources import operational as oltp
from tallyhouse.sources.readers import FilteredSource, ParquetSource
from tallyhouse.sources.store import Store


def silver_sales_order(
    spark: SparkSession, source_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return order lines with header attributes and allocated tax and freight."""
    return silver.conformed(
        silver.SALES_ORDER, ParquetSource(spark, source_dir), load_time
    )


def silver_product(
    spark: SparkSession, source_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return products denormalized with their subcategory and category."""
    return silver.conformed(silver.PRODUCT, ParquetSource(spark, source_dir), load_time)


def customer_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the latest customer extract for merging, with person, country and row hash."""
    source = ParquetSource(spark, source_dir)
    staged_df = customers.stage_extract(
        source, bronze.get_extract_time_range(source)[1]
    )
    return staged_df.select(
        [name for name in customers.HISTORY.columns if name in staged_df.columns]
    )


def gold_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer dimension, including all historical versions."""
    source = ParquetSource(spark, source_dir)
    history_df = dimensions.materialize_history(source)
    return dimensions.dim_customer(history_df, source.read(oltp.TERRITORIES))


def gold_dim_product(
    spark: SparkSession, source_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Build the product dimension with its hierarchy and current price and cost."""
    return dimensions.dim_product(silver_product(spark, source_dir, load_time))


def gold_dim_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the territory dimension. Fails on duplicate IDs, including the unknown member's."""
    source = ParquetSource(spark, source_dir)
    table = dimensions.DIM_TERRITORY
    dim_df = dimensions.dim_territory(source.read(oltp.TERRITORIES), source)
    validate_constraints(dim_df, table.name, table.key)
    return dim_df


def gold_dim_sales_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales rep dimension. Fails on duplicate IDs, including the unknown member's."""
    source = ParquetSource(spark, source_dir)
    table = dimensions.DIM_SALES_PERSON
    sales_persons_df = silver.conformed(silver.SALES_PERSON, source, LOAD_TIME)
    dim_df = dimensions.dim_sales_person(sales_persons_df, source)
    validate_constraints(dim_df, table.name, table.key)
    return dim_df


def gold_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales fact, joining each line to the customer version valid on its order date."""
    source = ParquetSource(spark, source_dir)
    star = Store.temporary(spark, "star").open()
    gold.build_dimensions(source, star)
    return FACT_SALES.conform(gold.build_facts_from_source(source, star)).drop(
        FACT_SALES.partition_by
    )


def fact_year_reload(
    spark: SparkSession, source_dir: str, modified_since: datetime = ARRIVALS_FROM
) -> DataFrame:
    """Run an initial and an incremental fact load, and report the year partitions overwritten."""
    source = ParquetSource(spark, source_dir)
    star = Store.temporary(spark, "star").open()
    gold.build_dimensions(source, star)
    is_incremental = F.col("modified_date") >= timestamp_ntz_literal(modified_since)
    initial_df = gold.build_facts_from_source(source, star, clustered=True).filter(
        ~is_incremental
    )
    incremental_df = gold.build_facts_from_source(source, star).filter(is_incremental)

    before_df = star.replace(FACT_SALES, initial_df)
    replaced_years = fact.reload_years(star.publish(), incremental_df)
    after_df = star.publish().read(FACT_SALES)

    before_counts_df = before_df.groupBy("calendar_year").agg(
        F.count("*").alias("rows_before")
    )
    year_stats_df = after_df.groupBy("calendar_year").agg(
        F.count("*").alias("rows_after"),
        F.col("calendar_year").isin(replaced_years).alias("was_replaced"),
        F.sum("line_total").cast(MONEY_SUM).alias("revenue"),
        F.min("order_date_key").alias("first_date_key"),
        F.max("order_date_key").alias("last_date_key"),
    )
    return before_counts_df.join(year_stats_df, "calendar_year", "right").fillna(
        {"rows_before": 0}
    )


def web_order_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge web order CDC events into a stored copy of the headers and return the merge report."""
    source = ParquetSource(spark, source_dir)
    edition = Store.temporary(spark, "orders").open()
    web_orders.seed_orders(edition, source.read(oltp.ORDER_HEADERS))
    before_df = web_orders.current_orders(edition.publish())

    changes_df = source.read(oltp.WEB_ORDER_CHANGES)
    web_orders.merge_changes(edition, changes_df)
    return web_orders.merge_report(changes_df, before_df, edition.publish())


def fact_order_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply web order CDC events to a stored fact table and report the outcome for each line."""
    source = ParquetSource(spark, source_dir)
    store = Store.temporary(spark, "star")
    initial_edition = gold.build_star(source, store)
    corrections.correct_orders(
        store.open(), source, source.read(oltp.WEB_ORDER_CHANGES)
    )
    return corrections.correction_report(initial_edition, store.open())
