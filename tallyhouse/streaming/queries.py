"""Predefined streaming jobs over a directory of source tables.

Each job processes the available files into a temporary store and returns the stored result.
To run a job continuously or resume it later, start it with your own store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cube import StoredStar, evaluate
from tallyhouse.cube import measures as m
from tallyhouse.plans.fact import FACT_SALES
from tallyhouse.plans.web_orders import current_orders
from tallyhouse.sources.readers import ParquetSource
from tallyhouse.sources.store import Store
from tallyhouse.streaming import customers, fact, web_orders


def stream_web_order_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the change feed exactly once; return each change's destination and reject reason."""
    source = ParquetSource(spark, source_dir)
    store = Store.temporary(spark, "web-ingest")
    web_orders.start_ingest(source, store).awaitTermination()
    return web_orders.landed_changes(store.open())


def stream_web_order_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the web orders after applying all inserts, updates and deletes in the change feed."""
    source = ParquetSource(spark, source_dir)
    store = Store.temporary(spark, "web-orders")
    web_orders.start_upsert(source, store).awaitTermination()
    return current_orders(store.open())


def stream_web_orders_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate new web orders by event-time hour and region group."""
    source = ParquetSource(spark, source_dir)
    store = Store.temporary(spark, "web-intake")
    web_orders.start_hourly_intake(source, store).awaitTermination()
    return store.open().read_or_empty(web_orders.HOURLY_INTAKE)


def stream_web_revenue_net(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily web revenue by territory, net of corrections and deletes."""
    source = ParquetSource(spark, source_dir)
    store = Store.temporary(spark, "web-revenue")
    web_orders.start_net_revenue(source, store).awaitTermination()
    return store.open().read_or_empty(web_orders.NET_REVENUE)


def stream_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales fact from a stream of order lines and aggregate it by day and territory."""
    source = ParquetSource(spark, source_dir)
    store = Store.temporary(spark, "live-fact")
    fact.start_fact_sales(source, store).awaitTermination()
    measures = [
        m.LINE_COUNT,
        m.ORDER_COUNT,
        m.REVENUE,
        m.GROSS_MARGIN,
        m.TAX,
        m.FREIGHT,
    ]
    daily_totals = evaluate(
        StoredStar(store.open()), measures, ["date_key", "territory_id"]
    )
    return daily_totals.withColumnRenamed("date_key", "order_date_key")


def stream_late_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales fact from line and header streams and return the state of every line."""
    source = ParquetSource(spark, source_dir)
    store = Store.temporary(spark, "live-fact")
    fact.start_fact_with_headers(source, store).awaitTermination()
    edition = store.open()
    line_cols = ["sales_order_detail_id", "sales_order_id", "product_id", "line_total"]
    key_cols = [
        "order_date_key",
        "customer_id",
        "version_no",
        "territory_id",
        "sales_person_id",
    ]
    amount_cols = ["tax_amt", "freight", "gross_margin"]
    facts = edition.read(FACT_SALES).selectExpr(
        *line_cols, "'fact' AS line_state", *key_cols, *amount_cols
    )
    return facts.unionByName(fact.held_lines(edition), allowMissingColumns=True)


def stream_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history from a stream of extract rows."""
    source = ParquetSource(spark, source_dir)
    store = Store.temporary(spark, "live-customers")
    customers.start_customer_history(source, store).awaitTermination()
    return store.open().read_or_empty(customers.VERSIONS).drop("opened_at")
