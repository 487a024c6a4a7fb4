"""Tests that the streaming fact table stays consistent as its source tables change."""

import pytest

from tallyhouse import ParquetSource, Store
from tallyhouse.definitions import get_reference_sql
from tallyhouse.plans import gold
from tallyhouse.plans.dimensions import DIM_CUSTOMER
from tallyhouse.plans.fact import FACT_SALES, classify_lines
from tallyhouse.plans.queries import gold_fact_sales
from tallyhouse.sources import operational as oltp
from tallyhouse.streaming import customers, fact
from tests.comparison import SURROGATE_KEYS, assert_matches_sql, rows_of
from tests.shop import SourceBuilder, append_source_file
from tests.test_query_plans import operators


def read_pending_lines(store):
    return rows_of(fact.held_lines(store.open()).select("line_total", "line_state"))


@pytest.mark.parametrize("start", [fact.start_fact_sales, fact.start_fact_with_headers])
def test_lines_stay_pending_until_header_and_dimensions_arrive(
    spark, shop, as_source, tmp_path, start
):
    shop.order("2013-01-01", 10)
    shop.order("2013-01-02", 20, customer_id=2)
    shop.order("2014-01-03", 30, product_id=2)
    shop.line(77, 40)
    shop.order("1900-01-01", 50)
    source = as_source(shop)
    store = Store.at(spark, tmp_path)
    start(source, store).awaitTermination()
    initial_keys = rows_of(
        store.open().read(DIM_CUSTOMER).select("customer_id", "customer_key")
    )
    pending = [
        (20, "no_customer"),
        (30, "no_product"),
        (40, "waiting"),
        (50, "outside_calendar"),
    ]
    assert read_pending_lines(store) == pending

    header = SourceBuilder().add(oltp.ORDER_HEADERS, sales_order_id=77, tax_amt=4)
    append_source_file(source.folder, oltp.ORDER_HEADERS, [header])
    start(source, store).awaitTermination()
    assert read_pending_lines(store) == [pending[0], pending[1], pending[3]]

    late_batch = SourceBuilder()
    late_batch.customer(2, "2012-01-01")
    late_batch.customer(1, "2012-01-01", first_name="Renamed")
    late_batch.product(2, "Paddle", cost=3)
    late_batch.line(77, 60, sales_order_detail_id=1)
    late_batch.write(source.folder)
    start(source, store).awaitTermination()

    star = store.open()
    assert read_pending_lines(store) == [pending[3]]
    assert set(initial_keys) < set(
        rows_of(star.read(DIM_CUSTOMER).select("customer_id", "customer_key"))
    )
    gold.validate_star(star)
    facts = star.read(FACT_SALES).drop("calendar_year", *SURROGATE_KEYS)
    assert_matches_sql(
        facts, get_reference_sql(gold_fact_sales, "_without_keys"), source.folder
    )


def test_late_arriving_line_reallocates_tax_of_batch_loaded_order(
    spark, shop, as_source, tmp_path
):
    order = shop.order("2013-01-01", 30, tax_amt=10)
    store = Store.at(spark, tmp_path / "star")
    gold.build_star(as_source(shop), store)
    shop.rows[oltp.ORDER_LINES].clear()
    shop.line(order, 70)
    stream_source = ParquetSource(spark, shop.write(tmp_path / "feed"))
    fact.start_fact_sales(stream_source, store).awaitTermination()
    taxes = store.open().read(FACT_SALES).select("line_total", "tax_amt")
    assert rows_of(taxes) == [(30, 3), (70, 7)]


def test_unchanged_customer_writes_no_new_version(spark, shop, as_source, tmp_path):
    source = as_source(shop)
    store = Store.at(spark, tmp_path)
    customers.start_customer_history(source, store).awaitTermination()
    initial_files = store.open().read(customers.VERSIONS).inputFiles()

    next_extract = SourceBuilder()
    next_extract.customer(1, "2012-01-01")
    next_extract.write(source.folder)
    customers.start_customer_history(source, store).awaitTermination()
    assert store.open().read(customers.OBSERVATIONS).count() == 2
    assert store.open().read(customers.VERSIONS).inputFiles() == initial_files


@pytest.mark.parametrize("start", [fact.start_fact_sales, fact.start_fact_with_headers])
def test_first_batch_skips_stored_order_lookup(
    spark, shop, as_source, tmp_path, monkeypatch, start
):
    monkeypatch.delattr("tallyhouse.sources.store.Edition.read_near")
    shop.order("2013-01-01", 10, 30, tax_amt=8)
    shop.line(77, 40)
    store = Store.at(spark, tmp_path)
    start(as_source(shop), store).awaitTermination()
    taxes = store.open().read(FACT_SALES).select("line_total", "tax_amt")
    assert (rows_of(taxes), read_pending_lines(store)) == (
        [(10, 2), (30, 6)],
        [(40, "waiting")],
    )


def test_classify_lines_avoids_shuffle(spark, configure, shop, as_source, tmp_path):
    star = Store.at(spark, tmp_path).open()
    gold.build_dimensions(as_source(shop), star)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lines = spark.range(20_000).selectExpr(
        "id AS sales_order_detail_id",
        "nullif(id, 1) AS sales_order_id",
        "if(id = 2, 9L, 1L) AS product_id",
    )
    headers = spark.range(1, 20_001).selectExpr(
        "if(id = 20000, 2, id) AS sales_order_id",
        "if(id = 3, DATE '1900-01-01', DATE '2013-01-01') AS order_date",
        "if(id IN (3, 4), 9L, 1L) AS customer_id",
    )
    states = classify_lines(lines, headers, star).select(
        "sales_order_detail_id", "line_state"
    )
    assert "ShuffleExchangeExec" not in [name for name, _ in operators(states)]
    assert rows_of(states.filter("line_state <> 'fact'")) == [
        (0, "waiting"),
        (1, "waiting"),
        (2, "no_product"),
        (2, "no_product"),
        (3, "outside_calendar"),
        (4, "no_customer"),
    ]
