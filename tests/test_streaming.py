"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import random
import time

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import ParquetSource, Store
from tallyhouse.definitions import get_reference_sql
from tallyhouse.plans import web_orders as orders
from tallyhouse.plans.fact import FACT_SALES
from tallyhouse.plans.queries import gold_fact_sales
from tallyhouse.sources import operational as oltp
from tallyhouse.sources.store import Edition
from tallyhouse.streaming import customers, fact, queries, web_orders
from tests.comparison import SURROGATE_KEYS, assert_matches_sql, rows_of
from tests.shop import build_edge_case_source, append_source_file

# Job name -> (start function, source table, result reader, reference SQL).
JOBS = {
    "ingest": (
        web_orders.start_ingest,
        oltp.WEB_ORDER_CHANGES,
        web_orders.landed_changes,
        get_reference_sql(queries.stream_web_order_ingest),
    ),
    "upsert": (
        web_orders.start_upsert,
        oltp.WEB_ORDER_CHANGES,
        orders.current_orders,
        get_reference_sql(queries.stream_web_order_upsert),
    ),
    "hourly_intake": (
        web_orders.start_hourly_intake,
        oltp.WEB_ORDER_CHANGES,
        lambda snapshot: snapshot.read(web_orders.HOURLY_INTAKE),
        get_reference_sql(queries.stream_web_orders_hourly),
    ),
    "net_revenue": (
        web_orders.start_net_revenue,
        oltp.WEB_ORDER_CHANGES,
        lambda snapshot: snapshot.read(web_orders.NET_REVENUE),
        get_reference_sql(queries.stream_web_revenue_net),
    ),
    "fact_sales": (
        fact.start_fact_sales,
        oltp.ORDER_LINES,
        lambda snapshot: snapshot.read(FACT_SALES).drop(
            "calendar_year", *SURROGATE_KEYS
        ),
        get_reference_sql(gold_fact_sales, "_without_keys"),
    ),
    "customer_history": (
        customers.start_customer_history,
        oltp.CUSTOMER_EXTRACTS,
        lambda snapshot: snapshot.read(customers.VERSIONS).drop("opened_at"),
        get_reference_sql(queries.stream_customer_history),
    ),
}


def crash_at_publication(monkeypatch, after_publish):
    """Make the next micro-batch fail immediately before or after publishing its snapshot."""
    original_publish = Edition.publish

    def failing_publish(snapshot, **metadata):
        if after_publish:
            original_publish(snapshot, **metadata)
        raise OSError("made-up crash")

    monkeypatch.setattr(Edition, "publish", failing_publish)


@pytest.mark.parametrize("job", JOBS)
def test_matches_batch_result_with_out_of_order_data_and_crashes(
    spark, tmp_path, monkeypatch, job
):
    start_query, table, read_result, reference_sql = JOBS[job]
    shop = build_edge_case_source(seed=11)
    stream_rows, shop.rows[table] = shop.rows[table], []
    source = ParquetSource(spark, shop.write(tmp_path / "source"), files_per_batch=1)
    store = Store.at(spark, tmp_path / "store")
    random.Random(3).shuffle(stream_rows)
    first_batch, second_batch, *remaining_batches = (
        stream_rows[offset::4] for offset in range(4)
    )

    append_source_file(source.folder, table, first_batch)
    start_query(source, store).awaitTermination()

    append_source_file(source.folder, table, second_batch)
    for after_publish in (False, True):
        with monkeypatch.context() as patch:
            crash_at_publication(patch, after_publish)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                start_query(source, store).awaitTermination()

    for batch in remaining_batches:
        append_source_file(source.folder, table, batch)
    start_query(source, store).awaitTermination()

    assert store.open().notes["batch_no"] == 4
    assert_matches_sql(read_result(store.open()), reference_sql, source.folder)


def test_late_arriving_change_turns_unchanged_row_into_version(
    spark, shop, as_source, tmp_path
):
    shop.customer(1, "2012-01-01", territory_id=2)
    shop.customer(1, "2013-01-01")
    late_row = shop.rows[oltp.CUSTOMER_EXTRACTS].pop(1)
    source = as_source(shop)
    store = Store.at(spark, tmp_path)

    def run_and_collect_versions():
        customers.start_customer_history(source, store).awaitTermination()
        return rows_of(
            store.open().read(customers.VERSIONS).select("version_no", "territory_id")
        )

    assert run_and_collect_versions() == [(1, 1)]
    append_source_file(source.folder, oltp.CUSTOMER_EXTRACTS, [late_row])
    assert run_and_collect_versions() == [(1, 1), (2, 2), (3, 1)]


def test_merge_ignores_stale_and_replayed_changes_for_deleted_order(
    spark, shop, as_source, tmp_path
):
    deleted_id = shop.order("2013-01-01")
    unchanged_id = shop.order("2013-01-02")
    shop.change(5, "D", deleted_id)
    shop.change(4, "U", deleted_id)
    source = as_source(shop)
    snapshot = Store.at(spark, tmp_path).open()
    changes_df = source.read(oltp.WEB_ORDER_CHANGES)
    orders.seed_orders(snapshot, source.read(oltp.ORDER_HEADERS))
    orders.merge_changes(snapshot, changes_df.filter("change_seq = 5"))

    before_df, after_df = orders.merge_changes(snapshot, changes_df)
    assert before_df.isEmpty()
    assert after_df.isEmpty()
    assert rows_of(
        orders.current_orders(snapshot).select("sales_order_id", "change_seq")
    ) == [(unchanged_id, None)]


def test_running_query_ingests_new_files_and_preserves_all_fields(
    spark, shop, as_source, tmp_path
):
    source = as_source(shop)
    store = Store.at(spark, tmp_path)
    valid = shop.change(1, "I", 7)
    invalid = shop.change(2, "U", 7, freight=None)
    query = web_orders.start_ingest(source, store, every="200 milliseconds")
    try:
        query.processAllAvailable()
        append_source_file(source.folder, oltp.WEB_ORDER_CHANGES, [valid, invalid])
        deadline = time.monotonic() + 60
        while (
            web_orders.landed_changes(store.open()).isEmpty()
            and time.monotonic() < deadline
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    (accepted,) = (
        store.open()
        .read(web_orders.ACCEPTED_CHANGES)
        .drop("bronze_load_date")
        .collect()
    )
    (rejected,) = (
        store.open().read(web_orders.QUARANTINE).drop("bronze_load_date").collect()
    )
    assert accepted.asDict() == valid | {"bronze_source": "oltp"}
    assert rejected.asDict() == invalid | {
        "bronze_source": "oltp",
        "reject_reason": "missing_value",
    }
