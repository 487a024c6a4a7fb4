"""Tests for physical plan properties that determine how jobs perform at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse import LiveStar, ParquetSource, Store, evaluate
from tallyhouse.analytics import rfm
from tallyhouse.cube import measures as m
from tallyhouse.functions.money import MONEY
from tallyhouse.operators import narrowing, sizing, skew
from tallyhouse.operators.joins import LookupChain
from tallyhouse.plans import gold, silver, web_orders
from tallyhouse.plans.customers import build_history
from tallyhouse.plans.fact import FACT_SALES
from tallyhouse.ready_made import discover_queries
from tallyhouse.sources import operational as oltp
from tests.comparison import rows_of

QUERIES = discover_queries()


def operators(df):
    """Execute a DataFrame and return one (name, node) pair per operator, including subqueries."""
    df.collect()

    def walk(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            yield from walk(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            yield from walk(node.plan())
        else:
            yield name, node
            for children in (node.children(), node.subqueries()):
                for index in range(children.size()):
                    yield from walk(children.apply(index))

    return list(walk(df._jdf.queryExecution().executedPlan()))


def find_file_scans(plan, table_name):
    return [
        node
        for name, node in plan
        if name == "FileSourceScanExec"
        and table_name in node.relation().location().rootPaths().toString()
    ]


@pytest.mark.parametrize(
    "name",
    [
        "revenue_by_year_region",
        "silver_sales_order",
        "customer_rfm",
        "time_measures_sliced",
        "cube_cross_hierarchies",
        "kpi_revenue_target",
        "report_kpi_cards",
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_unbounded_broadcasts(
    spark, without_broadcasts, sample_dir, name
):
    plan = operators(QUERIES[name](spark, sample_dir))
    names = " ".join(operator for operator, _ in plan)
    assert not any(
        banned in names for banned in ("Python", "Pandas", "Cartesian", "NestedLoop")
    )
    for operator, node in plan:
        if operator == "BroadcastExchangeExec":
            bounded_table_markers = {"_pieces", "_rows_before", "_period_end"}
            assert bounded_table_markers & set(node.schema().fieldNames())


@pytest.mark.parametrize(
    "name", ["gold_fact_sales", "customer_rfm", "gold_dim_customer"]
)
def test_salts_and_keys_are_deterministic_across_task_retries(
    spark, without_broadcasts, awkward_dir, name
):
    plan = QUERIES[name](spark, awkward_dir)._jdf.queryExecution().optimizedPlan()
    assert plan.deterministic()
    assert "Sample" not in plan.toString()


def test_revenue_by_year_region_scans_order_lines_once_with_column_pruning(
    spark, sample_dir
):
    plan = operators(QUERIES["revenue_by_year_region"](spark, sample_dir))
    (lines_scan,) = find_file_scans(plan, "sales_order_detail")
    assert set(lines_scan.requiredSchema().fieldNames()) == {
        "sales_order_id",
        "product_id",
        "line_total",
    }
    for unused_table in (
        "person_extract",
        "product_subcategory",
        "country_region",
        "sales_person",
    ):
        assert not find_file_scans(plan, unused_table)


def test_quintiles_scan_order_lines_once_and_use_partitioned_windows(spark, sample_dir):
    metrics_df = rfm.customer_figures(
        LiveStar.over(spark, sample_dir), date(2014, 12, 31)
    )
    plan = operators(rfm.with_scores(metrics_df))
    assert len(find_file_scans(plan, "sales_order_detail")) == 1
    assert all(
        node.partitionSpec().size() for name, node in plan if name == "WindowExec"
    )


def test_churn_features_shuffle_orders_by_customer_once(
    spark, without_broadcasts, monkeypatch, sample_dir
):
    monkeypatch.setattr(skew, "hot_keys", lambda *_: {})
    plan = operators(QUERIES["churn_features"](spark, sample_dir))
    shuffles = [
        node.toString().splitlines()[0]
        for name, node in plan
        if "ShuffleExchange" in name
    ]
    orders_shuffle, customers_shuffle = (
        keys for keys in shuffles if "customer_id" in keys
    )
    assert "calendar_year" not in orders_shuffle + customers_shuffle


def test_allocation_uses_no_window(spark, sample_dir):
    plan = operators(QUERIES["reconcile_allocations"](spark, sample_dir))
    assert "WindowExec" not in [name for name, _ in plan]


def test_small_batch_reads_stored_orders_without_shuffle(spark, sample_dir, tmp_path):
    source = ParquetSource(spark, sample_dir)
    snapshot = Store.at(spark, tmp_path).open()
    headers_df = source.read(oltp.ORDER_HEADERS)
    web_orders.seed_orders(snapshot, headers_df)
    web_orders.merge_changes(snapshot, source.read(oltp.WEB_ORDER_CHANGES))
    id_bounds = list(
        headers_df.agg(F.min("sales_order_id"), F.max("sales_order_id")).first()
    )
    batch_df = spark.range(1).select(
        F.explode(F.lit(id_bounds)).alias("sales_order_id")
    )

    stored_df = snapshot.read_near(web_orders.ORDERS, batch_df)
    assert stored_df.count() == 2
    assert "ShuffleExchangeExec" not in [name for name, _ in operators(stored_df)]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_reading_min_and_max_order_ids_prunes_other_partitions(
    request, spark, sample_dir, tmp_path, monkeypatch, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    monkeypatch.setattr(narrowing, "BLOCK_BITS", 9)
    snapshot = Store.at(spark, tmp_path).open()
    headers_df = ParquetSource(spark, sample_dir).read(oltp.ORDER_HEADERS)
    web_orders.seed_orders(snapshot, headers_df)
    id_bounds = headers_df.agg(
        F.array(F.min("sales_order_id"), F.max("sales_order_id"))
    ).first()[0]
    batch_df = spark.range(1).select(
        F.explode(F.lit(id_bounds)).alias("sales_order_id")
    )

    (scan,) = find_file_scans(
        operators(snapshot.read_near(web_orders.ORDERS, batch_df)), "orders"
    )
    assert scan.metrics().apply("numPartitions").value() == 2
    assert scan.metrics().apply("numOutputRows").value() <= 2 * 2**9


def test_fact_files_are_range_partitioned_by_order_date(
    spark, sample_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    star = gold.build_star(ParquetSource(spark, sample_dir), Store.at(spark, tmp_path))
    by_file = star.read(FACT_SALES).groupBy(F.input_file_name())
    date_ranges = by_file.agg(
        F.min("order_date_key"), F.max("order_date_key")
    ).collect()
    date_keys = [
        key for bounds in sorted(row[1:] for row in date_ranges) for key in bounds
    ]
    assert len(date_ranges) >= 8 and date_keys == sorted(date_keys)


def test_rfm_scans_lines_once_and_staging_skips_sort_agg(
    spark, without_broadcasts, sample_dir
):
    rfm_plan, trend_plan = (
        operators(QUERIES[name](spark, sample_dir))
        for name in ("customer_rfm", "monthly_sales_trend")
    )
    assert (
        len({scan.id() for scan in find_file_scans(rfm_plan, "sales_order_detail")})
        == 1
    )
    assert "SortAggregateExec" not in [name for name, _ in trend_plan]


def test_unmatched_order_changes_do_not_shuffle_fact_table(
    spark, shop, as_source, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("tallyhouse.operators.sizing.TINY_BYTES", 3000)
    shop.order("2013-01-01", *range(1, 50))
    shop.change(1, "D", shop.order("2012-01-01", 7))
    for change_seq in range(2, 1000):
        shop.change(change_seq, "D", 1_000_000 + change_seq)
    plan = operators(QUERIES["fact_order_corrections"](spark, as_source(shop).folder))
    shuffles = [node.metrics() for name, node in plan if name == "ShuffleExchangeExec"]
    assert all(
        metrics.apply("shuffleRecordsWritten").value() <= 1 for metrics in shuffles
    )


def test_backfill_does_not_shuffle_attribute_hashes(spark, awkward_dir):
    for name, node in operators(build_history(ParquetSource(spark, awkward_dir))):
        assert (
            "ShuffleExchange" not in name
            or "attribute_hash" not in node.schema().fieldNames()
        )


def test_backfill_join_shuffles_each_extract_once(
    spark, without_broadcasts, sample_dir
):
    plan = operators(build_history(ParquetSource(spark, sample_dir)))
    schemas = [
        set(node.schema().fieldNames())
        for name, node in plan
        if "ShuffleExchange" in name
    ]
    join_sides = [columns & {"account_number", "first_name"} for columns in schemas]
    assert (join_sides.count({"account_number"}), join_sides.count({"first_name"})) == (
        1,
        1,
    )


def test_duplicates_are_dropped_before_shuffle(spark, without_broadcasts):
    df = spark.range(30_000).selectExpr(
        "least(id, 99) AS id", "least(id, 99) % 10 AS key"
    )
    dim_df = spark.range(30_000).selectExpr(
        "least(id, 9) AS key", "string(least(id, 9)) AS name"
    )
    plan = operators(LookupChain.of(df, "id").left_distinct(dim_df, "key").rows)
    shuffles = [node.metrics() for name, node in plan if name == "ShuffleExchangeExec"]
    assert (
        0
        < max(metrics.apply("shuffleRecordsWritten").value() for metrics in shuffles)
        < 1000
    )


def test_allocation_packs_money_columns_before_shuffle(
    spark, without_broadcasts, awkward_dir
):
    plan = operators(silver.order_lines(ParquetSource(spark, awkward_dir)))
    schemas = [
        node.schema().simpleString() for name, node in plan if "ShuffleExchange" in name
    ]
    assert any("unit_price" in schema for schema in schemas)
    assert not any(MONEY in schema for schema in schemas)


def test_allocation_codegen_stays_within_jit_method_size_limit(
    spark, configure, without_broadcasts, awkward_dir, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    silver.order_lines(ParquetSource(spark, awkward_dir)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize(
    "by", [["calendar_year", "category_name"], ["color", "region_group"]]
)
def test_order_count_reuses_join_partitioning(
    spark, without_broadcasts, monkeypatch, awkward_dir, by
):
    monkeypatch.setattr(skew, "hot_keys", lambda *_: {})
    plan = operators(
        evaluate(LiveStar.over(spark, awkward_dir), [m.REVENUE, m.ORDER_COUNT], by)
    )
    shuffles = [
        node.toString().splitlines()[0]
        for name, node in plan
        if "ShuffleExchange" in name
    ]
    assert sum("sales_order_id" in keys for keys in shuffles) == 2


@pytest.mark.parametrize("parallelism_first", ["true", "false"])
def test_order_count_partitions_are_not_coalesced_beyond_task_size_limit(
    spark, configure, monkeypatch, sample_dir, parallelism_first
):
    star = LiveStar.over(spark, sample_dir)
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    grain = ["calendar_year", "category_name", "sales_order_id"]
    expected = rows_of(star.totals(grain, [m.REVENUE]))
    input_bytes = sizing.estimate_input_bytes(star.source.read(oltp.ORDER_LINES))
    monkeypatch.setattr(sizing, "TASK_BYTES", input_bytes // num_tasks)
    monkeypatch.setattr(sizing, "MAX_TINY_BYTES", sizing.TINY_BYTES)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": str(2 * num_tasks),
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": parallelism_first,
        }
    )
    orders_df = star.totals(grain, [m.REVENUE])
    sizes = [
        size for _, size in orders_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) <= sum(sizes) / num_tasks
    assert rows_of(orders_df) == expected
