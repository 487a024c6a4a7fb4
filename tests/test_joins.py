"""Tests that broadcast, shuffle and salted lookups return the same rows as a plain join."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.money import MONEY
from tallyhouse.operators import skew
from tallyhouse.operators.allocation import allocate_pro_rata
from tallyhouse.operators.joins import LookupChain, join_null_safe
from tallyhouse.operators.sizing import fits_broadcast
from tests.comparison import rows_of

NUM_ROWS = 30_000


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third have key 7, a sixth have a null key, and some are unmatched."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id % 5003 END AS key"
    return spark.range(NUM_ROWS).selectExpr("id", key_expr)


@pytest.fixture
def table(spark):
    return spark.range(4000).selectExpr("int(id) AS key", "concat('m', id) AS name")


@pytest.fixture(params=["broadcast", "salted"])
def either_way(request):
    if request.param == "salted":
        request.getfixturevalue("without_broadcasts")


def max_partition_size(df):
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


def test_inner_and_left_lookups_match_plain_joins(either_way, rows, table):
    lookups = LookupChain.of(rows, "id")
    assert rows_of(lookups.inner(table, "key").rows) == rows_of(rows.join(table, "key"))
    assert rows_of(lookups.left(table, "key").rows) == rows_of(
        rows.join(table, "key", "left")
    )


def test_left_distinct_drops_only_exact_duplicates(either_way, rows, table):
    join_keys = ["key", "day"]
    rows = rows.withColumn("day", F.expr("nullif(int(id % 4), 3)"))
    table = table.withColumn("day", F.explode(F.lit([0, 1, None])))
    table = table.union(table.filter("key < 9").withColumn("name", F.lit(None)))
    joined = (
        LookupChain.of(rows.union(rows), "id")
        .left_distinct(table.union(table), *join_keys)
        .rows
    )
    assert rows_of(joined) == rows_of(rows.join(table, join_keys, "left"))


def test_left_distinct_splits_hot_and_null_keys(
    without_broadcasts, configure, rows, table
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "24"})
    joined = LookupChain.of(rows, "id").left_distinct(table, "key").rows
    assert max_partition_size(joined.filter("NOT name <=> string(id)")) < NUM_ROWS / 10


def test_semi_join_ignores_duplicates_in_lookup_table(either_way, rows, table):
    matched = LookupChain.of(rows, "id").existing(table.union(table), "key").rows
    assert rows_of(matched) == rows_of(rows.filter("key < 4000").select("key", "id"))


def test_default_applies_to_null_and_unmatched_keys_but_not_null_values(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 9), (4, None)], "id int, key int")
    lookup_df = spark.createDataFrame([(1, "one"), (2, None)], "key int, name string")
    joined = LookupChain.of(df, "id").or_default(
        lookup_df, "key", default={"key": -1, "name": "?"}
    )
    expected = [(1, 1, "one"), (2, 2, None), (3, -1, "?"), (4, -1, "?")]
    assert rows_of(joined.rows.select("id", "key", "name")) == expected


def test_as_of_join_has_inclusive_bounds_and_skips_empty_intervals(spark):
    day1, day2, day3 = (date(2013, 6, day) for day in (13, 14, 15))
    versions = spark.createDataFrame(
        [
            (1, "old", day2, day2),
            (1, "fleeting", day3, day2),
            (1, "new", day3, date.max),
        ],
        "key int, name string, valid_from date, valid_to date",
    )
    df = spark.createDataFrame([(1, day1), (1, day2), (1, day3)], "key int, day date")
    joined = LookupChain.of(df, "day").as_of(versions, "key", day=F.col("day")).rows
    assert rows_of(joined) == [(1, day2, "old"), (1, day3, "new")]


def test_hot_keys_returns_only_skewed_keys(spark, rows):
    assert len(skew.hot_keys(rows, ["key"])) == 2
    assert skew.hot_keys(rows, ["id"]) == {}
    assert skew.hot_keys(rows.limit(0), ["key"]) == {}


def test_salting_reduces_partition_skew(without_broadcasts, configure, rows, table):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "24"}
    )
    assert max_partition_size(rows.join(table, "key", "left")) > NUM_ROWS / 3
    assert (
        max_partition_size(LookupChain.of(rows, "id").left(table, "key").rows)
        < NUM_ROWS / 10
    )


def test_allocation_splits_hot_key_across_partitions(
    spark, without_broadcasts, configure, rows
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "24"}
    )
    lines = rows.withColumn("weight", F.lit(1).cast("decimal(19,4)"))
    parents = spark.range(5003).selectExpr(
        "id AS key", "CAST(20000 AS decimal(19,4)) AS tax"
    )
    allocated = allocate_pro_rata(
        lines,
        parents,
        key="key",
        line_id="id",
        weight="weight",
        shares={"share": "tax"},
    )
    assert max_partition_size(allocated) < NUM_ROWS / 10
    ((share, line_count),) = (
        allocated.filter("key = 7").groupBy("share").count().collect()
    )
    assert float(share) == round(20000 / line_count, 4)


def test_fits_broadcast_respects_session_threshold(spark, configure):
    df = spark.range(100_000)
    joined = df.join(df, "id")
    assert fits_broadcast(joined)
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    assert fits_broadcast(df)
    assert not fits_broadcast(joined)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not fits_broadcast(df)
    assert fits_broadcast(spark.range(24))


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "name string, x int")
    right = spark.createDataFrame([(None, 3), ("b", 4)], "name string, y int")
    assert rows_of(join_null_safe(left, right, ["name"], "right")) == [
        (None, 1, 3),
        ("b", None, 4),
    ]


@pytest.mark.parametrize("size", [40_000, 160_000])
def test_lookup_partition_size_stays_bounded_as_input_grows(
    spark, without_broadcasts, monkeypatch, table, size
):
    monkeypatch.setattr("tallyhouse.operators.sizing.TASK_BYTES", 2500 * 8)
    df = spark.range(size).selectExpr("id", "int(id % 4000) AS key")
    joined = LookupChain.of(df, "id").inner(table, "key").rows
    assert joined.count() == size
    assert max_partition_size(joined) < 4000


def test_allocation_is_unchanged_with_more_partitions(
    spark, without_broadcasts, monkeypatch, rows
):
    lines = rows.withColumn("weight", (F.col("id") % 9).cast("decimal(19,4)"))
    parents = spark.range(4000).selectExpr(
        "id AS key", "CAST(id AS decimal(19,4)) AS tax"
    )
    kwargs = {
        "key": "key",
        "line_id": "id",
        "weight": "weight",
        "shares": {"share": "tax"},
    }
    expected = rows_of(allocate_pro_rata(lines, parents, **kwargs))
    monkeypatch.setattr("tallyhouse.operators.sizing.TASK_BYTES", 1000 * 8)
    repartitioned = allocate_pro_rata(lines, parents, **kwargs)
    assert rows_of(repartitioned) == expected
    assert max_partition_size(repartitioned) < NUM_ROWS / 10


def test_shuffled_allocation_preserves_precision_of_max_amount(
    spark, without_broadcasts
):
    max_amount = Decimal("999999999999999.9999")
    lines = spark.createDataFrame(
        [(1, 1, max_amount), (2, 1, None)], f"id int, key int, weight {MONEY}"
    )
    parents = spark.createDataFrame([(1, -max_amount)], f"key int, tax {MONEY}")
    kwargs = {
        "key": "key",
        "line_id": "id",
        "weight": "weight",
        "shares": {"share": "tax"},
    }
    allocated = allocate_pro_rata(lines, parents, **kwargs)
    assert allocated.dtypes[2:] == [("weight", MONEY), ("tax", MONEY), ("share", MONEY)]
    assert rows_of(allocated) == [
        (1, 1, max_amount, -max_amount, -max_amount),
        (1, 2, None, -max_amount, None),
    ]


@pytest.mark.parametrize(
    ("size", "members", "join"),
    [
        (10**7, 10**5, "BroadcastHashJoin"),
        (10**6, 10**5, "SortMergeJoin"),
        (10**9, 2 * 10**6, "SortMergeJoin"),
    ],
)
def test_lookup_table_within_size_limit_is_broadcast_when_input_is_much_larger(
    spark, configure, monkeypatch, size, members, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "hot_keys", lambda *_: {})
    df = spark.range(size).selectExpr("id", "id % 1000 AS key")
    joined = (
        LookupChain.of(df, "id").inner(spark.range(members).toDF("key"), "key").rows
    )
    assert join in joined._jdf.queryExecution().executedPlan().toString()
