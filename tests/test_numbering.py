"""Tests for distributed row numbering against Spark's single-partition window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.numbering import (
    assign_dense_keys,
    exact_ntile,
    assign_unique_keys,
)
from tests.comparison import rows_of


@pytest.mark.parametrize("size", [0, 1, 3, 7, 10, 5003])
def test_exact_ntile_matches_window_function(spark, size):
    df = spark.range(size).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 1, id % 50) AS value"
    )
    expected = df.withColumn("tile", F.ntile(5).over(Window.orderBy("value", "id")))
    assert rows_of(exact_ntile(df, "tile", 5, ["value", "id"])) == rows_of(expected)


def test_exact_ntile_by_group_with_null_values_and_null_group_key(spark):
    df = spark.range(2000).selectExpr(
        "id", "nullif(id % 7 % 3, 0) AS part", "nullif(id % 5, 0) AS value"
    )
    window = Window.partitionBy("part").orderBy("value", "id")
    result = exact_ntile(df, "tile", 4, ["value", "id"], by=["part"])
    assert rows_of(result) == rows_of(df.withColumn("tile", F.ntile(4).over(window)))


def test_exact_ntile_splits_skewed_value_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(40_000).selectExpr("id", "if(id % 10 = 0, id, 1) AS value")
    result = exact_ntile(df, "tile", 5, ["value", "id"])
    partition_sizes = (
        result.groupBy(F.spark_partition_id()).agg(F.count("tile")).collect()
    )
    assert max(size for _, size in partition_sizes) < 40_000 / 4


def test_dense_keys_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(-50, 9950)
    results = [
        rows_of(
            assign_dense_keys(
                df.repartition(num_partitions), "key", ["id"], first=F.col("id") == -1
            )
        )
        for num_partitions in (1, 13)
    ]
    assert results[0] == results[1]
    assert sorted(key for key, _ in results[0]) == list(range(1, 10_001))
    assert (1, -1) in results[0]


def test_unique_keys_increase_within_entity_and_start_above_offset(spark):
    df = spark.range(9000).selectExpr("id % 3000 AS entity", "id div 3000 AS version")
    keyed_rows = sorted(
        assign_unique_keys(df, "key", "entity", ["version"], above=2**40).collect()
    )
    keys = [row.key for row in keyed_rows]
    assert len(set(keys)) == 9000
    assert min(keys) > 2**40
    assert all(keys[i] < keys[i + 1] < keys[i + 2] for i in range(0, 9000, 3))
