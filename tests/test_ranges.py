"""Tests for shared range partitioning and packing money columns for shuffles."""

import re
from bisect import bisect_right
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.functions.money import MONEY
from tallyhouse.operators.packing import pack_money_columns, unpack_money_columns
from tallyhouse.operators.ranges import RangePartitioner, sample_for_ranges
from tests.comparison import rows_of


def test_range_partitions_are_complete_ordered_and_balanced_under_skew(spark):
    day_expr = (
        "CASE WHEN id % 2 = 0 THEN 50 WHEN id % 1001 <> 0 THEN int(id % 97) END AS day"
    )
    df = spark.range(20_000).selectExpr("id", day_expr)
    partitioner = RangePartitioner.of(
        sample_for_ranges(df, "id", 11), ["day", "id"], 11
    )
    sort_key = F.struct(F.nvl("day", F.lit(-1)), "id")
    by_partition = partitioner.deal(partitioner.label(df)).groupBy(
        F.spark_partition_id()
    )
    stats = sorted(
        by_partition.agg(F.count("*"), F.min(sort_key), F.max(sort_key)).collect()
    )
    sizes = [row[1] for row in stats]
    bounds = [bound for row in stats for bound in row[2:]]
    assert (len(sizes), sum(sizes)) == (11, 20_000)
    assert max(sizes) < 2500 and bounds == sorted(bounds)


def test_empty_sample_produces_single_partition(spark):
    df = spark.range(5)
    partitioner = RangePartitioner.of(df.limit(0), ["id"], 4)
    by_partition = partitioner.deal(partitioner.label(df)).groupBy(
        F.spark_partition_id()
    )
    assert rows_of(by_partition.count()) == [(1, 5)]


def test_money_packing_round_trip_preserves_precision(spark):
    literals = [
        "0",
        "0.0001",
        "99999999999999.9999",
        "100000000000000",
        "999999999999999.9999",
    ]
    amounts = [
        (None,),
        *[(Decimal(sign + literal),) for literal in literals for sign in "+-"],
    ]
    df = spark.createDataFrame(amounts, f"amount {MONEY}")
    unpacked_df = unpack_money_columns(pack_money_columns(df).repartition(2))
    assert MONEY not in dict(pack_money_columns(df).dtypes).values()
    assert (unpacked_df.dtypes, rows_of(unpacked_df)) == (df.dtypes, rows_of(df))


def test_range_lookup_with_many_boundaries_stays_within_jit_method_size_limit(
    spark, capsys
):
    boundaries = tuple(sorted((n % 7, n % 11, n) for n in range(0, 10_000, 2)))
    df = spark.range(10_000).selectExpr("id % 7 AS day", "id % 11 AS product", "id")
    labelled_df = RangePartitioner(("day", "product", "id"), boundaries).label(df)
    assert all(
        row[3] == bisect_right(boundaries, row[:3]) for row in labelled_df.collect()
    )
    labelled_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 4000
