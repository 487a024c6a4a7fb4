"""Test that k-d tree shards are balanced by byte size, even on skewed data."""

import math
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import assign_kd_shards, write_shards
from tests.llm.corpus import table


def make_catalogue_df(spark, rows):
    schema = {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "x": pa.float64(),
        "source": pa.string(),
    }
    return table(spark, rows, **schema)


def group_by_shard(assignments_df):
    shards = defaultdict(list)
    for row in assignments_df.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == [*range(len(rows))]
        for rows in shards.values()
    )
    return shards


def test_kd_shards_match_recursive_reference(spark):
    rng = random.Random(8)
    rows = [
        (n, rng.randint(1, 10**9), rng.lognormvariate(0, 4), "s") for n in range(500)
    ]

    def log_range(part, axis):
        values = [math.log1p(row[axis]) for row in part]
        return max(values) - min(values)

    def partition(part, count):
        if count == 1:
            return [{row[0] for row in part}]
        axis = max(
            (2, 1), key=lambda axis: log_range(part, axis) / log_range(rows, axis)
        )
        part = sorted(part, key=lambda row: row[axis])
        left_target = sum(row[1] for row in part) * (count // 2) / count
        split = min(
            range(len(part)),
            key=lambda i: abs(sum(row[1] for row in part[:i]) - left_target),
        )
        return partition(part[:split], count // 2) + partition(
            part[split:], count - count // 2
        )

    target = sum(row[1] for row in rows) // 5 + 1
    shards = group_by_shard(
        assign_kd_shards(
            make_catalogue_df(spark, rows), ["x", "size"], target_bytes=target
        )
    )
    assert [{row.doc_id for row in shards[n]} for n in range(len(shards))] == partition(
        rows, 5
    )


def test_shards_are_balanced_with_ties_nulls_and_duplicates(spark):
    edge_cases = [
        (None, None, None, None),
        (-1, -5, math.nan, "a"),
        *[(-2, 10, math.inf, "b")] * 2,
    ]
    rows = [(n, 10, 1.0, "hot" if n % 5 else None) for n in range(2000)] + edge_cases
    input_df = make_catalogue_df(spark, rows)
    assignments_df = assign_kd_shards(input_df, ["source", "x"], shards=4)
    shards = group_by_shard(assignments_df)
    assert assignments_df.columns == [*input_df.columns, "shard", "slot"]
    assert sum(map(len, shards.values())) == len(rows)
    assert all(abs(len(shards[n]) - 501) <= 3 for n in range(4))
    assert sum(any(row.doc_id == -2 for row in part) for part in shards.values()) == 1


def test_oversized_row_empty_input_and_missing_shard_target(spark):
    oversized_df = make_catalogue_df(spark, [(1, 10**12, 0.0, "a")])
    assert [
        row.slot for row in assign_kd_shards(oversized_df, ["x"], shards=2).collect()
    ] == [0]
    assert (
        assign_kd_shards(
            make_catalogue_df(spark, []), ["x"], target_bytes=100
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        assign_kd_shards(oversized_df, ["x"])


def test_sample_shards_are_balanced_and_written_in_slot_order(
    spark, sample_dir, tmp_path
):
    docs = queries.read_table(spark, sample_dir, "documents")
    assignments_df = queries.metadata_shards(spark, sample_dir)
    shards = group_by_shard(assignments_df)
    sizes = [sum(row.size for row in shards[n]) for n in range(8)]
    assert max(sizes) - min(sizes) <= 2 * max(
        row.size for rows in shards.values() for row in rows
    )

    write_shards(docs, assignments_df, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written.select(*docs.columns).collect()) == sorted(docs.collect())
    assert [row.slot for row in written.filter("shard = 3").collect()] == [
        *range(len(shards[3]))
    ]


def test_rows_with_duplicate_or_null_ids_are_written_once(spark, tmp_path):
    rows = [(1, 5), (1, 900), (None, 6), (None, 800), (2, 7)]
    docs = table(spark, rows, doc_id=pa.int64(), size=pa.int64())
    assignments_df = spark.createDataFrame(
        [(1, 0, 0), (None, 0, 1), (2, 0, 2), (1, 1, 0), (None, 1, 1)],
        "doc_id bigint, shard int, slot bigint",
    )
    write_shards(docs, assignments_df, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted(row.size for row in written) == [5, 6, 7, 800, 900]
