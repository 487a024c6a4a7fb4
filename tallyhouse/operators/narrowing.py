"""Partition pruning and data skipping for filtering a large table by a batch of integer keys."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import LookupChain

KEY_BLOCK = "key_block"

# Consecutive ids share a block, so new rows land in only a few blocks. Block numbers wrap around,
# which bounds the partition count for any id range.
BLOCK_BITS = 16
NUM_KEY_BLOCKS = 4096
MAX_RANGES = 64


def key_block(key: str) -> Column:
    """Return a row's partition value in a table partitioned by key block."""
    return F.pmod(F.shiftright(key, BLOCK_BITS), F.lit(NUM_KEY_BLOCKS)).cast("int")


def build_key_filter(batch: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a table to the keys in ``batch``, which can be of any size.

    Tables partitioned by key block are pruned to the batch's blocks. For any table, range
    predicates on the key let Parquet skip row groups and pages.
    """
    batch_keys = batch.select(key).filter(F.isnotnull(key))
    block_bounds = (
        batch_keys.groupBy(key_block(key)).agg(F.min(key), F.max(key)).collect()
    )
    ranges = _covering_ranges([(low, high) for _, low, high in block_bounds])
    in_ranges = reduce(
        or_, (F.col(key).between(*bounds) for bounds in ranges), F.lit(False)
    )

    def filter_by_keys(df: DataFrame) -> DataFrame:
        pruned = df.filter(in_ranges)
        if KEY_BLOCK in df.columns:
            pruned = pruned.filter(
                F.col(KEY_BLOCK).isin([block for block, _, _ in block_bounds])
            )
        return (
            LookupChain.of(pruned, *pruned.columns[:2])
            .existing(batch_keys, key)
            .rows.select(*df.columns)
        )

    return filter_by_keys


def _covering_ranges(intervals: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge intervals into at most ``MAX_RANGES`` covering ranges, split at the widest gaps."""
    if not intervals:
        return []
    lows, highs = map(sorted, zip(*intervals, strict=True))
    gap_indices = sorted(range(1, len(intervals)), key=lambda i: highs[i - 1] - lows[i])
    split_indices = [0, *sorted(gap_indices[: MAX_RANGES - 1]), len(intervals)]
    return [(lows[start], highs[stop - 1]) for start, stop in pairwise(split_indices)]
