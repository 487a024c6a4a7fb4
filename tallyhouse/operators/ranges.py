"""Range partitioning with boundaries that several tables can share.

``repartitionByRange`` recomputes its input to sample it, and a join cannot reuse its partitioning.
Here the range id is a column, so one shuffle can both cluster a table and co-partition it with
another for a join. Sampling only affects partition assignment; no rows are dropped.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.packing import pack_money_columns, unpack_money_columns
from tallyhouse.operators.sizing import estimate_input_bytes

RANGE = "_range"

_RANK = "_rank"
_SAMPLE_BYTES_PER_RANGE = 64 * 1024
_SAMPLE_ROWS_PER_RANGE = 200
_MAX_SAMPLE_ROWS = 500_000
_MIN_SAMPLE_FRACTION = 1e-5


def sample_for_ranges(df: DataFrame, row_id: str, num_ranges: int) -> DataFrame:
    """Return a bounded, hash-based sample large enough to split ``df`` into ``num_ranges``."""
    fraction = num_ranges * _SAMPLE_BYTES_PER_RANGE / max(estimate_input_bytes(df), 1)
    modulus = max(1, int(1 / max(fraction, _MIN_SAMPLE_FRACTION)))
    row_hash = F.xxhash64(row_id)
    sampled = df.filter(row_hash % modulus == 0).orderBy(row_hash)
    return sampled.limit(min(num_ranges * _SAMPLE_ROWS_PER_RANGE, _MAX_SAMPLE_ROWS))


@dataclass(frozen=True)
class RangePartitioner:
    """Integer sort columns and the lower boundary of every range after the first."""

    order: tuple[str, ...]
    cuts: tuple[tuple[int, ...], ...]

    @classmethod
    def of(
        cls, sample: DataFrame, order_by: Sequence[str], num_ranges: int
    ) -> RangePartitioner:
        """Build about ``num_ranges`` similarly sized ranges from a bounded sample."""
        sorted_keys = (
            sorted(map(tuple, sample.select(*order_by).dropna().collect()))
            if num_ranges > 1
            else []
        )
        cut_points = (
            {
                sorted_keys[len(sorted_keys) * i // num_ranges]
                for i in range(1, num_ranges)
            }
            if sorted_keys
            else ()
        )
        # With no cut points the range id would be a constant, which Spark drops from join keys.
        return cls(
            tuple(order_by), tuple(sorted(cut_points)) or ((0,) * len(order_by),)
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's range id as the ``RANGE`` column. Nulls sort first.

        Each sort column is ranked against its cut point values. The ranks are combined into one
        mixed-radix number, which is ranked in turn, so the per-row code is the same for any
        number of cut points.
        """
        df, encoded_cuts = df.withColumn(RANGE, F.lit(0.0)), [0] * len(self.cuts)
        for name, *values in zip(self.order, *self.cuts, strict=True):
            boundaries = sorted(
                {float(boundary) for value in values for boundary in (value, value + 1)}
            )
            radix, ranks = len(boundaries) + 1, [
                bisect_right(boundaries, float(value)) for value in values
            ]
            df = _with_boundary_rank(df, name, boundaries).withColumn(
                RANGE, F.col(RANGE) * radix + F.col(_RANK)
            )
            encoded_cuts = [
                cut * radix + rank
                for cut, rank in zip(encoded_cuts, ranks, strict=True)
            ]
        df = _with_boundary_rank(df, RANGE, sorted(set(map(float, encoded_cuts))))
        return df.withColumn(RANGE, F.col(_RANK)).drop(_RANK)

    def deal(self, labelled_df: DataFrame) -> DataFrame:
        """Shuffle to one partition per range. Co-partitioned joins on ``RANGE`` need no shuffle."""
        return unpack_money_columns(
            pack_money_columns(labelled_df).repartitionById(len(self.cuts) + 1, RANGE)
        )


def _with_boundary_rank(
    df: DataFrame, input_col: str, boundaries: Sequence[float]
) -> DataFrame:
    """Add the number of ``boundaries`` at or below each value. Integers beyond 2**53 may tie."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=input_col, outputCol=_RANK
    )
    rank = F.coalesce(F.col(_RANK).cast("int"), F.lit(0))
    return bucketizer.transform(df.drop(_RANK)).withColumn(_RANK, rank)
