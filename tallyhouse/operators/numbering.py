"""Surrogate keys and exact quantile groups without a single-partition sort.

Rows are numbered within buckets, then offset by the row count of all preceding buckets. The
bucket count scales with the number of shuffle partitions. A row's bucket is derived from its
values, so the numbering is deterministic regardless of input partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.sizing import shuffle_partitions

_MIN_HASH_BUCKETS = 4096
_BUCKETS_PER_PARTITION = 32
_BUCKET = "_bucket"
_CUT_POINTS = "_cuts"
_PLACE = "_place"
_POSITION = "_position"
_ROW_OFFSET = "_rows_before"
_TOTAL_ROWS = "_rows_in_all"


def assign_dense_keys(
    df: DataFrame,
    output_col: str,
    natural_key: Sequence[str],
    first: Column | None = None,
) -> DataFrame:
    """Assign consecutive surrogate keys from 1. Rows matching ``first`` get the lowest keys."""
    bucket = _hash_bucket(df, natural_key)
    if first is not None:
        bucket = F.when(first, -1).otherwise(bucket)
    numbered = _with_positions(df.withColumn(_BUCKET, bucket), [], natural_key)
    return numbered.select(F.col(_POSITION).alias(output_col), *df.columns)


def assign_unique_keys(
    df: DataFrame,
    output_col: str,
    entity_key: str,
    order_by: Sequence[str] = (),
    above: int = 0,
) -> DataFrame:
    """Assign unique keys greater than ``above``, increasing with ``order_by`` within an entity.

    Unlike ``assign_dense_keys``, this leaves gaps but reads its input only once.
    """
    bucket_row_number = F.row_number().over(
        Window.partitionBy(_BUCKET).orderBy(entity_key, *order_by)
    )
    surrogate_key = (
        (bucket_row_number.cast("bigint") - 1) * _num_hash_buckets(df)
        + F.col(_BUCKET)
        + (above + 1)
    )
    bucketed = df.withColumn(_BUCKET, _hash_bucket(df, [entity_key]))
    return bucketed.withColumn(output_col, surrogate_key).drop(_BUCKET)


def exact_ntile(
    df: DataFrame,
    output_col: str,
    num_tiles: int,
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``ntile(num_tiles) OVER (PARTITION BY by ORDER BY order_by)`` for very large groups.

    ``order_by`` is ascending and must be unique within a group; ``by`` must have low cardinality.
    Rows that tie on the leading sort columns are still spread across buckets. The input is read
    three times, so it should be a stored table or an aggregate, whose shuffle Spark reuses.
    """
    numbered = _with_positions(_with_range_bucket(df, [*by, *order_by]), by, order_by)
    base_size = f"({_TOTAL_ROWS} div {num_tiles})"
    num_large_tiles = f"({_TOTAL_ROWS} % {num_tiles})"
    tile = F.expr(f"""1 + CASE WHEN {_POSITION} <= {num_large_tiles} * ({base_size} + 1)
                     THEN ({_POSITION} - 1) div ({base_size} + 1)
                     ELSE ({_POSITION} - 1 - {num_large_tiles}) div {base_size} END""")
    return numbered.select(*df.columns, tile.cast("int").alias(output_col))


def _num_hash_buckets(df: DataFrame) -> int:
    return max(
        _MIN_HASH_BUCKETS, _BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    )


def _hash_bucket(df: DataFrame, columns: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(_num_hash_buckets(df)))


def _with_range_bucket(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Assign rows to similarly sized range buckets by binary search over sampled cut points."""
    num_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    depth = (num_buckets - 1).bit_length()
    cut_points = _sample_cut_points(df, order_by, 2**depth - 1)
    sort_key = F.struct(*order_by)
    bucketed = df.withColumns(
        {_CUT_POINTS: cut_points.scalar(), _PLACE: sort_key, _BUCKET: F.lit(0)}
    )
    for step in (2**power for power in reversed(range(depth))):
        at_or_above_cut = f"get({_CUT_POINTS}, {_BUCKET} + {step - 1}) <= {_PLACE}"
        next_bucket = F.expr(f"{_BUCKET} + if({at_or_above_cut}, {step}, 0)")
        bucketed = bucketed.withColumn(_BUCKET, next_bucket)
    return bucketed.drop(_CUT_POINTS, _PLACE)


def _sample_cut_points(
    df: DataFrame, order_by: Sequence[str], max_points: int
) -> DataFrame:
    """Sample up to ``max_points`` cut points deterministically by hash, as one sorted array."""
    row_hash = F.xxhash64(*order_by)
    sampled = df.groupBy(F.pmod(row_hash, F.lit(max_points))).agg(
        *[F.min_by(name, row_hash).alias(name) for name in order_by]
    )
    return sampled.agg(F.sort_array(F.collect_list(F.struct(*order_by))))


def _with_positions(
    bucketed: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based position within its group and the group's row count."""
    running_window = Window.partitionBy(*by).orderBy(_BUCKET)
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # One row per bucket, so the shuffle partition count bounds the window and broadcast sizes.
    offsets = (
        bucketed.groupBy(*by, _BUCKET)
        .count()
        .select(
            *by,
            _BUCKET,
            (F.sum("count").over(running_window) - F.col("count")).alias(_ROW_OFFSET),
            F.sum("count").over(unbounded_window).alias(_TOTAL_ROWS),
        )
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy(*by, _BUCKET).orderBy(*order_by)
    )
    with_offsets = join_null_safe(
        bucketed.withColumn(_POSITION, bucket_row_number),
        F.broadcast(offsets),
        [*by, _BUCKET],
        "left",
    )
    return with_offsets.withColumn(_POSITION, F.col(_ROW_OFFSET) + F.col(_POSITION))
