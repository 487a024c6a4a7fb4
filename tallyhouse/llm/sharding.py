"""K-d tree sharding that balances shards by byte size and co-locates similar documents.

Each leaf is a shard. Each node is split on its widest metadata dimension at the byte-weighted
median, and all nodes of a level are split together. The exact median is found by refining a
histogram until one row remains, so no node is ever sorted or collected, and only one row per node
is sent to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tallyhouse.llm.frames import checkpoint_and_clean_shuffle
from tallyhouse.operators.sizing import shuffle_partitions

# Cap the size of the tree because it is broadcast.
MAX_SHARDS = 2**20

_BINS = 4096
_BUCKETS_PER_PARTITION = 16
_MAX_MAGNITUDE = 1e300


def assign_kd_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    size_col: str = "size",
    id_col: str = "doc_id",
) -> DataFrame:
    """Add or replace a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    ``df`` is a narrow metadata table with each document's size in ``size_col``. Nodes are split
    until the leaves reach ``target_bytes``, or an equal share of the bytes if the number of
    ``shards`` is given instead. Each split is within half a row of its target. A node with an odd
    number of leaves is split proportionally rather than in half.

    Numeric, date and timestamp values are log-scaled, preserving order, with null and NaN treated
    as 0. Values of other types, including nulls, are hashed, which only co-locates equal values.
    Widths are normalized by each dimension's full range, and the first dimension wins a tie. Ties
    at the median are broken by a hash of ``id_col``, so a skewed value spreads over several shards
    while duplicate rows share one. A null or negative size counts as 0. Empty input returns an
    empty result.
    """
    if (target_bytes is None) == (shards is None):
        raise ValueError("give either target_bytes or shards")
    points = df.select(
        F.struct("*").alias("row"),
        F.greatest(F.col(size_col).cast("bigint"), F.lit(0)).alias("weight"),
        F.array(*[_coordinate(df, col_name) for col_name in dimensions]).alias("point"),
        _hash_to_unit_interval(id_col).alias("tie"),
        F.lit(0).alias("shard"),
    )
    points = checkpoint_and_clean_shuffle(points, "kd-points")
    boxes = _compute_bounding_boxes(points, len(dimensions))
    if shards is None:
        shards = max(
            math.ceil(sum(box.weight for box in boxes.values()) / target_bytes), 1
        )
    if not 0 < shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must lie between 1 and {MAX_SHARDS}")

    # A node's ID is the index of its first leaf; leaf_counts holds its final number of leaves.
    root, leaf_counts = boxes.get(0), {0: shards}
    while internal_nodes := [node for node in boxes if leaf_counts[node] > 1]:
        splits = [
            _Split.of(node, leaf_counts[node], boxes[node], root)
            for node in internal_nodes
        ]
        while not all(split.is_found for split in splits):
            splits = _refine_splits(points, splits)
        points = checkpoint_and_clean_shuffle(
            _apply_splits(points, splits), "kd-points"
        )
        for split in splits:
            leaf_counts[split.shard + split.left_leaves] = (
                leaf_counts[split.shard] - split.left_leaves
            )
            leaf_counts[split.shard] = split.left_leaves
        boxes = (
            _compute_bounding_boxes(points, len(dimensions))
            if max(leaf_counts.values()) > 1
            else {}
        )

    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return _with_slots(points, shards).select(row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write documents to a new directory as one Parquet file per shard, sorted by slot.

    Rows with a duplicate or null ID are each written once, at the lowest (shard, slot) for that ID.
    """
    first_position = F.min(F.struct("shard", "slot")).alias("place")
    positions = assignments.groupBy("doc_id").agg(first_position)
    rows = docs.drop("shard", "slot").select(F.struct("*").alias("row"))
    join_condition = F.col("row.doc_id").eqNullSafe(F.col("doc_id"))
    assigned_docs = rows.join(positions, join_condition).select("row.*", "place.*")
    sorted_docs = assigned_docs.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


@dataclass(frozen=True)
class _BoundingBox:
    """A node's total bytes and its coordinate range on each axis."""

    weight: int
    lows: list[float]
    highs: list[float]

    def width(self, axis: int) -> float:
        return self.highs[axis] - self.lows[axis]


@dataclass(frozen=True)
class _Split:
    """State of the weighted median search for one node.

    Candidate rows have a coordinate in ``[low, high]`` and a tie-breaker in
    ``[low_tie, high_tie]``. ``within`` is their total weight, and ``before`` is the total weight
    of the rows that precede them.
    """

    shard: int
    left_leaves: int
    axis: int
    goal: float
    low: float
    high: float
    within: int
    before: int = 0
    low_tie: float = 0.0
    high_tie: float = 1.0

    @classmethod
    def of(
        cls, shard: int, num_leaves: int, box: _BoundingBox, root: _BoundingBox
    ) -> _Split:
        axis = max(
            range(len(box.lows)),
            key=lambda axis: box.width(axis) / (root.width(axis) or 1),
        )
        target_weight = box.weight * (num_leaves // 2) / num_leaves
        return cls(
            shard,
            num_leaves // 2,
            axis,
            target_weight,
            box.lows[axis],
            box.highs[axis],
            box.weight,
        )

    @property
    def is_found(self) -> bool:
        return self.low == self.high and self.low_tie == self.high_tie


def _coordinate(df: DataFrame, col_name: str) -> Column:
    data_type = df.schema[col_name].dataType
    value = F.col(col_name)
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        value = value.cast("timestamp")
    elif not isinstance(data_type, NumericType):
        return _hash_to_unit_interval(col_name)
    numeric_value = F.zeroifnull(F.nanvl(value.cast("double"), F.lit(0.0)))
    return F.signum(numeric_value) * F.log1p(
        F.least(F.abs(numeric_value), F.lit(_MAX_MAGNITUDE))
    )


def _hash_to_unit_interval(col_name: str) -> Column:
    """Hash a column deterministically to a value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(col_name), 11) / float(2**53)


def _compute_bounding_boxes(
    points: DataFrame, num_dimensions: int
) -> dict[int, _BoundingBox]:
    coordinates = [F.col("point")[axis] for axis in range(num_dimensions)]
    lows = F.array(*map(F.min, coordinates))
    highs = F.array(*map(F.max, coordinates))
    boxes = points.groupBy("shard").agg(F.sum("weight"), lows, highs)
    return {shard: _BoundingBox(*box) for shard, *box in boxes.collect()}


def _with_splits(points: DataFrame, splits: list[_Split], how: str) -> DataFrame:
    """Join each row to its node's split and add its coordinate on the split axis as ``value``."""
    splits_df = points.sparkSession.createDataFrame(
        pa.Table.from_pylist(list(map(asdict, splits)))
    )
    return points.join(F.broadcast(splits_df), "shard", how).withColumn(
        "value", F.get("point", "axis")
    )


def _refine_splits(points: DataFrame, splits: list[_Split]) -> list[_Split]:
    """Narrow each search to the first histogram bin whose cumulative weight reaches the target."""
    in_range = F.expr("value BETWEEN low AND high AND tie BETWEEN low_tie AND high_tie")
    normalized_value = F.expr("try_divide(value - low, high - low)")
    normalized_tie = F.expr("try_divide(tie - low_tie, high_tie - low_tie)")
    bin_index = F.floor(
        F.coalesce(normalized_value, normalized_tie, F.lit(0)) * _BINS
    ).alias("bin")
    cumulative_weight = F.sum("within").over(Window.partitionBy("shard").orderBy("bin"))
    bin_stats = F.struct("low", "high", "low_tie", "high_tie", "before", "within")
    median_bins = (
        _with_splits(points, splits, "inner")
        .filter(in_range)
        .groupBy("shard", "goal", "before", bin_index)
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.min("tie").alias("low_tie"),
            F.max("tie").alias("high_tie"),
            F.sum("weight").alias("within"),
        )
        .withColumn("before", F.col("before") + cumulative_weight - F.col("within"))
        .filter("before + within >= goal")
        .groupBy("shard")
        .agg(F.min_by(bin_stats, "bin"))
    )
    bins_by_shard = dict(median_bins.collect())
    return [replace(split, **bins_by_shard[split.shard].asDict()) for split in splits]


def _apply_splits(points: DataFrame, splits: list[_Split]) -> DataFrame:
    """Move rows above each median to the right child, and the median if that improves balance."""
    sort_key = F.array("value", "tie")
    median = F.array("low", "low_tie")
    in_right_child = (sort_key > median) | (
        (sort_key == median) & F.expr("before + within / 2 > goal")
    )
    shard = F.col("shard") + F.zeroifnull(F.when(in_right_child, F.col("left_leaves")))
    reassigned = _with_splits(points, splits, "left").withColumn(
        "shard", shard.cast("int")
    )
    return reassigned.select(*points.columns)


def _with_slots(points: DataFrame, shards: int) -> DataFrame:
    """Number each shard's rows in hashed ID order, bucketing them to increase parallelism."""
    num_buckets = math.ceil(
        _BUCKETS_PER_PARTITION * shuffle_partitions(points.sparkSession) / shards
    )
    bucketed = points.withColumn("bucket", F.floor(F.col("tie") * num_buckets))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("bucket")
    ) - F.col("count")
    offsets = (
        bucketed.groupBy("shard", "bucket").count().withColumn("earlier", bucket_offset)
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "bucket").orderBy("tie", "point")
    )
    numbered = bucketed.withColumn("slot", row_number - 1)
    # There is one offset per bucket, so the shard and shuffle partition counts bound the broadcast.
    with_offsets = numbered.join(F.broadcast(offsets), ["shard", "bucket"])
    return with_offsets.withColumn("slot", F.col("earlier") + F.col("slot"))
