"""Key salting for skewed joins.

AQE splits a skewed partition only when both join sides come directly from a shuffle and nothing
downstream reuses the partitioning. Warehouse joins rarely meet those conditions, so hot keys are
detected and salted explicitly. Sampling only affects partition assignment, never the join result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.sizing import estimate_input_bytes, required_partitions

SALT = "_salt"

_KEY_HASH = "_key_hash"
_SALT_BUCKETS = "_pieces"
_SALT_BUCKETS_PER_PARTITION = 4
_SAMPLE_BYTES_PER_PARTITION = 64 * 1024
_MIN_SAMPLE_FRACTION = 1e-5
_MIN_SAMPLED_ROWS_PER_HOT_KEY = 8


def hot_keys(rows: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Detect hot keys by sampling and map each key's hash to its number of salt buckets.

    A salt bucket is a quarter of an average partition, so the result has at most four entries per
    shuffle partition, regardless of row count. Null is treated like any other key.
    """
    num_partitions = required_partitions(rows)
    total_buckets = num_partitions * _SALT_BUCKETS_PER_PARTITION
    target_fraction = (
        num_partitions
        * _SAMPLE_BYTES_PER_PARTITION
        / max(estimate_input_bytes(rows), 1)
    )
    fraction = min(1.0, max(target_fraction, _MIN_SAMPLE_FRACTION))
    top_keys = (
        rows.select(*key)
        .sample(fraction, seed=0)
        .select(F.xxhash64(*key).alias(_KEY_HASH))
        .rollup(_KEY_HASH)
        .count()
        .orderBy(F.desc("count"))
        .limit(total_buckets + 1)
        .collect()
    )
    key_counts = dict(top_keys)
    sample_size = key_counts.pop(None, 0)
    return {
        key_hash: math.ceil(count * total_buckets / sample_size)
        for key_hash, count in key_counts.items()
        if count * total_buckets > sample_size
        and count >= _MIN_SAMPLED_ROWS_PER_HOT_KEY
    }


def salt_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_buckets: dict[int, int],
    salt_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` column to both sides of a join; it is 0 for every key that is not hot.

    A hot key's salt comes from a hash of ``salt_by`` rather than a random value, so a task retried
    after executor loss sends each row to the same partition. The ``lookup`` rows for that key are
    replicated once per salt bucket.
    """
    buckets_table = pa.table(
        {_KEY_HASH: list(salt_buckets), _SALT_BUCKETS: list(salt_buckets.values())}
    )
    buckets_df = F.broadcast(rows.sparkSession.createDataFrame(buckets_table))
    key_hash = F.xxhash64(
        *[F.col(name).try_cast(rows.schema[name].dataType) for name in key]
    )
    num_buckets = F.coalesce(F.col(_SALT_BUCKETS), F.lit(1))

    def add_salt(side, salt_expr):
        joined = side.join(buckets_df, key_hash == F.col(_KEY_HASH), "left")
        return joined.withColumn(SALT, salt_expr).drop(_KEY_HASH, _SALT_BUCKETS)

    return (
        add_salt(rows, F.pmod(F.xxhash64(*salt_by), num_buckets)),
        add_salt(lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1))),
    )
