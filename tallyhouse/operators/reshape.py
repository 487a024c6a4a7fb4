"""Per-key deduplication and sums using map-side aggregation, and labelled unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], sequence_col: str) -> DataFrame:
    """Return the row with the highest ``sequence_col`` for each key."""
    value_cols = [name for name in df.columns if name not in key]
    latest = F.max_by(F.struct(*value_cols), sequence_col).alias("_latest")
    return df.groupBy(*key).agg(latest).select(*key, "_latest.*")


def sum_by(df: DataFrame, key: Sequence[str], amount_cols: Sequence[str]) -> DataFrame:
    """Group by ``key`` and sum each of ``amount_cols``, preserving the column names."""
    if not amount_cols:
        return df.select(*key).distinct()
    return df.groupBy(*key).agg(*[F.sum(name).alias(name) for name in amount_cols])


def union_with_label(
    label_col: str, dfs_by_label: Mapping[object, DataFrame]
) -> DataFrame:
    """Union DataFrames with the same schema, adding each one's label as the first column."""
    labelled_dfs = [
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
