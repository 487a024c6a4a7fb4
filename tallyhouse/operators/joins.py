"""Many-to-one joins with size-based broadcasting and skew handling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import skew
from tallyhouse.operators.sizing import (
    fits_broadcast,
    fixed_partitions,
    explicit_partitions,
    repartition_if_needed,
)

_FOUND = "_found"
_PARTITION = "_partition"


@dataclass(frozen=True)
class LookupChain:
    """A chain of joins from one large table to lookup tables that have one row per key.

    A lookup table is broadcast if its estimated size allows. Otherwise a shuffle join is used,
    with hot keys salted. Hot keys are sampled from ``origin``, the chain's base table, so that
    detecting them never recomputes an earlier join. The shuffle partition count scales with
    ``origin``, which bounds the amount of data each task sorts.
    """

    rows: DataFrame
    origin: DataFrame
    row_id: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, *row_id: str, origin: DataFrame | None = None
    ) -> LookupChain:
        """Start a chain. ``row_id`` distinguishes rows that share a key and is used for salting."""
        return cls(df, df if origin is None else origin, row_id)

    def inner(self, lookup: DataFrame, *key: str) -> LookupChain:
        """Inner join the lookup table, dropping unmatched rows."""
        return self._join(lookup, key, "inner")

    def left(self, lookup: DataFrame, *key: str) -> LookupChain:
        """Left join the lookup table, leaving its columns null for unmatched rows."""
        return self._join(lookup, key, "left")

    def left_distinct(self, lookup: DataFrame, *key: str) -> LookupChain:
        """Like ``left``, but drop exact duplicates from both sides.

        Deduplication reuses the join's shuffle. That shuffle partitions on the first key column
        only, so rows that share it are adjacent in the output and compress well in a later shuffle.
        """
        if fits_broadcast(lookup, beside=self.origin):
            return replace(self, rows=self.rows.distinct()).left(
                lookup.distinct(), *key
            )
        # Each task buffers its rows twice for deduplication and once more for sorting.
        num_partitions = max(
            fixed_partitions(side, times_held=3) for side in (self.origin, lookup)
        )
        shuffle_key = [key[0]]
        df, lookup = _deduplicate_if_skewed(
            self.rows, self.origin, self.row_id
        ), _deduplicate_if_skewed(lookup, lookup, shuffle_key)
        if salt_buckets := skew.hot_keys(self.origin, shuffle_key):
            df, lookup = skew.salt_hot_keys(
                df, lookup, shuffle_key, salt_buckets, self.row_id
            )
            shuffle_key = [*shuffle_key, skew.SALT]
        key_hash = F.xxhash64(
            *[F.col(name).try_cast(df.schema[name].dataType) for name in shuffle_key]
        )

        def repartition_and_deduplicate(side: DataFrame) -> DataFrame:
            with_partition_id = side.withColumn(
                _PARTITION, F.pmod(key_hash, F.lit(num_partitions)).cast("int")
            )
            return with_partition_id.repartitionById(
                num_partitions, _PARTITION
            ).distinct()

        joined = repartition_and_deduplicate(df).join(
            repartition_and_deduplicate(lookup),
            [_PARTITION, *shuffle_key, *key[1:]],
            "left",
        )
        return replace(self, rows=joined.drop(_PARTITION, skew.SALT))

    def existing(self, lookup: DataFrame, *key: str) -> LookupChain:
        """Keep rows whose key exists in ``lookup`` (a semi join). Lookup keys need not be unique."""
        lookup_keys = lookup.select(*key)
        if fits_broadcast(lookup_keys, beside=self.origin):
            return self._join(lookup_keys, key, "left_semi")
        # Spark would push a semi join below earlier joins, where its shuffle cannot be reused.
        return self._join(lookup_keys.distinct(), key, "inner")

    def flag(self, lookup: DataFrame, *key: str, name: str) -> LookupChain:
        """Add a boolean column ``name`` indicating whether the row has a match in ``lookup``."""
        flagged = self.left(lookup.select(*key, F.lit(True).alias(name)), *key)
        return replace(self, rows=flagged.rows.withColumn(name, F.isnotnull(name)))

    def or_default(
        self, lookup: DataFrame, *key: str, default: Mapping[str, object]
    ) -> LookupChain:
        """Like ``left``, but use the default member's values for null or unmatched keys."""
        joined = self.left(lookup.withColumn(_FOUND, F.lit(True)), *key).rows
        is_matched = F.col(_FOUND)
        filled_cols = {
            name: F.when(is_matched, F.col(name)).otherwise(F.lit(value))
            for name, value in default.items()
            if name in lookup.columns
        }
        return replace(self, rows=joined.withColumns(filled_cols).drop(_FOUND))

    def as_of(self, versions: DataFrame, *key: str, day: Column) -> LookupChain:
        """Join the version valid on ``day``, with ``valid_from`` and ``valid_to`` both inclusive.

        Spark plans this as an equi-join on the key with the interval as a residual condition.
        """
        bounds = {"valid_from": "_valid_from", "valid_to": "_valid_to"}
        joined = self.inner(versions.withColumnsRenamed(bounds), *key).rows
        valid_df = joined.filter(day.between(*map(F.col, bounds.values())))
        return replace(self, rows=valid_df.drop(*bounds.values()))

    def _join(self, lookup: DataFrame, key: Sequence[str], how: str) -> LookupChain:
        if fits_broadcast(lookup, beside=self.origin):
            return replace(
                self, rows=self.rows.join(F.broadcast(lookup), list(key), how)
            )
        df = self.rows
        num_partitions = explicit_partitions(self.origin)
        if not fits_broadcast(self.origin) and (
            salt_buckets := skew.hot_keys(self.origin, key)
        ):
            df, lookup = skew.salt_hot_keys(df, lookup, key, salt_buckets, self.row_id)
            key = [*key, skew.SALT]
        joined = repartition_if_needed(df, num_partitions, *key).join(
            repartition_if_needed(lookup, num_partitions, *key), list(key), how
        )
        return replace(self, rows=joined.drop(skew.SALT))


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join two aggregates on their grouping columns using null-safe equality."""
    right_aliases = {name: f"_right_{name}" for name in key}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), join_conditions, how)
    coalesced_keys = {
        name: F.coalesce(name, alias) for name, alias in right_aliases.items()
    }
    return joined.withColumns(coalesced_keys).drop(*right_aliases.values())


def _deduplicate_if_skewed(
    df: DataFrame, origin: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Deduplicate before the join's shuffle if duplicates of one row could skew a partition."""
    return df.distinct() if skew.hot_keys(origin, key) else df
