"""Data quality checks for the database constraints that Parquet cannot enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.errors import ConstraintError
from tallyhouse.operators.reshape import union_with_label


@dataclass(frozen=True)
class ConstraintCheck:
    """A DataFrame that must be unique on ``key`` and have no nulls in ``required`` columns."""

    rows: DataFrame
    table_name: str
    key: Sequence[str]
    required: Sequence[str] = ()
    partition_by: str | None = None


def validate_constraints(
    df: DataFrame, table_name: str, key: Sequence[str], required: Sequence[str] = ()
) -> int:
    """Return the row count, or raise ``ConstraintError`` on a not-null or uniqueness violation."""
    return validate_all_constraints([ConstraintCheck(df, table_name, key, required)])[0]


def validate_all_constraints(checks: Sequence[ConstraintCheck]) -> list[int]:
    """Return each check's row count, or raise ``ConstraintError`` for the first that fails.

    Valid data is the common case, so all checks are screened in one query with a single shuffle.
    Exact violation counts are computed only for the checks it flags.
    """
    markers = {
        check_no: reduce(
            DataFrame.union, _null_markers(check), _key_bits(check.rows, check.key)
        )
        for check_no, check in enumerate(checks)
    }
    blocks = _aggregate_key_bitmaps(union_with_label("check_no", markers), "check_no")
    results = (
        blocks.groupBy("check_no").agg(F.sum("rows"), F.bool_or("suspect")).collect()
    )
    row_counts = [0] * len(checks)
    for check_no, row_count, is_suspect in sorted(results):
        row_counts[check_no] = row_count
        if is_suspect:
            _raise_violation(checks[check_no])
    return row_counts


def validate_max_lengths(
    df: DataFrame, table_name: str, max_lengths: Mapping[str, int]
) -> None:
    """Raise ``ConstraintError`` if a string exceeds its column's declared maximum length."""
    if not max_lengths:
        return
    if (
        failed_rule := column_report(df, (), max_lengths)
        .filter("violations > 0")
        .first()
    ):
        raise ConstraintError(
            table_name, f"length {failed_rule.column_name}", failed_rule.violations
        )


def key_report(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row with the row, key and duplicate key counts and the smallest duplicate id.

    A cheaper bitmap check runs eagerly first. The full shuffle by key is only needed if that
    check finds a possible duplicate.
    """
    if _aggregate_key_bitmaps(_key_bits(df, key)).filter("suspect").isEmpty():
        key_counts = df.selectExpr(*key, "1L AS copies")
    else:
        key_counts = df.groupBy(*key).agg(F.count("*").alias("copies"))
    return key_counts.selectExpr(
        "coalesce(sum(copies), 0) AS row_count",
        "count(*) AS key_count",
        "count_if(copies > 1) AS repeated_keys",
        "coalesce(max(copies), 0) AS max_copies",
        f"min(`{key[0]}`) FILTER (WHERE copies > 1) AS first_repeated_id",
        "count_if(copies > 1) = 0 AS passed",
    )


def column_report(
    df: DataFrame, required: Sequence[str], max_lengths: Mapping[str, int]
) -> DataFrame:
    """Count violations in a single scan and return one row per rule. Lengths are in code points."""

    def build_rule(column, rule_name, is_violation, observed_max_length):
        return F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule_name).alias("rule_name"),
            F.count("*").alias("checked_rows"),
            F.count_if(is_violation).alias("violations"),
            observed_max_length.cast("int").alias("max_length"),
        )

    rules = [
        build_rule(column, "required", F.isnull(column), F.lit(None))
        for column in required
    ]
    rules += [
        build_rule(column, "length", F.length(column) > limit, F.max(F.length(column)))
        for column, limit in max_lengths.items()
    ]
    return df.agg(F.array(*rules).alias("rules")).select(F.inline("rules"))


def version_report(versions: DataFrame, key: str) -> DataFrame:
    """Return one row counting keys with multiple current versions or overlapping validity ranges.

    Either violation would fan out fact rows joined to the dimension. Versions are pre-aggregated
    by ``valid_from``, so the window sees at most one row per day even for a heavily duplicated key.
    """
    is_non_empty = "valid_from <= valid_to"
    by_start_date = versions.groupBy(key, "valid_from").agg(
        F.expr("count(*) AS versions"),
        F.expr("count_if(is_current) AS current"),
        F.expr(f"count_if({is_non_empty}) AS holding"),
        F.expr(f"max(valid_to) FILTER (WHERE {is_non_empty}) AS last_day"),
    )
    key_window = Window.partitionBy(key).orderBy("valid_from")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    key_stats = (
        by_start_date.withColumn("held_until", F.max("last_day").over(preceding_window))
        .groupBy(key)
        .agg(
            F.expr("sum(versions) AS versions"),
            F.expr("sum(versions - holding) AS empty"),
            F.expr("sum(current) > 1 AS multi_current"),
            F.expr(
                "bool_or(holding > 1 OR holding = 1 AND valid_from <= held_until) AS overlap"
            ),
        )
    )
    return key_stats.selectExpr(
        "count(*) AS natural_keys",
        "coalesce(sum(versions), 0) AS versions",
        "count_if(multi_current) AS multi_current_keys",
        "count_if(overlap) AS overlap_keys",
        "coalesce(sum(empty), 0) AS empty_versions",
        "count_if(multi_current OR overlap) = 0 AS passed",
    )


def _raise_violation(check: ConstraintCheck) -> None:
    if check.required:
        null_counts = check.rows.agg(
            *[F.count_if(F.isnull(name)) for name in check.required]
        ).first()
        for name, count in zip(check.required, null_counts, strict=True):
            if count:
                raise ConstraintError(check.table_name, f"required {name}", count)
    if (
        duplicate_key_count := check.rows.groupBy(*check.key)
        .count()
        .filter("count > 1")
        .count()
    ):
        raise ConstraintError(
            check.table_name, f"unique {', '.join(check.key)}", duplicate_key_count
        )


def _key_bits(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Encode each key as one ``bit`` of a bitmap ``block`` shared by 64 consecutive integer ids."""
    leading_key, *other_keys = key
    block, bit = F.col(leading_key), "1L"
    if isinstance(df.schema[leading_key].dataType, IntegralType):
        block = F.shiftright(leading_key, 6)
        bit = f"shiftleft(1L, int(`{leading_key}` & 63))"
    return df.select(
        F.xxhash64(block, *other_keys).alias("block"), F.expr(bit).alias("bit")
    )


def _aggregate_key_bitmaps(markers: DataFrame, *group_cols: str) -> DataFrame:
    """Count the ``rows`` per block and flag it as ``suspect`` if it has fewer set bits than rows.

    A duplicate key always triggers the flag. For dense, database-generated ids, only 1/64 of the
    rows are shuffled.
    """
    row_count = F.count("*").alias("rows")
    key_count = F.bit_count(F.bit_or("bit")).alias("keys")
    blocks = markers.groupBy(*group_cols, "block").agg(row_count, key_count)
    return blocks.selectExpr(*group_cols, "rows", "NOT rows <=> keys AS suspect")


def _null_markers(check: ConstraintCheck) -> list[DataFrame]:
    """Return markers with no bit set for rows that have a null in a required column.

    Parquet footer statistics usually rule out such rows. Filters that reference a partition or
    ``timestamp_ntz`` column are not pushed down to Parquet, so those are checked separately.
    """
    ntz_cols = [name for name, dtype in check.rows.dtypes if dtype == "timestamp_ntz"]
    non_pushdown_cols = [
        name for name in check.required if name in (check.partition_by, *ntz_cols)
    ]
    pushdown_cols = [name for name in check.required if name not in non_pushdown_cols]
    conditions = [
        " OR ".join(f"`{name}` IS NULL" for name in names)
        for names in (pushdown_cols, non_pushdown_cols)
    ]
    return [
        check.rows.filter(is_null).selectExpr("0L", "0L")
        for is_null in conditions
        if is_null
    ]
