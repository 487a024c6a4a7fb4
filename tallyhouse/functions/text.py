"""Column expressions for row hashing and display formatting."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.money import rounded_quotient


def hash_columns(columns: Sequence[str]) -> Column:
    """Return the SHA-256 hex digest of the ``|``-joined columns, with nulls as empty strings.

    Backslashes and pipes within values are escaped, so that moving text between adjacent columns
    changes the hash.
    """
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns]
    escaped = [F.regexp_replace(value, r"([\\|])", r"\\$1") for value in values]
    return F.sha2(F.concat_ws("|", *escaped), 256)


def currency_text(amount: Column) -> Column:
    """Format an amount as ``$1,234.50`` or ``-$1,234.50``, with ties rounded away from zero."""
    rounded = F.round(amount, 2)
    return F.concat(
        _minus_sign(rounded), F.lit("$"), F.format_number(F.abs(rounded), 2)
    )


def percent_text(numerator: Column, denominator: Column) -> Column:
    """Format a ratio of decimals as ``31.4%``, rounded once; ``0.0%`` if the denominator is 0."""
    per_mille = F.when(
        denominator != 0, rounded_quotient(numerator * 1000, denominator)
    )
    percent = per_mille.otherwise(0) * Decimal("0.1")
    return F.concat(percent.cast("string"), F.lit("%"))


def count_text(count: Column) -> Column:
    """Format an integer with thousands separators, as in ``12,345``."""
    return F.format_number(count, 0)


def _minus_sign(amount: Column) -> Column:
    return F.when(amount < 0, "-").otherwise("")
