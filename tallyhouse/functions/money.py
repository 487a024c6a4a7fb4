"""Exact arithmetic on monetary amounts, which are always decimals with a scale of 4."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"
MONEY_SUM = "decimal(38,4)"

_UNIT = Decimal("0.0001")
_UNITS_PER_ONE = 10_000


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0 or either operand is null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def share_at_least(amount: Column, share: Decimal, total: Column) -> Column:
    """Test ``amount >= share * total`` exactly.

    Spark would round the product to four decimal places before comparing, so both sides are
    multiplied by integers instead.
    """
    numerator, denominator = share.as_integer_ratio()
    return amount * denominator >= total * numerator


def ratio_at_least(
    numerator: Column, denominator: Column, threshold: Decimal
) -> Column:
    """Test ``numerator / denominator >= threshold`` exactly; null if the denominator is 0."""
    return F.when(
        denominator > 0, share_at_least(numerator, threshold, denominator)
    ).when(denominator < 0, share_at_least(-numerator, threshold, -denominator))


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide two decimals and round once to an integer, with ties rounded away from zero.

    Spark's decimal division already rounds, so rounding its result would cause double rounding.
    """
    remainder = numerator % denominator
    quotient = (numerator - remainder) / denominator
    return (quotient + _truncated_quotient(remainder * 2, denominator)).cast(
        "decimal(32,0)"
    )


def pro_rata(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Return ``amount * weight / total_weight`` as money, rounded once, or 0 if the total is 0.

    Nearly all rows fit in 64-bit integers: truncating the quotient to five decimal places and then
    rounding to four is exact. Rows that overflow fall back to slower decimal arithmetic.
    """
    weight_units = weight * _UNITS_PER_ONE
    total_units = total_weight * _UNITS_PER_ONE

    product_in_tenths = F.try_multiply(
        (amount * (10 * _UNITS_PER_ONE)).try_cast("bigint"),
        weight_units.try_cast("bigint"),
    )
    fast_result = _truncated_quotient(
        product_in_tenths, total_units.try_cast("bigint")
    ) * (_UNIT / 10)

    product = (amount * _UNITS_PER_ONE).cast("decimal(19,0)") * weight_units.cast(
        "decimal(19,0)"
    )
    divisor = total_units.cast("decimal(36,0)")
    # Spark skips codegen for lambdas. Inlining this rare fallback would push the generated row loop
    # over the JVM's 8,000-byte limit for JIT compilation.
    fallback_result = F.transform(
        F.array(product), lambda p: rounded_quotient(p, divisor) * _UNIT
    )[0]

    share = F.coalesce(fast_result.cast(MONEY), fallback_result.cast(MONEY))
    return F.when(total_weight == 0, F.lit(0).cast(MONEY)).otherwise(share)


def bucket_lower_bound(amount: Column, width: int) -> Column:
    """Return the largest multiple of ``width`` less than or equal to ``amount``."""
    return (amount - F.pmod(amount, F.lit(width))).cast("bigint")


def _truncated_quotient(numerator: Column, denominator: Column) -> Column:
    return F.call_function("div", numerator, denominator)
