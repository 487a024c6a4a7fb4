"""Lossless packing of money columns into 64-bit values for cheaper shuffles.

Spark stores a decimal of up to 18 digits as a long, and a wider one as a padded byte array that
is slow to read and compresses poorly. The rare amounts that need all 19 digits are stored in a
string overflow column.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import MONEY

_OVERFLOW = "_overflow_"


def pack_money_columns(df: DataFrame, but: Collection[str] = ()) -> DataFrame:
    """Encode each money column not in ``but`` as ``decimal(18,4)`` plus an overflow column."""
    packed_cols = {}
    for name, dtype in df.dtypes:
        if dtype == MONEY and name not in but:
            cast_expr = f"try_cast(`{name}` AS decimal(18,4))"
            packed_cols[name] = F.expr(cast_expr)
            packed_cols[f"{_OVERFLOW}{name}"] = F.expr(
                f"if({cast_expr} IS NULL, string(`{name}`), NULL)"
            )
    return df.withColumns(packed_cols)


def unpack_money_columns(df: DataFrame) -> DataFrame:
    """Restore the money columns encoded by ``pack_money_columns``."""
    overflow_cols = {
        c.removeprefix(_OVERFLOW): c for c in df.columns if c.startswith(_OVERFLOW)
    }
    unpacked_cols = {
        name: F.expr(
            f"coalesce(CAST(`{name}` AS {MONEY}), CAST(`{overflow_col}` AS {MONEY}))"
        )
        for name, overflow_col in overflow_cols.items()
    }
    return df.withColumns(unpacked_cols).drop(*overflow_cols.values())
