"""Pro rata allocation of parent amounts to line items."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import pro_rata
from tallyhouse.operators.joins import LookupChain
from tallyhouse.operators.packing import pack_money_columns, unpack_money_columns
from tallyhouse.operators.sizing import explicit_partitions, repartition_if_needed

_TOTAL_WEIGHT = "_total_weight"


def allocate_pro_rata(
    lines: DataFrame,
    parents: DataFrame,
    *,
    key: str,
    line_id: str,
    weight: str,
    shares: Mapping[str, str],
) -> DataFrame:
    """Join each line to its parent and allocate the parent's amounts in proportion to ``weight``.

    ``shares`` maps each output column to the parent amount column to allocate. Each share is
    rounded independently and remainders are not redistributed. Lines without a parent are dropped.

    Weights are summed with an aggregation rather than a window to avoid skew: a parent with a
    huge number of lines is never processed by a single task.
    """
    totals = lines.groupBy(key).agg(F.sum(weight).alias(_TOTAL_WEIGHT))
    num_partitions = explicit_partitions(lines)
    packed_lines = pack_money_columns(lines, but=[key, line_id])
    packed_parents = pack_money_columns(parents, but=[key])
    parents_with_totals = repartition_if_needed(
        packed_parents, num_partitions, key
    ).join(repartition_if_needed(totals, num_partitions, key), key)
    joined = unpack_money_columns(
        LookupChain.of(packed_lines, line_id, origin=lines)
        .inner(parents_with_totals, key)
        .rows
    )
    allocations = {
        share_col: pro_rata(F.col(amount_col), F.col(weight), F.col(_TOTAL_WEIGHT))
        for share_col, amount_col in shares.items()
    }
    return joined.withColumns(allocations).drop(_TOTAL_WEIGHT)
