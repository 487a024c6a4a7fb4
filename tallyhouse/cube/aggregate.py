"""Totals and exact distinct counts at one grain or at every level of several hierarchies.

By default, Spark expands every order line once per grouping set and distinct count. This module
rewrites the order count as a sum and pre-aggregates the lines to the finest grain, so grouping
sets only expand a small aggregate.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cube.measures import DistinctCount, Total
from tallyhouse.cube.model import ORDER_ID, PRODUCT, Hierarchy, varies_within_order
from tallyhouse.cube.star import Star
from tallyhouse.operators.reshape import sum_by


def aggregate(
    star: Star,
    totals: Sequence[Total],
    counts: Sequence[DistinctCount],
    by: Sequence[str],
    hierarchies: Sequence[Hierarchy] = (),
) -> DataFrame:
    """Aggregate facts to one row per non-empty cell, with a level column for each hierarchy."""
    group_cols = [
        *by,
        *(level for hierarchy in hierarchies for level in hierarchy.levels),
    ]
    grain = _with_distinct_count_columns(group_cols, counts)
    if not counts and not hierarchies:
        return star.totals(grain, totals)

    sum_cols = [total.name for total in totals]
    agg_exprs = {name: F.sum(name) for name in sum_cols}
    agg_exprs |= {count.name: F.count_distinct(*count.attributes) for count in counts}
    agg_exprs |= {
        hierarchy.level_column: _level(hierarchy) for hierarchy in hierarchies
    }

    order_counts = [count for count in counts if count.attributes == (ORDER_ID,)]
    line_hierarchies = [
        h for h in hierarchies if any(map(varies_within_order, h.levels))
    ]
    if order_counts and _is_order_count_additive(group_cols, grain, line_hierarchies):
        df, flag_cols = _add_order_count_flags(
            star, totals, grain, by, *line_hierarchies
        )
        level = _level(*line_hierarchies) if line_hierarchies else F.lit(0)
        order_count_expr = F.get(F.array(*map(F.sum, flag_cols)), level)
        agg_exprs |= {count.name: order_count_expr for count in order_counts}
        if hierarchies:
            other_counts = [count for count in counts if count not in order_counts]
            df = sum_by(
                df,
                _with_distinct_count_columns(group_cols, other_counts),
                [*sum_cols, *flag_cols],
            )
    else:
        df = star.totals(grain, totals)

    grouped = (
        df.groupingSets(_build_grouping_sets(by, hierarchies), *group_cols)
        if hierarchies
        else df.groupBy(*by)
    )
    return grouped.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])


def _with_distinct_count_columns(
    group_cols: Sequence[str], counts: Iterable[DistinctCount]
) -> list[str]:
    return list(
        dict.fromkeys(chain(group_cols, *(count.attributes for count in counts)))
    )


def _is_order_count_additive(
    group_cols: Sequence[str],
    grain: Sequence[str],
    line_hierarchies: Sequence[Hierarchy],
) -> bool:
    """Return whether the distinct order count can be rewritten as a sum.

    Every line-level column in the grain must be a product attribute in ``group_cols``, and at
    most one hierarchy may vary within an order.
    """
    line_level_cols = [name for name in grain if varies_within_order(name)]
    return len(line_hierarchies) <= 1 and line_level_cols == PRODUCT.among(group_cols)


def _add_order_count_flags(
    star: Star,
    totals: Sequence[Total],
    grain: Sequence[str],
    by: Sequence[str],
    line_hierarchy: Hierarchy | None = None,
) -> tuple[DataFrame, list[str]]:
    """Return rows with a 0/1 flag per level that sums to its order count, and the flag names.

    An order has one day, customer, territory and rep, so those dimensions need one flag per order.
    An order can span several members of a product hierarchy, so each level flags only the first
    row per order and member. If order keys are skewed, the lines are pre-aggregated by product,
    which bounds each window partition by the number of products.
    """
    if line_hierarchy is None:
        return star.totals(grain, totals).withColumn("_orders", F.lit(1)), ["_orders"]

    if star.has_huge_orders():
        df = star.totals(grain, totals)
    else:
        df = star.line_amounts(grain, totals)
    window = Window.partitionBy(ORDER_ID, *PRODUCT.among(by)).orderBy(
        *line_hierarchy.levels
    )
    is_first_row = [F.row_number().over(window) == 1]
    for level in line_hierarchy.levels:
        is_first_row.append(
            is_first_row[-1] | ~F.col(level).eqNullSafe(F.lag(level).over(window))
        )
    flags = {
        f"_orders_{depth}": flag.cast("int") for depth, flag in enumerate(is_first_row)
    }
    return df.withColumns(flags), list(flags)


def _build_grouping_sets(
    by: Sequence[str], hierarchies: Sequence[Hierarchy]
) -> list[list[str]]:
    prefixes = [
        [hierarchy.levels[:depth] for depth in range(len(hierarchy.levels) + 1)]
        for hierarchy in hierarchies
    ]
    return [[*by, *chain(*combination)] for combination in product(*prefixes)]


def _level(hierarchy: Hierarchy) -> Column:
    grouping_terms = " - ".join(f"grouping({level})" for level in hierarchy.levels)
    return F.expr(f"{len(hierarchy.levels)} - {grouping_terms}")
