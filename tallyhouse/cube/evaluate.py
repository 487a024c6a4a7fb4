"""Entry point for evaluating cube queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cube.aggregate import aggregate
from tallyhouse.cube.measures import (
    REVENUE,
    DistinctCount,
    Measure,
    MemberTotal,
    OverTime,
    Total,
)
from tallyhouse.cube.model import DATE, Hierarchy
from tallyhouse.cube.star import Star
from tallyhouse.cube.timeline import over_time
from tallyhouse.errors import RequestError
from tallyhouse.operators.joins import join_null_safe


def evaluate(
    star: Star,
    measures: Sequence[Measure] = (REVENUE,),
    by: Sequence[str] = (),
    subtotals: Sequence[Hierarchy] = (),
    empty_periods: bool = True,
) -> DataFrame:
    """Compute measures grouped by the ``by`` attributes, with the star's filters applied.

    Each hierarchy in ``subtotals`` adds its attributes, rows for each of its levels, and a
    ``<name>_level`` column; multiple hierarchies produce every combination of levels. Cells
    without facts appear only where a measure is still defined: time measures fill in empty
    periods, and a member total grouped by its own dimension includes members with no sales. If
    ``empty_periods`` is false, time measures return only periods where some measure has a value.
    """
    levels = [level for hierarchy in subtotals for level in hierarchy.levels]
    base_measures = list(
        dict.fromkeys(agg for measure in measures for agg in measure.aggregates())
    )
    _require_unique_names([*by, *levels, *(agg.name for agg in base_measures)])
    totals, counts, time_measures, member_totals = (
        [agg for agg in base_measures if isinstance(agg, measure_type)]
        for measure_type in (Total, DistinctCount, OverTime, MemberTotal)
    )
    if subtotals and member_totals:
        raise RequestError("member totals are evaluated at one grain at a time")

    if time_measures:
        evaluate_fn = partial(
            over_time, star, totals, time_measures, empty_periods=empty_periods
        )
        cells = _evaluate_date_hierarchies(evaluate_fn, by, subtotals)
        if counts:
            join_keys = [
                *by,
                *levels,
                *(hierarchy.level_column for hierarchy in subtotals),
            ]
            cells = _join_measures(
                cells, aggregate(star, [], counts, by, subtotals), join_keys, "left"
            )
    else:
        cells = aggregate(
            star, totals if totals or counts else [REVENUE], counts, by, subtotals
        )
    for measure in member_totals:
        cells = _with_member_total(cells, star, measure, by)

    return cells.select(
        *(hierarchy.level_column for hierarchy in subtotals),
        *by,
        *levels,
        *(measure.value().alias(measure.name) for measure in measures),
    )


def rollup(star: Star, hierarchy: Hierarchy, measures: Sequence[Measure]) -> DataFrame:
    """Compute measures at every level of a hierarchy. ``level_no`` 0 is the grand total."""
    cells = evaluate(star, measures, subtotals=[hierarchy])
    return cells.withColumnRenamed(hierarchy.level_column, "level_no")


def _evaluate_date_hierarchies(
    evaluate_fn: Callable[..., DataFrame],
    by: Sequence[str],
    subtotals: Sequence[Hierarchy],
) -> DataFrame:
    """Evaluate each date level separately, as each has its own periods, and union the results."""
    date_hierarchy = next((h for h in subtotals if DATE.among(h.levels)), None)
    if date_hierarchy is None:
        return evaluate_fn(by, subtotals)

    def evaluate_level(depth: int) -> DataFrame:
        remaining = [h for h in subtotals if h is not date_hierarchy]
        cells = _evaluate_date_hierarchies(
            evaluate_fn, [*by, *date_hierarchy.levels[:depth]], remaining
        )
        return cells.withColumn(date_hierarchy.level_column, F.lit(depth))

    level_dfs = map(evaluate_level, range(len(date_hierarchy.levels) + 1))
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), level_dfs
    )


def _with_member_total(
    cells: DataFrame, star: Star, measure: MemberTotal, by: Sequence[str]
) -> DataFrame:
    dim_cols = measure.dimension.among(by)
    members = star.members(
        measure.dimension, *dict.fromkeys([*dim_cols, measure.attribute])
    )
    totals_df = members.groupBy(*dim_cols).agg(
        F.sum(measure.attribute).alias(measure.name)
    )
    return _join_measures(
        cells, totals_df, dim_cols, "right" if len(dim_cols) == len(by) else "left"
    )


def _join_measures(
    cells: DataFrame, measures_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    if join_keys:
        return join_null_safe(cells, measures_df, join_keys, how)
    return cells.withColumns(
        {name: measures_df.select(name).scalar() for name in measures_df.columns}
    )


def _require_unique_names(names: Sequence[str]) -> None:
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise RequestError(
            f"name(s) {duplicates} stand for more than one attribute or measure"
        )
