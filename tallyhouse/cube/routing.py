"""Query routing: use stored aggregates when valid, otherwise fall back to the fact table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.cube.access import apply_row_level_security
from tallyhouse.cube.evaluate import evaluate
from tallyhouse.cube.measures import Measure
from tallyhouse.cube.stored_star import StoredStar
from tallyhouse.cube.summaries import current_totals, with_stored_totals
from tallyhouse.errors import RequestError
from tallyhouse.plans.warehouse import Warehouse


class QueryResult(NamedTuple):
    """A query's result cells and their source, either ``aggregates`` or ``fact``."""

    cells: DataFrame
    answered_from: str


def route_query(
    warehouse: Warehouse,
    measures: Sequence[Measure],
    by: Sequence[str] = (),
    filters: Mapping[str, object] | None = None,
    reader: str | None = None,
    grants: DataFrame | None = None,
) -> QueryResult:
    """Evaluate measures on the latest gold load. ``filters`` are passed to ``Star.slice``.

    Stored aggregates are used only if they are up to date with that load and cover every required
    measure and attribute. If ``grants`` is given, results are restricted to the region groups
    granted to ``reader`` (default: the session user).
    """
    star = StoredStar(warehouse.gold.open()).slice(**filters or {})
    if grants is not None:
        star = apply_row_level_security(star, grants, reader)
    elif reader is not None:
        raise RequestError(f"there are no grants to look up reader '{reader}' in")

    summaries = warehouse.summaries.open()
    totals = current_totals(star, summaries)
    base_measures = [agg for measure in measures for agg in measure.aggregates()]
    if totals and totals.holds([*by, *star.filtered], base_measures):
        return QueryResult(
            evaluate(with_stored_totals(star, summaries), measures, by), "aggregates"
        )
    return QueryResult(evaluate(star, measures, by), "fact")
