"""Year-to-date and prior-year measures, computed at the requested grain.

Date filters are applied to the calendar, and the selected days are grouped into *periods*. A small
bridge table maps days to the periods they contribute to for each measure, so a March selection
still includes January in its year to date. Facts are joined to the bridge table once and summed
per member and period. Year-to-date measures assign each day to the first period whose year-to-date
range includes it, then take a running sum over the periods.
"""

from __future__ import annotations

from bisect import bisect_left
from calendar import monthrange
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cube.aggregate import aggregate
from tallyhouse.cube.measures import OverTime, Total
from tallyhouse.cube.model import DATE, Hierarchy
from tallyhouse.cube.star import Between, Star
from tallyhouse.operators.reshape import sum_by
from tallyhouse.sources.store import materialize

_DAY = "full_date"
_YEAR = "calendar_year"
_MONTH = "calendar_month"
_PERIOD = "_period_end"
_PERIOD_YEAR = "_period_year"
_MEASURES = "_measures"
_DAY_GRAIN_ATTRIBUTES = {"full_date", "date_key", "day_of_month"}
_MONTH_OR_COARSER_ATTRIBUTES = {
    "calendar_year",
    "calendar_quarter",
    "calendar_month",
    "month_name",
}
_YEAR_SPECIFIC_ATTRIBUTES = {"calendar_year", "full_date", "date_key"}


def over_time(
    star: Star,
    totals: Sequence[Total],
    shifted: Sequence[OverTime],
    by: Sequence[str],
    hierarchies: Sequence[Hierarchy] = (),
    empty_periods: bool = True,
) -> DataFrame:
    """Return one row per member and selected period. ``hierarchies`` must have no date attributes.

    If ``empty_periods`` is true, every member has a row for every period. Periods span the full
    years from the first fact to the last, unless a filter selects years or dates. Members are those
    with facts, or all values of an IN-list filter. If false, only rows with a non-null measure are
    returned, from anywhere in the calendar.
    """
    measures = [*(OverTime(total.name, total) for total in totals), *shifted]
    member_columns = [name for name in by if name not in DATE.attributes]
    level_columns = [name for h in hierarchies for name in (*h.levels, h.level_column)]
    group_keys = [*member_columns, *level_columns]
    measure_names = [m.name for m in measures]

    periods = _Periods.selected_in(star, DATE.among(by))
    totals_df = materialize(
        _aggregate_by_date(star, periods, measures, by, hierarchies), "dated-sums"
    )
    if empty_periods and _YEAR_SPECIFIC_ATTRIBUTES.isdisjoint(star.filtered):
        min_year, max_year = totals_df.agg(
            F.min(F.year(_DAY)), F.max(F.year(_DAY))
        ).first()
        periods = _Periods.selected_in(
            star.slice(calendar_year=Between(min_year, max_year)), periods.by
        )

    spark = totals_df.sparkSession
    # Safe to broadcast: both tables have at most a few rows per calendar day.
    bridge_df = F.broadcast(spark.createDataFrame(periods.links(measures)))
    labels_df = F.broadcast(spark.createDataFrame(periods.labels()))
    measure_exprs = [
        F.when(F.array_contains(_MEASURES, m.name), F.col(m.total.name)).alias(m.name)
        for m in measures
    ]
    contributions_df = totals_df.join(bridge_df, _DAY).select(
        *group_keys, _PERIOD, *measure_exprs
    )

    if empty_periods:
        years = F.lit(sorted({end.year for end in periods.days})).cast("array<int>")
        members_df = _get_visible_members(
            star, totals_df, member_columns, level_columns
        )
        members_df = members_df.withColumn(_PERIOD_YEAR, F.explode(years))
    else:
        members_df = contributions_df.select(
            *group_keys, F.year(_PERIOD).alias(_PERIOD_YEAR)
        ).distinct()
    spine_df = members_df.join(
        labels_df, F.col(_PERIOD_YEAR) == F.year(_PERIOD)
    ).select(*group_keys, _PERIOD)
    result_df = sum_by(
        contributions_df.unionByName(spine_df, allowMissingColumns=True),
        [*group_keys, _PERIOD],
        measure_names,
    )

    ytd_window = Window.partitionBy(*group_keys, F.year(_PERIOD)).orderBy(_PERIOD)
    running_totals = {
        m.name: F.sum(m.name).over(ytd_window) for m in measures if m.to_date
    }
    result_df = (
        result_df.withColumns(running_totals).join(labels_df, _PERIOD).drop(_PERIOD)
    )
    return (
        result_df
        if empty_periods
        else result_df.dropna(how="all", subset=measure_names)
    )


@dataclass(frozen=True)
class _Periods:
    """Selected days grouped into periods by the ``by`` attributes, keyed by period end date."""

    by: Sequence[str]
    calendar: pa.Table
    days: dict[date, list[date]]

    @classmethod
    def selected_in(cls, star: Star, by: Sequence[str]) -> _Periods:
        calendar = star.members(DATE, *dict.fromkeys([_DAY, *by])).toArrow()
        days_by_period: dict[tuple, list[date]] = {}
        for row in calendar.to_pylist():
            days_by_period.setdefault(tuple(row[name] for name in by), []).append(
                row[_DAY]
            )
        return cls(by, calendar, {max(days): days for days in days_by_period.values()})

    def labels(self) -> pa.Table:
        """Return each period's attributes and end date."""
        is_period_end = [day in self.days for day in self.calendar[_DAY].to_pylist()]
        period_ends = self.calendar.filter(pa.array(is_period_end, pa.bool_()))
        return pa.table(
            {name: period_ends[name] for name in self.by} | {_PERIOD: period_ends[_DAY]}
        )

    def links(self, measures: Sequence[OverTime]) -> pa.Table:
        """Build the bridge table of (day, period) pairs and the measures each pair applies to."""
        measures_by_pair: dict[tuple[date, date], list[str]] = {}
        for measure in measures:
            for pair in self.counted_days(measure):
                measures_by_pair.setdefault(pair, []).append(measure.name)
        columns = {
            _DAY: pa.date32(),
            _PERIOD: pa.date32(),
            _MEASURES: pa.list_(pa.string()),
        }
        rows = [
            {_DAY: day, _PERIOD: end, _MEASURES: names}
            for (day, end), names in measures_by_pair.items()
        ]
        return pa.Table.from_pylist(rows, pa.schema(columns))

    def counted_days(self, measure: OverTime) -> Iterator[tuple[date, date]]:
        """Yield (day, period end) pairs. For year to date, a day maps only to its first period."""

        def get_source_dates(day: date) -> list[date]:
            return self._year_earlier(day) if measure.prior_year else [day]

        if not measure.to_date:
            for end, days in self.days.items():
                yield from (
                    (source_date, end)
                    for day in days
                    for source_date in get_source_dates(day)
                )
            return
        period_ends = sorted(self.days)
        cutoffs = [
            max(get_source_dates(end) or get_source_dates(end - timedelta(1)))
            for end in period_ends
        ]
        for cutoff in {day.year: day for day in cutoffs}.values():
            for day in (
                cutoff - timedelta(offset)
                for offset in range(cutoff.timetuple().tm_yday)
            ):
                yield day, period_ends[bisect_left(cutoffs, day)]

    def _year_earlier(self, day: date) -> list[date]:
        """Return the prior-year dates for ``day``. At day grain, February 28 and 29 map to the 28th.

        At coarser grains, February maps to the whole previous February, so a leap day is never
        dropped and the 28th is never double-counted.
        """
        year = day.year - 1
        if day.month != 2 or day.day < 28:
            return [day.replace(year=year)]
        if not _DAY_GRAIN_ATTRIBUTES.isdisjoint(self.by):
            return [date(year, 2, 28)]
        return [
            date(year, 2, day_of_month)
            for day_of_month in range(day.day, monthrange(year, 2)[1] + 1)
        ]


def _aggregate_by_date(
    star: Star,
    periods: _Periods,
    measures: Sequence[OverTime],
    by: Sequence[str],
    hierarchies: Sequence[Hierarchy],
) -> DataFrame:
    """Aggregate totals by member and date for the years that the measures need.

    Day grain is used only when required. Otherwise each month or year is keyed by its first day.
    """
    required_dates = {
        day for measure in measures for day, _ in periods.counted_days(measure)
    }
    source_star = star.without(*DATE.attributes).slice(
        calendar_year={day.year for day in required_dates}
    )
    member_columns = [name for name in by if name not in DATE.attributes]
    totals = list(dict.fromkeys(measure.total for measure in measures))

    date_attributes = set(DATE.among([*by, *star.filtered]))
    if not date_attributes <= _MONTH_OR_COARSER_ATTRIBUTES:
        if required_dates:
            source_star = source_star.slice(
                full_date=Between(
                    date(min(required_dates).year, 1, 1), max(required_dates)
                )
            )
        return aggregate(source_star, totals, [], [*member_columns, _DAY], hierarchies)
    date_grain = [_YEAR] if date_attributes <= {_YEAR} else [_YEAR, _MONTH]
    totals_df = aggregate(
        source_star, totals, [], [*member_columns, *date_grain], hierarchies
    )
    month = F.col(_MONTH) if _MONTH in date_grain else F.lit(1)
    return totals_df.withColumn(_DAY, F.make_date(_YEAR, month, F.lit(1))).drop(
        *date_grain
    )


def _get_visible_members(
    star: Star,
    totals_df: DataFrame,
    member_columns: Sequence[str],
    level_columns: Sequence[str],
) -> DataFrame:
    in_list_columns = [
        name for name in member_columns if star.listed_values(name) is not None
    ]
    observed_columns = [
        name
        for name in [*member_columns, *level_columns]
        if name not in in_list_columns
    ]
    members_df = (
        totals_df.select(*observed_columns).distinct()
        if observed_columns
        else totals_df.sparkSession.sql("SELECT 1")
    )
    for name in in_list_columns:
        values = F.lit(star.listed_values(name)).cast(
            f"array<{dict(totals_df.dtypes)[name]}>"
        )
        members_df = members_df.withColumn(name, F.explode(values))
    return star.apply_filters(members_df, in_list_columns)
