"""The warehouse's calendar range and date dimension attributes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key, date_literal

# Weeks and weekdays follow ISO 8601, with Monday as day 1. No holiday calendar is maintained.
DAY_ATTRIBUTES: dict[str, Callable[[Column], Column]] = {
    "date_key": date_key,
    "full_date": lambda day: day,
    "calendar_year": F.year,
    "calendar_quarter": F.quarter,
    "calendar_month": F.month,
    "month_name": lambda day: F.date_format(day, "MMMM"),
    "week_of_year": F.weekofyear,
    "day_of_month": F.dayofmonth,
    "day_of_week": lambda day: F.weekday(day) + 1,
    "day_name": lambda day: F.date_format(day, "EEEE"),
    "is_weekend": lambda day: F.weekday(day) >= 5,
    "is_holiday": lambda day: F.lit(False),
}


@dataclass(frozen=True)
class Calendar:
    """A range of whole years. Order lines dated outside it are excluded from the fact table."""

    first_year: int = 2010
    last_year: int = 2030

    @property
    def first_day(self) -> date:
        """1 January of the first year."""
        return date(self.first_year, 1, 1)

    @property
    def last_day(self) -> date:
        """31 December of the last year."""
        return date(self.last_year, 12, 31)

    @property
    def history_start(self) -> date:
        """The ``valid_from`` date of a customer's first version, early enough to cover all facts."""
        return min(date(2000, 1, 1), self.first_day)

    def holds(self, day: Column) -> Column:
        """Return a boolean column indicating whether ``day`` is within the calendar range."""
        return day.between(date_literal(self.first_day), date_literal(self.last_day))

    def days(self, spark: SparkSession) -> DataFrame:
        """Generate one row per day with all date dimension attributes."""
        num_days = (self.last_day - self.first_day).days + 1
        day = F.date_add(date_literal(self.first_day), F.col("id").cast("int"))
        attributes = [
            derive(day).alias(name) for name, derive in DAY_ATTRIBUTES.items()
        ]
        return spark.range(num_days, numPartitions=1).select(*attributes)


DEFAULT_CALENDAR = Calendar()
