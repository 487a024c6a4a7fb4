"""A sales warehouse, cube and reporting layer on Apache Spark."""

from tallyhouse.cube import Between, LiveStar, StoredStar, evaluate
from tallyhouse.plans.calendar import Calendar
from tallyhouse.sources.readers import CatalogSource, JdbcSource, ParquetSource
from tallyhouse.sources.store import Store

__all__ = [
    "Between",
    "Calendar",
    "CatalogSource",
    "JdbcSource",
    "LiveStar",
    "ParquetSource",
    "Store",
    "StoredStar",
    "evaluate",
]
