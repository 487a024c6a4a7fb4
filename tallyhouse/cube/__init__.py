"""Semantic layer for aggregating measures by dimension attributes, with filters and subtotals."""

from tallyhouse.cube.evaluate import evaluate
from tallyhouse.cube.live_star import LiveStar
from tallyhouse.cube.measures import Calculated, DistinctCount, OverTime, Total
from tallyhouse.cube.model import Hierarchy
from tallyhouse.cube.star import Between, Star
from tallyhouse.cube.stored_star import StoredStar
from tallyhouse.cube.summarized_star import SummarizedStar, Summary

__all__ = [
    "Between",
    "Calculated",
    "DistinctCount",
    "Hierarchy",
    "LiveStar",
    "OverTime",
    "Star",
    "StoredStar",
    "SummarizedStar",
    "Summary",
    "Total",
    "evaluate",
]
