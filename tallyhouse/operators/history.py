"""Type 2 slowly changing dimensions.

A history table has one row per version of an entity. Each version has the attributes of the
source record that opened it, plus these columns:

``version_no``
    The version number within the entity, starting at 1.
``opened_at``, ``last_seen_at``, ``closed_at``
    Times of the loads that opened it, last saw it unchanged, and replaced it (null while active).
``valid_from``, ``valid_to``, ``is_active``
    The inclusive validity range and the active flag. The first version is backdated to
    ``first_valid_from`` so that older facts can join to it. A version replaced on the day it
    opened has an empty range, with ``valid_to`` before ``valid_from``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    OPEN_END_DATE,
    date_literal,
    timestamp_ntz_literal,
)

CONFLICT_MESSAGE = "one load holds two different rows for the id"


@dataclass(frozen=True)
class VersioningRules:
    """An entity's natural key and the tracked columns whose changes open a new version."""

    key: str
    tracked: tuple[str, ...]
    first_valid_from: date


def build_versions(
    snapshots: DataFrame, rules: VersioningRules, observed_at: str
) -> DataFrame:
    """Build the full history in one pass from any number of loads.

    The input must have at most one row per entity and load, which bounds each window partition
    by the number of loads. A duplicate fails the query with ``CONFLICT_MESSAGE``.
    """
    key_window = Window.partitionBy(rules.key).orderBy("opened_at")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked = F.struct(*rules.tracked)
    is_duplicate = F.lag("opened_at").over(key_window) == F.col("opened_at")
    conflict_check = F.when(
        is_duplicate,
        F.raise_error(F.format_string(f"{CONFLICT_MESSAGE} %s", rules.key)),
    )
    changes = (
        snapshots.withColumnRenamed(observed_at, "opened_at")
        .withColumns(
            {
                "_unchanged": conflict_check.otherwise(
                    tracked.eqNullSafe(F.lag(tracked).over(key_window))
                ),
                "_seen_before": F.lag("opened_at").over(key_window),
                "_seen_last": F.max("opened_at").over(unbounded_window),
            }
        )
        .filter("NOT _unchanged")
    )
    versions = changes.withColumns(
        {
            "version_no": F.row_number().over(key_window),
            "last_seen_at": F.coalesce(
                F.lead("_seen_before").over(key_window), "_seen_last"
            ),
            "closed_at": F.lead("opened_at").over(key_window),
        }
    )
    return _with_validity(
        versions.drop("_unchanged", "_seen_before", "_seen_last"), rules
    )


def close_versions(
    history: DataFrame, snapshot: DataFrame, rules: VersioningRules, load_time: datetime
) -> DataFrame:
    """Return the history with changed versions closed and unchanged ones marked as seen.

    Entities missing from the snapshot are left unchanged. Closed versions bypass the join.
    """
    tracked = F.struct(*rules.tracked)
    staged = snapshot.select(rules.key, tracked.alias("_staged"))
    is_unchanged = F.col("_staged") == tracked
    load_ts = timestamp_ntz_literal(load_time)
    active_versions = (
        history.filter("is_active")
        .join(staged, rules.key, "left")
        .withColumns(
            {
                "last_seen_at": F.when(is_unchanged, load_ts).otherwise(
                    F.col("last_seen_at")
                ),
                "closed_at": F.when(~is_unchanged, load_ts),
            }
        )
        .drop("_staged")
    )
    return history.filter("NOT is_active").unionByName(
        _with_validity(active_versions, rules)
    )


def open_versions(
    history: DataFrame, snapshot: DataFrame, rules: VersioningRules, load_time: datetime
) -> DataFrame:
    """Return the versions to insert, one for each new or changed entity in the snapshot."""
    tracked = F.struct(*rules.tracked)
    active_versions = history.filter("is_active").select(
        rules.key, "version_no", tracked.alias("_stored")
    )
    load_ts = timestamp_ntz_literal(load_time)
    new_versions = (
        snapshot.join(active_versions, rules.key, "left")
        .filter(~tracked.eqNullSafe(F.col("_stored")))
        .withColumns(
            {
                "version_no": F.coalesce("version_no", F.lit(0)) + 1,
                "opened_at": load_ts,
                "last_seen_at": load_ts,
                "closed_at": F.lit(None).cast("timestamp_ntz"),
            }
        )
        .drop("_stored")
    )
    return _with_validity(new_versions, rules)


def merge_action(load_time: datetime) -> Column:
    """Return the merge action applied to each version by the latest load, run at ``load_time``."""
    load_ts = timestamp_ntz_literal(load_time)
    opened_in_load = F.col("opened_at") == load_ts
    return (
        F.when(opened_in_load & (F.col("version_no") == 1), "new")
        .when(opened_in_load, "opened")
        .when(F.col("closed_at") == load_ts, "closed")
        .when(F.col("last_seen_at") == load_ts, "confirmed")
        .otherwise("untouched")
    )


def _with_validity(versions: DataFrame, rules: VersioningRules) -> DataFrame:
    backdated_start = F.when(
        F.col("version_no") == 1, date_literal(rules.first_valid_from)
    )
    day_before_closing = F.date_sub(F.col("closed_at").cast("date"), 1)
    return versions.withColumns(
        {
            "is_active": F.isnull("closed_at"),
            "valid_from": backdated_start.otherwise(F.col("opened_at").cast("date")),
            "valid_to": F.coalesce(day_before_closing, date_literal(OPEN_END_DATE)),
        }
    )
