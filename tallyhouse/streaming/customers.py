"""Streaming updates to the SCD Type 2 customer history, with support for out-of-order extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators.history import build_versions
from tallyhouse.operators.narrowing import build_key_filter
from tallyhouse.plans import customers
from tallyhouse.plans.calendar import DEFAULT_CALENDAR, Calendar
from tallyhouse.sources import operational as oltp
from tallyhouse.sources.readers import ParquetSource
from tallyhouse.sources.store import Edition, Store
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runner import start_job

# Keep every staged row: a late-arriving change can turn a subsequent, previously unchanged row
# into a new version that reverts it.
OBSERVATIONS = Table(
    "customer_observations",
    key=oltp.CUSTOMER_EXTRACTS.key,
    fields=(
        *oltp.CUSTOMER_EXTRACTS.pick("customer_id", "extract_ts"),
        *customers.HISTORY.pick(*customers.TRACKED_COLUMNS),
    ),
    sort_by=("customer_id",),
    by_key_block=True,
)

VERSIONS = Table(
    "customer_versions",
    key=customers.HISTORY.key,
    fields=(
        *customers.HISTORY.pick(
            "customer_id", "version_no", *customers.TRACKED_COLUMNS
        ),
        *customers.HISTORY.pick("opened_at", "is_active", "valid_from", "valid_to"),
    ),
    sort_by=("customer_id",),
    by_key_block=True,
)


def start_customer_history(
    source: ParquetSource,
    store: Store,
    every: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> StreamingQuery:
    """Start a stream that rebuilds versions for each batch's customers and upserts the changes."""
    rules = customers.versioning_rules(calendar)

    def process_batch(edition: Edition, batch_df: DataFrame) -> None:
        min_ts, max_ts = batch_df.agg(
            F.min("extract_ts"), F.max("extract_ts")
        ).collect()[0]
        if min_ts is None:
            return
        in_batch_range = F.col("extract_ts").between(
            timestamp_ntz_literal(min_ts), timestamp_ntz_literal(max_ts)
        )
        person_ids_df = batch_df.select(F.col("person_id").alias("business_entity_id"))
        filter_by_person_ids = build_key_filter(person_ids_df, "business_entity_id")
        persons_df = filter_by_person_ids(
            source.read(oltp.PERSON_EXTRACTS).filter(in_batch_range)
        )
        territories_df = source.read(oltp.TERRITORIES)
        staged_df = customers.stage_customers(
            batch_df, persons_df, territories_df, with_repeats=True, columns=()
        )

        existing_observations_df = edition.read_near(OBSERVATIONS, batch_df)
        existing_versions_df = edition.read_near(VERSIONS, batch_df)
        observations_df = existing_observations_df.unionByName(
            edition.append(OBSERVATIONS, staged_df)
        )
        deduplicated_df = observations_df.repartition("customer_id").distinct()
        versions_df = VERSIONS.conform(
            build_versions(deduplicated_df, rules, observed_at="extract_ts")
        )
        edition.upsert(VERSIONS, versions_df.subtract(existing_versions_df))

    return start_job(source.stream(oltp.CUSTOMER_EXTRACTS), store, process_batch, every)
