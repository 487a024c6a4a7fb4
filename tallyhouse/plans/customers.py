"""Stage customer extracts and maintain the SCD Type 2 customer history."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.errors import ConstraintError, SourceError, WarehouseError
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.text import hash_columns
from tallyhouse.operators import history
from tallyhouse.operators.constraints import (
    ConstraintCheck,
    validate_constraints,
    version_report,
)
from tallyhouse.operators.joins import LookupChain
from tallyhouse.operators.numbering import assign_unique_keys
from tallyhouse.plans import bronze
from tallyhouse.plans.calendar import DEFAULT_CALENDAR, Calendar
from tallyhouse.session import map_concurrently
from tallyhouse.sources import operational as oltp
from tallyhouse.sources.readers import FilteredSource, Source, TableReader
from tallyhouse.sources.store import Edition, materialize
from tallyhouse.sources.table import ID, TEXT, TIME, Table, optional, required

# Changes that affect only untracked columns are neither versioned nor stored.
TRACKED_COLUMNS = (
    "account_number",
    "territory_id",
    "first_name",
    "last_name",
    "email_promotion",
    "country_region_code",
)

HISTORY = Table(
    "customer",
    key=("customer_id", "version_no"),
    fields=(
        required("customer_id", ID),
        required("version_no", "int"),
        required("silver_customer_sk", ID),
        *oltp.CUSTOMER_EXTRACTS.pick(
            "person_id", "store_id", "territory_id", "account_number"
        ),
        optional("person_type", TEXT, 2),
        *oltp.PERSON_EXTRACTS.pick(
            "title",
            "first_name",
            "middle_name",
            "last_name",
            "suffix",
            "email_promotion",
        ),
        optional("country_region_code", TEXT, 3),
        optional("country_name", TEXT, 50),
        required("attribute_hash", TEXT, 64),
        required("opened_at", TIME),
        optional("closed_at", TIME),
        required("silver_load_date", TIME),
        required("is_active", "boolean"),
        required("valid_from", "date"),
        required("valid_to", "date"),
    ),
)

_VERSION_START_KEY = ["customer_id", "opened_at"]
_PERSON_DEFAULTS = {"first_name": "", "last_name": "", "email_promotion": 0}


def versioning_rules(calendar: Calendar) -> history.VersioningRules:
    """Return the SCD Type 2 versioning rules for customers."""
    return history.VersioningRules(
        "customer_id", TRACKED_COLUMNS, calendar.history_start
    )


def stage_customers(
    customers: DataFrame,
    persons: DataFrame,
    territories: DataFrame,
    with_repeats: bool = False,
    columns: Collection[str] = HISTORY.columns,
) -> DataFrame:
    """Join customers to persons from the same extract and add the territory's country code.

    Only the keys, tracked columns and ``columns`` are read. Bronze has one row per ID and
    extract. For raw source rows, set ``with_repeats`` to drop exact duplicates only.
    """
    selected_columns = {
        "customer_id",
        "person_id",
        "extract_ts",
        *TRACKED_COLUMNS,
        *columns,
    }
    input_customers = customers
    customers, persons = (
        df.select([name for name in df.columns if name in selected_columns])
        for df in (
            customers,
            persons.withColumnRenamed("business_entity_id", "person_id"),
        )
    )
    lookups = LookupChain.of(customers, "customer_id", origin=input_customers)
    join = lookups.left_distinct if with_repeats else lookups.left
    countries = territories.select("territory_id", "country_region_code")
    staged = join(persons, "person_id", "extract_ts").left(countries, "territory_id")
    return staged.rows.fillna(_PERSON_DEFAULTS)


def get_latest_staged(source: TableReader) -> DataFrame:
    """Return each customer's latest staged row, whose tracked columns match the active version."""
    extracts, persons = (source.read(table) for table in oltp.EXTRACTS)
    latest_window = Window.partitionBy("customer_id").orderBy(F.desc("extract_ts"))
    latest = extracts.withColumn("age", F.row_number().over(latest_window)).filter(
        "age = 1"
    )
    return stage_customers(
        latest, persons, source.read(oltp.TERRITORIES), with_repeats=True, columns=()
    )


def stage_extract(source: Source, extract_time: datetime) -> DataFrame:
    """Stage one extract directly from the source for merging.

    As in bronze, exact duplicates are dropped and conflicting rows for an ID raise an error.
    """

    def read_and_validate(table: Table) -> DataFrame:
        selected_columns = [
            name for name in table.columns if name in (*table.key, *HISTORY.columns)
        ]
        df = materialize(
            bronze.extract(source, table, extract_time).select(selected_columns),
            "extract",
        )
        validate_constraints(df, table.name, table.key)
        return df

    extracts = map_concurrently(source.spark, read_and_validate, oltp.EXTRACTS)
    return enrich_staged(
        stage_customers(*extracts, source.read(oltp.TERRITORIES)), source
    )


def with_country_name(df: DataFrame, source: TableReader, id_column: str) -> DataFrame:
    """Add ``country_name`` by looking up ``country_region_code``."""
    countries = source.read(oltp.COUNTRIES).select(
        "country_region_code", "country_name"
    )
    return LookupChain.of(df, id_column).left(countries, "country_region_code").rows


def enrich_staged(staged: DataFrame, source: TableReader) -> DataFrame:
    """Add the country name and attribute hash to staged rows before they are stored."""
    enriched = with_country_name(staged, source, "customer_id")
    return enriched.withColumn(
        "attribute_hash", hash_columns(["customer_id", *TRACKED_COLUMNS])
    )


def versions(
    source: TableReader,
    calendar: Calendar = DEFAULT_CALENDAR,
    before: datetime | None = None,
    columns: Collection[str] = HISTORY.columns,
) -> DataFrame:
    """Build customer versions in one pass, equivalent to loading the extracts sequentially.

    If ``before`` is set, only earlier extracts are used. ``columns`` lists the untracked columns
    to include.
    """
    customers, persons = (source.read(table) for table in oltp.EXTRACTS)
    if before is not None:
        before_cutoff = F.col("extract_ts") < timestamp_ntz_literal(before)
        customers = customers.filter(before_cutoff)
        persons = persons.filter(before_cutoff)
    territories = source.read(oltp.TERRITORIES)
    staged = stage_customers(
        customers, persons, territories, with_repeats=True, columns=columns
    )
    return history.build_versions(
        staged, versioning_rules(calendar), observed_at="extract_ts"
    )


def build_history(
    source: TableReader,
    calendar: Calendar = DEFAULT_CALENDAR,
    before: datetime | None = None,
) -> DataFrame:
    """Build the customer history table from the source extracts."""
    customer_versions = versions(source, calendar, before)
    keyed = assign_unique_keys(
        customer_versions, "silver_customer_sk", "customer_id", ["version_no"]
    )
    return _to_history_schema(enrich_staged(keyed, source))


def merge_extract(
    edition: Edition, staged: DataFrame, calendar: Calendar, load_time: datetime
) -> int:
    """Merge a fully staged extract into an edition's history and return the version count.

    The merge is idempotent and existing versions keep their surrogate keys. An extract older
    than the latest load is rejected; see ``merge_late_extract``.
    """
    stored = edition.read_or_empty(HISTORY)
    max_key, has_later_load = stored.agg(
        F.max("silver_customer_sk"),
        F.max("silver_load_date") > timestamp_ntz_literal(load_time),
    ).collect()[0]
    if has_later_load:
        raise WarehouseError(
            f"{HISTORY.name}: history holds a load later than {load_time}"
        )
    rules = versioning_rules(calendar)
    existing_versions = _to_version_schema(stored)
    updated_versions = history.close_versions(
        existing_versions, staged, rules, load_time
    )
    new_versions = history.open_versions(existing_versions, staged, rules, load_time)
    keyed = assign_unique_keys(
        new_versions, "silver_customer_sk", "customer_id", above=max_key or 0
    )
    return write_history(
        edition,
        _to_history_schema(updated_versions).unionByName(_to_history_schema(keyed)),
    )


def merge_late_extract(
    edition: Edition, source: Source, calendar: Calendar, extract_time: datetime
) -> int:
    """Merge a late-arriving extract as if it had arrived in order and return the version count.

    Only customers in that extract are rebuilt, using source extracts up to the last one loaded.
    Versions still opened by the same extract keep their surrogate keys, so the merge is
    idempotent. The next gold load propagates the correction to the fact table.
    """
    stored = edition.read_or_empty(HISTORY)
    max_key, last_load_time = stored.agg(
        F.zeroifnull(F.max("silver_customer_sk")),
        F.greatest(F.max("silver_load_date"), timestamp_ntz_literal(extract_time)),
    ).first()
    late_ids = bronze.extract(source, oltp.CUSTOMER_EXTRACTS, extract_time).select(
        "customer_id"
    )
    rebuild_filter = F.col("customer_id").isin(late_ids) & (
        F.col("extract_ts") <= timestamp_ntz_literal(last_load_time)
    )
    filtered_source = FilteredSource(source, {oltp.CUSTOMER_EXTRACTS: rebuild_filter})

    stored_keys = stored.select(*_VERSION_START_KEY, "silver_customer_sk")
    rebuilt = enrich_staged(versions(filtered_source, calendar), source).join(
        stored_keys, _VERSION_START_KEY, "left"
    )
    new_versions = rebuilt.filter("silver_customer_sk IS NULL")
    new_versions = assign_unique_keys(
        new_versions, "silver_customer_sk", "customer_id", ["version_no"], max_key
    )
    corrected = _to_history_schema(
        rebuilt.filter("silver_customer_sk IS NOT NULL").unionByName(new_versions)
    )
    unaffected = stored.join(late_ids, "customer_id", "left_anti")
    version_count = write_history(edition, unaffected.unionByName(corrected))

    result = edition.read(HISTORY).withColumnRenamed("is_active", "is_current")
    if overlaps := version_report(result, "customer_id").first().overlap_keys:
        raise ConstraintError(HISTORY.name, "no overlapping versions", overlaps)
    return version_count


def with_correction_action(corrected: DataFrame, before: DataFrame) -> DataFrame:
    """Label each version as ``added``, ``redated`` or ``kept`` after merging a late extract."""
    validity = F.struct("valid_from", "valid_to")
    joined = corrected.join(
        before.select(*_VERSION_START_KEY, validity.alias("old_days")),
        _VERSION_START_KEY,
        "left",
    )
    action = F.when(F.isnull("old_days"), "added").when(
        F.col("old_days") != validity, "redated"
    )
    return joined.select(
        *corrected.columns, action.otherwise("kept").alias("merge_action")
    )


def write_history(edition: Edition, df: DataFrame) -> int:
    """Overwrite the history table and return the version count.

    Validates that each customer has at most one active version.
    """
    try:
        stored = edition.replace(HISTORY, df)
    except SparkRuntimeException as error:
        if history.CONFLICT_MESSAGE not in str(error):
            raise
        reason = error.getMessageParameters()["errorMessage"]
        raise SourceError(f"{HISTORY.name}: {reason}") from error
    unique_active_check = ConstraintCheck(
        stored.filter("is_active"), HISTORY.name, ["customer_id"]
    )
    return edition.validate([HISTORY], unique_active_check)[HISTORY.name]


def with_merge_action(stored: DataFrame, load_time: datetime) -> DataFrame:
    """Label each stored version with the merge action applied by the latest load."""
    labelled = _to_version_schema(stored).withColumn(
        "merge_action", history.merge_action(load_time)
    )
    return labelled.withColumnRenamed("last_seen_at", "silver_load_date")


def _to_version_schema(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("silver_load_date", "last_seen_at")


def _to_history_schema(df: DataFrame) -> DataFrame:
    return HISTORY.conform(df.withColumnRenamed("last_seen_at", "silver_load_date"))
