"""Tests for SCD Type 2 customer history: known cases and backfill versus incremental merges."""

from datetime import date, datetime

import pytest

from tallyhouse import Calendar, ParquetSource, Store
from tallyhouse.errors import ConstraintError, WarehouseError
from tallyhouse.plans import customers, queries
from tallyhouse.sources import operational as oltp
from tests.comparison import rows_of
from tests.shop import FIRST_EXTRACT

MORNING = datetime(2013, 6, 15, 2)
AFTERNOON = datetime(2013, 6, 15, 14)
START = date(2000, 1, 1)
OPEN_END = date(9999, 12, 31)


def merge(edition, source, load_time):
    staged = customers.stage_extract(source, load_time)
    customers.merge_extract(edition, staged, Calendar(), load_time)
    return edition.read(customers.HISTORY)


def history(source, *columns):
    return rows_of(customers.build_history(source).select("version_no", *columns))


def test_same_day_changes_create_version_with_empty_interval(shop, as_source):
    shop.customer(1, MORNING, last_name="Moor")
    shop.customer(1, AFTERNOON)
    assert history(
        as_source(shop), "last_name", "valid_from", "valid_to", "is_active"
    ) == [
        (1, "Vale1", START, date(2013, 6, 14), False),
        (2, "Moor", date(2013, 6, 15), date(2013, 6, 14), False),
        (3, "Vale1", date(2013, 6, 15), OPEN_END, True),
    ]


def test_untracked_change_only_updates_load_date_and_missing_customer_is_unchanged(
    shop, as_source
):
    shop.customer(1, MORNING, title="Dr")
    shop.customer(2, AFTERNOON)
    assert history(
        as_source(shop), "customer_id", "title", "silver_load_date", "valid_from"
    ) == [
        (1, 1, None, MORNING, START),
        (1, 2, None, AFTERNOON, START),
    ]


def test_incremental_merges_match_backfill_and_preserve_keys(
    spark, awkward_dir, tmp_path
):
    source = ParquetSource(spark, awkward_dir)
    edition = Store.at(spark, tmp_path).open()
    load_times = (
        source.read(oltp.CUSTOMER_EXTRACTS).select("extract_ts").distinct().collect()
    )
    previous_keys = set()
    for (load_time,) in sorted(load_times):
        merged = merge(edition, source, load_time)
        current_keys = set(
            merged.select("silver_customer_sk", "customer_id", "version_no").collect()
        )
        assert previous_keys < current_keys
        assert not previous_keys or min(current_keys - previous_keys) > max(
            previous_keys
        )
        assert len({row.silver_customer_sk for row in current_keys}) == len(
            current_keys
        )
        previous_keys = current_keys
    backfilled = customers.build_history(source).drop("silver_customer_sk")
    assert rows_of(merged.drop("silver_customer_sk")) == rows_of(backfilled)
    assert rows_of(merge(edition, source, load_time)) == rows_of(merged)


def test_merge_rejects_out_of_order_extract(spark, shop, as_source, tmp_path):
    shop.customer(1, MORNING)
    source = as_source(shop)
    edition = Store.at(spark, tmp_path).open()
    merge(edition, source, MORNING)
    with pytest.raises(WarehouseError, match="later than"):
        merge(edition, source, FIRST_EXTRACT)


def test_staging_rejects_conflicting_customer_rows(spark, shop, as_source):
    (row,) = shop.rows[oltp.CUSTOMER_EXTRACTS]
    shop.add(oltp.CUSTOMER_EXTRACTS, **row | {"rowguid": "another"})
    with pytest.raises(ConstraintError, match="customer_extract"):
        queries.customer_stage(spark, as_source(shop).folder)
