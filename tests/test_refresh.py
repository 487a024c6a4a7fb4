"""Tests for the bronze/silver/gold load: stored output, audit status and failure handling."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse import Calendar, Store
from tallyhouse.errors import ConstraintError
from tallyhouse.plans import bronze, fact, gold, queries, silver
from tallyhouse.plans.dimensions import (
    DIM_DATE,
    DIM_PRODUCT,
    DIM_TERRITORY,
    SURROGATE_KEYS,
)
from tallyhouse.plans.fact import FACT_SALES
from tallyhouse.sources import operational as oltp
from tests.comparison import rows_of


def test_extending_calendar_adds_dates_and_loads_older_orders(
    spark, shop, as_source, tmp_path
):
    shop.order("1999-12-31", 10)
    source = as_source(shop)
    for calendar, expected_count in [
        (Calendar(2000, 2000), 0),
        (Calendar(1999, 2000), 1),
    ]:
        star = gold.build_star(source, Store.at(spark, tmp_path), calendar)
        assert star.read(FACT_SALES).count() == expected_count
    date_stats = star.read(DIM_DATE).agg(F.count("*"), F.min("full_date")).first()
    assert tuple(date_stats) == (365 + 366, date(1999, 1, 1))


def test_dimensions_reject_reserved_unknown_member_id(spark, shop, as_source):
    shop.territory(-1, "Impostor", "N1", "Boreal")
    shop.add(oltp.SALES_PERSONS, business_entity_id=-1)
    for query in (queries.gold_dim_territory, queries.gold_dim_sales_person):
        with pytest.raises(ConstraintError):
            query(spark, as_source(shop).folder)


def test_reload_years_moves_corrected_lines_and_preserves_other_partitions(
    spark, shop, as_source, tmp_path
):
    for year in (2011, 2012, 2013):
        shop.order(f"{year}-05-01", year)
    star = gold.build_star(as_source(shop), Store.at(spark, tmp_path))
    unchanged_files = {
        file for file in star.read(FACT_SALES).inputFiles() if "year=2011" in file
    }
    shop.rows[oltp.ORDER_HEADERS][1]["order_date"] = datetime(2013, 7, 1)
    updates_df = gold.build_facts_from_source(as_source(shop), star).filter(
        "line_total = 2012"
    )

    for expected_years in ([2012, 2013], [2013]):
        assert fact.reload_years(star, updates_df) == expected_years
        stored_df = star.read(FACT_SALES)
        assert rows_of(stored_df.select("line_total", "calendar_year")) == [
            (2011, 2011),
            (2012, 2013),
            (2013, 2013),
        ]
        assert unchanged_files < set(stored_df.inputFiles())
    assert fact.reload_years(star, updates_df.limit(0)) == []
    assert star.read(FACT_SALES).count() == 3


@pytest.mark.parametrize(
    ("lines", "status"), [(0, "INVESTIGATE"), (20, "PASS"), (21, "INVESTIGATE")]
)
def test_volume_status(lines, status):
    assert silver.volume_status(bronze_rows=10, silver_rows=lines) == status
