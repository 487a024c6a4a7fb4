"""Tests for cube queries against reference SQL, on live and stored star schemas."""

from datetime import date

import pytest

from tallyhouse import Between, LiveStar, evaluate
from tallyhouse.cube import Calculated, Total, model
from tallyhouse.cube import measures as m
from tallyhouse.cube.kpis import QUOTA_STATUS, gross_margin_kpi
from tallyhouse.definitions import with_warehouse_ctes
from tallyhouse.errors import RequestError
from tallyhouse.sources import operational as oltp
from tests.comparison import assert_matches_sql, rows_of

MONTH = ["calendar_year", "calendar_month"]


@pytest.fixture
def agrees(awkward_dir):
    return lambda result, sql: assert_matches_sql(
        result, with_warehouse_ctes(sql), awkward_dir
    )


def test_ytd_fills_gaps_and_includes_sales_before_date_filter(shop, as_source):
    shop.order("2013-01-10", 10)
    shop.order("2013-03-10", 5)
    shop.order("2013-03-11", 100)
    star = LiveStar(as_source(shop)).slice(
        full_date=Between(date(2013, 2, 1), date(2013, 3, 10))
    )
    monthly = evaluate(star, [m.REVENUE, m.YTD_REVENUE], MONTH)
    assert rows_of(monthly) == [(2013, 2, None, 10), (2013, 3, 5, 15)]


def test_prior_ytd_counts_leap_day_once_at_month_grain_but_not_day_grain(
    shop, as_source
):
    sales_by_date = {
        "2011-02-28": 1,
        "2012-02-28": 20,
        "2012-02-29": 300,
        "2013-06-01": 0,
    }
    for day, amount in sales_by_date.items():
        shop.order(day, amount)
    star = LiveStar(as_source(shop)).slice(calendar_month=2)
    monthly = evaluate(star, [m.PYTD_REVENUE, m.PRIOR_YTD_REVENUE], ["calendar_year"])
    assert rows_of(monthly) == [(2011, None, None), (2012, 1, 1), (2013, 320, 320)]
    daily = evaluate(star, [m.PYTD_REVENUE], ["date_key"]).dropna()
    assert rows_of(daily) == [(20120228, 1), (20120229, 1), (20130228, 20)]


def test_explicit_members_return_periods_without_fact_rows(shop, as_source):
    star = LiveStar(as_source(shop))
    sliced = star.slice(
        full_date=Between(date(2013, 1, 31), date(2013, 2, 1)), category_name=["Tents"]
    )
    monthly = evaluate(sliced, [m.YTD_REVENUE], ["category_name", "calendar_month"])
    assert rows_of(monthly) == [("Tents", 1, None), ("Tents", 2, None)]
    assert evaluate(star, [m.YTD_REVENUE], MONTH).isEmpty()
    disjoint = sliced.slice(full_date=Between.years(2015, 2015))
    assert evaluate(disjoint, [m.YTD_REVENUE], MONTH).isEmpty()


def test_quota_status_at_thresholds(shop, as_source):
    cases = [
        (100, 100),
        (100, 90),
        (100, "89.9999"),
        (None, 5),
        ("100.0006", "90.0005"),
    ]
    for rep_id, (quota, revenue) in enumerate(cases, 2):
        shop.add(oltp.SALES_PERSONS, business_entity_id=rep_id, sales_quota=quota)
        shop.order("2013-01-01", revenue, sales_person_id=rep_id)
    statuses = evaluate(LiveStar(as_source(shop)), [QUOTA_STATUS], ["sales_person_id"])
    assert dict(statuses.collect()) == {
        -1: None,
        1: -1,
        2: 1,
        3: 0,
        4: -1,
        5: None,
        6: -1,
    }


def test_margin_status_at_thresholds(shop, as_source):
    for product_id, (cost, revenue) in enumerate(
        [(70, 100), (80, 100), ("80.0001", 100), (5, 0)], 2
    ):
        shop.product(product_id, "Paddle", cost=cost)
        shop.order("2013-01-01", revenue, product_id=product_id)
    statuses = gross_margin_kpi(LiveStar(as_source(shop)), ["product_id"])
    assert rows_of(statuses.select("product_id", "kpi_status")) == [
        (2, 1),
        (3, 0),
        (4, -1),
        (5, -1),
    ]


def test_invalid_requests_raise_descriptive_errors(spark, awkward_dir):
    star = LiveStar.over(spark, awkward_dir)
    with pytest.raises(RequestError, match="unknown attribute.*colour"):
        evaluate(star, by=["colour"])
    with pytest.raises(RequestError, match="unknown attribute.*year"):
        star.slice(year=2013)
    with pytest.raises(RequestError, match="revenue.* more than one"):
        evaluate(star, [m.REVENUE, Total("revenue", ("unit_price",))])
    with pytest.raises(RequestError, match="one grain at a time"):
        evaluate(star, [m.QUOTA_TOTAL], subtotals=[model.PRODUCT_HIERARCHY])
