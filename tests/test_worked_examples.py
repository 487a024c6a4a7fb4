"""Tests for analytics on small datasets with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse import Between, LiveStar, evaluate
from tallyhouse.analytics import queries as analytics
from tallyhouse.cube import Hierarchy, kpis, model
from tallyhouse.cube import measures as m
from tallyhouse.quality import queries as quality
from tallyhouse.reports import datasets
from tests.comparison import rows_of


@pytest.fixture
def two_years(shop, as_source):
    """Return a source with two customers and two years of orders.

    Customer 1 orders on a Monday and a Saturday in 2013. Both order on a Monday in 2014.
    """
    shop.customer(2)
    shop.order("2013-01-07", 30)
    shop.order("2013-07-06", 10)
    shop.order("2014-01-06", 60)
    shop.order("2014-01-06", 20, customer_id=2)
    return as_source(shop)


@pytest.mark.parametrize(
    "selection",
    [
        {"calendar_year": 2015},
        {"full_date": Between.years(2015, 2015)},
        {"date_key": lambda key: key.between(20150101, 20151231)},
    ],
)
def test_year_after_last_sale_has_prior_year_revenue_with_any_date_filter(
    two_years, selection
):
    star = LiveStar(two_years).slice(**selection)
    yearly_df = evaluate(star, [m.REVENUE, m.PYTD_REVENUE], ["calendar_year"])
    assert rows_of(yearly_df) == [(2015, None, 80)]


def test_time_measures_at_each_date_hierarchy_level(two_years):
    hierarchy = Hierarchy("date", ("calendar_year", "calendar_quarter"))
    star = LiveStar(two_years).slice(calendar_year=2013, calendar_quarter=[2, 3])
    rollup_df = evaluate(
        star, [m.REVENUE, m.YTD_REVENUE, m.ORDER_COUNT], subtotals=[hierarchy]
    )
    assert rows_of(rollup_df) == [
        (0, None, None, 10, 40, 1),
        (1, 2013, None, 10, 40, 1),
        (2, 2013, 2, None, 30, 0),
        (2, 2013, 3, 10, 40, 1),
    ]


def test_yearly_kpis_at_territory_hierarchy_root(two_years):
    kpis_df = kpis.hierarchy_kpis(
        LiveStar(two_years), model.TERRITORY_HIERARCHY, "year"
    )
    assert rows_of(kpis_df.filter("level_no = 0").select(kpis_df.columns[4:])) == [
        (date(2013, 1, 1), 40, 40, None, 0.0, None, 1),
        (date(2014, 1, 1), 80, 80, 40, 1.0, 1, 1),
        (date(2015, 1, 1), None, None, 80, -1.0, -1, -1),
    ]


def test_date_filter_does_not_reclassify_returning_customers_as_new(two_years):
    monthly_df = datasets.new_and_returning(
        LiveStar(two_years).slice(calendar_year=2014)
    )
    assert rows_of(monthly_df) == [(2014, 1, 1, 1)]


def test_sales_by_weekday(spark, two_years):
    assert rows_of(analytics.sales_by_weekday(spark, two_years.folder)) == [
        (2013, 1, "Monday", False, 30, 1, 0.75),
        (2013, 6, "Saturday", True, 10, 1, 0.25),
        (2014, 1, "Monday", False, 80, 2, 1.0),
    ]


def test_acquisition_cohorts(spark, two_years):
    assert rows_of(analytics.acquisition_cohorts(spark, two_years.folder)) == [
        (2013, 2013, 1, 40, 1.0),
        (2013, 2014, 1, 60, 1.0),
        (2014, 2014, 1, 20, 1.0),
    ]


def test_materialized_gold_views(spark, two_years):
    assert rows_of(analytics.gold_views_materialize(spark, two_years.folder)) == [
        ("customer_rfm", 2, 120),
        ("monthly_sales_trend", 3, 120),
        ("sales_by_region", 1, 120),
        ("sales_rep_performance", 1, None),
        ("top_products", 1, 120),
    ]


def test_check_order_totals_reports_mismatches(spark, shop, as_source):
    shop.order("2013-01-01", 4, 6, sub_total=10, tax_amt=1, freight=2, total_due=13)
    mismatched_id = shop.order(
        "2013-01-01", 4, sub_total=10, tax_amt=1, freight=2, total_due=15
    )
    no_lines_id = shop.order(
        "2013-01-01", sub_total=3, tax_amt=0, freight=0, total_due=3
    )
    mismatches_df = quality.check_order_totals(spark, as_source(shop).folder)
    assert rows_of(mismatches_df) == [
        (mismatched_id, True, 6, 2),
        (no_lines_id, False, 3, 0),
    ]


def test_customer_version_causes_reports_changed_attributes(spark, shop, as_source):
    shop.customer(1, "2012-01-01", territory_id=9, title="Dr")
    shop.customer(2, "2012-01-01")
    assert rows_of(quality.customer_version_causes(spark, as_source(shop).folder)) == [
        (datetime(2012, 1, 1), "country_region_code", 1),
        (datetime(2012, 1, 1), "territory_id", 1),
    ]


def test_rfm_cutpoints_preserve_precision_for_large_amounts(spark, shop, as_source):
    shop.order("2013-01-01", "12345678901234.5678")
    cutpoints_df = analytics.approx_rfm_cutpoints(spark, as_source(shop).folder)
    amounts = {
        row.cut_value
        for row in cutpoints_df.filter("metric_name = 'monetary'").collect()
    }
    assert amounts == {Decimal("12345678901234.5678")}
