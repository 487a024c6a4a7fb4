"""Test analytics queries and published views against hand-computed edge cases."""

from datetime import date

import pytest

from tallyhouse import LiveStar
from tallyhouse.analytics import customers, products, reps, rfm, sales, views
from tallyhouse.plans import gold
from tests.comparison import rows_of

AS_OF = date(2014, 12, 31)


@pytest.fixture
def star_of(as_source):
    return lambda builder: LiveStar(as_source(builder))


def test_rfm_segments_are_inverted_unless_best_is_high(shop, star_of):
    for customer in range(1, 6):
        shop.customer(customer + 10)
        for _ in range(6 - customer):
            shop.order(f"2014-{12 - customer:02d}-01", 10, customer_id=customer + 10)

    def get_segments_best_to_worst(**options):
        rfm_df = rfm.customer_rfm(star_of(shop), AS_OF, **options).orderBy(
            "customer_id"
        )
        return [row.segment for row in rfm_df.collect()]

    default_segments = ["Standard", "Standard", "Loyal", "Champions", "Champions"]
    assert get_segments_best_to_worst() == default_segments
    assert get_segments_best_to_worst(best_is_high=True) == default_segments[::-1]


def test_spend_tier_lower_bounds_are_inclusive(shop, star_of):
    for customer_id, spend in enumerate([100_000, 25_000, 5_000, "4999.9999", -1], 2):
        shop.customer(customer_id)
        shop.order("2013-01-01", spend, customer_id=customer_id)
    tiers = [tuple(row[:2]) for row in customers.spend_tiers(star_of(shop)).collect()]
    assert tiers == [("Platinum", 1), ("Gold", 1), ("Silver", 1), ("Bronze", 2)]


def test_growth_and_retention_compare_only_consecutive_years(shop, star_of):
    for year, revenue in [(2011, 100), (2012, 150), (2014, 90)]:
        shop.order(f"{year}-01-01", revenue)
    star = star_of(shop)
    growth_rows = products.category_yoy_growth(star).collect()
    assert [row.growth_pct for row in growth_rows] == [None, 0.5, None]
    assert [
        row.retention_rate for row in customers.customer_retention(star).collect()
    ] == [1, 0, 0]


def test_renamed_customer_has_two_scd_versions_but_counts_once_in_retention(
    shop, star_of
):
    shop.customer(1, "2013-06-15 02:00", last_name="Moor")
    shop.order("2013-06-14 23:59", 10_000)
    shop.order("2013-06-15", "10000.01")
    star = star_of(shop)
    assert sales.monthly_sales_trend(star).first().customer_count == 2
    assert customers.customer_retention(star).first().customers == 1
    assert customers.customers_over_threshold(star).first().names_over_threshold == 1


def test_top_ten_ties_are_flagged_but_truncated_and_name_filter_preserves_rank(
    shop, star_of
):
    for product_id, revenue in enumerate([*range(100, 91, -1), 50, 50, 1], 10):
        shop.product(product_id, f"Item {product_id}")
        shop.order("2013-12-31 23:59", revenue, product_id=product_id)
    star = star_of(shop)
    assert products.top_product_flag(star).filter("top_flag = 'Top 10'").count() == 11
    assert (
        products.top_products_by_revenue(star).collect()[-1].product_name == "Item 19"
    )
    filtered_df = products.top_product_flag(
        star.slice(product_name="Item 21"), ["calendar_year"]
    )
    assert rows_of(filtered_df) == [(2013, "Item 21", 1, 12, "Other")]
    assert rows_of(products.top_products_in_quarter(star, 2013, 4, n=1)) == [
        ("Item 10", 100)
    ]


def test_rep_performance_includes_reps_without_sales(shop, star_of):
    shop.order("2014-01-01", 10, sales_person_id=None)
    performance = reps.sales_rep_performance(star_of(shop), AS_OF)
    assert rows_of(performance) == [(1, "Coast", 100, 0, None, 0, None)]


def test_rolling_trend_compares_month_to_date_with_same_period_last_year(shop, star_of):
    for year, revenue in [(2013, 10), (2014, 15)]:
        shop.order(f"{year}-02-10", revenue)
        shop.order(f"{year}-02-11", 500)
    trend = sales.rolling_monthly_trend(star_of(shop), date(2014, 2, 10), months=3)
    assert rows_of(trend) == [
        ("2013-12", None, None, None),
        ("2014-01", None, None, None),
        ("2014-02", 15, 10, 0.5),
    ]
