"""Tests for the materialized report datasets."""

from datetime import date

from tallyhouse import LiveStar
from tallyhouse.reports import datasets
from tests.comparison import rows_of

AS_OF = date(2014, 6, 30)


def test_kpi_cards_are_zero_without_sales(shop, as_source):
    cards_df = datasets.kpi_cards(LiveStar(as_source(shop)))
    assert rows_of(cards_df) == [(0, 0.0, 0, 0, "$0.00", "0.0%", "0")]


def test_customer_with_repeat_order_in_first_month_counts_as_new(shop, as_source):
    shop.customer(2)
    for month_day, customer_id in [
        ("01-05", 1),
        ("03-05", 1),
        ("03-06", 2),
        ("03-07", 2),
    ]:
        shop.order(f"2013-{month_day}", 10, customer_id=customer_id)
    monthly_df = datasets.new_and_returning(LiveStar(as_source(shop)))
    assert rows_of(monthly_df) == [(2013, 1, 1, 0), (2013, 3, 1, 1)]
