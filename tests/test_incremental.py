"""Tests for incremental loads, historical corrections and failed initial loads."""

import pytest

from tallyhouse import Store
from tallyhouse.plans import corrections, customers, gold, silver
from tallyhouse.plans.dimensions import DIM_PRODUCT
from tallyhouse.plans.fact import FACT_SALES, reload_years
from tallyhouse.sources import operational as oltp
from tests.comparison import rows_of


def test_order_updates_and_deletes_are_idempotent(spark, shop, as_source, tmp_path):
    shop.order("2011-01-01", 5)
    shop.change(1, "D", shop.order("2012-01-01", 7))
    shop.change(
        2, "U", shop.order("2013-01-01", 10, 30), order_date="2014-06-01", tax_amt=8
    )
    source = as_source(shop)
    star = gold.build_star(source, Store.at(spark, tmp_path))
    changes = oltp.WEB_ORDER_CHANGES
    for rewritten_years in ([2012, 2013, 2014], []):
        assert (
            corrections.correct_orders(star, source, source.read(changes))
            == rewritten_years
        )
        facts = star.read(FACT_SALES).select("calendar_year", "line_total", "tax_amt")
        assert rows_of(facts) == [(2011, 5, 0), (2014, 10, 2), (2014, 30, 6)]
