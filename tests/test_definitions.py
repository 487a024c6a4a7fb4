"""Tests that built-in queries expressible in SQL match their reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.definitions import get_reference_sql
from tallyhouse.ready_made import discover_queries
from tests.comparison import assert_matches_definition, connect

QUERIES = discover_queries()
APPROXIMATE_QUERIES = {"approx_rfm_cutpoints", "churn_scores", "rfm_clusters"}
EXACT_QUERIES = sorted(set(QUERIES) - APPROXIMATE_QUERIES)

SORTED_BY = {
    "revenue_by_year_region": ["calendar_year", "revenue"],
    "recent_monthly_trend": ["month_label"],
    "category_yoy_growth": ["category_name", "calendar_year"],
    "category_contribution": ["revenue"],
    "aov_by_territory": ["revenue", "order_count"],
    "subcategory_margin": ["gross_margin"],
    "quota_attainment": ["revenue"],
    "spend_tiers": ["tier_revenue"],
    "top_products": ["revenue", "product_name"],
    "top_ten_products": ["revenue", "product_name"],
    "top_products_in_quarter": ["revenue", "product_name"],
    "report_top_customers": ["revenue", "customer_name"],
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons on one source concurrently, since each leaves cores idle."""
    source_dir = request.getfixturevalue(request.param)
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if hasattr(item, "callspec")
        and item.callspec.params.get("comparisons") == request.param
    ]
    # Use a time zone with DST: results must not depend on the session time zone.
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                assert_matches_definition, QUERIES[name], session, source_dir
            )
            for name in query_names
        }


@pytest.mark.parametrize(
    "name",
    [
        "gold_fact_sales",
        "measures_by_grain",
        "cube_cross_hierarchies",
        "customer_rfm",
        "dropped_order_lines",
        "check_line_references",
    ],
)
def test_matches_reference_sql_with_salted_joins(
    spark, without_broadcasts, awkward_dir, name
):
    assert_matches_definition(QUERIES[name], spark, awkward_dir)


@pytest.mark.parametrize("name", SORTED_BY)
def test_sort_order_matches_reference_sql(spark, awkward_dir, name):
    sort_columns = SORTED_BY[name]
    rows = QUERIES[name](spark, awkward_dir).collect()
    actual = [[row[column] for column in sort_columns] for row in rows]
    with connect(awkward_dir) as conn:
        expected = conn.sql(get_reference_sql(QUERIES[name]))
        column_indices = [expected.columns.index(column) for column in sort_columns]
        assert actual == [
            [row[i] for i in column_indices] for row in expected.fetchall()
        ]


@pytest.mark.parametrize("name", sorted(APPROXIMATE_QUERIES))
def test_approximate_queries_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).isEmpty()
