"""Test the CLI end to end, from the initial load to querying the warehouse."""

import pytest

from tallyhouse import Store
from tallyhouse.cli import main


@pytest.fixture
def run(spark, capsys):
    def invoke_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return invoke_cli


def test_warehouse_workflow_end_to_end(spark, run, shop, as_source, tmp_path):
    shop.order("2013-03-01", 10, 20)
    shop.order("2014-03-01", 400)
    shop.change(1, "I", 7)
    source = ("--source", as_source(shop).folder)
    warehouse = ("--warehouse", tmp_path / "dw")

    assert "succeeded" in run("first-load", *source, *warehouse)
    assert "succeeded" in run(
        "refresh", *source, *warehouse, "--layers", "gold", "--incremental"
    )
    dim_date_output = run(
        "gold-step", "dim_date", *source, *warehouse, "--years", 2010, 2031
    )
    assert dim_date_output == "365 rows added\n"
    assert run("log", *warehouse).count("Success") == 5
    assert "false" not in run("reconcile", *source, *warehouse) + run(
        "check-versions", *warehouse
    )

    query_output = run(
        "ask", *warehouse, "--by", "region_group", "--where", "calendar_year", 2013
    )
    assert "|Boreal      |30.0000|" in query_output
    assert "|430.0000|" in run("sql", "SELECT monetary FROM customer_rfm", *warehouse)

    run("summaries", *warehouse)
    run(
        "reports",
        *warehouse,
        "--as-of",
        "2014-06-30",
        "--dates",
        "2014-01-01",
        "2014-12-31"
    )
    kpi_cards_df = Store.at(spark, tmp_path / "dw" / "reports").open().read("kpi_cards")
    assert kpi_cards_df.first().revenue_text == "$400.00"

    grants_path = str(tmp_path / "grants")
    spark.sql("SELECT 'sam' AS reader_name, 'Austral' AS region_group").write.parquet(
        grants_path
    )
    assert "|430.0000|" in run("ask", *warehouse)
    assert "|NULL   |" in run(
        "ask", *warehouse, "--grants", grants_path, "--reader", "sam"
    )
    assert "gold/dim_product/write=00000001" in run("unused", *warehouse, "--keep", 1)

    assert "edition 1" in run(
        "stream", "net-revenue", *source, "--store", tmp_path / "live"
    )
    run("query", "year_vs_prior", *source, "--output", tmp_path / "result")
    assert tuple(spark.read.parquet(str(tmp_path / "result")).first()) == (
        2014,
        400,
        30,
    )


def test_list_shows_builtin_queries_with_descriptions(run):
    assert "spend_tiers                     Customers and their revenue" in run("list")


def test_failure_prints_error_and_returns_nonzero_exit_code(run, tmp_path):
    assert "error: fact_sales: not loaded" in run(
        "ask", "--warehouse", tmp_path, status=1
    )
    assert "unknown attribute" in run(
        "ask", "--warehouse", tmp_path, "--by", "colour", status=1
    )
