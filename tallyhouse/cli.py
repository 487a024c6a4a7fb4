"""Command-line interface for warehouse loads, streaming jobs and queries."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.catalog import follow_latest, share_star
from tallyhouse.analytics.views import materialize_views, publish_views
from tallyhouse.cube import Between, StoredStar, summaries
from tallyhouse.cube.measures import STANDARD_MEASURES
from tallyhouse.cube.routing import route_query
from tallyhouse.errors import RequestError, WarehouseError
from tallyhouse.functions.dates import utc_now
from tallyhouse.plans import gold
from tallyhouse.plans.calendar import DEFAULT_CALENDAR, Calendar
from tallyhouse.plans.corrections import correct_orders
from tallyhouse.plans.customers import merge_late_extract
from tallyhouse.plans.refresh import Layer, first_load, refresh
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.dimension_checks import check_star_versions
from tallyhouse.quality.reconciliation import reconcile_layers
from tallyhouse.ready_made import discover_queries
from tallyhouse.reports.refresh import refresh_reader_reports, refresh_reports
from tallyhouse.session import build_session
from tallyhouse.sources.operational import WEB_ORDER_CHANGES
from tallyhouse.sources.readers import JdbcSource, ParquetSource, Source
from tallyhouse.sources.store import Store
from tallyhouse.streaming import customers, fact, web_orders

STREAMING_JOBS = {
    "ingest": web_orders.start_ingest,
    "orders": web_orders.start_upsert,
    "hourly-intake": web_orders.start_hourly_intake,
    "net-revenue": web_orders.start_net_revenue,
    "fact": fact.start_fact_sales,
    "fact-with-headers": fact.start_fact_with_headers,
    "customers": customers.start_customer_history,
}

_OPTIONS = {
    "--source": {"required": True, "help": "folder of Parquet tables, or a jdbc: URL"},
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--store": {"required": True, "help": "folder of the job's tables and checkpoint"},
    "--years": {
        "nargs": 2,
        "type": int,
        "default": (DEFAULT_CALENDAR.first_year, DEFAULT_CALENDAR.last_year),
        "metavar": ("FIRST", "LAST"),
        "help": "the years that the calendar covers",
    },
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "extract to load (default: latest)",
    },
    "--layers": {"nargs": "+", "choices": [layer.name.lower() for layer in Layer]},
    "--incremental": {
        "action": "store_true",
        "help": "keep keys, rewrite only changed years",
    },
    "--strict-lengths": {
        "action": "store_true",
        "help": "refuse text longer than declared",
    },
    "--grants": {"help": "Parquet table of reader_name and region_group"},
    "--reader": {"help": "see only what --grants gives this reader"},
    "--keep": {
        "type": int,
        "default": 7,
        "help": "how many editions of each store to keep",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day to report on (default: today, UTC)",
    },
    "--dates": {"nargs": 2, "type": date.fromisoformat, "metavar": ("FIRST", "LAST")},
    "--categories": {"nargs": "+"},
    "--region-groups": {"nargs": "+"},
    "--measures": {
        "nargs": "+",
        "choices": STANDARD_MEASURES,
        "default": ["revenue"],
        "metavar": "NAME",
    },
    "--by": {"nargs": "+", "default": [], "metavar": "ATTRIBUTE"},
    "--where": {"nargs": "+", "action": "append", "metavar": ("ATTRIBUTE", "VALUE")},
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of printing it"
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to print"},
    "step": {"choices": gold.STEPS},
    "job": {"choices": STREAMING_JOBS},
    "name": {"choices": discover_queries(), "metavar": "NAME"},
    "statement": {},
    "database": {},
    "extract": {
        "type": datetime.fromisoformat,
        "help": "when the late extract was taken",
    },
}
_LOAD_OPTIONS = ("--source", "--warehouse", "--years")
_PAGE_FILTER_OPTIONS = ("--dates", "--categories", "--region-groups")
_READER_OPTIONS = ("--grants", "--reader")
_REQUEST_OPTIONS = ("--measures", "--by", "--dates", "--where")
_OUTPUT_OPTIONS = ("--output", "--rows")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    try:
        result = options.run(build_session(), options)
    except WarehouseError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if not isinstance(result, DataFrame):
        print(result)
    elif options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *options: str) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    add_command("first-load", _run_initial_load, *_LOAD_OPTIONS)
    refresh_options = ("--load-time", "--layers", "--incremental", "--strict-lengths")
    add_command("refresh", _run_refresh, *_LOAD_OPTIONS, *refresh_options)
    add_command("gold-step", _run_gold_step, "step", *_LOAD_OPTIONS)
    add_command("late-extract", _merge_late_extract, "extract", *_LOAD_OPTIONS)
    add_command("correct-orders", _apply_order_corrections, *_LOAD_OPTIONS)
    add_command("share", _publish_to_catalog, "database", "--warehouse", "--as-of")
    add_command("unused", _list_unused_dirs, "--warehouse", "--keep")
    add_command("summaries", _build_summaries, "--warehouse", "--as-of")
    add_command(
        "reports",
        _refresh_reports,
        "--warehouse",
        "--as-of",
        *_PAGE_FILTER_OPTIONS,
        *_READER_OPTIONS,
    )
    add_command("stream", _run_stream, "job", "--source", "--store", "--every")
    add_command(
        "ask",
        _evaluate_measures,
        "--warehouse",
        *_REQUEST_OPTIONS,
        *_READER_OPTIONS,
        *_OUTPUT_OPTIONS,
    )
    add_command(
        "sql", _run_sql, "statement", "--warehouse", "--as-of", *_OUTPUT_OPTIONS
    )
    add_command("log", _show_run_log, "--warehouse", *_OUTPUT_OPTIONS)
    add_command("reconcile", _reconcile, "--source", "--warehouse", *_OUTPUT_OPTIONS)
    add_command("check-versions", _check_versions, "--warehouse", *_OUTPUT_OPTIONS)
    add_command("list", _list_queries)
    add_command("query", _run_query, "name", "--source", *_OUTPUT_OPTIONS)
    return parser


def _run_initial_load(spark: SparkSession, options: Namespace) -> str:
    """Load all extracts into an empty warehouse."""
    return f"batch {first_load(*_open_source_and_warehouse(spark, options))} succeeded"


def _run_refresh(spark: SparkSession, options: Namespace) -> str:
    """Run the nightly load for all or selected layers."""
    layers = (
        [Layer[name.upper()] for name in options.layers]
        if options.layers
        else list(Layer)
    )
    batch_id = refresh(
        *_open_source_and_warehouse(spark, options),
        options.load_time,
        layers,
        incremental=options.incremental,
        strict_lengths=options.strict_lengths,
    )
    return f"batch {batch_id} succeeded"


def _run_gold_step(spark: SparkSession, options: Namespace) -> str:
    """Run a single step of the gold load manually."""
    source, warehouse = _open_source_and_warehouse(spark, options)
    rows_added = gold.run_step(source, warehouse, options.step)
    follow_latest(warehouse.gold)
    return f"{rows_added} rows added"


def _merge_late_extract(spark: SparkSession, options: Namespace) -> str:
    """Merge a late-arriving extract into the stored customer history."""
    source, warehouse = _open_source_and_warehouse(spark, options)
    edition = warehouse.silver.open()
    version_count = merge_late_extract(
        edition, source, warehouse.calendar, options.extract
    )
    return f"edition {edition.publish().number} published with {version_count} versions"


def _apply_order_corrections(spark: SparkSession, options: Namespace) -> str:
    """Apply web order CDC events to the fact table."""
    source, warehouse = _open_source_and_warehouse(spark, options)
    rewritten_years = correct_orders(
        warehouse.gold.open(), source, source.read(WEB_ORDER_CHANGES)
    )
    follow_latest(warehouse.gold)
    return f"years rewritten: {rewritten_years}"


def _publish_to_catalog(spark: SparkSession, options: Namespace) -> str:
    """Register the star schema and its views persistently in a catalog database."""
    share_star(
        Warehouse.at(spark, options.warehouse).gold,
        options.database,
        _resolve_as_of(options),
    )
    return f"shared in {options.database}"


def _list_unused_dirs(spark: SparkSession, options: Namespace) -> str:
    """List directories referenced only by expired editions, for a retention job to delete."""
    warehouse = Warehouse.at(spark, options.warehouse)
    stores = [value for value in vars(warehouse).values() if isinstance(value, Store)]
    return "\n".join(
        path for store in stores for path in store.unused_folders(options.keep)
    )


def _build_summaries(spark: SparkSession, options: Namespace) -> str:
    """Materialize the views, plus aggregates and sketches by year and category."""
    warehouse = Warehouse.at(spark, options.warehouse)
    star = StoredStar(warehouse.gold.open())
    materialize_views(star, warehouse.summaries, _resolve_as_of(options))
    summaries.store_totals(star, warehouse.summaries)
    return f"edition {summaries.store_sketches(star, warehouse.summaries).number} published"


def _refresh_reports(spark: SparkSession, options: Namespace) -> str:
    """Refresh the report page datasets, separately for each reader if --grants is set."""
    warehouse = Warehouse.at(spark, options.warehouse)
    grants = _read_grants(spark, options)
    source_and_target = warehouse.gold.open(), warehouse.reports
    date_range = options.dates and Between(*options.dates)
    report_params = (
        _resolve_as_of(options),
        date_range,
        options.categories,
        options.region_groups,
    )
    if grants is None:
        return f"edition {refresh_reports(*source_and_target, *report_params).number} published"
    readers = options.reader and [options.reader]
    return f"published for {sorted(refresh_reader_reports(*source_and_target, grants, *report_params, readers))}"


def _run_stream(spark: SparkSession, options: Namespace) -> str:
    """Start or resume a streaming job over a directory of Parquet tables."""
    source = ParquetSource(spark, options.source)
    store = Store.at(spark, options.store)
    STREAMING_JOBS[options.job](source, store, options.every).awaitTermination()
    return f"caught up at edition {store.open().number}"


def _evaluate_measures(spark: SparkSession, options: Namespace) -> DataFrame:
    """Evaluate measures by attributes, using precomputed aggregates when they are up to date."""
    filter_pairs = [(attribute, values) for attribute, *values in options.where or ()]
    if options.dates:
        filter_pairs.append(("full_date", Between(*options.dates)))
    if len(filters := dict(filter_pairs)) < len(filter_pairs):
        raise RequestError("filter each attribute only once")
    warehouse = Warehouse.at(spark, options.warehouse)
    grants = _read_grants(spark, options)
    measures = [STANDARD_MEASURES[name] for name in options.measures]
    result, _ = route_query(
        warehouse, measures, options.by, filters, options.reader, grants
    )
    return result.orderBy(*options.by) if options.by else result


def _run_sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run SQL over the gold tables and the analytical views."""
    publish_views(
        Warehouse.at(spark, options.warehouse).gold.open(), _resolve_as_of(options)
    )
    return spark.sql(options.statement)


def _show_run_log(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the run log, latest first."""
    runs = Warehouse.at(spark, options.warehouse).run_log.state()
    return runs.orderBy("start_time", ascending=False)


def _reconcile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reconcile order lines and revenue between the source and the warehouse layers."""
    return reconcile_layers(
        _create_source(spark, options), Warehouse.at(spark, options.warehouse)
    )


def _check_versions(spark: SparkSession, options: Namespace) -> DataFrame:
    """Check the stored customer and product dimensions for overlapping versions."""
    return check_star_versions(Warehouse.at(spark, options.warehouse).gold.open())


def _list_queries(spark: SparkSession, options: Namespace) -> str:
    """List the predefined queries."""
    descriptions = {
        name: query.__doc__.splitlines()[0]
        for name, query in discover_queries().items()
    }
    return "\n".join(
        f"{name:32}{description}" for name, description in descriptions.items()
    )


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query directly against a directory of Parquet tables."""
    return discover_queries()[options.name](spark, options.source)


def _create_source(spark: SparkSession, options: Namespace) -> Source:
    source_cls = JdbcSource if options.source.startswith("jdbc:") else ParquetSource
    return source_cls(spark, options.source)


def _read_grants(spark: SparkSession, options: Namespace) -> DataFrame | None:
    if options.reader and not options.grants:
        raise RequestError("--reader needs --grants")
    return spark.read.parquet(options.grants) if options.grants else None


def _open_source_and_warehouse(
    spark: SparkSession, options: Namespace
) -> tuple[Source, Warehouse]:
    return _create_source(spark, options), Warehouse.at(
        spark, options.warehouse, Calendar(*options.years)
    )


def _resolve_as_of(options: Namespace) -> date:
    return options.as_of or utc_now().date()
