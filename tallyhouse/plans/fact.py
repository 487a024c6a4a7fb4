"""The sales fact table: one row per order line with a matching date, customer and product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key
from tallyhouse.functions.money import MONEY
from tallyhouse.operators.joins import LookupChain
from tallyhouse.operators.ranges import RANGE, RangePartitioner, sample_for_ranges
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.operators.sizing import (
    broadcast_if_fits,
    fits_broadcast,
    fixed_partitions,
    explicit_partitions,
    repartition_if_needed,
)
from tallyhouse.plans import dimensions as dims
from tallyhouse.plans import silver
from tallyhouse.session import map_concurrently
from tallyhouse.sources.readers import TableReader
from tallyhouse.sources.store import Edition, materialize
from tallyhouse.sources.table import ID, Table, required

# Natural keys are stored alongside surrogate keys so that queries across a customer's versions
# avoid a join with the largest dimension.
FACT_SALES = Table(
    "fact_sales",
    key=("sales_order_detail_id",),
    fields=(
        required("fact_sales_key", ID),
        required("sales_order_id", ID),
        required("sales_order_detail_id", ID),
        required("order_date_key", "int"),
        required("customer_key", ID),
        required("product_key", ID),
        required("territory_key", ID),
        required("sales_person_key", ID),
        required("customer_id", ID),
        required("version_no", "int"),
        required("product_id", ID),
        required("territory_id", ID),
        required("sales_person_id", ID),
        required("order_qty", "int"),
        required("unit_price", MONEY),
        required("unit_price_discount", MONEY),
        required("line_total", MONEY),
        required("standard_cost", MONEY),
        required("tax_amt", MONEY),
        required("freight", MONEY),
        required("gross_margin", MONEY),
        required("calendar_year", "int"),
    ),
    partition_by="calendar_year",
    sort_by=("order_date_key", "product_id"),
    clustered=True,
)

_ORDER = "sales_order_id"
_LINE = "sales_order_detail_id"
_HEADER_COLUMNS = ("order_date", "customer_id", "territory_id", "sales_person_id")
_SORT_COLUMNS = (*FACT_SALES.sort_by, *FACT_SALES.key)


def build_facts_from_silver(order_lines: DataFrame, star: TableReader) -> DataFrame:
    """Build facts from silver order lines and the dimensions in ``star``, clustered for writing.

    Lines in an order share a header, so four of the five dimension keys are resolved per order.
    Joining them back reuses the shuffle that clusters the lines, which moves only line-level
    columns.
    """
    num_partitions = fixed_partitions(order_lines)
    dated_lines = _with_date_key(
        order_lines.withColumn("order_date", F.col("order_date").cast("date"))
    )
    partitioner = RangePartitioner.of(
        sample_for_ranges(dated_lines, _LINE, num_partitions),
        _SORT_COLUMNS,
        num_partitions,
    )
    lines = partitioner.label(dated_lines).drop("order_date_key")
    headers = lines.select(RANGE, _ORDER, *_HEADER_COLUMNS).distinct()
    orders = _with_order_keys(headers, star, origin=order_lines).drop("order_date")
    enriched_lines = _repartition_with_product_key(
        lines.drop(*_HEADER_COLUMNS), partitioner, star, origin=order_lines
    )
    # Including the year in the join key lets year filters push down to both sides of the join,
    # ahead of the shuffle.
    return enriched_lines.join(
        partitioner.deal(orders).hint("shuffle_hash"), [RANGE, _ORDER, "calendar_year"]
    )


def build_facts_from_orders(
    lines: DataFrame, headers: DataFrame, star: TableReader, clustered: bool = False
) -> DataFrame:
    """Build facts from raw order lines and headers. ``lines`` must contain complete orders.

    Four of the five dimension keys are resolved on the headers before joining them to the lines.
    Set ``clustered`` when writing the result; otherwise the store computes it twice to find the
    range boundaries.
    """
    allocated_lines = silver.allocate_charges(
        lines, _with_order_keys(headers, star, origin=headers)
    )
    if not clustered:
        return _with_product(allocated_lines, star, origin=lines)
    num_partitions = fixed_partitions(lines)
    sample = F.broadcast(
        sample_for_ranges(
            lines.select(_ORDER, _LINE, "product_id"), _LINE, num_partitions
        )
    )
    partitioner = RangePartitioner.of(
        _with_date_key(headers).join(sample, _ORDER), _SORT_COLUMNS, num_partitions
    )
    return _repartition_with_product_key(
        partitioner.label(allocated_lines), partitioner, star, origin=lines
    )


def gross_margin() -> Column:
    """Return line revenue minus the current cost of goods, excluding tax and freight."""
    return F.expr("line_total - standard_cost * order_qty")


def classify_lines(
    lines: DataFrame, headers: DataFrame, star: TableReader
) -> DataFrame:
    """Add ``line_state``: the first reason a line is excluded from the fact table, or ``fact``.

    Three of the four reasons apply at the order level. Lines are joined only to irregular orders,
    which are usually few enough to avoid shuffling the lines.
    """
    order_date = F.col("order_date").cast("date")
    dated_headers = headers.select(
        "sales_order_id", "customer_id", date_key(order_date).alias("date_key")
    )
    order_lookups = (
        LookupChain.of(dated_headers, "sales_order_id")
        .flag(star.read(dims.DIM_DATE), "date_key", name="has_day")
        .flag(
            star.read(dims.DIM_CUSTOMER).filter("is_current"),
            "customer_id",
            name="has_customer",
        )
    )
    line_lookups = (
        LookupChain.of(lines, "sales_order_detail_id")
        .left(_find_irregular_orders(lines, order_lookups.rows), "sales_order_id")
        .flag(
            star.read(dims.DIM_PRODUCT).filter("is_current"),
            "product_id",
            name="has_product",
        )
    )
    state_expr = """CASE WHEN sales_order_id IS NULL THEN 'waiting'
                    WHEN order_state IS NOT NULL THEN order_state
                    WHEN NOT has_product THEN 'no_product'
                    ELSE 'fact' END AS line_state"""
    return line_lookups.rows.selectExpr(*lines.columns, state_expr)


def count_orphan_facts(star: TableReader) -> int:
    """Count fact rows with no match in at least one of the five dimensions.

    Orphans are rare, so the distinct keys are checked first to avoid shuffling the fact table.
    """
    dates = star.read(dims.DIM_DATE).select(F.col("date_key").alias("order_date_key"))
    dims_by_key = {"order_date_key": dates} | {
        k: star.read(t) for t, k in dims.SURROGATE_KEYS.items()
    }
    dims_by_key["product_key"] = dims_by_key["product_key"].filter("is_current")
    facts = star.read(FACT_SALES)

    foreign_keys = facts.select(
        F.posexplode(F.array(*dims_by_key)).alias("dimension", "key")
    ).distinct()
    dim_keys = [
        dim_df.select(F.col(key).alias("key")) for key, dim_df in dims_by_key.items()
    ]
    if foreign_keys.join(
        union_with_label("dimension", dict(enumerate(dim_keys))),
        foreign_keys.columns,
        "left_anti",
    ).isEmpty():
        return 0
    lookups = LookupChain.of(facts, "sales_order_detail_id")
    for key, dim_df in dims_by_key.items():
        lookups = lookups.flag(dim_df, key, name=f"found_{key}")
    return lookups.rows.filter(
        " OR ".join(f"NOT found_{key}" for key in dims_by_key)
    ).count()


def reload_years(
    edition: Edition, updates: DataFrame, in_place_of: DataFrame | None = None
) -> list[int]:
    """Upsert facts by rewriting only the affected year partitions, and return those years.

    ``updates`` replaces the stored facts that match a row of ``in_place_of`` (for example, order
    IDs) or, by default, those with the same line ID. The operation is idempotent.
    """
    updates = materialize(FACT_SALES.conform(updates), "arrivals")
    replace_keys = (
        updates.select(*FACT_SALES.key) if in_place_of is None else in_place_of
    )
    stored = edition.read_or_empty(FACT_SALES)
    matched = stored.join(replace_keys, replace_keys.columns, "left_semi")
    key_columns = dict.fromkeys([*replace_keys.columns, "calendar_year"])
    superseded = materialize(matched.select(*key_columns), "superseded")
    affected_years = updates.select("calendar_year").union(
        superseded.select("calendar_year")
    )
    years = sorted(year for (year,) in affected_years.distinct().collect())
    retained = stored.filter(F.col("calendar_year").isin(years))
    # Most incoming rows are inserts, so the few superseded keys can usually be broadcast instead
    # of shuffling entire year partitions.
    if not superseded.isEmpty():
        retained = retained.join(
            broadcast_if_fits(superseded), replace_keys.columns, "left_anti"
        )
    edition.replace_partitions(FACT_SALES, retained.unionByName(updates), years)
    return years


def rewrite_changed_years(edition: Edition, facts: DataFrame) -> list[int]:
    """Replace the fact table with ``facts``, rewriting only changed years, and return those years.

    Year partitions are compared by row count and a 128-bit checksum to avoid joining the tables.
    """
    fact_dfs = [FACT_SALES.conform(facts), edition.read_or_empty(FACT_SALES)]
    new_checksums, stored_checksums = map_concurrently(
        facts.sparkSession, _year_checksums, fact_dfs
    )
    years = sorted(
        year
        for year in new_checksums | stored_checksums
        if new_checksums.get(year) != stored_checksums.get(year)
    )
    if years or not edition.is_loaded(FACT_SALES):
        changed = facts.filter(F.col("calendar_year").isin(years))
        edition.replace_partitions(FACT_SALES, changed, years)
    return years


def _find_irregular_orders(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Find orders in ``lines`` with missing or duplicate headers or an unknown date or customer."""
    num_partitions = explicit_partitions(lines)
    order_ids = repartition_if_needed(
        lines.select(_ORDER).distinct(), num_partitions, _ORDER
    )
    state_expr = """CASE WHEN has_day IS NULL THEN 'waiting'
                    WHEN NOT has_day THEN 'outside_calendar'
                    WHEN NOT has_customer THEN 'no_customer' END AS order_state"""
    orders = order_ids.join(
        repartition_if_needed(headers, num_partitions, _ORDER), _ORDER, "left"
    ).selectExpr(_ORDER, state_expr, f"count(*) OVER (PARTITION BY {_ORDER}) AS copies")
    irregular = orders.filter("order_state IS NOT NULL OR copies > 1").drop("copies")
    return materialize(irregular.hint("rebalance"), "irregular-orders")


def _year_checksums(facts: DataFrame) -> dict[int, list]:
    hashes = [F.xxhash64(F.lit(seed), *FACT_SALES.columns) for seed in range(2)]
    hash_sums = [F.sum(row_hash.cast("decimal(28,0)")) for row_hash in hashes]
    year_stats = facts.groupBy("calendar_year").agg(F.count("*"), *hash_sums)
    return {year: stats for year, *stats in year_stats.collect()}


def _with_date_key(df: DataFrame) -> DataFrame:
    order_date = F.col("order_date").cast("date")
    return df.withColumns(
        {"order_date_key": date_key(order_date), "calendar_year": F.year(order_date)}
    )


def _with_order_keys(df: DataFrame, star: TableReader, origin: DataFrame) -> DataFrame:
    order_date = F.col("order_date").cast("date")
    dates = star.read(dims.DIM_DATE).select(F.col("date_key").alias("order_date_key"))
    customer_versions = star.read(dims.DIM_CUSTOMER).select(
        "customer_id", "customer_key", "version_no", "valid_from", "valid_to"
    )
    territories = star.read(dims.DIM_TERRITORY).select("territory_id", "territory_key")
    sales_reps = star.read(dims.DIM_SALES_PERSON).select(
        F.col("business_entity_id").alias("sales_person_id"), "sales_person_key"
    )
    unknown_territory = {
        "territory_id": dims.UNKNOWN_ID,
        "territory_key": dims.UNKNOWN_KEY,
    }
    unknown_sales_rep = {
        "sales_person_id": dims.UNKNOWN_ID,
        "sales_person_key": dims.UNKNOWN_KEY,
    }
    return (
        LookupChain.of(_with_date_key(df), _ORDER, origin=_with_date_key(origin))
        .inner(dates, "order_date_key")
        .as_of(customer_versions, "customer_id", day=order_date)
        .or_default(territories, "territory_id", default=unknown_territory)
        .or_default(sales_reps, "sales_person_id", default=unknown_sales_rep)
        .rows
    )


def _repartition_with_product_key(
    lines: DataFrame,
    partitioner: RangePartitioner,
    star: TableReader,
    origin: DataFrame,
) -> DataFrame:
    """Range-partition the lines and join the product dimension.

    A broadcast join runs after the shuffle to keep product columns out of it. Otherwise the join
    runs first, since it would undo the range partitioning.
    """
    if fits_broadcast(star.read(dims.DIM_PRODUCT), beside=origin):
        return _with_product(partitioner.deal(lines), star, origin)
    return partitioner.deal(_with_product(lines, star, origin))


def _with_product(lines: DataFrame, star: TableReader, origin: DataFrame) -> DataFrame:
    products = star.read(dims.DIM_PRODUCT).filter("is_current")
    lookups = LookupChain.of(lines, "sales_order_detail_id", origin=origin).inner(
        products.select("product_id", "product_key", "standard_cost"), "product_id"
    )
    # The line ID is unique and stable, so reusing it avoids generating keys for the largest table.
    return lookups.rows.withColumns(
        {
            "fact_sales_key": F.col("sales_order_detail_id"),
            "tax_amt": F.col("allocated_tax_amt"),
            "freight": F.col("allocated_freight"),
            "gross_margin": gross_margin(),
        }
    )
