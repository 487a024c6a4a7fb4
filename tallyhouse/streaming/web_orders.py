"""Streaming jobs that consume the web order change data capture (CDC) feed."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import hour_start, utc_now
from tallyhouse.functions.money import MONEY_SUM
from tallyhouse.operators.joins import LookupChain
from tallyhouse.operators.reshape import union_with_label, sum_by
from tallyhouse.plans import bronze, web_orders
from tallyhouse.plans.dimensions import UNKNOWN_TERRITORY
from tallyhouse.session import run_concurrently
from tallyhouse.sources import operational as oltp
from tallyhouse.sources.readers import ParquetSource, TableReader
from tallyhouse.sources.store import Edition, Store
from tallyhouse.sources.table import ID, TEXT, TIME, Table, required
from tallyhouse.streaming.runner import start_job

_CHANGES = replace(oltp.WEB_ORDER_CHANGES, sort_by=("change_seq",), by_key_block=True)

ACCEPTED_CHANGES = _CHANGES.plus(*bronze.AUDIT_FIELDS)
QUARANTINE = replace(ACCEPTED_CHANGES, name="quarantine").plus(
    required("reject_reason", TEXT)
)

COUNTED_INSERTS = replace(
    _CHANGES,
    name="counted_inserts",
    fields=_CHANGES.pick(
        "change_seq", "commit_ts", "arrival_ts", "territory_id", "sub_total"
    ),
)

HOURLY_INTAKE = Table(
    "hourly_intake",
    key=("hour_start", "region_group"),
    fields=(
        required("hour_start", TIME),
        required("region_group", TEXT),
        required("insert_count", "bigint"),
        required("revenue", MONEY_SUM),
        required("late_count", "bigint"),
    ),
)

NET_REVENUE = Table(
    "net_revenue",
    key=("order_day", "territory_id"),
    fields=(
        required("order_day", "date"),
        required("territory_id", ID),
        required("order_count", "bigint"),
        required("revenue", MONEY_SUM),
        required("tax_amt", MONEY_SUM),
        required("freight", MONEY_SUM),
    ),
)


def start_ingest(
    source: ParquetSource, store: Store, every: str | None = None
) -> StreamingQuery:
    """Ingest each change once: into bronze if valid for the order header, else into quarantine."""

    def ingest_batch(edition: Edition, batch_df: DataFrame) -> None:
        audited = bronze.stamp(batch_df, utc_now(), source.name)
        validated = audited.withColumn("reject_reason", web_orders.reject_reason())
        is_valid = F.isnull("reject_reason")
        run_concurrently(
            store.spark,
            lambda: edition.insert_missing(
                ACCEPTED_CHANGES, validated.filter(is_valid)
            ),
            lambda: edition.insert_missing(QUARANTINE, validated.filter(~is_valid)),
        )

    return start_job(source.stream(oltp.WEB_ORDER_CHANGES), store, ingest_batch, every)


def landed_changes(edition: Edition) -> DataFrame:
    """Return every ingested change with its destination and reject reason."""
    null_reason = F.lit(None).cast("string").alias("reject_reason")
    destinations = {
        "bronze": edition.read_or_empty(ACCEPTED_CHANGES).select("*", null_reason),
        "quarantine": edition.read_or_empty(QUARANTINE),
    }
    return union_with_label("destination", destinations).select(
        "change_seq",
        "sales_order_id",
        "change_op",
        "commit_ts",
        "destination",
        "reject_reason",
    )


def start_upsert(
    source: ParquetSource, store: Store, every: str | None = None
) -> StreamingQuery:
    """Merge changes into the web orders table, first seeded from the source's online orders."""
    edition = store.open()
    if not edition.is_loaded(web_orders.ORDERS):
        web_orders.seed_orders(
            edition, source.read(oltp.ORDER_HEADERS).filter("online_order_flag")
        )
        edition.publish()
    return start_job(
        source.stream(oltp.WEB_ORDER_CHANGES), store, web_orders.merge_changes, every
    )


def start_hourly_intake(
    source: ParquetSource, store: Store, every: str | None = None
) -> StreamingQuery:
    """Count new web orders by event-time hour and region group.

    An insert that arrives over an hour late still counts in its event-time hour, and also in
    ``late_count``. Updates and deletes do not retract earlier counts.
    """

    def update_hourly_totals(edition: Edition, batch_df: DataFrame) -> None:
        inserts = web_orders.valid_changes(batch_df).filter("change_op = 'I'")
        new_inserts = edition.insert_missing(COUNTED_INSERTS, inserts)
        increments = _with_territory(new_inserts, source, "region_group").select(
            hour_start(F.col("commit_ts")).alias("hour_start"),
            "region_group",
            F.lit(1).alias("insert_count"),
            F.col("sub_total").alias("revenue"),
            F.expr("int(arrival_ts > commit_ts + INTERVAL 1 HOUR) AS late_count"),
        )
        edition.replace(
            HOURLY_INTAKE, _add_to_stored_totals(edition, HOURLY_INTAKE, increments)
        )

    return start_job(
        source.stream(oltp.WEB_ORDER_CHANGES), store, update_hourly_totals, every
    )


def start_net_revenue(
    source: ParquetSource, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain daily web revenue by territory, counting only the latest state of each order.

    Each batch retracts the previous state of the changed orders and adds their new state. The
    state includes the resolved territory, so a retraction applies where the order was counted.
    """

    def build_increments(orders: DataFrame, sign: int) -> DataFrame:
        return orders.filter("NOT is_deleted").selectExpr(
            "date(order_date) AS order_day",
            "territory_id",
            f"{sign} AS order_count",
            f"{sign} * sub_total AS revenue",
            f"{sign} * tax_amt AS tax_amt",
            f"{sign} * freight AS freight",
        )

    def update_net_revenue(edition: Edition, batch_df: DataFrame) -> None:
        resolve_territory = partial(_with_territory, source=source)
        before, after = web_orders.merge_changes(
            edition, batch_df, refine=resolve_territory
        )
        increments = build_increments(after, 1).unionByName(
            build_increments(before, -1)
        )
        totals = _add_to_stored_totals(edition, NET_REVENUE, increments)
        edition.replace(NET_REVENUE, totals.filter("order_count > 0"))

    return start_job(
        source.stream(oltp.WEB_ORDER_CHANGES), store, update_net_revenue, every
    )


def _with_territory(
    changes: DataFrame, source: TableReader, *attributes: str
) -> DataFrame:
    territories = source.read(oltp.TERRITORIES).select("territory_id", *attributes)
    lookup_chain = LookupChain.of(changes, "change_seq")
    return lookup_chain.or_default(
        territories, "territory_id", default=UNKNOWN_TERRITORY
    ).rows


def _add_to_stored_totals(
    edition: Edition, totals: Table, increments: DataFrame
) -> DataFrame:
    """Return the stored totals plus the increments. The table grows with time, not feed volume."""
    amount_cols = [name for name in totals.columns if name not in totals.key]
    return sum_by(
        edition.read_or_empty(totals).unionByName(increments), totals.key, amount_cols
    )
