"""Exactly-once writes of streaming micro-batches to a store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.errors import WarehouseError
from tallyhouse.sources.store import Edition, Store


def start_job(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[Edition, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` and publishes each batch's writes as one edition.

    The edition records the batch ID, so a batch that Spark replays after a restart is skipped if
    already published and otherwise reprocessed from the last edition. The checkpoint is kept in
    the store, so restarting on the same store resumes the query. If ``every`` gives a trigger
    interval, such as ``"1 minute"``, the query keeps running. Otherwise it processes the
    available data and stops.
    """
    edition = store.open()

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_published_id = edition.notes.get("batch_no", -1)
        if batch_id < last_published_id:
            raise WarehouseError(
                f"the checkpoint of {store.folder.path} is older than its tables"
            )
        if batch_id > last_published_id:
            process_batch(edition, batch_df)
            edition.publish(batch_no=batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", (store.folder / "checkpoint").path)
        .trigger(**trigger)
        .start()
    )
