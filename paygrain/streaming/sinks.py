"""Streaming sinks that write to keyed stores.

Writes are idempotent: a micro-batch replayed after a restart upserts the same rows, so no data is lost or
duplicated. The streaming checkpoint is saved in the store's directory, and the two must be kept together.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paygrain.sources.keyed_store import KeyedStore

COMPACT_AFTER_BATCHES = 20


def start(
    stream_df: DataFrame,
    store: KeyedStore,
    write_batch: Callable[[DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start a foreachBatch query. `every` is a trigger interval such as '5 minutes', or None for availableNow."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: write_batch(batch_df))
        .option("checkpointLocation", f"{store.folder}/_stream")
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    agg_df: DataFrame, store: KeyedStore, every: str | None
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation so that `store.index()` reflects its current state."""

    def upsert_batch(batch_df: DataFrame) -> None:
        store.upsert(batch_df)
        if len(store.batches()) > COMPACT_AFTER_BATCHES:
            store.compact()

    return start(agg_df, store, upsert_batch, every)
