"""Continuous ingest: landed listing rows as a stream, taken in by an observation store.

The store decides by path what is new and commits each micro-batch as a whole,
so a micro-batch that Spark repeats after a stop adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skytrace.plans.store import ObservationStore


def stream_ingest(store: ObservationStore, listing: DataFrame, available_now: bool = True) -> ObservationStore:
    """Run the streaming ingest of ``listing`` (a streaming DataFrame of listing rows).

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running in the background.
    """
    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        if not batch.isEmpty():
            store.take_in(batch)

    writer = (listing.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", f"{store.path}/checkpoint"))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return store
