"""Continuous warehouse feed: newly appended bronze rows go through the silver, dimension and
fact merges once per micro-batch, in that order.

The merges order versions by ingest time rather than by arrival, so any split of bronze into
batches - and a batch replayed after a restart - leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotelake.plans.warehouse import Warehouse, apply_bronze_rows

DEFAULT_TRIGGER = "1 minute"


def stream_warehouse(
    bronze: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    as_of,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the feed over a streaming bronze DataFrame."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        # Start from the newest snapshot: a batch that broke off before left no trace.
        current = Warehouse(wh.spark, wh.root, wh.base_bronze)
        # The batch is read by every step (silver, dimension, bars); keep it for the batch's
        # duration instead of re-reading the source each time.
        rows = batch.persist()
        try:
            apply_bronze_rows(current, rows, as_of, incoming_wins=False)
            current.commit()
        finally:
            rows.unpersist()

    writer = bronze.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
