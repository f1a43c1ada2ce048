"""Price alerts on the quote topic: one whenever a ticker has moved far enough since its last alert.

Each ticker has a reference price, which every alert sets anew.  A quote's effect depends on the alert
before it, so a ticker's quotes pass in order through one task, as a stream that is never held whole.
The references after a micro-batch are written under its id, beside its alerts; a batch repeated after
a stop starts from the same references and replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.schemas import PRICE
from quotelake.sources.envelopes import classify, event_time, to_price

MOVE_PERCENT = 3
#: The order of a ticker's messages.
MESSAGE_ORDER = ["timestamp", "topic", "partition", "offset"]
#: Prices have four decimal places; without the point they are whole numbers, compared exactly.
_UNIT = 10_000


def accepted_quotes(envelopes: DataFrame, as_of) -> DataFrame:
    """The messages that staging accepts, with ticker, event time and price; prices that round to 0 are
    left out."""
    accepted = classify(envelopes, as_of).where("reason is null")
    return accepted.select(*MESSAGE_ORDER, "ticker", event_time(as_of).alias("time"), to_price(F.col("price")).alias("price")).where("price > 0")


def first_references(staging: DataFrame) -> DataFrame:
    """Each ticker's latest staging price above 0, the highest of several at that time."""
    return staging.where("price > 0").groupBy("ticker").agg(F.max_by("price", F.struct("time", "price")).alias("price"))


def reference_moves(quotes: DataFrame, references: DataFrame, percent: int = MOVE_PERCENT) -> DataFrame:
    """The quotes that set their ticker's reference price, in `reference` the one before in units of
    0.0001.  It is null for those that set the first one, the given `references` among them."""
    both = quotes.withColumn("is_quote", F.lit(True)).unionByName(references.withColumn("is_quote", F.lit(False)), allowMissingColumns=True)
    both = both.withColumn("units", (F.col("price") * _UNIT).cast("bigint"))
    in_order = both.repartition("ticker").sortWithinPartitions("ticker", "is_quote", *MESSAGE_ORDER)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, reference = None, None
        for batch in batches:
            kept, before = [], []
            for i, (ticker, units) in enumerate(zip(batch["ticker"].to_pylist(), batch["units"].to_pylist())):
                if ticker != current:
                    current, reference = ticker, None
                if reference is None or abs(units - reference) * 100 >= percent * reference:
                    kept.append(i)
                    before.append(reference)
                    reference = units
            yield batch.take(pa.array(kept, pa.int64())).append_column("reference", pa.array(before, pa.int64()))

    return in_order.mapInArrow(follow, in_order.withColumn("reference", F.lit(None).cast("bigint")).schema)


def to_alerts(moves: DataFrame) -> DataFrame:
    """Moves that had a reference, with how far the price went from it."""
    reference = (F.col("reference").cast("decimal(22,0)") / _UNIT).cast(PRICE)
    moved = (F.col("units") - F.col("reference")).cast("double") / F.col("reference")
    return moves.where("reference is not null").select(
        "topic", "partition", "offset", "ticker", "time", "price", reference.alias("reference_price"),
        (moved * 100).alias("move_percent"), F.when(moved > 0, "up").otherwise("down").alias("direction"),
    )


def stream_price_alerts(
    envelopes: DataFrame, staging: DataFrame, path: str, as_of, available_now: bool = False, trigger: str = "15 seconds"
) -> StreamingQuery:
    """Start the stream of envelopes into the alert table under `path`.  `staging` gives the references of
    the first batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = spark.read.parquet(f"{path}/references/{batch_id - 1}") if batch_id else first_references(staging)
        moves = f"{path}/moves/{batch_id}"
        reference_moves(accepted_quotes(batch, as_of), known).write.mode("overwrite").parquet(moves)
        written = spark.read.parquet(moves)
        # References given to a batch come back among its moves, so no ticker is forgotten.
        latest = F.max_by("price", F.struct("is_quote", *MESSAGE_ORDER)).alias("price")
        written.groupBy("ticker").agg(latest).write.mode("overwrite").parquet(f"{path}/references/{batch_id}")
        to_alerts(written).write.mode("overwrite").parquet(f"{path}/alerts/batch_id={batch_id}")

    writer = envelopes.writeStream.option("checkpointLocation", f"{path}/checkpoint").foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts so far."""
    return spark.read.parquet(f"{path}/alerts").drop("batch_id")
