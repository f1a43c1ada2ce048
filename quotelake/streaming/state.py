"""Change inference on a stream of provider rows, keeping each ticker's last price as state.

Each micro-batch runs the batch form of the inference, whose lag spreads a busy ticker over many
tasks, with every ticker's last price so far put before its rows.  The last prices after a batch are
written under its id, beside its rows; a batch that is repeated after a stop starts from the same
prices and replaces what it wrote.  Rows of one ticker are expected in fetch-time order across
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.operators.change import fetch_order, infer_change
from quotelake.sources.provider import normalize_provider

CHANGE_COLUMNS = ["ticker", "fetched_at", "price", "change", "base", "percent_change"]


def infer_batch(raw: DataFrame, last: DataFrame | None, as_of) -> DataFrame:
    """The inferred changes of one batch of provider rows, after the `last` (ticker, fetched_at, price)."""
    ticks = normalize_provider(raw, as_of).select("ticker", "fetched_at", "price", "given_change", "volume", F.lit(False).alias("before"))
    if last is not None:
        # A microsecond earlier, so that rows fetched at the same time come after it.
        earlier = F.timestamp_micros(F.unix_micros("fetched_at") - 1)
        known = last.select("ticker", earlier.alias("fetched_at"), "price", F.lit(None).cast("double").alias("given_change"), F.lit(0).cast("bigint").alias("volume"), F.lit(True).alias("before"))
        ticks = ticks.unionByName(known)
    return infer_change(ticks).where(~F.col("before"))


def stream_infer_change(raw: DataFrame, path: str, as_of, available_now: bool = False, trigger: str = "15 seconds") -> StreamingQuery:
    """Start the stream of provider rows into inferred changes and last prices under `path`."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = spark.read.parquet(f"{path}/last_prices/{batch_id - 1}") if batch_id else None
        rows = f"{path}/changes/batch_id={batch_id}"
        infer_batch(batch, last, as_of).select(*CHANGE_COLUMNS, "given_change", "volume").write.mode("overwrite").parquet(rows)
        newest = F.max_by("price", F.struct(*fetch_order()[:2], F.col("given_change"), F.col("volume"))).alias("price")
        prices = spark.read.parquet(rows).groupBy("ticker").agg(newest, F.max("fetched_at").alias("fetched_at"))
        if last is not None:
            prices = prices.unionByName(last.join(prices.select("ticker"), "ticker", "left_anti"))
        prices.write.mode("overwrite").parquet(f"{path}/last_prices/{batch_id}")

    writer = raw.writeStream.option("checkpointLocation", f"{path}/checkpoint").foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """All changes inferred so far."""
    return spark.read.parquet(f"{path}/changes").select(*CHANGE_COLUMNS)
