"""One-minute bars kept up to date from a stream of clean ticks.

Each micro-batch reduces its ticks to partial bars, one for each ticker and minute it touches.  After
every few batches the partial bars of minutes that ended longer ago than a delay are merged into
finished bars, by date; a tick that comes later still reopens its bar the next time.  So a reader
merges few files however long the stream runs, and a tick counts however late it comes.  Each batch
is committed with its id, so one that is repeated after a stop counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.plans.snapshots import Snapshots
from quotelake.schemas import PRICE, TURNOVER

STREAM_BAR_COLUMNS = [
    "ticker",
    "bucket_minute",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "turnover",
    "source_rows",
]


def partial_bars(ticks: DataFrame, time_col: str = "time") -> DataFrame:
    """The bars of one batch of ticks with `ticker`, `price`, `high`, `low` and `volume`, and the
    times of their first and last tick."""
    bars = ticks.where(F.col(time_col).isNotNull()).groupBy("ticker", F.date_trunc("minute", time_col).alias("bucket_minute"))
    return bars.agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        F.min_by("price", time_col).cast(PRICE).alias("open_price"),
        F.max("high").cast(PRICE).alias("high_price"),
        F.min("low").cast(PRICE).alias("low_price"),
        F.max_by("price", time_col).cast(PRICE).alias("close_price"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.sum(F.col("price") * F.col("volume")).cast(TURNOVER).alias("turnover"),
        F.count(F.lit(1)).cast("bigint").alias("source_rows"),
    )


def merge_bars(parts: DataFrame) -> DataFrame:
    """One bar for each ticker and minute from all its partial bars."""
    return parts.groupBy("ticker", "bucket_minute").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.min_by("open_price", "first_at").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "last_at").alias("close_price"),
        F.sum("volume").alias("volume"),
        F.sum("turnover").cast(TURNOVER).alias("turnover"),
        F.sum("source_rows").alias("source_rows"),
    )


def _add_batch(tables: Snapshots, ticks: DataFrame, batch_id: int, delay: str, merge_every: int) -> None:
    if tables.has("last_batch") and tables.read("last_batch").first()["batch_id"] >= batch_id:
        return
    spark = tables.spark
    tables.write("partial_bars", partial_bars(ticks).withColumn("batch_id", F.lit(batch_id)), ("batch_id",))
    if len(tables.parts["partial_bars"]) >= merge_every:
        parts = tables.read("partial_bars").drop("batch_id")
        ended = F.col("bucket_minute") < parts.agg(F.max("last_at") - F.expr(f"INTERVAL {delay}")).scalar()
        closing = parts.where(ended).withColumn("date", F.to_date("bucket_minute"))
        if tables.has("bars"):
            dates = [r["date"] for r in closing.select("date").distinct().collect()]
            closing = closing.unionByName(tables.read("bars").where(F.col("date").isin(dates)))
        tables.write("bars", merge_bars(closing).withColumn("date", F.to_date("bucket_minute")), ("date",))
        still_open = merge_bars(parts.where(~ended)).withColumn("batch_id", F.lit(batch_id))
        tables.write("partial_bars", still_open, ("batch_id",), replace=True)
    tables.write("last_batch", spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1))
    tables.commit()


def write_bars(
    ticks: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    trigger: str = "15 seconds",
    delay: str = "10 MINUTES",
    merge_every: int = 16,
) -> StreamingQuery:
    """Start the stream of ticks into bars under `path`.  Every `merge_every` batches, minutes that began
    more than `delay` before the newest tick are merged into finished bars."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        _add_batch(Snapshots(batch.sparkSession, path), batch, batch_id, delay, merge_every)

    writer = ticks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Every bar over all ticks received so far."""
    tables = Snapshots(spark, path)
    parts = tables.read("partial_bars").drop("batch_id")
    if tables.has("bars"):
        parts = parts.unionByName(tables.read("bars").drop("date"))
    return merge_bars(parts).select(*STREAM_BAR_COLUMNS)
