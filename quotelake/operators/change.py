"""Price change inference and derived quote fields for publishing provider rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.operators.windows import lag_across_chunks
from quotelake.sources.envelopes import STAGING_DEFAULT_SOURCE

# Estimated intraday high and low as a band around the price.
HIGH_FACTOR = 1.02
LOW_FACTOR = 0.98


def change_from_base(price: Column, given_change: Column, previous_price: Column):
    """(base, change, percent) for one row: base is price - given change, else the previous
    price; percent is change / base x 100, or 0 when base is 0."""
    base = F.when(given_change.isNotNull(), price - given_change).otherwise(previous_price)
    change = price - base
    pct = F.when(base == 0, F.lit(0.0)).otherwise(change / base * 100)
    return base, change, pct


def fetch_order() -> list[Column]:
    return [F.col("fetched_at"), F.col("price"), F.col("given_change").asc_nulls_first(), F.col("volume")]


def infer_change(ticks: DataFrame) -> DataFrame:
    """Add base, change and percent_change to normalised provider rows.

    Without a given change the base is the ticker's previous price by fetch time (its own price
    on its first row).  The lag runs per (ticker, minute) and bridges minutes through a small
    per-minute summary, so one busy ticker does not become one task.
    """
    chunked = ticks.withColumn("_chunk", F.date_trunc("minute", F.col("fetched_at")))
    with_prev = lag_across_chunks(chunked, "ticker", "_chunk", fetch_order(), "price", "_prev_price")
    prev = F.coalesce(F.col("_prev_price"), F.col("price"))
    base, change, pct = change_from_base(F.col("price"), F.col("given_change"), prev)
    return with_prev.select(
        "*", base.alias("base"), change.alias("change"), pct.alias("percent_change")
    ).drop("_chunk", "_prev_price")


WIRE_OUTPUT = [
    "key",
    "ticker",
    "price",
    "volume",
    "change",
    "percent_change",
    "high",
    "low",
    "open_price",
    "close_price",
    "quote_time",
    "ingest_time",
    "data_source",
]


EXACT = "decimal(38,12)"


def half_up(value: Column, places: int = 2) -> Column:
    """Round an exact decimal half-up and hand it back as a double."""
    return F.round(value, places).cast("double")


def derive_quote(changed: DataFrame) -> DataFrame:
    """Wire quotes: prices and changes rounded half-up to 2 places, high and low as a +-2% band,
    open as the change base (the price when the base is 0), close as the unrounded price.

    Rounding runs on exact decimals (a provider's 40.75 x 1.02 is 41.565, which rounds to
    41.57), not on the nearest binary double, which may fall just below the tie.
    """
    p = F.col("price")
    price = p.cast(EXACT)
    given = F.col("given_change").cast(EXACT)
    base = F.when(F.col("given_change").isNotNull(), price - given).otherwise(F.col("base").cast(EXACT))
    change = price - base
    pct = F.when(base == 0, F.lit(0).cast(EXACT)).otherwise(F.try_divide(change * 100, base))
    key = F.when(F.col("ticker").isNull() | (F.col("ticker") == ""), F.lit("NA")).otherwise(F.col("ticker"))
    open_price = F.when(base == 0, price).otherwise(base)
    return changed.select(
        key.alias("key"),
        "ticker",
        half_up(price).alias("price"),
        "volume",
        half_up(change).alias("change"),
        half_up(pct).alias("percent_change"),
        half_up(price * F.lit(HIGH_FACTOR).cast("decimal(4,2)")).alias("high"),
        half_up(price * F.lit(LOW_FACTOR).cast("decimal(4,2)")).alias("low"),
        half_up(open_price).alias("open_price"),
        p.alias("close_price"),
        "quote_time",
        F.col("fetched_at").alias("ingest_time"),
        F.lit(STAGING_DEFAULT_SOURCE).alias("data_source"),
    )
