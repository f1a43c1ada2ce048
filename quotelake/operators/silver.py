"""Bronze to silver: validate, normalise, keep the latest version of each tick and hash it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.expressions import ts_lit
from quotelake.functions.validation import valid_quote
from quotelake.operators.windows import keep_first
from quotelake.schemas import SILVER_COLUMNS

# Data source recorded on silver rows whose feed label is missing.
SILVER_DEFAULT_SOURCE = "vnstock"

# Text form of event_time inside the record hash: UTC with microseconds.
HASH_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

SILVER_KEY = ["ticker", "event_time"]


def valid_bronze(bronze: DataFrame) -> DataFrame:
    """Rows a silver load accepts: an event time, and a valid raw ticker, price and volume.

    The ticker is tested as landed, so lower-case symbols fail even though silver upper-cases.
    """
    return bronze.where(
        F.col("event_time").isNotNull() & valid_quote(F.col("ticker"), F.col("price"), F.col("volume"))
    )


def version_order(as_of) -> list[Column]:
    """Which copy of a (ticker, event_time) wins: latest ingest (missing counts as `as_of`), then
    higher price, volume and high; the remaining columns only make the choice deterministic."""
    return [
        F.coalesce(F.col("ingest_time"), ts_lit(as_of)).desc(),
        F.col("price").desc_nulls_last(),
        F.col("volume").desc_nulls_last(),
        F.col("high").desc_nulls_last(),
        F.col("low").desc_nulls_last(),
        F.col("change").desc_nulls_last(),
        F.col("percent_change").desc_nulls_last(),
        F.col("open_price").desc_nulls_last(),
        F.col("close_price").desc_nulls_last(),
        F.col("data_source").desc_nulls_last(),
    ]


def dedup_ticks(valid: DataFrame, as_of, *by: str) -> DataFrame:
    """One row per (ticker, event_time), and each value of the columns `by`; the key includes time, so a hot ticker spreads over tasks.

    `row_number() == 1` plans as a WindowGroupLimit that also trims each key on the map side
    before the shuffle, so replayed versions cost little network."""
    return keep_first(valid, [*SILVER_KEY, *by], version_order(as_of))


def record_hash(ticker: Column, event_time: Column, price: Column, volume: Column) -> Column:
    """Lower-case hex SHA-256 of ticker|event_time|price|volume (UTC microsecond time, 4-place price)."""
    text = F.concat_ws(
        "|",
        ticker,
        F.date_format(event_time, HASH_TIME_FORMAT),
        price.cast("decimal(18,4)").cast("string"),
        volume.cast("bigint").cast("string"),
    )
    return F.sha2(text, 256)


def to_silver(deduped: DataFrame, as_of, *keep: str) -> DataFrame:
    """Normalise deduplicated rows to silver's columns, and `keep` further ones."""
    as_of_ts = ts_lit(as_of)
    return deduped.select(
        F.col("event_time"),
        F.coalesce(F.col("ingest_time"), as_of_ts).alias("ingest_time"),
        F.upper(F.col("ticker")).alias("ticker"),
        "price",
        "volume",
        "change",
        "percent_change",
        "high",
        "low",
        "open_price",
        "close_price",
        F.coalesce(F.col("data_source"), F.lit(SILVER_DEFAULT_SOURCE)).alias("data_source"),
        record_hash(F.upper(F.col("ticker")), F.col("event_time"), F.col("price"), F.col("volume")).alias(
            "record_hash"
        ),
        as_of_ts.alias("load_ts"),
        *keep,
    )


def silver_records(bronze: DataFrame, as_of) -> DataFrame:
    """Silver over a bronze table: validate, keep the latest version per key, normalise, hash."""
    return to_silver(dedup_ticks(valid_bronze(bronze), as_of), as_of).select(*SILVER_COLUMNS)
