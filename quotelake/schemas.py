"""Table and message schemas, declared explicitly so no reader infers types."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 4)
PERCENT = T.DecimalType(12, 6)
PCT_CHANGE = T.DecimalType(18, 6)
TURNOVER = T.DecimalType(24, 4)

# Fields of one quote message on the topic, with the types a producer writes.
WIRE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("change", T.DoubleType()),
        T.StructField("percent_change", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("quote_time", T.StringType()),
        T.StructField("ingest_time", T.StringType()),
        T.StructField("data_source", T.StringType()),
    ]
)
WIRE_FIELDS = [f.name for f in WIRE.fields]

# Envelope columns a Kafka source (or a file copy of one) delivers.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

STAGING = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("price", PRICE),
        T.StructField("volume", T.LongType()),
        T.StructField("change", PRICE),
        T.StructField("percent_change", PERCENT),
        T.StructField("high", PRICE),
        T.StructField("low", PRICE),
        T.StructField("open_price", PRICE),
        T.StructField("close_price", PRICE),
        T.StructField("quote_time", T.StringType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("data_source", T.StringType()),
    ]
)
STAGING_COLUMNS = [f.name for f in STAGING.fields]

BRONZE = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("price", PRICE),
        T.StructField("volume", T.LongType()),
        T.StructField("change", PRICE),
        T.StructField("percent_change", PERCENT),
        T.StructField("high", PRICE),
        T.StructField("low", PRICE),
        T.StructField("open_price", PRICE),
        T.StructField("close_price", PRICE),
        T.StructField("quote_time", T.StringType()),
        T.StructField("data_source", T.StringType()),
        T.StructField("kafka_topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("raw_payload", T.StringType()),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE.fields]

SILVER_COLUMNS = [
    "event_time",
    "ingest_time",
    "ticker",
    "price",
    "volume",
    "change",
    "percent_change",
    "high",
    "low",
    "open_price",
    "close_price",
    "data_source",
    "record_hash",
    "load_ts",
]

BAR_COLUMNS = [
    "ticker",
    "bucket_minute",
    "date_sk",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "turnover",
    "source_rows",
]

DIM_TICKER = T.StructType(
    [
        T.StructField("ticker_sk", T.LongType()),
        T.StructField("ticker_code", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)
DIM_TICKER_COLUMNS = [f.name for f in DIM_TICKER.fields]

LOAD_STATE = T.StructType(
    [
        T.StructField("state_key", T.StringType()),
        T.StructField("watermark", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Provider rows: each provider names its columns differently; any subset may be present.
PROVIDER_PRICE_ALIASES = ["averagePrice", "price", "match_price", "close"]
PROVIDER_CHANGE_ALIASES = ["prevPriceChange", "change", "price_change"]
PROVIDER_VOLUME_ALIASES = ["volume", "match_qtty"]
PROVIDER_TIME_ALIASES = ["time", "match_time"]
