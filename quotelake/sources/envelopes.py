"""Quote messages on the topic: decoding envelopes, classifying bad messages, landing raw
envelopes in bronze and encoding quotes for publishing.

A Kafka source delivers envelopes `(key, value, topic, partition, offset, timestamp, ...)`; a
file copy of the topic with the same columns works offline.  The value is UTF-8 JSON with the
twelve wire fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.calendar import MARKET_UTC_OFFSET, local_time
from quotelake.functions.expressions import ts_lit
from quotelake.functions.validation import valid_price, valid_ticker, valid_volume
from quotelake.schemas import BRONZE_COLUMNS, ENVELOPE, PERCENT, PRICE, STAGING_COLUMNS, WIRE, WIRE_FIELDS

QUOTE_TOPIC = "realtime_quotes"
# Data source recorded on staging rows whose message names none.
STAGING_DEFAULT_SOURCE = "VNStock Real Data"
# Key of a message whose ticker is null or empty.
MISSING_KEY = "NA"
# Kafka source settings: start at the latest offset, tolerate lost offsets, bound each trigger.
KAFKA_OPTIONS = {"startingOffsets": "latest", "failOnDataLoss": "false", "maxOffsetsPerTrigger": "50000"}

_CORRUPT = "_corrupt_record"
_DECODE_SCHEMA = T.StructType(WIRE.fields + [T.StructField(_CORRUPT, T.StringType())])
_DECODE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}

# ISO 8601 instant with an explicit offset (or Z); the fraction of a second is optional.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?([+-]\d{2}:?\d{2}|Z)$"

TEXT_FIELDS = ("ticker", "quote_time", "ingest_time", "data_source")

REJECT_REASONS = ["malformed", "bad_ingest_time", "bad_ticker", "bad_price", "bad_volume"]


def read_quote_stream(spark: SparkSession, fmt: str = "kafka", path: str | None = None, options: dict | None = None) -> DataFrame:
    """Subscribe to the quote topic.  With `fmt="kafka"` the Kafka connector must be on the
    classpath; any file format with the envelope columns (e.g. parquet) reads a topic copy."""
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        reader = reader.option("subscribe", QUOTE_TOPIC).options(**KAFKA_OPTIONS)
    else:
        reader = reader.schema(ENVELOPE)
    reader = reader.options(**(options or {}))
    return reader.load(path) if path else reader.load()


def _kind(message: Column, field: str) -> Column:
    """The JSON type of a field of a parsed message: STRING, BIGINT, ... or null if it is missing."""
    return F.schema_of_variant(F.try_variant_get(message, f"$.{field}", "variant"))


def decode_quotes(envelopes: DataFrame) -> DataFrame:
    """Add `payload` (the value as text), the decoded wire fields and `_malformed`.

    Decoding is permissive: a field of the wrong type (a fractional volume, a quoted number) is
    null while the other fields still decode, and the message is flagged malformed; text that
    is not a JSON object decodes to all nulls and is flagged too.
    """
    # The whole text must be one JSON object.  The parser stops where a first value ends, so the text
    # is read inside an array and inside an object: nothing but one value fits in both.  It knows no
    # NaN either, which messages use for missing numbers, and reads null there.
    text = F.regexp_replace("payload", r":\s*-?(NaN|Infinity)\b", ":null")
    one_value = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    decoded = (
        envelopes.withColumn("payload", F.col("value").cast("string"))
        .withColumn("_parsed", F.when(one_value, F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"m":'), text, F.lit("}"))), "$.m", "variant")))
        .withColumn("_is_object", F.coalesce(F.schema_of_variant("_parsed").startswith("OBJECT"), F.lit(False)))
        .withColumn("_wire", F.from_json(F.when(F.col("_is_object"), F.trim("payload")), _DECODE_SCHEMA, _DECODE_OPTIONS))
    )
    # Spark's JSON reader turns numbers into text and some text into numbers; a field of the wrong
    # type decodes to null and flags the message.
    fields = []
    mistyped = F.lit(False)
    for f in WIRE_FIELDS:
        is_text = _kind(F.col("_parsed"), f) == "STRING"
        wrong = F.col(f"_wire.{f}").isNotNull() & F.coalesce(~is_text if f in TEXT_FIELDS else is_text, F.lit(False))
        mistyped = mistyped | wrong
        fields.append(F.when(~wrong, F.col(f"_wire.{f}")).alias(f))
    malformed = ~F.col("_is_object") | F.col("_wire").isNull() | F.col(f"_wire.{_CORRUPT}").isNotNull() | mistyped
    # A filter on plain columns would move below them and decode each message again for every field it
    # names; exploded rows are decoded once.
    message = F.explode(F.array(F.struct("_is_object", *fields, malformed.alias("_malformed"))))
    kept = [c for c in decoded.columns if c not in ("_parsed", "_is_object", "_wire")]
    return decoded.select(*[F.col(f"`{c}`") for c in kept], message.alias("_message")).select(*[F.col(f"`{c}`") for c in kept], "_message.*")


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def parse_wire_time(text: Column) -> Column:
    """An ISO 8601 instant with offset, fraction optional; null when missing or unreadable."""
    return F.when(text.rlike(ISO_WITH_OFFSET), F.try_to_timestamp(text))


def finite(c: Column) -> Column:
    """The double, or null when it is NaN or infinite."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def to_price(c: Column) -> Column:
    """Double to a 4-place decimal, rounded half-up; NaN and infinities become null."""
    return F.round(finite(c), 4).cast(PRICE)


def to_percent(c: Column) -> Column:
    return F.round(finite(c), 6).cast(PERCENT)


def reject_reason(as_of) -> Column:
    """The first ingest rule a decoded message fails, or null when it is accepted."""
    bad_time = ~_blank(F.col("ingest_time")) & parse_wire_time(F.col("ingest_time")).isNull()
    return (
        F.when(F.col("_malformed"), F.lit("malformed"))
        .when(bad_time, F.lit("bad_ingest_time"))
        .when(~valid_ticker(F.col("ticker")), F.lit("bad_ticker"))
        .when(~valid_price(F.col("price"), is_double=True), F.lit("bad_price"))
        .when(~valid_volume(F.col("volume")), F.lit("bad_volume"))
    )


def classify(envelopes: DataFrame, as_of) -> DataFrame:
    """Decode and attach `reason` (null for accepted messages)."""
    return decode_quotes(envelopes).withColumn("reason", reject_reason(as_of))


def event_time(as_of) -> Column:
    """The event time of a decoded message: its wire ingest time, or `as_of` where that is blank."""
    return F.when(_blank(F.col("ingest_time")), ts_lit(as_of)).otherwise(parse_wire_time(F.col("ingest_time")))


def to_staging(classified: DataFrame, as_of) -> DataFrame:
    """Accepted messages as staging rows: defaults filled, wire ingest time as the event time,
    numbers rounded half-up to staging's decimals, and `as_of` as the insert time."""
    as_of_ts = ts_lit(as_of)
    accepted = classified.where(F.col("reason").isNull())
    quote_time = F.when(
        _blank(F.col("quote_time")), F.date_format(local_time(as_of_ts, MARKET_UTC_OFFSET), "HH:mm:ss")
    ).otherwise(F.col("quote_time"))
    source = F.when(_blank(F.col("data_source")), F.lit(STAGING_DEFAULT_SOURCE)).otherwise(F.col("data_source"))
    return accepted.select(
        event_time(as_of).alias("time"),
        "ticker",
        to_price(F.col("price")).alias("price"),
        F.col("volume").cast("bigint").alias("volume"),
        to_price(F.col("change")).alias("change"),
        to_percent(F.col("percent_change")).alias("percent_change"),
        to_price(F.col("high")).alias("high"),
        to_price(F.col("low")).alias("low"),
        to_price(F.col("open_price")).alias("open_price"),
        to_price(F.col("close_price")).alias("close_price"),
        quote_time.alias("quote_time"),
        as_of_ts.alias("ingest_time"),
        source.alias("data_source"),
    ).select(*STAGING_COLUMNS)


def to_rejects(classified: DataFrame) -> DataFrame:
    """Rejected messages for the quarantine table, with the first rule each fails."""
    return classified.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "payload", "reason")


def _message_fields() -> list[Column]:
    """Bronze's quote fields from a decoded message.  Fields decode independently: a missing, NaN or
    wrongly typed field is null and the others still decode; text that is not a JSON object leaves
    every field null."""
    values = {
        "event_time": parse_wire_time(F.col("ingest_time")),
        "ticker": F.col("ticker"),
        "price": to_price(F.col("price")),
        "volume": F.col("volume").cast("bigint"),
        "change": to_price(F.col("change")),
        "percent_change": to_percent(F.col("percent_change")),
        **{name: to_price(F.col(name)) for name in ("high", "low", "open_price", "close_price")},
        "quote_time": F.col("quote_time"),
        "data_source": F.col("data_source"),
    }
    return [F.when(F.col("_is_object"), value).alias(name) for name, value in values.items()]


def to_bronze(envelopes: DataFrame) -> DataFrame:
    """Every envelope as a bronze row with its lineage, validating nothing."""
    lineage = {"timestamp": "ingest_time", "topic": "kafka_topic", "partition": "kafka_partition", "offset": "kafka_offset", "payload": "raw_payload"}
    landed = decode_quotes(envelopes).select(*_message_fields(), *[F.col(old).alias(new) for old, new in lineage.items()])
    return landed.select(*BRONZE_COLUMNS)


REPLAYED_FIELDS = ["event_time", "ticker", "price", "volume", "change", "percent_change", "high", "low", "open_price", "close_price", "quote_time", "data_source"]


def replay_payloads(bronze: DataFrame) -> DataFrame:
    """Bronze rows whose stored fields differ from the message they keep: their lineage, the issue
    (`undecoded` if no field was stored, else `altered`), the names of the fields, and what the message
    says of event_time, ticker, price and volume."""
    lineage = ["kafka_topic", "kafka_partition", "kafka_offset"]
    kept = bronze.where(F.col("raw_payload").isNotNull()).select(
        *lineage, F.col("ingest_time").alias("landed_at"), F.struct(*REPLAYED_FIELDS).alias("stored"), F.col("raw_payload").alias("value")
    )
    replayed = decode_quotes(kept).select(*lineage, F.col("landed_at").alias("ingest_time"), "stored", *_message_fields())
    differing = [F.when(~F.col(f"stored.{name}").eqNullSafe(F.col(name)), F.lit(name)) for name in REPLAYED_FIELDS]
    nothing = F.coalesce(*[F.col(f"stored.{name}").cast("string") for name in REPLAYED_FIELDS]).isNull()
    issue = F.when(nothing, F.lit("undecoded")).otherwise(F.lit("altered")).alias("issue")
    return replayed.select(*lineage, "ingest_time", issue, F.concat_ws(",", *differing).alias("fields"), *REPLAYED_FIELDS[:4]).where("fields != ''")


def wire_time_text(ts: Column, offset: str = MARKET_UTC_OFFSET) -> Column:
    """ISO 8601 local time with the market offset; the fraction is omitted on whole seconds."""
    local = local_time(ts, offset)
    whole = F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(local, ".SSSSSS")
    has_frac = (F.unix_micros(ts) % 1_000_000) != 0
    return F.concat(whole, F.when(has_frac, frac).otherwise(F.lit("")), F.lit(offset))


def encode_quotes(wire: DataFrame, topic: str = QUOTE_TOPIC) -> DataFrame:
    """Envelopes for publishing: UTF-8 JSON of the wire fields keyed by ticker ('NA' when the
    ticker is null or empty).  `ingest_time` may be a timestamp; it travels as ISO text."""
    ingest = wire.schema["ingest_time"].dataType
    ingest_text = wire_time_text(F.col("ingest_time")) if isinstance(ingest, T.TimestampType) else F.col("ingest_time")
    fields = [ingest_text.alias("ingest_time") if f == "ingest_time" else F.col(f) for f in WIRE_FIELDS]
    key = F.when(_blank(F.col("ticker")), F.lit(MISSING_KEY)).otherwise(F.col("ticker"))
    return wire.select(
        key.cast("binary").alias("key"),
        F.to_json(F.struct(*fields)).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )
