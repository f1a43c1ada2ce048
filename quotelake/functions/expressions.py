"""Small column expressions: time literals and differences, guarded division, trend labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# Board prices are stored in thousands of the local currency; charts show currency units.
PRICE_SCALE = 1000


def ts_lit(value) -> Column:
    """A timestamp literal from text such as '2026-05-07 08:00:00' (read in the UTC session zone)."""
    if isinstance(value, Column):
        return value
    return F.to_timestamp(F.lit(str(value)))


def minus_hours(ts: Column, hours: float) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(int(round(hours * MICROS_PER_HOUR))))


def minus_days(ts: Column, days: float) -> Column:
    return minus_hours(ts, days * 24)


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, with fractions, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / MICROS_PER_SECOND


def minutes_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / MICROS_PER_MINUTE


def hours_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / MICROS_PER_HOUR


def pct_of(change: Column, base: Column, scale: int, precision: int = 18) -> Column:
    """change / base x 100 rounded half-up to `scale` places; 0 when base is null or 0."""
    ratio = F.try_divide(change * F.lit(100), base)
    return (
        F.when(base.isNull() | (base == 0), F.lit(0))
        .otherwise(F.round(ratio, scale))
        .cast(f"decimal({precision},{scale})")
    )


def trend(value: Column) -> Column:
    """'up' when positive, 'down' when negative, otherwise 'neutral' (null included)."""
    return F.when(value > 0, F.lit("up")).when(value < 0, F.lit("down")).otherwise(F.lit("neutral"))


NUMERIC_TYPES = ("decimal", "double", "float")


def scale_prices(df, columns, factor: int = PRICE_SCALE):
    """Board units to currency units for the listed columns that exist; values that are not
    numbers become null.  Numeric columns keep their type, text columns become doubles.  Volume
    and percentages are never in the list."""
    out = {}
    for c in columns:
        if c not in df.columns:
            continue
        kind = df.schema[c].dataType
        target = kind if kind.typeName() in NUMERIC_TYPES else "double"
        out[c] = (F.col(c).try_cast("decimal(38,10)") * F.lit(factor)).cast(target)
    return df.withColumns(out)


def to_market_time(df, column: str, offset: str = "+07:00", as_text: bool = False, missing: str = "N/A"):
    """Show a time column as market wall-clock time.  Zoned text and timestamps are converted from
    their instant; naive text is taken as already local; unreadable values become null, or
    `missing` when shown as text."""
    value = F.col(column)
    if dict(df.dtypes)[column] in ("timestamp",):
        local = F.from_utc_timestamp(value, offset)
    else:
        text = value.cast("string")
        zoned = text.rlike(r"([+-]\d{2}:?\d{2}|Z)$")
        local = F.when(zoned, F.from_utc_timestamp(F.try_to_timestamp(text), offset)).otherwise(F.try_to_timestamp(text))
    if as_text:
        return df.withColumn(column, F.coalesce(F.date_format(local, "yyyy-MM-dd HH:mm:ss"), F.lit(missing)))
    return df.withColumn(column, local)
