"""Raw provider rows: each quote provider names its columns differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.calendar import local_time
from quotelake.functions.expressions import ts_lit
from quotelake.schemas import (
    PROVIDER_CHANGE_ALIASES,
    PROVIDER_PRICE_ALIASES,
    PROVIDER_TIME_ALIASES,
    PROVIDER_VOLUME_ALIASES,
)


def first_present(df: DataFrame, aliases: list[str], default: Column | None = None) -> Column:
    """The first non-null value among the alias columns this table has, else `default`."""
    cols = [F.col(a) for a in aliases if a in df.columns]
    if default is not None:
        cols.append(default)
    if not cols:
        return F.lit(None)
    return F.coalesce(*cols) if len(cols) > 1 else cols[0]


def normalize_provider(raw: DataFrame, as_of) -> DataFrame:
    """Resolve aliases to ticker, fetched_at, price (else 0), given_change (else null), volume
    (else 0) and quote_time (the last 8 characters of the trade time, else `as_of` as local
    HH:mm:ss).  Rows whose price resolves to NaN are dropped; zero prices stay."""
    price = first_present(raw, PROVIDER_PRICE_ALIASES, F.lit(0.0)).cast("double")
    change = first_present(raw, PROVIDER_CHANGE_ALIASES).cast("double")
    volume = first_present(raw, PROVIDER_VOLUME_ALIASES, F.lit(0)).cast("bigint")
    clock = F.date_format(local_time(ts_lit(as_of)), "HH:mm:ss")
    trade_time = first_present(raw, PROVIDER_TIME_ALIASES)
    quote_time = F.coalesce(F.right(trade_time.cast("string"), F.lit(8)), clock)
    out = raw.select(
        "ticker",
        "fetched_at",
        price.alias("price"),
        change.alias("given_change"),
        volume.alias("volume"),
        quote_time.alias("quote_time"),
    )
    return out.where(~F.isnan(F.col("price")))
