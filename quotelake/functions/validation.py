"""Row validity rules for quotes, shared by streaming ingest, silver loads and quality gates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A listed symbol: two to five upper-case letters.  `\z` anchors at the very end of the text,
# so a trailing newline does not pass the way it would with `$`.
TICKER_PATTERN = r"^[A-Z]{2,5}\z"


def valid_ticker(ticker: Column, pattern: str = TICKER_PATTERN) -> Column:
    """True only for a non-null ticker matching the pattern over the whole string (case matters)."""
    return F.coalesce(ticker.rlike(pattern), F.lit(False))


def valid_price(price: Column, is_double: bool = False) -> Column:
    """Non-null and > 0; NaN fails (Spark orders NaN above every number, so `> 0` alone admits it)."""
    ok = price.isNotNull() & (price > 0)
    if is_double:
        ok = ok & ~F.isnan(price)
    return F.coalesce(ok, F.lit(False))


def valid_volume(volume: Column) -> Column:
    return F.coalesce(volume.isNotNull() & (volume >= 0), F.lit(False))


def valid_quote(ticker: Column, price: Column, volume: Column, is_double: bool = False) -> Column:
    return valid_ticker(ticker) & valid_price(price, is_double) & valid_volume(volume)
