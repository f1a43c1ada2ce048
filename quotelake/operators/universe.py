"""The collector's watchlist and ticker pickers: universe filter, trend filter and focus list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_symbol(text: Column) -> Column:
    """Trim spaces and tabs at both ends and upper-case."""
    return F.upper(F.regexp_replace(text, r"^[ \t]+|[ \t]+$", ""))


def watchlist_symbols(lines: DataFrame) -> DataFrame:
    """Symbols of the watchlist file: cleaned, blanks and '#' comment lines skipped, a repeated
    symbol keeping its first position.  Columns: symbol, position."""
    cleaned = lines.select(clean_symbol(F.col("line")).alias("symbol"), "position")
    kept = cleaned.where((F.col("symbol") != "") & ~F.col("symbol").startswith("#"))
    return kept.groupBy("symbol").agg(F.min("position").alias("position"))


def universe(lines: DataFrame, priority: list[str] | None = None, cap: int = 30) -> DataFrame:
    """The watched symbols in collection order - priority symbols first in the given order, then
    file order - cut to the first `cap` (cap <= 0 keeps all).  Symbols with digits stay."""
    symbols = watchlist_symbols(lines)
    prio = [p.strip().upper() for p in (priority or []) if p and p.strip()]
    if prio:
        slot = F.array_position(F.array(*[F.lit(p) for p in prio]), F.col("symbol"))
        rank = F.when(slot > 0, slot).otherwise(F.lit(len(prio) + 1))
    else:
        rank = F.lit(1)
    ordered = symbols.withColumn("_prio", rank).orderBy("_prio", "position")
    if cap > 0:
        ordered = ordered.limit(cap)
    return ordered.select("symbol", "position")


def restrict_to_universe(ticks: DataFrame, lines: DataFrame, priority: list[str] | None = None, cap: int = 30) -> DataFrame:
    """Ticks of symbols in the universe, unchanged with repeats.  With a positive cap the universe
    has at most `cap` rows, so it is broadcast; otherwise Spark sizes the join itself."""
    symbols = universe(lines, priority, cap).select(F.col("symbol").alias("_symbol"))
    if cap > 0:
        symbols = F.broadcast(symbols)
    return ticks.join(symbols, ticks["ticker"] == symbols["_symbol"], "left_semi")


def tickers_by_trend(tickers: DataFrame, board_rows: DataFrame, trend: str = "up") -> DataFrame:
    """Tickers whose board move has the chosen sign; a ticker missing from the board counts as 0."""
    moves = board_rows.select(F.col("ticker").alias("_t"), F.col("percent_change").alias("_pct"))
    joined = tickers.join(moves, tickers["ticker"] == moves["_t"], "left")
    pct = F.coalesce(F.col("_pct"), F.lit(0))
    keep = pct > 0 if trend == "up" else pct < 0 if trend == "down" else pct == 0
    return joined.where(keep).select("ticker").orderBy("ticker")


def focus_tickers(tickers: DataFrame, focus: DataFrame) -> DataFrame:
    """Tickers equal to a focus entry ignoring case; every ticker when none matches.

    `focus` has one column `entry`.  Whether anything matched is a scalar subquery over the match
    flags, so nothing is collected to the driver.
    """
    entries = focus.select(F.upper(F.col("entry")).alias("_entry")).distinct()
    flagged = tickers.join(entries, F.upper(tickers["ticker"]) == entries["_entry"], "left").select(
        "ticker", F.col("_entry").isNotNull().alias("_hit")
    )
    any_hit = flagged.agg(F.max(F.col("_hit").cast("int")).alias("_any")).scalar()
    return flagged.where(F.col("_hit") | (F.coalesce(any_hit, F.lit(0)) == 0)).select("ticker").orderBy("ticker")
