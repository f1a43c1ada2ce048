"""Market boards: latest quote per ticker in three modes, movers, breadth and current quotes.

Every board starts from one *quote shape* - ticker, price, volume, change, percent_change, high,
low, open_price, close_price, ingest_time, price_trend - built in one of three modes:

* enriched: latest enriched minute bar per ticker; change is against the previous bar's close.
* tick: latest staging tick per ticker in the last hour; change is whatever the tick stored.
* intrabar: latest plain minute bar per ticker; change is against the same bar's open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.expressions import PRICE_SCALE, minus_hours, scale_prices, trend, ts_lit
from quotelake.operators.bars import enrich_bars, intrabar_change, ohlcv_bars
from quotelake.operators.silver import dedup_ticks, to_silver, valid_bronze
from quotelake.operators.windows import keep_first

QUOTE_COLUMNS = [
    "ticker",
    "price",
    "volume",
    "change",
    "percent_change",
    "high",
    "low",
    "open_price",
    "close_price",
    "ingest_time",
    "price_trend",
]
MOVER_COLUMNS = ["ticker", "price", "percent_change", "volume", "change", "ingest_time"]

# The tick board reads staging with a fixed one-hour lookback.
TICK_LOOKBACK_HOURS = 1


def tick_order() -> list[Column]:
    """Newest staging row first: later time, then later ingest (null lowest); the rest only
    makes the pick deterministic among identical repeats."""
    return [
        F.col("time").desc(),
        F.col("ingest_time").desc_nulls_last(),
        F.col("price").desc_nulls_last(),
        F.col("volume").desc_nulls_last(),
    ]


def latest_tick_per_ticker(staging: DataFrame) -> DataFrame:
    return keep_first(staging, ["ticker"], tick_order())


def latest_bar_per_ticker(bars: DataFrame, as_of=None, hours: float | None = None) -> DataFrame:
    """Each ticker's newest bar, optionally only among bars with bucket_minute >= as_of - hours."""
    if hours is not None:
        bars = bars.where(F.col("bucket_minute") >= minus_hours(ts_lit(as_of), hours))
    return keep_first(bars, ["ticker"], [F.col("bucket_minute").desc()])


def rows_of_last_minutes(valid: DataFrame, minutes: int) -> DataFrame:
    """Valid bronze rows in each ticker's last `minutes` distinct minutes that hold any row.

    `dense_rank() <= n` plans as a WindowGroupLimit that already trims rows on the map side, so
    only the newest minutes of each ticker cross the shuffle - never a ticker's history.
    """
    minute = F.date_trunc("minute", F.col("event_time"))
    w = Window.partitionBy("ticker").orderBy(F.col("_minute").desc())
    ranked = valid.withColumn("_minute", minute).withColumn("_minute_rank", F.dense_rank().over(w))
    return ranked.where(F.col("_minute_rank") <= minutes).drop("_minute", "_minute_rank")


def recent_bars(bronze: DataFrame, as_of, minutes: int) -> DataFrame:
    """Each ticker's last `minutes` bars, built only from the bronze rows of those minutes.

    A bar's rows all share its minute and every silver key lies inside one minute, so
    validating, deduplicating and aggregating just these rows gives exactly the bars a full
    build would give for those minutes.
    """
    rows = rows_of_last_minutes(valid_bronze(bronze), minutes)
    return ohlcv_bars(to_silver(dedup_ticks(rows, as_of), as_of))


def latest_enriched_bars(newest_bars: DataFrame) -> DataFrame:
    """Each ticker's newest enriched bar, from a table that holds at least its last two bars: only the
    bar before is needed for the previous close."""
    return latest_bar_per_ticker(enrich_bars(newest_bars, few_per_ticker=True))


def quotes_from_enriched(latest: DataFrame) -> DataFrame:
    return latest.select(
        "ticker",
        F.col("close_price").alias("price"),
        "volume",
        F.col("change_abs").alias("change"),
        F.col("pct_change").alias("percent_change"),
        F.col("high_price").alias("high"),
        F.col("low_price").alias("low"),
        "open_price",
        "close_price",
        F.col("bucket_minute").alias("ingest_time"),
        trend(F.col("change_abs")).alias("price_trend"),
    )


def quotes_from_ticks(latest: DataFrame) -> DataFrame:
    return latest.select(
        "ticker",
        "price",
        "volume",
        "change",
        "percent_change",
        "high",
        "low",
        "open_price",
        "close_price",
        "ingest_time",
        trend(F.col("percent_change")).alias("price_trend"),
    )


def quotes_from_intrabar(latest: DataFrame) -> DataFrame:
    moved = intrabar_change(latest)
    return moved.select(
        "ticker",
        F.col("close_price").alias("price"),
        "volume",
        "change",
        "percent_change",
        F.col("high_price").alias("high"),
        F.col("low_price").alias("low"),
        "open_price",
        "close_price",
        F.col("bucket_minute").alias("ingest_time"),
        trend(F.col("percent_change")).alias("price_trend"),
    )


def enriched_quotes(enriched: DataFrame, as_of, hours: float = 2) -> DataFrame:
    return quotes_from_enriched(latest_bar_per_ticker(enriched, as_of, hours))


def enriched_quotes_from_newest(newest_bars: DataFrame, as_of, hours: float = 2) -> DataFrame:
    """The enriched board from each ticker's last two bars.  The lookback has no upper bound, so a
    ticker's latest bar in it is its latest bar overall when that is recent enough."""
    since = minus_hours(ts_lit(as_of), hours)
    return quotes_from_enriched(latest_enriched_bars(newest_bars).where(F.col("bucket_minute") >= since))


def intrabar_quotes_from_bronze(bronze: DataFrame, as_of, hours: float = 2) -> DataFrame:
    """The intrabar board straight from bronze: only each ticker's newest bar is built, from rows
    of the lookback alone.  A minute that the lookback cuts in two is no bar of it."""
    since = minus_hours(ts_lit(as_of), hours)
    recent = bronze.where(F.col("event_time") >= since)
    return quotes_from_intrabar(recent_bars(recent, as_of, 1).where(F.col("bucket_minute") >= since))


def tick_quotes(staging: DataFrame, as_of) -> DataFrame:
    recent = staging.where(F.col("time") >= minus_hours(ts_lit(as_of), TICK_LOOKBACK_HOURS))
    return quotes_from_ticks(latest_tick_per_ticker(recent))


def intrabar_quotes(bars: DataFrame, as_of, hours: float = 2) -> DataFrame:
    return quotes_from_intrabar(latest_bar_per_ticker(bars, as_of, hours))


def board_order() -> list[Column]:
    return [
        F.col("volume").desc_nulls_last(),
        F.col("percent_change").desc_nulls_last(),
        F.col("ticker").asc_nulls_last(),
    ]


def realtime_quotes(quotes: DataFrame, limit: int | None = 100) -> DataFrame:
    """The price board: most traded first, then biggest move, then ticker; first `limit` rows."""
    ordered = quotes.select(*QUOTE_COLUMNS).orderBy(*board_order())
    return ordered.limit(limit) if limit is not None else ordered


SORTABLE = ("volume", "percent_change", "price")
SCALED_PRICE_COLUMNS = ("price", "change", "high", "low", "open_price", "close_price")


def search_tickers(quotes: DataFrame, pattern: str) -> DataFrame:
    """Rows whose ticker contains a match of the upper-cased pattern as an unanchored regular
    expression; null tickers never match and an empty pattern keeps everything."""
    if not pattern:
        return quotes
    return quotes.where(F.coalesce(F.col("ticker").rlike(pattern.upper()), F.lit(False)))


def screen_quotes(quotes: DataFrame, min_volume: int = 0, focus: list[str] | None = None, trend_filter: str | None = None) -> DataFrame:
    """Optional screens: volume at least `min_volume`, tickers in a focus list ignoring case, and
    the sign of the percent change ('up', 'down' or 'neutral')."""
    pct = F.col("percent_change")
    rows = quotes.where(F.col("volume") >= min_volume)
    if focus:
        rows = rows.where(F.upper(F.col("ticker")).isin([f.strip().upper() for f in focus]))
    if trend_filter == "up":
        rows = rows.where(pct > 0)
    elif trend_filter == "down":
        rows = rows.where(pct < 0)
    elif trend_filter == "neutral":
        rows = rows.where(pct == 0)
    return rows


def price_board(quotes: DataFrame, search: str = "", sort_by: str = "volume", limit: int | None = 50) -> DataFrame:
    """The searchable board: the board's first `limit` rows, then an unanchored regular-expression
    match of the upper-cased search on the ticker, re-sorted by `sort_by` descending, with prices
    shown in currency units.  A match outside the first rows is not shown, by design."""
    if sort_by not in SORTABLE:
        raise ValueError(f"sort_by must be one of {SORTABLE}")
    rows = search_tickers(realtime_quotes(quotes, limit), search)
    scaled = scale_prices(rows, SCALED_PRICE_COLUMNS, PRICE_SCALE).select(*QUOTE_COLUMNS)
    return scaled.orderBy(F.col(sort_by).desc_nulls_last(), F.col("ticker").asc_nulls_last())


def performers(quotes: DataFrame, limit: int | None = 20, ascending: bool = False) -> DataFrame:
    """Movers by percent change (highest first, or lowest with `ascending`), nulls last, then ticker."""
    pct = F.col("percent_change")
    ordered = quotes.select(*MOVER_COLUMNS).orderBy(
        pct.asc_nulls_last() if ascending else pct.desc_nulls_last(), F.col("ticker").asc_nulls_last()
    )
    return ordered.limit(limit) if limit is not None else ordered


def tick_performers(staging: DataFrame, as_of, limit: int | None = 20, ascending: bool = False) -> DataFrame:
    """Movers from staging: ticks without a percent change are dropped before picking the latest."""
    recent = staging.where(
        (F.col("time") >= minus_hours(ts_lit(as_of), TICK_LOOKBACK_HOURS)) & F.col("percent_change").isNotNull()
    )
    latest = latest_tick_per_ticker(recent).select(
        "ticker", "price", "percent_change", "volume", "change", F.col("time").alias("ingest_time")
    )
    return performers(latest, limit, ascending)


def trend_group(pct: Column) -> Column:
    return F.when(pct > 0, F.lit("gainer")).when(pct < 0, F.lit("loser")).otherwise(F.lit("unchanged"))


def ranked_movers(
    quotes: DataFrame,
    top_n: int = 20,
    min_volume: int = 0,
    focus: list[str] | None = None,
    trend_filter: str | None = None,
) -> DataFrame:
    """The movers panel: screen the top performers (first max(100, 5 x top_n)), then list gainers
    by percent descending, losers by percent ascending and unchanged by ticker."""
    top = performers(quotes, max(100, 5 * top_n))
    pct = F.col("percent_change")
    rows = screen_quotes(top, min_volume, focus, trend_filter).where(pct.isNotNull())
    group = trend_group(pct)
    rank = F.when(pct > 0, F.lit(0)).when(pct < 0, F.lit(1)).otherwise(F.lit(2))
    within = F.when(pct > 0, -pct).when(pct < 0, pct).otherwise(F.lit(0))
    return (
        rows.withColumn("trend_group", group)
        .orderBy(rank, within, F.col("ticker"))
        .limit(top_n)
        .select(*MOVER_COLUMNS, "trend_group")
    )


def trend_counts(ranked: DataFrame) -> DataFrame:
    """Gainers, losers and unchanged among the panel's rows; zeros when it is empty."""
    pct = F.col("percent_change")
    return ranked.agg(
        F.count_if(pct > 0).alias("gainers"),
        F.count_if(pct < 0).alias("losers"),
        F.count_if(pct == 0).alias("unchanged"),
    )


def market_summary(latest_quotes: DataFrame, null_is_unchanged: bool) -> DataFrame:
    """Breadth over one row per ticker: counts, summed bar volume, mean price, gainers, losers,
    unchanged and the newest time.  Volume is the latest rows' volume, not a session total."""
    pct = F.col("percent_change")
    unchanged = (pct.isNull() | (pct == 0)) if null_is_unchanged else (pct == 0)
    return latest_quotes.agg(
        F.count(F.lit(1)).alias("total_tickers"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("total_volume"),
        F.coalesce(F.avg("price").cast("double"), F.lit(0.0)).alias("avg_price"),
        F.count_if(pct > 0).alias("gainers"),
        F.count_if(pct < 0).alias("losers"),
        F.count_if(unchanged).alias("unchanged"),
        F.max("ingest_time").alias("last_update"),
    )


def current_quote(quotes: DataFrame, ticker: str | None = None) -> DataFrame:
    """Every ticker's newest quote with no lookback, optionally for one ticker."""
    rows = quotes.select(
        "ticker", "price", "change", "percent_change", "volume", "high", "low", F.col("ingest_time").alias("time")
    )
    return rows.where(F.col("ticker") == ticker) if ticker is not None else rows


def sector_breadth(latest_quotes: DataFrame, dim_ticker: DataFrame) -> DataFrame:
    """Breadth per sector and exchange of the current listing: tickers, gainers, losers, unchanged
    (null moves included), summed latest-bar volume and mean percent change.  Tickers without a
    current listing row, or with unknown attributes, fall under 'unknown'."""
    current = dim_ticker.where(F.col("is_current")).select(
        F.col("ticker_code").alias("_code"), F.col("sector").alias("_sector"), F.col("exchange").alias("_exchange")
    )
    joined = latest_quotes.join(current, latest_quotes["ticker"] == current["_code"], "left")
    pct = F.col("percent_change")
    return (
        joined.groupBy(
            F.coalesce(F.col("_sector"), F.lit("unknown")).alias("sector"),
            F.coalesce(F.col("_exchange"), F.lit("unknown")).alias("exchange"),
        )
        .agg(
            F.count(F.lit(1)).alias("tickers"),
            F.count_if(pct > 0).alias("gainers"),
            F.count_if(pct < 0).alias("losers"),
            F.count_if(pct.isNull() | (pct == 0)).alias("unchanged"),
            F.sum("volume").cast("bigint").alias("volume"),
            F.avg(pct).cast("double").alias("avg_percent_change"),
        )
    )


def sector_rotation(bars: DataFrame, dim_ticker: DataFrame) -> DataFrame:
    """Per sector of the current listing and market-local date: traded value (turnover), its share
    of the day's total, and the change of that share from the sector's previous trading day.

    Bars reduce to (ticker, date) totals with map-side combining before the listing join; the
    windows then run over sector-day totals only - a handful of rows per date or sector.
    """
    daily = bars.groupBy("ticker", "date_sk").agg(F.sum("turnover").alias("_value"))
    current = dim_ticker.where(F.col("is_current")).select(F.col("ticker_code").alias("_code"), F.col("sector").alias("_sector"))
    joined = daily.join(current, daily["ticker"] == current["_code"], "left")
    sectors = joined.groupBy(F.coalesce(F.col("_sector"), F.lit("unknown")).alias("sector"), "date_sk").agg(
        F.sum("_value").alias("turnover")
    )
    day_total = F.sum("turnover").over(Window.partitionBy("date_sk"))
    share = F.when(day_total > 0, F.round(F.col("turnover").cast("decimal(38,18)") / day_total * 100, 6))
    with_share = sectors.withColumn("share_pct", share.cast("decimal(18,6)"))
    previous = F.lag("share_pct").over(Window.partitionBy("sector").orderBy("date_sk"))
    return with_share.select(
        "sector",
        F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd").alias("trade_date"),
        F.col("turnover").cast("decimal(24,4)").alias("turnover"),
        "share_pct",
        (F.col("share_pct") - previous).cast("decimal(18,6)").alias("share_change"),
    )
