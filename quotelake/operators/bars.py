"""One-minute OHLCV bars and their enrichment with previous close and change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.calendar import date_key
from quotelake.functions.expressions import minus_days, pct_of, ts_lit
from quotelake.operators.windows import lag_across_chunks
from quotelake.schemas import BAR_COLUMNS, PRICE, TURNOVER


def ohlcv_bars(silver: DataFrame, *by: str) -> DataFrame:
    """Per ticker and UTC minute, and each value of the columns `by`: open/close are the first/last price by event time, high/low the
    extremes of the quoted high/low, volume and turnover sums, and the number of source rows.

    One hash aggregate with partial aggregation before the shuffle; `min_by`/`max_by` replace the
    two self-joins on first and last event time.  The key includes the minute, so a ticker that
    carries a large share of all rows is still spread across tasks.
    """
    bars = silver.groupBy(
        *by, "ticker", F.date_trunc("minute", F.col("event_time")).alias("bucket_minute")
    ).agg(
        F.min_by("price", "event_time").alias("open_price"),
        F.max("high").alias("high_price"),
        F.min("low").alias("low_price"),
        F.max_by("price", "event_time").alias("close_price"),
        F.sum("volume").alias("volume"),
        F.sum(F.col("price") * F.col("volume")).alias("turnover"),
        F.count(F.lit(1)).alias("source_rows"),
    )
    return bars.select(
        *by,
        "ticker",
        "bucket_minute",
        date_key(F.col("bucket_minute")).alias("date_sk"),
        F.col("open_price").cast(PRICE),
        F.col("high_price").cast(PRICE),
        F.col("low_price").cast(PRICE),
        F.col("close_price").cast(PRICE),
        F.col("volume").cast("bigint"),
        F.col("turnover").cast(TURNOVER),
        F.col("source_rows").cast("bigint"),
    )


ENRICHED_COLUMNS = [
    "ticker",
    "bucket_minute",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "turnover",
    "source_rows",
    "prev_close",
    "change_abs",
    "pct_change",
]


def enrich_from_previous(bars: DataFrame, prev_col: str) -> DataFrame:
    """Given each bar's previous close in `prev_col` (null for a ticker's first bar), add
    prev_close, change_abs and pct_change."""
    prev = F.col(prev_col)
    prev_close = F.coalesce(prev, F.col("open_price"), F.col("close_price"))
    base = F.coalesce(prev, F.col("open_price"), F.lit(0))
    change = (F.col("close_price") - prev_close).cast(PRICE)
    return bars.select(
        *[c for c in ENRICHED_COLUMNS if c in bars.columns],
        *[c for c in bars.columns if c not in ENRICHED_COLUMNS and c != prev_col],
        prev_close.cast(PRICE).alias("prev_close"),
        change.alias("change_abs"),
        F.when(base == 0, F.lit(0).cast("decimal(18,6)"))
        .otherwise(pct_of(change, prev_close, 6))
        .alias("pct_change"),
    )


def enrich_bars(bars: DataFrame, few_per_ticker: bool = False) -> DataFrame:
    """Previous close across gaps and days, absolute and percent change for every bar.

    Over a bar history the lag runs per (ticker, date) and bridges dates through a per-day
    summary, so a ticker with years of minutes is not one task (see `lag_across_chunks`).  When
    the caller has already cut each ticker to a few bars (`few_per_ticker`), one plain window per
    ticker is bounded and avoids reading the input twice.
    """
    if few_per_ticker:
        w = Window.partitionBy("ticker").orderBy("bucket_minute")
        with_prev = bars.withColumn("_prev", F.lag("close_price").over(w))
    else:
        with_prev = lag_across_chunks(
            bars, "ticker", "date_sk", [F.col("bucket_minute")], "close_price", "_prev"
        )
    return enrich_from_previous(with_prev, "_prev").select(*ENRICHED_COLUMNS)


def intrabar_change(bars: DataFrame) -> DataFrame:
    """change = close - open; percent against the same bar's open, 0 when open is null or 0."""
    change = (F.col("close_price") - F.col("open_price")).cast(PRICE)
    return bars.withColumn("change", change).withColumn(
        "percent_change", pct_of(F.col("change"), F.col("open_price"), 6)
    )


def staging_bars(staging: DataFrame, as_of, days: float = 30) -> DataFrame:
    """Minute bars straight from staging ticks with the staging variant's rules: open is the
    smallest open_price and close the largest close_price in the minute; repeats count again."""
    since = minus_days(ts_lit(as_of), days)
    rows = staging.where(F.col("time") >= since)
    return (
        rows.groupBy("ticker", F.date_trunc("minute", F.col("time")).alias("date"))
        .agg(
            F.min("open_price").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max("close_price").alias("close"),
            F.sum("volume").alias("volume"),
        )
        .select("ticker", "date", "open", "high", "low", "close", F.col("volume").cast("bigint"))
        .orderBy("ticker", "date")
    )


def bar_history(bars: DataFrame, as_of, days: float = 30, ticker: str | None = None) -> DataFrame:
    """Bars in the lookback, oldest first per ticker, in chart column names."""
    since = minus_days(ts_lit(as_of), days)
    rows = bars.where(F.col("bucket_minute") >= since)
    if ticker is not None:
        rows = rows.where(F.col("ticker") == ticker)
    return rows.select(
        "ticker",
        F.col("bucket_minute").alias("date"),
        F.col("open_price").alias("open"),
        F.col("high_price").alias("high"),
        F.col("low_price").alias("low"),
        F.col("close_price").alias("close"),
        "volume",
    ).orderBy("ticker", "date")


def newest_minutes(ticks: DataFrame, count: int) -> Column:
    """The start of the `count`-th newest minute that holds a tick, or of the oldest one if there are
    fewer.  Each such minute has a bar, so the newest `count` bars begin no earlier."""
    minutes = ticks.select(F.date_trunc("minute", F.col("event_time")).alias("minute")).distinct()
    return minutes.orderBy(F.desc("minute")).limit(count).agg(F.min("minute")).scalar()


def latest_bars(bars: DataFrame, limit: int = 50) -> DataFrame:
    """Newest bars across all tickers: a top-k, planned as TakeOrderedAndProject."""
    return bars.select(*BAR_COLUMNS).orderBy(F.col("bucket_minute").desc(), F.col("ticker")).limit(limit)


def daily_bars(bars: DataFrame) -> DataFrame:
    """One row per ticker and market-local date from minute bars: the day's open (first bar's
    open), close (last bar's close), high, low, volume, turnover, volume-weighted average price
    (null when nothing traded) and the number of minute bars.  Grouped by (ticker, date), so a
    busy ticker spreads over its dates."""
    day = bars.groupBy("ticker", "date_sk").agg(
        F.min_by("open_price", "bucket_minute").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "bucket_minute").alias("close_price"),
        F.sum("volume").alias("volume"),
        F.sum("turnover").alias("turnover"),
        F.count(F.lit(1)).alias("bars"),
    )
    # Divide at 18 places so rounding to 6 happens once, on (nearly) the exact quotient.
    exact = F.col("turnover").cast("decimal(38,18)") / F.col("volume").cast("decimal(20,0)")
    vwap = F.when(F.col("volume") > 0, F.round(exact, 6))
    return day.select(
        "ticker",
        F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd").alias("trade_date"),
        F.col("open_price").cast(PRICE),
        F.col("high_price").cast(PRICE),
        F.col("low_price").cast(PRICE),
        F.col("close_price").cast(PRICE),
        F.col("volume").cast("bigint"),
        F.col("turnover").cast(TURNOVER),
        vwap.cast("decimal(18,6)").alias("vwap"),
        F.col("bars").cast("bigint"),
    )


def intraday_returns(bars: DataFrame) -> DataFrame:
    """Per ticker and market-local date, percent returns from minute bars inside the trading
    sessions: morning (first open to last close, 09:00-11:30), afternoon (13:00-15:00), the
    lunch-break gap (last morning close to first afternoon open) and the whole day.  Null when a
    session has no bar or its base price is 0; rounded half-up to 6 places.  One aggregate per
    (ticker, date) with conditional `min_by`/`max_by`, so no join and no per-ticker window."""
    local = F.from_utc_timestamp(F.col("bucket_minute"), "+07:00")
    minute = F.hour(local) * 60 + F.minute(local)
    morning = minute.between(9 * 60, 11 * 60 + 30)
    afternoon = minute.between(13 * 60, 15 * 60)
    in_session = morning | afternoon

    def first_open(cond):
        return F.min_by("open_price", F.when(cond, F.col("bucket_minute")))

    def last_close(cond):
        return F.max_by("close_price", F.when(cond, F.col("bucket_minute")))

    day = bars.groupBy("ticker", "date_sk").agg(
        first_open(morning).alias("_m_open"),
        last_close(morning).alias("_m_close"),
        first_open(afternoon).alias("_a_open"),
        last_close(afternoon).alias("_a_close"),
        first_open(in_session).alias("_d_open"),
        last_close(in_session).alias("_d_close"),
    ).where(F.col("_d_open").isNotNull())

    def ret(end: str, start: str):
        base = F.col(start)
        return F.when(base != 0, pct_of((F.col(end) - base).cast("decimal(19,4)"), base, 6))

    return day.select(
        "ticker",
        F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd").alias("trade_date"),
        ret("_m_close", "_m_open").alias("morning_return"),
        ret("_a_open", "_m_close").alias("lunch_gap"),
        ret("_a_close", "_a_open").alias("afternoon_return"),
        ret("_d_close", "_d_open").alias("day_return"),
    )
