"""Pipeline health: active tickers, the ingest health panel and the staging freshness gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.calendar import is_weekend, local_time, market_status, status_at, with_holiday_flag
from quotelake.functions.expressions import minus_days, minus_hours, minutes_between, ts_lit

# Health panel thresholds in minutes: good up to the first, watch up to the second, else delayed.
HEALTH_GOOD_MINUTES = 10
HEALTH_WATCH_MINUTES = 30

# Staging must have received a row within this many minutes to pass the freshness gate.
FRESHNESS_MAX_LAG_MINUTES = 15
# Lag reported for an empty staging table.
EMPTY_LAG_MINUTES = 1e9


def active_tickers(staging: DataFrame, as_of, days: float = 7, limit: int | None = 300) -> DataFrame:
    """Distinct tickers with a tick in the lookback, ascending by code (binary order)."""
    rows = staging.where(F.col("time") >= minus_days(ts_lit(as_of), days)).select("ticker").distinct()
    ordered = rows.orderBy("ticker")
    return ordered.limit(limit) if limit is not None else ordered


def ingest_health(staging: DataFrame, holidays: DataFrame, as_of, hours: float = 2) -> DataFrame:
    """One row: last update, active tickers, rows in the lookback, minutes stale, whether the market
    is open at `as_of`, and a status: no_data, off_hours, good, watch or delayed."""
    as_of_ts = ts_lit(as_of)
    stats = staging.where(F.col("time") >= minus_hours(as_of_ts, hours)).agg(
        F.max("time").alias("last_update"),
        F.count_distinct("ticker").alias("active_tickers"),
        F.count(F.lit(1)).alias("records_lookback"),
    )
    # The market status of `as_of` is one value: a scalar subquery, evaluated once.
    joined = stats.withColumn("status", status_at(as_of, holidays))
    has_rows = F.col("records_lookback") > 0
    stale = F.when(has_rows, F.greatest(F.lit(0.0), minutes_between(F.col("last_update"), as_of_ts)))
    market_open = has_rows & (F.col("status") == "trading")
    label = (
        F.when(~has_rows, F.lit("no_data"))
        .when(F.col("status") != "trading", F.lit("off_hours"))
        .when(F.col("stale_minutes") <= HEALTH_GOOD_MINUTES, F.lit("good"))
        .when(F.col("stale_minutes") <= HEALTH_WATCH_MINUTES, F.lit("watch"))
        .otherwise(F.lit("delayed"))
    )
    return (
        joined.withColumn("stale_minutes", stale)
        .withColumn("market_open", market_open)
        .select(
            "last_update",
            F.col("active_tickers").cast("bigint"),
            F.col("records_lookback").cast("bigint"),
            "stale_minutes",
            "market_open",
            label.alias("status"),
        )
    )


def freshness_gate(staging: DataFrame, as_of, max_lag_minutes: float = FRESHNESS_MAX_LAG_MINUTES) -> DataFrame:
    """Minutes since staging's newest row (1e9 when empty) and whether that is within the limit.
    Market hours are ignored; rows later than `as_of` give a negative lag."""
    lag = F.coalesce(minutes_between(F.max("time"), ts_lit(as_of)), F.lit(EMPTY_LAG_MINUTES))
    return staging.agg(lag.alias("lag_minutes")).withColumn(
        "passed", F.col("lag_minutes") <= F.lit(float(max_lag_minutes))
    )


# Trading sessions by name with their minute-of-day ranges, both end minutes included, as the
# board's calendar defines them.
SESSIONS = [("morning", 9 * 60, 11 * 60 + 30), ("afternoon", 13 * 60, 15 * 60)]


def session_coverage(staging: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per ticker, market-local date and trading session: how many of the session's minutes held at
    least one tick, out of all its minutes.  Only ticks the market status labels 'trading'
    count, and only (ticker, date) pairs with such a tick appear.  Ticks reduce to distinct
    (ticker, minute) pairs with map-side combining before anything else."""
    trading = market_status(staging.select("ticker", "time"), "time", holidays).where(F.col("status") == "trading")
    local = local_time(F.col("time"))
    minutes = trading.select(
        "ticker",
        F.to_date(local).alias("trade_date"),
        (F.hour(local) * 60 + F.minute(local)).alias("_minute"),
    ).distinct()
    # Every ticker that ticked on a date has both of its sessions, a silent one with no minutes.
    sessions = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.lit(a).alias("start"), F.lit(b).alias("end")) for n, a, b in SESSIONS]))
    covered = minutes.select("ticker", "trade_date", "_minute", sessions.alias("s"))
    out = covered.groupBy("ticker", "trade_date", F.col("s.name").alias("session"), (F.col("s.end") - F.col("s.start") + 1).alias("session_minutes")).agg(
        F.count_if(F.col("_minute").between(F.col("s.start"), F.col("s.end"))).alias("minutes_with_ticks")
    )
    return out.select(
        "ticker",
        "trade_date",
        "session",
        F.col("minutes_with_ticks").cast("bigint"),
        F.col("session_minutes").cast("bigint"),
        (F.col("minutes_with_ticks") / F.col("session_minutes")).cast("double").alias("coverage"),
    )


def outage_windows(staging: DataFrame, holidays: DataFrame) -> DataFrame:
    """Runs of consecutive trading-session minutes in which no ticker landed any staging row,
    between staging's first and last row (minutes after the newest row cannot be judged yet).

    The minute grid (trading days x session minutes) is derived from staging's date range, so it
    grows with days, not rows; ticks reduce to distinct (date, minute) pairs with map-side
    combining; islands are numbered per (date, session) by `minute - row_number()`.
    """
    local = local_time(F.col("time"))
    seen = (
        market_status(staging.select("time"), "time", holidays)
        .where(F.col("status") == "trading")
        .select(F.to_date(local).alias("trade_date"), (F.hour(local) * 60 + F.minute(local)).alias("minute"))
        .distinct()
    )
    span = staging.agg(
        F.date_trunc("minute", F.min(local)).alias("_first_minute"), F.date_trunc("minute", F.max(local)).alias("_last_minute")
    )
    days = span.select(
        "_first_minute", "_last_minute",
        F.explode(F.sequence(F.to_date("_first_minute"), F.to_date("_last_minute"))).alias("trade_date"),
    )
    days = with_holiday_flag(days, "trade_date", holidays).where(~F.col("_is_holiday") & ~is_weekend(F.col("trade_date")))
    sessions = [
        F.struct(F.lit(name).alias("session"), F.sequence(F.lit(start), F.lit(end)).alias("minutes"))
        for name, start, end in SESSIONS
    ]
    grid = (
        days.select("trade_date", "_first_minute", "_last_minute", F.explode(F.array(*sessions)).alias("_s"))
        .select("trade_date", "_first_minute", "_last_minute", F.col("_s.session").alias("session"),
                F.explode("_s.minutes").alias("minute"))
        .withColumn("_at", F.timestamp_add("MINUTE", F.col("minute"), F.col("trade_date").cast("timestamp")))
        .where(F.col("_at").between(F.col("_first_minute"), F.col("_last_minute")))
        .select("trade_date", "session", "minute")
    )
    empty = grid.join(seen, ["trade_date", "minute"], "left_anti")
    w = Window.partitionBy("trade_date", "session").orderBy("minute")
    islands = empty.withColumn("_island", F.col("minute") - F.row_number().over(w))
    runs = islands.groupBy("trade_date", "session", "_island").agg(
        F.min("minute").alias("_start"), F.max("minute").alias("_end"), F.count(F.lit(1)).alias("minutes")
    )

    def clock(m):
        return F.format_string("%02d:%02d", (m / 60).cast("int"), m % 60)

    return runs.select(
        "trade_date",
        "session",
        clock(F.col("_start")).alias("start_minute"),
        clock(F.col("_end")).alias("end_minute"),
        F.col("minutes").cast("bigint"),
    )
