"""Tick-level views for the tick table and charts: recent ticks, price series, moving averages,
last change, traded volume and the chart volume range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.calendar import local_date
from quotelake.functions.expressions import PRICE_SCALE, hours_between, minus_days, ts_lit
from quotelake.operators.board import tick_order
from quotelake.operators.quantiles import exact_percentile
from quotelake.operators.windows import keep_top

RECENT_TICK_COLUMNS = [
    "ticker",
    "time",
    "price",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "change",
    "percent_change",
]


def recent_ticks(staging: DataFrame, limit: int = 100, ticker: str | None = None) -> DataFrame:
    """Each ticker's newest `limit` ticks, newest first, with no lookback.  Repeated rows take
    separate places.  Only `limit` rows per ticker and map task cross the shuffle."""
    rows = staging if ticker is None else staging.where(F.col("ticker") == ticker)
    top = keep_top(rows, ["ticker"], tick_order(), limit)
    return top.select(
        "ticker",
        "time",
        "price",
        F.col("open_price").alias("open"),
        "high",
        "low",
        F.col("close_price").alias("close"),
        "volume",
        "change",
        "percent_change",
    )


SERIES_COLUMNS = ["symbol", "datetime", "open", "high", "low", "close", "volume"]


def tick_series(staging: DataFrame, as_of, days: float = 7, ticker: str | None = None, ordered: bool = True) -> DataFrame:
    """Ticks of the last `days` in currency units, oldest first.  Null volume becomes 0 and rows
    missing any of open, high, low or close are dropped."""
    rows = staging.where(F.col("time") >= minus_days(ts_lit(as_of), days))
    if ticker is not None:
        rows = rows.where(F.col("ticker") == ticker)

    def units(c: str):
        return (F.col(c) * F.lit(PRICE_SCALE)).cast("double")

    series = rows.select(
        F.col("ticker").alias("symbol"),
        F.col("time").alias("datetime"),
        units("open_price").alias("open"),
        units("high").alias("high"),
        units("low").alias("low"),
        units("close_price").alias("close"),
        F.coalesce(F.col("volume"), F.lit(0)).cast("bigint").alias("volume"),
    ).dropna(subset=["open", "high", "low", "close"])
    return series.orderBy("symbol", "datetime") if ordered else series


# Time unit that splits a symbol's ticks into independently windowed chunks.  A minute of one
# symbol's ticks stays small however busy the symbol; the carry summary has one row per symbol
# and minute.
TICK_CHUNK = "minute"


def moving_averages(series: DataFrame, windows: tuple[int, ...] = (5, 20), chunk: str = TICK_CHUNK) -> DataFrame:
    """Mean close of each row and up to n-1 rows before it, per symbol; windows count rows, not
    minutes, and start afresh at the start of the series.

    A per-symbol window would put a busy symbol's whole range in one task.  Instead rows are
    windowed per (symbol, `chunk` of time), and each chunk receives a carry: the last
    max(n)-1 closes before it, taken from a small per-chunk summary of tails.  Every non-empty
    chunk holds at least one close, so the carry of a chunk lies within the tails of its
    max(n)-1 predecessors; the summary has one row per symbol and chunk, not per tick.
    """
    longest = max(windows)
    keep = longest - 1
    rows = series.select("symbol", "datetime", "close").withColumn("_chunk", F.date_trunc(chunk, F.col("datetime")))
    w = Window.partitionBy("symbol", "_chunk").orderBy("datetime", "close")
    rows = rows.withColumn("_i", F.row_number().over(w))
    for n in windows:
        frame = w.rowsBetween(-(n - 1), 0)
        rows = rows.withColumn(f"_sum{n}", F.sum("close").over(frame)).withColumn(f"_cnt{n}", F.count("close").over(frame))
    if keep == 0:
        return rows.select("symbol", "datetime", "close", *[(F.col(f"_sum{n}") / F.col(f"_cnt{n}")).alias(f"ma{n}") for n in windows])

    newest_first = [F.col("datetime").desc(), F.col("close").desc()]
    tails = keep_top(rows.select("symbol", "_chunk", "datetime", "close"), ["symbol", "_chunk"], newest_first, keep, "_t")
    tail_lists = tails.groupBy("symbol", "_chunk").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("_t")).alias("pos"), F.col("close").alias("close")))).alias("_tail")
    )
    before = Window.partitionBy("symbol").orderBy("_chunk").rowsBetween(-keep, -1)
    gathered = F.flatten(F.collect_list(F.transform(F.col("_tail"), lambda x: x["close"])).over(before))
    carries = tail_lists.select(
        F.col("symbol").alias("_s"), F.col("_chunk").alias("_c"), gathered.alias("_gathered")
    ).select(
        "_s", "_c",
        F.slice("_gathered", F.greatest(F.size("_gathered") - F.lit(keep) + 1, F.lit(1)), keep).alias("_carry"),
    )
    joined = rows.join(carries, (rows["symbol"] == carries["_s"]) & (rows["_chunk"] == carries["_c"]), "left")
    carry = F.coalesce(F.col("_carry"), F.array().cast("array<double>"))
    outputs = []
    for n in windows:
        wanted = F.least(F.greatest(F.lit(n) - F.col("_i"), F.lit(0)), F.size(carry))
        part = F.slice(carry, F.size(carry) - wanted + 1, wanted)
        carried = F.when(wanted > 0, F.aggregate(part, F.lit(0.0), lambda acc, x: acc + x)).otherwise(F.lit(0.0))
        outputs.append(((F.col(f"_sum{n}") + carried) / (F.col(f"_cnt{n}") + wanted)).alias(f"ma{n}"))
    return joined.select("symbol", "datetime", "close", *outputs)


def last_tick_change(series: DataFrame) -> DataFrame:
    """Last close minus the one before it per symbol; percent against the earlier close when it is
    positive, else 0; a single row gives 0 and 0.  Only two rows per symbol cross the shuffle."""
    order = [F.col("datetime").desc(), F.col("close").desc()]
    top2 = keep_top(series, ["symbol"], order, 2, rank_col="_rn")
    pair = top2.groupBy("symbol").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("close"))).alias("close"),
        F.max(F.when(F.col("_rn") == 2, F.col("close"))).alias("_prev"),
    )
    change = F.coalesce(F.col("close") - F.col("_prev"), F.lit(0.0))
    pct = F.when(F.col("_prev") > 0, change / F.col("_prev") * 100).otherwise(F.lit(0.0))
    return pair.select("symbol", "close", change.alias("change"), pct.alias("percent_change"))


def range_volume(staging: DataFrame, as_of, days: float = 7) -> DataFrame:
    """Per ticker: volume on the market-local date of `as_of` (the one-day rule) and over a rolling
    `days` lookback; 0 when nothing traded.  One aggregate pass with conditional sums."""
    as_of_ts = ts_lit(as_of)
    today = F.when(local_date(F.col("time")) == local_date(as_of_ts), F.col("volume"))
    rolling = F.when(F.col("time") >= minus_days(as_of_ts, days), F.col("volume"))
    return staging.groupBy("ticker").agg(
        F.coalesce(F.sum(today), F.lit(0)).cast("bigint").alias("volume_today"),
        F.coalesce(F.sum(rolling), F.lit(0)).cast("bigint").alias("volume_7d"),
    )


def series_volume(series: DataFrame) -> DataFrame:
    return series.groupBy("symbol").agg(F.sum("volume").cast("bigint").alias("volume"))


# Bars above this count get their maximum capped at a multiple of the 99th percentile.
VOLUME_CAP_MIN_BARS = 10
VOLUME_CAP_FACTOR = 1.5
VOLUME_CAP_PERCENTILE = 0.99
# Histogram bucket width for the exact volume percentile: at most this many distinct volumes are
# ever counted together.
VOLUME_BUCKET = 1000.0


def volume_cap(bars: DataFrame) -> DataFrame:
    """Per ticker volume range for chart axes; with more than ten bars the maximum is capped at
    1.5 x the linearly interpolated 99th percentile so single spikes do not flatten the chart."""
    vol = F.coalesce(F.col("volume"), F.lit(0)).cast("bigint")
    volumes = bars.select("ticker", vol.alias("v"))
    extremes = volumes.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"), F.min("v").alias("min_volume"), F.max("v").alias("_max")
    )
    p99 = exact_percentile(volumes, "ticker", "v", VOLUME_CAP_PERCENTILE, width=VOLUME_BUCKET, out="_p99")
    agg = extremes.join(p99.drop("rows"), "ticker")
    capped = F.when(F.col("bars") <= VOLUME_CAP_MIN_BARS, F.col("_max").cast("double")).otherwise(
        F.least(F.col("_max").cast("double"), F.col("_p99") * VOLUME_CAP_FACTOR)
    )
    return agg.select("ticker", F.col("bars").cast("bigint"), "min_volume", capped.alias("max_volume"))


def ticker_staleness(staging: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Last tick time of every ticker over all history, its age in hours and a stale flag (> hours)."""
    last = staging.groupBy("ticker").agg(F.max("time").alias("last_time"))
    age = hours_between(F.col("last_time"), ts_lit(as_of))
    return last.select("ticker", "last_time", age.alias("age_hours"), (age > hours).alias("stale"))
