"""Figures of whole tickers and of the market, from one-minute bars.

A ticker has at most one bar a minute, however many ticks it has, so windows over one ticker's bars, or
over the market's minutes and dates, stay small beside the ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.schemas import PRICE

INDEX_START = 1000.0
#: Daily moves beyond this share are cut to it before they train or enter a forecast.
LARGEST_MOVE = 0.1
#: Keeps a forecast near the last close while few days are known: that of 100 days with moves of 1 %.
CAUTION = 0.01
LARGEST_SLOPE = 0.5


def daily_closes(bars: DataFrame) -> DataFrame:
    """The close of each ticker's last bar on each market-local date that has bars."""
    closes = bars.groupBy("ticker", "date_sk").agg(F.max_by("close_price", "bucket_minute").alias("close_price"))
    return closes.select("ticker", F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd").alias("trade_date"), "close_price")


def _move(price: Column, before: Column) -> Column:
    """The change from one price to the next as a share of the first."""
    return price.cast("double") / before.cast("double") - 1


def ticker_risk(closes: DataFrame) -> DataFrame:
    """Per ticker with at least two closes: the sample deviation of its daily returns, its deepest fall
    from an earlier peak, and its beta to the market, which is the plain mean of all tickers' returns on
    a date.  With one return, deviation and beta are null; beta also where the market never varies."""
    days = Window.partitionBy("ticker").orderBy("trade_date")
    moves = closes.select(
        "ticker",
        "trade_date",
        _move(F.col("close_price"), F.lag("close_price").over(days)).alias("own"),
        (1 - F.col("close_price").cast("double") / F.max("close_price").over(days).cast("double")).alias("fall"),
    )
    all_moves = moves.withColumn("market", F.when(F.col("own").isNotNull(), F.avg("own").over(Window.partitionBy("trade_date"))))
    varies = (F.count("own") > 1) & (F.min("market") < F.max("market"))
    return (
        all_moves.groupBy("ticker")
        .agg(
            F.count("own").alias("return_days"),
            F.stddev_samp("own").alias("volatility"),
            F.max("fall").alias("max_drawdown"),
            F.when(varies, F.try_divide(F.covar_samp("own", "market"), F.var_samp("market"))).alias("beta"),
        )
        .where("return_days > 0")
    )


def market_index(bars: DataFrame) -> DataFrame:
    """An index over every minute that has a bar, starting at 1000.  It grows by the plain mean of its
    members' growth; members are the tickers with an earlier bar, and one without a bar in a minute
    keeps its value.  So a ticker's first bar moves nothing."""
    own = Window.partitionBy("ticker").orderBy("bucket_minute")
    moves = bars.select("bucket_minute", _move(F.col("close_price"), F.lag("close_price").over(own)).alias("move"))
    minutes = moves.groupBy("bucket_minute").agg(
        F.coalesce(F.sum("move"), F.lit(0.0)).alias("moved"), F.count_if(F.col("move").isNull()).alias("joined")
    )
    # One row for each minute of the market's history is left.
    so_far = Window.orderBy("bucket_minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = minutes.withColumn("members", F.sum("joined").over(so_far) - F.col("joined"))
    growth = F.when(F.col("members") > 0, F.log1p(F.col("moved") / F.col("members"))).otherwise(0.0)
    return counted.select("bucket_minute", "members", (INDEX_START * F.exp(F.sum(growth).over(so_far))).alias("index_value"))


def crossing_trades(bars: DataFrame, fast: int = 5, slow: int = 20) -> DataFrame:
    """Every trade of a strategy that buys when the mean of a ticker's last `fast` closes rises above that
    of its last `slow`, and sells at the first later bar where it is below.  A position still open at the
    last bar has nulls for its sale."""
    own = Window.partitionBy("ticker").orderBy("bucket_minute")
    # Sums of decimals, each times the other's length, compare the two means exactly.
    short = F.sum("close_price").over(own.rowsBetween(1 - fast, 0)) * slow
    long = F.sum("close_price").over(own.rowsBetween(1 - slow, 0)) * fast
    side = F.when(short > long, 1).when(short < long, -1).otherwise(0)
    sided = bars.select("ticker", "bucket_minute", "close_price", F.when(F.row_number().over(own) >= slow, side).alias("side"))
    crossed = sided.withColumn("before", F.lag("side").over(own)).where(
        ((F.col("side") == 1) & (F.col("before") <= 0)) | ((F.col("side") == -1) & (F.col("before") >= 0))
    )
    # A second crossing upwards without one below it changes nothing: the position is still open.
    turns = crossed.withColumn("last", F.lag("side").over(own)).where(F.col("last").isNull() | (F.col("last") != F.col("side")))
    sale = F.lead(F.struct("bucket_minute", "close_price")).over(own)
    trades = turns.withColumn("sale", sale).where("side = 1")
    gain = (F.col("sale.close_price") - F.col("close_price")).cast("double") / F.col("close_price").cast("double")
    return trades.select(
        "ticker",
        F.col("bucket_minute").alias("bought_at"),
        F.col("sale.bucket_minute").alias("sold_at"),
        F.col("close_price").alias("buy_price"),
        F.col("sale.close_price").alias("sell_price"),
        (gain * 100).alias("return_percent"),
    )


def forecast_rows(closes: DataFrame) -> DataFrame:
    """What is known before each close that has an earlier one, and before each ticker's next close, on
    the day after the latest date of any ticker: last_close, and last_move, the move that led to it."""
    following = closes.agg(F.date_add(F.max("trade_date"), 1)).scalar()
    coming = closes.select("ticker").distinct().select("ticker", following.alias("trade_date"), F.lit(None).cast(PRICE).alias("close_price"))
    days = Window.partitionBy("ticker").orderBy("trade_date")
    last, earlier = F.lag("close_price", 1).over(days), F.lag("close_price", 2).over(days)
    known = closes.unionByName(coming).select(
        "ticker",
        "trade_date",
        last.alias("last_close"),
        F.col("close_price").alias("actual_close"),
        F.coalesce(_usual(_move(last, earlier)), F.lit(0.0)).alias("last_move"),
    )
    return known.where("last_close is not null")


def _usual(move: Column) -> Column:
    return F.when(move.isNotNull(), F.greatest(F.least(move, F.lit(LARGEST_MOVE)), F.lit(-LARGEST_MOVE)))


def fit_forecast(known: DataFrame) -> DataFrame:
    """For each date, how much of a ticker's last move the next one repeats (below 0: takes back), by least
    squares over all tickers on earlier dates.  The sums of each date are all that training needs."""
    move = _usual(_move(F.col("actual_close"), F.col("last_close")))
    sums = known.groupBy("trade_date").agg(
        F.sum(move * F.col("last_move")).alias("together"),
        F.sum(F.when(move.isNotNull(), F.col("last_move") ** 2)).alias("alone"),
    )
    earlier = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    slope = F.coalesce(F.sum("together").over(earlier) / (F.sum("alone").over(earlier) + CAUTION), F.lit(0.0))
    return sums.select("trade_date", F.greatest(F.least(slope, F.lit(LARGEST_SLOPE)), F.lit(-LARGEST_SLOPE)).alias("slope"))


def forecast_close(known: DataFrame, model: DataFrame) -> DataFrame:
    """Each row of `known` with the close predicted by the model of its date."""
    predicted = F.col("last_close").cast("double") * (1 + F.col("slope") * F.col("last_move"))
    return known.join(model, "trade_date").select("ticker", "trade_date", "last_close", "actual_close", predicted.alias("predicted_close"))
