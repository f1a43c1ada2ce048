"""A small bronze table worked out by hand: silver, bars, enrichment and the boards over it.

Times are UTC on 2024-01-02 (market time is seven hours later).  The rows include a corrected
tick, a lower-case ticker, a ticker with a digit, a zero price and a negative volume.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotelake.operators import bars, board, health, series
from quotelake.operators.silver import silver_records
from quotelake.plans import warehouse
from quotelake.schemas import BRONZE

AS_OF = "2024-01-02 02:05:00"

ROWS = [
    ("AAA", "02:00:05", "02:00:06", "10.00", 100),
    ("AAA", "02:00:20", "02:00:21", "10.40", 200),
    ("AAA", "02:00:20", "02:00:30", "10.50", 200),
    ("AAA", "02:00:50", "02:00:51", "10.20", 300),
    ("AAA", "02:03:10", "02:03:11", "10.71", 0),
    ("BBB", "02:00:10", "02:00:11", "20.00", 500),
    ("BBB", "02:01:10", "02:01:11", "19.00", 100),
    ("CCC", "02:01:00", "02:01:01", "5.00", 100),
    ("aaa", "02:01:00", "02:01:01", "9.00", 100),
    ("A32", "02:01:00", "02:01:01", "9.00", 100),
    ("DDD", "02:01:00", "02:01:01", "0.00", 100),
    ("EEE", "02:01:00", "02:01:01", "9.00", -1),
]


def at(clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-01-02T{clock}")


def bronze_rows():
    out = []
    for ticker, event, ingest, price, volume in ROWS:
        p = Decimal(price)
        out.append(
            (
                at(event), at(ingest), ticker, p, volume, None, None,
                (p * Decimal("1.02")).quantize(Decimal("0.01")), (p * Decimal("0.98")).quantize(Decimal("0.01")),
                None, p, None, "feed", None, None, None, None,
            )
        )
    return out


@pytest.fixture(scope="module")
def bronze(spark):
    return spark.createDataFrame(bronze_rows(), BRONZE)


@pytest.fixture(scope="module")
def enriched(bronze):
    return bars.enrich_bars(bars.ohlcv_bars(silver_records(bronze, AS_OF))).cache()


def test_silver_drops_invalid_rows_and_older_versions(bronze):
    silver = silver_records(bronze, AS_OF)
    assert silver.count() == 7
    aaa_0020 = silver.where((F.col("ticker") == "AAA") & (F.col("event_time") == at("02:00:20"))).first()
    assert aaa_0020["price"] == Decimal("10.5000")


def test_bars_and_enrichment(enriched):
    got = {
        (r["ticker"], r["bucket_minute"].strftime("%H:%M")): r
        for r in enriched.collect()
    }
    expected = {
        ("AAA", "02:00"): ("10.00", "10.71", "9.80", "10.20", 600, "6160", 3, "10.00", "0.20", "2"),
        ("AAA", "02:03"): ("10.71", "10.92", "10.50", "10.71", 0, "0", 1, "10.20", "0.51", "5"),
        ("BBB", "02:00"): ("20.00", "20.40", "19.60", "20.00", 500, "10000", 1, "20.00", "0", "0"),
        ("BBB", "02:01"): ("19.00", "19.38", "18.62", "19.00", 100, "1900", 1, "20.00", "-1.00", "-5"),
        ("CCC", "02:01"): ("5.00", "5.10", "4.90", "5.00", 100, "500", 1, "5.00", "0", "0"),
    }
    assert set(got) == set(expected)
    cols = ["open_price", "high_price", "low_price", "close_price", "volume", "turnover", "source_rows",
            "prev_close", "change_abs", "pct_change"]
    for key, values in expected.items():
        for c, v in zip(cols, values):
            actual = got[key][c]
            assert (Decimal(actual) == Decimal(v)) if isinstance(v, str) else actual == v, (key, c, actual, v)


def test_boards(enriched):
    quotes = board.enriched_quotes(enriched, AS_OF, 2)
    rt = board.realtime_quotes(quotes).collect()
    assert [(r.ticker, r.price_trend) for r in rt] == [("CCC", "neutral"), ("BBB", "down"), ("AAA", "up")]
    assert [r.ticker for r in board.performers(quotes).collect()] == ["AAA", "CCC", "BBB"]
    assert [r.ticker for r in board.performers(quotes, ascending=True).collect()] == ["BBB", "CCC", "AAA"]
    assert [r.ticker for r in board.ranked_movers(quotes).collect()] == ["AAA", "BBB", "CCC"]
    summary = board.market_summary(quotes, null_is_unchanged=True).first()
    assert (summary.total_tickers, summary.total_volume, summary.gainers, summary.losers, summary.unchanged) == (3, 200, 1, 1, 1)
    assert round(summary.avg_price, 2) == 11.57
    assert summary.last_update == at("02:03:00")


def test_previous_close_comes_from_before_the_lookback(enriched):
    quotes = board.enriched_quotes(enriched, AS_OF, hours=3 / 60)
    aaa = quotes.where(F.col("ticker") == "AAA").first()
    assert aaa.change == Decimal("0.5100")


def test_health_panel(spark, bronze):
    ticks = silver_records(bronze, AS_OF).withColumnRenamed("event_time", "time")
    holidays = spark.createDataFrame([], "holiday_date date, label string")
    row = health.ingest_health(ticks, holidays, AS_OF, 2).first()
    assert (row.active_tickers, row.records_lookback, row.market_open, row.status) == (3, 7, True, "good")
    assert round(row.stale_minutes, 4) == 1.8333


def test_moving_averages_and_last_change(bronze):
    ticks = silver_records(bronze, AS_OF).select(
        F.col("event_time").alias("time"), "ticker", "price", "volume",
        F.col("price").alias("open_price"), "high", "low", F.col("price").alias("close_price"),
    )
    s = series.tick_series(ticks, AS_OF, 1, "AAA", ordered=False)
    ma5 = [round(r.ma5, 2) for r in series.moving_averages(s).orderBy("datetime").collect()]
    assert ma5 == [10000.0, 10250.0, 10233.33, 10352.5]
    last = series.last_tick_change(s).first()
    assert round(last.change, 6) == 510.0 and round(last.percent_change, 6) == 5.0


def test_late_ticks_never_leave_a_partial_bar(spark, bronze, scratch):
    """Loading the ticks up to 02:00:20 first and the rest later gives the same bars as one load."""
    wh = warehouse.Warehouse(spark, scratch)
    wh.write_dim(spark.createDataFrame([], "ticker_sk bigint, ticker_code string, company_name string, "
                                           "exchange string, sector string, industry string, is_active boolean, "
                                           "valid_from timestamp, valid_to timestamp, is_current boolean"))
    first = bronze.where(F.col("ingest_time") <= at("02:00:21"))
    rest = bronze.where(F.col("ingest_time") > at("02:00:21"))
    warehouse.apply_bronze_rows(wh, first, AS_OF)
    warehouse.apply_bronze_rows(wh, rest, AS_OF)
    loaded = {(r.ticker, r.bucket_minute, r.open_price, r.volume, r.source_rows) for r in wh.fact().collect()}
    whole = {
        (r.ticker, r.bucket_minute, r.open_price, r.volume, r.source_rows)
        for r in bars.ohlcv_bars(silver_records(bronze, AS_OF)).collect()
    }
    assert loaded == whole
    assert ("AAA", at("02:00:00"), Decimal("10.0000"), 600, 3) in loaded
