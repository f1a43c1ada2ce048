"""Reports over a few made-up ticks and bars, with results worked out by hand.

Market time is seven hours after UTC: 02:00 UTC is the start of the morning session, 06:00 of the
afternoon session.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotelake.operators import bars, board, dims, quality, series
from quotelake.operators.silver import silver_records
from quotelake.plans import warehouse
from quotelake.schemas import BRONZE, DIM_TICKER
from tests.test_hand_case import AS_OF, at, bronze_rows

D = Decimal
DAY = dt.date(2024, 1, 2)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


@pytest.fixture(scope="module")
def day_bars(spark):
    """AAA trades in both sessions and the next day, BBB once, without volume."""
    data = [
        ("AAA", at("02:00:00"), 20240102, "10", "12", "9", "11", 100, "1100"),
        ("AAA", at("04:29:00"), 20240102, "11", "13", "10", "12", 200, "2450"),
        ("AAA", at("06:00:00"), 20240102, "15", "15", "14", "14", 100, "1450"),
        ("AAA", at("07:59:00"), 20240102, "14", "16", "8", "9", 100, "1000"),
        ("AAA", at("02:00:00") + dt.timedelta(days=1), 20240103, "9", "9", "9", "9", 10, "90"),
        ("BBB", at("02:00:00") + dt.timedelta(days=1), 20240103, "5", "5", "5", "5", 0, "0"),
        ("CCC", at("02:01:00"), 20240102, "2", "2", "2", "2", 1000, "2000"),
    ]
    decimals = [(t, m, d, *map(D, prices), v, D(x), 1) for t, m, d, *prices, v, x in data]
    price = ", ".join(f"{c}_price decimal(18,4)" for c in ("open", "high", "low", "close"))
    return spark.createDataFrame(decimals, f"ticker string, bucket_minute timestamp, date_sk int, {price}, volume long, turnover decimal(24,4), source_rows long")


@pytest.fixture(scope="module")
def listings(spark):
    start = dt.datetime(2020, 1, 1)
    data = [
        (1, "AAA", "A", "MAIN", "Tech", "Soft", True, start, None, True),
        (2, "CCC", "C", "MAIN", None, None, True, start, None, True),
        (3, "BBB", "B", "MAIN", "Energy", "Oil", True, start, at("00:00:00"), False),
    ]
    return spark.createDataFrame(data, DIM_TICKER)


def test_daily_bars(day_bars):
    got = rows(bars.daily_bars(day_bars), "ticker", "trade_date", "open_price", "high_price", "low_price", "close_price", "volume", "turnover", "vwap", "bars")
    later = DAY + dt.timedelta(days=1)
    assert got == sorted(
        [
            ("AAA", DAY, D("10"), D("16"), D("8"), D("9"), 500, D("6000"), D("12"), 4),
            ("AAA", later, D("9"), D("9"), D("9"), D("9"), 10, D("90"), D("9"), 1),
            ("BBB", later, D("5"), D("5"), D("5"), D("5"), 0, D("0"), None, 1),
            ("CCC", DAY, D("2"), D("2"), D("2"), D("2"), 1000, D("2000"), D("2"), 1),
        ],
        key=lambda r: (r[0], r[1]),
    )


def test_intraday_returns(day_bars):
    got = {(r.ticker, r.trade_date): r for r in bars.intraday_returns(day_bars).collect()}
    aaa = got["AAA", DAY]
    # 10 to 12 in the morning, 12 to 15 over lunch, 15 to 9 in the afternoon, 10 to 9 over the day.
    assert (aaa.morning_return, aaa.lunch_gap, aaa.afternoon_return, aaa.day_return) == (20, 25, -40, -10)
    ccc = got["CCC", DAY]
    assert (ccc.morning_return, ccc.lunch_gap, ccc.afternoon_return, ccc.day_return) == (0, None, None, 0)


def test_sector_reports(spark, day_bars, listings):
    got = rows(board.sector_rotation(day_bars, listings), "trade_date", "sector", "turnover", "share_pct", "share_change")
    later = DAY + dt.timedelta(days=1)
    assert got == [
        (DAY, "Tech", D("6000"), D("75"), None),
        (DAY, "unknown", D("2000"), D("25"), None),
        (later, "Tech", D("90"), D("100"), D("25")),
        (later, "unknown", D("0"), D("0"), D("-25")),
    ]
    quotes = spark.createDataFrame([("AAA", 2.0, 5), ("CCC", -1.0, 7), ("BBB", None, 1), ("ZZZ", 3.0, 1)], "ticker string, percent_change double, volume long")
    got = rows(board.sector_breadth(quotes, listings), "sector", "exchange", "tickers", "gainers", "losers", "unchanged", "volume", "avg_percent_change")
    assert got == [("Tech", "MAIN", 1, 1, 0, 0, 5, 2.0), ("unknown", "MAIN", 1, 0, 1, 0, 7, -1.0), ("unknown", "unknown", 2, 1, 0, 1, 2, 3.0)]


def test_orphan_facts(day_bars, listings):
    old = day_bars.where("ticker = 'CCC'").withColumn("date_sk", F.lit(20191231))
    # BBB has no current listing, and one day lies before the date dimension.
    got = quality.orphan_facts(day_bars.unionByName(old), listings).first()
    assert (got.facts, got.ticker_orphans, got.date_orphans, got.orphan_rate) == (8, 1, 1, 0.25)


def test_volume_cap_applies_beyond_ten_bars(spark):
    spike = [("AAA", v) for v in (*range(1, 101), 100_000)] + [("BBB", v) for v in (*range(9), 100_000)]
    got = {r.ticker: (r.bars, r.min_volume, r.max_volume) for r in series.volume_cap(spark.createDataFrame(spike, "ticker string, volume long")).collect()}
    # The 99th percentile of 101 volumes is the 100th in order.
    assert got == {"AAA": (101, 1, 150.0), "BBB": (10, 0, 100_000.0)}


def test_silver_row(spark):
    bronze = spark.createDataFrame(bronze_rows(), BRONZE).withColumn("data_source", F.lit(None).cast("string"))
    got = silver_records(bronze, AS_OF).where((F.col("ticker") == "AAA") & (F.col("event_time") == at("02:00:20"))).first()
    text = "AAA|2024-01-02 02:00:20.000000|10.5000|200"
    assert (got.ingest_time, got.price, got.volume, got.high, got.low) == (at("02:00:30"), D("10.5"), 200, D("10.71"), D("10.29"))
    assert (got.data_source, got.load_ts, got.record_hash) == ("vnstock", at("02:05:00"), hashlib.sha256(text.encode()).hexdigest())


def test_silver_merge_takes_incoming_rows_and_keeps_first_load_time(spark, scratch):
    bronze = spark.createDataFrame(bronze_rows(), BRONZE).where("ticker in ('BBB', 'CCC')")
    wh = warehouse.Warehouse(spark, scratch)
    wh.write_silver(silver_records(bronze.where("ticker = 'BBB'"), "2024-01-02 02:02:00"))
    # The incoming version of BBB's first tick is older, and wins all the same.
    older = bronze.where(F.col("event_time") == at("02:00:10")).withColumn("price", F.lit("21").cast("decimal(18,4)")).withColumn("ingest_time", F.lit(at("02:00:10")))
    warehouse.merge_silver(wh, silver_records(older.unionByName(bronze.where("ticker = 'CCC'")), AS_OF), AS_OF)
    assert rows(wh.silver(), "ticker", "price", "load_ts") == [
        ("BBB", D("19"), at("02:02:00")),
        ("BBB", D("21"), at("02:02:00")),
        ("CCC", D("5"), at("02:05:00")),
    ]


def test_new_tickers_get_the_next_keys(spark, listings):
    silver = spark.createDataFrame([("ZZZ",), ("AAA",), ("BBB",), ("ZZZ",)], "ticker string")
    grown = dims.merge_dim_ticker(listings, silver, AS_OF)
    assert rows(grown.where("is_current"), "ticker_sk", "ticker_code") == [(1, "AAA"), (2, "CCC"), (4, "BBB"), (5, "ZZZ")]
    assert grown.count() == 5


@pytest.fixture(scope="module")
def staging(spark):
    data = [
        ("AAA", at("02:00:00"), at("02:00:01"), "10", 100, "1"),
        ("AAA", at("02:01:00"), None, "11", 100, "-1"),
        ("AAA", at("02:01:00"), at("02:01:01"), "12", 50, "2"),
        ("BBB", at("02:01:00"), at("02:01:01"), "20", 70, None),
        ("CCC", at("01:00:00"), at("01:00:01"), "5", 900, "-3"),
        ("DDD", at("00:59:59"), at("01:00:01"), "5", 999, "9"),
    ]
    zero = F.lit(0).cast("decimal(18,4)")
    df = spark.createDataFrame([(t, e, i, D(p), v, c and D(c)) for t, e, i, p, v, c in data], "ticker string, time timestamp, ingest_time timestamp, price decimal(18,4), volume long, percent_change decimal(12,6)")
    return df.withColumns({c: zero for c in ("change", "high", "low", "open_price", "close_price")})


def test_tick_board(staging):
    got = board.realtime_quotes(board.tick_quotes(staging, "2024-01-02 02:00:00")).collect()
    # DDD is older than an hour; of AAA's two ticks at 02:01 the one without arrival time loses.
    assert [(r.ticker, r.price, r.volume, r.price_trend) for r in got] == [("CCC", 5, 900, "down"), ("BBB", 20, 70, "neutral"), ("AAA", 12, 50, "up")]


def test_volume_and_age_of_tickers(staging):
    as_of = "2024-01-03 01:30:00"
    assert rows(series.range_volume(staging, as_of, 1), "ticker", "volume_today", "volume_7d") == [("AAA", 0, 250), ("BBB", 0, 70), ("CCC", 0, 0), ("DDD", 0, 0)]
    assert rows(series.range_volume(staging, "2024-01-02 16:59:00"), "ticker", "volume_today")[0] == ("AAA", 250)
    age = {r.ticker: (r.age_hours, r.stale) for r in series.ticker_staleness(staging, as_of).collect()}
    assert age["CCC"] == (24.5, True) and age["BBB"][1] is False


def test_layers_that_disagree(spark, staging):
    silver = spark.createDataFrame(
        [("AAA", at("02:00:00"), D("10"), 101), ("AAA", at("02:01:00"), D("12"), 50), ("BBB", at("02:01:00"), D("21"), 70), ("EEE", at("02:00:00"), D("1"), 1)],
        "ticker string, event_time timestamp, price decimal(18,4), volume long",
    )
    got = quality.reconcile_layers(staging.where("ticker != 'DDD'"), silver, at("02:01:00"))
    assert rows(got, "ticker", "issue") == [("AAA", "volume_differs"), ("BBB", "price_differs"), ("CCC", "missing_in_silver"), ("EEE", "missing_in_staging")]
    assert quality.reconcile_layers(staging, silver, at("00:00:00")).isEmpty()
