"""Boundary cases: calendar edges, envelope decoding, change inference, increments, empty input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quotelake.functions.calendar import in_collection_hours, market_status
from quotelake.operators import change, dims, health, universe
from quotelake.plans.warehouse import extract_increment
from quotelake.schemas import ENVELOPE, STAGING
from quotelake.sources import envelopes
from quotelake.sources.provider import normalize_provider

NO_HOLIDAYS = "holiday_date date, label string"


def local(text: str) -> dt.datetime:
    """A market-local wall-clock time as the UTC instant it denotes."""
    return dt.datetime.fromisoformat(text) - dt.timedelta(hours=7)


def test_calendar_edges(spark):
    cases = [
        ("2024-01-01 10:00:00", False, "holiday"),
        ("2024-01-06 10:00:00", False, "weekend"),
        ("2024-01-02 08:59:59", False, "off_hours"),
        ("2024-01-02 09:00:00", True, "trading"),
        ("2024-01-02 11:30:59", True, "trading"),
        ("2024-01-02 11:31:00", True, "off_hours"),
        ("2024-01-02 15:00:30", False, "trading"),
        ("2024-01-02 15:01:00", False, "off_hours"),
    ]
    times = spark.createDataFrame([(local(t),) for t, _, _ in cases], "time timestamp")
    holidays = spark.createDataFrame([], NO_HOLIDAYS)
    status = {r.time: r.status for r in market_status(times, "time", holidays).collect()}
    kept = {r.time for r in in_collection_hours(times, "time", holidays).collect()}
    for text, collected, label in cases:
        assert status[local(text)] == label, text
        assert (local(text) in kept) == collected, text


def test_listed_holiday_is_closed(spark):
    times = spark.createDataFrame([(local("2024-03-05 10:00:00"),)], "time timestamp")
    holidays = spark.createDataFrame([(dt.date(2024, 3, 5), "closure"), (dt.date(2024, 3, 5), "closure")], NO_HOLIDAYS)
    assert market_status(times, "time", holidays).first().status == "holiday"
    assert in_collection_hours(times, "time", holidays).count() == 0


def envelope(value: str, offset: int):
    return (b"K", value.encode(), "realtime_quotes", 0, offset, dt.datetime(2024, 1, 2, 2, 0), 0)


GOOD = '{"ticker": "AAA", "price": 10.5, "volume": 200, "ingest_time": "%s"}'


def test_envelope_rules(spark):
    # Messages made up for the test, one per rule.
    rows = [
        envelope("{bad", 1),
        envelope('{"ticker": "AAA", "price": 10.5, "volume": 1.5}', 2),
        envelope('{"ticker": "AAA", "price": NaN, "volume": 5}', 3),
        envelope(GOOD % "2024-01-02T09:00:00+07:00", 4),
        envelope(GOOD % "", 5),
        envelope(GOOD % "junk", 6),
        envelope('{"ticker": "aaa", "price": 10.5, "volume": 5}', 7),
        envelope('{"ticker": "AAA", "price": 10.5, "volume": -1}', 8),
        envelope('{"ticker": "AAA\\n", "price": 10.5, "volume": 5}', 9),
        envelope('{"ticker": 12, "price": 10.5, "volume": 5}', 10),
    ]
    env = spark.createDataFrame(rows, ENVELOPE)
    as_of = "2024-01-05 00:00:00"
    classified = envelopes.classify(env, as_of)
    reasons = {r.offset: r.reason for r in classified.select("offset", "reason").collect()}
    assert reasons == {
        1: "malformed",
        2: "malformed",
        3: "bad_price",
        4: None,
        5: None,
        6: "bad_ingest_time",
        7: "bad_ticker",
        8: "bad_volume",
        9: "bad_ticker",
        10: "malformed",
    }
    staged = {r.time for r in envelopes.to_staging(classified, as_of).collect()}
    assert staged == {dt.datetime(2024, 1, 2, 2, 0), dt.datetime(2024, 1, 5, 0, 0)}
    bronze = envelopes.to_bronze(env).collect()
    assert len(bronze) == len(rows)
    by_offset = {r.kafka_offset: r for r in bronze}
    assert by_offset[2].volume is None and by_offset[2].ticker == "AAA"
    assert by_offset[3].price is None and by_offset[3].volume == 5
    assert by_offset[1].ticker is None
    assert by_offset[10].ticker is None and by_offset[10].price == 10.5


def test_encode_then_decode_round_trip(spark):
    wire = spark.createDataFrame(
        [("AAA", 10.5, 200, 0.5, 5.0, 10.71, 10.29, 10.0, 10.5, "09:00:20", dt.datetime(2024, 1, 2, 2, 0, 20, 250000), "feed"),
         ("", 1.0, 1, None, None, None, None, None, None, None, dt.datetime(2024, 1, 2, 2, 0, 21), None)],
        "ticker string, price double, volume bigint, change double, percent_change double, high double, low double, "
        "open_price double, close_price double, quote_time string, ingest_time timestamp, data_source string",
    )
    env = envelopes.encode_quotes(wire).withColumns(
        {"partition": F.lit(0), "offset": F.monotonically_increasing_id(), "timestamp": F.current_timestamp(),
         "timestampType": F.lit(0)}
    )
    back = envelopes.decode_quotes(env).orderBy("offset").collect()
    assert back[0].key == b"AAA" and back[1].key == b"NA"
    assert back[0].ingest_time == "2024-01-02T09:00:20.250000+07:00"
    assert back[1].ingest_time == "2024-01-02T09:00:21+07:00"
    assert back[0].price == 10.5 and back[0].volume == 200 and not back[0]._malformed


def test_change_inference(spark):
    raw = spark.createDataFrame(
        [("AAA", dt.datetime(2024, 1, 2, 2, 0), 10.0, None), ("AAA", dt.datetime(2024, 1, 2, 2, 1), 11.0, None),
         ("BBB", dt.datetime(2024, 1, 2, 2, 0), 12.0, 2.0), ("CCC", dt.datetime(2024, 1, 2, 2, 0), 2.0, 2.0),
         ("DDD", dt.datetime(2024, 1, 2, 2, 0), float("nan"), None),
         ("AAA", dt.datetime(2024, 1, 3, 2, 0), 12.1, None)],
        "ticker string, fetched_at timestamp, price double, change double",
    )
    ticks = change.infer_change(normalize_provider(raw, "2024-01-05 00:00:00"))
    got = {(r.ticker, r.fetched_at): (r.base, r.change, r.percent_change) for r in ticks.collect()}
    assert got[("AAA", dt.datetime(2024, 1, 2, 2, 0))] == (10.0, 0.0, 0.0)
    assert got[("AAA", dt.datetime(2024, 1, 2, 2, 1))] == (10.0, 1.0, 10.0)
    assert got[("BBB", dt.datetime(2024, 1, 2, 2, 0))][0] == 10.0 and round(got[("BBB", dt.datetime(2024, 1, 2, 2, 0))][2], 9) == 20.0
    assert got[("CCC", dt.datetime(2024, 1, 2, 2, 0))] == (0.0, 2.0, 0.0)
    # The previous price carries over the market date boundary.
    assert got[("AAA", dt.datetime(2024, 1, 3, 2, 0))][0] == 11.0
    assert ("DDD", dt.datetime(2024, 1, 2, 2, 0)) not in got
    wire = change.derive_quote(ticks).where(F.col("ticker") == "AAA").orderBy("ingest_time").collect()
    assert wire[1].high == 11.22 and wire[1].low == 10.78 and wire[1].open_price == 10.0


def test_increment_takes_all_ties(spark):
    t1, t2 = dt.datetime(2024, 1, 2, 2, 0), dt.datetime(2024, 1, 2, 2, 1)
    base = [None] * 11
    rows = [(t, "AAA", *base) for t in (t1, t2, t2)]
    staging = spark.createDataFrame(rows, STAGING)
    got = extract_increment(staging, dt.datetime(2024, 1, 1), "2024-01-03 00:00:00", limit=2)
    assert got.count() == 3
    assert extract_increment(staging, t1, "2024-01-03 00:00:00", limit=2).count() == 2


def test_empty_inputs(spark):
    staging = spark.createDataFrame([], STAGING)
    holidays = spark.createDataFrame([], NO_HOLIDAYS)
    gate = health.freshness_gate(staging, "2024-01-02 02:00:00").first()
    assert gate.lag_minutes == 1e9 and gate.passed is False
    panel = health.ingest_health(staging, holidays, "2024-01-02 02:00:00").first()
    assert (panel.status, panel.market_open, panel.stale_minutes, panel.records_lookback) == ("no_data", False, None, 0)


def test_health_thresholds(spark):
    holidays = spark.createDataFrame([], NO_HOLIDAYS)
    as_of = dt.datetime(2024, 1, 2, 3, 0)
    expected = {10: "good", 10.1: "watch", 30: "watch", 30.1: "delayed"}
    for minutes, status in expected.items():
        ticks = spark.createDataFrame([(as_of - dt.timedelta(minutes=minutes), "AAA")], "time timestamp, ticker string")
        assert health.ingest_health(ticks, holidays, "2024-01-02 03:00:00").first().status == status, minutes


def test_focus_list_without_match_keeps_everything(spark):
    tickers = spark.createDataFrame([("AAA",), ("BBB",)], "ticker string")
    none = spark.createDataFrame([("zzz",), ("# comment",)], "entry string")
    some = spark.createDataFrame([("aaa",)], "entry string")
    assert [r.ticker for r in universe.focus_tickers(tickers, none).collect()] == ["AAA", "BBB"]
    assert [r.ticker for r in universe.focus_tickers(tickers, some).collect()] == ["AAA"]


def test_universe_cleaning_and_priority(spark):
    lines = spark.createDataFrame(
        [(1, "# list"), (2, " bbb\t"), (3, ""), (4, "AAA"), (5, "BBB"), (6, "CC1"), (7, "DDD")], "position int, line string"
    )
    got = [r.symbol for r in universe.universe(lines, ["ddd"], cap=3).collect()]
    assert got == ["DDD", "BBB", "AAA"]
    assert [r.symbol for r in universe.universe(lines, cap=0).collect()] == ["BBB", "AAA", "CC1", "DDD"]


def test_date_dimension(spark):
    seeded = dims.seed_dim_date(spark)
    assert seeded.count() == 5844
    twice = dims.add_missing_dates(seeded, seeded)
    assert twice.count() == 5844
    sunday = seeded.where(F.col("calendar_date") == F.lit("2024-01-07").cast("date")).first()
    assert sunday.day_of_week == 7 and sunday.is_weekend and sunday.date_sk == 20240107


def test_helpers_for_layers(spark, sf0001):
    from quotelake.functions.expressions import scale_prices, to_market_time
    from quotelake.sources.tables import query_layer

    out = query_layer(spark, sf0001, "SELECT ticker AS TICKER, count(*) AS N FROM staging_quotes WHERE volume >= :v GROUP BY 1", {"v": 0})
    assert out.columns == ["ticker", "n"] and out.count() > 0
    # Values made up for the test: a price, a non-numeric text and a missing column.
    df = spark.createDataFrame([("10.5", 2.0), ("x", None)], "price string, high double")
    scaled = scale_prices(df, ["price", "high", "absent"]).collect()
    assert scaled[0].price == 10500.0 and scaled[0].high == 2000.0 and scaled[1].price is None
    times = spark.createDataFrame([("2024-01-02T02:00:00Z",), ("2024-01-02 09:00:00",), ("junk",)], "t string")
    shown = [r.t for r in to_market_time(times, "t", as_text=True).collect()]
    assert shown == ["2024-01-02 09:00:00", "2024-01-02 09:00:00", "N/A"]


def test_star_join_by_surrogate_key(spark):
    from quotelake.plans.warehouse import star_join

    dim = spark.createDataFrame(
        [(1, "AAA", True), (2, "BBB", False), (3, "BBB", True)], "ticker_sk bigint, ticker_code string, is_current boolean"
    )
    fact = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (9, 90)], "ticker_sk bigint, volume bigint")
    current = {(r.ticker_sk, r.ticker_code) for r in star_join(fact, dim).collect()}
    every = {(r.ticker_sk, r.ticker_code) for r in star_join(fact, dim, current_only=False).collect()}
    assert current == {(1, "AAA"), (3, "BBB")}
    assert every == {(1, "AAA"), (2, "BBB"), (3, "BBB")}
