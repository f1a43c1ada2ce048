"""Market figures, checks between sources and warehouse corrections, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from quotelake.operators import audit, market
from quotelake.operators.bars import ohlcv_bars
from quotelake.operators.silver import silver_records
from quotelake.plans import jobs, reports, warehouse
from quotelake.sources.envelopes import classify, to_staging
from quotelake.sources.tables import load
from quotelake.streaming import alerts
from tests.test_hand_case import at

D = Decimal
LOCAL = dt.timedelta(hours=7)


def by_ticker(rows, time):
    return {t: list(g) for t, g in groupby(sorted(rows, key=lambda r: (r["ticker"], r[time])), key=lambda r: r["ticker"])}


@pytest.fixture(scope="module")
def bars(spark, sf0001):
    return jobs.ohlcv_bars(spark, sf0001).collect()


@pytest.fixture(scope="module")
def closes(bars):
    """Each ticker's closes by market-local date, in order."""
    return {t: {(b.bucket_minute + LOCAL).date(): b.close_price for b in own} for t, own in by_ticker(bars, "bucket_minute").items()}


def test_ticker_risk(spark, sf0001, closes):
    moves = {t: {d: float(c) / float(b) - 1 for (_, b), (d, c) in zip(list(own.items()), list(own.items())[1:])} for t, own in closes.items()}
    market_moves = defaultdict(list)
    for own in moves.values():
        for day, move in own.items():
            market_moves[day].append(move)
    got = {r.ticker: r for r in reports.ticker_risk(spark, sf0001).collect()}
    assert set(got) == {t for t, own in moves.items() if own}
    for t, r in got.items():
        own, all_tickers = list(moves[t].values()), [statistics.fmean(market_moves[d]) for d in moves[t]]
        peaks = [max(list(closes[t].values())[: i + 1]) for i in range(len(closes[t]))]
        assert r.return_days == len(own)
        assert r.max_drawdown == pytest.approx(max(1 - float(c) / float(p) for c, p in zip(closes[t].values(), peaks)))
        if len(own) == 1:
            assert (r.volatility, r.beta) == (None, None)
        else:
            assert r.volatility == pytest.approx(statistics.stdev(own))
            assert r.beta == pytest.approx(statistics.covariance(own, all_tickers) / statistics.variance(all_tickers), rel=1e-6)


def test_market_index(spark, sf0001, bars):
    values, index, expected = {}, 1000.0, []
    for minute, now in groupby(sorted(bars, key=lambda b: b.bucket_minute), key=lambda b: b.bucket_minute):
        new = values | {b.ticker: float(b.close_price) for b in now}
        if values:
            index *= statistics.fmean(new[t] / values[t] for t in values)
        expected.append((minute, len(values), pytest.approx(index)))
        values = new
    assert [tuple(r) for r in reports.market_index(spark, sf0001).orderBy("bucket_minute").collect()] == expected


def test_crossing_trades(spark):
    # Made-up closes that swing with different lengths, so that the means meet, touch and cross.
    prices = {"AAA": [10 + (i // 7) % 3 for i in range(150)], "BBB": [10 + (i * i) % 11 for i in range(90)], "CCC": [5] * 40, "DDD": range(1, 15)}
    rows = [(t, at("00:00:00") + dt.timedelta(minutes=3 * i), D(p)) for t, own in prices.items() for i, p in enumerate(own)]
    expected = []
    for t, own in by_ticker([dict(zip(("ticker", "minute", "close"), r)) for r in rows], "minute").items():
        open_trade, before = None, None
        for i in range(19, len(own)):
            side = sum(r["close"] for r in own[i - 4 : i + 1]) * 4 - sum(r["close"] for r in own[i - 19 : i + 1])
            if open_trade is None and side > 0 and before is not None and before <= 0:
                open_trade = own[i]
            elif open_trade and side < 0:
                expected.append((t, open_trade["minute"], own[i]["minute"], open_trade["close"], own[i]["close"]))
                open_trade = None
            before = side
        if open_trade:
            expected.append((t, open_trade["minute"], None, open_trade["close"], None))
    got = market.crossing_trades(spark.createDataFrame(rows, "ticker string, bucket_minute timestamp, close_price decimal(18,4)")).orderBy("ticker", "bought_at").collect()
    assert len(expected) > 5 and [tuple(r)[:5] for r in got] == expected
    assert all(r.return_percent is None or r.return_percent == pytest.approx(float((r.sell_price - r.buy_price) / r.buy_price * 100)) for r in got)


def test_forecast_uses_earlier_dates_alone(spark, sf0001, closes):
    daily = market.daily_closes(jobs.ohlcv_bars(spark, sf0001))
    cut = sorted({d for own in closes.values() for d in own})[-4]

    def forecasts(days):
        known = market.forecast_rows(days)
        return {(r.ticker, r.trade_date): r for r in market.forecast_close(known, market.fit_forecast(known)).collect()}

    full, later_doubled = forecasts(daily), forecasts(daily.withColumn("close_price", F.expr(f"cast(if(trade_date >= '{cut}', 2, 1) * close_price as decimal(18,4))")))
    assert len(full) == sum(len(own) for own in closes.values())
    assert all(r.predicted_close > 0 for r in full.values())
    early = [k for k in full if k[1] <= cut]
    assert early and all(full[k].predicted_close == later_doubled[k].predicted_close for k in early)
    tested = [r for r in full.values() if r.actual_close is not None]
    error = statistics.fmean(abs(r.predicted_close - float(r.actual_close)) / float(r.actual_close) for r in tested)
    plain = statistics.fmean(abs(float(r.last_close - r.actual_close)) / float(r.actual_close) for r in tested)
    assert error <= 1.2 * plain + 0.001


def test_provider_report(spark, sf0001):
    calls, quotes = load(spark, sf0001, "provider_calls").collect(), load(spark, sf0001, "provider_quotes").collect()
    callers = {(c.ticker, c.answered_at): c.provider for c in sorted(calls, key=lambda c: -c.call_id)}
    expected = defaultdict(lambda: [0] * 7)
    for c in calls:
        row = expected[c.provider, (c.called_at + LOCAL).date()]
        for i, counts in enumerate((True, c.outcome == "ok", c.outcome == "rate_limited")):
            row[i] += counts
    for q in quotes:
        row = expected[callers.get((q.ticker, q.fetched_at)), (q.fetched_at + LOCAL).date()]
        price = next((p for p in (q.averagePrice, q.price, q.match_price, q.close) if p is not None), None)
        missing = q.prevPriceChange is None and q.change is None and q.price_change is None
        for i, counts in enumerate((True, missing, not (price or 0) > 0, q.volume is None and q.match_qtty is None), 3):
            row[i] += counts
    got = reports.provider_report(spark, sf0001).collect()
    assert {(r[0], r[1]): list(r[2:]) for r in got} == expected and len(got) == len(expected)


def test_cutover_check(spark):
    # A repeated row counts on the old side; the last tick's later arrival decides its price.
    staging = [("AAA", at("02:00:00"), at("02:00:01"), D(10), 5)] * 2 + [("AAA", at("03:00:00"), None, D(13), 5), ("AAA", at("03:00:00"), at("03:00:01"), D(12), 5)]
    staging += [("BBB", at("02:00:00"), None, D(3), 7), ("CCC", at("17:00:00"), None, D(4), 1)]
    bars = [("AAA", at("02:00:00"), D(10), 5, 1), ("AAA", at("03:00:00"), D(12), 5, 1), ("BBB", at("02:00:00"), D(3), 7, 2), ("DDD", at("02:00:00"), D(3), 7, 2)]
    got = audit.cutover_check(
        spark.createDataFrame(staging, "ticker string, time timestamp, ingest_time timestamp, price decimal(18,4), volume long"),
        spark.createDataFrame(bars, "ticker string, bucket_minute timestamp, close_price decimal(18,4), volume long, source_rows long"),
    )
    day = dt.date(2024, 1, 2)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("AAA", day, 12, 12, 20, 10, 4, 2, False),
        ("BBB", day, 3, 3, 7, 7, 1, 2, True),
        ("CCC", dt.date(2024, 1, 3), 4, None, 1, None, 1, None, False),
        ("DDD", day, None, 3, None, 7, None, 2, False),
    ]


def test_price_accuracy(spark, sf0001):
    delivered = defaultdict(list)
    for q in load(spark, sf0001, "provider_quotes").collect():
        price = next((p for p in (q.averagePrice, q.price, q.match_price, q.close) if p is not None), None)
        if price is not None and 0 < price < float("inf"):
            delivered[q.ticker].append((q.fetched_at, D(repr(price)).quantize(D("0.0001"), ROUND_HALF_UP)))
    # Quotes at the very times of delivery, at the limit, just beyond it, and those of silver.
    ticks = [(r.ticker, r.event_time, r.price) for r in jobs.silver_records(spark, sf0001).collect()]
    ticks += [(t, when + dt.timedelta(minutes=m, microseconds=u), D(20)) for t, own in delivered.items() for when, _ in own[:5] for m, u in ((0, 0), (15, 0), (15, 1), (7, 0))]
    silver = spark.createDataFrame(ticks, "ticker string, event_time timestamp, price decimal(18,4)")
    expected = []
    for ticker, when, price in ticks:
        near = [x for x in delivered[ticker] if when - dt.timedelta(minutes=15) <= x[0] <= when and x[1] > 0]
        found = max(near)[1] if near else None
        expected.append((ticker, when, D(price), found, found is not None and abs(price - found) / found > D("0.05")))
    compared = audit.with_provider_price(silver, load(spark, sf0001, "provider_quotes"))
    assert sorted((tuple(r) for r in compared.drop("deviation").collect()), key=str) == sorted(((t, w, p.quantize(D("0.0001")), f, b) for t, w, p, f, b in expected), key=str)
    daily = audit.price_accuracy(compared).agg(F.sum("quotes"), F.sum("compared"), F.sum("wrong")).first()
    assert tuple(daily) == (len(ticks), sum(e[3] is not None for e in expected), sum(e[4] for e in expected))


def test_bar_revisions(spark, sf0001):
    """Every moment's bars built anew from all that was published until then."""
    bronze, runs = load(spark, sf0001, "bronze_quotes"), load(spark, sf0001, "load_runs")
    # Three later versions of a made-up correction: one that changes the price, one copy, one volume.
    first = bronze.where("ingest_time is not null and price > 0 and volume >= 0 and ticker rlike '^[A-Z]{3}$'").orderBy("ingest_time").limit(3)
    later = [first.withColumn("ingest_time", F.col("ingest_time") + F.expr(f"interval {h} hours")).withColumn(c, (F.col(c) + 1).cast(bronze.schema[c].dataType)) for h, c in ((20, "price"), (40, "volume"))]
    bronze = bronze.unionByName(later[0]).unionByName(later[1]).unionByName(later[1])
    rows = audit.published_rows(bronze, runs, warehouse.SYNC_STATE_KEY).cache()
    several = [tuple(r) for r in rows.groupBy("ticker", F.date_trunc("minute", "event_time").alias("m")).agg(F.collect_set("published_at").alias("s")).where("size(s) > 1").collect()]
    expected = {}
    for ticker, minute, moments in several:
        own = rows.where((F.col("ticker") == ticker) & (F.date_trunc("minute", "event_time") == F.lit(minute)))
        shown = [(m, ohlcv_bars(silver_records(own.where(F.col("published_at") <= F.lit(m)), jobs.WAREHOUSE_AS_OF)).first()) for m in sorted(moments)]
        changed = [m for (_, a), (m, b) in zip(shown, shown[1:]) if a != b]
        if changed:
            expected[ticker, minute] = (shown[0][0], shown[0][1].close_price, shown[0][1].volume, len(changed), changed[-1], shown[-1][1].close_price, shown[-1][1].volume)
    got = audit.bar_revisions(rows, jobs.WAREHOUSE_AS_OF).collect()
    assert expected and {(r[0], r[1]): tuple(r[2:]) for r in got} == expected


def measures(bars):
    return {(r.ticker, r.bucket_minute): tuple(r[c] for c in audit.MEASURES) for r in bars.collect()}


def test_rekeyed_bars_keep_the_listing_of_their_time(spark, sf0001, bars, scratch):
    got = {(r.ticker, r.bucket_minute): r for r in reports.rekey_fact(spark, sf0001, root=scratch).collect()}
    assert len(got) == len(bars) and set(got) == {(b.ticker, b.bucket_minute) for b in bars}
    versions = defaultdict(list)
    dim = warehouse.Warehouse(spark, scratch).dim().collect()
    for v in sorted(dim, key=lambda v: (v.valid_from, v.ticker_sk)):
        versions[v.ticker_code].append(v)
    for (ticker, minute), r in got.items():
        covering = [v for v in versions[ticker] if v.valid_from <= minute and (v.valid_to is None or v.valid_to > minute)]
        v = covering[-1] if covering else versions[ticker][0]
        assert (r.ticker_sk, r.exchange, r.sector, r.industry) == (v.ticker_sk, v.exchange, v.sector, v.industry)
    again = {(r.ticker, r.bucket_minute): r for r in reports.rekey_fact(spark, sf0001, root=scratch).collect()}
    assert again == got and warehouse.Warehouse(spark, scratch).dim().count() == len(dim)


def test_withdrawn_feed_stays_out(spark, sf0001, scratch):
    bronze = load(spark, sf0001, "bronze_quotes")
    local = F.to_date(F.from_utc_timestamp("event_time", "+07:00"))
    # The whole range of one feed, so that hours and dates can run empty.
    source, start, end = "feed_backup", "2026-04-01", "2026-05-30"
    gone = F.coalesce((F.col("data_source") == source) & local.between(start, end), F.lit(False))
    old, new = (measures(ohlcv_bars(silver_records(rows, jobs.WAREHOUSE_AS_OF))) for rows in (bronze, bronze.where(~gone)))
    got = reports.withdraw_feed(spark, sf0001, source, start, end, root=scratch).collect()
    assert got and {(r.ticker, r.bucket_minute) for r in got} == {k for k in old | new if old.get(k) != new.get(k)}
    wh = warehouse.Warehouse(spark, scratch, f"{sf0001}/bronze_quotes.parquet")
    assert measures(wh.fact()) == new
    assert reports.withdraw_feed(spark, sf0001, source, start, end, root=scratch).isEmpty()
    # Neither a rebuild nor loading the rows again brings them back.
    warehouse.build_layers(wh, jobs.WAREHOUSE_AS_OF)
    warehouse.apply_bronze_rows(wh, bronze.where(gone), jobs.WAREHOUSE_AS_OF)
    assert measures(wh.fact()) == new


def test_missed_quotes_are_loaded_once(spark, sf0001, scratch):
    mark = jobs.load_watermark(spark, sf0001)
    bronze, staging = load(spark, sf0001, "bronze_quotes"), load(spark, sf0001, "staging_quotes")
    before = silver_records(bronze, jobs.WAREHOUSE_AS_OF)
    known = {(r.ticker, r.event_time) for r in before.select("ticker", "event_time").collect()}
    skipped = warehouse.staging_as_bronze(staging.where(F.col("time") <= F.lit(mark)))
    missed = skipped.join(before.select("ticker", "event_time"), ["ticker", "event_time"], "left_anti")
    after = silver_records(bronze.unionByName(missed), jobs.WAREHOUSE_AS_OF)
    got = reports.repair_missed_quotes(spark, sf0001, root=scratch).collect()
    wh = warehouse.Warehouse(spark, scratch)
    old, new = measures(ohlcv_bars(before)), measures(ohlcv_bars(after))
    assert measures(wh.fact()) == new and {(r.ticker, r.bucket_minute) for r in got} == {k for k in new if old.get(k) != new[k]}
    assert got and sum(r.added_quotes for r in got) == after.count() - len(known)
    assert reports.repair_missed_quotes(spark, sf0001, root=scratch).isEmpty()
    assert warehouse.load_mark(spark, wh.state(), jobs.WAREHOUSE_AS_OF) == mark


def test_price_alerts_do_not_depend_on_batches(spark, sf0001, scratch):
    messages, staging = load(spark, sf0001, "quote_envelopes"), load(spark, sf0001, "staging_quotes")
    reference = {r.ticker: r.price for r in alerts.first_references(staging).collect()}
    accepted = classify(messages, jobs.PROCESSING_AS_OF).where("reason is null")
    assert alerts.accepted_quotes(messages, jobs.PROCESSING_AS_OF).count() == to_staging(accepted, jobs.PROCESSING_AS_OF).where("price > 0").count()
    expected = []
    for q in alerts.accepted_quotes(messages, jobs.PROCESSING_AS_OF).orderBy(*alerts.MESSAGE_ORDER).collect():
        old = reference.setdefault(q.ticker, q.price)
        if abs(q.price - old) * 100 >= 3 * old:
            expected.append((q.topic, q.partition, q.offset, q.price, old))
            reference[q.ticker] = q.price
    shown = ["topic", "partition", "offset", "price", "reference_price"]
    assert expected and sorted(tuple(r) for r in reports.price_alerts(spark, sf0001).select(*shown).collect()) == sorted(expected)

    # The same topic in three parts, with a stop after each.
    cuts = messages.selectExpr("percentile_approx(timestamp, array(0.3, 0.6))").first()[0]
    place = sum((F.when(F.col("timestamp") > F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0))
    for part in range(3):
        messages.where(place == part).write.mode("append").parquet(f"{scratch}/topic")
        topic = spark.readStream.schema(messages.schema).parquet(f"{scratch}/topic")
        alerts.stream_price_alerts(topic, staging, f"{scratch}/alerts", jobs.PROCESSING_AS_OF, available_now=True).awaitTermination()
    assert sorted(tuple(r) for r in alerts.read_alerts(spark, f"{scratch}/alerts").select(*shown).collect()) == sorted(expected)
