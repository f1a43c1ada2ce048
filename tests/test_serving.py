"""Jobs served from the warehouse and reports on its loads, against plain versions and hand-worked rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.operators import bars, board, quality
from quotelake.operators.dims import merge_dim_ticker, seed_dim_date
from quotelake.operators.silver import silver_records
from quotelake.plans import jobs, serving, warehouse
from quotelake.schemas import BRONZE, DIM_TICKER
from quotelake.sources import envelopes
from quotelake.sources.tables import load
from tests.compare import assert_frames_match
from tests.conftest import data_root
from tests.test_hand_case import AS_OF as HAND_AS_OF
from tests.test_hand_case import at, bronze_rows
from tests.test_laws import split_table

AS_OF = jobs.WAREHOUSE_AS_OF


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_boards_equal_those_over_all_enriched_bars(spark, folder):
    data_dir = str(data_root() / folder)
    enriched = bars.enrich_bars(bars.ohlcv_bars(silver_records(load(spark, data_dir, "bronze_quotes"), AS_OF)))
    want = board.realtime_quotes(board.enriched_quotes(enriched, AS_OF, 2), 100)
    assert_frames_match(jobs.realtime_quotes(spark, data_dir).toPandas(), want.toPandas(), ordered=True)
    newest = board.current_quote(board.quotes_from_enriched(board.latest_bar_per_ticker(enriched)))
    assert_frames_match(jobs.current_quote(spark, data_dir).toPandas(), newest.toPandas())


def test_late_correction_changes_the_previous_close(spark, scratch):
    bronze = spark.createDataFrame(bronze_rows(), BRONZE)
    wh = warehouse.Warehouse(spark, scratch)
    wh.write_dim(spark.createDataFrame([], DIM_TICKER))
    warehouse.apply_bronze_rows(wh, bronze, HAND_AS_OF)
    change = lambda: {r.ticker: r.change for r in board.enriched_quotes_from_newest(wh.newest_bars(), HAND_AS_OF).collect()}
    assert change() == {"AAA": Decimal("0.51"), "BBB": Decimal("-1"), "CCC": Decimal("0")}
    # AAA's bar of 02:00 closed at 10.20; a later version of its last tick says 10.50.
    late = bronze.where((F.col("ticker") == "AAA") & (F.col("event_time") == at("02:00:50")))
    late = late.withColumn("price", F.lit("10.50").cast("decimal(18,4)")).withColumn("ingest_time", F.lit(at("02:04:00")))
    warehouse.apply_bronze_rows(wh, late, HAND_AS_OF)
    assert change() == {"AAA": Decimal("0.21"), "BBB": Decimal("-1"), "CCC": Decimal("0")}


def test_star_schema_and_building_it_again(spark, sf0001, scratch):
    got = jobs.build_warehouse(spark, sf0001, root=scratch).toPandas()
    silver = silver_records(load(spark, sf0001, "bronze_quotes"), AS_OF)
    listings = defaultdict(list)
    for r in merge_dim_ticker(load(spark, sf0001, "ticker_dim"), silver, AS_OF).where("is_current").collect():
        listings[r.ticker_code].append((r.ticker_sk, r.company_name, r.exchange, r.sector, r.industry))
    want = bars.ohlcv_bars(silver).toPandas()
    assert_frames_match(got[want.columns], want)
    for r in got.astype(object).where(got.notna(), None).itertuples():
        assert (r.ticker_sk, r.company_name, r.exchange, r.sector, r.industry) == max(listings[r.ticker], key=lambda x: x[0])
        day = dt.date(r.date_sk // 10000, r.date_sk // 100 % 100, r.date_sk % 100)
        assert (r.year, r.quarter, r.month, r.day) == (day.year, (day.month + 2) // 3, day.month, day.day)
        assert (r.day_of_week, r.is_weekend) == (day.isoweekday(), day.isoweekday() > 5)
    keys = lambda: spark.sql("SELECT quote_1m_sk, ticker_sk FROM fact_quote_1m UNION ALL SELECT ticker_sk, 0 FROM dim_ticker UNION ALL SELECT date_sk, 1 FROM dim_date")
    before = sorted(map(tuple, keys().collect()))
    assert spark.table("dim_date").count() == 5844 == seed_dim_date(spark).count()
    assert spark.table("enriched_bars").count() == len(want) and spark.table("silver").count() == silver.count()
    assert_frames_match(jobs.build_warehouse(spark, sf0001, root=scratch).toPandas(), got)
    assert sorted(map(tuple, keys().collect())) == before


def test_board_from_the_topic_is_the_same_however_it_is_read(spark, sf0001, scratch):
    def whole(df, name):
        df.coalesce(1).write.parquet(f"{scratch}/src/{name}.parquet")

    for name in ("bronze_quotes", "staging_quotes", "ticker_dim", "load_state"):
        whole(load(spark, sf0001, name), name)
    later = split_table(sf0001, "quote_envelopes", f"{scratch}/src", "offset", 3, first=1)
    # Each run takes what is there, and the next one goes on from it.
    while True:
        got = jobs.topic_to_board(spark, f"{scratch}/src", root=f"{scratch}/run").toPandas()
        if not later:
            break
        later.pop(0)()
    as_of = jobs.PROCESSING_AS_OF
    streamed = envelopes.to_staging(envelopes.classify(load(spark, sf0001, "quote_envelopes"), as_of), as_of)
    mark = load(spark, sf0001, "load_state").where("state_key = 'TS_TO_SF_BRONZE'").first()["watermark"]
    arrived = F.coalesce("ingest_time", F.lit(as_of).cast("timestamp"))
    fresh = load(spark, sf0001, "staging_quotes").unionByName(streamed).where(arrived > F.lit(mark))
    grown = load(spark, sf0001, "bronze_quotes").unionByName(warehouse.staging_as_bronze(fresh))
    enriched = bars.enrich_bars(bars.ohlcv_bars(silver_records(grown, as_of)))
    want = board.realtime_quotes(board.enriched_quotes(enriched, jobs.BOARD_AS_OF, 2), None).toPandas()
    assert len(got) > 0
    assert_frames_match(got, want, ordered=True)
    # A load that is repeated finds nothing new.
    wh = warehouse.Warehouse(spark, f"{scratch}/run/warehouse")
    assert serving.load_staged_batches(wh, f"{scratch}/run/staging", as_of) == 0
    # The history is built once, after the loads of the first run.
    assert not warehouse.Warehouse(spark, wh.root, snapshot=1).tables.has("silver")


def test_warehouse_freshness_equals_plain_lookup(spark, sf001):
    staging, runs = load(spark, sf001, "staging_quotes"), load(spark, sf001, "load_runs")
    status = {r.time: r.status for r in jobs.market_status(spark, sf001).collect()}
    done = [(r.watermark, r.finished_at) for r in runs.collect() if r.state_key == "TS_TO_SF_BRONZE" and r.status == "ok" and r.finished_at and r.watermark]
    done = sorted(done, reverse=True)
    marks = np.array([m.timestamp() for m, _ in done][::-1])
    least = np.minimum.accumulate([f.timestamp() for _, f in done])[::-1]
    lags = defaultdict(list)
    for time, ingest in staging.where("ingest_time is not null").select("time", "ingest_time").collect():
        if status[time] == "trading":
            at = np.searchsorted(marks, ingest.timestamp())
            lags[(time + dt.timedelta(hours=7)).date()].append(least[at] - ingest.timestamp() if at < len(marks) else None)
    got = {r.trade_date: r for r in jobs.warehouse_freshness_slo(spark, sf001).collect()}
    assert set(got) == set(lags)
    for day, own in lags.items():
        loaded, r = [x for x in own if x is not None], got[day]
        assert (r.loaded_rows, r.pending_rows) == (len(loaded), len(own) - len(loaded))
        if not loaded:
            assert r.p95_lag_seconds is None and r.met is None
            continue
        assert r.p95_lag_seconds == pytest.approx(np.percentile(loaded, 95), abs=1e-4)
        assert r.met == (r.p95_lag_seconds <= 300)


def test_scorecard_and_its_alerts(spark, sf0001, scratch):
    card = {(r.trade_date, r.objective): r for r in jobs.slo_scorecard(spark, sf0001, root=scratch).collect()}
    missed = {key for key, r in card.items() if not r.met}
    jobs.slo_scorecard(spark, sf0001, root=scratch)
    alerts = [(r.trade_date, r.objective) for r in spark.read.parquet(f"{scratch}/alerts").collect()]
    assert len(alerts) == len(missed) and set(alerts) == missed
    day, start = dt.date(2024, 1, 2), at("02:00:00")
    runs = spark.createDataFrame([("k", start, s) for s in ("ok", "ok", "failed")] + [("other", start, "failed")], "state_key string, started_at timestamp, status string")
    none = spark.createDataFrame([(day, None)], "trade_date date, p95_lag_seconds double")
    late = spark.createDataFrame([(day, 120.5)], "trade_date date, p95_lag_seconds double")
    rows = quality.slo_scorecard(late, none, runs, spark.createDataFrame(bronze_rows(), BRONZE), "k").collect()
    got = {r.objective: (r.trade_date, r.value, r.target, r.met) for r in rows}
    # Broken rules: a repeated key, a lower-case and a digit-bearing ticker, a zero price, a negative volume.
    assert got == {
        "staging_freshness": (day, 120.5, 120, False),
        "warehouse_freshness": (day, None, 300, False),
        "load_success": (day, 2 / 3, 0.99, False),
        "quality_checks": (day, 1 - 5 / 96, 0.999, False),
    }


def test_replay_names_altered_fields(spark, sf0001):
    landed = jobs.land_envelopes_bronze(spark, sf0001)
    assert envelopes.replay_payloads(landed).isEmpty()
    one = landed.where("ticker is not null and price > 1 and volume > 0 and event_time is not null").limit(1)
    price = one.first()["price"]
    altered = one.withColumn("price", (F.col("price") + 1).cast("decimal(18,4)")).withColumn("data_source", F.lit("changed"))
    emptied = one.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name in envelopes.REPLAYED_FIELDS else f.name for f in one.schema])
    silent = one.withColumn("raw_payload", F.lit(None).cast("string"))
    got = envelopes.replay_payloads(altered.unionByName(emptied).unionByName(silent)).collect()
    assert sorted((r.issue, r.price) for r in got) == [("altered", price), ("undecoded", price)]
    assert {r.issue: r.fields for r in got}["altered"] == "price,data_source"
