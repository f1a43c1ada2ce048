"""Laws the pipeline keeps: streams equal batch across splits and restarts, incremental loads
equal one full load, reruns change nothing, backfills touch only their dates."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotelake.operators import bars, change, dims, health, quality
from quotelake.operators.silver import silver_records
from quotelake.plans import jobs, serving, snapshots, warehouse
from quotelake.schemas import BAR_COLUMNS, BRONZE, DIM_TICKER, ENVELOPE, SILVER_COLUMNS
from quotelake.sources import envelopes
from quotelake.sources.provider import normalize_provider
from quotelake.sources.tables import load, stream_table
from quotelake.streaming import bars as stream_bars
from quotelake.streaming import ingest, state
from quotelake.streaming import warehouse as stream_wh
from tests.compare import assert_frames_match

AS_OF = jobs.WAREHOUSE_AS_OF


def split_table(source_dir: str, name: str, target_dir: str, order_col: str, parts: int, first: int | None = None) -> list:
    """Copy one table into a folder of `parts` files ordered by `order_col`.  Only the first `first` files are
    written now; the writers of the rest are returned, to add them later."""
    table = pq.read_table(f"{source_dir}/{name}.parquet").sort_by([(order_col, "ascending")])
    os.makedirs(f"{target_dir}/{name}.parquet", exist_ok=True)
    size = -(-table.num_rows // parts)
    writers = []
    for i in range(parts):
        chunk = table.slice(i * size, size)
        path = f"{target_dir}/{name}.parquet/part-{i:03d}.parquet"
        writers.append(lambda chunk=chunk, path=path: pq.write_table(chunk, path))
    now = writers if first is None else writers[:first]
    for write in now:
        write()
    return writers[len(now):]


def test_stream_change_inference_survives_restarts(spark, sf001, scratch):
    src = f"{scratch}/src"
    later = split_table(sf001, "provider_quotes", src, "fetched_at", 4, first=2)
    for _ in range(2):
        raw = stream_table(spark, src, "provider_quotes", files_per_trigger=1)
        state.stream_infer_change(raw, f"{scratch}/out", AS_OF, available_now=True).awaitTermination()
        while later:
            later.pop(0)()
    streamed = state.read_changes(spark, f"{scratch}/out")
    batch = change.infer_change(normalize_provider(load(spark, sf001, "provider_quotes"), AS_OF)).select(
        "ticker", "fetched_at", "price", "change", "base", "percent_change"
    )
    assert_frames_match(streamed.toPandas(), batch.toPandas(), abs_tol=1e-9)


def test_stream_ingest_equals_batch_and_keeps_every_envelope_once(spark, sf001, scratch):
    src = f"{scratch}/src"
    split_table(sf001, "quote_envelopes", src, "offset", 3)
    as_of = jobs.PROCESSING_AS_OF
    query = ingest.stream_ingest(
        stream_table(spark, src, "quote_envelopes"), f"{scratch}/staging", f"{scratch}/quarantine", f"{scratch}/log",
        f"{scratch}/checkpoint", as_of, available_now=True,
    )
    query.awaitTermination()
    streamed = ingest.read_staging(spark, f"{scratch}/staging")
    classified = envelopes.classify(load(spark, sf001, "quote_envelopes"), as_of)
    assert_frames_match(streamed.toPandas(), envelopes.to_staging(classified, as_of).toPandas())
    rejected = spark.read.parquet(f"{scratch}/quarantine")
    total = load(spark, sf001, "quote_envelopes").count()
    assert streamed.count() + rejected.count() == total
    log = spark.read.parquet(f"{scratch}/log").agg(F.sum("written"), F.sum("rejected")).first()
    assert (log[0], log[1]) == (streamed.count(), rejected.count())


def test_stream_warehouse_equals_one_batch_build_across_a_restart(spark, sf001, scratch):
    src = f"{scratch}/src"
    later = split_table(sf001, "bronze_quotes", src, "ingest_time", 3, first=1)
    root, checkpoint = f"{scratch}/wh", f"{scratch}/chk"
    warehouse.create_warehouse(spark, None, load(spark, sf001, "ticker_dim"), None, AS_OF, root=root, build=False)
    for _ in range(2):
        # Each run stands for a new process: the warehouse is reopened from its folder.
        wh = warehouse.Warehouse(spark, root)
        query = stream_wh.stream_warehouse(stream_table(spark, src, "bronze_quotes"), wh, checkpoint, AS_OF, available_now=True)
        query.awaitTermination()
        while later:
            later.pop(0)()
    wh = warehouse.Warehouse(spark, root)
    bronze = load(spark, sf001, "bronze_quotes")
    expected_silver = silver_records(bronze, AS_OF)
    cols = [c for c in SILVER_COLUMNS if c != "load_ts"]
    assert_frames_match(wh.silver().select(*cols).toPandas(), expected_silver.select(*cols).toPandas())
    assert_frames_match(wh.fact().select(*BAR_COLUMNS).toPandas(), bars.ohlcv_bars(expected_silver).toPandas())
    grown = dims.merge_dim_ticker(load(spark, sf001, "ticker_dim"), expected_silver, AS_OF)
    assert_frames_match(wh.dim().toPandas(), grown.toPandas())


@pytest.fixture(scope="module")
def caught_up(spark, sf001):
    as_of = jobs.SYNC_AS_OF
    wh = warehouse.create_warehouse(
        spark, f"{sf001}/bronze_quotes.parquet", load(spark, sf001, "ticker_dim"), load(spark, sf001, "load_state"), as_of,
        root=f"{spark.conf.get('spark.checkpoint.dir')}/catch-up-law",
    )
    staging = load(spark, sf001, "staging_quotes")
    rounds = warehouse.catch_up(wh, staging, as_of, limit=600)
    return wh, rounds, staging, as_of


def test_catch_up_equals_one_full_load(spark, sf001, caught_up):
    wh, rounds, staging, as_of = caught_up
    assert len(rounds) > 1
    marks = [r["watermark"] for r in rounds]
    assert marks == sorted(set(marks))
    start = dt.datetime(2026, 5, 7, 8, 0)
    pending = staging.where(F.coalesce(F.col("ingest_time"), F.lit(as_of).cast("timestamp")) > F.lit(start))
    assert sum(r["extracted"] for r in rounds) == pending.count()
    full_bronze = load(spark, sf001, "bronze_quotes").unionByName(warehouse.staging_as_bronze(pending))
    expected = silver_records(full_bronze, as_of)
    cols = [c for c in SILVER_COLUMNS if c != "load_ts"]
    assert_frames_match(wh.silver().select(*cols).toPandas(), expected.select(*cols).toPandas())
    assert_frames_match(wh.fact().select(*BAR_COLUMNS).toPandas(), bars.ohlcv_bars(expected).toPandas())


def test_rerun_of_an_uncommitted_load_changes_nothing(spark, caught_up):
    wh, _, staging, as_of = caught_up
    before = (wh.bronze().count(), wh.silver().count(), wh.fact().count())
    assert wh.tables.rows("silver") == before[1]
    # As if the last load had broken off just before its commit.
    wh = warehouse.Warehouse(spark, wh.root, wh.base_bronze, wh.tables.number - 1)
    assert wh.silver().count() < before[1]
    again = warehouse.sync_increment(wh, staging, as_of, limit=600)
    assert again["extracted"] > 0
    assert (wh.bronze().count(), wh.silver().count(), wh.fact().count()) == before


def test_catch_up_leaves_every_round_as_a_single_load_would(spark, sf0001, scratch):
    """All rounds are written together, yet each can be read, and gone on from, with its own mark."""
    as_of, bronze = jobs.SYNC_AS_OF, f"{scratch}/bronze"
    staging = load(spark, sf0001, "staging_quotes").where("time between '2026-05-07 06:00' and '2026-05-08 03:00'")
    # Later corrections of the same quotes, made up for the test.
    corrected = staging.withColumn("ingest_time", F.expr("ingest_time + interval 3 hours")).withColumn("price", (F.col("price") + 1).cast("decimal(18,4)"))
    staging.unionByName(corrected).coalesce(1).write.parquet(f"{scratch}/staging")
    staging = spark.read.parquet(f"{scratch}/staging")
    load(spark, sf0001, "bronze_quotes").where("event_time > '2026-05-07 06:00'").coalesce(1).write.parquet(bronze)
    dim = load(spark, sf0001, "ticker_dim").where("ticker_sk % 3 = 0")
    wh = warehouse.create_warehouse(spark, bronze, dim, load(spark, sf0001, "load_state"), as_of, root=f"{scratch}/wh")
    start, tables = wh.tables.number, sorted(["silver", "fact_quote_1m", "newest_bars", "dim_ticker", "load_state", "dim_date"])
    pending = staging.where("coalesce(ingest_time, timestamp '2026-05-12 02:00') > '2026-05-07 08:00'").count()
    limit = pending // 3 + 1
    rounds = warehouse.catch_up(wh, staging, as_of, limit)
    assert len(rounds) == 3 and sum(r["extracted"] for r in rounds) == pending
    assert len({version for version, _ in wh.tables.parts["silver"].values()}) <= 2
    landed = wh.bronze().count()

    def seen(at):
        assert sorted(at.tables.parts) == sorted(tables)
        frames = {t: at.tables.read(t).toPandas() for t in tables}
        assert {t: len(f) for t, f in frames.items()} == {t: at.tables.rows(t) for t in tables}
        return {t: f[sorted(f.columns)] for t, f in frames.items()}

    after = [seen(warehouse.Warehouse(spark, wh.root, bronze, start + i)) for i in (1, 2, 3)]
    # One load after the second round, then each load from the start.
    for first in (2, 0):
        single = warehouse.Warehouse(spark, wh.root, bronze, start + first)
        for expected, tables_then in list(zip(rounds, after))[first:]:
            got = warehouse.sync_increment(single, staging, as_of, limit)
            assert (got["extracted"], got["watermark"]) == (expected["extracted"], expected["watermark"])
            for name, frame in seen(single).items():
                assert_frames_match(frame, tables_then[name])
        assert single.bronze().count() == landed


def test_steps_written_together_are_snapshots(spark, scratch):
    tables = snapshots.Snapshots(spark, scratch)
    row = f"part int, v int, {snapshots.SINCE} int, {snapshots.UNTIL} int"
    tables.write("t", spark.createDataFrame([], "part int, v int"), ("part",))
    tables.commit()
    tables.write_steps("t", spark.createDataFrame([(1, 10, 1, 3), (1, 11, 3, None), (2, 20, 2, None)], row), ("part",))
    assert tables.rows("t") == 0 and tables.commit_steps(3) == 4
    tables.write("t", spark.createDataFrame([(2, 21)], "part int, v int"), ("part",))
    tables.commit()
    for number, expected in enumerate([[], [10], [10, 20], [11, 20], [11, 21]], 1):
        then = snapshots.Snapshots(spark, scratch, number)
        assert sorted(r["v"] for r in then.read("t").collect()) == expected and then.rows("t") == len(expected)


def test_increments_are_cut_across_ranges_and_ties(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "CURSORS_PER_TASK", 7)
    seconds = [1, 2, 2, 2, 3, 4, 5, 5, 6, 7, 8, 8, 8, 8, 8, 9, 10, 11, 12, 12, 13]
    at = [dt.datetime(2024, 1, 2, 3, 0, s) for s in seconds]
    for limit in (1, 2, 3, 5, 21, 50):
        rounds = warehouse.load_rounds(spark.createDataFrame([(t,) for t in at], "cursor timestamp"), limit)
        expected, left = [], at
        while left:
            cut = left[:limit][-1]
            expected.append((cut, sum(t <= cut for t in left)))
            left = [t for t in left if t > cut]
        assert [(r["watermark"], r["extracted"]) for r in rounds] == expected


def test_merging_the_same_rows_twice_equals_once(spark, sf001, scratch):
    bronze = load(spark, sf001, "bronze_quotes")
    late = bronze.where(F.col("ingest_time") >= F.lit("2026-05-01").cast("timestamp"))
    wh = warehouse.create_warehouse(
        spark, f"{sf001}/bronze_quotes.parquet", load(spark, sf001, "ticker_dim"), None, AS_OF, root=scratch
    )
    once = (wh.silver().toPandas(), wh.fact().select(*BAR_COLUMNS).toPandas())
    warehouse.apply_bronze_rows(wh, late, AS_OF)
    assert_frames_match(wh.silver().drop("load_ts").toPandas(), once[0].drop(columns=["load_ts"]))
    assert_frames_match(wh.fact().select(*BAR_COLUMNS).toPandas(), once[1])


def test_backfill_replaces_only_its_dates(spark, sf001, scratch):
    bronze = load(spark, sf001, "bronze_quotes")
    partial = bronze.where(F.col("ingest_time") < F.lit("2026-04-28 04:00:00").cast("timestamp"))
    partial_path = f"{scratch}/partial_bronze"
    partial.write.parquet(partial_path)
    wh = warehouse.create_warehouse(spark, partial_path, load(spark, sf001, "ticker_dim"), None, AS_OF, root=f"{scratch}/wh")
    stale = wh.fact().select(*BAR_COLUMNS).toPandas()
    rebuilt = warehouse.backfill(wh, bronze, "2026-04-27", "2026-04-29", AS_OF)
    full = bars.ohlcv_bars(silver_records(bronze, AS_OF))
    in_range = F.col("date_sk").between(20260427, 20260429)
    assert_frames_match(rebuilt.toPandas(), full.where(in_range).toPandas())
    outside = wh.fact().where(~in_range).select(*BAR_COLUMNS).toPandas()
    assert_frames_match(outside, stale[~stale["date_sk"].between(20260427, 20260429)])


def test_approximate_percentile_is_within_rank_tolerance(spark, sf001):
    lags = quality.trading_lags(load(spark, sf001, "staging_quotes"), load(spark, sf001, "market_holidays")).cache()
    approx = {r.trade_date: r for r in quality.freshness_slo(lags, approximate=True).collect()}
    per_date = lags.groupBy("trade_date").agg(F.sort_array(F.collect_list("lag")).alias("v")).collect()
    for row in per_date:
        values, n = row.v, len(row.v)
        got = approx[row.trade_date]
        assert got.rows == n
        ranks = [i for i, v in enumerate(values) if v == got.p95_lag_seconds]
        assert ranks and min(abs(i - 0.95 * n) for i in ranks) <= 0.01 * n + 1
        assert got.met == (got.p95_lag_seconds <= 120)


def test_stream_bars_equal_batch_bars_in_any_order(spark, sf001, scratch):
    # The table is a folder of files that arrive newest first, one in each micro-batch.
    staging = load(spark, sf001, "staging_quotes")
    days = [r.d for r in staging.select(F.to_date("time").alias("d")).distinct().orderBy(F.desc("d")).collect()]
    for day in days:
        staging.where(F.to_date("time") == F.lit(day)).coalesce(1).write.mode("append").parquet(f"{scratch}/src/staging_quotes.parquet")
    stream = stream_table(spark, f"{scratch}/src", "staging_quotes", files_per_trigger=1)
    stream_bars.write_bars(stream, f"{scratch}/bars", f"{scratch}/chk", available_now=True, merge_every=3).awaitTermination()
    tables = snapshots.Snapshots(spark, f"{scratch}/bars")
    assert tables.number == len(days) and len(tables.parts["partial_bars"]) <= 3
    # A batch that is repeated after a stop counts once.
    stream_bars._add_batch(tables, staging, len(days) - 1, "10 MINUTES", 3)
    got = stream_bars.read_bars(spark, f"{scratch}/bars")
    expected = bars.ohlcv_bars(staging.withColumnRenamed("time", "event_time")).select(*stream_bars.STREAM_BAR_COLUMNS)
    got_pd, exp_pd = got.toPandas(), expected.toPandas()
    # Repeated ticks tie on time, so open/close of those minutes may pick either copy; compare the rest.
    cols = ["ticker", "bucket_minute", "high_price", "low_price", "volume", "turnover", "source_rows"]
    assert_frames_match(got_pd[cols], exp_pd[cols])


def test_merges_take_any_number_of_hours(spark, scratch):
    hours = 5_000
    ticks = spark.range(hours).select(
        (F.timestamp_seconds(F.lit(1_600_000_000) + F.col("id") * 3600)).alias("event_time"),
        F.lit("AAA").alias("ticker"),
        F.lit(10).cast("decimal(18,4)").alias("price"),
        F.lit(1).cast("bigint").alias("volume"),
    )
    bronze = ticks.select(*[F.col(f.name) if f.name in ticks.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in BRONZE])
    wh = warehouse.Warehouse(spark, scratch)
    wh.write_dim(spark.createDataFrame([], DIM_TICKER))
    silver = warehouse.with_trade_date(silver_records(bronze, "2024-01-01 00:00:00"))
    assert warehouse.in_partitions(silver, silver).count() == hours
    assert warehouse.in_partitions(silver, silver.where("trade_hour = 3")).count() == silver.where("trade_hour = 3").count()


def test_readers_see_whole_snapshots(spark, scratch, monkeypatch):
    monkeypatch.setattr(snapshots, "FULL_EVERY", 3)
    rows = lambda v, parts: spark.createDataFrame([(v, p) for p in parts], "v int, part int")
    seen = lambda tables: (sorted(map(tuple, tables.read("one").collect())), [r.v for r in tables.read("two").collect()])
    writer, readers = snapshots.Snapshots(spark, scratch), []
    for v in range(1, 8):
        writer.write("one", rows(v, [v % 2, 5]), ("part",))
        # A reader that opens now sees nothing of the load in progress.
        assert snapshots.Snapshots(spark, scratch).number == v - 1
        writer.write("two", rows(v, [0]))
        assert writer.commit() == v
        readers.append(snapshots.Snapshots(spark, scratch))
    for v, reader in enumerate(readers, 1):
        older = [(v - 1, (v - 1) % 2)] if v > 1 else []
        assert seen(reader) == (sorted([*older, (v, v % 2), (v, 5)]), [v])
        assert reader.rows("one") == 2 + len(older)
    # A writer that stopped before its commit left no trace, and the next one starts anew.
    writer.write("one", rows(99, [0, 1]), ("part",), replace=True)
    assert seen(snapshots.Snapshots(spark, scratch)) == seen(readers[-1])
    assert seen(snapshots.Snapshots(spark, scratch, 3)) == seen(readers[2])
    writer.write("one", rows(0, []), ("part",), replace=True)
    assert writer.read("one").columns == ["v", "part"] and writer.rows("one") == 0


def test_every_bar_has_its_ticker_key(spark, sf0001):
    wh = jobs._bronze_warehouse(spark, sf0001, jobs.WAREHOUSE_AS_OF)
    assert wh.fact().where("ticker_sk is null").isEmpty()
    assert warehouse.star_join(wh.fact(), wh.dim()).count() == wh.fact().count()
    warehouse.sync_increment(wh, load(spark, sf0001, "staging_quotes"), "2026-05-12 02:00:00")
    assert wh.fact().where("ticker_sk is null").isEmpty()


def test_second_change_at_one_instant_is_ignored(spark):
    start, at = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    dim = spark.createDataFrame([(1, "AAA", "A", "X", "S", "I", True, start, None, True)], DIM_TICKER)
    # Listing changes made up for the test: the first equals the current row, the others differ.
    changes = spark.createDataFrame(
        [("AAA", "A", e, "S", "I", at) for e in ("X", "Y", "Z")],
        "ticker_code string, company_name string, exchange string, sector string, industry string, effective_at timestamp",
    )
    out = dims.scd2_dim_ticker(dim, changes).orderBy("ticker_sk").collect()
    assert [(r.exchange, r.valid_from, r.valid_to) for r in out] == [("X", start, at), ("Y", at, None)]


def test_silent_session_has_no_coverage(spark):
    # 2024-01-02 02:10 UTC is 09:10 in the market.
    staging = spark.createDataFrame([("AAA", dt.datetime(2024, 1, 2, 2, 10)), ("AAA", dt.datetime(2024, 1, 2, 2, 11))], "ticker string, time timestamp")
    holidays = spark.createDataFrame([], "holiday_date date, label string")
    got = {r.session: (r.minutes_with_ticks, r.session_minutes, r.coverage) for r in health.session_coverage(staging, holidays).collect()}
    assert got == {"morning": (2, 151, 2 / 151), "afternoon": (0, 121, 0.0)}


def test_messages_are_one_json_object(spark):
    # Quote messages made up for the test.
    good = '"ticker":"AAA","volume":5'
    values = {
        "whole": "{" + good + ',"price":1.5}',
        "after a newline": "\n{" + good + ',"price":1.5}',
        "escaped key": '{"tick\\u0065r":"AAA","volume":5,"price":1.5}',
        "nested key": "{" + good + ',"price":1.5,"more":{"data_source":7}}',
        "trailing text": "{" + good + ',"price":1.5} trailing',
        "two objects": "{" + good + ',"price":1.5}{' + good + "}",
        "text for a number": "{" + good + ',"price":"NaN"}',
        "number for text": '{"ticker":7,"volume":5,"price":1.5}',
        "not a number": "{" + good + ',"price":NaN}',
        "array": "[1]",
    }
    rows = [(bytearray(b"k"), bytearray(v.encode()), name, 0, i, dt.datetime(2024, 1, 1), 0) for i, (name, v) in enumerate(values.items())]
    df = spark.createDataFrame(rows, ENVELOPE)
    reasons = {r.topic: r.reason for r in envelopes.classify(df, "2024-01-01 00:00:00").collect()}
    accepted = ["whole", "after a newline", "escaped key", "nested key"]
    assert reasons == dict.fromkeys(values, "malformed") | dict.fromkeys(accepted) | {"not a number": "bad_price"}
    landed = {r.kafka_topic: r.ticker for r in envelopes.to_bronze(df).collect()}
    assert landed == {n: None if n in ("trailing text", "two objects", "number for text", "array") else "AAA" for n in values}


def test_scd2_history(spark):
    dim = spark.createDataFrame(
        [(1, "AAA", "A Co", "MAIN", "Tech", "Soft", True, dt.datetime(2024, 1, 1), None, True),
         (2, "BBB", "B Co", "MAIN", "Energy", "Oil", False, dt.datetime(2024, 1, 1), None, True),
         (3, "CCC", "C Co", "MAIN", "Energy", "Oil", True, dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1), False)],
        "ticker_sk bigint, ticker_code string, company_name string, exchange string, sector string, industry string, "
        "is_active boolean, valid_from timestamp, valid_to timestamp, is_current boolean",
    )
    # Listing changes made up for the test.
    changes = spark.createDataFrame(
        [(" aaa ", "A Co", "GROWTH", "Tech", "Soft", dt.datetime(2024, 2, 1)),
         ("AAA", "A Co", "GROWTH", "Tech", "Soft", dt.datetime(2024, 2, 1)),
         ("AAA", "A New Name", "GROWTH", "Tech", "Soft", dt.datetime(2024, 3, 1)),
         ("AAA", "A Co", "GROWTH", None, "Soft", dt.datetime(2024, 4, 1)),
         ("BBB", "B Co", "SECOND", "Energy", "Oil", dt.datetime(2023, 6, 1)),
         ("BBB", "B Co", "SECOND", "Energy", "Oil", dt.datetime(2024, 2, 1)),
         ("CCC", "C Co", "SECOND", "Energy", "Oil", dt.datetime(2024, 5, 1)),
         ("ZZZ", "Z Co", "MAIN", "X", "Y", dt.datetime(2024, 5, 1))],
        "ticker_code string, company_name string, exchange string, sector string, industry string, effective_at timestamp",
    )
    out = {r.ticker_sk: r for r in dims.scd2_dim_ticker(dim, changes).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6]
    assert (out[1].is_current, out[1].valid_to) == (False, dt.datetime(2024, 2, 1))
    assert (out[4].ticker_code, out[4].exchange, out[4].valid_from, out[4].valid_to, out[4].is_current) == (
        "AAA", "GROWTH", dt.datetime(2024, 2, 1), dt.datetime(2024, 4, 1), False)
    assert (out[5].ticker_code, out[5].exchange, out[5].is_active, out[5].is_current) == ("BBB", "SECOND", False, True)
    assert (out[6].ticker_code, out[6].sector, out[6].valid_from, out[6].is_current) == (
        "AAA", None, dt.datetime(2024, 4, 1), True)
    assert out[3].is_current is False and out[3].valid_to == dt.datetime(2024, 1, 1)


def test_written_layouts(spark, sf0001, scratch):
    staged = jobs.write_clustered_ticks(spark, sf0001, root=scratch)
    assert staged.count() == load(spark, sf0001, "staging_quotes").count()
    assert any(name.startswith("trade_date=") for name in os.listdir(f"{scratch}/staging_by_date"))
    exported = jobs.export_ticks_csv(spark, sf0001, root=f"{scratch}/csv")
    assert exported.count() > 0
    first_file = sorted(p for p in os.listdir(f"{scratch}/csv/ticks_csv") if p.endswith(".csv"))[0]
    with open(f"{scratch}/csv/ticks_csv/{first_file}") as handle:
        assert handle.readline().strip() == "ticker,time,price,open,high,low,close,volume,change,percent_change"
