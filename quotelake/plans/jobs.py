"""Named jobs: each reads the tables it needs from a folder and returns its result DataFrame.

Every job takes `(spark, data_dir)` plus keyword parameters.  Reports are pinned to an explicit
`as_of` instant instead of reading the wall clock, so a rerun gives the same answer; the
defaults below are instants inside the quote history these jobs were built against:

* warehouse reports run at the bronze load mark (15:00 market time on 2026-05-07),
* staging reports at the close of the last full trading day in staging (2026-05-11 15:00),
* the incremental sync at the next day's open (2026-05-12 09:00),
* stream ingest and publishing at a processing instant after every message (2026-05-16).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions import calendar
from quotelake.functions.expressions import minus_days, minus_hours, ts_lit
from quotelake.operators import bars as bar_ops
from quotelake.operators import board, change, dims, health, quality, series, universe
from quotelake.operators.silver import silver_records as build_silver
from quotelake.operators.silver import valid_bronze
from quotelake.plans import serving, warehouse
from quotelake.schemas import BAR_COLUMNS, SILVER_COLUMNS, STAGING_COLUMNS
from quotelake.session import checkpoint, scratch_root
from quotelake.sources import envelopes, provider, sinks
from quotelake.sources.tables import load, stream_path, stream_table, table_path
from quotelake.streaming import bars as stream_bars
from quotelake.streaming import ingest, state
from quotelake.streaming import warehouse as stream_wh

WAREHOUSE_AS_OF = "2026-05-07 08:00:00"
STAGING_AS_OF = "2026-05-11 08:00:00"
SYNC_AS_OF = "2026-05-12 02:00:00"
PROCESSING_AS_OF = "2026-05-16 00:00:00"


# ---------------------------------------------------------------- warehouse layers over bronze


def silver_records(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF) -> DataFrame:
    """Bronze cleaned into silver: valid rows, latest version per (ticker, event_time), hashed."""
    return build_silver(load(spark, data_dir, "bronze_quotes"), as_of)


def ohlcv_bars(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF) -> DataFrame:
    """One-minute OHLCV bars per ticker over silver."""
    return bar_ops.ohlcv_bars(silver_records(spark, data_dir, as_of))


def enriched_bars(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF) -> DataFrame:
    """Every bar with previous close, absolute and percent change: the view the boards read.

    The bars are written to the shared checkpoint folder first: the enrichment reads them twice
    (rows and per-day summary), and reading written bars is far cheaper than building them from
    bronze twice.
    """
    return bar_ops.enrich_bars(checkpoint(ohlcv_bars(spark, data_dir, as_of), "bars"))


def latest_bars(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF, limit: int = 50) -> DataFrame:
    """The newest bars across all tickers, built from the newest minutes alone."""
    bronze = load(spark, data_dir, "bronze_quotes")
    recent = bronze.where(F.col("event_time") >= bar_ops.newest_minutes(valid_bronze(bronze), limit))
    return bar_ops.latest_bars(bar_ops.ohlcv_bars(build_silver(recent, as_of)), limit)


def bar_history(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF, days: float = 30, ticker=None) -> DataFrame:
    """Minute bar history of every ticker (or one) over the lookback, oldest first.  Bars of the
    lookback hold no earlier ticks, so the scan skips those."""
    recent = load(spark, data_dir, "bronze_quotes").where(F.col("event_time") >= minus_days(ts_lit(as_of), days))
    return bar_ops.bar_history(bar_ops.ohlcv_bars(build_silver(recent, as_of)), as_of, days, ticker)


# ---------------------------------------------------------------- boards over enriched bars


def _enriched_quotes(spark, data_dir, as_of, hours):
    newest = serving.board_warehouse(spark, data_dir, as_of).newest_bars()
    return board.enriched_quotes_from_newest(newest, as_of, hours)


def realtime_quotes(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF, hours: float = 2, limit: int = 100) -> DataFrame:
    """The flagship price board: each ticker's latest enriched bar in the lookback, most traded first."""
    return board.realtime_quotes(_enriched_quotes(spark, data_dir, as_of, hours), limit)


def realtime_quotes_intrabar(
    spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF, hours: float = 2, limit: int = 100
) -> DataFrame:
    """The price board from plain bars, each move measured against the same bar's open."""
    quotes = board.intrabar_quotes_from_bronze(load(spark, data_dir, "bronze_quotes"), as_of, hours)
    return board.realtime_quotes(quotes, limit)


def realtime_quotes_tick(spark: SparkSession, data_dir: str, as_of=STAGING_AS_OF, limit: int = 100) -> DataFrame:
    """The price board straight from staging ticks of the last hour."""
    return board.realtime_quotes(board.tick_quotes(load(spark, data_dir, "staging_quotes"), as_of), limit)


def price_board(
    spark: SparkSession,
    data_dir: str,
    as_of=WAREHOUSE_AS_OF,
    hours: float = 2,
    limit: int = 50,
    search: str = "a",
    sort_by: str = "volume",
) -> DataFrame:
    """The searchable board in currency units."""
    return board.price_board(_enriched_quotes(spark, data_dir, as_of, hours), search, sort_by, limit)


def top_performers(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF, hours: float = 2, limit: int = 20) -> DataFrame:
    """Best movers by percent change over each ticker's latest enriched bar."""
    return board.performers(_enriched_quotes(spark, data_dir, as_of, hours), limit)


def worst_performers(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF, hours: float = 2, limit: int = 20) -> DataFrame:
    """Worst movers by percent change over each ticker's latest enriched bar."""
    return board.performers(_enriched_quotes(spark, data_dir, as_of, hours), limit, ascending=True)


def top_performers_tick(spark: SparkSession, data_dir: str, as_of=STAGING_AS_OF, limit: int = 20) -> DataFrame:
    """Best movers straight from staging ticks of the last hour."""
    return board.tick_performers(load(spark, data_dir, "staging_quotes"), as_of, limit)


def worst_performers_tick(spark: SparkSession, data_dir: str, as_of=STAGING_AS_OF, limit: int = 20) -> DataFrame:
    """Worst movers straight from staging ticks of the last hour."""
    return board.tick_performers(load(spark, data_dir, "staging_quotes"), as_of, limit, ascending=True)


def ranked_movers(
    spark: SparkSession,
    data_dir: str,
    as_of=WAREHOUSE_AS_OF,
    hours: float = 2,
    top_n: int = 10,
    min_volume: int = 1000,
    focus=None,
    trend=None,
) -> DataFrame:
    """The movers panel: gainers, losers, then unchanged among screened top performers."""
    quotes = _enriched_quotes(spark, data_dir, as_of, hours)
    return board.ranked_movers(quotes, top_n, min_volume, focus, trend)


def trend_counts(
    spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF, hours: float = 2, top_n: int = 10, min_volume: int = 1000
) -> DataFrame:
    """Gainers, losers and unchanged among the movers panel's rows."""
    return board.trend_counts(ranked_movers(spark, data_dir, as_of, hours, top_n, min_volume))


def market_summary(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF, hours: float = 2) -> DataFrame:
    """Market breadth over each ticker's latest enriched bar in the lookback."""
    return board.market_summary(_enriched_quotes(spark, data_dir, as_of, hours), null_is_unchanged=True)


def market_summary_intrabar(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF, hours: float = 2) -> DataFrame:
    """Market breadth over each ticker's latest plain bar, moves against the bar's open."""
    quotes = board.intrabar_quotes_from_bronze(load(spark, data_dir, "bronze_quotes"), as_of, hours)
    return board.market_summary(quotes, null_is_unchanged=False)


def market_summary_tick(spark: SparkSession, data_dir: str, as_of=STAGING_AS_OF) -> DataFrame:
    """Market breadth over each ticker's latest staging tick of the last hour."""
    staging = load(spark, data_dir, "staging_quotes")
    recent = staging.where(F.col("time") >= minus_hours(ts_lit(as_of), board.TICK_LOOKBACK_HOURS))
    latest = board.latest_tick_per_ticker(recent).select(
        "ticker", "price", "volume", "percent_change", F.col("time").alias("ingest_time")
    )
    return board.market_summary(latest, null_is_unchanged=False)


def current_quote(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF, ticker=None) -> DataFrame:
    """Every ticker's newest enriched bar over all history."""
    latest = board.latest_enriched_bars(serving.board_warehouse(spark, data_dir, as_of).newest_bars())
    return board.current_quote(board.quotes_from_enriched(latest), ticker)


def current_quote_tick(spark: SparkSession, data_dir: str, ticker=None) -> DataFrame:
    """Every ticker's newest staging tick over all history."""
    staging = load(spark, data_dir, "staging_quotes")
    if ticker is not None:
        staging = staging.where(F.col("ticker") == ticker)
    latest = board.latest_tick_per_ticker(staging)
    return latest.select("ticker", "price", "change", "percent_change", "volume", "high", "low", "time")


# ---------------------------------------------------------------- staging ticks and series


def staging_bar_history(spark: SparkSession, data_dir: str, as_of=STAGING_AS_OF, days: float = 30) -> DataFrame:
    """Minute bars straight from staging with the staging variant's open and close rules."""
    return bar_ops.staging_bars(load(spark, data_dir, "staging_quotes"), as_of, days)


def recent_ticks(spark: SparkSession, data_dir: str, limit: int = 100, ticker=None) -> DataFrame:
    """Each ticker's newest ticks for the tick table."""
    return series.recent_ticks(load(spark, data_dir, "staging_quotes"), limit, ticker)


def tick_series(spark: SparkSession, data_dir: str, as_of=STAGING_AS_OF, days: float = 7, ticker=None) -> DataFrame:
    """Price series of every ticker over the lookback in currency units, oldest first."""
    return series.tick_series(load(spark, data_dir, "staging_quotes"), as_of, days, ticker)


def moving_averages(spark: SparkSession, data_dir: str, as_of=STAGING_AS_OF, days: float = 7) -> DataFrame:
    """Five- and twenty-tick moving averages of close over the tick series."""
    s = series.tick_series(load(spark, data_dir, "staging_quotes"), as_of, days, ordered=False)
    return series.moving_averages(s)


def last_tick_change(spark: SparkSession, data_dir: str, as_of=STAGING_AS_OF, days: float = 7) -> DataFrame:
    """Change between each ticker's last two closes of the tick series."""
    s = series.tick_series(load(spark, data_dir, "staging_quotes"), as_of, days, ordered=False)
    return series.last_tick_change(s)


def range_volume(spark: SparkSession, data_dir: str, as_of=STAGING_AS_OF, days: float = 7) -> DataFrame:
    """Volume per ticker on the market-local day of as_of and over a rolling lookback."""
    return series.range_volume(load(spark, data_dir, "staging_quotes"), as_of, days)


def series_volume(spark: SparkSession, data_dir: str, as_of=STAGING_AS_OF, days: float = 30) -> DataFrame:
    """Volume per ticker over the cleaned tick series."""
    s = series.tick_series(load(spark, data_dir, "staging_quotes"), as_of, days, ordered=False)
    return series.series_volume(s)


def ticker_staleness(spark: SparkSession, data_dir: str, as_of=STAGING_AS_OF, hours: float = 24) -> DataFrame:
    """Last tick time of every ticker, its age in hours and a stale flag."""
    return series.ticker_staleness(load(spark, data_dir, "staging_quotes"), as_of, hours)


def volume_cap(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF) -> DataFrame:
    """Per-ticker bar volume range for chart axes with a percentile cap on spikes."""
    return series.volume_cap(ohlcv_bars(spark, data_dir, as_of))


# ---------------------------------------------------------------- health and calendar


def active_tickers(spark: SparkSession, data_dir: str, as_of=STAGING_AS_OF, days: float = 7, limit=300) -> DataFrame:
    """Tickers with any tick in the lookback, alphabetical, up to a limit."""
    return health.active_tickers(load(spark, data_dir, "staging_quotes"), as_of, days, limit)


def ingest_health(spark: SparkSession, data_dir: str, as_of=STAGING_AS_OF, hours: float = 2) -> DataFrame:
    """The ingest health panel in one row."""
    return health.ingest_health(
        load(spark, data_dir, "staging_quotes"), load(spark, data_dir, "market_holidays"), as_of, hours
    )


def freshness_gate(spark: SparkSession, data_dir: str, as_of=SYNC_AS_OF, max_lag_minutes: float = 15) -> DataFrame:
    """Minutes since staging's newest row, passing or failing against the limit."""
    return health.freshness_gate(load(spark, data_dir, "staging_quotes"), as_of, max_lag_minutes)


def market_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market status of every distinct staging time."""
    times = load(spark, data_dir, "staging_quotes").select("time").distinct()
    return calendar.market_status(times, "time", load(spark, data_dir, "market_holidays"))


def collection_hours_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows polled inside the collector's calendar."""
    staging = load(spark, data_dir, "staging_quotes")
    return calendar.in_collection_hours(staging, "time", load(spark, data_dir, "market_holidays"))


# ---------------------------------------------------------------- dimensions and universe


def load_watermark(spark: SparkSession, data_dir: str, state_key: str = "TS_TO_SF_BRONZE"):
    """The load mark of one job key, fetched as a single value (None when absent or null)."""
    row = (
        load(spark, data_dir, "load_state")
        .where(F.col("state_key") == state_key)
        .agg(F.max("watermark").alias("wm"))
        .first()
    )
    return row["wm"] if row else None


def merge_dim_ticker_rows(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF) -> DataFrame:
    """The ticker dimension grown by one current row per silver ticker that has none."""
    return dims.merge_dim_ticker(load(spark, data_dir, "ticker_dim"), silver_records(spark, data_dir, as_of), as_of)


def scd2_dim_ticker_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticker dimension after applying listing changes as type-2 history."""
    return dims.scd2_dim_ticker(load(spark, data_dir, "ticker_dim"), load(spark, data_dir, "ticker_changes"))


def restrict_to_universe(spark: SparkSession, data_dir: str, priority=None, cap: int = 30) -> DataFrame:
    """Staging ticks of the collector's watchlist universe."""
    return universe.restrict_to_universe(
        load(spark, data_dir, "staging_quotes"), load(spark, data_dir, "watchlist_lines"), priority, cap
    )


def tickers_by_trend(spark: SparkSession, data_dir: str, as_of=STAGING_AS_OF, trend: str = "up") -> DataFrame:
    """Active tickers whose latest tick-board move has the chosen sign."""
    staging = load(spark, data_dir, "staging_quotes")
    tickers = health.active_tickers(staging, as_of, 7, None)
    board_rows = board.realtime_quotes(board.tick_quotes(staging, as_of), 500)
    return universe.tickers_by_trend(tickers, board_rows, trend)


def focus_tickers(spark: SparkSession, data_dir: str, as_of=STAGING_AS_OF, first_line: int = 2, last_line: int = 11) -> DataFrame:
    """Active tickers restricted to a focus list (watchlist lines first_line..last_line)."""
    staging = load(spark, data_dir, "staging_quotes")
    tickers = health.active_tickers(staging, as_of, 7, None)
    lines = load(spark, data_dir, "watchlist_lines")
    focus = lines.where(F.col("position").between(first_line, last_line)).select(
        universe.clean_symbol(F.col("line")).alias("entry")
    )
    return universe.focus_tickers(tickers, focus)


# ---------------------------------------------------------------- quality reports


def quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-rule violations and pass rates over bronze."""
    return quality.quality_gates(load(spark, data_dir, "bronze_quotes"))


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily null rates and watchlist symbols without ticks, over bronze."""
    return quality.completeness(load(spark, data_dir, "bronze_quotes"), load(spark, data_dir, "watchlist_lines"))


def duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of bronze rows repeating an earlier key, per day and overall."""
    return quality.duplicate_rate(load(spark, data_dir, "bronze_quotes"))


def throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landed per ingest minute in staging and bronze."""
    return quality.throughput(
        {"staging": load(spark, data_dir, "staging_quotes"), "bronze": load(spark, data_dir, "bronze_quotes")}
    )


def late_arrival_rate(spark: SparkSession, data_dir: str, grace_minutes: float = 1) -> DataFrame:
    """Share of bronze ticks ingested after their minute plus a grace period, per day."""
    return quality.late_arrival_rate(load(spark, data_dir, "bronze_quotes"), grace_minutes)


def freshness_slo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily exact 95th-percentile ingest lag of staging in trading hours against the target."""
    lags = quality.trading_lags(load(spark, data_dir, "staging_quotes"), load(spark, data_dir, "market_holidays"))
    return quality.freshness_slo(lags)


def freshness_slo_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily approximate 95th-percentile ingest lag, for data too large for the exact percentile."""
    lags = quality.trading_lags(load(spark, data_dir, "staging_quotes"), load(spark, data_dir, "market_holidays"))
    return quality.freshness_slo(lags, approximate=True)


def warehouse_freshness_slo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily 95th-percentile delay between a quote's arrival in staging and in the warehouse."""
    staging, runs, holidays = (load(spark, data_dir, name) for name in ("staging_quotes", "load_runs", "market_holidays"))
    lags = quality.loading_lags(staging, runs, holidays, warehouse.SYNC_STATE_KEY)
    return quality.warehouse_freshness_slo(checkpoint(lags, "loading-lags"))


def slo_scorecard(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every day scored against the service targets.  Each miss is written once to the table `alerts`
    under `root`, however often the job runs."""
    runs, bronze = load(spark, data_dir, "load_runs"), load(spark, data_dir, "bronze_quotes")
    freshness = freshness_slo(spark, data_dir), warehouse_freshness_slo(spark, data_dir)
    card = checkpoint(quality.slo_scorecard(*freshness, runs, bronze, warehouse.SYNC_STATE_KEY), "scorecard")
    sinks.append_new(card.where(~F.col("met")), f"{root or scratch_root(spark, 'slo')}/alerts", ["trade_date", "objective"])
    return card


def replay_payloads(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bronze rows that disagree with the raw message they keep, written to a table of their own."""
    path = f"{root or scratch_root(spark, 'replay')}/replayed"
    envelopes.replay_payloads(load(spark, data_dir, "bronze_quotes")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def orphan_facts(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF) -> DataFrame:
    """Share of minute bars without a current ticker row or a date dimension row."""
    return quality.orphan_facts(ohlcv_bars(spark, data_dir, as_of), load(spark, data_dir, "ticker_dim"))


def reconcile_layers(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF) -> DataFrame:
    """Staging and silver keys up to the load mark that disagree."""
    watermark = load_watermark(spark, data_dir)
    return quality.reconcile_layers(
        load(spark, data_dir, "staging_quotes"), silver_records(spark, data_dir, as_of), watermark
    )


def layer_counts(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF) -> DataFrame:
    """Row counts of bronze, silver, the ticker dimension and the minute fact.  The layers' keys are
    counted in bronze; no layer is built."""
    bronze = load(spark, data_dir, "bronze_quotes")
    ticks = valid_bronze(bronze).select("ticker", "event_time")
    return quality.layer_counts(
        {
            "bronze": bronze,
            "silver": ticks.distinct(),
            "dim_ticker": dims.merge_dim_ticker(load(spark, data_dir, "ticker_dim"), ticks, as_of),
            "fact": ticks.select("ticker", F.date_trunc("minute", F.col("event_time"))).distinct(),
        }
    )


# ---------------------------------------------------------------- ingest and publishing


def publish_provider_quotes(spark: SparkSession, data_dir: str, as_of=PROCESSING_AS_OF, sink_dir: str | None = None) -> DataFrame:
    """Provider rows to wire quotes, published as keyed JSON envelopes to a file copy of the topic.

    Returns the wire quotes as written.  On a cluster with the Kafka connector, the envelopes
    from `encode_quotes` can go to `write.format("kafka")` instead of the file sink.
    """
    root = sink_dir or scratch_root(spark, "publish")
    raw = load(spark, data_dir, "provider_quotes")
    wire = change.derive_quote(change.infer_change(provider.normalize_provider(raw, as_of)))
    wire.write.mode("overwrite").parquet(f"{root}/wire")
    written = spark.read.parquet(f"{root}/wire")
    envelopes.encode_quotes(written.drop("key")).write.mode("overwrite").parquet(f"{root}/topic")
    return written.select(*change.WIRE_OUTPUT)


def stream_infer_change(spark: SparkSession, data_dir: str, as_of=PROCESSING_AS_OF, root: str | None = None) -> DataFrame:
    """Provider rows read as a stream, with each ticker's last price kept as checkpointed state."""
    root = root or scratch_root(spark, "infer-change")
    raw = stream_table(spark, data_dir, "provider_quotes")
    state.stream_infer_change(raw, root, as_of, available_now=True).awaitTermination()
    return state.read_changes(spark, root)


def stream_ingest_quotes(spark: SparkSession, data_dir: str, as_of=PROCESSING_AS_OF, root: str | None = None) -> DataFrame:
    """Envelopes read as a stream into staging (and rejects into quarantine); returns staging."""
    root = root or scratch_root(spark, "ingest")
    source = stream_table(spark, data_dir, "quote_envelopes")
    query = ingest.stream_ingest(
        source, f"{root}/staging", f"{root}/quarantine", f"{root}/log", f"{root}/checkpoint", as_of, available_now=True
    )
    query.awaitTermination()
    return ingest.read_staging(spark, f"{root}/staging")


def ingest_rejects(spark: SparkSession, data_dir: str, as_of=PROCESSING_AS_OF, root: str | None = None) -> DataFrame:
    """Envelopes staging ingest rejects, with the first rule each fails, kept in a quarantine table."""
    root = root or scratch_root(spark, "quarantine")
    classified = envelopes.classify(load(spark, data_dir, "quote_envelopes"), as_of)
    envelopes.to_rejects(classified).write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def land_envelopes_bronze(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every envelope appended to bronze with lineage and raw payload, nothing validated."""
    root = root or scratch_root(spark, "bronze-landing")
    envelopes.to_bronze(load(spark, data_dir, "quote_envelopes")).write.mode("append").parquet(f"{root}/bronze")
    return spark.read.parquet(f"{root}/bronze")


def write_clustered_ticks(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Staging rewritten by market-local date, ordered by ticker and time inside each date."""
    root = root or scratch_root(spark, "clustered")
    sinks.write_clustered(load(spark, data_dir, "staging_quotes"), f"{root}/staging_by_date", "time", "ticker")
    return spark.read.parquet(f"{root}/staging_by_date").select(*STAGING_COLUMNS, "trade_date")


def export_ticks_csv(spark: SparkSession, data_dir: str, limit: int = 100, root: str | None = None) -> DataFrame:
    """Each ticker's recent ticks exported as CSV with a header; returns the files read back as text."""
    root = root or scratch_root(spark, "export")
    ticks = series.recent_ticks(load(spark, data_dir, "staging_quotes"), limit)
    return sinks.export_ticks_csv(ticks, f"{root}/ticks_csv")


# ---------------------------------------------------------------- warehouse loads


def _bronze_warehouse(spark, data_dir, as_of, build=True, with_state=True) -> warehouse.Warehouse:
    return warehouse.create_warehouse(
        spark,
        table_path(data_dir, "bronze_quotes"),
        load(spark, data_dir, "ticker_dim"),
        load(spark, data_dir, "load_state") if with_state else None,
        as_of,
        build=build,
    )


def extract_increment(spark: SparkSession, data_dir: str, as_of=SYNC_AS_OF, limit: int = 5000, cursor: str = "time") -> DataFrame:
    """The next bounded staging increment after the load watermark, ties at the cut-off included."""
    mark = warehouse.load_mark(spark, load(spark, data_dir, "load_state"), as_of)
    return warehouse.extract_increment(load(spark, data_dir, "staging_quotes"), mark, as_of, limit, cursor)


SYNC_RESULT_SCHEMA = (
    "extracted bigint, bronze_appended bigint, silver_rows bigint, new_tickers bigint, bars_written bigint, "
    "watermark timestamp"
)


def sync_increment(spark: SparkSession, data_dir: str, as_of=SYNC_AS_OF, limit: int = 5000, cursor: str = "ingest_time") -> DataFrame:
    """One incremental load of staging into a warehouse built from bronze; one row of counts."""
    wh = _bronze_warehouse(spark, data_dir, as_of)
    result = warehouse.sync_increment(wh, load(spark, data_dir, "staging_quotes"), as_of, limit, cursor)
    return spark.createDataFrame([result], SYNC_RESULT_SCHEMA)


def catch_up_sync(spark: SparkSession, data_dir: str, as_of=SYNC_AS_OF, limit: int = 5000, cursor: str = "ingest_time") -> DataFrame:
    """Incremental loads repeated until staging is exhausted; one row per round."""
    wh = _bronze_warehouse(spark, data_dir, as_of)
    rounds = warehouse.catch_up(wh, load(spark, data_dir, "staging_quotes"), as_of, limit, cursor)
    return spark.createDataFrame(rounds, "round int, extracted bigint, watermark timestamp")


CUT = "2026-05-01 00:00:00"


def _split_bronze(spark, data_dir, cut):
    bronze = load(spark, data_dir, "bronze_quotes")
    earlier = F.col("ingest_time") < ts_lit(cut)
    return bronze.where(earlier), bronze.where(~F.coalesce(earlier, F.lit(False)))


def merge_silver(spark: SparkSession, data_dir: str, cut=CUT, as_of=WAREHOUSE_AS_OF) -> DataFrame:
    """Silver built from bronze ingested before `cut`, then upserted with the later rows."""
    target_rows, update_rows = _split_bronze(spark, data_dir, cut)
    wh = warehouse.Warehouse(spark, scratch_root(spark, "merge-silver"))
    wh.write_silver(build_silver(target_rows, cut))
    warehouse.merge_silver(wh, build_silver(update_rows, as_of), as_of, incoming_wins=True)
    return wh.silver().select(*SILVER_COLUMNS)


def merge_fact(spark: SparkSession, data_dir: str, cut=CUT, as_of=WAREHOUSE_AS_OF) -> DataFrame:
    """Bars built from bronze ingested before `cut`, then every minute touched by later rows
    recomputed from all of silver and upserted."""
    target_rows, update_rows = _split_bronze(spark, data_dir, cut)
    wh = warehouse.Warehouse(spark, scratch_root(spark, "merge-fact"))
    wh.write_dim(load(spark, data_dir, "ticker_dim"))
    wh.write_silver(build_silver(target_rows, cut))
    warehouse.add_new_tickers(wh, wh.silver(), cut)
    wh.write_fact(warehouse.fact_rows(bar_ops.ohlcv_bars(wh.silver()), wh.dim(), cut))
    warehouse.apply_bronze_rows(wh, update_rows, as_of, incoming_wins=True)
    return wh.fact().select(*BAR_COLUMNS)


def merge_dim_ticker(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF) -> DataFrame:
    """The ticker dimension grown by the silver tickers it lacks, written as a new version."""
    wh = warehouse.Warehouse(spark, scratch_root(spark, "dim-ticker"))
    wh.write_dim(merge_dim_ticker_rows(spark, data_dir, as_of))
    return wh.dim()


def scd2_dim_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticker dimension with listing changes applied as type-2 history, written as a new version."""
    wh = warehouse.Warehouse(spark, scratch_root(spark, "dim-scd2"))
    wh.write_dim(scd2_dim_ticker_rows(spark, data_dir))
    return wh.dim()


def backfill_range(spark: SparkSession, data_dir: str, start: str = "2026-04-27", end: str = "2026-04-29", as_of=WAREHOUSE_AS_OF) -> DataFrame:
    """Silver and bars rebuilt from bronze for market-local dates start..end only."""
    wh = _bronze_warehouse(spark, data_dir, as_of, with_state=False)
    return warehouse.backfill(wh, load(spark, data_dir, "bronze_quotes"), start, end, as_of)


def stream_warehouse(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF, root: str | None = None) -> DataFrame:
    """Bronze read as a stream and fed through the silver, dimension and fact merges; returns the fact."""
    wh = warehouse.create_warehouse(
        spark, None, load(spark, data_dir, "ticker_dim"), None, as_of, root=root, build=False
    )
    source = stream_table(spark, data_dir, "bronze_quotes")
    query = stream_wh.stream_warehouse(source, wh, f"{wh.root}/_checkpoint", as_of, available_now=True)
    query.awaitTermination()
    return warehouse.Warehouse(spark, wh.root).fact().select(*BAR_COLUMNS)


def build_warehouse(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF, root: str | None = None) -> DataFrame:
    """The whole star schema built from bronze, every layer visible to SQL by its name, and each minute
    bar with its listing and calendar attributes."""
    bronze = table_path(data_dir, "bronze_quotes")
    wh = warehouse.Warehouse(spark, root or scratch_root(spark, "warehouse"), bronze)
    if wh.tables.number:
        warehouse.build_layers(wh, as_of)
        wh.commit()
    else:
        wh = warehouse.create_warehouse(spark, bronze, load(spark, data_dir, "ticker_dim"), None, as_of, wh.root)
    serving.register_views(wh)
    return spark.sql(serving.BARS_WITH_LISTINGS)


BOARD_AS_OF = "2026-05-15 08:00:00"


def topic_to_board(
    spark: SparkSession, data_dir: str, as_of=PROCESSING_AS_OF, board_as_of=BOARD_AS_OF, hours: float = 2, root: str | None = None, limit: int = 1_000_000
) -> DataFrame:
    """Unread messages of the quote topic taken through staging into the warehouse, and the price board
    served from it.  Run it again with the same `root` to go on after a stop or with new messages."""
    root = root or scratch_root(spark, "topic-to-board")
    bronze = table_path(data_dir, "bronze_quotes")
    wh = warehouse.Warehouse(spark, f"{root}/warehouse", bronze)
    if not wh.tables.number:
        wh = warehouse.create_warehouse(
            spark, bronze, load(spark, data_dir, "ticker_dim"), load(spark, data_dir, "load_state"), as_of, wh.root, build=False
        )
    topic = envelopes.read_quote_stream(spark, "parquet", stream_path(data_dir, "quote_envelopes"))
    ingest.stream_ingest(
        topic, f"{root}/staging", f"{root}/quarantine", f"{root}/log", f"{root}/checkpoint", as_of, available_now=True
    ).awaitTermination()
    warehouse.catch_up(wh, load(spark, data_dir, "staging_quotes"), as_of, limit)
    serving.load_staged_batches(wh, f"{root}/staging", as_of)
    if not wh.tables.has("dim_date"):
        # Late quotes reach most hours, so each load would rewrite most of the history.  It comes in last,
        # in one build over all of bronze; later runs add to it.
        warehouse.build_layers(wh, as_of)
        wh.commit()
    return board.realtime_quotes(board.enriched_quotes_from_newest(wh.newest_bars(), board_as_of, hours), None)


def stream_ohlcv_bars(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Staging ticks read as a stream into one-minute bars that late ticks still reach."""
    root = root or scratch_root(spark, "stream-bars")
    ticks = stream_table(spark, data_dir, "staging_quotes")
    query = stream_bars.write_bars(ticks, f"{root}/bars", f"{root}/checkpoint", available_now=True)
    query.awaitTermination()
    return stream_bars.read_bars(spark, f"{root}/bars")


# ---------------------------------------------------------------- further market reports


def sector_breadth(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF, hours: float = 2) -> DataFrame:
    """Market breadth per sector and exchange over each ticker's latest enriched bar in the lookback."""
    quotes = _enriched_quotes(spark, data_dir, as_of, hours)
    return board.sector_breadth(quotes, load(spark, data_dir, "ticker_dim"))


def daily_vwap_bars(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF) -> DataFrame:
    """Daily OHLCV bars with volume-weighted average price per ticker, from the minute bars."""
    return bar_ops.daily_bars(ohlcv_bars(spark, data_dir, as_of))


def session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each trading session's minutes in which a ticker had at least one staging tick."""
    return health.session_coverage(load(spark, data_dir, "staging_quotes"), load(spark, data_dir, "market_holidays"))


def outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of trading minutes in which no ticker landed any staging row."""
    return health.outage_windows(load(spark, data_dir, "staging_quotes"), load(spark, data_dir, "market_holidays"))


def intraday_returns(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF) -> DataFrame:
    """Session returns and the lunch-break gap per ticker and market date, from minute bars."""
    return bar_ops.intraday_returns(ohlcv_bars(spark, data_dir, as_of))


def sector_rotation(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF) -> DataFrame:
    """Each sector's share of the day's traded value and its change from the previous day."""
    return board.sector_rotation(ohlcv_bars(spark, data_dir, as_of), load(spark, data_dir, "ticker_dim"))
