"""Named jobs over whole histories: market figures, checks between sources, and corrections of a
warehouse.  Like those in `jobs`, each takes `(spark, data_dir)` plus keyword parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import audit, market
from quotelake.operators.bars import ohlcv_bars as build_bars
from quotelake.operators.silver import silver_records as build_silver
from quotelake.plans import warehouse
from quotelake.plans.jobs import PROCESSING_AS_OF, WAREHOUSE_AS_OF, load_watermark, ohlcv_bars, silver_records
from quotelake.session import checkpoint, scratch_root
from quotelake.sources.tables import load, stream_table, table_path
from quotelake.streaming import alerts


def ticker_risk(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF) -> DataFrame:
    """Volatility, deepest fall and sensitivity to the market of every ticker, from daily closes."""
    return market.ticker_risk(market.daily_closes(ohlcv_bars(spark, data_dir, as_of)))


def market_index(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF) -> DataFrame:
    """A market index by the minute in which every ticker counts the same."""
    return market.market_index(ohlcv_bars(spark, data_dir, as_of))


def backtest_crossings(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF) -> DataFrame:
    """Every trade that following the crossings of the 5- and 20-bar averages would have made."""
    return market.crossing_trades(ohlcv_bars(spark, data_dir, as_of))


def forecast_close(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF, root: str | None = None) -> DataFrame:
    """Every ticker's next daily close, and what the model would have predicted for each earlier one.  The
    model of every date is saved under `root`."""
    path = f"{root or scratch_root(spark, 'forecast')}/model"
    known = checkpoint(market.forecast_rows(checkpoint(market.daily_closes(ohlcv_bars(spark, data_dir, as_of)), "closes")), "known")
    market.fit_forecast(known).write.mode("overwrite").parquet(path)
    return market.forecast_close(known, spark.read.parquet(path))


def provider_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote providers compared day by day: calls, refusals, rows and what the rows lack."""
    return audit.provider_report(load(spark, data_dir, "provider_calls"), load(spark, data_dir, "provider_quotes"))


def cutover_check(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF) -> DataFrame:
    """Each ticker's daily figures by staging and by the warehouse, up to the load mark."""
    mark = F.lit(load_watermark(spark, data_dir)).cast("timestamp")
    bronze = load(spark, data_dir, "bronze_quotes").where(F.col("event_time") <= mark)
    return audit.cutover_check(load(spark, data_dir, "staging_quotes").where(F.col("time") <= mark), build_bars(build_silver(bronze, as_of)))


def price_accuracy(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF, root: str | None = None) -> DataFrame:
    """How far the warehouse's prices are from what providers delivered, per ticker and day.  Every wrong
    quote is listed with its provider's price in the table `wrong_quotes` under `root`."""
    quotes = audit.with_provider_price(silver_records(spark, data_dir, as_of), load(spark, data_dir, "provider_quotes"))
    compared = checkpoint(quotes, "compared-prices")
    compared.where("is_wrong").drop("is_wrong").write.mode("overwrite").parquet(f"{root or scratch_root(spark, 'accuracy')}/wrong_quotes")
    return audit.price_accuracy(compared)


def bar_revisions(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF) -> DataFrame:
    """Minute bars that changed after they had first been published, and what they showed at first."""
    published = audit.published_rows(load(spark, data_dir, "bronze_quotes"), load(spark, data_dir, "load_runs"), warehouse.SYNC_STATE_KEY)
    return audit.bar_revisions(checkpoint(published.drop("raw_payload"), "published"), as_of)


def _warehouse(spark: SparkSession, data_dir: str, as_of, root: str | None) -> warehouse.Warehouse:
    """The warehouse under `root`, built from the folder's bronze table if it is new."""
    bronze = table_path(data_dir, "bronze_quotes")
    wh = warehouse.Warehouse(spark, root or scratch_root(spark, "warehouse"), bronze)
    if wh.tables.number:
        return wh
    return warehouse.create_warehouse(spark, bronze, load(spark, data_dir, "ticker_dim"), load(spark, data_dir, "load_state"), as_of, wh.root)


def rekey_fact(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF, root: str | None = None) -> DataFrame:
    """Every minute bar tied to the listing in force at its time, after applying listing changes."""
    return warehouse.rekey_fact(_warehouse(spark, data_dir, as_of, root), load(spark, data_dir, "ticker_changes"))


def withdraw_feed(
    spark: SparkSession, data_dir: str, data_source: str = "feed_backup", start: str = "2026-04-21", end: str = "2026-04-24",
    as_of=WAREHOUSE_AS_OF, root: str | None = None,
) -> DataFrame:
    """Bars that change when a feed's quotes of some days are taken out of the warehouse."""
    changed = warehouse.withdraw_feed(_warehouse(spark, data_dir, as_of, root), data_source, start, end, as_of)
    shown = [F.col(f"{side}.{c}").alias(f"{side}_{name}") for c, name in (("close_price", "close"), ("volume", "volume"), ("source_rows", "source_rows")) for side in ("old", "new")]
    return changed.select("ticker", "bucket_minute", *shown)


def repair_missed_quotes(spark: SparkSession, data_dir: str, as_of=WAREHOUSE_AS_OF, root: str | None = None) -> DataFrame:
    """Staging quotes up to the load mark that never reached the warehouse are loaded; the bars they belong
    to before and after.  Without a mark nothing counts as missed."""
    wh = _warehouse(spark, data_dir, as_of, root)
    return warehouse.repair_missed_quotes(wh, load(spark, data_dir, "staging_quotes"), load_watermark(spark, data_dir), as_of)


def price_alerts(spark: SparkSession, data_dir: str, as_of=PROCESSING_AS_OF, root: str | None = None) -> DataFrame:
    """An alert for every move of 3 % since a ticker's last one, from the quote topic read as a stream."""
    root = root or scratch_root(spark, "alerts")
    topic, staging = stream_table(spark, data_dir, "quote_envelopes"), load(spark, data_dir, "staging_quotes")
    alerts.stream_price_alerts(topic, staging, root, as_of, available_now=True).awaitTermination()
    return alerts.read_alerts(spark, root)
