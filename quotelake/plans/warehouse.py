"""The warehouse load: bronze -> silver -> ticker dimension -> one-minute fact -> newest bars.

Silver is partitioned by market-local `trade_date` and `trade_hour`, the fact by `date_sk`.  An
upsert rewrites the partitions it touches: for silver mostly the current hour and those of a few
late ticks; the fact holds one row per ticker and minute, so a whole date of it is small.  Each
ticker's last two bars are kept as a table of their own, from which boards are served.

All tables of a load, the load mark among them, become visible by one commit.  A load that fails
before it leaves no trace and is simply repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.calendar import date_key, in_local_dates, local_date, local_time
from quotelake.functions.expressions import MICROS_PER_HOUR, ts_lit
from quotelake.operators.audit import changed_bars
from quotelake.operators.bars import ohlcv_bars
from quotelake.operators.dims import add_missing_dates, merge_dim_ticker, scd2_dim_ticker, seed_dim_date, with_version_key
from quotelake.operators.dims import new_tickers as new_ticker_codes
from quotelake.operators.silver import SILVER_KEY, dedup_ticks, silver_records, to_silver, valid_bronze, version_order
from quotelake.schemas import BAR_COLUMNS, BRONZE_COLUMNS, DIM_TICKER_COLUMNS, LOAD_STATE, SILVER_COLUMNS, STAGING_COLUMNS
from quotelake.plans.snapshots import SINCE, UNTIL, Snapshots, as_of_step, exists
from quotelake.session import checkpoint, scratch_root

# Key of the staging-to-warehouse load in the state table.
SYNC_STATE_KEY = "TS_TO_SF_BRONZE"
# Rows taken per incremental load, and how far back a load with no mark starts.
SYNC_BATCH_LIMIT = 5000
BOOTSTRAP_HOURS = 6
# Distinct cursors that one task divides into increments.
CURSORS_PER_TASK = 1_000_000

FACT_COLUMNS = ["quote_1m_sk", "ticker_sk", *BAR_COLUMNS, "load_ts"]


class Warehouse:
    """The tables of one warehouse.  Bronze is the read-only base table plus the rows this warehouse
    appended.  Writes are seen through this object at once, and by others after `commit`."""

    def __init__(self, spark: SparkSession, root: str, base_bronze: str | None = None, snapshot: int | None = None):
        self.spark, self.root, self.base_bronze = spark, root.rstrip("/"), base_bronze
        self.tables = Snapshots(spark, root, snapshot)

    @property
    def appended_bronze_path(self) -> str:
        return f"{self.root}/bronze_appended"

    def bronze(self) -> DataFrame:
        paths = [self.base_bronze] if self.base_bronze else []
        parts = [self.spark.read.parquet(path) for path in paths]
        if exists(self.spark, self.appended_bronze_path):
            parts.append(self.spark.read.parquet(self.appended_bronze_path))
        return reduce(DataFrame.unionByName, [part.select(*BRONZE_COLUMNS) for part in parts])

    def silver(self) -> DataFrame:
        return self.tables.read("silver")

    def fact(self) -> DataFrame:
        return self.tables.read("fact_quote_1m")

    def newest_bars(self) -> DataFrame:
        """Each ticker's last two bars."""
        return self.tables.read("newest_bars")

    def dim(self) -> DataFrame:
        return self.tables.read("dim_ticker")

    def state(self) -> DataFrame | None:
        return self.tables.read("load_state") if self.tables.has("load_state") else None

    def commit(self) -> None:
        self.tables.commit()

    def write_dim(self, dim: DataFrame) -> None:
        self.tables.write("dim_ticker", dim.select(*DIM_TICKER_COLUMNS).coalesce(1))

    def write_state(self, state: DataFrame) -> None:
        self.tables.write("load_state", state.select("state_key", "watermark", "updated_at").coalesce(1))

    def write_silver(self, silver: DataFrame, replace: bool = False, dates: tuple[str, str] | None = None) -> DataFrame:
        """Replace the hours of these rows, all hours of the `dates` first and last, or all of silver."""
        rows = clustered_silver(with_trade_date(silver.select(*SILVER_COLUMNS)))
        return self.tables.write("silver", rows, SILVER_PARTITIONS, replace, dates and _of_dates(*dates))

    def write_fact(self, fact: DataFrame, replace: bool = False, dates: tuple[str, str] | None = None) -> DataFrame:
        """Replace the dates of these rows, all `dates` from first to last, or the whole fact."""
        return self.tables.write("fact_quote_1m", clustered_fact(fact.select(*FACT_COLUMNS)), FACT_PARTITIONS, replace, dates and _of_dates(*dates))

    def counted(self, bronze: DataFrame) -> DataFrame:
        """Bronze rows without those of withdrawn feeds.  Each withdrawal is one that a person asked for, so
        there are few."""
        if self.tables.has("withdrawals"):
            for feed in self.tables.read("withdrawals").collect():
                withdrawn = (F.col("data_source") == feed["data_source"]) & in_local_dates(F.col("event_time"), str(feed["first_date"]), str(feed["last_date"]))
                bronze = bronze.where(~F.coalesce(withdrawn, F.lit(False)))
        return bronze

    def write_newest_bars(self, bars: DataFrame) -> None:
        """Keep the last two of each ticker's `bars`."""
        place = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("bucket_minute")))
        newest = bars.select(*BAR_COLUMNS).withColumn("_place", place).where(F.col("_place") <= 2).drop("_place")
        self.tables.write("newest_bars", newest)


def _of_dates(first: str, last: str) -> Callable[[str], bool]:
    """Whether a partition, named by a date or its key, lies between two ISO dates."""
    low, high = first.replace("-", ""), last.replace("-", "")
    return lambda partition: low <= partition.split("/")[0].split("=")[1].replace("-", "") <= high


def create_warehouse(
    spark: SparkSession,
    bronze_path: str | None,
    dim_ticker: DataFrame,
    load_state: DataFrame | None,
    as_of,
    root: str | None = None,
    build: bool = True,
) -> Warehouse:
    """A warehouse over an existing bronze table: silver and the fact built from it, plus the
    given dimension and state.  With `build=False` silver and fact start empty."""
    wh = Warehouse(spark, root or scratch_root(spark, "warehouse"), base_bronze=bronze_path)
    wh.write_dim(dim_ticker)
    if load_state is not None:
        wh.write_state(load_state)
    if build:
        build_layers(wh, as_of)
    wh.commit()
    return wh


def build_layers(wh: Warehouse, as_of) -> None:
    """Silver, new tickers, date dimension, fact and newest bars from all of bronze.  Keys follow from
    the rows, and dimensions only grow, so building again changes nothing."""
    wh.write_silver(silver_records(wh.counted(wh.bronze()), as_of), replace=True)
    add_new_tickers(wh, wh.silver(), as_of)
    add_new_dates(wh)
    wh.write_fact(fact_rows(ohlcv_bars(wh.silver()), wh.dim(), as_of), replace=True)
    wh.write_newest_bars(wh.fact())


SILVER_PARTITIONS = ("trade_date", "trade_hour")
FACT_PARTITIONS = ("date_sk",)


def with_trade_date(silver: DataFrame) -> DataFrame:
    """Add silver's partition columns: the market-local date and hour of the event."""
    local = local_time(F.col("event_time"))
    return silver.withColumn("trade_date", F.to_date(local)).withColumn("trade_hour", F.hour(local))


def clustered_silver(silver: DataFrame) -> DataFrame:
    """Silver ordered for writing: range-partitioned on (date, hour, ticker, time) so a busy hour -
    or a busy ticker within it - spreads over several tasks and files, each sorted by ticker and
    time so Parquet statistics let single-ticker reads skip row groups."""
    return (
        silver.repartitionByRange(*SILVER_PARTITIONS, "ticker", "event_time")
        .sortWithinPartitions(*SILVER_PARTITIONS, "ticker", "event_time")
    )


def in_partitions(silver: DataFrame, touched: DataFrame) -> DataFrame:
    """The rows of `silver` in the (trade_date, trade_hour) partitions of `touched`.  Dates prune the
    scan, however many there are; the exact hours are a semi-join."""
    pairs = touched.select(*SILVER_PARTITIONS).distinct()
    dates = [r["trade_date"] for r in pairs.select("trade_date").distinct().collect()]
    return silver.where(F.col("trade_date").isin(dates)).join(pairs, list(SILVER_PARTITIONS), "left_semi")


def clustered_fact(fact: DataFrame) -> DataFrame:
    return fact.repartitionByRange("date_sk", "ticker", "bucket_minute").sortWithinPartitions(
        "date_sk", "ticker", "bucket_minute"
    )


def fact_rows(bars: DataFrame, dim: DataFrame, as_of, *keep: str) -> DataFrame:
    """Attach the current dimension key and a surrogate row key derived from the business key,
    so reloading a bar keeps its key.  Of several current rows the greatest key counts; tickers
    without one keep a null key.  Of other columns only `keep` stay."""
    current = dim.where(F.col("is_current")).groupBy(F.col("ticker_code").alias("_code")).agg(F.max("ticker_sk").alias("ticker_sk"))
    joined = bars.join(current, bars["ticker"] == current["_code"], "left")
    return joined.select(
        F.xxhash64(F.col("ticker"), F.col("bucket_minute")).alias("quote_1m_sk"),
        "ticker_sk",
        *BAR_COLUMNS,
        ts_lit(as_of).alias("load_ts"),
        *keep,
    )


def star_join(fact: DataFrame, dim: DataFrame, current_only: bool = True) -> DataFrame:
    """Fact rows with their ticker code looked up by surrogate key.  The enriched view joins only
    current dimension rows; history queries may join every version.  The dimension has one row
    per ticker version, and Spark's size check decides whether to broadcast it."""
    rows = dim.where(F.col("is_current")) if current_only else dim
    codes = rows.select(F.col("ticker_sk").alias("_sk"), F.col("ticker_code"))
    return fact.join(codes, fact["ticker_sk"] == codes["_sk"]).drop("_sk")


def merge_silver(wh: Warehouse, updates: DataFrame, as_of, incoming_wins: bool = True) -> None:
    """Upsert cleaned rows into silver on (ticker, event_time), rewriting the touched hours only.

    With `incoming_wins` an update replaces the stored row; otherwise the version order of
    silver decides (latest ingest first), which makes the result independent of load order.
    `load_ts` keeps the stored value for keys that already existed.
    """
    updates = with_trade_date(updates.select(*SILVER_COLUMNS))
    if updates.isEmpty():
        return
    existing = updates.limit(0)
    if wh.tables.has("silver"):
        existing = in_partitions(wh.silver(), updates).select(*SILVER_COLUMNS, *SILVER_PARTITIONS)
    both = existing.withColumn("_incoming", F.lit(0)).unionByName(updates.withColumn("_incoming", F.lit(1)))
    w = Window.partitionBy(*SILVER_KEY)
    order = [F.col("_incoming").desc()] if incoming_wins else version_order(as_of)
    ranked = both.withColumn(
        "_stored_load", F.min(F.when(F.col("_incoming") == 0, F.col("load_ts"))).over(w)
    ).withColumn("_rn", F.row_number().over(w.orderBy(*order, F.col("_incoming").desc())))
    merged = ranked.where(F.col("_rn") == 1).withColumn(
        "load_ts", F.coalesce(F.col("_stored_load"), F.col("load_ts"))
    )
    wh.write_silver(merged)


def touched_minutes(valid_rows: DataFrame, *by: str) -> DataFrame:
    """Distinct (ticker, minute) pairs of new valid rows, for each value of the columns `by`."""
    return valid_rows.select(
        F.upper(F.col("ticker")).alias("ticker"),
        F.date_trunc("minute", F.col("event_time")).alias("bucket_minute"),
        *by,
    ).distinct()


def merge_fact(wh: Warehouse, touched: DataFrame, as_of) -> int:
    """Recompute every touched (ticker, minute) from all of silver and replace its bar, so a late
    tick never leaves a partial bar; other bars of the touched dates stay as they are.  A ticker's last
    two bars are then among its new ones and the two it had.  Returns the number of bars written."""
    local = local_time(F.col("bucket_minute"))
    touched = touched.withColumn("trade_date", F.to_date(local)).withColumn("trade_hour", F.hour(local))
    per_date = touched.groupBy("trade_date").agg(F.count(F.lit(1)).alias("n")).collect()
    dates = sorted(r["trade_date"] for r in per_date)
    if not dates:
        return 0
    silver = in_partitions(wh.silver(), touched)
    keys = touched.select("ticker", "bucket_minute")
    rows = silver.join(
        keys.withColumnRenamed("ticker", "_t").withColumnRenamed("bucket_minute", "_m"),
        (silver["ticker"] == F.col("_t")) & (F.date_trunc("minute", silver["event_time"]) == F.col("_m")),
        "left_semi",
    )
    new_bars = checkpoint(fact_rows(ohlcv_bars(rows), wh.dim(), as_of).select(*FACT_COLUMNS), "new-bars")
    merged, newest = new_bars, new_bars.select(*BAR_COLUMNS)
    if wh.tables.has("fact_quote_1m"):
        date_keys = [int(d.strftime("%Y%m%d")) for d in dates]
        others = wh.fact().where(F.col("date_sk").isin(date_keys)).join(keys, ["ticker", "bucket_minute"], "left_anti")
        merged = merged.unionByName(others.select(*FACT_COLUMNS))
    if wh.tables.has("newest_bars"):
        newest = newest.unionByName(wh.newest_bars().join(keys, ["ticker", "bucket_minute"], "left_anti").select(*BAR_COLUMNS))
    wh.write_fact(merged)
    wh.write_newest_bars(newest)
    return sum(r["n"] for r in per_date)


def add_new_tickers(wh: Warehouse, silver: DataFrame, as_of) -> int:
    """Give the tickers of `silver` that lack a current dimension row one, so that every bar built
    afterwards finds its key.  Returns how many there were."""
    before = wh.dim()
    count = new_ticker_codes(before, silver).count()
    if count:
        wh.write_dim(merge_dim_ticker(before, silver, as_of))
    return count


def add_new_dates(wh: Warehouse) -> None:
    """Write the date dimension, or the days that it lacks."""
    days = seed_dim_date(wh.spark)
    if wh.tables.has("dim_date"):
        old = wh.tables.read("dim_date")
        days = add_missing_dates(old, days)
        if days.count() == old.count():
            return
    wh.tables.write("dim_date", days.coalesce(1))


def apply_bronze_rows(wh: Warehouse, bronze_rows: DataFrame, as_of, incoming_wins: bool = False) -> dict:
    """Silver upsert, then new tickers into the dimension, then the touched bars: one batch of
    bronze rows through the warehouse, in that order.  The caller commits."""
    bronze_rows = wh.counted(bronze_rows)
    updates = silver_records(bronze_rows, as_of)
    merge_silver(wh, updates, as_of, incoming_wins=incoming_wins)
    new_tickers = add_new_tickers(wh, updates, as_of)
    bars = merge_fact(wh, touched_minutes(valid_bronze(bronze_rows)), as_of)
    return {"new_tickers": new_tickers, "bars_written": bars}


# ------------------------------------------------------------------ incremental loads


def load_mark(spark: SparkSession, state: DataFrame | None, as_of, key: str = SYNC_STATE_KEY):
    """The stored mark for `key`, or `as_of` minus the bootstrap window when missing or null."""
    default_expr = F.timestamp_micros(F.unix_micros(ts_lit(as_of)) - F.lit(BOOTSTRAP_HOURS * MICROS_PER_HOUR))
    default = spark.range(1).select(default_expr.alias("d")).first()["d"]
    if state is None:
        return default
    row = state.where(F.col("state_key") == key).agg(F.max("watermark").alias("wm")).first()
    return row["wm"] if row and row["wm"] is not None else default


def cursor_expr(cursor: str, as_of) -> Column:
    """The load cursor: staging's `time`, or its arrival time with a missing one read as `as_of`."""
    if cursor == "ingest_time":
        return F.coalesce(F.col("ingest_time"), ts_lit(as_of))
    return F.col(cursor)


def extract_increment(staging: DataFrame, watermark, as_of, limit: int = SYNC_BATCH_LIMIT, cursor: str = "time") -> DataFrame:
    """The next increment after the watermark, oldest first: every row whose cursor is at most
    the `limit`-th smallest cursor above the mark, so rows tied at the cut-off all come.

    The cut-off is the largest of the `limit` smallest cursors: one top-k (TakeOrderedAndProject,
    each task keeps its `limit` smallest) evaluated once as a scalar subquery.  With fewer
    candidates than `limit` it is simply the largest candidate, so the same filter takes them
    all.  The increment is then a plain range filter - no global sort of staging.
    """
    cur = cursor_expr(cursor, as_of)
    candidates = staging.where(cur > F.lit(watermark))
    cutoff = candidates.select(cur.alias("_c")).orderBy("_c").limit(limit).agg(F.max("_c")).scalar()
    return candidates.where(cur <= cutoff).select(*STAGING_COLUMNS)


def staging_as_bronze(rows: DataFrame, *keep: str) -> DataFrame:
    """Staging rows as bronze rows: `time` becomes `event_time`, lineage is null; `keep` names further columns."""
    return rows.select(
        F.col("time").alias("event_time"),
        "ingest_time",
        "ticker",
        "price",
        "volume",
        "change",
        "percent_change",
        "high",
        "low",
        "open_price",
        "close_price",
        "quote_time",
        "data_source",
        F.lit(None).cast("string").alias("kafka_topic"),
        F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("bigint").alias("kafka_offset"),
        F.lit(None).cast("string").alias("raw_payload"),
        *keep,
    )


def load_id(mark) -> str:
    """The name of the bronze folder of the load that starts at `mark`."""
    return str(int(mark.timestamp() * 1_000_000)) if hasattr(mark, "timestamp") else str(mark)


def sync_increment(
    wh: Warehouse,
    staging: DataFrame,
    as_of,
    limit: int = SYNC_BATCH_LIMIT,
    cursor: str = "ingest_time",
    state_key: str = SYNC_STATE_KEY,
) -> dict:
    """One incremental load: extract -> bronze -> silver -> dimension -> fact -> watermark.

    The increment is written once and every later step reads that copy, so lineage stays short
    and each step sees the same rows.  Bronze receives it under a folder named by the starting
    mark: repeating a load that failed before the mark moved overwrites that folder instead of
    appending twice.  The mark and all tables are committed together.
    """
    spark = wh.spark
    state = wh.state()
    mark = load_mark(spark, state, as_of, state_key)
    increment = checkpoint(extract_increment(staging, mark, as_of, limit, cursor), "increment")
    stats = increment.agg(
        F.count(F.lit(1)).alias("n"), F.max(cursor_expr(cursor, as_of)).alias("wm")
    ).first()
    extracted = stats["n"]
    if extracted == 0:
        return {
            "extracted": 0,
            "bronze_appended": 0,
            "silver_rows": wh.tables.rows("silver"),
            "new_tickers": 0,
            "bars_written": 0,
            "watermark": mark,
        }
    bronze_rows = staging_as_bronze(increment)
    bronze_rows.write.mode("overwrite").parquet(f"{wh.appended_bronze_path}/load_id={load_id(mark)}")
    applied = apply_bronze_rows(wh, bronze_rows, as_of, incoming_wins=False)
    new_state = spark.createDataFrame([(state_key, stats["wm"], None)], LOAD_STATE).withColumn(
        "updated_at", ts_lit(as_of)
    )
    if state is not None:
        new_state = state.where(F.col("state_key") != state_key).unionByName(new_state)
    wh.write_state(new_state)
    wh.commit()
    return {
        "extracted": extracted,
        "bronze_appended": extracted,
        "silver_rows": wh.tables.rows("silver"),
        "new_tickers": applied["new_tickers"],
        "bars_written": applied["bars_written"],
        "watermark": stats["wm"],
    }


def load_rounds(pending: DataFrame, limit: int) -> list[Row]:
    """How successive increments of `limit` rows divide the pending rows by their `cursor`: the watermark that
    each leaves and the rows it extracts, those tied at its cut-off included.

    Only the last increment's fill passes from one range of cursors to the next, so each task sees a
    bounded range, in order."""
    counts = pending.groupBy("cursor").agg(F.count(F.lit(1)).alias("n"))
    ranges = 1 + pending.count() // CURSORS_PER_TASK
    counts = checkpoint(counts.repartitionByRange(ranges, "cursor").withColumn("part", F.spark_partition_id()), "cursors")
    rounds, rest = [], None
    for part in range(ranges):
        ordered = counts.where(F.col("part") == part).select(F.unix_micros("cursor").alias("at"), "n").coalesce(1).sortWithinPartitions("at")
        found = ordered.mapInPandas(_cut_offs(limit, rest["extracted"] if rest else 0), "at long, extracted long")
        found = found.select(F.timestamp_micros("at").alias("watermark"), "at", "extracted").collect()
        if found:
            rest = found.pop() if found[-1]["extracted"] < limit else None
            rounds += found
    return rounds + [rest] if rest else rounds


def _cut_offs(limit: int, taken: int) -> Callable:
    """Cut-offs among ascending cursors with their numbers of rows, when `taken` rows came before; what is
    left after the last one comes as a last, smaller increment."""

    def find(batches):
        start, last = -taken, None
        for batch in batches:
            at, upto = batch["at"].to_numpy(), batch["n"].cumsum().to_numpy()
            if not len(at):
                continue
            cuts = []
            while (i := upto.searchsorted(start + limit)) < len(at):
                cuts.append((at[i], upto[i] - start))
                start = upto[i]
            yield pd.DataFrame(cuts, columns=["at", "extracted"], dtype="int64")
            start, last = start - upto[-1], at[-1]
        if last is not None and start < 0:
            yield pd.DataFrame({"at": [last], "extracted": [-start]})

    return find


def catch_up(wh: Warehouse, staging: DataFrame, as_of, limit: int = SYNC_BATCH_LIMIT, cursor: str = "ingest_time") -> list[dict]:
    """Repeat incremental loads until staging is exhausted; one record per round.

    After an outage there are many rounds, and late quotes make each reach many hours.  So the tables are
    written once, with the rounds in which each row counts, and then committed round by round, each with its
    own watermark: every round leaves the tables that `sync_increment` would, and a run that broke off goes
    on after the last round committed.  Repeat it with the same limit, so that bronze's folders are the same.
    """
    state = wh.state()
    mark = load_mark(wh.spark, state, as_of)
    cur = cursor_expr(cursor, as_of)
    pending = checkpoint(staging.where(cur > F.lit(mark)).select(*STAGING_COLUMNS, cur.alias("cursor")), "pending")
    rounds = load_rounds(pending, limit)
    if not rounds:
        return []
    cut_offs = np.array([r["at"] for r in rounds])

    @F.pandas_udf("int")
    def round_of(at: pd.Series) -> pd.Series:
        return pd.Series(cut_offs.searchsorted(at.to_numpy()) + 1)

    numbered = pending.withColumn(SINCE, round_of(F.unix_micros("cursor")))
    bronze_rows = checkpoint(staging_as_bronze(numbered, SINCE), "increments")
    load_ids = F.lit([load_id(m) for m in [mark, *(r["watermark"] for r in rounds[:-1])]])
    landed = bronze_rows.withColumn("load_id", F.element_at(load_ids, F.col(SINCE))).drop(SINCE).repartitionByRange("load_id")
    landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(wh.appended_bronze_path)
    apply_rounds(wh, wh.counted(bronze_rows), as_of)

    marks = wh.spark.createDataFrame([(SYNC_STATE_KEY, r["watermark"], i, i + 1 if i < len(rounds) else None) for i, r in enumerate(rounds, 1)], f"state_key string, watermark timestamp, {SINCE} int, {UNTIL} int")
    marks = marks.withColumn("updated_at", ts_lit(as_of))
    if state is not None:
        replaced = F.when(F.col("state_key") == SYNC_STATE_KEY, F.lit(1))
        marks = marks.unionByName(state.withColumn(SINCE, F.lit(0)).withColumn(UNTIL, replaced))
    wh.tables.write_steps("load_state", marks.coalesce(1))
    wh.tables.commit_steps(len(rounds))
    return [{"round": i, "extracted": r["extracted"], "watermark": r["watermark"]} for i, r in enumerate(rounds, 1)]


def apply_rounds(wh: Warehouse, bronze_rows: DataFrame, as_of) -> None:
    """What `apply_bronze_rows` does, for successive loads at once: SINCE numbers the load of each row.  The
    caller commits the steps."""
    valid = valid_bronze(bronze_rows)
    updates = with_trade_date(to_silver(dedup_ticks(valid, as_of, SINCE), as_of, SINCE))
    if updates.isEmpty():
        return
    both = updates
    if wh.tables.has("silver"):
        both = both.unionByName(in_partitions(wh.silver(), updates).withColumn(SINCE, F.lit(0)))
    # A version counts from its load on if it is the best one so far, until a better one comes.
    key = Window.partitionBy(*SILVER_KEY)
    ranked = both.withColumn("_place", F.row_number().over(key.orderBy(*version_order(as_of), F.desc(SINCE)))).withColumn(
        "_stored_load", F.min(F.when(F.col(SINCE) == 0, F.col("load_ts"))).over(key)
    )
    best = ranked.withColumn("_best", F.min("_place").over(key.orderBy(SINCE))).where(F.col("_place") == F.col("_best"))
    merged = best.withColumn("load_ts", F.coalesce("_stored_load", "load_ts")).withColumn(UNTIL, F.lead(SINCE).over(key.orderBy(SINCE)))
    silver = wh.tables.write_steps("silver", clustered_silver(merged.drop("_place", "_best", "_stored_load")), SILVER_PARTITIONS)

    dim = wh.dim()
    if not new_ticker_codes(dim, updates).isEmpty():
        grown = merge_dim_ticker(dim, updates, as_of, SINCE).withColumn(UNTIL, F.lit(None).cast("int"))
        dim = wh.tables.write_steps("dim_ticker", grown.coalesce(1))

    # A bar is built anew in each load that touches its minute, from the silver rows of that time.
    bar = ["ticker", "bucket_minute"]
    touched = checkpoint(touched_minutes(valid, SINCE).withColumnRenamed(SINCE, "load"), "touched")
    ticks = silver.withColumn("bucket_minute", F.date_trunc("minute", F.col("event_time"))).join(touched, bar)
    built = ohlcv_bars(as_of_step(ticks, F.col("load")).drop("bucket_minute"), "load").withColumnRenamed("load", SINCE)
    built = built.withColumn(UNTIL, F.lead(SINCE).over(Window.partitionBy(*bar).orderBy(SINCE)))
    bars = checkpoint(fact_rows(built, dim, as_of, SINCE, UNTIL), "new-bars")
    first_touch = touched.groupBy(*bar).agg(F.min("load").alias(UNTIL))

    def with_stored(table: str, new: DataFrame, stored: Callable[[], DataFrame]) -> DataFrame:
        if not wh.tables.has(table):
            return new
        return new.unionByName(stored().withColumn(SINCE, F.lit(0)).join(first_touch, bar, "left").select(*new.columns))

    dates = [r["date_sk"] for r in bars.select("date_sk").distinct().collect()]
    fact = with_stored("fact_quote_1m", bars, lambda: wh.fact().where(F.col("date_sk").isin(dates)))
    wh.tables.write_steps("fact_quote_1m", clustered_fact(fact), FACT_PARTITIONS)
    newest = with_stored("newest_bars", bars.select(*BAR_COLUMNS, SINCE, UNTIL), wh.newest_bars)
    wh.tables.write_steps("newest_bars", last_two_bars(newest))


def last_two_bars(bars: DataFrame) -> DataFrame:
    """Of bars with the loads in which they count, each ticker's last two after every load.  A minute is among
    them until the second later minute has its first bar."""
    minutes = bars.groupBy("ticker", "bucket_minute").agg(F.min(SINCE).alias("_first"))
    later = Window.partitionBy("ticker").orderBy(F.desc("bucket_minute")).rowsBetween(Window.unboundedPreceding, -1)
    # The second smallest of some numbers is the smallest of each number or the least before it, whichever is greater.
    one = F.min("_first").over(later)
    minutes = minutes.withColumn("_two", F.when(one.isNotNull(), F.greatest("_first", one)))
    minutes = minutes.withColumn("_passed", F.min("_two").over(later)).drop("_first", "_two")
    kept = bars.join(minutes, ["ticker", "bucket_minute"]).withColumn(UNTIL, F.least(UNTIL, "_passed")).drop("_passed")
    return kept.where(F.col(UNTIL).isNull() | (F.col(UNTIL) > F.col(SINCE)))


def backfill(wh: Warehouse, bronze: DataFrame, start: str, end: str, as_of) -> DataFrame:
    """Rebuild silver and the fact for market-local dates start..end from bronze, replacing only
    those date partitions; returns the rebuilt bars."""
    in_range = in_local_dates(F.col("event_time"), start, end)
    rebuilt = wh.write_silver(silver_records(wh.counted(bronze.where(in_range)), as_of), dates=(start, end))
    add_new_tickers(wh, rebuilt, as_of)
    wh.write_fact(fact_rows(ohlcv_bars(rebuilt), wh.dim(), as_of), dates=(start, end))
    # Bars may have gone, so the last ones are looked up anew.
    wh.write_newest_bars(wh.fact())
    wh.commit()
    lo, hi = (int(d.replace("-", "")) for d in (start, end))
    return wh.fact().where(F.col("date_sk").between(lo, hi)).select(*BAR_COLUMNS)


# ------------------------------------------------------------------ corrections


def withdraw_feed(wh: Warehouse, data_source: str, start: str, end: str, as_of) -> DataFrame:
    """Take a feed's quotes of market-local dates start..end out of silver and the fact, and let the quotes
    they had replaced count again.  Bronze keeps its rows; the withdrawal is recorded, so that later loads
    and rebuilds leave them out too.  Returns the bars that are gone or differ, with both sides."""
    lo, hi = (int(d.replace("-", "")) for d in (start, end))
    before = wh.fact().where(F.col("date_sk").between(lo, hi))
    withdrawal = wh.spark.createDataFrame([(data_source, start, end)], "data_source string, first string, last string").select(
        "data_source", F.to_date("first").alias("first_date"), F.to_date("last").alias("last_date")
    )
    if wh.tables.has("withdrawals"):
        withdrawal = withdrawal.union(wh.tables.read("withdrawals")).distinct()
    wh.tables.write("withdrawals", withdrawal.coalesce(1))
    return changed_bars(before, backfill(wh, wh.bronze(), start, end, as_of))


def repair_missed_quotes(wh: Warehouse, staging: DataFrame, mark, as_of) -> DataFrame:
    """Load the valid staging quotes up to the load `mark` that silver lacks, and rebuild their bars.  The
    mark stays as it is.  Returns each bar that gained quotes, how many, and its close and volume before
    and after."""
    skipped = staging_as_bronze(staging.where(F.col("time") <= F.lit(mark).cast("timestamp")))
    lacking = wh.counted(valid_bronze(skipped)).join(wh.silver().select(*SILVER_KEY), SILVER_KEY, "left_anti")
    # Repeating a repair that failed before its commit overwrites these rows.
    path = f"{wh.appended_bronze_path}/load_id=missed-{wh.tables.number}"
    lacking.select(*BRONZE_COLUMNS).write.mode("overwrite").parquet(path)
    missed, before = wh.spark.read.schema(lacking.select(*BRONZE_COLUMNS).schema).parquet(path), wh.fact()
    minute = F.date_trunc("minute", F.col("event_time"))
    added = missed.groupBy("ticker", minute.alias("bucket_minute"), date_key(minute).alias("date_sk")).agg(F.count_distinct("event_time").alias("added_quotes"))
    apply_bronze_rows(wh, missed, as_of)
    wh.commit()
    # The date in the key lets the fact's scan skip all dates without missed quotes.
    bar = ["ticker", "bucket_minute", "date_sk"]
    sides = [fact.select(*bar, F.col("close_price").alias(f"{side}_close"), F.col("volume").alias(f"{side}_volume")) for fact, side in ((before, "old"), (wh.fact(), "new"))]
    repaired = added.join(sides[0], bar, "left").join(sides[1], bar, "left")
    return repaired.select("ticker", "bucket_minute", "added_quotes", "old_close", "new_close", "old_volume", "new_volume")


def rekey_fact(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """Apply listing changes to the ticker dimension and tie every bar to the listing in force at its time.
    Returns the bars with that listing.  Running it again changes nothing."""
    wh.write_dim(scd2_dim_ticker(wh.dim(), changes))
    wh.write_fact(with_version_key(wh.fact().drop("ticker_sk"), wh.dim()), replace=True)
    wh.commit()
    listings = wh.dim().select("ticker_sk", "exchange", "sector", "industry")
    return wh.fact().select("ticker", "bucket_minute", "ticker_sk").join(listings, "ticker_sk", "left").select("ticker", "bucket_minute", *listings.columns)
