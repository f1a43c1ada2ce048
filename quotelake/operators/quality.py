"""Data-quality and load reports over the layers: gates, completeness, duplicates, throughput,
late arrivals, freshness percentiles, orphan facts, layer reconciliation and counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.calendar import local_date, market_status
from quotelake.functions.expressions import MICROS_PER_MINUTE, seconds_between
from quotelake.functions.validation import valid_ticker
from quotelake.operators.dims import seed_dim_date
from quotelake.operators.quantiles import exact_percentile
from quotelake.operators.universe import clean_symbol, watchlist_symbols
from quotelake.operators.windows import earliest_covering, keep_first

GATE_RULES = [
    "ticker_not_null",
    "event_time_not_null",
    "price_not_null",
    "volume_not_null",
    "ticker_format",
    "price_positive",
    "volume_non_negative",
    "key_unique",
]


def _gate_totals(bronze: DataFrame, *by: Column) -> DataFrame:
    """Rows checked and violations of every rule, over all rows or for each value of `by`, which must
    follow from event_time.

    Two-level aggregation keyed by (upper ticker, event_time): the first level counts each key's
    rows and rule violations with partial aggregation on the map side, so a hot key costs one
    row per map task; the second sums them and counts rows beyond the first per key.
    """
    t, e, p, v = (F.col(c) for c in ("ticker", "event_time", "price", "volume"))
    per_key = bronze.groupBy(*by, F.upper(t).alias("_key_ticker"), e.alias("_key_time")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(t.isNull()).alias("ticker_not_null"),
        F.count_if(e.isNull()).alias("event_time_not_null"),
        F.count_if(p.isNull()).alias("price_not_null"),
        F.count_if(v.isNull()).alias("volume_not_null"),
        F.count_if(t.isNotNull() & ~valid_ticker(t)).alias("ticker_format"),
        F.count_if(p.isNotNull() & (p <= 0)).alias("price_positive"),
        F.count_if(v.isNotNull() & (v < 0)).alias("volume_non_negative"),
    )
    keyed = F.col("_key_ticker").isNotNull() & F.col("_key_time").isNotNull()
    return per_key.groupBy(*[c for c in per_key.columns if by and c == "trade_date"]).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("checked"),
        *[F.coalesce(F.sum(r), F.lit(0)).alias(r) for r in GATE_RULES[:-1]],
        F.coalesce(F.sum(F.when(keyed, F.col("_n") - 1).otherwise(0)), F.lit(0)).alias("key_unique"),
    )


def quality_gates(bronze: DataFrame) -> DataFrame:
    """Per rule: rows checked, violations and pass rate, every rule over all bronze rows."""
    totals = _gate_totals(bronze)
    long = totals.unpivot("checked", GATE_RULES, "rule", "violations")
    rate = F.when(F.col("checked") == 0, F.lit(1.0)).otherwise(
        1.0 - F.col("violations").cast("double") / F.col("checked").cast("double")
    )
    return long.select(
        "rule", F.col("checked").cast("bigint"), F.col("violations").cast("bigint"), rate.alias("pass_rate")
    )


def completeness(bronze: DataFrame, lines: DataFrame) -> DataFrame:
    """Per market-local date of bronze event times: rows, null rates of price and volume, and how
    many watchlist symbols had no row that date."""
    symbols = watchlist_symbols(lines).select("symbol")
    dated = bronze.where(F.col("event_time").isNotNull()).withColumn("trade_date", local_date(F.col("event_time")))
    daily = dated.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("price").isNull().cast("double")).alias("price_null_rate"),
        F.avg(F.col("volume").isNull().cast("double")).alias("volume_null_rate"),
    )
    seen = (
        dated.select("trade_date", clean_symbol(F.col("ticker")).alias("symbol"))
        .join(symbols, "symbol", "left_semi")
        .groupBy("trade_date")
        .agg(F.count_distinct("symbol").alias("_present"))
    )
    size = symbols.agg(F.count(F.lit(1)).alias("_universe")).scalar()
    out = daily.join(seen, "trade_date", "left").withColumn("_universe", size)
    return out.select(
        "trade_date",
        F.col("rows").cast("bigint"),
        "price_null_rate",
        "volume_null_rate",
        (F.col("_universe") - F.coalesce(F.col("_present"), F.lit(0))).cast("bigint").alias("missing_tickers"),
    )


def duplicate_rate(bronze: DataFrame) -> DataFrame:
    """Rows repeating an earlier (upper ticker, event_time), per market-local date and overall
    (the row with a null date)."""
    keyed = bronze.where(F.col("ticker").isNotNull() & F.col("event_time").isNotNull())
    per_key = keyed.groupBy(
        local_date(F.col("event_time")).alias("trade_date"), F.upper(F.col("ticker")), F.col("event_time")
    ).agg(F.count(F.lit(1)).alias("_n"))
    per_date = per_key.groupBy("trade_date").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_keys")
    )
    overall = per_date.agg(
        F.lit(None).cast("date").alias("trade_date"),
        F.sum("rows").alias("rows"),
        F.sum("distinct_keys").alias("distinct_keys"),
    ).where(F.col("rows").isNotNull())
    both = per_date.unionByName(overall)
    return both.select(
        "trade_date",
        F.col("rows").cast("bigint"),
        F.col("distinct_keys").cast("bigint"),
        (F.col("rows") - F.col("distinct_keys")).cast("bigint").alias("duplicate_rows"),
        ((F.col("rows") - F.col("distinct_keys")) / F.col("rows")).cast("double").alias("duplicate_rate"),
    )


def throughput(layers: dict[str, DataFrame]) -> DataFrame:
    """Rows landed per UTC minute of ingest time in each layer; rows without ingest time are left out."""
    parts = [
        df.where(F.col("ingest_time").isNotNull())
        .groupBy(F.date_trunc("minute", F.col("ingest_time")).alias("minute"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(F.lit(name).alias("layer"), "minute", "rows")
        for name, df in layers.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrival_rate(bronze: DataFrame, grace_minutes: float = 1) -> DataFrame:
    """Per market-local date: rows ingested after their event minute plus the grace had ended."""
    rows = bronze.where(F.col("event_time").isNotNull() & F.col("ingest_time").isNotNull())
    minute_end = F.unix_micros(F.date_trunc("minute", F.col("event_time"))) + MICROS_PER_MINUTE
    late = F.unix_micros(F.col("ingest_time")) > minute_end + F.lit(int(grace_minutes * MICROS_PER_MINUTE))
    daily = rows.groupBy(local_date(F.col("event_time")).alias("trade_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows")
    )
    return daily.select(
        "trade_date",
        F.col("rows").cast("bigint"),
        F.col("late_rows").cast("bigint"),
        (F.col("late_rows") / F.col("rows")).cast("double").alias("late_rate"),
    )


# Freshness target: the 95th-percentile ingest lag during trading hours, in seconds.
FRESHNESS_TARGET_SECONDS = 120
FRESHNESS_PERCENTILE = 0.95


def trading_lags(staging: DataFrame, holidays: DataFrame) -> DataFrame:
    """Ingest lag in seconds of staging rows polled while the market traded, with their date."""
    rows = staging.where(F.col("ingest_time").isNotNull()).select("time", "ingest_time")
    trading = market_status(rows, "time", holidays).where(F.col("status") == "trading")
    return trading.select(
        local_date(F.col("time")).alias("trade_date"),
        seconds_between(F.col("time"), F.col("ingest_time")).alias("lag"),
    )


def freshness_slo(lags: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Daily 95th-percentile lag against the target.

    Exact mode interpolates linearly between the closest ranks, via a histogram of one-second
    buckets so no date is ever held in one task (see `quantiles.exact_percentile`); approximate
    mode uses a mergeable quantile sketch whose rank error is at most rows / accuracy.
    """
    if approximate:
        p95 = F.percentile_approx(F.col("lag"), FRESHNESS_PERCENTILE, accuracy)
        daily = lags.groupBy("trade_date").agg(F.count(F.lit(1)).alias("rows"), p95.cast("double").alias("p95"))
    else:
        daily = exact_percentile(lags, "trade_date", "lag", FRESHNESS_PERCENTILE, width=1.0, out="p95")
    return daily.select(
        "trade_date",
        F.col("rows").cast("bigint"),
        F.col("p95").alias("p95_lag_seconds"),
        (F.col("p95") <= FRESHNESS_TARGET_SECONDS).alias("met"),
    )


def orphan_facts(bars: DataFrame, dim_ticker: DataFrame) -> DataFrame:
    """Share of bars with no current ticker row or outside the seeded date dimension."""
    codes = dim_ticker.where(F.col("is_current")).select(F.col("ticker_code").alias("_code")).distinct()
    dates = F.broadcast(seed_dim_date(bars.sparkSession).select(F.col("date_sk").alias("_date_sk")))
    flagged = (
        bars.select("ticker", "date_sk")
        .join(codes, F.col("ticker") == F.col("_code"), "left")
        .join(dates, F.col("date_sk") == F.col("_date_sk"), "left")
    )
    ticker_orphan = F.col("_code").isNull()
    date_orphan = F.col("_date_sk").isNull()
    agg = flagged.agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_if(ticker_orphan).alias("ticker_orphans"),
        F.count_if(date_orphan).alias("date_orphans"),
        F.count_if(ticker_orphan | date_orphan).alias("_either"),
    )
    return agg.select(
        F.col("facts").cast("bigint"),
        F.col("ticker_orphans").cast("bigint"),
        F.col("date_orphans").cast("bigint"),
        F.when(F.col("facts") == 0, F.lit(0.0))
        .otherwise(F.col("_either") / F.col("facts"))
        .cast("double")
        .alias("orphan_rate"),
    )


def reconcile_layers(staging: DataFrame, silver: DataFrame, watermark) -> DataFrame:
    """Keys up to the watermark that are missing from a side or differ in price or volume.

    Staging keeps one row per (ticker, time): the latest ingest (null lowest), then higher price,
    then higher volume.  One full outer join on the key; only disagreeing keys are returned.
    """
    wm = F.lit(watermark) if not hasattr(watermark, "_jc") else watermark
    stage = keep_first(
        staging.where(F.col("time") <= wm),
        ["ticker", "time"],
        [F.col("ingest_time").desc_nulls_last(), F.col("price").desc_nulls_last(), F.col("volume").desc_nulls_last()],
    ).select(
        F.col("ticker").alias("_st"), F.col("time").alias("_stime"), F.col("price").alias("staging_price"),
        F.col("volume").alias("staging_volume"), F.lit(True).alias("_in_staging"),
    )
    silv = silver.where(F.col("event_time") <= wm).select(
        F.col("ticker").alias("_vt"), F.col("event_time").alias("_vtime"), F.col("price").alias("silver_price"),
        F.col("volume").alias("silver_volume"), F.lit(True).alias("_in_silver"),
    )
    joined = stage.join(silv, (F.col("_st") == F.col("_vt")) & (F.col("_stime") == F.col("_vtime")), "full_outer")
    issue = (
        F.when(F.col("_in_silver").isNull(), F.lit("missing_in_silver"))
        .when(F.col("_in_staging").isNull(), F.lit("missing_in_staging"))
        .when(~F.col("staging_price").eqNullSafe(F.col("silver_price")), F.lit("price_differs"))
        .when(~F.col("staging_volume").eqNullSafe(F.col("silver_volume")), F.lit("volume_differs"))
    )
    return joined.select(
        F.coalesce(F.col("_st"), F.col("_vt")).alias("ticker"),
        F.coalesce(F.col("_stime"), F.col("_vtime")).alias("event_time"),
        issue.alias("issue"),
        "staging_price",
        "silver_price",
        "staging_volume",
        "silver_volume",
    ).where(F.col("issue").isNotNull())


def layer_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """Row count of each layer, one row per layer."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(n).alias("layer"), "rows") for n, df in layers.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Warehouse freshness target: the 95th-percentile delay from staging to the warehouse, in seconds.
WAREHOUSE_TARGET_SECONDS = 300


def loading_lags(staging: DataFrame, runs: DataFrame, holidays: DataFrame, state_key: str) -> DataFrame:
    """For staging rows polled while the market traded: their market-local date, and the seconds from
    their arrival until the first load that covers them had finished; null while none has.  A load
    covers every row that arrived up to its watermark."""
    rows = staging.where(F.col("ingest_time").isNotNull()).select("time", "ingest_time")
    trading = market_status(rows, "time", holidays).where(F.col("status") == "trading")
    arrived = trading.select(local_date(F.col("time")).alias("trade_date"), "ingest_time")
    done = runs.where((F.col("state_key") == state_key) & (F.col("status") == "ok") & F.col("finished_at").isNotNull() & F.col("watermark").isNotNull())
    loaded = earliest_covering(arrived, "ingest_time", done, "watermark", "finished_at", "loaded_at")
    return loaded.select("trade_date", seconds_between(F.col("ingest_time"), F.col("loaded_at")).alias("lag"))


def warehouse_freshness_slo(lags: DataFrame) -> DataFrame:
    """Per date: rows loaded and still pending, and the exact 95th-percentile lag against the target.
    `lags` is read several times; pass a written table."""
    counts = lags.groupBy("trade_date").agg(F.count("lag").alias("loaded_rows"), F.count_if(F.col("lag").isNull()).alias("pending_rows"))
    p95 = exact_percentile(lags, "trade_date", "lag", FRESHNESS_PERCENTILE, width=1.0, out="p95_lag_seconds").drop("rows")
    met = (F.col("p95_lag_seconds") <= WAREHOUSE_TARGET_SECONDS).alias("met")
    return counts.join(p95, "trade_date", "left").select("trade_date", "loaded_rows", "pending_rows", "p95_lag_seconds", met)


def slo_scorecard(staging_freshness: DataFrame, warehouse_freshness: DataFrame, runs: DataFrame, bronze: DataFrame, state_key: str) -> DataFrame:
    """One row per objective and market-local date: its value, its target and whether it was met.

    Freshness is the daily 95th-percentile lag in seconds, load success the share of load runs that
    ended well, and quality the share of all checks of the quality gates that bronze rows passed.
    """
    ended_well = (F.col("status") == "ok").cast("double")
    success = runs.where(F.col("state_key") == state_key).groupBy(local_date(F.col("started_at")).alias("trade_date")).agg(F.avg(ended_well).alias("value"))
    gates = _gate_totals(bronze.where(F.col("event_time").isNotNull()), local_date(F.col("event_time")).alias("trade_date"))
    violations = sum((F.col(rule) for rule in GATE_RULES), F.lit(0)).cast("double")
    quality = gates.select("trade_date", (1 - violations / (F.col("checked") * len(GATE_RULES))).alias("value"))
    value = F.col("value")
    parts = [
        (staging_freshness.withColumnRenamed("p95_lag_seconds", "value"), "staging_freshness", FRESHNESS_TARGET_SECONDS, value <= FRESHNESS_TARGET_SECONDS),
        (warehouse_freshness.withColumnRenamed("p95_lag_seconds", "value"), "warehouse_freshness", WAREHOUSE_TARGET_SECONDS, value <= WAREHOUSE_TARGET_SECONDS),
        (success, "load_success", 0.99, value >= 0.99),
        (quality, "quality_checks", 0.999, value >= 0.999),
    ]
    rows = [
        df.select("trade_date", F.lit(name).alias("objective"), value.cast("double").alias("value"), F.lit(float(target)).alias("target"), F.coalesce(met, F.lit(False)).alias("met"))
        for df, name, target, met in parts
    ]
    return reduce(DataFrame.unionByName, rows)
