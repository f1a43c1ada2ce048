"""Ticker and date dimensions: adding new tickers, seeding dates and type-2 listing history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.expressions import ts_lit
from quotelake.schemas import DIM_TICKER_COLUMNS

# The date dimension covers these calendar days.
DIM_DATE_START = "2020-01-01"
DIM_DATE_END = "2035-12-31"

SCD2_TRACKED = ["exchange", "sector", "industry"]
ATTRIBUTES = ["company_name", "exchange", "sector", "industry"]


def _max_sk(dim: DataFrame):
    """The largest surrogate key (0 for an empty dimension) as a scalar subquery."""
    return dim.agg(F.coalesce(F.max("ticker_sk"), F.lit(0)).cast("bigint").alias("_max_sk")).scalar()


def new_tickers(dim: DataFrame, silver: DataFrame, since: str | None = None) -> DataFrame:
    """Distinct silver tickers without a current dimension row (only closed rows count as missing), with
    the smallest value of the column `since`, if given."""
    current = dim.where(F.col("is_current")).select(F.col("ticker_code").alias("_code"))
    codes = silver.groupBy("ticker").agg(F.min(since).alias(since)) if since else silver.select("ticker").distinct()
    return codes.join(current, codes["ticker"] == current["_code"], "left_anti")


def merge_dim_ticker(dim: DataFrame, silver: DataFrame, as_of, since: str | None = None) -> DataFrame:
    """Add one current row per silver ticker that has none; existing rows are never updated.

    New keys continue from the largest existing key in ascending ticker order, so a rerun adds
    nothing and keys do not depend on partitioning.  The numbering window runs over new tickers
    only - at most the number of listed symbols - never over ticks.

    With `since`, a column of `silver` that numbers successive loads from 1, keys are given load by load,
    and the result has that column: 0 for the rows of `dim`.
    """
    keep = [since] if since else []
    fresh = new_tickers(dim, silver, since).withColumn("_max_sk", _max_sk(dim))
    numbered = fresh.withColumn("_rank", F.row_number().over(Window.orderBy(*keep, "ticker")))
    added = numbered.select(
        (F.col("_max_sk") + F.col("_rank")).cast("bigint").alias("ticker_sk"),
        F.col("ticker").alias("ticker_code"),
        *[F.lit(None).cast("string").alias(c) for c in ATTRIBUTES],
        F.lit(True).alias("is_active"),
        ts_lit(as_of).alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
        *keep,
    )
    return dim.select(*DIM_TICKER_COLUMNS, *[F.lit(0).alias(c) for c in keep]).unionByName(added)


def seed_dim_date(spark: SparkSession, start: str = DIM_DATE_START, end: str = DIM_DATE_END) -> DataFrame:
    """One row per day: yyyyMMdd key, year, quarter, month, day, ISO weekday (Monday 1) and weekend
    flag.  Its size is fixed by the range, so it may always be broadcast."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("calendar_date")
    )
    d = F.col("calendar_date")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_sk"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        (F.weekday(d) + 1).alias("day_of_week"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    )


def add_missing_dates(existing: DataFrame, seeded: DataFrame) -> DataFrame:
    """Insert only the seeded days whose key is not in the table yet."""
    return existing.unionByName(seeded.join(existing.select("date_sk"), "date_sk", "left_anti"))


def scd2_dim_ticker(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply listing changes as type-2 history.

    Per ticker, changes apply in effective-time order.  A change opens a new version when the
    ticker has a current row that started before it and exchange, sector or industry differ
    null-safely from the version in force; company name alone never does.  Of two changes at the
    same instant, the second finds no version that started before it.
    """
    current = dim.where(F.col("is_current")).select(
        F.col("ticker_code").alias("_code"),
        F.col("ticker_sk").alias("_cur_sk"),
        F.col("valid_from").alias("_cur_from"),
        F.col("is_active").alias("_cur_active"),
        *[F.col(c).alias(f"_cur_{c}") for c in SCD2_TRACKED],
    )
    normalised = changes.select(
        F.upper(F.trim(F.col("ticker_code"))).alias("_code"), *ATTRIBUTES, "effective_at"
    ).distinct()
    eligible = normalised.join(current, "_code").where(F.col("effective_at") > F.col("_cur_from"))
    # Replay each ticker's few changes in order, starting from its current row: a change opens a
    # version if it is later than the version in force and differs from it.
    fields = ["effective_at", *ATTRIBUTES]
    in_force = F.struct(F.col("_cur_from").alias("effective_at"), *[F.col(c if c == "company_name" else f"_cur_{c}").alias(c) for c in ATTRIBUTES])

    def replay(versions, change):
        last = F.element_at(versions, -1)
        differs = F.lit(False)
        for c in SCD2_TRACKED:
            differs = differs | ~change[c].eqNullSafe(last[c])
        opens = (change["effective_at"] > last["effective_at"]) & differs
        return F.when(opens, F.concat(versions, F.array(change))).otherwise(versions)

    per_ticker = eligible.groupBy("_code", "_cur_sk", "_cur_active").agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias("_changes"), F.first(in_force).alias("_start")
    )
    versions = F.aggregate("_changes", F.array("_start"), replay)
    applied = per_ticker.select(
        "_code", "_cur_sk", "_cur_active", F.explode(F.slice(versions, 2, F.size("_changes"))).alias("_v")
    ).select("_code", "_cur_sk", "_cur_active", "_v.*")

    w_next = Window.partitionBy("_code").orderBy("effective_at")
    opened = (
        applied.withColumn("_next_at", F.lead("effective_at").over(w_next))
        .withColumn("_rank", F.row_number().over(Window.orderBy("effective_at", "_code")))
        .withColumn("_max_sk", _max_sk(dim))
    )
    new_rows = opened.select(
        (F.col("_max_sk") + F.col("_rank")).cast("bigint").alias("ticker_sk"),
        F.col("_code").alias("ticker_code"),
        *ATTRIBUTES,
        F.col("_cur_active").alias("is_active"),
        F.col("effective_at").alias("valid_from"),
        F.col("_next_at").alias("valid_to"),
        F.col("_next_at").isNull().alias("is_current"),
    )
    first_change = applied.groupBy(F.col("_cur_sk").alias("_sk")).agg(F.min("effective_at").alias("_closed_at"))
    old = dim.join(first_change, dim["ticker_sk"] == first_change["_sk"], "left")
    closed = old.select(
        "ticker_sk",
        "ticker_code",
        *ATTRIBUTES,
        "is_active",
        "valid_from",
        F.coalesce(F.col("_closed_at"), F.col("valid_to")).alias("valid_to"),
        F.when(F.col("_closed_at").isNotNull(), F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    return closed.unionByName(new_rows)


def with_version_key(bars: DataFrame, dim: DataFrame) -> DataFrame:
    """Bars with the `ticker_sk` of the listing in force at their minute: of several the one that began
    last, then the greatest key.  A bar that none covers takes its ticker's first listing.

    Each ticker's few versions travel as one list, so no bar is doubled or lost."""
    version = F.struct("valid_from", "ticker_sk", "valid_to")
    listed = dim.groupBy(F.col("ticker_code").alias("ticker")).agg(F.array_sort(F.collect_list(version)).alias("_versions"))

    def covers(v):
        return (v["valid_from"] <= F.col("bucket_minute")) & (v["valid_to"].isNull() | (v["valid_to"] > F.col("bucket_minute")))

    covering = F.filter("_versions", covers)
    chosen = F.coalesce(F.try_element_at(covering, F.lit(-1)), F.try_element_at("_versions", F.lit(1)))
    return bars.join(listed, "ticker", "left").withColumn("ticker_sk", chosen["ticker_sk"]).drop("_versions")


def date_dimension_bounds() -> tuple[int, int]:
    """First and last key of the seeded date dimension."""
    fmt = "%Y%m%d"
    return (
        int(dt.date.fromisoformat(DIM_DATE_START).strftime(fmt)),
        int(dt.date.fromisoformat(DIM_DATE_END).strftime(fmt)),
    )
