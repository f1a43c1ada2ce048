"""Comparisons between sources: providers with each other, staging with the warehouse, and prices with
what providers delivered; and what users saw of a bar before it was corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.calendar import local_date
from quotelake.operators.bars import ohlcv_bars
from quotelake.operators.silver import SILVER_KEY, valid_bronze, version_order
from quotelake.operators.windows import earliest_covering, keep_first, latest_within
from quotelake.schemas import PROVIDER_CHANGE_ALIASES, PROVIDER_PRICE_ALIASES, PROVIDER_VOLUME_ALIASES

MATCH_MINUTES = 15
MEASURES = ["open_price", "high_price", "low_price", "close_price", "volume", "turnover", "source_rows"]


def provider_report(calls: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per provider and market-local date: calls made, answered and refused for their rate, and rows
    delivered, with those that lack a change, a usable price or a volume.

    A row belongs to the call answered for its ticker at its fetch time, of several to the one with the
    smallest id; rows without a call have no provider."""
    price = F.coalesce(*PROVIDER_PRICE_ALIASES)
    flags = {
        "missing_change": F.coalesce(*PROVIDER_CHANGE_ALIASES).isNull(),
        "bad_price": price.isNull() | F.isnan(price) | (price <= 0),
        "missing_volume": F.coalesce(*PROVIDER_VOLUME_ALIASES).isNull(),
    }
    callers = calls.groupBy("ticker", F.col("answered_at").alias("fetched_at")).agg(F.min_by("provider", "call_id").alias("provider"))
    delivered = quotes.select("ticker", "fetched_at", *[c.alias(name) for name, c in flags.items()]).join(callers, ["ticker", "fetched_at"], "left")
    made = calls.select("provider", local_date(F.col("called_at")).alias("trade_date"), "outcome", F.lit(True).alias("is_call"))
    rows = delivered.select("provider", local_date(F.col("fetched_at")).alias("trade_date"), *flags, F.lit(False).alias("is_call"))
    return (
        made.unionByName(rows, allowMissingColumns=True)
        .groupBy("provider", "trade_date")
        .agg(
            F.count_if("is_call").alias("calls"),
            F.count_if(F.col("outcome") == "ok").alias("answered"),
            F.count_if(F.col("outcome") == "rate_limited").alias("rate_limited"),
            F.count_if(~F.col("is_call")).alias("rows"),
            *[F.count_if(name).alias(name) for name in flags],
        )
    )


def cutover_check(staging: DataFrame, bars: DataFrame) -> DataFrame:
    """Each ticker's daily close, volume and number of ticks by staging and by the warehouse's bars, and
    whether close and volume agree.  A side without the ticker on that date has nulls."""
    last = F.max_by("price", F.struct("time", "ingest_time", "price"))
    old = staging.groupBy("ticker", local_date(F.col("time")).alias("trade_date")).agg(
        last.alias("old_close"), F.sum("volume").alias("old_volume"), F.count("*").alias("old_ticks")
    )
    ticks = bars.groupBy("ticker", local_date(F.col("bucket_minute")).alias("trade_date")).agg(
        F.max_by("close_price", "bucket_minute").alias("new_close"), F.sum("volume").alias("new_volume"), F.sum("source_rows").alias("new_ticks")
    )
    agrees = (F.col("old_close") == F.col("new_close")) & (F.col("old_volume") == F.col("new_volume"))
    return old.join(ticks, ["ticker", "trade_date"], "full").select(
        "ticker", "trade_date", "old_close", "new_close", "old_volume", "new_volume", "old_ticks", "new_ticks",
        F.coalesce(agrees, F.lit(False)).alias("agrees"),
    )


def with_provider_price(silver: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each silver quote with the price its ticker's provider last delivered in the 15 minutes up to it, the
    highest of several at that instant, and its deviation from that price.  Prices that are missing, not
    finite or not above 0 don't count."""
    price = F.coalesce(*PROVIDER_PRICE_ALIASES).try_cast("decimal(30,4)")
    delivered = quotes.select("ticker", "fetched_at", price.alias("provider_price")).where("provider_price > 0")
    matched = latest_within(
        silver.select("ticker", "event_time", "price"), "event_time", delivered, "fetched_at", "provider_price", "ticker", MATCH_MINUTES
    )
    off = F.abs(F.col("price") - F.col("provider_price"))
    return matched.select(
        "*",
        (off.cast("double") / F.col("provider_price").cast("double")).alias("deviation"),
        F.coalesce(off * 20 > F.col("provider_price"), F.lit(False)).alias("is_wrong"),
    )


def price_accuracy(compared: DataFrame) -> DataFrame:
    """Per ticker and market-local date: quotes, those compared with a provider's price, those more than
    5 % away from it, and the greatest deviation."""
    return compared.groupBy("ticker", local_date(F.col("event_time")).alias("trade_date")).agg(
        F.count("*").alias("quotes"),
        F.count("provider_price").alias("compared"),
        F.count_if("is_wrong").alias("wrong"),
        F.max("deviation").alias("max_deviation"),
    )


def published_rows(bronze: DataFrame, runs: DataFrame, state_key: str) -> DataFrame:
    """Valid bronze rows with `published_at`, the end of the first finished load that covers their arrival.
    Rows without one are left out."""
    finished = runs.where((F.col("state_key") == state_key) & (F.col("status") == "ok")).where("finished_at is not null and watermark is not null")
    rows = valid_bronze(bronze).where("ingest_time is not null")
    return earliest_covering(rows, "ingest_time", finished, "watermark", "finished_at", "published_at").where("published_at is not null")


def bar_revisions(published: DataFrame, as_of) -> DataFrame:
    """Bars that changed after they were first published: what they showed at first and last, how often
    they changed and when.  `published` is read twice.

    Only minutes with rows from several loads can have changed.  Their bars are built anew for each of
    those loads, from the rows published until then."""
    bar = ["ticker", "bucket_minute"]
    rows = published.withColumn("bucket_minute", F.date_trunc("minute", "event_time"))
    moments = rows.groupBy(*bar).agg(F.collect_set("published_at").alias("moments")).where(F.size("moments") > 1)
    later = F.filter("moments", lambda moment: moment >= F.col("published_at"))
    seen = rows.join(moments, bar).withColumn("moment", F.explode(later))
    ticks = keep_first(seen, ["moment", *SILVER_KEY], version_order(as_of))
    versions = ohlcv_bars(ticks, "moment")
    in_order = Window.partitionBy(*bar).orderBy("moment")
    shown = versions.withColumn("before", F.lag(F.struct(*MEASURES)).over(in_order))
    revised = F.when(F.col("before").isNotNull() & ~F.struct(*MEASURES).eqNullSafe(F.col("before")), F.col("moment"))
    return (
        shown.withColumn("revised_at", revised)
        .groupBy(*bar)
        .agg(
            F.min("moment").alias("first_published_at"),
            F.min_by("close_price", "moment").alias("first_close"),
            F.min_by("volume", "moment").alias("first_volume"),
            F.count("revised_at").alias("revisions"),
            F.max("revised_at").alias("last_revised_at"),
            F.max_by("close_price", "moment").alias("last_close"),
            F.max_by("volume", "moment").alias("last_volume"),
        )
        .where("revisions > 0")
    )


def changed_bars(before: DataFrame, after: DataFrame) -> DataFrame:
    """Bars of `before` that are gone or differ in `after` in any measure, or are new there."""
    sides = [side.select("ticker", "bucket_minute", F.struct(*MEASURES).alias(name)) for side, name in ((before, "old"), (after, "new"))]
    return sides[0].join(sides[1], ["ticker", "bucket_minute"], "full").where(~F.col("old").eqNullSafe(F.col("new")))
