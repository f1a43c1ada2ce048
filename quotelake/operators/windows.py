"""Window patterns that stay distributed when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key, the first by `order` (planned as a map-side and final WindowGroupLimit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def keep_top(df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str | None = None) -> DataFrame:
    """Up to `n` rows per key by `order`.  The map side keeps only each key's first `n` rows, so
    the shuffle carries at most n rows per key and map task, however hot the key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rn"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def lag_across_chunks(
    df: DataFrame,
    key: str,
    chunk: str,
    order: list[Column],
    value: str,
    out: str,
) -> DataFrame:
    """`lag(value)` over each `key` ordered by `order`, computed without a one-task-per-key window.

    Rows are windowed per (key, chunk) - a chunk is typically a trading date - so a key with a
    third of all rows still spreads over many tasks.  The first row of a chunk takes the last
    value of the key's nearest earlier chunk, found in a per-(key, chunk) summary whose size is
    keys x chunks, not rows.  `order` must begin with a column that is monotone in `chunk`.
    """
    w = Window.partitionBy(key, chunk).orderBy(*order)
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    inner = (
        df.withColumn(out, F.lag(value).over(w))
        .withColumn("_first_in_chunk", F.row_number().over(w) == 1)
        .withColumn("_chunk_last", F.last(value).over(w_all))
    )
    summary = inner.groupBy(key, chunk).agg(F.first("_chunk_last").alias("_chunk_last_value"))
    prev_chunk = summary.select(
        F.col(key).alias("_k"),
        F.col(chunk).alias("_c"),
        F.lag("_chunk_last_value").over(Window.partitionBy(key).orderBy(chunk)).alias("_prev_chunk_last"),
    )
    joined = inner.join(prev_chunk, (inner[key] == prev_chunk["_k"]) & (inner[chunk] == prev_chunk["_c"]), "left")
    return joined.withColumn(
        out, F.when(F.col("_first_in_chunk"), F.col("_prev_chunk_last")).otherwise(F.col(out))
    ).drop("_k", "_c", "_prev_chunk_last", "_first_in_chunk", "_chunk_last")


def earliest_covering(rows: DataFrame, at: str, marks: DataFrame, mark: str, value: str, out: str) -> DataFrame:
    """For each row of `rows`, the smallest `value` among `marks` whose `mark` is at or after the row's `at`;
    null if there is none.

    Both sides are sorted together within each minute, where a running minimum answers for marks of that
    minute.  A summary with one row per minute answers for all later ones, so no row meets every mark.
    """
    own = rows.withColumns({"_at": F.col(at), "_value": F.lit(None).cast(marks.schema[value].dataType), "_is_row": F.lit(True)})
    other = marks.select(F.col(mark).alias("_at"), F.col(value).alias("_value"), F.lit(False).alias("_is_row"))
    both = own.unionByName(other, allowMissingColumns=True).withColumn("_minute", F.date_trunc("minute", "_at"))
    after = Window.orderBy(F.desc("_minute")).rowsBetween(Window.unboundedPreceding, -1)
    later = both.groupBy("_minute").agg(F.min("_value").alias("_least")).select("_minute", F.min("_least").over(after).alias("_later"))
    # The default frame takes in marks of the same instant.
    within = F.min("_value").over(Window.partitionBy("_minute").orderBy(F.desc("_at")))
    placed = both.withColumn("_within", within).where("_is_row").join(later, "_minute")
    return placed.select(*rows.columns, F.least("_within", "_later").alias(out))


def latest_within(rows: DataFrame, at: str, marks: DataFrame, mark: str, value: str, key: str, minutes: int) -> DataFrame:
    """Each row of `rows` with the `value` of the latest of `marks` with the same `key` that is at most
    `minutes` older than the row's `at`, the greatest of several at that instant; null if there is none.

    Time is cut into spans of that length.  The mark looked for lies in the row's own span or is the last
    of the span before, so each span is a window of its own, with that one mark added.
    """
    length = minutes * 60
    span = F.floor(F.unix_seconds("_at") / length)
    other = marks.select(key, F.col(mark).alias("_at"), F.struct(F.col(mark).alias("at"), F.col(value).alias("value")).alias("_mark")).withColumn("_span", span)
    carried = other.groupBy(key, (F.col("_span") + 1).alias("_span")).agg(F.max("_mark").alias("_mark")).withColumn("_at", F.col("_mark.at"))
    own = rows.withColumn("_at", F.col(at)).withColumn("_span", span).withColumn("_is_row", F.lit(True))
    both = own.unionByName(other, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    # The default frame takes in marks of the same instant.
    latest = both.withColumn("_latest", F.max("_mark").over(Window.partitionBy(key, "_span").orderBy("_at"))).where("_is_row")
    recent = F.unix_micros("_at") - F.unix_micros("_latest.at") <= length * 1_000_000
    return latest.select(*rows.columns, F.when(recent, F.col("_latest.value")).alias(value))
