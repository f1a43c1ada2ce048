"""Exact percentiles per group without holding a whole group in one task.

Spark's `percentile` keeps every distinct value of a group in one aggregation buffer, so a busy
group (a whole trading day of lags) lands in one task.  Here the work is split in two passes:

1. a histogram of values per (group, bucket of fixed width) - a hash aggregate with map-side
   combining - locates the buckets that hold the two ranks around the percentile position;
2. only the values inside those buckets are counted per distinct value, which is bounded by the
   bucket width over the value resolution (at most a million microseconds in a one-second
   bucket), never by the size of the group.

The result equals linear interpolation between the closest ranks at position p x (n - 1),
counted from 0 in ascending order - the definition Spark's `percentile` uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _holds(start: str, count: str, rank: str):
    """The run of `count` values starting at rank `start` contains rank `rank`."""
    return (F.col(start) <= F.col(rank)) & (F.col(rank) < F.col(start) + F.col(count))


def exact_percentile(df: DataFrame, group: str, value: str, p: float, width: float = 1.0, out: str = "percentile") -> DataFrame:
    """One row per group: `rows` and the exact `p` percentile of `value` (nulls ignored)."""
    values = df.where(F.col(value).isNotNull()).select(
        F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")
    ).withColumn("_b", F.floor(F.col("_v") / F.lit(width)))

    hist = values.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_n"))
    by_bucket = Window.partitionBy("_g").orderBy("_b")
    hist = hist.withColumn("_before", F.sum("_n").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1))).withColumn(
        "_before", F.coalesce(F.col("_before"), F.lit(0))
    ).withColumn("_total", F.sum("_n").over(Window.partitionBy("_g")))

    pos = F.lit(p) * (F.col("_total") - 1)
    ranks = hist.select(
        "_g", "_b", "_n", "_before", "_total",
        F.floor(pos).alias("_lo"), F.ceil(pos).alias("_hi"), (pos - F.floor(pos)).alias("_frac"),
    )
    targets = ranks.where(_holds("_before", "_n", "_lo") | _holds("_before", "_n", "_hi")).select("_g", "_b", "_before", "_lo", "_hi", "_frac", "_total")

    # Targets hold at most two rows per group, so they are broadcast to pick the bucket values.
    picked = values.join(F.broadcast(targets), ["_g", "_b"]).groupBy("_g", "_b", "_before", "_lo", "_hi", "_frac", "_total", "_v").agg(
        F.count(F.lit(1)).alias("_c")
    )
    within = Window.partitionBy("_g", "_b").orderBy("_v")
    placed = picked.withColumn(
        "_start", F.col("_before") + F.coalesce(F.sum("_c").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    result = placed.groupBy("_g").agg(
        F.max(F.when(_holds("_start", "_c", "_lo"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(_holds("_start", "_c", "_hi"), F.col("_v"))).alias("_vhi"),
        F.first("_frac").alias("_frac"),
        F.first("_total").alias("rows"),
    )
    return result.select(
        F.col("_g").alias(group),
        F.col("rows").cast("bigint"),
        (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias(out),
    )
