"""The skew-safe window forms equal the plain one-window-per-key forms they replace."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelake.operators.quantiles import exact_percentile
from quotelake.operators.series import moving_averages
from quotelake.operators.windows import lag_across_chunks
from tests.compare import assert_frames_match


@pytest.fixture(scope="module")
def ticks(spark):
    """Random ticks: one hot symbol with most rows, sparse symbols, repeated times, gaps of days."""
    rng = random.Random(7)
    start = dt.datetime(2024, 1, 1, 2, 0)
    rows = []
    for symbol, count in (("HOT", 3000), ("AAA", 40), ("BBB", 3), ("CCC", 1)):
        t = start
        for _ in range(count):
            t += dt.timedelta(seconds=rng.choice([0, 1, 7, 65, 3600, 86400 * 2]))
            rows.append((symbol, t, float(rng.randint(1, 500)) * 10))
    return spark.createDataFrame(rows, "symbol string, datetime timestamp, close double").cache()


@pytest.mark.parametrize("chunk", ["minute", "hour", "day"])
def test_chunked_moving_averages_equal_one_window(ticks, chunk):
    distinct_times = ticks.dropDuplicates(["symbol", "datetime"])
    w = Window.partitionBy("symbol").orderBy("datetime")
    plain = distinct_times.select(
        "symbol", "datetime", "close",
        F.avg("close").over(w.rowsBetween(-4, 0)).alias("ma5"),
        F.avg("close").over(w.rowsBetween(-19, 0)).alias("ma20"),
    )
    chunked = moving_averages(distinct_times, (5, 20), chunk=chunk)
    assert_frames_match(chunked.toPandas(), plain.toPandas(), abs_tol=1e-6)


@pytest.mark.parametrize("chunk", ["hour", "day"])
def test_lag_across_chunks_equals_plain_lag(ticks, chunk):
    rows = ticks.dropDuplicates(["symbol", "datetime"]).withColumn("_chunk", F.date_trunc(chunk, "datetime"))
    plain = rows.withColumn("prev", F.lag("close").over(Window.partitionBy("symbol").orderBy("datetime")))
    split = lag_across_chunks(rows, "symbol", "_chunk", [F.col("datetime")], "close", "prev")
    cols = ["symbol", "datetime", "close", "prev"]
    assert_frames_match(split.select(*cols).toPandas(), plain.select(*cols).toPandas())


def test_exact_percentile_equals_spark_percentile(spark):
    rng = random.Random(3)
    rows = []
    for group, count in (("a", 5000), ("b", 7), ("c", 1), ("d", 400)):
        for _ in range(count):
            rows.append((group, rng.choice([rng.uniform(-30, 300), 12.5, 12.5, round(rng.uniform(0, 3), 6)])))
    df = spark.createDataFrame(rows, "g string, v double")
    for p in (0.0, 0.5, 0.95, 0.99, 1.0):
        got = exact_percentile(df, "g", "v", p, width=1.0).orderBy("g").toPandas()
        want = df.groupBy("g").agg(F.count(F.lit(1)).alias("rows"), F.percentile("v", p).alias("percentile")).orderBy("g").toPandas()
        assert_frames_match(got, want, ordered=True, abs_tol=1e-9)
