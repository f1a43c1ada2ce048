"""Sinks: the staging table, clustered rewrites and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.calendar import local_date, local_time
from quotelake.operators.series import RECENT_TICK_COLUMNS

# JDBC append settings for a relational staging table.
JDBC_PARTITIONS = 8
JDBC_BATCH_SIZE = 10000


def write_staging_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a relational staging table in bounded parallel batches.  Raises on error,
    so a streaming caller retries the batch instead of losing it."""
    (
        df.coalesce(JDBC_PARTITIONS)
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", JDBC_BATCH_SIZE)
        .options(**(properties or {}))
        .mode("append")
        .save()
    )


def write_clustered(df: DataFrame, path: str, time_col: str, key_col: str, date_col: str = "trade_date") -> None:
    """Lay a table out by market-local date, then key and time inside each date.

    Date partitions let time-range reads skip whole folders; sorting by key and time within a
    date gives tight Parquet min/max statistics, so single-ticker reads skip row groups.
    `repartitionByRange` splits a busy date over several files instead of one task.
    """
    dated = df.withColumn(date_col, local_date(F.col(time_col)))
    (
        dated.repartitionByRange(date_col, key_col, time_col)
        .sortWithinPartitions(date_col, key_col, time_col)
        .write.mode("overwrite")
        .partitionBy(date_col)
        .parquet(path)
    )


def export_ticks_csv(ticks: DataFrame, path: str) -> DataFrame:
    """Write recent ticks as CSV with a header, newest first per ticker; times as market-local
    'yyyy-MM-dd HH:mm:ss', decimals as plain text, prices unscaled, nulls as empty fields.
    Returns the written files read back as text."""
    ordered = ticks.repartition("ticker").sortWithinPartitions("ticker", F.col("time").desc())
    text = ordered.select(
        "ticker",
        F.date_format(local_time(F.col("time")), "yyyy-MM-dd HH:mm:ss").alias("time"),
        *[F.col(c).cast("string").alias(c) for c in RECENT_TICK_COLUMNS[2:]],
    )
    text.write.mode("overwrite").option("header", True).csv(path)
    schema = ", ".join(f"{c} string" for c in RECENT_TICK_COLUMNS)
    return ticks.sparkSession.read.schema(schema).option("header", True).csv(path)


def append_new(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose `keys` the table at `path` lacks, so that writing again adds nothing."""
    spark = df.sparkSession
    df.limit(0).write.mode("append").parquet(path)
    known = spark.read.schema(df.schema).parquet(path).select(*keys)
    df.join(known, keys, "left_anti").select(*df.columns).write.mode("append").parquet(path)
