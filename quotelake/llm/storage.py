"""Intermediate tables in the shared checkpoint folder, so that lost executors lose no work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelake.session import scratch_root


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame as Parquet in a fresh shared folder and read it back: its lineage ends
    there and every later use reads the same rows."""
    spark = df.sparkSession
    path = scratch_root(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
