"""Session settings the library relies on, and the shared folder for written intermediates."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Every timestamp is a UTC instant; market-local fields are derived with an explicit offset.
SESSION_TIME_ZONE = "UTC"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every operator assumes: UTC session zone and adaptive execution.

    AQE lets Spark coalesce small shuffles, turn joins into broadcasts once it has measured a
    side, and split skewed join partitions at run time.
    """
    conf = spark.conf
    if conf.get("spark.sql.session.timeZone", None) != SESSION_TIME_ZONE:
        conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    for key, value in (
        ("spark.sql.adaptive.enabled", "true"),
        ("spark.sql.adaptive.coalescePartitions.enabled", "true"),
        ("spark.sql.adaptive.skewJoin.enabled", "true"),
    ):
        if conf.get(key, None) != value:
            conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by `spark.checkpoint.dir`."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's written tables."""
    return f"{checkpoint_dir(spark)}/quotelake-{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame as Parquet under the shared checkpoint folder and read it back: its lineage
    ends there, and each later use reads only the columns it needs."""
    path = scratch_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
