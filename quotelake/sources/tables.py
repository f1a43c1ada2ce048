"""Readers for the quote tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.session import configure

TABLES = (
    "staging_quotes",
    "bronze_quotes",
    "quote_envelopes",
    "provider_quotes",
    "provider_calls",
    "ticker_dim",
    "ticker_changes",
    "watchlist_lines",
    "market_holidays",
    "load_state",
    "load_runs",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table.  Column pruning and filters pushed down by later operators reach the scan."""
    configure(spark)
    return spark.read.parquet(table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """A table's path for stream readers.  They take a single file only by pattern; this one matches the
    table's own name alone."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int = 1_000) -> DataFrame:
    """Read one table as a stream: a single file or a folder of files, where new files become new
    micro-batches of at most `files_per_trigger` files.  The schema is fixed from the table."""
    return (
        spark.readStream.schema(load(spark, data_dir, name).schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(stream_path(data_dir, name))
    )


def query_layer(spark: SparkSession, data_dir: str, sql: str, args: dict | None = None, tables=TABLES) -> DataFrame:
    """Run parameterised SQL over the tables of a folder, each visible as a view under its own
    name, and lower-case the result's column names.  Parameters bind as named markers
    (`:name`), never by string formatting."""
    configure(spark)
    for name in tables:
        spark.read.parquet(table_path(data_dir, name)).createOrReplaceTempView(name)
    result = spark.sql(sql, args=args or {})
    return result.toDF(*[c.lower() for c in result.columns])
