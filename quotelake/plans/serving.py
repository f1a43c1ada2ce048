"""Queries served from a warehouse: boards from each ticker's last bars, and SQL over every layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.bars import enrich_bars
from quotelake.plans.warehouse import Warehouse, apply_bronze_rows, create_warehouse, staging_as_bronze
from quotelake.sources.tables import load, table_path

#: Warehouses this process built for boards, by application, instant and state of the source files.
_built: dict[tuple, str] = {}


def board_warehouse(spark: SparkSession, data_dir: str, as_of) -> Warehouse:
    """The warehouse over a folder's bronze table.  It is built on first use; later boards of the same
    application open it, as long as the source files stay as they are."""
    paths = [table_path(data_dir, name) for name in ("bronze_quotes", "ticker_dim")]
    files = spark.read.format("binaryFile").load(paths).agg(F.count("*"), F.sum("length"), F.max("modificationTime"))
    key = (spark.sparkContext.applicationId, *paths, str(as_of), *files.first())
    if key not in _built:
        _built[key] = create_warehouse(spark, paths[0], load(spark, data_dir, "ticker_dim"), None, as_of).root
    return Warehouse(spark, _built[key], paths[0])


def register_views(wh: Warehouse) -> None:
    """Make the layers visible to SQL: silver, fact_quote_1m, dim_ticker, dim_date, newest_bars,
    load_state if there is one, and enriched_bars with each bar's previous close and change."""
    for name in wh.tables.parts:
        wh.tables.read(name).createOrReplaceTempView(name)
    enrich_bars(wh.fact()).createOrReplaceTempView("enriched_bars")


BARS_WITH_LISTINGS = """
SELECT f.ticker, f.bucket_minute, f.ticker_sk, t.listing.*, f.date_sk,
       d.year, d.quarter, d.month, d.day, d.day_of_week, d.is_weekend,
       f.open_price, f.high_price, f.low_price, f.close_price, f.volume, f.turnover, f.source_rows
FROM fact_quote_1m f
LEFT JOIN (
    SELECT ticker_sk, ticker_code, max(struct(company_name, exchange, sector, industry)) AS listing
    FROM dim_ticker WHERE is_current GROUP BY ticker_sk, ticker_code
) t ON t.ticker_sk = f.ticker_sk AND t.ticker_code = f.ticker
LEFT JOIN dim_date d ON d.date_sk = f.date_sk
"""


def load_staged_batches(wh: Warehouse, staging_path: str, as_of) -> int:
    """Load the batches that the quote stream staged since the last call, and commit how far that went
    together with them: whatever is repeated after a stop, each batch counts once.  Returns how many
    rows were loaded."""
    done = wh.tables.read("staged_batches").first()["batch_id"] if wh.tables.has("staged_batches") else -1
    fresh = wh.spark.read.parquet(staging_path).where(F.col("batch_id") > done)
    count, last = fresh.agg(F.count("*"), F.max("batch_id")).first()
    if not count:
        return 0
    path = f"{wh.appended_bronze_path}/load_id=after-batch-{done}"
    staging_as_bronze(fresh).write.mode("overwrite").parquet(path)
    apply_bronze_rows(wh, wh.spark.read.parquet(path), as_of)
    wh.tables.write("staged_batches", wh.spark.createDataFrame([(last,)], "batch_id long").coalesce(1))
    wh.commit()
    return count
