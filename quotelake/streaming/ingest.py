"""Envelopes to staging: decode, fill defaults, validate and append each micro-batch.

Accepted rows go to the staging table and rejected ones, with their reason, to a quarantine
table.  Each batch is written under its own `batch_id=` folder with overwrite, so a batch that
is replayed after a failure replaces its own output instead of adding it twice; a sink error
fails the batch (and the query) so it is retried from the checkpoint, never skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.schemas import STAGING_COLUMNS
from quotelake.sources.envelopes import classify, to_rejects, to_staging

DEFAULT_TRIGGER = "15 seconds"


def write_batch(envelopes: DataFrame, batch_id: int, as_of, staging_path: str, quarantine_path: str, log_path: str) -> dict:
    """Classify one batch, append its accepted and rejected rows, and record how many each got."""
    classified = classify(envelopes, as_of).persist()
    try:
        accepted_obs = Observation(f"accepted_{batch_id}")
        rejected_obs = Observation(f"rejected_{batch_id}")
        accepted = to_staging(classified, as_of).observe(accepted_obs, F.count(F.lit(1)).alias("rows"))
        rejected = to_rejects(classified).observe(rejected_obs, F.count(F.lit(1)).alias("rows"))
        accepted.write.mode("overwrite").parquet(f"{staging_path}/batch_id={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        counts = {"batch_id": batch_id, "written": accepted_obs.get["rows"], "rejected": rejected_obs.get["rows"]}
    finally:
        classified.unpersist()
    spark = envelopes.sparkSession
    spark.createDataFrame([counts], "batch_id long, written long, rejected long").write.mode("overwrite").parquet(
        f"{log_path}/batch_id={batch_id}"
    )
    return counts


def stream_ingest(
    envelopes: DataFrame,
    staging_path: str,
    quarantine_path: str,
    log_path: str,
    checkpoint: str,
    as_of,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the ingest query over a streaming envelope DataFrame."""
    writer = envelopes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: write_batch(df, batch_id, as_of, staging_path, quarantine_path, log_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def read_staging(spark: SparkSession, staging_path: str) -> DataFrame:
    """The staging rows written by the ingest query, without the batch folder column."""
    return spark.read.parquet(staging_path).select(*STAGING_COLUMNS)
