"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is written before the next
one starts.  All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import jobs, lines, mixing, near_duplicates, packing, toxicity
from quotelake.llm.storage import written
from quotelake.sources.tables import load


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below 0.5, by a model learnt from the labels in `data_dir`."""
    return toxicity.score_toxicity(docs, jobs.toxicity_model(spark, data_dir)).where("score < 0.5").select("row.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without long lines that at least five of them hold; n_chars follows the new text."""
    kept = lines.drop_repeated_lines(docs)
    columns = {c: F.col("text") if c == "text" else F.col("row")[c] for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_dropped") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(columns["n_chars"])
    return kept.select(*[column.alias(name) for name, column in columns.items()])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id.  Documents
    are linked if both hold at least 80 % of all their shingles.

    Every row is judged by its own text.  Rows that share a doc_id stay if their texts differ enough.
    Rows without doc_id stay only if no row of their group has one; of equal ids one row stays.
    """
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = written(docs.select(F.monotonically_increasing_id().alias("number"), columns), "numbered")
    texts = rows.select(F.col("number").alias("doc_id"), "row.text")
    groups = near_duplicates.near_duplicate_groups(texts, threshold_percent=80, band_count=38)
    placed = groups.withColumnRenamed("doc_id", "number").join(rows.select("number", "row.doc_id"), "number")
    first = F.min_by("number", F.struct(F.col("doc_id").isNull(), "doc_id", "number"))
    kept = placed.groupBy("component_id").agg(first.alias("number")).select("number")
    return rows.join(kept.hint("merge"), "number", "left_semi").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in its order."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in sequences of 2048 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in `data_dir`."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
