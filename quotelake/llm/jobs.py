"""Text jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import language, lines, mixing, near_duplicates, neighbours, packing, phrases, quality, search, substrings, tokens, toxicity
from quotelake.session import scratch_root
from quotelake.sources.tables import load

TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str = TOKENIZER, folder: str | None = None) -> tokens.TokenizerFile:
    """A tokenizer from `folder`, or from the one that TOKENIZER_DIR names."""
    return tokens.TokenizerFile(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document by its id; documents without one are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 50-byte passages that an earlier document holds, as sizes and a digest."""
    cut = substrings.remove_repeated_passages(load(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: the place of every piece."""
    return packing.pack_documents(load(spark, data_dir, "documents"), tokenizer_file())


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.SentenceModel:
    """A model from the labelled documents outside the held-out fifth."""
    labels = load(spark, data_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    return toxicity.fit_toxicity(load(spark, data_dir, "documents"), labels)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, with the sentences that it comes from."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.select("row.doc_id", (fold(F.col("row.doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mix = mixing.mix_sources(load(spark, data_dir, "documents"), keep=["doc_id", "source"])
    return mix.select("row.doc_id", "size", "source_size", "target", "taken", "row.source", "virtual_time")


def token_counts(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed one sequence.  Counts are reused from the
    folder `cache`; by default each run starts an empty one."""
    counted = tokens.count_tokens(load(spark, data_dir, "documents"), tokenizer_file(), cache or scratch_root(spark, "token-counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the long lines that at least five documents hold, as counts and a digest."""
    kept = lines.drop_repeated_lines(load(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document; the smallest doc_id of a group is kept."""
    groups = near_duplicates.near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of those that state theirs."""
    docs = load(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    profiles = language.learn_languages(docs.where(~held_out))
    predicted = language.identify_language(docs.select("doc_id", "text"), profiles).select("row.doc_id", "lang_pred", "score")
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = load(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labels outside the held-out quarter."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    labels = load(spark, data_dir, "labels").where(fold(F.col("doc_id"), 4) != 2)
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.select("row.doc_id", (fold(F.col("row.doc_id"), 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together far more often than chance."""
    return phrases.collocations(load(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
