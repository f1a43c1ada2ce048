"""Quality of documents: a logistic regression on hashed word n-grams, learnt from labels.

The weights follow the regularised leader: each labelled document moves them at once, every weight
at its own pace, and weights of n-grams that tell nothing stay exactly 0.  A score is the sparse dot
product of a document's n-grams with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.batches import SPACES, mix
from quotelake.llm.words import WORD_BYTES, words

WEIGHT_BITS = 20
#: Labelled documents that a model is fitted on at most, and how often each is shown.
SAMPLE_ROWS = 12_000
PASSES = 4
#: Pace of the weights, and the L1 and L2 terms that hold them back.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
LONGEST = 2
#: Punctuation is a word of its own: how a text uses it tells more about quality than most words.
_CLASSES = np.where(WORD_BYTES > 0, 1, 2).astype(np.uint8)
_CLASSES[list(SPACES)] = 0
_FEATURES = "features array<int>, values array<float>"


@dataclass(frozen=True)
class QualityModel:
    """A weight for each hashed n-gram, and the weight that every document starts with."""

    weights: np.ndarray
    start: float


def _features(column, longest: int = LONGEST) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For chunks of whole rows: hashed n-grams of up to `longest` words, distinct in each row, their
    values, and the offset of each row.  Values of a row grow with counts and have length 1."""
    for chunk in words(column, _CLASSES):
        rows = chunk.last - chunk.first
        grams, of, gram = [], [], np.zeros(len(chunk.row), np.uint64)
        for size in range(longest):
            count = max(0, len(gram) - size)
            same = chunk.row[size:] == chunk.row[:count]
            gram = mix(gram[:count] * np.uint64(0x2545F4914F6CDD1D) + chunk.hashes[size:])
            grams.append(gram[same])
            of.append(chunk.row[:count][same])
        feature = (np.concatenate(grams) >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64)
        key, count = np.unique((np.concatenate(of) << WEIGHT_BITS) + feature, return_counts=True)
        row, value = key >> WEIGHT_BITS, np.sqrt(count)
        length = np.sqrt(np.bincount(row, value**2, rows))
        yield key & ((1 << WEIGHT_BITS) - 1), value / length[row], np.searchsorted(row, np.arange(rows + 1))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        for feature, value, offsets in _features(batch["text"]):
            rows = len(offsets) - 1
            lists = [pa.ListArray.from_arrays(offsets.astype(np.int32), x) for x in (pa.array(feature.astype(np.int32)), pa.array(value.astype(np.float32)))]
            own = [batch[x].slice(first, rows) for x in ("place", "good")]
            yield pa.RecordBatch.from_arrays([*own, *lists], names=["place", "good", "features", "values"])
            first += rows


def train(features: list[np.ndarray], values: list[np.ndarray], good: np.ndarray, passes: int = PASSES) -> QualityModel:
    """Show every document `passes` times, in the order given.  Without any, every score is 0.5."""
    # The last weight is that of a feature which every document has.
    pull, pace = np.zeros((1 << WEIGHT_BITS) + 1), np.zeros((1 << WEIGHT_BITS) + 1)

    def weight(at):
        z = pull[at]
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(pace[at])) / ALPHA + L2), 0.0)

    rows = [(np.append(f, 1 << WEIGHT_BITS), np.append(v, 1.0)) for f, v in zip(features, values, strict=True)]
    for _ in range(passes):
        for (at, value), label in zip(rows, good, strict=True):
            own = weight(at)
            gradient = (1 / (1 + np.exp(-own @ value)) - label) * value
            faster = np.sqrt(pace[at] + gradient**2)
            pull[at] += gradient - (faster - np.sqrt(pace[at])) / ALPHA * own
            pace[at] = faster**2
    weights = weight(slice(None))
    return QualityModel(weights[:-1].astype(np.float32), float(weights[-1]))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Train on the texts of `docs` (doc_id, text) that `labels` (doc_id, quality 0 or 1) marks, on
    `sample_rows` labels at most, which are drawn by hash.  The sample is small enough to broadcast,
    so no document is shuffled.  Null labels are left out."""
    marked = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("good"))
    drawn = marked.orderBy(F.xxhash64("doc_id"), "good").limit(sample_rows)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id")
    marked_texts = texts.select(F.xxhash64("text").alias("place"), "good", "text")
    sample = marked_texts.mapInArrow(_extract, f"place bigint, good int, {_FEATURES}").toArrow().sort_by([("place", "ascending"), ("good", "ascending")])
    features, values = ([x.values.to_numpy() for x in sample[name]] for name in ("features", "values"))
    return train(features, values, sample["good"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per row of `docs`: `row` (all its columns) and score, 0 to 1.

    Only the text counts.  Null texts and texts without words get the score of a document of which
    nothing is known.
    """
    kept = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").cast("string").alias("text"))
    row_type = kept.schema["row"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for feature, value, offsets in _features(batch["text"]):
                rows = len(offsets) - 1
                of = np.repeat(np.arange(rows), np.diff(offsets))
                total = np.bincount(of, model.weights[feature] * value, rows) + model.start
                yield pa.RecordBatch.from_arrays([batch["row"].slice(first, rows), pa.array(1 / (1 + np.exp(-total)))], names=["row", "score"])
                first += rows

    return kept.mapInArrow(score, f"row {row_type}, score double")
