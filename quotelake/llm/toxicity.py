"""Toxicity of documents and the sentences it comes from, learnt from labels of whole documents.

A label says that some sentence of a document is toxic, not which.  Each sentence gets a
probability from its words and how they begin, so that inflected forms count too.  A document is toxic unless none of its sentences is (noisy-or), and
the weights of words are trained on that, so that blame settles on the sentences that explain the
labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.batches import FOLDED_CODES, RangeHashes, mix, row_chunks, utf8

WEIGHT_BITS = 20
SAMPLE_ROWS = 12_000
#: Standard deviations by which a word must be more frequent in toxic documents than in others.
LEAST_EXCESS = 3.5
LEAST_DOCUMENTS = 3
#: Lengths in bytes of the word beginnings that count beside whole words.
BEGINNINGS = (5, 6, 7, 8, 9)
SHRINKING = 1e-4
#: Sentences less likely toxic than this add nothing to a score: thousands of them, each with a word
#: that is slightly suspect by chance, would make any long document toxic.
LEAST_CHANCE = 0.1
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_IS_END = np.zeros(256, bool)
_IS_END[list(b".!?\n")] = True
_SENTENCES = "array<struct<start:bigint,end:bigint,score:double>>"


@dataclass(frozen=True)
class SentenceModel:
    """A weight for each hashed word, and the weight that every sentence starts with, which is also
    what speaks against a document before its words are looked at."""

    weights: np.ndarray
    start: float


def _words(column) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For chunks of whole rows: the hashed words and word beginnings, the sentence of each, and the
    row, start and end in bytes of each sentence that has words."""
    data, offsets = utf8(column)
    for first, last in row_chunks(offsets):
        part, own = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        edge = np.zeros(len(part) + 1, bool)
        edge[own] = True
        is_word, is_end = np.append(_IS_WORD[part], False), np.append(_IS_END[part], False)
        starts = np.flatnonzero(is_word & (edge | ~np.concatenate([[False], is_word[:-1]])))
        ends = np.flatnonzero(is_word[:-1] & (edge[1:] | ~is_word[1:])) + 1
        hashes = RangeHashes(part, FOLDED_CODES)
        parts, places = [hashes.of(starts, ends)], [np.arange(len(starts))]
        for size in BEGINNINGS:
            long = np.flatnonzero(ends - starts > size)
            parts.append(mix(hashes.of(starts[long], starts[long] + size) + np.uint64(size)))
            places.append(long)
        word = (np.concatenate(parts) >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64)
        breaks = np.cumsum(edge | np.concatenate([[False], is_end[:-1]]))[starts]
        new = np.concatenate([[True], np.diff(breaks) != 0])[: len(starts)]
        row = np.searchsorted(own, starts[new], "right") - 1
        final = ends[np.append(np.flatnonzero(new)[1:], len(ends)) - 1] if len(ends) else ends
        yield word, (np.cumsum(new) - 1)[np.concatenate(places)], row, starts[new] - own[row], final - own[row]


def _softplus(x: np.ndarray | float) -> np.ndarray:
    return np.logaddexp(0, x)


def _totals(z: np.ndarray, start: float, document: np.ndarray, count: int) -> np.ndarray:
    """For each of `count` documents, minus the logarithm of the chance that no sentence is toxic.

    `start` counts once for a document with sentences, and a sentence adds what its words raise it
    by, so that length alone makes no document toxic."""
    raised = np.bincount(document, np.maximum(_softplus(z) - _softplus(start), 0), count)
    return raised + np.where(np.bincount(document, minlength=count) > 0, _softplus(start), 0)


def train(texts: pa.ChunkedArray, toxic: np.ndarray, rounds: int = 150) -> SentenceModel:
    """Weights that make the documents' labels likely, by gradient steps over all of `texts`."""
    size, start = 1 << WEIGHT_BITS, -4.0
    weights = np.zeros(size, np.float32)
    _, offsets = utf8(texts)

    # Only words that are clearly more frequent in toxic documents can explain a label.
    held, bad = np.zeros(size), np.zeros(size)
    for (first, last), (word, sentence, row, _, _) in zip(row_chunks(offsets), _words(texts), strict=True):
        word, of = np.divmod(np.unique(word * (last - first) + row[sentence]), last - first)
        held += np.bincount(word, minlength=size)
        bad += np.bincount(word, toxic[first + of], size)
    share = toxic.mean() if len(toxic) else 0.0
    excess = (bad - share * held) / np.sqrt(np.maximum(share * (1 - share) * held, 1e-9))
    telling = (excess >= LEAST_EXCESS) & (bad >= LEAST_DOCUMENTS)

    words, sentences, documents, done = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for (first, _), (word, sentence, row, _, _) in zip(row_chunks(offsets), _words(texts), strict=True):
        kept = telling[word]
        words.append(word[kept])
        sentences.append(sentence[kept] + done)
        documents.append(row + first)
        done += len(row)
    if not done:
        return SentenceModel(weights, -np.inf)
    sentence, document = np.concatenate(sentences), np.concatenate(documents)
    used, word = np.unique(np.concatenate(words), return_inverse=True)
    w = np.append(np.zeros(len(used)), start)
    speed, pace, with_sentences = np.zeros(len(w)), np.zeros(len(w)), np.unique(document)
    for step in range(1, rounds + 1):
        z = w[-1] + np.bincount(sentence, w[word], done)
        total = _totals(z, w[-1], document, len(toxic))
        blame = np.where(toxic, -1 / np.expm1(np.clip(total, 1e-6, 50)), 1.0)
        raises, base = z >= w[-1], 1 / (1 + np.exp(-w[-1]))
        pull = np.where(raises, blame[document] / (1 + np.exp(-z)), 0)
        start_pull = pull.sum() + base * (blame[with_sentences].sum() - blame[document[raises]].sum())
        gradient = np.append(np.bincount(word, pull[sentence], len(used)), start_pull) / len(toxic)
        gradient[:-1] += SHRINKING * np.sign(w[:-1])
        speed = 0.9 * speed + 0.1 * gradient
        pace = 0.99 * pace + 0.01 * gradient**2
        w -= 0.15 * (speed / (1 - 0.9**step)) / (np.sqrt(pace / (1 - 0.99**step)) + 1e-5)
    weights[used] = w[:-1]
    return SentenceModel(weights, float(w[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SentenceModel:
    """Train on the texts of `docs` (doc_id, text) that `labels` (doc_id, toxic 0 or 1) marks, on
    `sample_rows` labels at most, which are drawn by hash.  The sample is small enough to broadcast,
    so no document is shuffled.  Null labels are left out.  Without rows, every score is 0."""
    marked = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = marked.orderBy(F.xxhash64("doc_id"), "toxic").limit(sample_rows)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sample = texts.join(F.broadcast(drawn), "doc_id").select("text", "toxic").repartition(1).sortWithinPartitions(F.xxhash64("text"), "toxic")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("toxic", pa.int32())]))
        model = train(table["text"], table["toxic"].to_numpy() > 0)
        del table
        pa.default_memory_pool().release_unused()
        used = np.flatnonzero(model.weights)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(model.weights[used], model.start))], names=["place", "weight"])

    # One task trains, so that the sample never reaches the driver; the weights in use are few.
    learnt = {r["place"]: r["weight"] for r in sample.mapInArrow(fit, "place bigint, weight double").collect()}
    start, weights = learnt.pop(-1, -np.inf), np.zeros(1 << WEIGHT_BITS, np.float32)
    weights[np.fromiter(learnt, np.int64, len(learnt))] = np.fromiter(learnt.values(), np.float32, len(learnt))
    return SentenceModel(weights, start)


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """One row per row of `docs`: `row` (all its columns), score (0 to 1) and `sentences`, the start
    and end in bytes and the score of those at 0.5 or more, or of the worst one where only all
    sentences together reach 0.5.

    Only the text counts.  Null texts and texts without words score 0.
    """
    kept = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").cast("string").alias("text"))
    row_type = kept.schema["row"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = utf8(batch["text"])
            for (first, last), (word, sentence, row, start, end) in zip(row_chunks(offsets), _words(batch["text"]), strict=True):
                z = model.start + np.bincount(sentence, model.weights[word], len(row))
                own = 1 / (1 + np.exp(-z))
                document = -np.expm1(-_totals(np.where(own >= LEAST_CHANCE, z, model.start), model.start, row, last - first))
                worst = np.zeros(last - first)
                np.maximum.at(worst, row, own)
                bad = (own >= 0.5) | ((document[row] >= 0.5) & (own == worst[row]))
                spans = pa.StructArray.from_arrays([pa.array(start[bad]), pa.array(end[bad]), pa.array(own[bad])], ["start", "end", "score"])
                lists = pa.ListArray.from_arrays(np.searchsorted(row[bad], np.arange(last - first + 1)).astype(np.int32), spans)
                yield pa.RecordBatch.from_arrays([batch["row"].slice(first, last - first), pa.array(document), lists], names=["row", "score", "sentences"])

    return kept.mapInArrow(score, f"row {row_type}, score double, sentences {_SENTENCES}")
