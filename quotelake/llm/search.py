"""Ranked search of documents for a set of queries.

Documents are scored term at a time with a limited number of accumulators.  A query's terms come
rarest first.  As soon as the terms that are left cannot lift a new document to the score of the
worst one in the list, no further document gets an accumulator; those that have one are still added
up exactly.  So the result is that of scoring everything.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.batches import FOLDED_CODES
from quotelake.llm.storage import written
from quotelake.llm.words import WORD_BYTES, words

#: Queries that are held in memory and searched for together.
QUERY_BLOCK = 1_000
_POSTINGS = "doc_id bigint, length bigint, terms array<int>, counts array<bigint>"


def _postings(vocabulary: np.ndarray):
    """For each text with words: how many it has, and those of `vocabulary` with their counts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in words(batch["text"], WORD_BYTES, FOLDED_CODES):
                place = np.minimum(np.searchsorted(vocabulary, chunk.hashes), max(0, len(vocabulary) - 1))
                met = np.flatnonzero(vocabulary[place] == chunk.hashes) if len(vocabulary) else np.zeros(0, np.int64)
                key, count = np.unique(chunk.row[met] * len(vocabulary) + place[met], return_counts=True)
                row, term = np.divmod(key, max(1, len(vocabulary)))
                length = chunk.per_row()
                full = np.flatnonzero(length)
                ends = np.append(np.searchsorted(row, full), len(row)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, x) for x in (pa.array(term.astype(np.int32)), pa.array(count))]
                own = batch["doc_id"].take(pa.array(chunk.first + full))
                yield pa.RecordBatch.from_arrays([own, pa.array(length[full]), *lists], names=["doc_id", "length", "terms", "counts"])

    return work


def _kth(scores: np.ndarray, top: int) -> int:
    return int(np.partition(scores, -top)[-top]) if len(scores) >= top else 0


def _rank(queries: list[np.ndarray], weights: np.ndarray, top: int):
    """The best `top` documents of each partition for each query, whose terms come rarest first."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))] * len(queries)
        for batch in batches:
            term, count = (batch[x].flatten().to_numpy() for x in ("terms", "counts"))
            document = np.repeat(np.arange(len(batch)), batch["terms"].value_lengths().to_numpy())
            gain = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * batch["norm"].to_numpy()[document]))
            order = np.argsort(term, kind="stable")
            term, document, gain = term[order], document[order], gain[order]
            starts = np.searchsorted(term, np.arange(len(weights) + 1))
            most = np.zeros(len(weights), np.int64)
            np.maximum.at(most, term, gain)
            ids = batch["doc_id"].fill_null(0).to_numpy(), batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
            for i, query in enumerate(queries):
                bounds = np.append(np.cumsum(most[query][::-1])[::-1], 0)
                scores, found = np.zeros(len(batch), np.int64), best[i]
                least, opening = _kth(found[0], top), True
                for t, bound in zip(query.tolist(), bounds.tolist(), strict=False):
                    at, own = document[starts[t] : starts[t + 1]], gain[starts[t] : starts[t + 1]]
                    if opening and least:
                        opening = bound >= least
                    if not opening:
                        held = scores[at] > 0
                        at, own = at[held], own[held]
                    scores[at] += own
                    if opening and len(at):
                        least = max(least, _kth(scores, top))
                new = np.flatnonzero(scores >= max(least, 1))
                total, doc, none = (np.concatenate(x) for x in zip(found, (scores[new], ids[0][new], ids[1][new]), strict=True))
                order = np.lexsort((doc, none, -total))[:top]
                best[i] = total[order], doc[order], none[order]
        for i, (total, doc, none) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(doc), i, np.int32)), pa.array(doc, mask=none), pa.array(total)], names=["query", "doc_id", "score"])

    return work


def _search_block(docs: DataFrame, queries: list[tuple[int | None, str | None]], top: int) -> DataFrame:
    hashed = {}
    for chunk in words(pa.array([text for _, text in queries], pa.string()), WORD_BYTES, FOLDED_CODES):
        for row in range(chunk.last - chunk.first):
            hashed.setdefault(queries[chunk.first + row][0], []).append(chunk.hashes[chunk.row == row])
    terms = [np.unique(np.concatenate(x)) for x in hashed.values()]
    vocabulary = np.unique(np.concatenate(terms))

    found = written(docs.mapInArrow(_postings(vocabulary), _POSTINGS), "postings")
    count, total = found.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    held = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toArrow()
    holding[held["term"].to_numpy()] = held["n"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    ordered = [np.searchsorted(vocabulary, x) for x in terms]
    ordered = [x[np.argsort(holding[x], kind="stable")] for x in ordered]

    norm = F.expr(f"10 + (cast(90 * length as decimal(19, 0)) * cast({count} as decimal(18, 0))) div cast({total} as decimal(19, 0))").alias("norm")
    best = found.select("doc_id", norm, "terms", "counts").mapInArrow(_rank(ordered, weights, top), "query int, doc_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ids = F.array(*[F.lit(x).cast("bigint") for x in hashed])
    return best.withColumn("rank", place).where(F.col("rank") <= top).select(F.get(ids, F.col("query")).alias("item_id"), "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The `top` best rows of `docs` (doc_id, text) for each item of `queries` (item_id, text): item_id,
    rank from 1, doc_id and score, a whole number above 0.

    A term is a run of letters, digits and characters beyond ASCII, A-Z lower-cased.  Rare terms weigh
    more, repeats count ever less, and long documents need more of them.  Equal scores are ranked by
    doc_id, null last.  Rows of `queries` that share an item_id are one query.  Null texts have no
    terms and find nothing.  Queries are searched for in blocks of about QUERY_BLOCK.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    asked = queries.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text"))
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    result = texts.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for block in range(blocks):
        own = [tuple(x) for x in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()]
        if own:
            found = _search_block(texts, own, top)
            result = found if blocks == 1 else result.unionAll(written(found, "found"))
    return result
