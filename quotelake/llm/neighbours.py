"""Nearest neighbours by collision counting over single projections.

Every vector is projected on random lines, and each line keeps its vectors sorted.  A query looks at
windows around its own projections, which widen round by round.  A vector that lies in enough of the
windows is compared with the query on the original vectors.  The search ends when the windows are so
wide that a vector nearer than the worst answer would have been counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 128
#: In how many windows a vector must lie to be compared.  A vector as far away as the worst answer lies
#: in each of the last windows with probability 0.73, and in 82 of 128 with probability 0.98; nearer
#: ones more likely.
COLLISIONS = 82
BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096
#: Half of the last windows, by the distance of the worst answer.
REACH = 1.1
#: How much windows grow at least and at most in a round: the less, the more collisions there are.
LEAST_WIDENING, MOST_WIDENING = 1.1, 2.0


def _take_part(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


class SortedLines:
    """The vectors of one block, sorted along random lines."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lines = np.random.Generator(np.random.PCG64(17)).standard_normal((vectors.shape[1], LINES))
        projected = vectors @ self.lines
        self.order = np.ascontiguousarray(projected.argsort(axis=0).T)
        self.sorted = np.take_along_axis(projected.T, self.order, axis=1)
        # All lines one after the other, far enough apart to be searched at once.
        self.edge = float(np.abs(projected).max()) + 1
        self.shifts = 2 * self.edge * np.arange(LINES)
        self.together = (self.sorted + self.shifts[:, None]).ravel()

    def places(self, values: np.ndarray, side: str = "left") -> np.ndarray:
        """Where each line's value belongs among its vectors."""
        inside = np.clip(values, -self.edge, self.edge) + self.shifts
        return np.clip(np.searchsorted(self.together, inside, side) - len(self.vectors) * np.arange(LINES), 0, len(self.vectors))

    def nearest(self, query: np.ndarray, count: int, banned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices and distances of about the `count` nearest vectors that are not banned."""
        centre = query @ self.lines
        available = len(self.vectors) - len(banned)
        wanted = min(count, available)
        distance = np.full(len(self.vectors), np.inf)
        known = np.zeros(len(self.vectors), bool)
        known[banned] = True
        near = min(len(self.vectors), 4 * count) - 1
        half = float(np.median([np.partition(np.abs(s - c), near)[near] for s, c in zip(self.sorted[:8], centre, strict=False)]))
        half = half or float(np.abs(self.sorted - centre[:, None]).max()) / 1024 or 1.0
        met = np.zeros(len(self.vectors), np.int64)
        left = right = self.places(centre)
        while True:
            # Windows only grow, so each round counts what it adds on both sides.
            lower, upper = self.places(centre - half), self.places(centre + half, "right")
            added = [order[i:j] for order, *ends in zip(self.order, lower, left, right, upper, strict=True) for i, j in (ends[:2], ends[2:])]
            met += np.bincount(np.concatenate(added), minlength=len(met))
            left, right = lower, upper
            fresh = np.flatnonzero((met >= COLLISIONS) & ~known)
            distance[fresh] = np.sqrt(((self.vectors[fresh] - query) ** 2).sum(axis=1))
            known[fresh] = True
            found = int(known.sum()) - len(banned)
            enough = REACH * float(np.partition(distance, wanted - 1)[wanted - 1]) if found >= wanted else np.inf
            if found == available or half >= enough:
                answers = np.flatnonzero(np.isfinite(distance))
                return answers, distance[answers]
            half = min(half * float(np.clip(0.9 * COLLISIONS / max(1, met[~known].max()), LEAST_WIDENING, MOST_WIDENING)), enough)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """For each of `queries` (vec_id, embedding), its `count` nearest rows of `vectors` by Euclidean
    distance: query_id, rank from 1, vec_id and score, the distance in double precision.

    Ties go to the smaller vec_id, and rows with the query's own vec_id are no answers.  Vectors that
    are null or zero or hold null or non-finite numbers take no part, nor do rows without vec_id.
    Vectors are compared with those of equal length.  If queries share a vec_id, the smallest vector
    asks.  Vectors and queries meet in blocks of bounded size, so every vector is searched.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("embedding"))
    asked = queries.select(F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("embedding"))
    rows, asked = (x.where(F.col("vec_id").isNotNull() & _take_part(F.col("embedding"))).withColumn("size", F.size("embedding")) for x in (rows, asked))
    asked = asked.groupBy("vec_id", "size").agg(F.min("embedding").alias("embedding"))
    blocks, groups = 1 + rows.count() // BLOCK_ROWS, 1 + asked.count() // QUERY_ROWS
    parted = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asking = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))

    def search(block: pa.Table, asking: pa.Table) -> pa.Table:
        answers = [np.zeros((0, 2), np.int64)], [np.zeros(0)]
        if block.num_rows and asking.num_rows:
            ids, query_ids = block["vec_id"].to_numpy(), asking["vec_id"].to_numpy()
            data, wanted = (x["embedding"].combine_chunks().flatten().to_numpy().reshape(x.num_rows, -1) for x in (block, asking))
            index = SortedLines(data)
            for query_id, query in zip(query_ids, wanted, strict=True):
                banned = np.flatnonzero(ids == query_id)
                if len(banned) < len(ids):
                    found, distance = index.nearest(query, count, banned)
                    best = np.lexsort((ids[found], distance))[:count]
                    answers[0].append(np.stack([np.full(len(best), query_id), ids[found[best]]], axis=1))
                    answers[1].append(distance[best])
        pairs = np.concatenate(answers[0])
        return pa.table([pairs[:, 0], pairs[:, 1], np.concatenate(answers[1])], names=["query_id", "vec_id", "score"])

    keys = ["size", "part", "block"]
    found = parted.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
