"""Groups of near-duplicate documents, linked where their sets of word shingles are similar enough.

Signatures come from min-max hashing: each permutation of the shingles gives its minimum and its
maximum, so a band of six values costs three hash evaluations per shingle.  Documents that agree on
a whole band are candidates.  Candidates are compared on their full sets, and links are joined to
components.

A band can hold any number of documents, so its pairs are never listed.  Each band first compares
its members with one hub, the member that shares most bands with others; in a group of copies that
is the text they stem from.  Members that this leaves in different components are compared with
a few further hubs, and at last all that are still outside their band's largest component with all
others.  Bands around the same component are compared together: a task holds a block of hubs and
streams members past it, so the rows that travel grow with members times blocks, and only links
come out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.batches import FOLDED_CODES, SPACES, RangeHashes, mix, row_chunks, utf8
from quotelake.llm.storage import written

SHINGLE_WORDS = 5
BANDS = 24
BAND_PERMUTATIONS = 3
#: One task compares this many members with this many hubs.
MEMBERS, HUBS = 500, 256
#: Hubs of each band, round by round; in the last round all members that may still miss a link.
ROUNDS = (1, 32, None)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True


def shingle_sets(column, words: int = SHINGLE_WORDS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For chunks of whole rows: the sorted distinct shingle hashes of all rows one after the other,
    and the offset of each row."""
    data, offsets = utf8(column)
    for first, last in row_chunks(offsets):
        part = data[offsets[first] : offsets[last]]
        own = offsets[first : last + 1] - offsets[first]
        space = _IS_SPACE[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[own] = True
        before = np.concatenate([[True], space])[:-1] if len(part) else space
        after = np.concatenate([space, [True]])[1:] if len(part) else space
        starts = np.flatnonzero(~space & (before | edge[:-1]))
        ends = np.flatnonzero(~space & (after | edge[1:])) + 1
        word = RangeHashes(part, FOLDED_CODES).of(starts, ends)
        row = np.searchsorted(own, starts, "right") - 1
        count = np.bincount(row, minlength=last - first) if len(row) else np.zeros(last - first, np.int64)
        # Rows with fewer words are one shingle: the hash of a missing word is 0.
        shingle = np.zeros(len(word), np.uint64)
        for i in range(words):
            same = np.flatnonzero(row[i:] == row[: max(0, len(row) - i)])
            shingle[same] += word[same + i] * np.uint64(pow(0x2545F4914F6CDD1D, i + 1, 1 << 64))
        position = np.arange(len(word)) - (np.cumsum(count) - count)[row]
        full = (position == 0) | (position + words <= count[row])
        shingle, row = mix(shingle[full]), row[full]
        order = np.lexsort((shingle, row))
        shingle, row = shingle[order], row[order]
        fresh = np.concatenate([[True], (np.diff(shingle) != 0) | (np.diff(row) != 0)])[: len(row)]
        yield shingle[fresh], np.searchsorted(row[fresh], np.arange(last - first + 1))


def _signatures(count: int):
    """Size and digest of each row's set, and its `count` band values; none for an empty set."""
    multipliers = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, count * BAND_PERMUTATIONS, dtype=np.uint64) * 2 + 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for shingles, offsets in shingle_sets(batch["text"]):
                size = np.diff(offsets)
                full = size > 0
                at = offsets[:-1][full]
                bands = np.zeros((len(size), count), np.uint64)
                digests = np.zeros((2, len(size)), np.uint64)
                if len(at):
                    digests[0, full] = np.add.reduceat(shingles, at)
                    digests[1, full] = np.add.reduceat(mix(shingles), at)
                    for i, multiplier in enumerate(multipliers):
                        permuted = shingles * multiplier
                        band, turn = divmod(i, BAND_PERMUTATIONS)
                        for j, extreme in enumerate((np.minimum, np.maximum)):
                            bands[full, band] += extreme.reduceat(permuted, at) * multipliers[2 * turn + j]
                bands = mix(bands + np.arange(count, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(full)]).astype(np.int32) * count, pa.array(bands[full].ravel()))
                yield pa.RecordBatch.from_arrays(
                    [*(batch[x].slice(done, len(size)) for x in ("doc_id", "text_key")), pa.array(size), *(pa.array(x.view(np.int64)) for x in digests), lists],
                    names=["doc_id", "text_key", "n_shingles", "high", "low", "bands"],
                )
                done += len(size)

    return work


def _alike(one: np.ndarray, other: np.ndarray, threshold_percent: int) -> bool:
    if 100 * min(len(one), len(other)) < threshold_percent * max(len(one), len(other), 1):
        return False
    place = np.minimum(np.searchsorted(one, other), len(one) - 1)
    common = int(np.count_nonzero(one[place] == other))
    return 100 * common >= threshold_percent * (len(one) + len(other) - common)


def _similar(threshold_percent: int, count: int):
    """Stream the rows of each task's blocks, hubs first, and link members to hubs that are similar:
    one link for each component that a member meets."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, hubs, bands = None, [], np.zeros((0, count), np.int64)
        for batch in batches:
            keys = list(zip(*(batch[x].to_pylist() for x in ("meeting", "block", "part")), strict=True))
            ids, places, firsts = (batch[x].to_pylist() for x in ("doc_id", "component", "is_hub"))
            signatures = batch["bands"].flatten().to_numpy().reshape(-1, count)
            linked, at = [], 0
            for shingles, offsets in shingle_sets(batch["text"]):
                for i, j in zip(offsets[:-1], offsets[1:], strict=True):
                    if keys[at] != block:
                        block, hubs, bands = keys[at], [], bands[:0]
                    if firsts[at]:
                        hubs.append((ids[at], places[at], signatures[at], shingles[i:j].copy()))
                    else:
                        if len(bands) != len(hubs):
                            bands = np.stack([hub[2] for hub in hubs])
                        met = {places[at]}
                        for k in np.flatnonzero((bands == signatures[at]).any(axis=1)).tolist():
                            hub, component, _, own = hubs[k]
                            if component not in met and _alike(own, shingles[i:j], threshold_percent):
                                met.add(component)
                                linked.append((hub, ids[at]))
                    at += 1
            a, b = zip(*linked, strict=True) if linked else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return work


def _links(members: DataFrame, hubs: DataFrame, texts: DataFrame, threshold_percent: int, count: int) -> DataFrame:
    """Links (a, b) between `members` and `hubs` (meeting, doc_id, component) of the same meeting that
    share one of `count` bands.  Both sides are cut into blocks of bounded size, and every two
    blocks meet."""
    counts = members.groupBy("meeting").agg(F.count("*").alias("n")).join(hubs.groupBy("meeting").agg(F.count("*").alias("h")), "meeting")
    blocks = counts.select("meeting", F.ceil(F.col("n") / MEMBERS).alias("parts"), F.ceil(F.col("h") / HUBS).alias("blocks"))
    hashed = F.xxhash64("doc_id")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))

    columns = ["meeting", "block", "part", "doc_id", "component", "is_hub"]
    streamed = members.join(blocks, "meeting").select("*", F.pmod(hashed, "parts").alias("part"), every("blocks").alias("block"), F.lit(False).alias("is_hub"))
    held = hubs.join(blocks, "meeting").select("*", F.pmod(hashed, "blocks").alias("block"), every("parts").alias("part"), F.lit(True).alias("is_hub"))
    return (
        streamed.select(*columns)
        .union(held.select(*columns))
        .join(texts, "doc_id")
        .repartition("meeting", "block", "part")
        .sortWithinPartitions("meeting", "block", "part", F.desc("is_hub"))
        .mapInArrow(_similar(threshold_percent, count), "a bigint, b bigint")
    )


def components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """`vertices` (doc_id, component) with the smallest component reachable over `links` (a, b).

    Links between components are contracted: every component points at the smallest one beside it,
    chains of pointers are halved, and rounds go on until no link joins two components.
    """
    while True:
        a = vertices.select(F.col("doc_id").alias("a"), F.col("component").alias("from_a"))
        b = vertices.select(F.col("doc_id").alias("b"), F.col("component").alias("from_b"))
        open_ = written(links.join(a, "a").join(b, "b").where("from_a != from_b").select("from_a", "from_b").distinct(), "links")
        if open_.isEmpty():
            return vertices
        both = open_.union(open_.select("from_b", "from_a")).toDF("component", "beside")
        next_ = written(both.groupBy("component").agg(F.least("component", F.min("beside")).alias("next")), "next")
        while True:
            further = next_.toDF("next", "after")
            jumped = next_.join(further, "next").select("component", F.col("after").alias("next"), (F.col("after") != F.col("next")).alias("moved"))
            jumped = written(jumped, "next")
            next_ = jumped.select("component", "next")
            if jumped.where("moved").isEmpty():
                break
        vertices = written(
            vertices.join(next_, "component", "left").select("doc_id", F.coalesce("next", "component").alias("component")), "components"
        )


def near_duplicate_groups(docs: DataFrame, threshold_percent: int = 85, band_count: int = BANDS) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_shingles and component_id.

    Shingles are runs of five words, A-Z lower-cased, parted by ASCII white space; a shorter text is
    one shingle.  Documents are linked if the intersection of their sets is at least
    `threshold_percent` of the union.  component_id is the smallest doc_id reachable over links.
    Candidates agree on one of `band_count` bands.  Of 24, a pair at 85 % misses all once in about
    80,000 times; a pair at 80 % needs 38 for that.
    Null and blank texts have no shingles and no links.  Rows that share a doc_id and differ in text
    are compared under that id.  Rows without doc_id are their own component, null.  Other columns
    are ignored.
    """
    text = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    sets = written(
        texts.mapInArrow(_signatures(band_count), "doc_id bigint, text_key bigint, n_shingles bigint, high bigint, low bigint, bands array<bigint>"), "signatures"
    )
    # Equal sets are one member of their bands; the smallest id speaks for all that have the set.
    full = sets.where("n_shingles > 0 and doc_id is not null")
    key = ["n_shingles", "high", "low"]
    distinct = full.groupBy(*key).agg(F.min("doc_id").alias("first"), F.any_value("bands").alias("bands"))
    equal = full.join(distinct.select(*key, "first"), key).select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    equal = written(equal, "equal")
    groups = components(equal.groupBy(F.col("b").alias("doc_id")).agg(F.min("a").alias("component")), equal)

    bands = ["band", "value"]
    members = distinct.select(F.posexplode("bands").alias(*bands), F.col("first").alias("doc_id")).distinct()
    members = written(members.join(members.groupBy(*bands).agg(F.count("*").alias("size")).where("size > 1"), bands), "members")
    ties = members.groupBy("doc_id").agg(F.sum("size").alias("ties"))
    members = written(members.join(ties, "doc_id").select(*bands, "doc_id", "ties"), "members")
    # Nothing bounds the number of candidates, so they are never broadcast.
    tied = full.join(ties.select("doc_id").hint("merge"), "doc_id", "left_semi").select("doc_id", "text_key", "bands").dropDuplicates(["doc_id", "text_key"])
    candidates = written(texts.join(tied.hint("merge"), ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"]).drop("text_key"), "candidates")

    for hubs in ROUNDS:
        # A link can only be missing between members in different components that were no hubs yet.
        placed = members.join(groups, "doc_id")
        parts = placed.groupBy(*bands, "component").agg(F.count("*").alias("n"))
        largest = parts.groupBy(*bands).agg(F.count("*").alias("parts"), F.max_by("component", F.struct("n", "component")).alias("largest"))
        open_ = written(placed.join(largest.where("parts > 1"), bands), "open")
        eligible = open_ if hubs == 1 else open_.where("component != largest")
        if hubs is not None:
            rank = F.row_number().over(Window.partitionBy(*bands).orderBy(F.desc("ties"), "doc_id"))
            eligible = eligible.withColumn("rank", rank).where(F.col("rank") <= hubs)
        chosen = written(eligible.select(*bands, "doc_id", "component", "largest"), "hubs")
        if chosen.isEmpty():
            break
        if hubs == 1:
            meetings = open_.drop("largest").join(chosen.select(*bands, F.col("doc_id").alias("meeting")), bands)
            asking = chosen.withColumn("meeting", F.col("doc_id"))
        else:
            meetings, asking = (x.withColumnRenamed("largest", "meeting") for x in (open_, chosen))
        meetings, asking = (x.select("meeting", "doc_id", "component").distinct() for x in (meetings, asking))
        found = _links(written(meetings, "meetings"), asking, candidates, threshold_percent, band_count)
        groups = components(groups, written(found, "links"))
        members = written(open_.join(chosen.select(*bands, "doc_id"), [*bands, "doc_id"], "left_anti").select(*members.columns), "members")

    return sets.join(groups, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
