"""Removal of passages that an earlier document already holds, down to the byte.

Every string of `length` bytes that also starts in a document with a smaller id is removed.  A
distributed suffix array over all positions would be many times larger than the text, so it is
built only where two documents can agree:

1. Every string of `length` bytes has an anchor: the short gram with the smallest hash inside it.
   Equal strings have equal anchors, and consecutive strings mostly share one.
2. Documents are grouped in pages.  Pages send the distinct anchors they hold to buckets by range
   of hash, and learn which anchors occur in more than one document.
3. Only the text around those anchors goes to buckets.  There the suffixes are sorted
   (`suffixes`), and groups of equal strings show which document holds a string first.
4. The removed spans return to the pages, where the text is cut.

A passage that a large share of all documents holds reaches a bucket once per page, not once per
document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.batches import RangeHashes, binary_array, mix, one_array, ranges, row_chunks, utf8
from quotelake.llm.suffixes import equal_prefixes

GRAM_BYTES = 20
PAGE_BYTES = 4 << 20
_LAST = np.iinfo(np.int64).max

_ANCHORS = pa.schema([("page", pa.int64()), ("bucket", pa.int64()), ("anchors", pa.binary()), ("twice", pa.binary())])
_SHARED = pa.schema([("page", pa.int64()), ("bucket", pa.int64()), ("shared", pa.binary()), ("n", pa.int64())])
_PASSAGES = pa.schema(
    [("bucket", pa.int64()), ("page", pa.int64())]
    + [(name, pa.binary()) for name in ("doc_ids", "rows", "positions", "counts", "context", "settled")]
)
_SPANS = pa.schema([("page", pa.int64()), ("spans", pa.binary())])
_KEPT = pa.schema(
    [("doc_id", pa.int64()), ("n_bytes", pa.int64())]
    + [("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]
)


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "bigint", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {names.get(f.type, 'array<struct<start:bigint,end:bigint>>')}" for f in schema)


def _page(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Table]:
    """A page's documents in an order that does not depend on how they arrived."""
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    ids = one_array(table["doc_id"]).fill_null(_LAST).to_numpy(zero_copy_only=False)
    data, offsets = utf8(table["text"])
    return ids, data, offsets, table


def _runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int):
    """Runs of strings with one anchor: row, first position in the page, number of strings, the
    anchor's hash, and the hash of all bytes that the run covers."""
    found = []
    for first, last in row_chunks(offsets):
        low = offsets[first]
        part = data[low : offsets[last]]
        if len(part) < length:
            continue
        hashes = RangeHashes(part)
        grams = hashes.grams(gram)
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        width, span = length - gram + 1, 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if width > span:
            least = np.minimum(least[: span - width], least[width - span :])
        inside = np.ones(len(least), bool)
        for edge in (offsets[first + 1 : last] - low).tolist():
            inside[max(0, edge - length + 1) : edge] = False
        strings = np.flatnonzero(inside)
        if not len(strings):
            continue
        anchor = (least[strings] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        cut = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
        start, count = strings[cut], np.diff(np.append(cut, len(strings)))
        row = np.searchsorted(offsets, start + low, "right") - 1
        # Anchors have small hashes; mixed once more, they spread evenly over buckets.
        found.append((row, start + low, count, mix(grams[anchor[cut]]), hashes.of(start, start + count + length - 1)))
    if not found:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _buckets(keys: np.ndarray, count: int) -> np.ndarray:
    """Buckets by range of hash, so that sorted keys lie in them one after the other."""
    return ((keys >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)


def _anchors_of(buckets: int, length: int, gram: int):
    """Phase 2, page side: the distinct anchors of a page and which of them two documents hold."""

    def work(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, data, offsets, _ = _page(table)
        row, _, _, anchor, _ = _runs(data, offsets, length, gram)
        keys, number = np.unique(anchor, return_inverse=True)
        least, most = np.full(len(keys), _LAST), np.full(len(keys), np.iinfo(np.int64).min)
        np.minimum.at(least, number, ids[row])
        np.maximum.at(most, number, ids[row])
        edges = np.searchsorted(_buckets(keys, buckets), np.arange(buckets + 1))
        parts = [(b, i, j) for b, (i, j) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if j > i]
        columns = [
            [key[0].as_py()] * len(parts),
            [b for b, _, _ in parts],
            [keys[i:j].tobytes() for _, i, j in parts],
            [np.packbits(least[i:j] < most[i:j]).tobytes() for _, i, j in parts],
        ]
        return pa.table(columns, schema=_ANCHORS)

    return work


def _bits(packed: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).astype(bool)


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Phase 2, bucket side: for each page, which of its anchors more than one document holds."""
    held = [np.frombuffer(x, np.uint64) for x in table["anchors"].to_pylist()]
    twice = [_bits(x, len(k)) for x, k in zip(table["twice"].to_pylist(), held, strict=True)]
    keys, number = np.unique(np.concatenate(held), return_inverse=True)
    shared = (np.bincount(number) > 1) | (np.bincount(number, np.concatenate(twice)) > 0)
    edges = np.cumsum([0, *map(len, held)])
    packed = [np.packbits(shared[number[i:j]]).tobytes() for i, j in zip(edges[:-1], edges[1:], strict=True)]
    return pa.table([table["page"], table["bucket"], packed, list(map(len, held))], schema=_SHARED)


def _pack_spans(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> bytes:
    """Spans by row of the page, those that touch joined."""
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order], end[order]
    if len(row):
        step = np.int64(1) << 40
        reach = np.maximum.accumulate(end + row * step)
        fresh = np.concatenate([[True], start[1:] + row[1:] * step > reach[:-1]])
        last = np.append(np.flatnonzero(fresh)[1:], len(row)) - 1
        row, start, end = row[fresh], start[fresh], reach[last] - row[last] * step
    return np.stack([row, start, end]).astype(np.int64).tobytes()


def _passages_of(buckets: int, length: int, gram: int):
    """Phase 3, page side: the text around shared anchors.  Where two documents of the page hold
    the same text, the later one's is settled here and stays."""

    def work(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        ids, data, offsets, _ = _page(table)
        row, start, count, anchor, digest = _runs(data, offsets, length, gram)
        answers = answers.sort_by("bucket")
        shared = [_bits(x, n) for x, n in zip(answers["shared"].to_pylist(), answers["n"].to_pylist(), strict=True)]
        shared = np.concatenate([*shared, np.zeros(0, bool)])
        live = np.flatnonzero(shared[np.unique(anchor, return_inverse=True)[1]]) if len(anchor) else row
        row, start, count, anchor, digest = (x[live] for x in (row, start, count, anchor, digest))

        _, number = np.unique(digest, return_inverse=True)
        least = np.full(len(row), _LAST)
        np.minimum.at(least, number, ids[row])
        later = ids[row] > least[number]
        own = start - offsets[row]
        settled = _pack_spans(row[later], own[later], (own + count + length - 1)[later])

        open_ = np.flatnonzero(~later)
        bucket = _buckets(anchor[open_], buckets)
        order = np.argsort(bucket, kind="stable")
        open_, bucket = open_[order], bucket[order]
        edges = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]]) if len(bucket) else [0]
        rows = [(key[0].as_py() % buckets, key[0].as_py(), b"", b"", b"", b"", b"", settled)]
        for i, j in zip(edges[:-1], edges[1:], strict=True):
            x = open_[i:j]
            text = data[ranges(start[x], count[x] + length - 1)]
            packed = [ids[row[x]], row[x].astype(np.int32), own[x], count[x].astype(np.uint16), text]
            rows.append((int(bucket[i]), key[0].as_py(), *(y.tobytes() for y in packed), None))
        return pa.table(list(map(list, zip(*rows, strict=True))), schema=_PASSAGES)

    return work


def _first_held(length: int):
    """Phase 3, bucket side: spans of strings that a document with a smaller id holds too."""

    def work(table: pa.Table) -> pa.Table:
        kinds = {"doc_ids": np.int64, "rows": np.int32, "positions": np.int64, "counts": np.uint16, "context": np.uint8}
        parts = {k: [np.frombuffer(x, kind) for x in table[k].to_pylist()] for k, kind in kinds.items()}
        sizes = list(map(len, parts["rows"]))
        ids, row, own, count, text = (np.concatenate(parts[k]) for k in kinds)
        count = count.astype(np.int64)
        page = np.repeat(np.arange(len(sizes)), sizes)
        begin = np.cumsum(count + length - 1) - (count + length - 1)

        # Equal contexts are looked at once, for the smallest id that holds them.
        digest = np.zeros(len(row), np.uint64)
        edges = np.append(begin, len(text))
        for first, last in row_chunks(edges):
            hashes = RangeHashes(text[edges[first] : edges[last]])
            digest[first:last] = hashes.of(begin[first:last] - edges[first], edges[first + 1 : last + 1] - edges[first])
        order = np.lexsort((ids, digest))
        fresh = np.concatenate([[True], np.diff(digest[order]) != 0])[: len(order)]
        context, chosen = np.zeros(len(row), np.int64), order[fresh]
        context[order] = np.cumsum(fresh) - 1
        least = ids[chosen]
        whole = np.flatnonzero(ids > least[context])
        spans = [(whole, own[whole], own[whole] + count[whole] + length - 1)]

        string_of = np.repeat(np.arange(len(chosen)), count[chosen])
        at = ranges(begin[chosen], count[chosen])
        member, group = equal_prefixes(text, at, length)
        if len(member):
            _, group = np.unique(group, return_inverse=True)
            first_id = np.full(group.max() + 1, _LAST)
            np.minimum.at(first_id, group, least[string_of[member]])
            member = np.sort(member[first_id[group] < least[string_of[member]]])
        if len(member):
            cut = np.flatnonzero((np.diff(member) > 1) | (np.diff(string_of[member]) > 0)) + 1
            low, high = member[np.concatenate([[0], cut])], member[np.append(cut, len(member)) - 1]
            owner = string_of[low]
            offset = at[low] - begin[chosen][owner]
            # Every row that holds the context under its smallest id loses the same part of it.
            holders = np.flatnonzero(ids == least[context])
            holders = holders[np.argsort(context[holders], kind="stable")]
            near = np.searchsorted(context[holders], owner), np.searchsorted(context[holders], owner, "right")
            times = near[1] - near[0]
            who = holders[ranges(near[0], times)]
            start = own[who] + np.repeat(offset, times)
            spans.append((who, start, start + np.repeat(high - low + length, times)))

        who, start, end = (np.concatenate(x) for x in zip(*spans, strict=True))
        order = np.argsort(page[who], kind="stable")
        who, start, end = who[order], start[order], end[order]
        edges = np.searchsorted(page[who], np.arange(len(sizes) + 1))
        packed = []
        for p, settled in enumerate(table["settled"].to_pylist()):
            i, j = edges[p], edges[p + 1]
            packed.append(settled if settled is not None else _pack_spans(row[who[i:j]], start[i:j], end[i:j]))
        return pa.table([table["page"], packed], schema=_SPANS)

    return work


def _cut(table: pa.Table, answers: pa.Table) -> pa.Table:
    """Phase 4: the removed spans of each document and the bytes that stay."""
    _, data, offsets, table = _page(table)
    step = np.zeros(len(data) + 1, np.int32)
    for packed in answers["spans"].to_pylist():
        row, start, end = np.frombuffer(packed, np.int64).reshape(3, -1)
        np.add.at(step, offsets[row] + start, 1)
        np.add.at(step, offsets[row] + end, -1)
    gone = np.cumsum(step[:-1]) > 0
    kept_before = np.concatenate([[0], np.cumsum(~gone)])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate([[False], gone])[:-1]))
    ends = np.flatnonzero(gone & (edge[1:] | ~np.concatenate([gone, [False]])[1:])) + 1
    row = np.searchsorted(offsets, starts, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(starts - offsets[row]), pa.array(ends - offsets[row])], ["start", "end"])
    lists = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(offsets))).astype(np.int32), spans)
    columns = [table["doc_id"], np.diff(offsets), lists, binary_array(data[~gone], kept_before[offsets])]
    return pa.table(columns, schema=_KEPT)


def remove_repeated_passages(docs: DataFrame, length: int = 50, page_bytes: int = PAGE_BYTES) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_bytes, the removed `spans` in bytes of
    the input, and the `kept` bytes.

    A byte is removed if it lies in a string of `length` bytes that also starts in a row with a
    smaller doc_id.  Strings are judged on the input, never across documents, and repeats inside
    one document stay.  Null text is empty.  Rows without doc_id come after all others: they lose
    what numbered rows hold and take nothing from anyone.  Rows that share a doc_id take nothing
    from each other.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    gram = min(GRAM_BYTES, length)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, int(total // page_bytes))
    pages = docs.withColumn("page", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(count)))

    anchors = pages.groupBy("page").applyInArrow(_anchors_of(count, length, gram), _ddl(_ANCHORS))
    shared = anchors.groupBy("bucket").applyInArrow(_shared_anchors, _ddl(_SHARED))
    passages = (
        pages.groupBy("page").cogroup(shared.groupBy("page")).applyInArrow(_passages_of(count, length, gram), _ddl(_PASSAGES))
    )
    spans = passages.groupBy("bucket").applyInArrow(_first_held(length), _ddl(_SPANS))
    return pages.groupBy("page").cogroup(spans.groupBy("page")).applyInArrow(_cut, _ddl(_KEPT))
