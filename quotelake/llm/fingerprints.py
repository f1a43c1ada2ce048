"""Fingerprints that survive edits: digests of chunks whose borders the text itself decides.

A gear hash of the last 16 bytes marks possible borders.  Chunk lengths are normalised: short of
the usual length only rare marks count, beyond it frequent ones, and every chunk ends at the
greatest length.  An edit changes the chunks that it touches, and the borders after it fall where
they fell before.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType

from quotelake.llm.batches import CHUNK_BYTES, RangeHashes, row_chunks, utf8

LEAST, USUAL, MOST = 8, 32, 128
RARE_MARK, FREQUENT_MARK = 0xFC00, 0xF000
_GEAR = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 16, 256, dtype=np.uint16)


def _next_mark(marked: np.ndarray) -> np.ndarray:
    """For each position the first marked one from there on."""
    at = np.where(marked, np.arange(len(marked)), len(marked))
    return np.append(np.minimum.accumulate(at[::-1])[::-1], len(marked))


def chunk_starts(data: np.ndarray, offsets: np.ndarray, begin: int = 0) -> np.ndarray:
    """Where chunks begin in texts that lie one after the other, from `begin` on; every text begins one."""
    n = len(data)
    gear, span = _GEAR[data], 1
    while span < 16:
        gear[span:] = gear[span:] + (gear[:-span] << span)
        span *= 2
    at = np.arange(n)
    # A mark must not depend on the text before.
    inside = at - np.repeat(offsets[:-1], np.diff(offsets)) >= 15
    early, late = np.minimum(at + LEAST, n), np.minimum(at + USUAL, n)
    rare = _next_mark(inside & (gear & RARE_MARK == 0))[early] + 1
    frequent = _next_mark(inside & (gear & FREQUENT_MARK == 0))[late] + 1
    following = np.where(rare <= at + USUAL, rare, np.minimum(frequent, at + MOST))
    ends = np.repeat(offsets[1:], np.diff(offsets))
    following = np.minimum(following, ends).tolist()
    starts, position = [], begin
    while position < n:
        starts.append(position)
        position = following[position]
    return np.array(starts, np.int64)


def _values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """40 bits of each chunk's digest, and its length."""
    return RangeHashes(data).of(starts, ends) & np.uint64(0xFFFFFFFFFF00) | (ends - starts).astype(np.uint64)


def _long_text_values(data: np.ndarray) -> Iterator[np.ndarray]:
    """The values of one text's chunks, walked in blocks so that memory stays bounded."""
    position = 0
    while position < len(data):
        # A mark looks back 15 bytes.
        first = max(0, position - 15)
        block = data[first : position + CHUNK_BYTES]
        starts = chunk_starts(block, np.array([0, len(block)]), position - first)
        ends = np.append(starts[1:], len(block))
        if first + len(block) < len(data):
            # The block may have cut the last chunk; the next one begins with it.
            starts, ends = starts[:-1], ends[:-1]
        yield _values(block, starts, ends)
        position = first + int(ends[-1])


def fingerprint_texts(texts: pa.Array) -> list[str]:
    """Fingerprints as text: eight characters for each distinct chunk, sorted, which hold 40 bits of
    digest and the chunk's length.  Null and empty texts have an empty fingerprint."""
    data, offsets = utf8(texts)
    result = []
    for first, last in row_chunks(offsets):
        own = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        if len(part) > CHUNK_BYTES and last == first + 1:
            value = np.unique(np.concatenate(list(_long_text_values(part))))
            row = np.zeros(len(value), np.int64)
        else:
            starts = chunk_starts(part, own)
            value = _values(part, starts, np.append(starts[1:], len(part)) if len(starts) else starts)
            row = np.searchsorted(own, starts, "right") - 1
            order = np.lexsort((value, row))
            value, row = value[order], row[order]
            fresh = np.concatenate([[True], (np.diff(value) != 0) | (np.diff(row) != 0)])[: len(row)]
            value, row = value[fresh], row[fresh]
        packed = np.ascontiguousarray(value.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:])
        text = base64.b64encode(packed.tobytes()).decode()
        edges = 8 * np.searchsorted(row, np.arange(last - first + 1))
        result += [text[i:j] for i, j in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
    return result


def fingerprint_likeness(one: str | None, other: str | None) -> float:
    """The share of the longer text's chunks, weighted by length, that the other holds too: how far
    each contains the other.  1 for equal fingerprints, 0 if nothing is shared."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = ({x[i : i + 8] for i in range(0, len(x), 8)} for x in (one, other))
    weigh = lambda chunks: int(np.frombuffer(base64.b64decode("".join(chunks)), np.uint8)[5::6].sum(dtype=np.int64))
    common = a & b
    return weigh(common) / max(weigh(a), weigh(b)) if common else 0.0


@arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """`fingerprint_texts` for a column."""
    return pa.array(fingerprint_texts(text), pa.string())


@arrow_udf(DoubleType())
def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """`fingerprint_likeness` for two columns of fingerprints."""
    return pa.array([fingerprint_likeness(a.as_py(), b.as_py()) for a, b in zip(one, other, strict=True)], pa.float64())
