"""Words of many texts at once, as byte ranges in Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from quotelake.llm.batches import BYTE_CODES, CHUNK_BYTES, RangeHashes, row_chunks, utf8

#: Letters, digits and every byte of characters beyond ASCII.
WORD_BYTES = np.zeros(256, np.uint8)
WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


@dataclass(frozen=True)
class Words:
    """The words of rows `first` to `last` of a column: where each starts and ends in `data`, its row
    counted from `first`, and its hash.  `offsets` says where each row starts in `data`."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    hashes: np.ndarray

    def per_row(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.last - self.first)


def words(column, classes: np.ndarray, codes: np.ndarray = BYTE_CODES, limit: int = CHUNK_BYTES) -> Iterator[Words]:
    """The words of a text column, chunk by chunk of whole rows of about `limit` bytes.  A word is a
    longest run of bytes of one class; bytes of class 0 part words.  Null counts as empty."""
    data, offsets = utf8(column)
    for first, last in row_chunks(offsets, limit):
        part, own = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        kind = classes[part]
        edge = np.ones(len(part) + 1, bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        edge[own] = True
        edges = np.flatnonzero(edge)
        is_word = kind[edges[:-1]] > 0
        starts, ends = edges[:-1][is_word], edges[1:][is_word]
        row = np.searchsorted(own, starts, "right") - 1
        yield Words(first, last, part, own, starts, ends, row, RangeHashes(part, codes).of(starts, ends))
