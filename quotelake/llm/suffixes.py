"""Sorting fixed-length prefixes of suffixes in two regimes, and finding those that are equal.

Suffixes are first sorted on a few 8-byte characters, each level only within groups that agree so
far (multikey quicksort).  Natural text leaves groups there that share very long prefixes.  Those
are ordered by blind tries: a trie keeps only where its strings branch and on which byte, so each
suffix is compared with one leaf of its group instead of level by level.
"""

from __future__ import annotations

import numpy as np

SHALLOW_BYTES = 16


def _characters(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one number that sorts like them.  `text` must be
    padded by 8 bytes."""
    view = np.lib.stride_tricks.as_strided(text[:8].view(np.uint64), (len(text) - 7,), (1,))
    return view[at].byteswap()


def _regroup(order: np.ndarray, group: np.ndarray, keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sort members by group and keys, number the groups anew and drop members left alone."""
    by = np.lexsort([*reversed(keys), group]) if len(group) and group[-1] else np.lexsort(keys[::-1])
    order, group = order[by], group[by]
    new = group[1:] != group[:-1]
    for key in keys:
        key = key[by]
        new |= key[1:] != key[:-1]
    edge = np.concatenate([[True], new, [True]])[: len(order) + 1]
    shared = ~(edge[:-1] & edge[1:])
    return order[shared], (np.cumsum(edge[:-1]) - 1)[shared]


def equal_prefixes(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices into `starts` of the suffixes whose first `length` bytes some other suffix shares,
    and a number for each such group of equal prefixes.  Every suffix must be `length` long."""
    text = np.concatenate([text, np.zeros(8 + length, np.uint8)])
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    depth = 0
    while depth + 8 <= min(SHALLOW_BYTES, length) and len(order):
        order, group = _regroup(order, group, [_characters(text, starts[order] + depth)])
        depth += 8

    found, numbers, used = [], [], 0
    while len(order):
        edge = np.concatenate([[True], group[1:] != group[:-1]])
        number = np.cumsum(edge) - 1
        leaf = order[np.flatnonzero(edge)][number]
        branch = np.full(len(order), length)
        for at in range(depth - depth % 8, length, 8):
            open_ = np.flatnonzero(branch == length)
            ours, theirs = (_characters(text, starts[x[open_]] + at) for x in (order, leaf))
            differ = ours != theirs
            gap = (ours[differ] ^ theirs[differ]).astype(">u8").view(np.uint8).reshape(-1, 8)
            branch[open_[differ]] = np.minimum(length, at + (gap != 0).argmax(axis=1))
        same = branch == length
        take = same & (np.bincount(number, same) > 1)[number]
        found.append(order[take])
        numbers.append(used + number[take])
        used += number[-1] + 1
        order, group, branch = order[~same], group[~same], branch[~same]
        if len(order):
            order, group = _regroup(order, group, [branch, text[starts[order] + branch]])
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(numbers)
