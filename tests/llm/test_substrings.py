"""Passage removal against a brute-force version that looks at every string of every document."""

from __future__ import annotations

import numpy as np
import pytest

from quotelake.llm.substrings import remove_repeated_passages
from quotelake.llm.suffixes import equal_prefixes


def by_hand(rows, length):
    order = [(10**18 if doc_id is None else doc_id, (text or "").encode()) for doc_id, text in rows]
    first = {}
    for doc_id, data in order:
        for i in range(len(data) - length + 1):
            first[data[i : i + length]] = min(first.get(data[i : i + length], doc_id), doc_id)
    result = []
    for (doc_id, data), (shown, _) in zip(order, rows, strict=True):
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first[data[i : i + length]] < doc_id:
                gone[i : i + length] = b"\1" * length
        runs = len([x for x in bytes(gone).split(b"\0") if x])
        result.append((shown, len(data), sum(gone), runs, bytes(c for c, x in zip(data, gone, strict=True) if not x)))
    return sorted(result, key=str)


def found(df, length, page_bytes):
    rows = remove_repeated_passages(df, length, page_bytes).collect()
    return sorted(((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), bytes(r.kept)) for r in rows), key=str)


@pytest.mark.parametrize(("length", "page_bytes"), [(50, 2000), (50, 1 << 22), (20, 5000)])
def test_equals_brute_force(make_docs, odd_texts, length, page_bytes):
    rows = [(i % 70 if i % 13 else None, text) for i, text in enumerate(odd_texts)]
    assert found(make_docs(rows), length, page_bytes) == by_hand(rows, length)


def test_many_copies_and_repeats_inside_a_document(make_docs):
    passage = "The same passage of more than fifty bytes, in every document here. "
    rows = [(i, passage * (1 + i % 3) + str(i)) for i in range(60)]
    assert found(make_docs(rows), 50, 1000) == by_hand(rows, 50)


def test_empty_table(make_docs):
    assert remove_repeated_passages(make_docs([])).collect() == []


def test_equal_prefixes_finds_every_group():
    rng = np.random.default_rng(3)
    text = rng.integers(97, 99, 4000).astype(np.uint8)
    text[1000:1200] = text[3000:3200] = text[:200]
    starts = np.arange(len(text) - 30)
    member, group = equal_prefixes(text, starts, 30)
    strings = {}
    for i in starts:
        strings.setdefault(text[i : i + 30].tobytes(), set()).add(int(i))
    got = {}
    for i, g in zip(member, group, strict=True):
        got.setdefault(int(g), set()).add(int(i))
    assert sorted(map(sorted, got.values())) == sorted(sorted(x) for x in strings.values() if len(x) > 1)
