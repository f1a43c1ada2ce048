"""Near-duplicate groups against all pairs of full shingle sets."""

from __future__ import annotations

import random
import re

import pytest

from quotelake.llm import near_duplicates
from quotelake.llm.near_duplicates import near_duplicate_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_hand(rows, percent=85):
    sets = [shingles(text) for _, text in rows]
    parent = {doc_id: doc_id for doc_id, _ in rows if doc_id is not None}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (a, _) in enumerate(rows):
        for j, (b, _) in enumerate(rows[:i]):
            if a is not None and b is not None and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return sorted(((d, len(s), None if d is None else root(d)) for (d, _), s in zip(rows, sets, strict=True)), key=str)


def found(df, **parameters):
    return sorted(map(tuple, near_duplicate_groups(df, **parameters).collect()), key=str)


def edited(rnd, words, times):
    words = list(words)
    for _ in range(times):
        words[rnd.randrange(len(words))] = f"w{rnd.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("members", "hubs"), [(500, 256), (7, 3)])
def test_equals_all_pairs(make_docs, odd_texts, monkeypatch, members, hubs):
    monkeypatch.setattr(near_duplicates, "MEMBERS", members)
    monkeypatch.setattr(near_duplicates, "HUBS", hubs)
    rnd = random.Random(4)
    rows = list(enumerate(odd_texts))
    for group in range(12):
        words = [f"w{rnd.randrange(500)}" for _ in range(rnd.choice([3, 30, 300]))]
        rows += [(None, edited(rnd, words, rnd.randrange(1 + len(words) // 25))) for _ in range(1 + 3 * group)]
    rnd.shuffle(rows)
    rows = [(i if i % 40 else None, text) for i, (_, text) in enumerate(rows)]
    rows += [(5, "A b C d E f"), (9, "a B\tc d e\nF"), (9, "another text with the same id here"), (11, "ANOTHER text with the same id here")]
    assert found(make_docs(rows)) == by_hand(rows)


def test_chain_is_one_group(make_docs):
    # Each text differs from the next in a few words, and the ends have little in common.
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(30):
        words[i * 13 % 400] = f"new{i}"
        rows.append((100 - i, " ".join(words)))
    assert found(make_docs(rows)) == by_hand(rows)
    assert {r[2] for r in found(make_docs(rows))} == {71}


def test_empty_table(make_docs):
    assert near_duplicate_groups(make_docs([])).collect() == []
