"""The mix against targets worked out step by step, and its limits."""

from __future__ import annotations

import random
import re

from quotelake.llm.mixing import mix_sources, mixed_documents


def targets(sizes):
    """Share by weight, cut what is above three times a source's size, share the rest again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), {}
    while True:
        open_ = [s for s in names if s not in capped]
        left = total - sum(capped.values())
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = [s for s in open_ if share[s] > 3 * sizes[s]]
        if not above:
            return capped | share
        capped |= {s: 3 * sizes[s] for s in above}


def make_rows():
    rnd = random.Random(2)
    rows = [(i, "w " * rnd.randint(1, 60), rnd.choice(["a", "é", "B", "c", "c", "c", "c", "c", None])) for i in range(900)]
    return [*rows, (901, None, "a"), (902, " \t ", "z"), (903, "x y z", "tiny"), (None, "one two", "a"), (None, "one two", "a")]


def test_targets_limits_and_repeats(make_docs):
    rows = make_rows()
    got = mix_sources(make_docs(rows)).collect()
    assert len(got) == len(rows)
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes, taken = {}, {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + size(text)
    want = targets(sizes)
    for r in got:
        assert r.size == size(r.row.text)
        assert r.source_size == sizes[r.row.source]
        assert abs(r.target - want[r.row.source]) < 1e-6 * (1 + r.target)
        assert r.taken == r.times * r.size <= 3 * r.size
        taken[r.row.source] = taken.get(r.row.source, 0) + r.taken
    assert all(abs(taken[s] - want[s]) <= 61 for s in sizes)
    assert abs(sum(taken.values()) - sum(sizes.values())) <= 200
    again = mix_sources(make_docs(rows[::-1])).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_mix_is_interleaved_and_keeps_columns(make_docs):
    df = make_docs(make_rows())
    mix = mixed_documents(df)
    assert mix.columns == df.columns
    rows = mix.collect()
    half = rows[: len(rows) // 2]
    share = lambda part: sum(len(r.text or "") for r in part if r.source == "c") / sum(len(r.text or "") for r in part)
    assert abs(share(half) - share(rows)) < 0.05


def test_tables_without_rows_or_words(make_docs):
    assert mix_sources(make_docs([])).collect() == []
    assert [r.taken for r in mix_sources(make_docs([(1, None), (2, "")])).collect()] == [0, 0]
