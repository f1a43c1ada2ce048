"""The pipeline from documents to packed sequences, on the smallest tables and on odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline


def test_whole_run(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.count() > 0
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_and_odd_rows(spark, make_docs, sf0001, name, stage):
    df = make_docs([(1, None), (2, ""), (None, "no id"), (None, None), (3, "x y z\nw"), (4, "other words here", None)])
    result = stage(spark, df, sf0001)
    assert result.schema.simpleString() == df.schema.simpleString()
    if name != "source mix":
        assert result.count() == 6
    assert stage(spark, make_docs([]), sf0001).count() == 0


def test_near_duplicates_leave_one(spark, make_docs, sf0001):
    text = " ".join(f"w{i}" for i in range(200))
    df = make_docs([(5, text), (3, text + " end"), (9, text), (4, "something else")])
    assert sorted(r.doc_id for r in corpus_pipeline.remove_near_duplicates(spark, df, sf0001).collect()) == [3, 4]


def test_near_duplicates_are_judged_by_row(spark, make_docs, sf0001):
    text, other = (" ".join(f"{x}{i}" for i in range(200)) for x in "wv")
    rows = [(5, text), (3, text + " end"), (5, "unique text"), (None, text), (None, other), (None, other), (8, "twice"), (8, "twice"), (9, None), (9, None)]
    kept = corpus_pipeline.remove_near_duplicates(spark, make_docs(rows), sf0001).collect()
    want = [(3, text + " end"), (5, "unique text"), (None, other), (8, "twice"), (9, None), (9, None)]
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted(want, key=str)


def test_near_duplicates_link_from_80_percent(spark, make_docs, sf0001):
    # With the last 19, 21 or 22 of 200 words changed, 82, 81 or 79.8 % of all shingles are common.
    words = [f"w{i}" for i in range(200)]
    for changed, left in ((19, [1]), (21, [1]), (22, [1, 2])):
        other = words[:-changed] + [f"new{i}" for i in range(changed)]
        df = make_docs([(1, " ".join(words)), (2, " ".join(other))])
        assert sorted(r.doc_id for r in corpus_pipeline.remove_near_duplicates(spark, df, sf0001).collect()) == left
