"""Quality: held-out accuracy on made-up junk, odd rows, and the columns of the job."""

from __future__ import annotations

import random

from quotelake.llm.jobs import document_quality
from quotelake.llm.quality import fit_quality, score_quality


def test_quality_of_held_out_documents(spark, make_docs):
    # Made-up junk: words in lists between bars, or shouted.
    rnd, rows = random.Random(1), []
    for i in range(900):
        own, junk = [f"word{rnd.randrange(3000)}" for _ in range(rnd.randint(8, 120))], i % 5 == 0
        rows.append((i, " | ".join(own) if junk and i % 2 else "!! ".join(own).upper() if junk else " ".join(own) + ".", int(not junk)))
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:600]] + [(None, 1), (-1, None), (-2, 0)], "doc_id long, quality int")
    docs = make_docs([r[:2] for r in rows])
    model = fit_quality(docs, labels)
    got = {r.row.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert len(got) == 900
    assert sum((got[i] >= 0.7) == (good == 1) for i, _, good in rows[600:]) >= 297
    # The same sample gives the same model, however its rows are dealt.
    again = fit_quality(docs.repartition(5), labels)
    assert (again.weights == model.weights).all() and again.start == model.start
    odd = make_docs([(1, None), (2, ""), (3, " \n"), (None, "word1"), (4, "word1 word2 " * 100_000), (4, "|")])
    scores = score_quality(odd, model).collect()
    assert len(scores) == 6 and all(0 <= r.score <= 1 for r in scores)
    assert len({r.score for r in scores if r.row.doc_id in (1, 2, 3)}) == 1
    assert score_quality(make_docs([]), model).collect() == []
    empty = fit_quality(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, empty).collect()} == {0.5}


def test_document_quality(spark, sf001):
    got = document_quality(spark, sf001)
    assert got.schema.simpleString() == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null")
    rows = got.join(labels, "doc_id").where("held_out").select("score", "predicted", "quality").collect()
    assert all(r.predicted == int(r.score >= 0.7) for r in rows)
    assert sum(r.predicted == r.quality for r in rows) >= 0.9 * len(rows)
    assert got.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
