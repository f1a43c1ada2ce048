"""Fingerprints: equal texts, edits and unrelated texts."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelake.llm import batches, fingerprints
from quotelake.llm.fingerprints import fingerprint, fingerprint_likeness, fingerprint_texts, likeness


def test_equal_texts_wherever_they_stand(odd_texts):
    alone = [fingerprint_texts(pa.array([x], pa.string()))[0] for x in odd_texts]
    assert fingerprint_texts(pa.array(odd_texts, pa.string())) == alone
    assert len(set(alone)) == len({x or "" for x in odd_texts})


def test_edits_shift_nothing_else():
    rnd = random.Random(6)
    text = lambda n: " ".join("".join(rnd.choices("abcdeéfghi", k=rnd.randint(2, 9))) for _ in range(n))
    one, other = text(800), text(800)
    marks = lambda *texts: fingerprint_texts(pa.array(texts, pa.string()))
    a, b, inserted, half = marks(one, other, "new words " + one[:2000] + " more new words " + one[2000:], one[: len(one) // 2] + other[: len(one) // 2])
    assert fingerprint_likeness(a, a) == 1
    assert fingerprint_likeness(a, b) == 0
    assert fingerprint_likeness(a, inserted) > 0.93
    assert 0.4 < fingerprint_likeness(a, half) < 0.6
    assert fingerprint_likeness("", a) == 0 and fingerprint_likeness("", "") == 1


def test_long_texts_are_walked_in_blocks(monkeypatch):
    rnd = random.Random(8)
    text = "".join(rnd.choices("abcdeéf gh", k=60_000)) + "same " * 3_000
    whole = fingerprint_texts(pa.array([text], pa.string()))
    monkeypatch.setattr(fingerprints, "CHUNK_BYTES", 1_000)
    assert fingerprint_texts(pa.array(["a", text, None], pa.string()).slice(1, 1)) == whole
    monkeypatch.setattr(batches.row_chunks, "__defaults__", (1_000,))
    assert fingerprint_texts(pa.array(["a", text, None], pa.string()))[1:] == [*whole, ""]


def test_columns(make_docs, odd_texts):
    df = make_docs(list(enumerate(odd_texts))).withColumn("mark", fingerprint("text"))
    rows = df.select("mark", likeness("mark", F.lead("mark").over(Window.orderBy("doc_id"))).alias("near")).collect()
    assert [r.mark for r in rows] == fingerprint_texts(pa.array(odd_texts, pa.string()))
    assert all(0 <= r.near <= 1 for r in rows)
    assert make_docs([]).select(fingerprint("text")).collect() == []
