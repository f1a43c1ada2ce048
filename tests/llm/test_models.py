"""Toxicity, language and neighbours: held-out accuracy, brute force and odd rows."""

from __future__ import annotations

import random

import numpy as np

from quotelake.llm.language import identify_language, learn_languages
from quotelake.llm.neighbours import nearest_neighbours
from quotelake.llm.toxicity import fit_toxicity, score_toxicity


def sentences(rnd, count):
    return [" ".join(f"word{rnd.randrange(300)}" for _ in range(rnd.randint(3, 12))) for _ in range(count)]


def test_toxicity_finds_documents_and_sentences(spark, make_docs):
    # Made-up rude words: a document is toxic if one of its sentences holds one.
    rnd, rows = random.Random(1), []
    for i in range(900):
        own, toxic = sentences(rnd, rnd.randint(1, 15)), int(i % 6 == 0)
        if toxic:
            own[rnd.randrange(len(own))] += f", you {rnd.choice(['grumblefoot', 'nogwit', 'snarkel'])}"
        rows.append((i, ". ".join(own).capitalize(), toxic))
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:600]] + [(None, 1), (-1, None), (-2, 1)], "doc_id long, toxic int")
    model = fit_toxicity(make_docs([r[:2] for r in rows] + [(-2, None)]), labels)
    tested = make_docs([r[:2] for r in rows[600:]] + [(None, None), (1, ""), (2, "?!")])
    got = score_toxicity(tested, model).collect()
    assert len(got) == 303
    toxic_ids = {r[0] for r in rows[600:] if r[2]}
    for r in got:
        toxic = r.row.doc_id in toxic_ids
        assert (r.score >= 0.5) == toxic
        blamed = [r.row.text.encode()[s.start : s.end] for s in r.sentences]
        assert bool(blamed) == toxic
        assert all(any(w in b for w in (b"grumblefoot", b"nogwit", b"snarkel")) for b in blamed)
    assert score_toxicity(make_docs([]), model).collect() == []
    empty = fit_toxicity(make_docs([]), labels)
    assert all(r.score < 0.5 for r in score_toxicity(make_docs([(1, "word")]), empty).collect())
    # Length alone makes no document toxic.
    long = make_docs([(1, ". ".join(sentences(rnd, 20_000))), (2, "Neutral. " * 20_000)])
    assert all(r.score < 0.5 and not r.sentences for r in score_toxicity(long, model).collect())
    assert [r.score for r in score_toxicity(long, empty).collect()] == [0, 0]


def test_languages(spark, make_docs):
    rnd = random.Random(2)
    syllables = {"xa": ["ka", "ti", "ro", "mu"], "xb": ["sch", "ein", "öd", "ar"], "xc": ["жа", "ти", "ро", "му"]}
    text = lambda lang, n: " ".join("".join(rnd.choices(syllables[lang], k=3)) for _ in range(n)).title()
    train = [(text(lang, rnd.randint(1, 60)), lang) for lang in syllables for _ in range(60)]
    profiles = learn_languages(spark.createDataFrame([*train, (None, "xa"), ("12", "xb"), ("x", None)], "text string, lang string"))
    assert list(profiles) == ["xa", "xb", "xc"]
    want = {i: lang for i, lang in enumerate(list(syllables) * 40)}
    tested = make_docs([(i, text(lang, 1 + i)) for i, lang in want.items()] + [(-1, None), (-2, ""), (-3, "12 !\n")])
    got = identify_language(tested, profiles).collect()
    assert {r.row.doc_id: r.lang_pred for r in got} == want | {-1: "und", -2: "und", -3: "und"}
    assert all(0 <= r.score <= 1 for r in got)
    assert [r.lang_pred for r in identify_language(make_docs([(1, "kati")]), {}).collect()] == ["und"]
    # A single letter gets the same language whatever other texts are beside it.
    alone, beside = (identify_language(make_docs(x).coalesce(1), profiles).where("row.doc_id = 1").first() for x in ([(1, "ж")], [(1, "ж"), (2, "kati")]))
    assert alone.lang_pred == beside.lang_pred == "xc" and abs(alone.score - beside.score) < 1e-6
    assert learn_languages(spark.createDataFrame([], "text string, lang string")) == {}


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 24))
    data = (centres[rng.integers(0, 20, 3000)] + 0.3 * rng.normal(size=(3000, 24))).astype(np.float32)
    data[1500:1520] = data[7]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(9000, None), (9100, [0.0] * 24), (9200, [None] * 24), (9300, [float("nan")] * 24), (9400, [float("inf")] * 24), (None, [1.0] * 24), (9500, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_neighbours(df, df.where("vec_id % 100 = 0 or vec_id = 7"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == {*range(0, 3000, 100), 7}
    exact, hits = data.astype(np.float64), 0
    for query, found in got.items():
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(3000), distance)) if i != query][:10]
        hits += len(set(best) & {i for i, _ in found})
        assert len(found) == 10
        assert all(abs(distance[i] - score) < 1e-9 for i, score in found)
    assert hits >= 0.98 * 10 * len(got)
    assert [i for i, _ in got[7]] == list(range(1500, 1510))


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (0, [1.0, 0.5])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest_neighbours(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1)]
    assert nearest_neighbours(df.limit(0), df.limit(0)).collect() == []
