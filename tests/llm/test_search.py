"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from quotelake.llm import search
from quotelake.llm.jobs import benchmark_matches


def terms(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def every_score(docs, items, top=10):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = [x for x in held if x[1]]
    count, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    found = []
    for item, own in wanted.items():
        scored = []
        for doc_id, c in held:
            norm = 10 + 90 * sum(c.values()) * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in own if t in c)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        found += [(item, rank, x[3], -x[0]) for rank, x in enumerate(sorted(scored)[:top], 1)]
    return sorted(found, key=str)


def result(df):
    return sorted(map(tuple, df.select("item_id", "rank", "doc_id", "score").collect()), key=str)


def test_search_equals_scoring_everything(spark, make_docs, odd_texts, monkeypatch):
    rnd = random.Random(3)
    vocabulary = [f"w{int(rnd.paretovariate(0.7)) % 900}" for _ in range(4000)]
    texts = [" ".join(rnd.choices(vocabulary, k=rnd.randint(1, 80))).title() for _ in range(1500)]
    texts += [texts[7]] * 300 + odd_texts + ["Word " * 50_000]
    rows = [*enumerate(texts), (None, texts[7]), (5, texts[5])]
    items = [(i, " ".join(rnd.choices(vocabulary, k=rnd.randint(1, 30)))) for i in range(40)]
    items += [(50, texts[7]), (51, None), (52, "?!"), (53, "absent"), (None, "w1"), (54, texts[9]), (54, "w3 w3"), (55, odd_texts[4])]
    asked = spark.createDataFrame(items, "item_id long, text string")
    want = every_score(rows, items)
    assert result(search.search(make_docs(rows).repartition(3), asked)) == want
    monkeypatch.setattr(search, "QUERY_BLOCK", 9)
    assert result(search.search(make_docs(rows), asked)) == want
    assert result(search.search(make_docs([]), asked)) == []
    assert result(search.search(make_docs(rows), asked.limit(0))) == []


def test_benchmark_matches(spark, sf0001):
    got = benchmark_matches(spark, sf0001)
    docs, items = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "benchmark"))
    assert result(got) == every_score([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert got.schema.simpleString() == "struct<item_id:bigint,rank:int,doc_id:bigint,score:bigint>"
