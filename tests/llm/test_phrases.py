"""Phrases and their scores against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from quotelake.llm.jobs import phrase_collocations
from quotelake.llm.phrases import collocations


def every_phrase(rows, least=100, top=2000):
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            found[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = []
    for lang, f in found.items():
        many = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i : i + k] for q, b in many.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if b >= many[q[i : i + k]]}
        scored = []
        for p in many.keys() - inside:
            cuts = [(1000 * many[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -many[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("bits", [64, 9])
def test_phrases_equal_plain_counts(spark, odd_texts, bits):
    # With 9 bits many phrases share a fingerprint, and are told apart by their text.
    rnd = random.Random(4)
    usual = ["Of the", "in", "New\tYork  City", "to be or not", "ÖL", "x"]
    texts = [rnd.choice([" ", ", ", "\n"]).join(rnd.choice([*usual, f"w{rnd.randrange(40)}"]) for _ in range(rnd.randint(0, 30))) for _ in range(400)]
    rows = [(i, rnd.choice(["en", "de", None]), t) for i, t in enumerate([*texts, *odd_texts, "again and " * 20_000])] + [(3, "en", texts[4]), (None, "en", texts[5])] * 2
    docs = spark.createDataFrame([(*r, 1, "p") for r in rows], "doc_id long, lang string, text string, n int, phrase string")
    got = collocations(docs.repartition(3), 20, top=60, fingerprint_bits=bits)
    assert sorted(map(tuple, got.collect())) == every_phrase([r[1:] for r in rows], 20, 60)
    assert collocations(docs.limit(0)).collect() == []


def test_phrase_collocations(spark, sf001):
    got = phrase_collocations(spark, sf001)
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, got.collect())) == every_phrase(map(tuple, rows))
    assert got.schema.simpleString() == "struct<lang:string,rank:int,phrase:string,a:bigint,l:bigint,r:bigint,n:bigint,score:bigint>"
