"""Line removal against a plain version on one machine."""

from __future__ import annotations

import re
from collections import defaultdict

from quotelake.llm.lines import drop_repeated_lines

WHITE = " \t\n\x0b\x0c\r"


def by_hand(rows, min_chars, min_docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(WHITE))

    holders = defaultdict(set)
    rank = lambda doc_id: -1 if doc_id is None else doc_id
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(rank(doc_id))
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        gone = [len(key(x)) >= min_chars and len(holders[key(x)]) >= min_docs and max(holders[key(x)]) != rank(doc_id) for x in lines]
        kept = "\n".join(x for x, g in zip(lines, gone, strict=True) if not g)
        result.append((doc_id, len(lines), sum(gone), None if text is None else kept))
    return sorted(result, key=str)


def found(df, **limits):
    rows = drop_repeated_lines(df, **limits).collect()
    return sorted(((r.row.doc_id, r.n_lines, r.n_dropped, r.text) for r in rows), key=str)


def test_equals_plain_version(make_docs, odd_texts):
    common = ["  A line that MANY documents hold, with white space. ", "a line that many documents hold, with white space.", "Ж" * 39, "Ж" * 40]
    rows = [(i if i % 9 else None, f"{text or ''}\n{common[i % 4]}\nend {i}") for i, text in enumerate(odd_texts)]
    rows += [(7, None), (8, ""), (3, common[0] + "\n" + common[0]), (3, common[0] + "\n" + common[0]), (500, common[3] + "\n\n" + common[3])]
    assert found(make_docs(rows)) == by_hand(rows, 40, 5)
    assert found(make_docs(rows), min_chars=3, min_docs=2) == by_hand(rows, 3, 2)


def test_columns_stay_and_empty_table(make_docs):
    df = make_docs([(1, "x")])
    assert drop_repeated_lines(df).select("row.*", "text").columns == [c for c in df.columns if c != "text"] + ["text"]
    assert drop_repeated_lines(make_docs([])).collect() == []
