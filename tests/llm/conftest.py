"""Small invented documents with odd rows, shared by the tests of text operators."""

from __future__ import annotations

import os
import random

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size long, keep string"


@pytest.fixture
def make_docs(spark):
    """Documents from (doc_id, text[, source]) tuples, with extra columns named like the operators' own."""

    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or ""), "r", 1, None) for r in rows]
        return spark.createDataFrame(full, DOC_SCHEMA)

    return make


@pytest.fixture
def odd_texts():
    """Made-up texts: random phrases in several scripts, repeats, nulls, blanks and one very long text."""
    rnd = random.Random(5)
    phrases = ["".join(rnd.choice("abcdé ßЖ字\t") for _ in range(rnd.randint(15, 80))) for _ in range(14)]
    texts = [rnd.choice(["\n", " ", "."]).join(rnd.choices(phrases, k=rnd.randint(0, 6))) for _ in range(80)]
    return [*texts, None, "", " ", "\n\n", "A", phrases[0] * 400, texts[3], texts[3]]


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
