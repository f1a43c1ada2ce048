"""Token counts and pieces against the tokenizer library called on whole texts."""

from __future__ import annotations

import os
import tracemalloc
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotelake.llm.packing import assign_sequences, best_fit, bin_completion, pack_documents, token_pieces
from quotelake.llm.tokens import TokenizerFile, count_tokens

#: Made-up texts around special strings, controls, contractions and combining marks.
TRICKY = ["It's<|endoftext|>x <|startoftext|> Y", "a\x1cb \x85c　d e", "e ́a é", "ΣΑΣ ΣΑΣ. İi", "  double  space\r\n\ttab ", "don't 12a3 !?'LL", " a​b"]


@pytest.fixture(scope="module")
def whole(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library_and_the_cache_is_used(spark, make_docs, odd_texts, tokenizer_path, whole, scratch):
    texts = [*TRICKY, *odd_texts]
    df, tokenizer = make_docs(list(enumerate(texts))), TokenizerFile(tokenizer_path)
    want = [(i, len((x or "").encode()), len(whole(x))) for i, x in enumerate(texts)]
    assert sorted(map(tuple, count_tokens(df, tokenizer, scratch).collect())) == want
    stored = spark.read.parquet(scratch).count()
    assert stored == len({x or "" for x in texts})
    assert sorted(map(tuple, count_tokens(df, tokenizer, scratch).collect())) == want
    assert spark.read.parquet(scratch).count() == stored
    assert count_tokens(make_docs([]), tokenizer, scratch).collect() == []


def test_sentencepiece_file(make_docs, scratch):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    counts = count_tokens(make_docs(list(enumerate(TRICKY))), TokenizerFile(path), scratch).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in counts) == [(i, len(model.encode(x))) for i, x in enumerate(TRICKY)]


@pytest.mark.parametrize("capacity", [16, 2048])
def test_packing_is_whole_gapless_and_tight(make_docs, odd_texts, tokenizer_path, whole, capacity):
    texts = [*TRICKY, *odd_texts]
    rows = pack_documents(make_docs(list(enumerate(texts))), TokenizerFile(tokenizer_path), capacity).collect()
    want = {}
    for i, text in enumerate(texts):
        ids = [*whole(text), 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            part = ids[start : start + capacity]
            want[i, piece] = (start, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want
    assert len(rows) == len(want)
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(places) <= -(-sum(r.length for r in rows) // capacity) + 1


def test_pieces_hold_the_ids(make_docs, tokenizer_path, whole):
    row = token_pieces(make_docs([(1, TRICKY[0])]), TokenizerFile(tokenizer_path), 2048).first()
    assert np.frombuffer(row.ids, "<u4").tolist() == [*whole(TRICKY[0]), 0]


def test_repeated_rows_and_empty_table(spark, make_docs, tokenizer_path, scratch):
    same = spark.createDataFrame([(1, 0, 0, 5)] * 9, "doc_id long, piece int, start long, length long")
    same.write.parquet(scratch)
    placed = assign_sequences(spark.read.parquet(scratch), 10).collect()
    assert sorted((r.sequence_id, r.offset) for r in placed)[:2] == [(0, 0), (0, 5)]
    assert len({(r.sequence_id, r.offset) for r in placed}) == 9
    assert pack_documents(make_docs([]), TokenizerFile(tokenizer_path)).collect() == []


def test_search_beats_best_fit():
    # Best-fit decreasing puts 6 with 4 and needs a third sequence; 6+2+2 and 4+3+3 need two.
    counts = {4: 1, 3: 2, 6: 1, 2: 2}
    assert sum(n for _, n in best_fit(counts, 10)) == 3
    plan = bin_completion(counts, 10)
    assert sum(n for _, n in plan) == 2
    used = {}
    for fill, times in plan:
        for x in fill:
            used[x] = used.get(x, 0) + times
    assert used == counts


def test_search_covers_all_plans():
    # Three full sequences exist, 4+3+3 twice and 3+3+2+2, but no tight filling used as often as it fits leads there.
    assert sum(n for _, n in bin_completion({4: 2, 3: 6, 2: 2}, 10)) == 3


def test_plan_search_keeps_no_copy_of_the_lengths_for_each_step():
    counts = {length: 1 for length in range(334, 1000)}
    tracemalloc.start()
    try:
        plan = bin_completion(counts, 1000, steps=600)
        assert tracemalloc.get_traced_memory()[1] < 10_000_000
    finally:
        tracemalloc.stop()
    assert sorted(x for fill, times in plan for x in fill * times) == sorted(counts)
