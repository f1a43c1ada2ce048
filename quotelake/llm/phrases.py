"""Frequent phrases whose parts occur together more often than chance.

Every n-gram of words has a 64-bit fingerprint, computed for all positions at once from prefix
polynomials.  Fingerprints are counted first; frequent ones get a pointer to one occurrence, where
they are turned back into text.  An n-gram can only be frequent if all shorter ones inside it are, so
what was frequent before is kept as a bitmap of fixed size, and n-grams that miss it are not counted.
The bitmap never hides a frequent n-gram; when it fills up it only saves less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.batches import FOLDED_CODES, mix
from quotelake.llm.storage import written
from quotelake.llm.words import Words, words

LONGEST = 5
#: Size of the bitmap of frequent fingerprints: 8 MB.
FILTER_BITS = 26
FINGERPRINT_BITS = 64
_GAPS, _ENDS = b"\t ", b".,;:!?\n\x0b\x0c\r"
_CLASSES = np.ones(256, np.uint8)
_CLASSES[list(_GAPS + _ENDS)] = 0
_IS_END = np.zeros(256, np.int32)
_IS_END[list(_ENDS)] = 1
_STEP, _SECOND = np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9E6C63D0876A9A99)
_LOCATED = "fingerprint bigint, low_check bigint, high_check bigint, n bigint, pointer struct<doc_id:bigint,text_key:bigint,start:bigint,end:bigint>"

_A_TO_Z, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _in_filter(bits: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    at = fingerprints >> np.uint64(64 - FILTER_BITS)
    return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _filter(frequent: DataFrame) -> np.ndarray:
    """A bitmap with the bits of all rows' fingerprints set: at most 2**20 numbers reach the driver."""
    at = F.shiftrightunsigned("fingerprint", 64 - FILTER_BITS)
    by_word = frequent.groupBy(F.shiftright(at, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(fingerprint, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
    found = by_word.toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint8)


def _grams(chunk: Words, languages: np.ndarray, sizes: range, frequent: np.ndarray | None, narrow: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """For each size: the fingerprints of all n-grams within one piece of text, a second hash of each,
    the place of its first word, and its size.  N-grams around one that is not in `frequent` are
    left out: from three words on, that holds pairs, before that it holds words."""
    piece = np.concatenate([[0], np.cumsum(_IS_END[chunk.data])])[chunk.starts]
    place = np.arange(len(chunk.row))
    language = languages[chunk.first + chunk.row]

    def fingerprint(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        one = other = language[first]
        for i in range(size):
            one, other = one * _STEP + chunk.hashes[first + i], other * _SECOND + mix(chunk.hashes[first + i])
        return mix(one) >> np.uint64(64 - narrow) << np.uint64(64 - narrow), mix(other)

    part = 1 if sizes[0] <= 2 else 2
    ok = np.zeros(len(place) + 1, bool)
    if len(place):
        firsts = place[: len(place) - part + 1]
        ok[firsts] = True if frequent is None else _in_filter(frequent, fingerprint(firsts, part)[0])
    for size in range(1, sizes[-1] + 1):
        last = place + size - 1
        place = place[last < len(chunk.row)]
        last = place + size - 1
        place = place[(chunk.row[place] == chunk.row[last]) & (piece[place] == piece[last])]
        if size >= part:
            place = place[ok[place + size - part]]
        if size in sizes:
            yield *fingerprint(place, size), place, size


def _levels(longest: int) -> list[range]:
    """Sizes that are counted together, once the words or pairs in them are known."""
    return [x for x in (range(1, min(longest, 2) + 1), range(3, longest + 1)) if len(x)]


def _groups(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal fingerprints together, where each group starts, and its size."""
    order = np.argsort(fingerprints)
    first = np.flatnonzero(np.concatenate([[True], np.diff(fingerprints[order]) != 0])[: len(order)])
    return order, first, np.diff(np.append(first, len(order)))


def _count(sizes: range, frequent: np.ndarray | None, narrow: int):
    """Count the n-grams of each chunk of rows (language, text)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["language"].to_numpy().view(np.uint64)
            for chunk in words(batch["text"], _CLASSES, FOLDED_CODES):
                for fingerprints, _, _, _ in _grams(chunk, languages, sizes, frequent, narrow):
                    order, first, count = _groups(fingerprints)
                    yield pa.RecordBatch.from_arrays([pa.array(fingerprints[order[first]].view(np.int64)), pa.array(count)], names=["fingerprint", "n"])

    return work


def _locate(longest: int, frequent: np.ndarray, narrow: int):
    """Count the n-grams in `frequent` of each chunk of rows (doc_id, text_key, language, text), with a
    pointer to one of each, and the least and greatest second hash, which differ if different n-grams
    share a fingerprint."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["language"].to_numpy().view(np.uint64)
            for chunk in words(batch["text"], _CLASSES, FOLDED_CODES):
                for sizes in _levels(longest):
                    for fingerprints, checks, place, size in _grams(chunk, languages, sizes, frequent, narrow):
                        met = _in_filter(frequent, fingerprints)
                        if not met.any():
                            continue
                        order, first, count = _groups(fingerprints[met])
                        checks, place = checks[met][order].view(np.int64), place[met][order[first]]
                        row = chunk.row[place]
                        spans = [pa.array(x) for x in (chunk.starts[place] - chunk.offsets[row], chunk.ends[place + size - 1] - chunk.offsets[row])]
                        own = [batch[x].take(pa.array(chunk.first + row)) for x in ("doc_id", "text_key")]
                        pointer = pa.StructArray.from_arrays([*own, *spans], ["doc_id", "text_key", "start", "end"])
                        extremes = [pa.array(x.reduceat(checks, first)) for x in (np.minimum, np.maximum)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(fingerprints[met][order[first]].view(np.int64)), *extremes, pa.array(count), pointer],
                            names=["fingerprint", "low_check", "high_check", "n", "pointer"],
                        )

    return work


def _recount(sizes: range, frequent: np.ndarray, narrow: int):
    """The text of every n-gram whose fingerprint `frequent` holds, with its count in each chunk."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["language"].to_numpy().view(np.uint64)
            for chunk in words(batch["text"], _CLASSES, FOLDED_CODES):
                for fingerprints, _, place, size in _grams(chunk, languages, sizes, None, narrow):
                    met = np.flatnonzero(_in_filter(frequent, fingerprints))
                    first = place[met]
                    texts = [chunk.data[i:j].tobytes() for i, j in zip(chunk.starts[first], chunk.ends[first + size - 1], strict=True)]
                    row = pa.array(chunk.first + chunk.row[first])
                    yield pa.RecordBatch.from_arrays([pa.array(fingerprints[met].view(np.int64)), batch["lang"].take(row), pa.array(texts, pa.binary())], names=["fingerprint", "lang", "found"])

    return work


def _phrase(found) -> F.Column:
    """A phrase as words parted by single spaces, A-Z lower-cased."""
    return F.translate(F.regexp_replace(found.cast("string"), "[ \t]+", " "), _A_TO_Z, _LOWER)


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = LONGEST, fingerprint_bits: int = FINGERPRINT_BITS) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to `longest` words that occur at least `least` times in a language: lang, phrase,
    size, n; and the number of all words of each language: lang, n.

    `docs` has doc_id, lang and text.  Pieces of text end at `.,;:!?` and line ends, words at spaces and
    tabs, and phrases do not cross pieces.  A null lang is `und`; null texts have no words.  Fewer
    `fingerprint_bits` only make collisions likelier, which are found by a second hash and then
    counted by text.
    """
    text, lang = F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text, lang).alias("text_key"), F.xxhash64(lang).alias("language"), lang.alias("lang"), text.alias("text"))
    hashed = texts.select("language", "text")

    known = None
    for sizes in (range(1, 2), *_levels(longest)):
        counts = hashed.mapInArrow(_count(sizes, None if known is None else _filter(known), fingerprint_bits), "fingerprint bigint, n bigint")
        new = counts.groupBy("fingerprint").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        known = written(new, "frequent") if known is None else known.unionAll(written(new, "frequent"))
    located = texts.drop("lang").mapInArrow(_locate(longest, _filter(known), fingerprint_bits), _LOCATED)
    extremes = [F.min("low_check").alias("low_check"), F.max("high_check").alias("high_check"), F.min("pointer").alias("pointer")]
    found = written(located.groupBy("fingerprint").agg(F.sum("n").alias("n"), *extremes).where(F.col("n") >= least), "located")

    # One hash for all occurrences: the phrase is read where its pointer says.
    single = found.where("low_check = high_check")
    pointers = written(single.groupBy("pointer.doc_id", "pointer.text_key").agg(F.collect_list(F.struct("pointer.start", "pointer.end", "n")).alias("phrases")), "pointers")
    held = texts.join(pointers, (texts["doc_id"].eqNullSafe(pointers["doc_id"])) & (texts["text_key"] == pointers["text_key"])).select(pointers["doc_id"], pointers["text_key"], "lang", "text", "phrases")
    held = held.dropDuplicates(["doc_id", "text_key"]).select("lang", F.col("text").cast("binary").alias("text"), F.explode("phrases").alias("p"))
    phrases = held.select("lang", _phrase(F.expr("substring(text, cast(p.start + 1 as int), cast(p.end - p.start as int))")).alias("phrase"), "p.n")

    # Different phrases with one fingerprint: count them by their text.
    mixed = found.where("low_check != high_check").select("fingerprint")
    if not mixed.isEmpty():
        again = texts.select("language", "lang", "text").mapInArrow(_recount(range(1, longest + 1), _filter(mixed), fingerprint_bits), "fingerprint bigint, lang string, found binary")
        again = again.join(mixed, "fingerprint", "left_semi").groupBy("lang", _phrase(F.col("found")).alias("phrase")).agg(F.count("*").alias("n"))
        phrases = phrases.unionByName(again.where(F.col("n") >= least))
    total = texts.select("lang", F.regexp_count("text", F.lit(r"[^ \t.,;:!?\n\x0B\f\r]+")).alias("n")).groupBy("lang").agg(F.sum("n").alias("n"))
    return written(phrases.withColumn("size", F.size(F.split("phrase", " "))), "phrases"), written(total, "words")


def collocations(docs: DataFrame, least: int = 100, longest: int = LONGEST, top: int = 2000, fingerprint_bits: int = FINGERPRINT_BITS) -> DataFrame:
    """The `top` phrases of each language by score: lang, rank, phrase, a, l, r, n, score.

    Cutting a phrase in two gives score = floor(1000 a n / (l r)), where a, l and r are how often the
    phrase and its parts occur and n is the number of words; the cut with the lowest score counts,
    the first of equal ones.  Phrases inside a longer one that occurs as often are left out.
    """
    phrases, words_ = frequent_phrases(docs, least, longest, fingerprint_bits)
    many = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))

    def part(first, count):
        return F.array_join(F.slice("words", first, count), " ")

    # Every shorter phrase inside a candidate; one that occurs as often is dropped.
    inner = many.where("size > 2").select("lang", "words", "size", F.col("n").alias("a"), F.explode(F.expr("sequence(2, size - 1)")).alias("length"))
    inner = inner.select("lang", "words", "length", "a", F.explode(F.expr("sequence(1, size - length + 1)")).alias("first"))
    around = inner.groupBy("lang", part(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("around"))
    kept = many.join(around, ["lang", "phrase"], "left").where("around is null or around < n")

    cuts = kept.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"), "size")
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left_part"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right_part"))
    left = phrases.select("lang", F.col("phrase").alias("left_part"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right_part"), F.col("n").alias("r"))
    scored = cuts.join(left, ["lang", "left_part"]).join(right, ["lang", "right_part"]).join(F.broadcast(words_), "lang")
    # Products may pass 64 bits; 38 digits hold them.
    exact = "(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"
    scored = scored.withColumn("score", F.expr(exact))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return lowest.withColumn("rank", place).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
