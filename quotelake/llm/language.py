"""Language of documents by hyperdimensional profiles of letter trigrams.

Every letter has a random vector of +1 and -1.  A trigram's vector is the product of its letters'
vectors, each rotated by its place.  A text's vector is the sum over its trigrams, a language's the
sum over its texts, and the nearest language by cosine is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNKNOWN = "und"
ROWS = 128


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@cache
def _letter_vector(code: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(code)).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def _trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    codes, place = np.unique(np.stack([trigrams >> 42, trigrams >> 21 & 0x1FFFFF, trigrams & 0x1FFFFF]), return_inverse=True)
    vectors = np.stack([_letter_vector(c) for c in codes.tolist()])
    first, second, third = place.reshape(3, -1)
    return np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letter trigrams of all texts and the text of each.  Other characters count as one
    space between words."""
    joined = [f"  {(x or '').lower()}  " for x in texts]
    codes = np.frombuffer("".join(joined).encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), list(map(len, joined)))
    letter = _letters()[codes]
    kept = letter | np.concatenate([[False], letter[:-1]])
    codes, owner = np.where(letter, codes, 32)[kept], owner[kept]
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # A text starts after the space that ends the one before, which stands for its own first space.
    codes, owner = np.concatenate([[32], codes]), np.concatenate([owner[:1], owner])
    # No trigram reaches into the next text, so that a text's answer does not depend on it.
    own = owner[1:-1] == owner[2:]
    return (codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])[own], owner[1:-1][own]


def learn_languages(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The profile of each language in `labelled` (text, lang), over all its rows.  Rows without
    text or language are left out."""
    rows = labelled.where("text is not null and lang is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch["text"].to_pylist(), np.array(batch["lang"].to_pylist(), object)
            for i in range(0, len(texts), 8 * ROWS):
                trigrams, owner = _trigrams(texts[i : i + 8 * ROWS])
                spoken = langs[i : i + 8 * ROWS][owner]
                for lang in set(spoken):
                    values, counts = np.unique(trigrams[spoken == lang], return_counts=True)
                    vector = np.zeros(DIMENSIONS)
                    for j in range(0, len(values), 4096):
                        vector += counts[j : j + 4096] @ _trigram_vectors(values[j : j + 4096]).astype(np.float32)
                    sums[lang] = sums.get(lang, 0) + vector
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([x.tolist() for x in sums.values()])], names=["lang", "vector"])

    parts = rows.mapInArrow(bundle, "lang string, vector array<double>").select("lang", F.posexplode("vector").alias("at", "value"))
    totals = parts.groupBy("lang", "at").agg(F.sum("value").alias("value")).groupBy("lang")
    profiles = totals.agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda x: x["value"]).alias("vector"))
    return {r["lang"]: np.array(r["vector"]) for r in profiles.orderBy("lang").collect()}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """One row per row of `docs`: `row` (all its columns), lang_pred and score, the cosine with that
    language's profile, 0 at least.

    Only the text counts.  Null texts and texts without letters are `und`, with score 0, and so is
    every text if there are no profiles.
    """
    kept = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").cast("string").alias("text"))
    row_type = kept.schema["row"].dataType.simpleString()
    names = np.array([UNKNOWN, *profiles], object)
    sides = [x / (np.linalg.norm(x) or 1) for x in profiles.values()]
    matrix = np.array(sides, np.float32).reshape(-1, DIMENSIONS).T

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            for i in range(0, len(texts) if len(profiles) else 0, ROWS):
                part = texts[i : i + ROWS]
                trigrams, owner = _trigrams(part)
                if not len(trigrams):
                    continue
                values, place = np.unique(trigrams, return_inverse=True)
                vectors = np.zeros((len(part), DIMENSIONS), np.float32)
                for j in range(0, len(values), 4096):
                    here = (place >= j) & (place < j + 4096)
                    size = min(4096, len(values) - j)
                    counts = np.bincount(owner[here] * size + place[here] - j, minlength=len(part) * size).reshape(-1, size)
                    vectors += counts.astype(np.float32) @ _trigram_vectors(values[j : j + 4096]).astype(np.float32)
                length = np.linalg.norm(vectors, axis=1)
                cosine = vectors @ matrix / np.maximum(length, 1e-9)[:, None]
                known = np.bincount(owner, minlength=len(part)) > 0
                best[i : i + ROWS] = np.where(known, cosine.argmax(axis=1) + 1, 0)
                score[i : i + ROWS] = np.where(known, np.clip(cosine.max(axis=1), 0, 1), 0)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(names[best], pa.string()), pa.array(score)], names=["row", "lang_pred", "score"])

    return kept.mapInArrow(identify, f"row {row_type}, lang_pred string, score double")
