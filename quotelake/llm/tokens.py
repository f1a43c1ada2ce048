"""Token ids and token counts by public tokenizer files."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.batches import CHUNK_BYTES, one_array, ranges, row_chunks, utf8

#: Equal words are encoded once within about this much text.
VOCABULARY_BYTES = 32 << 20


def _words_are_apart(spec: dict) -> bool:
    """Whether a tokenizer drops white space and never looks past it, so that the ids of a text
    are those of its words one after the other."""
    pre = spec.get("pre_tokenizer") or {}
    first = (pre.get("pretokenizers") or [pre])[0]
    normalizer = spec.get("normalizer") or {}
    kinds = {x["type"] for x in normalizer.get("normalizers", [normalizer] if normalizer else [])}
    return (
        first.get("type") == "Split"
        and first.get("behavior") == "Removed"
        and first.get("invert") is True
        and "\\s" in first["pattern"].get("Regex", "")
        and " " not in first["pattern"]["Regex"]
        and bool(spec["model"].get("end_of_word_suffix"))
        and kinds <= {"NFC", "Lowercase", "Replace"}
        and not any(" " in x["content"] or x["lstrip"] or x["rstrip"] for x in spec["added_tokens"])
    )


class Encoder:
    """Ids of texts by the library that the file is made for: tokenizers for .json, sentencepiece for
    .model.  No special tokens are added."""

    def __init__(self, name: str, content: bytes, by_word: bool):
        self.by_word = by_word
        if name.endswith(".json"):
            # Spark already keeps every core busy.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(content.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        elif name.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=content)
            self._encode = lambda texts: [model.encode(x) for x in texts]
        else:
            raise ValueError(f"no library for tokenizer file {name}")

    def _each(self, texts: pa.Array, at_once: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's begin."""
        parts, sizes = [np.zeros(0, np.uint32)], [0]
        for first in range(0, len(texts), at_once):
            ids = self._encode(texts.slice(first, at_once).to_pylist())
            sizes += map(len, ids)
            parts.append(np.fromiter(chain.from_iterable(ids), np.uint32, sum(sizes[-len(ids) :])))
        return np.concatenate(parts), np.cumsum(sizes)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For chunks of whole rows: the ids of all rows one after the other and where each row's begin.
        Where words can be encoded one by one, equal ones are encoded once.  Null counts as empty."""
        texts = one_array(texts).fill_null("")
        _, sizes = utf8(texts)
        for first, last in row_chunks(sizes, VOCABULARY_BYTES if self.by_word else CHUNK_BYTES):
            part = texts.slice(first, last - first)
            if not self.by_word:
                yield self._each(part, 1)
                continue
            lists = pc.split_pattern(pc.replace_substring(part, "\n", " "), " ")
            edges = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            coded = lists.flatten().dictionary_encode()
            del lists
            ids, starts = self._each(coded.dictionary, 2_000)
            word = coded.indices.to_numpy()
            for i, j in row_chunks(edges, CHUNK_BYTES // 4):
                own = word[edges[i] : edges[j]]
                lengths = starts[own + 1] - starts[own]
                yield ids[ranges(starts[own], lengths)], np.concatenate([[0], np.cumsum(lengths)])[edges[i : j + 1] - edges[i]]
            del coded, word, ids, starts
            pa.default_memory_pool().release_unused()


_encoders: dict[bytes, Encoder] = {}


class TokenizerFile:
    """A tokenizer file's content, read once and shipped to tasks with the code that uses it."""

    def __init__(self, path: str):
        self.name = path.rsplit("/", 1)[-1]
        with open(path, "rb") as file:
            self.content = file.read()
        self.version = hashlib.sha256(self.content).hexdigest()
        # Parsed here once, as the parsed file takes much memory in a worker.
        self.by_word = self.name.endswith(".json") and _words_are_apart(json.loads(self.content))

    def encoder(self) -> Encoder:
        """The encoder of this Python worker."""
        if self.version not in _encoders:
            _encoders[self.version] = Encoder(self.name, self.content, self.by_word)
        return _encoders[self.version]


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile, cache: str) -> DataFrame:
    """One row per row of `docs`: doc_id, n_bytes of the text in UTF-8 and n_tokens.

    Counts are kept in the Parquet folder `cache` by digest of the text and of the tokenizer file.
    Only texts that it lacks are encoded, equal ones once, and their counts are appended.  The
    folder may be new; give the same one again to reuse its counts.  Null text counts as empty.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(F.col("doc_id"), text.alias("text"), F.unhex(F.substring(F.sha2(text, 256), 1, 32)).alias("digest"))

    def stored() -> DataFrame:
        schema = "digest binary, n_tokens bigint, tokenizer string"
        spark.createDataFrame([], schema).write.mode("append").partitionBy("tokenizer").parquet(cache)
        table = spark.read.schema(schema).parquet(cache)
        return table.where(F.col("tokenizer") == tokenizer.version).select("digest", "n_tokens").dropDuplicates(["digest"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in batches:
            counts = [np.diff(offsets) for _, offsets in encoder.encode(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))], names=["digest", "n_tokens"])

    misses = keyed.select("digest", "text").join(stored(), "digest", "left_anti").dropDuplicates(["digest"])
    (
        misses.mapInArrow(encode, "digest binary, n_tokens bigint")
        .withColumn("tokenizer", F.lit(tokenizer.version))
        .write.mode("append")
        .partitionBy("tokenizer")
        .parquet(cache)
    )
    sizes = keyed.select("doc_id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes"))
    return sizes.join(stored(), "digest", "left").select("doc_id", "n_bytes", "n_tokens")
