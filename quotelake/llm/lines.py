"""Removal of long lines that many documents repeat, kept in one document each."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, StringType

from quotelake.llm.batches import SPACES
from quotelake.llm.storage import written

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
LINES = "high bigint, low bigint, doc_id bigint, text_key bigint, line int"


def _long_lines(min_chars: int):
    """Digests of the lines whose key is long enough: stripped of white space, A-Z lower-cased."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, rows, lines = [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                for number, line in enumerate((text or "").encode().translate(LOWER).split(b"\n")):
                    if len(line) >= min_chars:
                        key = line.strip(SPACES)
                        if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                            digests.append(hashlib.blake2b(key, digest_size=16).digest())
                            rows.append(row)
                            lines.append(number)
            high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(high), pa.array(low), batch["doc_id"].take(rows), batch["text_key"].take(rows), pa.array(lines, pa.int32())],
                names=["high", "low", "doc_id", "text_key", "line"],
            )

    return work


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream one range of sorted occurrences.  For each key: the first document met, which is the
    one with the largest id, and the number of documents."""
    key, last, documents = None, None, 0

    def row(key, last, documents):
        columns = [pa.array([x], pa.int64()) for x in (*key, last, documents)]
        return pa.RecordBatch.from_arrays(columns, names=["high", "low", "last_doc", "documents"])

    for batch in batches:
        if not batch.num_rows:
            continue
        high, low = (batch[x].to_numpy() for x in ("high", "low"))
        ids = batch["doc_id"]
        known = ids.is_valid().to_numpy(zero_copy_only=False)
        value = ids.fill_null(0).to_numpy()
        new_key = np.concatenate([[True], (np.diff(high) != 0) | (np.diff(low) != 0)])
        new_doc = new_key | np.concatenate([[True], (np.diff(value) != 0) | (known[1:] != known[:-1])])
        start = np.flatnonzero(new_key)
        count = np.add.reduceat(new_doc.astype(np.int64), start)
        heads = [(int(value[i]) if known[i] else None) for i in start[[0, -1]]]
        if key == (int(high[0]), int(low[0])):
            count[0] += documents - (previous == (heads[0] if known[0] else None))
            heads[0] = last
            if len(start) == 1:
                heads[1] = last
        elif key is not None:
            yield row(key, last, documents)
        if len(start) > 1:
            lasts = ids.take(pa.array(start[:-1])).to_pylist()
            lasts[0] = heads[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(high[start[:-1]]), pa.array(low[start[:-1]]), pa.array(lasts, pa.int64()), pa.array(count[:-1])],
                names=["high", "low", "last_doc", "documents"],
            )
        key, last, documents = (int(high[-1]), int(low[-1])), heads[1], int(count[-1])
        previous = int(value[-1]) if known[-1] else None
    if key is not None:
        yield row(key, last, documents)


@pandas_udf(BinaryType())
def _keep_bitmap(dropped: pd.Series) -> pd.Series:
    """A compressed bitmap with a 0 for each dropped line; lines after its end stay."""

    def pack(lines) -> bytes:
        keep = np.ones(8 * (int(max(lines)) // 8 + 1), bool)
        keep[np.asarray(lines)] = False
        return zlib.compress(np.packbits(keep).tobytes(), 1)

    return dropped.map(pack)


@pandas_udf(StringType())
def _kept_text(text: pd.Series, bitmap: pd.Series) -> pd.Series:
    def keep(text, bitmap):
        if bitmap is None or text is None:
            return text
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
        lines = text.split("\n")
        return "\n".join(x for i, x in enumerate(lines) if i >= len(bits) or bits[i])

    return pd.Series([keep(t, b) for t, b in zip(text, bitmap, strict=True)], dtype=object)


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows as one struct beside their own key, so that no column name can clash."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
        F.col("text").cast("string").alias("text"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"),
    )


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """For each document that loses lines: doc_id, text_key, n_dropped and `keep`, a compressed
    bitmap over its lines.

    Occurrences are range-partitioned by the hash of their line and sorted by document and
    position inside, so one pass over each range finds every line's documents.  Ranges are cut by
    hash and document, so a line that a third of all documents hold spreads over many tasks.
    """
    texts = _keyed(docs).select("doc_id", "text_key", "text")
    lines = written(texts.mapInArrow(_long_lines(min_chars), LINES), "lines")
    order = ["high", "low", F.desc("doc_id")]
    runs = (
        lines.repartitionByRange(*order)
        .sortWithinPartitions(*order, "text_key", "line")
        .mapInArrow(_count_runs, "high bigint, low bigint, last_doc bigint, documents bigint")
    )
    repeated = (
        runs.groupBy("high", "low")
        .agg(F.sum("documents").alias("documents"), F.max("last_doc").alias("last_doc"))
        .where(F.col("documents") >= min_docs)
    )
    return (
        lines.join(repeated, ["high", "low"])
        .where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("line").alias("dropped"))
        .select("doc_id", "text_key", F.size("dropped").alias("n_dropped"), _keep_bitmap("dropped").alias("keep"))
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """One row per row of `docs`: `row` (its columns but text), `text` without the dropped lines,
    `n_lines` before dropping and `n_dropped`.

    Text is split at newlines.  A line's key is the line without white space at its ends and with
    A-Z in lower case.  Keys of at least `min_chars` characters in at least `min_docs` documents
    lose all their lines but those in the document with the largest doc_id.  Null or empty text is
    one empty line; null text stays null.  Rows that share a doc_id count as one document, and so
    do rows without one, which come before all others.
    """
    rows = _keyed(docs).alias("d")
    bitmaps = repeated_line_bitmaps(docs, min_chars, min_docs).alias("b")
    joined = rows.join(
        bitmaps,
        F.col("d.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("d.text_key") == F.col("b.text_key")),
        "left",
    )
    text = F.col("d.text")
    affected = F.when(F.col("b.keep").isNotNull(), text)
    return joined.select(
        "d.row",
        F.when(F.col("b.keep").isNull(), text).otherwise(_kept_text(affected, F.col("b.keep"))).alias("text"),
        F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1, F.lit(1)).cast("bigint").alias("n_lines"),
        F.coalesce("b.n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"),
    )
