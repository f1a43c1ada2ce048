"""Mixing of sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order, again and again.  A document's virtual time
is the number of words its source has sent when the document is finished, divided by the source's
target.  Sorted by virtual time, sources advance at the pace of their targets, and the mix ends
where it has as many words as all documents together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.storage import written

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
RANKED_ROWS = 100_000
_WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """Per source of `sizes` (source, size): source_size and target, the words the mix should take.

    Sources take `weights` in turn, in code point order with null last, and share the words of all.
    A target above `most` times its source's size is cut to that, and the others share the rest by
    weight, until none is above.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    # Sources reach their limit in the order of limit by weight.  `level` is the words per weight
    # that remain for a source and all after it; the first source below its limit fixes it.
    limit = F.col("source_size") * most
    all_rows = Window.partitionBy()
    rising = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    earlier = rising.rowsBetween(Window.unboundedPreceding, -1)
    later = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    levels = sources.withColumn("level", left / F.sum("weight").over(later))
    open_ = F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))
    fixed = levels.withColumn("level", F.max(open_).over(all_rows))
    target = F.least(limit.cast("double"), F.col("level") * F.col("weight"))
    return fixed.select("source", "source_size", F.coalesce(target, limit.cast("double")).alias("target"))


def _virtual_time(turn: int | Column) -> Column:
    sent = F.lit(turn) * F.col("source_size") + F.col("sent")
    return F.when(F.col("target") > 0, sent / F.col("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES, seed: int = 7, keep: list[str] | None = None) -> DataFrame:
    """One row per row of `docs`: `row` (all its columns, or those in `keep`), size (words), source_size, target, times
    (how often the mix takes the document, at most `most`), taken (words, repeats counted) and
    virtual_time of the first time.

    Documents are taken whole, so each source ends within about a document of its target.  The
    same rows and seed give the same mix.  Null text has no words, and documents without words are
    taken once if their turn comes.  A null source is a source of its own.  Repeated rows are
    documents of their own.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(_WORDS)), F.lit(0)).cast("bigint").alias("size"),
        # Documents without an id are shuffled by their text.
        F.xxhash64(F.lit(seed), F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text").cast("string"))).alias("shuffled"),
    )
    sizes = written(rows.select("source", "size", "shuffled"), "sizes")
    parts = 1 + sizes.count() // RANKED_ROWS
    part = F.pmod(F.shiftrightunsigned("shuffled", 24), F.lit(parts))

    # Words sent so far, as a sum over parts of bounded size and one inside the part.
    by_part = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sent_before = (
        sizes.groupBy("source", part.alias("part"))
        .agg(F.sum("size").alias("words"))
        .select("source", "part", F.coalesce(F.sum("words").over(by_part), F.lit(0)).alias("before"))
        .alias("p")
    )
    plan = source_targets(sizes, weights, most).alias("t")
    parts_and_targets = written(
        sent_before.join(plan, F.col("p.source").eqNullSafe(F.col("t.source"))).select(
            F.col("p.source").alias("of"), F.col("part").alias("in_part"), "before", "source_size", "target"
        ),
        "targets",
    )
    inside = Window.partitionBy("source", "part").orderBy("shuffled", "size").rowsBetween(Window.unboundedPreceding, 0)

    def queued(table: DataFrame) -> DataFrame:
        return (
            table.withColumn("part", part)
            .withColumn("sent", F.sum("size").over(inside))
            .join(parts_and_targets, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part")))
            .withColumn("sent", F.col("sent") + F.col("before"))
        )

    # The mix ends at the virtual time by which it has all words of `docs` in number: found in
    # ranges of time first, then exactly inside the range where the sum passes the budget.
    sent = queued(sizes).select("size", F.explode(F.array(*[_virtual_time(k) for k in range(most)])).alias("time"))
    sent = sent.where(F.col("time").isNotNull()).withColumn("range", F.floor(F.col("time") * 64 * parts))
    budget = sizes.agg(F.sum("size")).first()[0] or 0
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sent.groupBy("range").agg(F.sum("size").alias("words"))
    ranges = ranges.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    last = ranges.where(F.col("before") <= budget).orderBy(F.desc("range")).first()
    end = -1.0
    if last is not None:
        reached = F.sum("size").over(Window.orderBy("time").rangeBetween(Window.unboundedPreceding, 0))
        inside_last = sent.where(F.col("range") == last["range"]).withColumn("reached", reached + last["before"])
        end = inside_last.where(F.col("reached") <= budget).agg(F.max("time")).first()[0]
        end = last["range"] / (64 * parts) if end is None else end

    times = sum((F.when(_virtual_time(k) <= end, 1).otherwise(0) for k in range(most)), F.lit(0))
    return queued(rows).select(
        "row", "size", "source_size", "target", times.alias("times"), (times * F.col("size")).cast("bigint").alias("taken"), _virtual_time(0).alias("virtual_time")
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES, seed: int = 7) -> DataFrame:
    """The mix itself: the rows of `docs` as often as `mix_sources` takes them, sorted by virtual
    time, so that every stretch of it has about the target weights."""
    mix = mix_sources(docs, weights, most, seed)
    turns = mix.where("times > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
    pace = F.col("source_size") / F.col("target")
    return turns.orderBy(F.col("virtual_time") + F.col("turn") * pace, "row.doc_id").select("row.*")
