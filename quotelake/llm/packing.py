"""Packing of tokenised documents into as few sequences of fixed capacity as possible.

Which documents share a sequence depends on lengths alone, and there are at most `capacity`
different ones.  So the plan is made from a histogram of lengths, however many documents there are:
it lists fillings, each with the number of sequences that use it.  Pieces then take their places by
their rank among pieces of equal length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.batches import binary_array, ranges
from quotelake.llm.storage import written
from quotelake.llm.tokens import TokenizerFile

#: A filling of one sequence, longest piece first, and how many sequences have it.
Plan = list[tuple[tuple[int, ...], int]]
SEARCH_STEPS = 20_000
RANKED_ROWS = 100_000


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing: each piece goes where it leaves the least room.  Sequences with equal
    room are handled together."""
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    open_rooms: list[int] = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_rooms if r >= length), default=None)
            if room is None:
                fill, free, at = (), left, capacity
            else:
                fill, free = rooms[room].pop()
                at = room
                if not rooms[room]:
                    open_rooms.remove(room)
            used = min(left, free)
            if free > used:
                if not rooms[at]:
                    open_rooms.append(at)
                rooms[at].append((fill, free - used))
            if not rooms[at - length]:
                open_rooms.append(at - length)
            rooms[at - length].append(((*fill, length), used))
            left -= used
    return [x for fills in rooms.values() for x in fills]


def fillings(counts: dict[int, int], room: int, placed: int = 0) -> Iterator[tuple[int, ...] | None]:
    """All undominated ways to fill `room`, and None after each step that finds none, so that the
    caller can bound the steps.  A filling is dominated if a piece of it can be exchanged for a longer
    one that still fits, or if one more piece fits.  One piece of length `placed` is no longer there.
    `counts` may change between two steps if it is as before at each."""
    lengths = sorted((x for x, n in counts.items() if n > (x == placed) and x <= room), reverse=True)
    stack: list[tuple[int, int, tuple[int, ...]]] = [(0, room, ())]
    while stack:
        at, left, chosen = stack.pop()
        while at < len(lengths) and lengths[at] > left:
            at += 1
        if at == len(lengths):
            spare = counts.copy()
            for x in (placed, *chosen) if placed else chosen:
                spare[x] -= 1
            dominated = any(n and any(x < y <= x + left for x in (0, *chosen)) for y, n in spare.items())
            yield None if dominated else chosen
            continue
        length = lengths[at]
        stack.append((at + 1, left, chosen))
        if chosen.count(length) < counts[length] - (length == placed):
            stack.append((at, left - length, (*chosen, length)))
        yield None


def tight_fillings(counts: dict[int, int], room: int, limit: int, placed: int = 0) -> list[tuple[int, ...]]:
    """The first `limit` fillings, or those up to one without waste, least waste first."""
    found: list[tuple[int, ...]] = []
    for chosen in islice(fillings(counts, room, placed), 50 * limit):
        if chosen is not None:
            found.append(chosen)
            if len(found) == limit or sum(chosen) == room:
                break
    return sorted(found, key=lambda x: (room - sum(x), len(x)))


def _take(counts: dict[int, int], fill: tuple[int, ...], times: int) -> None:
    """Take the pieces of `times` sequences out of `counts`, or put them back if `times` is negative."""
    for x in fill:
        counts[x] = counts.get(x, 0) - times
        if not counts[x]:
            del counts[x]


def _uses(counts: dict[int, int], capacity: int) -> Iterator[tuple[tuple[int, ...], int] | None]:
    """Every filling around the longest piece, with every number of sequences that can have it."""
    longest = max(counts)
    for chosen in fillings(counts, capacity - longest, longest):
        if chosen is None:
            yield None
            continue
        fill = (longest, *chosen)
        for times in range(min(counts[x] // n for x, n in Counter(fill).items()), 0, -1):
            yield fill, times


def bin_completion(counts: dict[int, int], capacity: int, steps: int = SEARCH_STEPS) -> Plan:
    """Fill sequence after sequence around the longest piece left, and go back to another filling
    when the room wasted so far rules out a better plan than the best one known.

    Best-fit decreasing gives the first plan.  A quick search tries a few tight fillings, each as
    often as it fits; a second one goes through all plans.  Both end when a plan meets the lower
    bound.  Only if the second ends by its limit of `steps` can there be a better plan.
    """
    counts = {x: n for x, n in counts.items() if n}
    best = best_fit(counts, capacity)
    size = sum(n for _, n in best)
    total = sum(x * n for x, n in counts.items())
    lower = -(-total // capacity)
    # Both searches keep one record of what is left and put pieces back when they go back, since a copy
    # for each step would take much memory.  First: the number of steps before a step, the waste after
    # it, and the step.
    left, taken = counts.copy(), []
    stack: list[tuple[int, int, tuple | None]] = [(0, 0, None)]
    quick_steps = steps
    while stack and size > lower and quick_steps > 0:
        depth, waste, step = stack.pop()
        quick_steps -= 1
        if waste > (size - 1) * capacity - total:
            continue
        while len(taken) > depth:
            fill, times = taken.pop()
            _take(left, fill, -times)
        if step:
            _take(left, *step)
            taken.append(step)
        if not left:
            best = taken.copy()
            size = sum(n for _, n in best)
            continue
        longest = max(left)
        for chosen in reversed(tight_fillings(left, capacity - longest, 8, longest) or [()]):
            fill = (longest, *chosen)
            times = min(left[x] // n for x, n in Counter(fill).items())
            stack.append((len(taken), waste + times * (capacity - sum(fill)), (fill, times)))

    # The path to the plan in hand: the waste so far, the next uses, and the last one.
    left = counts.copy()
    path = [(0, _uses(left, capacity), None)] if size > lower else []
    while path and size > lower and steps > 0:
        steps -= 1
        waste, uses, last = path[-1]
        try:
            use = next(uses)
        except StopIteration:
            path.pop()
            if last:
                _take(left, last[0], -last[1])
            continue
        if use is None:
            continue
        fill, times = use
        waste += times * (capacity - sum(fill))
        if waste > (size - 1) * capacity - total:
            continue
        _take(left, fill, times)
        if left:
            path.append((waste, _uses(left, capacity), use))
        else:
            best = [*(x for *_, x in path[1:]), use]
            size = sum(n for _, n in best)
            _take(left, fill, -times)
    return best


def token_pieces(docs: DataFrame, tokenizer: TokenizerFile, capacity: int, end_id: int = 0) -> DataFrame:
    """The token ids of each row's whole text and `end_id`, cut only where they exceed `capacity`:
    doc_id, piece (from 0), start, length and `ids` as little-endian 32-bit bytes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in batches:
            first = 0
            for ids, offsets in encoder.encode(batch["text"]):
                rows = len(offsets) - 1
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(rows + 1)
                pieces = -(-np.diff(offsets) // capacity)
                row = np.repeat(np.arange(rows), pieces)
                number = ranges(np.zeros(rows, np.int64), pieces)
                starts = offsets[row] + capacity * number
                ends = np.minimum(starts + capacity, offsets[row + 1])
                content = binary_array(ids.astype("<u4").view(np.uint8), 4 * np.append(starts, len(ids)))
                columns = [pa.array(x) for x in (number.astype(np.int32), capacity * number, ends - starts)]
                own = batch["doc_id"].take(pa.array(first + row))
                yield pa.RecordBatch.from_arrays([own, *columns, content], names=["doc_id", "piece", "start", "length", "ids"])
                first += rows

    columns = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def _places(plan: Plan):
    """Arrays that lead from a length and a rank to a sequence and the place in it."""
    used: Counter[int] = Counter()
    slots, sequence = [], 0
    for fill, times in plan:
        offset = 0
        for length in fill:
            slots.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(slots), np.int64).reshape(-1, 4).T


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """`pieces` (doc_id, piece, length, ...) with sequence_id and offset: each piece whole, places
    gapless from 0, in as few sequences as `bin_completion` finds.

    Lengths must lie between 1 and `capacity`.  The rows are read several times; pass a written
    table.
    """
    sizes = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    lengths, ranks, sequences, offsets = _places(bin_completion(sizes, capacity))

    # A frequent length is ranked in parts of bounded size.
    parts = 1 + max(sizes.values(), default=0) // RANKED_ROWS
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        parted.groupBy("length", "part").agg(F.count("*").alias("n")).select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    )
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = (
        parted.withColumn("rank", F.row_number().over(inside) - 1)
        .join(first, ["length", "part"])
        .withColumn("rank", (F.col("rank") + F.col("first")).cast("bigint"))
        .select(*pieces.columns, "rank")
    )
    step = np.int64(1) << 48

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[x].to_numpy() for x in ("length", "rank"))
            slot = np.searchsorted(lengths * step + ranks, length * step + rank, "right") - 1
            kept = batch.drop_columns(["rank"])
            columns = [*kept.columns, pa.array(sequences[slot] + rank - ranks[slot]), pa.array(offsets[slot])]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return ranked.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: TokenizerFile, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all rows of `docs` (doc_id, text) into sequences of at most `capacity` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32 (of its ids as little-endian
    32-bit numbers), sequence_id and offset.  `token_pieces` gives the ids themselves.  Null or
    empty text is `end_id` alone.  Repeated rows are packed as often as they occur.  An empty table
    gives no rows.  Other columns are ignored.
    """
    pieces = token_pieces(docs, tokenizer, capacity, end_id)
    digested = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return assign_sequences(written(digested, "pieces"), capacity)
