"""Best-fit packing of tokenised documents into training sequences.

Sizes are whole numbers up to the capacity, so the packing of any corpus follows from how
many pieces there are of each size.  The driver packs that table in bulk: pieces over a
third of the capacity are matched greedily, at most two to a sequence, and smaller ones go
where they leave the least room.  The result is a short list of runs, "the next n sequences
hold sizes a, b and c", and every piece finds its sequence by its number among the
pieces of its size.  No document passes through the driver, and the packing is the same for
any number of partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from bisect import bisect_right, insort
from functools import partial
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.texts import text_batches, text_bytes
from dockflow.llm.tokens import WordTokenizer, read_vocabulary

CAPACITY = 4096
END_OF_TEXT = 1
# Pieces of one size are numbered in so many independent groups, so that a very common size is no single task.
_GROUPS = 64


def _cut(vocabulary: str, capacity: int, end: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pa.default_memory_pool().release_unused()  # what earlier tasks left in this worker
    encode, stop, width = WordTokenizer(vocabulary), end.to_bytes(4, "little"), 4 * capacity
    for batch in text_batches(batches):
        row, piece, size, crc = [], [], [], []
        for k, text in enumerate(text_bytes(batch)):
            ids = encode(text) + stop
            for n, at in enumerate(range(0, len(ids), width)):
                part = ids[at:at + width]
                row.append(k)
                piece.append(n)
                size.append(len(part) // 4)
                crc.append(zlib.crc32(part))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
             pa.array([n * capacity for n in piece], pa.int64()), pa.array(size, pa.int64()), pa.array(crc, pa.int64())],
            ["doc_id", "piece", "start", "length", "ids_crc32"])


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY, end: int = END_OF_TEXT) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each text's ids and an end mark, cut only beyond ``capacity``.

    A null text is an empty one: just the end mark.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    run = partial(_cut, read_vocabulary(docs.sparkSession, vocabulary_path), capacity, end)
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """``(n, sizes)``: n sequences hold pieces of these sizes; together they hold every piece once."""
    left = {s: n for s, n in counts.items() if n}
    room: dict[int, list[list]] = {}  # free tokens -> runs of equal sequences [n, sizes]
    large = sorted(s for s in left if 3 * s > capacity)
    while large:
        size = large[-1]
        at = bisect_right(large, capacity - size) - 1  # the largest partner that fits
        if at >= 0 and large[at] == size and left[size] == 1:
            at -= 1  # the last piece of its size takes one of the next smaller size
        if at < 0:
            n, sizes = left[size], [size]
        elif large[at] == size:
            n, sizes = left[size] // 2, [size, size]
        else:
            n, sizes = min(left[size], left[large[at]]), [size, large[at]]
        room.setdefault(capacity - sum(sizes), []).append([n, sizes])
        for s in sizes:
            left[s] -= n
            if not left[s]:
                large.remove(s)
    free = sorted(room)
    for size in sorted((s for s in left if 3 * s <= capacity), reverse=True):
        while left[size]:
            at = bisect_right(free, size - 1)
            if at == len(free):  # no sequence has room: open as many as this size fills
                each = min(capacity // size, left[size])
                n, sizes, gap = left[size] // each, [size] * each, capacity
            else:
                gap = free[at]
                run = room[gap][-1]
                each = min(gap // size, left[size])
                n = min(run[0], left[size] // each)
                sizes = run[1] + [size] * each
                run[0] -= n
                if not run[0]:
                    room[gap].pop()
                    if not room[gap]:
                        del room[gap], free[at]
            gap -= size * each
            left[size] -= n * each
            if gap not in room:
                room[gap] = []
                insort(free, gap)
            room[gap].append([n, sizes])
    return [(n, sizes) for runs in room.values() for n, sizes in runs]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    ``pieces`` is read twice and should be a stored or checkpointed table.  Other columns
    pass through; equal rows are packed as often as they occur.
    """
    spark = pieces.sparkSession
    salted = pieces.withColumn("__group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_GROUPS)).cast("int"))
    groups = salted.groupBy("length", "__group").count().collect()  # at most capacity x _GROUPS rows
    counts: dict[int, int] = {}
    before = []
    for r in sorted(groups):
        before.append((r.length, r["__group"], counts.get(r.length, 0)))
        counts[r.length] = counts.get(r.length, 0) + r["count"]
    slots, used, sequence = [], dict.fromkeys(counts, 0), 0
    for n, sizes in plan(counts, capacity):
        offset = 0
        for size in sizes:
            slots.append((size, used[size], sequence, offset))
            used[size] += n
            offset += size
        sequence += n
    number = F.row_number().over(Window.partitionBy("length", "__group").orderBy("doc_id", "piece")) - 1
    starts = spark.createDataFrame(before, "length long, __group int, __before long")
    # Each size's slots in order of their first piece number; a piece belongs to the last slot at or before its own.
    runs = (spark.createDataFrame(slots, "length long, first long, sequence long, offset long").groupBy("length")
            .agg(F.array_sort(F.collect_list(F.struct("first", "sequence", "offset"))).alias("__runs")))
    cut = _last_at_or_before(F.col("__runs.first"), F.col("__number"))
    return (salted.withColumn("__local", number).join(F.broadcast(starts), ["length", "__group"])
            .join(F.broadcast(runs), "length").withColumn("__number", F.col("__before") + F.col("__local"))
            .withColumn("__run", F.element_at("__runs", cut))
            .select(*pieces.columns, (F.col("__run.sequence") + F.col("__number") - F.col("__run.first")).alias("sequence_id"),
                    F.col("__run.offset").alias("offset")))


def _last_at_or_before(firsts, number):
    """The 1-based place of the last of the ascending ``firsts`` that is at most ``number``."""
    return F.size(F.filter(firsts, lambda x: x <= number))


def packed_documents(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole documents and pack them: one row per piece with its sequence and place there."""
    return pack(token_pieces(docs, vocabulary_path, capacity).checkpoint(), capacity)
