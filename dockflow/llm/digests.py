"""Locality-sensitive document digests from the quartiles of hashed byte triplets.

Each window of five bytes gives three triplets that contain its last byte; hashed, they fill 256
buckets.  The digest keeps for every bucket only which quarter of all bucket counts its own
belongs to, and the text's length on a log scale, so small edits move few positions.
"""

from __future__ import annotations

from collections.abc import Iterator
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.texts import random_words, text_batches

BUCKETS = 256
_WINDOW = 1 << 20
# The pairs of earlier bytes, by distance, that stand with the last byte of a window.
_TRIPLETS = ((1, 2), (1, 3), (2, 4))
_VALUES = [random_words(256, 10 + k).astype(np.uint32) for k in range(3 * len(_TRIPLETS))]
# A quartile apart counts 1, two 2 and three 6; half of the largest sum is as far as the score goes.
_APART = np.array([0, 1, 2, 6])
MOST_APART = 256


def bucket_counts(data: bytes) -> np.ndarray:
    """How many triplets of a text fall in each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, max(1, len(data) - 4), _WINDOW):
        x = np.frombuffer(data, np.uint8)[at:at + _WINDOW + 4]
        for k, (near, far) in enumerate(_TRIPLETS):
            if len(x) > 4:
                a, b, c = _VALUES[3 * k:3 * k + 3]
                hashed = (a[x[4:]] + b[x[4 - near:-near]] + c[x[4 - far:-far]]) * np.uint32(0x9E3779B1)
                counts += np.bincount(hashed >> np.uint32(24), minlength=BUCKETS)
    return counts


def digest(data: bytes) -> bytes:
    """One byte for the length and two bits for each bucket; the empty text has one too."""
    counts = bucket_counts(data)
    cuts = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quarters = (counts[:, None] > cuts).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = quarters[:, 0] << 6 | quarters[:, 1] << 4 | quarters[:, 2] << 2 | quarters[:, 3]
    return bytes([min(255, int(8 * np.log2(len(data) + 1)))]) + packed.astype(np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """1 for equal digests, 0 for those at least ``MOST_APART`` apart."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    apart = sum(int(_APART[np.abs((x[1:] >> s & 3).astype(int) - (y[1:] >> s & 3))].sum()) for s in (0, 2, 4, 6))
    length = max(0, abs(int(x[0]) - int(y[0])) - 4)  # lengths up to a factor of 1.4 count as equal
    return 1 - min(MOST_APART, apart + length) / MOST_APART


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``docs(doc_id, text)``; a null text counts as empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            found = [digest((t or "").encode()).hex() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.string())], ["doc_id", "fingerprint"])
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint string")


_COMPARED = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                       ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                       ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in runs by ``part``, each in order and closed by the first row of the following run."""
    last = None
    for batch in text_batches(batches):
        rows = []
        for part, doc, text in zip(batch["part"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            now = (part, doc, text, digest(text.encode()))
            if last and last[0] == part:
                _, before, own, mark = last
                cut = len(own) // 3
                edited = (own[:len(own) - cut] + text[:cut]).encode()
                changed = digest(edited)
                rows.append({"doc_id": before, "n_chars": len(own), "edited_sha256": hashlib.sha256(edited).hexdigest(),
                             "fingerprint": mark.hex(), "edited_fingerprint": changed.hex(),
                             "near_edited": likeness(mark, changed), "near_next": likeness(mark, now[3])})
            last = now
        yield pa.RecordBatch.from_pylist(rows, _COMPARED)


def compare_edited(docs: DataFrame) -> DataFrame:
    """Show how digests react to edits, with each document's successor as the source of foreign text.

    In descending order of ``doc_id``, the last third of every text is replaced by as much of
    the next one's beginning (the last document is followed by the first).  The result has
    the digests before and after, and how near the document's own is to the edited text's
    and to the next document's.  Ids are unique integers; a null text counts as empty.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 10 * parts)).first()[0]
    if cuts is None:
        return docs.sparkSession.createDataFrame([], _SCHEMA)
    bounds = F.split(F.lit(" ".join(map(str, sorted(set(cuts))))), " ").cast("array<long>")
    part = F.size(F.filter(bounds, lambda b: b < F.col("doc_id")))
    # The first row of each part also closes the part before it in the order: one more row for each part.
    firsts = sorted(rows.groupBy(part.alias("part")).agg(F.max("doc_id").alias("first")).collect(), reverse=True)
    closes = {row.first: firsts[k - 1].part for k, row in enumerate(firsts)}
    also = F.create_map(*(F.lit(x) for pair in closes.items() for x in pair))[F.col("doc_id")]
    copies = F.array(F.struct(part.alias("part"), F.lit(False).alias("closing")),
                     F.struct(also.alias("part"), F.lit(True).alias("closing")))
    return (rows.withColumn("at", F.explode(F.filter(copies, lambda c: c.part.isNotNull())))
            .select("at.part", "at.closing", "doc_id", "text").repartition(parts, "part")
            .sortWithinPartitions("part", "closing", F.desc("doc_id")).select("part", "doc_id", "text")
            .mapInArrow(_compared, _SCHEMA))


_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")
