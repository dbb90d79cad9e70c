"""Training-order materialisation: token records of fixed length in a keyed random order.

Records are numbered 0 to n - 1 where they lie.  A Feistel network over the smallest near-square
that holds n permutes the numbers, walking on from any that land beyond n, so every record
computes its own place in the global order from its number, n and a key.  The order is cut
into shards of equal length, each written as one file of nothing but records; a reader
continues at any place by skipping ``place % per_shard * stride`` bytes of one file.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
import json
import math
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.session import scratch_path
from dockflow.llm.texts import text_batches, text_bytes
from dockflow.llm.tokens import WordTokenizer, largest_id, read_vocabulary

LENGTH, PER_SHARD, KEY = 1024, 16384, 20_260_301
# The vocabulary's own end mark; it also fills the last record of a document.
END_OF_TEXT = 49407
_ROUNDS = 4
# Written when all shards are there: number and bytes of the records, and how many a shard has.
_CONTENTS = "contents.json"


def _records(vocabulary: str, length: int, end: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encode, part, number = WordTokenizer(vocabulary), TaskContext.get().partitionId(), 0
    for batch in text_batches(batches, 1 << 20):
        row, piece, used, records = [], [], [], []
        for k, text in enumerate(text_bytes(batch)):
            ids = np.append(np.frombuffer(encode(text), "<u4"), end).astype("<u2")
            padded = np.full(-(-len(ids) // length) * length, end, "<u2")
            padded[:len(ids)] = ids
            for n in range(len(padded) // length):
                row.append(k)
                piece.append(n)
                used.append(min(length, len(ids) - n * length))
                records.append(padded[n * length:(n + 1) * length].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(used, pa.int32()),
             pa.array([part] * len(row), pa.int32()), pa.array(range(number, number + len(row)), pa.int64()),
             pa.array(records, pa.binary())], ["doc_id", "piece", "n_tokens", "part", "number", "record"])
        number += len(row)


def feistel(number: Column, n: int, key: int) -> Column:
    """A keyed permutation of 0 to ``n`` - 1, as a column of the number's place."""
    wide = math.isqrt(max(0, n - 1)) + 1
    high = -(-max(1, n) // wide)

    def permuted(x: Column) -> Column:
        def one(s: Column, k: Column) -> Column:
            left = F.pmod(s.l + F.pmod(F.xxhash64(s.r, k, F.lit(key)), F.lit(wide)), F.lit(wide))
            return F.struct(left.alias("l"), F.pmod(s.r + F.pmod(F.xxhash64(left, k, F.lit(~key)), F.lit(high)),
                                                    F.lit(high)).alias("r"))
        start = F.struct((x % wide).alias("l"), F.floor(x / wide).alias("r"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, one, lambda s: s.r * wide + s.l)
    # Fewer than ``wide`` numbers lie beyond n, so a walk leaves them after as many steps at most;
    # where that is over 40, each step ends there with a chance below 1/40.
    steps = min(wide * high - n, 40)
    return F.aggregate(F.sequence(F.lit(0), F.lit(steps)), permuted(number),
                       lambda x, _: F.when(x < n, x).otherwise(permuted(x)))


def ordered_records(docs: DataFrame, vocabulary_path: str, length: int = LENGTH, per_shard: int = PER_SHARD,
                    key: int = KEY) -> DataFrame:
    """Every document as records of ``length`` 16-bit token ids, range-partitioned in training order.

    Returns ``doc_id``, ``piece`` (from 0), ``n_tokens`` (the rest is filled with end marks),
    ``place`` in the global order, ``shard``, ``byte_offset`` in the shard and the ``record``.
    The order depends on the key and on where the records lie; a stored result never changes.
    A null or empty text is one record with just the end mark.  A vocabulary with larger ids
    than 16 bits hold is refused.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    vocabulary = read_vocabulary(spark, vocabulary_path)
    if largest_id(vocabulary) >= 1 << 16:
        raise ValueError(f"token ids of {vocabulary_path} do not fit 16-bit records")
    run = partial(_records, vocabulary, length, END_OF_TEXT)
    path = scratch_path(spark, "records")
    (docs.select("doc_id", "text")
     .mapInArrow(run, f"doc_id {kind}, piece int, n_tokens int, part int, number long, record binary")
     .write.option("compression", "zstd").parquet(path))
    records = spark.read.parquet(path)
    counts = records.groupBy("part").count()  # one row per task that wrote records
    before = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    n = records.count()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (records.join(F.broadcast(counts.select("part", before.alias("before"))), "part")
            .withColumn("place", feistel(F.col("before") + F.col("number"), n, key))
            .select("doc_id", "piece", "n_tokens", "place", F.floor(F.col("place") / per_shard).cast("int").alias("shard"),
                    (F.col("place") % per_shard * 2 * length).alias("byte_offset"), "record")
            .repartitionByRange(parts, "place").sortWithinPartitions("place"))


def _shard_file(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.bin"


def _store(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write the shards of one partition, whose rows come in order; a file gets its name only when it is whole."""
    files, root = fs.FileSystem.from_uri(folder)
    shard, out, part, n, done = None, None, "", 0, []

    def finish() -> None:
        out.close()
        files.move(part, _shard_file(root, shard))  # another attempt's equal file is replaced
        done.append((shard, n))
    try:
        for batch in batches:
            shards = batch["shard"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if shards[a] != shard:
                    if out:
                        finish()
                    shard, n, part = int(shards[a]), 0, f"{root}/.part-{uuid.uuid4().hex}"
                    out = files.open_output_stream(part)
                out.write(b"".join(batch["record"].slice(a, b - a).to_pylist()))
                n += b - a
        if out:
            finish()
    except BaseException:
        if out and files.get_file_info(part).type == fs.FileType.File:
            out.close()
            files.delete_file(part)
        raise
    yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in done], pa.int32()), pa.array([k for _, k in done], pa.int64())],
                                     ["shard", "n"])


def write_shards(records: DataFrame, folder: str) -> None:
    """Write the result of ``ordered_records`` to ``folder``, one file per shard with its records in place order.

    ``folder`` is an absolute path or a URI that Arrow can open, on storage that the driver and all
    workers share, and new or empty.  Repeated tasks write the same files again.  The driver
    receives one row per shard.
    """
    files, root = fs.FileSystem.from_uri(folder)
    if files.get_file_info(fs.FileSelector(root, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")
    files.create_dir(root)
    parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    done = (records.select("shard", "place", "record").repartitionByRange(parts, "shard").sortWithinPartitions("place")
            .select("shard", "record").mapInArrow(partial(_store, folder), "shard int, n long").collect())
    stride = files.get_file_info(_shard_file(root, 0)).size // next(r.n for r in done if r.shard == 0) if done else 0
    contents = {"records": sum(r.n for r in done), "stride": stride, "per_shard": max((r.n for r in done), default=0)}
    with files.open_output_stream(f"{root}/{_CONTENTS}") as out:
        out.write(json.dumps(contents).encode())


def read_shards(folder: str, place: int = 0) -> Iterator[np.ndarray]:
    """The token ids of each record that ``write_shards`` wrote to ``folder``, in training order from ``place`` on."""
    files, root = fs.FileSystem.from_uri(folder)
    with files.open_input_stream(f"{root}/{_CONTENTS}") as data:
        contents = json.loads(data.read())
    stride, per_shard = contents["stride"], contents["per_shard"]
    while place < contents["records"]:
        shard, skipped = divmod(place, per_shard)
        with files.open_input_file(_shard_file(root, shard)) as data:
            data.seek(skipped * stride)
            for place in range(place, min((shard + 1) * per_shard, contents["records"])):
                yield np.frombuffer(data.read(stride), "<u2")
        place += 1
