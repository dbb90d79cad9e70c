"""Shards along a Hilbert curve, so that files hold documents alike in several columns at once.

Each column is cut into quantile bins, the bins of a document name a cell of a grid, and
the curve visits neighbouring cells one after another.  Documents sorted by their cell's
place on the curve and cut into equal runs give files with narrow value ranges in every
column, which readers can skip by their statistics.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dockflow.operators.keys import dense_number

BITS = 4


def curve_place(cell: tuple[int, ...], bits: int) -> int:
    """The place of a grid cell on the Hilbert curve through a cube with ``2**bits`` cells a side.

    From the largest half-cubes to the smallest, the orientation of each sub-curve is undone
    by exchanging or mirroring the lower bits; the Gray code of what remains is the place.
    """
    x = list(cell)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(len(x)):
            if x[axis] >> level & 1:
                x[0] ^= below
            else:
                swap = (x[0] ^ x[axis]) & below
                x[0] ^= swap
                x[axis] ^= swap
    place = parity = 0
    for level in range(bits - 1, -1, -1):
        for value in x:
            parity ^= value >> level & 1
            place = place << 1 | parity
    return place


def _text_bounds(docs: DataFrame, name: str, cuts: list[float]) -> list[str]:
    """The quantiles ``cuts`` of a string column, by the whole strings; few rows reach the driver."""
    # Equal strings are spread by a number of their own, so that a frequent one is no task of its own.
    rows = docs.where(F.col(name).isNotNull()).select(F.col(name).alias("value"), F.monotonically_increasing_id().alias("number"))
    n = rows.count()
    if n == 0:
        return []
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = dense_number(rows, ["value", "number"], -1, "rank", parts)
    at = {max(0, math.ceil(c * n) - 1) for c in cuts}
    return [r.value for r in ranked.where(F.col("rank").isin(at)).select("value").distinct().collect()]


def curve_column(docs: DataFrame, dimensions: list[str], bits: int = BITS) -> Column:
    """Each row's place on the curve through the quantile bins of ``dimensions``; nulls are in the first bin."""
    cuts = [k / 2**bits for k in range(1, 2**bits)]
    texts = [d for d in dimensions if isinstance(docs.schema[d].dataType, StringType)]
    bounds = {d: _text_bounds(docs, d, cuts) for d in texts}
    if numbers := [d for d in dimensions if d not in texts]:
        bounds |= docs.agg(*(F.percentile_approx(F.col(d).cast("double"), cuts, 1000).alias(d) for d in numbers)).first().asDict()
    cell = F.lit(0)
    for d in dimensions:
        value = F.col(d) if d in texts else F.col(d).cast("double")
        over = [F.when(value > b, 1).otherwise(0) for b in sorted(set(bounds[d] or []))]
        cell = cell * 2**bits + sum(over, F.lit(0))
    side, n = 2**bits - 1, len(dimensions)
    places = (curve_place(tuple(c >> bits * (n - 1 - k) & side for k in range(n)), bits) for c in range(2 ** (bits * n)))
    table = F.split(F.lit(" ".join(map(str, places))), " ").cast("array<int>")
    return F.element_at(table, cell.cast("int") + 1)


def place(docs: DataFrame, dimensions: list[str], shards: int, bits: int = BITS) -> DataFrame:
    """One row per document: ``shard`` from 0 and ``slot``, its gapless place there, in curve order.

    Shard row counts differ by one at most (law ``rows``).  ``size`` is the text's UTF-8
    length plus one and ``text_crc32`` its checksum; a null text counts as empty.  Documents
    of one cell stand in order of id.  Texts are read but never shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
                       curve_column(docs, dimensions, bits).alias("curve"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = dense_number(rows, ["curve", "doc_id", "text_crc32"], -1, "rank", parts)
    total = F.lit(docs.count())
    shard = F.floor(F.col("rank") * shards / total)
    return (ranked.withColumn("shard", shard.cast("int"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                    (F.col("rank") - F.ceil(F.col("shard") * total / shards)).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "curve"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write ``docs``, whose ``doc_id`` is unique, as Parquet in one folder per shard, in curve order."""
    rows = docs.join(placed.select("doc_id", "shard", "slot"), "doc_id")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
