"""Exact components of similar shingle sets, given clusters outside of which no link exists.

A cluster that fits a tile is one sparse product of its sets.  A larger one is dealt into
tiles that all hold the same few pivots: near copies meet in their tile or through a pivot,
so one pass that reads each set once joins most of them.  What is left is the sets outside
their cluster's largest component.  Those with more shingles of their own than a linked set
may lack have no links at all; only the others are compared with the whole cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.graphs import connected_components, measured, stored
from dockflow.llm.texts import WHITE_SPACE, batch_words, list_column, mix, random_words, text_batches, text_bytes

# A tile of the product holds about so many sets, and so many shingles; split clusters share so many pivots.
TILE_SETS, TILE_SHINGLES, PIVOTS = 500, 1_000_000, 16
_COLUMNS = 4096


def shingle_sets(texts: list[bytes | None], width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than ``width`` make one shingle."""
    words, bounds = batch_words(texts, WHITE_SPACE)
    factors = random_words(width, 3)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width if len(rolled) else 0):
        rolled += words[k:len(words) - width + 1 + k] * factors[k]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            sets.append(np.unique(rolled[a:b - width + 1]))
        else:
            short = words[a:b] * factors[:b - a]
            sets.append(mix(np.array([short.sum(dtype=np.uint64) + np.uint64(b - a)]))[:b - a])
    return sets


def set_id(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def numbered_sets(width: int):
    """Arrow function: ``doc_id``, size and number of each text's set; a set without shingles has no number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            sets = shingle_sets(text_bytes(batch), width)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_id(s) if len(s) else None for s in sets], pa.int64())], ["doc_id", "n_shingles", "set_id"])
    return run


def _whole(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            sets = shingle_sets(text_bytes(batch), width)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].cast(pa.int64()),
                pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                list_column([s.view(np.int64) for s in sets], pa.int64()),
            ], ["node", "set_id", "shingles"])
    return run


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Boolean matrix of the pairs whose Jaccard similarity reaches ``percent``."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    # 100 * both >= percent * (sizes - both)
    need = (-(-percent * (sizes[:, None] + sizes[None, :]) // (100 + percent))).astype(np.int32)
    row = np.repeat(np.arange(n), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    left = np.bincount(row, minlength=n).astype(np.int32)
    alive = np.minimum(left[:, None], left[None, :]) >= need
    np.fill_diagonal(alive, False)
    both = np.zeros((n, n), np.int32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, (first, first + _COLUMNS))
        live = np.flatnonzero(alive.any(axis=1))
        if not len(live):
            break
        block = np.zeros((n, _COLUMNS), np.float32)
        block[row[a:b], column[a:b] - first] = 1
        block = block[live]
        both[np.ix_(live, live)] += (block @ block.T).astype(np.int32)
        left -= np.bincount(row[a:b], minlength=n).astype(np.int32)
        alive &= both + np.minimum(left[:, None], left[None, :]) >= need
    return alive


def smallest_reachable(link: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each node the smallest one that links lead to."""
    label = nodes.copy()
    while True:
        seen = np.minimum(label, np.where(link, label[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (seen == label).all():
            return label
        label = seen


def _product(percent: int):
    def run(table: pa.Table) -> pa.Table:
        nodes, first = np.unique(table["node"].to_numpy(), return_index=True)
        shingles = table["shingles"].take(pa.array(first)).combine_chunks()
        ends, values = shingles.offsets.to_numpy(), shingles.values.to_numpy().view(np.uint64)
        link = linked([values[a:b] for a, b in zip(ends[:-1], ends[1:])], percent)
        return pa.table({"node": nodes, "label": smallest_reachable(link, nodes)})
    return run


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each set by hash ranges, as many as its cluster's shingles fill tiles."""
    for batch in batches:
        sets, rows, part, slices = batch["shingles"], [], [], []
        ends, values = sets.offsets.to_numpy(), sets.values.to_numpy().view(np.uint64)
        for k, parts in enumerate(batch["parts"].to_pylist()):
            own = values[ends[k]:ends[k + 1]]
            number = (own >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            for first, last in zip(*(np.searchsorted(number, np.unique(number), side) for side in ("left", "right"))):
                rows.append(k)
                part.append(int(number[first]))
                slices.append(own[first:last].view(np.int64))
        rows = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays([batch["cluster"].take(rows), pa.array(part, pa.int64()), batch["node"].take(rows),
                                          list_column(slices, pa.int64())], ["cluster", "part", "node", "shingles"])


def _own(table: pa.Table) -> pa.Table:
    """How many shingles of each set no other set has."""
    shingles = table["shingles"].combine_chunks()
    owner = np.repeat(np.arange(table.num_rows), np.diff(shingles.offsets.to_numpy()))
    _, first, times = np.unique(shingles.flatten().to_numpy(), return_index=True, return_counts=True)
    return pa.table({"node": table["node"], "own": np.bincount(owner[first[times == 1]], minlength=table.num_rows)})


def may_miss(size: Column, percent: int) -> Column:
    """Shingles of a set of ``size`` that a linked set may lack."""
    return size - F.ceil(F.lit(percent) * size / 100)


def _tile(count: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count))


def _every(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def linked_components(texts: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """``(node, component)`` for the sets in ``members(node, set_id, n_shingles, cluster)``, a stored table.

    ``node`` is the id of a document in ``texts(doc_id, text)`` that has the set; a component
    is named by its smallest node.
    """
    def whole(wanted: DataFrame) -> DataFrame:
        sets = (texts.join(measured(wanted.select(F.col("node").alias("doc_id"))), "doc_id", "left_semi")
                .mapInArrow(_whole(width), "node long, set_id long, shingles array<long>"))
        return sets.join(wanted, ["node", "set_id"])

    def products(sets: DataFrame, *keys: str) -> DataFrame:
        return sets.groupBy("cluster", *keys).applyInArrow(_product(percent), "node long, label long").transform(stored)

    tiles = members.groupBy("cluster").agg(
        F.greatest(F.ceil(F.count("*") / TILE_SETS), F.ceil(F.sum("n_shingles") / TILE_SHINGLES)).alias("tiles"))
    placed = members.join(tiles, "cluster").transform(stored)
    label = products(whole(placed.where("tiles = 1")))
    large = placed.where("tiles > 1")
    if large.isEmpty():
        return label.withColumnRenamed("label", "component")
    # The sets of split clusters are read three times.
    large = whole(large).transform(stored)
    order = F.row_number().over(Window.partitionBy("cluster").orderBy(F.xxhash64("node", F.lit(7)), "node"))
    pivots = large.select("cluster", "node").withColumn("k", order).where(F.col("k") <= PIVOTS).select("node", F.lit(True).alias("pivot"))
    dealt = large.join(measured(pivots), "node", "left").withColumn(
        "tile", F.explode(F.when(F.col("pivot"), _every("tiles")).otherwise(F.array(_tile("tiles")))))
    found = products(dealt.drop("pivot"), "tile")
    joined = connected_components(found.select(F.col("node").alias("a"), F.col("label").alias("b"))).distinct()
    where = (large.select("node", "cluster", "n_shingles").join(joined, "node", "left")
             .select("node", "cluster", "n_shingles", F.coalesce("component", "node").alias("component")).transform(stored))
    largest = where.groupBy("cluster", "component").count().groupBy("cluster").agg(F.max_by("component", "count").alias("main"))
    outside = where.join(largest, "cluster").where("component <> main").select("node", "cluster", "n_shingles").transform(stored)
    parts = large.join(outside.select("cluster").distinct(), "cluster", "left_semi").groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / TILE_SHINGLES).alias("parts"))
    alone = (large.join(parts, "cluster").select("cluster", "node", "parts", "shingles")
             .mapInArrow(_slices, "cluster long, part long, node long, shingles array<long>")
             .groupBy("cluster", "part").applyInArrow(_own, "node long, own long").groupBy("node").agg(F.sum("own").alias("own")))
    rest = (outside.join(alone, "node", "left").where(F.coalesce("own", F.lit(0)) <= may_miss(F.col("n_shingles"), percent))
            .select("node", "cluster").transform(stored))
    chunks = rest.groupBy("cluster").agg(F.ceil(F.count("*") / TILE_SETS).alias("chunks"))
    every = large.join(chunks, "cluster")
    again = (every.withColumn("chunk", F.explode(_every("chunks"))).withColumn("tile", _tile("tiles"))
             .unionByName(every.join(rest.select("node"), "node", "left_semi").withColumn("chunk", _tile("chunks"))
                          .withColumn("tile", F.explode(_every("tiles")))))
    found = found.union(products(again, "chunk", "tile"))
    joined = connected_components(found.select(F.col("node").alias("a"), F.col("label").alias("b"))).distinct()
    return label.withColumnRenamed("label", "component").union(joined.select("node", "component"))
