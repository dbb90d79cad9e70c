"""Connected components of a graph held as a DataFrame of links, and joins with measured small sides."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ids broadcast at most; a longer list is joined with a shuffle.
BROADCAST_IDS = 1_000_000
# Links, of 16 bytes each, that one task takes on; more are joined round by round.
TASK_LINKS = 2_000_000


# Lets Spark delete the shuffle files of an action as soon as it ends.
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """``df`` checkpointed, with the shuffle files of that work deleted at once.

    They would otherwise stay on disk until the driver happens to collect its garbage, so a job
    of many steps would hold the files of all of them.
    """
    conf = df.sparkSession.conf
    usual = conf.get(CLEANUP_SETTING, "false")
    conf.set(CLEANUP_SETTING, "true")
    try:
        return df.select("*").checkpoint()  # a new plan, as plans keep the setting they were made with
    finally:
        conf.set(CLEANUP_SETTING, usual)


def measured(ids: DataFrame, limit: int = BROADCAST_IDS) -> DataFrame:
    """Mark a materialised, narrow table for broadcast if it has at most ``limit`` rows."""
    return F.broadcast(ids) if ids.limit(limit + 1).count() <= limit else ids


def _to_smallest(pairs: DataFrame, rows: int) -> DataFrame:
    """Attach to each (u, v) the smallest v of its u; ``rows`` bounds the number of pairs."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    if rows <= BROADCAST_IDS:
        return pairs.join(F.broadcast(least.drop("n")), "u")
    # At most a thousand ids have so many pairs; the pairs of no other id fill a task.
    hot = F.broadcast(least.where(F.col("n") > rows // 1000).drop("n"))
    return pairs.join(hot, "u").unionByName(pairs.join(hot, "u", "left_anti").join(least.drop("n"), "u"))


def _label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of all links in one pass: hook each root to a smaller neighbouring one until none is left."""
    parts = [np.column_stack((b["u"].to_numpy(), b["v"].to_numpy())) for b in batches]
    nodes, ends = np.unique(np.concatenate(parts or [np.zeros((0, 2), np.int64)]), return_inverse=True)
    root, ends = np.arange(len(nodes)), ends.reshape(-1, 2)
    while len(ends):
        ends = np.sort(root[ends], axis=1)
        ends = ends[ends[:, 0] < ends[:, 1]]
        np.minimum.at(root, ends[:, 1], ends[:, 0])
        while (root[root] != root).any():
            root = root[root]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(nodes[root], pa.int64())], ["node", "component"])


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Few links are labelled by one task.  For more, the work goes in rounds: it alternates
    two steps until nothing changes: link each node's larger neighbours to its smallest one,
    then link its smaller neighbours to the smallest.  Both shrink paths by at least half,
    rows never outnumber the links, and each round is checkpointed.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs = pairs.transform(stored)
    rows, mark = pairs.count(), None
    if rows <= TASK_LINKS:
        return pairs.coalesce(1).mapInArrow(_label, "node long, component long").transform(stored)
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_to_smallest(both, 2 * rows).where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        small = _to_smallest(large, rows)
        pairs = (small.select("u", F.col("m").alias("v"))
                 .union(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
                 .distinct().transform(stored))
        seen = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
