"""Exact n-gram Jaccard join: which documents share almost all of their word shingles.

The join is a sparse product of the document-by-shingle matrix with itself, cut into blocks
that can hold linked documents:

1. Every text becomes a set of 64-bit shingle hashes.  Equal sets are one matrix row from
   then on, however many copies there are.
2. Two linked sets miss few of each other's shingles, so among the smallest hashes of both
   (half as many again as the misses) a known number is common, and the rarest few common ones
   lie in short prefixes of both.  Sets that have those in common form clusters, outside of
   which no link exists.
3. Each cluster's rows are multiplied in numpy, tile by tile.  Overlap counts accumulate over
   column blocks, and a pair is discarded as soon as the columns left cannot lift it to the
   overlap that the two sizes call for.  Only each set's smallest link leaves the task, and
   large clusters share pivots, so a group of many near copies never turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.graphs import connected_components, measured, stored
from dockflow.llm.linkage import linked_components, may_miss, numbered_sets, set_id, shingle_sets
from dockflow.llm.texts import list_column, text_batches, text_bytes

# Rare shingles that candidates share, and sets in a column whose pairs are counted one by one.
COMMON, SHORT_COLUMN = 3, 16


def misses(size: int, percent: int) -> int:
    """Shingles of a set of ``size`` that a linked set may lack."""
    return size - -(-percent * size // 100)


def sampled(missing: int) -> int:
    """Shingles that every two sets linked with so many misses have in common among their sampled ones."""
    return missing // 2 + 1


def _sampled(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            sets = shingle_sets(text_bytes(batch), width)
            sizes = [len(s) for s in sets]
            missing = [misses(n, percent) for n in sizes]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()),
                pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                list_column([s[:m + sampled(m)].view(np.int64) for s, m in zip(sets, missing)], pa.int64()),
            ], ["doc_id", "n_shingles", "set_id", "sample"])
    return run


def _clusters(sets: DataFrame, percent: int) -> DataFrame:
    """``(node, cluster)`` for sets that may have links; sets in different clusters have none."""
    entries = sets.select("node", F.explode("sample").alias("shingle"))
    often = entries.groupBy("shingle").count().where("count > 1").transform(stored)
    # What a partner of the least possible size shares of the sample; the rarest ``need`` are in both prefixes.
    shared = F.floor(may_miss(F.ceil(F.lit(percent) * F.col("n_shingles") / 100), percent) / 2) + 1
    need = F.least(F.lit(COMMON), shared)
    rare = (entries.join(often, "shingle").groupBy("node")
            .agg(F.array_sort(F.collect_list(F.struct("count", "shingle"))).alias("common"))
            .join(sets.select("node", "n_shingles"), "node")
            .withColumn("need", need).withColumn("keep", (F.size("common") - shared + need).cast("int"))
            .where("keep >= need")
            .select("node", "n_shingles", "need", F.explode(F.slice("common", 1, F.col("keep"))).alias("c"))
            .select("node", "n_shingles", "need", F.col("c.shingle").alias("shingle")).transform(stored))
    columns = rare.groupBy("shingle").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").transform(stored)
    # Short columns: count what two sets of like size have in common.  Long ones link all their sets.
    short = rare.join(columns.where(F.col("n") <= SHORT_COLUMN).select("shingle"), "shingle")
    a, b = short.alias("a"), short.alias("b")
    pairs = (a.join(b, F.expr("a.shingle = b.shingle and a.node < b.node and 100 * least(a.n_shingles, b.n_shingles)"
                              f" >= {percent} * greatest(a.n_shingles, b.n_shingles)"))
             .groupBy(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
             .agg(F.count("*").alias("both"), F.min(F.least("a.need", "b.need")).alias("need")).where("both >= need"))
    stars = rare.join(columns.where(F.col("n") > SHORT_COLUMN), "shingle")
    return connected_components(pairs.select("a", "b").union(stars.select("node", "hub")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    Words are runs of anything but white space, with A-Z in lower case.  Two documents are
    linked when their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` %; ``component_id`` is the smallest document id that links lead to.  A text
    with fewer words is one shingle.  Null and blank texts have no shingles and no links, a
    row without id has neither links nor component, and repeated rows count as copies.
    """
    texts, row = docs.select("doc_id", "text"), "doc_id long, n_shingles long, set_id long, sample array<long>"
    sets = (texts.mapInArrow(_sampled(width, percent), row).where("set_id is not null and doc_id is not null").groupBy("set_id")
            .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("sample").alias("sample")).transform(stored))
    members = (_clusters(sets, percent).withColumnRenamed("component", "cluster")
               .join(sets.select("node", "set_id", "n_shingles"), "node").transform(stored))
    return labelled(texts, sets.select("set_id", "node"), linked_components(texts, members, width, percent), width)


def labelled(texts: DataFrame, sets: DataFrame, components: DataFrame, width: int) -> DataFrame:
    """Every row of ``texts`` with its set's size and the component of the set's ``node``, its own id if it has none."""
    groups = sets.join(components, "node", "left").select("set_id", F.coalesce("component", "node").alias("component")).transform(stored)
    # Hashing every text once more is cheaper than storing all sets.
    return (texts.mapInArrow(numbered_sets(width), "doc_id long, n_shingles long, set_id long")
            .withColumn("set_id", F.when(F.col("doc_id").isNotNull(), F.col("set_id"))).join(groups, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def without_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the document with the smallest id stays.

    A row that repeats both id and text stays once; a row without id always stays.
    """
    extra = near_duplicates(docs, width, percent).where("doc_id <> component_id").select("doc_id").transform(stored)
    kept = docs.join(measured(extra), "doc_id", "left_anti").select(docs.columns)
    again = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id").transform(stored)
    if again.isEmpty():
        return kept
    again = measured(again)
    once = kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(again, "doc_id", "left_anti").select(docs.columns).union(once.select(docs.columns))
