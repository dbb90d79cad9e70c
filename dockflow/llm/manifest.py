"""Merkle manifest of a document table: one digest for the whole, and a proof for every row.

Each row's fields hash to a leaf.  The leaves of one branch (a language, say) stand in key
order, and every eight neighbours hash to their parent until one digest is left; the
branches' digests then meet in a root the same way.  The built levels are stored as node
rows that name their parent, so a row is checked without reading any other row: a recursive
query climbs from its leaf, level by level, notes the siblings and folds the digest that the
row has now.  What arrives at the top equals the root only if the row is unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.keys import dense_number

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN = 8
# Node rows joined by broadcast at most, at about 600 bytes each; lower levels are joined with a shuffle.
BROADCAST_NODES = 100_000
# The tree above all branches.
_TOP = -1

_ASCENT = """
WITH RECURSIVE ascent AS (
  SELECT id, step, up_tree, up_level, up_n, place, siblings, folded FROM {start}
  UNION ALL
  SELECT a.id, a.step + 1, n.up_tree, n.up_level, n.up_n, n.place,
         filter(n.children, (c, i) -> i <> a.place),
         unhex(sha2(array_join(transform(n.children, (c, i) -> lower(hex(if(i = a.place, a.folded, c)))), ''), 256))
  FROM ascent a JOIN {nodes} n ON n.tree = a.up_tree AND n.level = a.up_level AND n.n = a.up_n
) SELECT * FROM ascent LIMIT ALL"""


@dataclass(frozen=True)
class Manifest:
    """``leaves`` holds one row per document, ``nodes`` one per parent; ``root`` is None for an empty table."""

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def leaf_digest(*fields: Column | str) -> Column:
    """SHA-256 of the fields in a row, each written as its byte count, a colon and its value; ``-`` if null."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in fields]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-")) for c in text]), 256))


def _linked(level: DataFrame, branches: int) -> DataFrame:
    """Add each digest's parent and its place there; the last digest of a branch belongs to the tree above all branches."""
    inside, topmost = F.col("last") > 0, (F.col("tree") != _TOP) & F.lit(branches > 1)
    at = F.when(inside, F.col("n")).when(topmost, F.col("tree"))
    return level.withColumns({
        "up_tree": F.when(inside, F.col("tree")).when(topmost, F.lit(_TOP).cast("long")),
        "up_level": F.when(inside, F.col("level") + 1).when(topmost, F.lit(1)),
        "up_n": F.floor(at / FAN), "place": F.pmod(at, F.lit(FAN)).cast("int")})


def _parents(level: DataFrame) -> DataFrame:
    """Node rows over every eight neighbours of ``level(tree, level, n, last, digest)``."""
    children = F.transform(F.array_sort(F.collect_list(F.struct("n", "digest"))), lambda c: c["digest"])
    return (level.where("last > 0")
            .groupBy("tree", (F.col("level") + 1).alias("level"), F.floor(F.col("n") / FAN).alias("n"), F.floor(F.col("last") / FAN).alias("last"))
            .agg(children.alias("children"))
            .withColumn("digest", F.unhex(F.sha2(F.array_join(F.transform("children", lambda c: F.lower(F.hex(c))), ""), 256))))


def _grow(level: DataFrame, branches: int, path: str) -> DataFrame:
    """Add the node rows above ``level`` to the table at ``path``; the result holds each tree's last digest."""
    spark, number, last = level.sparkSession, 0, [level.where("last = 0")]
    while not number or not level.where("last > 0").isEmpty():
        number += 1
        stored = f"{path}/level={number}"
        _linked(_parents(level), branches).drop("level").write.parquet(stored)
        level = spark.read.parquet(stored).withColumn("level", F.lit(number))
        last.append(level.where("last = 0"))
    return reduce(DataFrame.union, [part.select("tree", "digest") for part in last]).checkpoint()


def build(docs: DataFrame, path: str, fields: Sequence[str] = FIELDS, branch: str = "lang", key: str = "doc_id",
          keep: Sequence[str] = ()) -> Manifest:
    """Hash ``docs`` into a manifest stored below ``path``, a new folder that the cluster shares.

    Columns in ``keep`` stay with the leaves; others are ignored.  A null branch is a branch
    of its own and comes first, as does a null key.  Rows with equal keys stand in the order
    of their digests, so equal tables have equal roots however they are stored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(branch).alias("branch"), F.col(key).alias("key"), leaf_digest(*fields).alias("digest"),
                       F.struct(F.lit(None).cast("int").alias("_"), *keep).alias("kept"))
    rows = dense_number(rows, ["branch", "key", "digest"], -1, "id").checkpoint()
    trees = rows.groupBy("branch").agg(F.min("id").alias("first"), F.count("*").alias("size"))
    trees = dense_number(trees, ["first"], -1, "tree").withColumnRenamed("branch", "name").checkpoint()
    branches = trees.count()
    leaves = (rows.join(trees, F.col("branch").eqNullSafe(F.col("name")))
              .select("id", "branch", "key", "digest", "kept", "tree", F.lit(0).alias("level"),
                      (F.col("id") - F.col("first")).alias("n"), (F.col("size") - 1).alias("last")))
    subroots = _grow(leaves.select("tree", "level", "n", "last", "digest"), branches, f"{path}/nodes/part=branches")
    top = subroots.select(F.lit(_TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("n"),
                          F.lit(branches - 1).cast("long").alias("last"), "digest")
    _grow(top, branches, f"{path}/nodes/part=top").select(F.lower(F.hex("digest")).alias("root")).write.parquet(f"{path}/root")
    (_linked(leaves, branches).join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
     .select("id", "branch", "key", "digest", "subroot", "kept", "up_tree", "up_level", "up_n", "place").write.parquet(f"{path}/leaves"))
    return read(spark, path)


def read(spark: SparkSession, path: str) -> Manifest:
    """The manifest that :func:`build` stored below ``path``."""
    root = spark.read.parquet(f"{path}/root").first()
    return Manifest(spark.read.parquet(f"{path}/leaves"), spark.read.parquet(f"{path}/nodes"), root["root"] if root else None)


def climb(manifest: Manifest, digest: Column) -> DataFrame:
    """``(id, proof, folded_root)``: each leaf's siblings up to the root, and the root that ``digest`` leads to.

    ``digest`` is a column over the leaves: what a row hashes to now.  ``proof`` is the
    siblings' hex digests in one string, level by level and from left to right.
    """
    rows = manifest.leaves.select(
        "id", F.lit(0).alias("step"), "up_tree", "up_level", "up_n", "place",
        F.array().cast("array<binary>").alias("siblings"), digest.alias("folded"))
    # The upper levels have few nodes, each above very many leaves; a lower node is above few.
    sizes = manifest.nodes.groupBy((F.col("tree") == _TOP).alias("top"), "level").count().collect()
    total, lower = 0, []
    for top, level, n in sorted(sizes, reverse=True):
        total += n
        if total > BROADCAST_NODES:
            lower.append((top, level))

    def below(tree: str, level: str) -> Column:
        return reduce(Column.__or__, [((F.col(tree) == _TOP) == top) & (F.col(level) == k) for top, k in lower])

    if lower:
        rows = _ascend(rows, manifest.nodes.where(below("tree", "level"))).checkpoint()
        start = rows.where(~below("up_tree", "up_level")).withColumn("siblings", F.array().cast("array<binary>"))
        rows = rows.union(_ascend(start, F.broadcast(manifest.nodes.where(~below("tree", "level")))))
    else:
        rows = _ascend(rows, F.broadcast(manifest.nodes))
    hexed = F.transform(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("step", "siblings"))), lambda s: s["siblings"])),
                        lambda d: F.lower(F.hex(d)))
    return rows.groupBy("id").agg(F.array_join(hexed, "").alias("proof"), F.lower(F.hex(F.max_by("folded", "step"))).alias("folded_root"))


def _ascend(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    return rows.sparkSession.sql(_ASCENT, start=rows, nodes=nodes)


def verify(manifest: Manifest, now: Column) -> DataFrame:
    """Check every row of a manifest against what it hashes to ``now``, a column over the leaves.

    Returns the row's ``key``, its stored ``leaf``, its branch's ``subroot`` and the ``root``, a
    digest of its proof, the root that the row leads to now, and whether the two roots agree.
    """
    root = F.lit(manifest.root)
    return (manifest.leaves.join(climb(manifest, now), "id")
            .select("key", F.lower(F.hex("digest")).alias("leaf"), F.lower(F.hex("subroot")).alias("subroot"), root.alias("root"),
                    F.sha2("proof", 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == root).alias("verified")))
