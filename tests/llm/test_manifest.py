"""The manifest's digests, proofs and verdicts against a plain-Python tree."""

from collections import defaultdict
import hashlib

import pytest
from pyspark.sql import functions as F

from dockflow.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels(digests):
    out = [digests]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][k:k + 8]) for k in range(0, len(out[-1]), 8)])
    return out


def climb(tree, at, digest):
    """Siblings of one leaf, and what ``digest`` in its place leads to."""
    siblings = []
    for level in tree[:-1]:
        run = level[at // 8 * 8:at // 8 * 8 + 8]
        siblings += run[:at % 8] + run[at % 8 + 1:]
        run[at % 8] = digest
        digest, at = sha(*run), at // 8
    return siblings, digest


def expected(rows, changed):
    branches = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text))):
        branches[r.lang].append(r)
    names = sorted(branches, key=lambda n: (n is not None, (n or "").encode()))
    trees = [levels([leaf(r, r.text) for r in branches[n]]) for n in names]
    top, out = levels([t[-1][0] for t in trees]), []
    for k, (name, tree) in enumerate(zip(names, trees)):
        for i, r in enumerate(branches[name]):
            low, digest = climb(tree, i, leaf(r, changed(r)))
            high, root = climb(top, k, digest)
            out.append((r.doc_id, tree[0][i], tree[-1][0], top[-1][0], sha(*low, *high), root, root == top[-1][0]))
    return sorted(out, key=str)


@pytest.mark.parametrize("broadcast", [100_000, 3])
def test_every_row_against_a_plain_tree(odd_docs, small_dir, scratch, monkeypatch, broadcast):
    monkeypatch.setattr(manifest, "BROADCAST_NODES", broadcast)
    spark = odd_docs.sparkSession
    small = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    odd = odd_docs.select(small.columns)
    docs = small.union(odd).union(odd.limit(4)).union(odd.withColumn("doc_id", F.lit(None).cast("long")))
    now = manifest.leaf_digest("doc_id", "source", "lang", "n_chars", F.when(F.col("doc_id") % 5 != 0, F.col("text")).otherwise("?"))
    built = manifest.build(docs.withColumn("id", now), f"{scratch}/{broadcast}", keep=["id"])
    got = sorted(map(tuple, manifest.verify(built, F.col("kept.id")).collect()), key=str)
    assert got == expected(docs.collect(), lambda r: r.text if r.doc_id is not None and r.doc_id % 5 else "?")


def test_one_row_and_none(odd_docs, scratch):
    one = manifest.build(odd_docs.where("doc_id = 3"), f"{scratch}/one")
    row = manifest.verify(one, F.col("digest")).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == sha()
    none = manifest.build(odd_docs.limit(0), f"{scratch}/none")
    assert none.root is None and manifest.verify(none, F.col("digest")).collect() == []


def test_root_ignores_how_rows_are_stored(odd_docs, scratch):
    a = manifest.build(odd_docs, f"{scratch}/a")
    b = manifest.build(odd_docs.orderBy(F.desc("text")).coalesce(1), f"{scratch}/b")
    assert a.root == b.root == manifest.read(odd_docs.sparkSession, f"{scratch}/a").root
