"""Sketches and their likelihood against known similarities, and near duplicates against all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow.llm import linkage, ngram_join, setsketch
from tests.llm import brute


def sets_alike(rng, similarity, n=3000):
    both = int(similarity * n)
    pool = rng.integers(0, 2**63, n, np.uint64)
    cut = both + (n - both) // 3
    return np.sort(pool[:cut]), np.sort(np.concatenate((pool[:both], pool[cut:])))


def counts_of(a, b):
    return tuple(np.array([x]) for x in ((a > b).sum(), (a < b).sum(), (a == b).sum()))


def test_estimates():
    rng = np.random.default_rng(2)
    for similarity in (0.1, 0.5, 0.8, 0.95):
        errors, kept = [], []
        for _ in range(40):
            a, b = sets_alike(rng, similarity)
            sizes, counts = (np.array([len(a)]), np.array([len(b)])), counts_of(*setsketch.sketches([a, b]))
            errors.append(setsketch.estimate(sizes, counts)[0] - similarity)
            kept.append(setsketch.plausible(sizes, counts, 80)[0])
        assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.05
        assert all(kept) if similarity >= 0.8 else similarity > 0.4 or not any(kept)


def test_sketches_merge():
    a, b = sets_alike(np.random.default_rng(3), 0.3, 700)
    x, y, both = setsketch.sketches([a, b, np.union1d(a, b)])
    assert (np.maximum(x, y) == both).all()
    assert (setsketch.sketches([np.zeros(0, np.uint64)]) == 0).all() and setsketch.sketches([a[:1]]).min() > 0


@pytest.fixture(scope="module")
def copies(spark):
    """Made-up texts: hundreds of copies of copies, each with some words changed, and texts that stand alone."""
    rng = random.Random(4)
    texts = [[f"w{rng.randrange(3000)}" for _ in range(90)]]
    for k in range(450):
        words = list(rng.choice(texts[-300:]))
        for _ in range(rng.randrange(1, 5)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(3000)}"
        texts.append(words)
    texts += [[f"w{rng.randrange(3000)}" for _ in range(60)] for _ in range(50)]
    order = rng.sample(range(len(texts)), len(texts))
    return spark.createDataFrame([(k, " ".join(t)) for k, t in zip(order, texts)], "doc_id long, text string").repartition(4)


@pytest.mark.parametrize("method, width, percent", [(setsketch, 2, 80), (ngram_join, 3, 90)])
def test_a_large_group_of_copies_in_small_tiles(copies, monkeypatch, method, width, percent):
    monkeypatch.setattr(linkage, "TILE_SETS", 40)
    monkeypatch.setattr(setsketch, "GROUP_SETS", 300)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in method.near_duplicates(copies, width, percent).collect()}
    assert got == brute.near_duplicates({r.doc_id: r.text for r in copies.collect()}, width, percent)


def test_odd_texts(odd_docs, no_docs, small_dir):
    small = odd_docs.sparkSession.read.parquet(f"{small_dir}/documents.parquet")
    docs = odd_docs.select("doc_id", "text").union(small.select(F.col("doc_id") + 1000, "text"))
    rows = setsketch.near_duplicates(docs, 2, 80).collect()
    want = brute.near_duplicates({r.doc_id: r.text for r in docs.collect()}, 2, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert setsketch.near_duplicates(no_docs).collect() == []
