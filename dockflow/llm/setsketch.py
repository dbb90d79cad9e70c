"""Near duplicates through SetSketch registers: sketch, band, estimate, verify.

A sketch has 256 registers.  For each one, every shingle draws an exponential number, and the
register holds the power of ``BASE`` below the smallest draw, cut to 16 bits.  Registers of a
union are the larger ones of its parts, so sketches merge, and two sets agree in about as many
registers as their Jaccard similarity says.

1. Sets that agree in all registers of a band are candidates; 42 bands of 6 registers miss a
   pair at a similarity of 0.8 about three times in a million.
2. In each group of candidates, the number of registers that are larger, smaller and equal
   gives the likelihood of every similarity.  Pairs for which the threshold is far less likely
   than the best estimate are dropped, and the group falls apart.
3. What is left is compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.graphs import connected_components
from dockflow.llm.linkage import linked_components, set_id, shingle_sets, smallest_reachable
from dockflow.llm.ngram_join import labelled
from dockflow.llm.texts import mix, text_batches, text_bytes

REGISTERS, BAND = 256, 6
BASE, RATE, LARGEST = 1.001, 20.0, 2**16 - 1
# A pair is dropped when the threshold is exp(-DOUBT) times as likely as the best estimate.
DOUBT = 12.0
# Groups of more candidates are left to the exact comparison, which deals them into tiles.
GROUP_SETS = 2000
_U = np.uint64


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers per set of 64-bit hashes; an empty set has only zeros.

    Each shingle hands out its draws in ascending order, to the registers in an order of its
    own, and stops once a draw cannot lower any register of its set.
    """
    n = len(sets)
    least = np.full(n * REGISTERS, np.inf)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    shingle = np.concatenate(sets) if n else np.zeros(0, _U)
    place, step = (shingle & _U(REGISTERS - 1)).astype(np.int64), ((shingle >> _U(8)) & _U(REGISTERS - 1)).astype(np.int64) | 1
    drawn = np.zeros(len(shingle))
    for k in range(REGISTERS):
        uniform = ((mix(shingle + _U((k + 1) * 0x9E3779B97F4A7C15 % 2**64)) >> _U(11)).astype(np.float64) + 0.5) * 2.0**-53
        drawn -= np.log(uniform) / (RATE * (REGISTERS - k))
        np.minimum.at(least, owner * REGISTERS + ((place + k * step) & (REGISTERS - 1)), drawn)
        if k < 8 or k % 8 == 0:
            live = drawn < least.reshape(n, REGISTERS).max(axis=1)[owner]
            shingle, owner, place, step, drawn = (a[live] for a in (shingle, owner, place, step, drawn))
            if not len(shingle):
                break
    with np.errstate(divide="ignore"):
        level = np.floor(1 - np.log(least) / np.log(BASE))
    return np.clip(level, 0, LARGEST).astype(np.uint16).reshape(n, REGISTERS)


def _sketched(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        sets = shingle_sets(text_bytes(batch), width)
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"].cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
            pa.array([r.tobytes() for r in sketches(sets)], pa.binary())], ["doc_id", "n_shingles", "set_id", "sketch"])


def _differ(x: np.ndarray) -> np.ndarray:
    """Chance that one register is larger, where ``x`` is the share of the union that only its set has."""
    return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)


def log_likelihood(similarity: np.ndarray, sizes: tuple, counts: tuple) -> np.ndarray:
    """Of sets with these two sizes, given how many registers are larger, smaller and equal."""
    u, v = sizes[0] / (sizes[0] + sizes[1]), sizes[1] / (sizes[0] + sizes[1])
    more, less = _differ(u - v * similarity), _differ(v - u * similarity)
    tiny = 1e-12
    return (counts[0] * np.log(np.maximum(more, tiny)) + counts[1] * np.log(np.maximum(less, tiny))
            + counts[2] * np.log(np.maximum(1 - more - less, tiny)))


def estimate(sizes: tuple, counts: tuple) -> np.ndarray:
    """The most likely similarity; the likelihood has one peak, which is closed in on by thirds."""
    low = np.zeros(len(counts[0]))
    high = np.minimum(sizes[0], sizes[1]) / np.maximum(sizes[0], sizes[1])
    for _ in range(25):
        a, b = low + (high - low) / 3, high - (high - low) / 3
        up = log_likelihood(a, sizes, counts) < log_likelihood(b, sizes, counts)
        low, high = np.where(up, a, low), np.where(up, high, b)
    return (low + high) / 2


def plausible(sizes: tuple, counts: tuple, percent: int) -> np.ndarray:
    """Whether each pair's similarity may reach ``percent``, going by its registers."""
    t = percent / 100
    at_threshold = log_likelihood(np.full(len(sizes[0]), t), sizes, counts)
    keep = log_likelihood(np.full(len(sizes[0]), t - 1e-4), sizes, counts) <= at_threshold  # the peak lies above
    low = np.flatnonzero(~keep)
    if len(low):
        sizes, counts = tuple(x[low] for x in sizes), tuple(x[low] for x in counts)
        keep[low] = log_likelihood(estimate(sizes, counts), sizes, counts) - at_threshold[low] < DOUBT
    return keep


def _falls_apart(table: pa.Table, percent: int) -> pa.Table:
    """The parts of one group of candidates that plausible pairs hold together; sets in no such pair go."""
    nodes, size = table["node"].to_numpy(), table["n_shingles"].to_numpy()
    registers = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(len(nodes), REGISTERS)
    link = np.zeros((len(nodes), len(nodes)), bool)
    like = np.triu(100 * np.minimum(size[:, None], size) >= percent * np.maximum(size[:, None], size), 1)
    i, j = np.nonzero(like)
    for at in range(0, len(i), 1 << 15):
        x, y = i[at:at + (1 << 15)], j[at:at + (1 << 15)]
        more, less = (registers[x] > registers[y]).sum(axis=1), (registers[x] < registers[y]).sum(axis=1)
        keep = plausible((size[x], size[y]), (more, less, REGISTERS - more - less), percent)
        link[x[keep], y[keep]] = link[y[keep], x[keep]] = True
    some = link.any(axis=1)
    return pa.table({"node": nodes[some], "cluster": smallest_reachable(link, nodes)[some]})


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text)``.

    Words are runs of anything but white space, with A-Z in lower case.  Documents are linked
    when their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` %, which the whole sets confirm.  ``component_id`` is the smallest document id
    that links lead to, and ``kept`` marks the document of that id.  A text with fewer words
    is one shingle; null and blank texts have no shingles, no links and stay.  A row without
    id has no links, no component and stays.  Bands are laid out for 80 % and above.
    """
    texts = docs.select("doc_id", "text")
    sets = (texts.mapInArrow(partial(_sketched, width), "doc_id long, n_shingles long, set_id long, sketch binary")
            .where("set_id is not null and doc_id is not null").groupBy("set_id")
            .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")).checkpoint())
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
                        lambda b: F.xxhash64(b, F.substring("sketch", b * (2 * BAND) + 1, F.lit(2 * BAND))))
    entries = sets.select("node", F.explode(bands).alias("band"))
    shared = entries.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").select("band", "hub").checkpoint()
    groups = connected_components(entries.join(shared, "band").where("node <> hub").select("node", "hub").distinct().toDF("a", "b"))
    candidates = groups.join(sets, "node").checkpoint()
    small = candidates.groupBy("component").count().where(F.col("count") <= GROUP_SETS).select("component")
    parts = (candidates.join(small, "component", "left_semi").select("component", "node", "n_shingles", "sketch")
             .groupBy("component").applyInArrow(lambda group: _falls_apart(group, percent), "node long, cluster long"))
    whole = candidates.join(small, "component", "left_anti").select("node", F.col("component").alias("cluster"))
    members = parts.union(whole).join(sets.select("node", "set_id", "n_shingles"), "node").checkpoint()
    found = labelled(texts, sets.select("set_id", "node"), linked_components(texts, members, width, percent), width)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
