"""Spelling variants: which words of a corpus differ by one letter, and which is the usual form.

Every word has a vector of letter-group counts (how many e, how many t, ...).  One changed
letter moves that vector by at most one surplus and one deficit, so near words lie close
together in a trie that branches on one count after the other.  Both words of a pair go down
that trie at once, and a branch is left as soon as it needs a second surplus or deficit.  The
pairs that reach the leaves are compared letter by letter.

The trie's first levels are cut over the cluster: a cell holds the words with the same first
counts, and words from cells within the budget visit it.  Each cell returns one row per word,
however many near words it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.graphs import measured

SHORTEST, RAREST, TIMES = 6, 5, 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters by how much they tell apart in most European languages; all others share a few groups.
LETTERS, OTHERS = "etaoinshrdlucmfwypvbgkqjxz", 6
# The trie's first counts name the cell: more of them while a cell would hold over CELL_WORDS words.
DEPTHS, CELL_WORDS = (3, 5, 8), 200_000
# Pairs of nodes, or of words, looked at together.
_BLOCK = 1 << 18
# Words up to this length are compared as rows of a matrix.
_WIDE = 40
FORMS_BROADCAST = 200_000


def letter_runs(text: Column, shortest: int = SHORTEST) -> Column:
    """All runs of Latin letters with at least ``shortest`` of them, A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"[a-z\\u00C0-\\u00FF]{{{shortest},}}"), F.lit(0))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and the bounds of each word in them."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    return codes, np.concatenate(([0], np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False)))).astype(np.int64)


def _group_table() -> np.ndarray:
    table = len(LETTERS) + np.arange(256) % OTHERS
    table[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))
    return table


_GROUP = _group_table()
_GROUPS = len(LETTERS) + OTHERS


def count_vectors(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Letters of each group in each word; 255 stands for all higher counts."""
    n = len(bounds) - 1
    at = np.repeat(np.arange(n), np.diff(bounds)) * _GROUPS + _GROUP[codes & 255]
    return np.minimum(np.bincount(at, minlength=n * _GROUPS), 255).astype(np.uint8).reshape(n, _GROUPS)


def _cells(depth: int, visits: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with the cell of its first ``depth`` counts, and with the lower cells it must visit."""
    for batch in batches:
        if not batch.num_rows:
            continue
        top = count_vectors(*_letters(batch["word"]))[:, :depth].astype(np.int64)
        digit = 1 << (7 * np.arange(depth)[::-1])
        top = np.minimum(top, 127)
        cell = top @ digit
        rows, cells, home = [np.arange(len(cell))], [cell], [np.ones(len(cell), bool)]
        steps = [(-1, k) for k in range(depth)] + [(k, j) for k in range(depth) for j in (*range(k), -1)] + [
            (k, j) for k in range(depth) for j in range(k + 1, depth)] if visits else []
        for up, down in steps:
            ok = np.ones(len(cell), bool)
            if up >= 0:
                ok &= top[:, up] < 127
            if down >= 0:
                ok &= top[:, down] > 0
            other = cell + (digit[up] if up >= 0 else 0) - (digit[down] if down >= 0 else 0)
            ok &= other < cell
            rows.append(np.flatnonzero(ok))
            cells.append(other[ok])
            home.append(np.zeros(ok.sum(), bool))
        rows = pa.array(np.concatenate(rows))
        yield pa.RecordBatch.from_arrays([batch["word"].take(rows), batch["n"].take(rows), pa.array(np.concatenate(cells)),
                                          pa.array(np.concatenate(home))], ["word", "n", "cell", "home"])


class _Trie:
    """Sorted count vectors as levels of nodes; a node's key is its parent's number and its count."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.lexsort(vectors.T[::-1])
        v = vectors[self.order]
        new = np.zeros(len(v), bool)
        new[:1] = True
        parent = np.zeros(len(v), np.int64)
        self.keys, self.children = [], []
        for k in range(v.shape[1]):
            new[1:] |= v[1:, k] != v[:-1, k]
            first = np.flatnonzero(new)
            self.keys.append(parent[first] * 256 + v[first, k])
            self.children.append(np.searchsorted(parent[first], np.arange(parent[-1] + 2)))
            parent = np.cumsum(new) - 1
        self.rows = np.append(np.flatnonzero(new), len(v))  # a leaf's words in ``order``


def _spread(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner and value of every number in the ranges that begin at ``start``."""
    owner = np.repeat(np.arange(len(size)), size)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + start[owner]


def _near_leaves(a: _Trie, b: _Trie) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Leaves of both tries whose vectors differ by at most one surplus and one deficit."""
    zero = np.zeros(1, np.int64)
    stack = [(0, zero, zero, zero, zero)]
    while stack:
        level, x, y, surplus, deficit = stack.pop()
        if level == len(a.keys):
            yield x, y
            continue
        if len(x) > _BLOCK:
            half = len(x) // 2
            stack += [(level, x[half:], y[half:], surplus[half:], deficit[half:]), (level, x[:half], y[:half], surplus[:half], deficit[:half])]
            continue
        bounds, keys = a.children[level], b.keys[level]
        owner, child = _spread(bounds[x], bounds[x + 1] - bounds[x])
        count = a.keys[level][child] & 255
        found = []
        for step in (-1, 0, 1):
            ok = (count + step >= 0) & (count + step < 256)
            if step:
                ok &= (surplus if step > 0 else deficit)[owner] == 0
            who, mine = owner[ok], child[ok]
            key = y[who] * 256 + count[ok] + step
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            hit = keys[at] == key
            who = who[hit]
            found.append((mine[hit], at[hit], surplus[who] + (step > 0), deficit[who] + (step < 0)))
        stack.append((level + 1, *(np.concatenate(c) for c in zip(*found))))


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


class _Words:
    """Words as rows of letters, for comparing many pairs at once."""

    def __init__(self, words: pa.Array, codes: np.ndarray, bounds: np.ndarray):
        self.words, self.size = words, np.diff(bounds)
        wide = int(min(self.size.max(initial=0), _WIDE)) + 1
        inside = np.arange(wide)[None, :] < self.size[:, None]
        at = np.minimum(bounds[:-1, None] + np.arange(wide)[None, :], max(len(codes) - 1, 0))
        self.rows = np.where(inside, codes[at], 0).astype(np.uint8 if codes.max(initial=0) < 256 else np.uint32)
        half = max(1, min(3, int(self.size.min(initial=6)) // 2))
        self.head = codes[bounds[:-1, None] + np.arange(half)].astype(np.int64) @ (256 ** np.arange(half))
        self.tail = codes[bounds[1:, None] - 1 - np.arange(half)].astype(np.int64) @ (256 ** np.arange(half))

    def near(self, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs that are one edit apart."""
        # One edit leaves the first letters or the last ones as they are.
        ok = ((self.head[i] == self.head[j]) | (self.tail[i] == self.tail[j])) & (np.abs(self.size[i] - self.size[j]) < 2)
        i, j = i[ok], j[ok]
        swap = self.size[i] > self.size[j]
        i, j = np.where(swap, j, i), np.where(swap, i, j)
        long = self.size[j] > _WIDE
        a, b = self.rows[i], self.rows[j]
        same = a == b
        shifted = np.ones_like(same)
        shifted[:, :-1] = a[:, :-1] == b[:, 1:]
        longer = self.size[j] > self.size[i]
        before = np.where(same.all(axis=1), same.shape[1], same.argmin(axis=1))
        after = np.where(shifted.all(axis=1), 0, shifted.shape[1] - shifted[:, ::-1].argmin(axis=1))
        good = np.where(longer, after <= before, (~same).sum(axis=1) == 1)
        for k in np.flatnonzero(long):
            good[k] = one_edit(self.words[int(i[k])].as_py(), self.words[int(j[k])].as_py())
        return i[good], j[good]


_NEAR = "word string, n_near long, best struct<less:long,form:string>"


def _search(table: pa.Table) -> pa.Table:
    """Near words within one cell and between it and its visitors: their number and the most frequent one per word."""
    table = table.combine_chunks()
    words, n = table["word"].combine_chunks(), table["n"].to_numpy()
    home = table["home"].to_numpy(zero_copy_only=False)
    codes, bounds = _letters(words)
    vectors, letters = count_vectors(codes, bounds), _Words(words, codes, bounds)
    own = np.flatnonzero(home)
    pairs = []
    if len(own):
        a, b = _Trie(vectors[own]), _Trie(vectors)
        for x, y in _near_leaves(a, b):
            size = np.diff(a.rows)[x] * np.diff(b.rows)[y]
            cuts = np.searchsorted(np.cumsum(size), np.arange(_BLOCK, size.sum() + _BLOCK, _BLOCK)) + 1
            for x, y in zip(np.split(x, cuts), np.split(y, cuts)):
                wide = np.diff(b.rows)[y]
                owner, place = _spread(np.zeros(len(x), np.int64), np.diff(a.rows)[x] * wide)
                i = own[a.order[a.rows[x][owner] + place // wide[owner]]]
                j = b.order[b.rows[y][owner] + place % wide[owner]]
                once = ~home[j] | (i < j)
                pairs.append(letters.near(i[once], j[once]))
    i = np.concatenate([p[0] for p in pairs] + [p[1] for p in pairs] or [np.zeros(0, np.int64)])
    j = np.concatenate([p[1] for p in pairs] + [p[0] for p in pairs] or [np.zeros(0, np.int64)])
    rank = np.empty(len(n), np.int64)
    rank[pc.sort_indices(words).to_numpy()] = np.arange(len(n))
    order = np.lexsort((rank[j], -n[j], i))
    i, j = i[order], j[order]
    who, first, near = np.unique(i, return_index=True, return_counts=True)
    best = pa.StructArray.from_arrays([pa.array(-n[j[first]]), words.take(pa.array(j[first]))], ["less", "form"])
    return pa.table([words.take(pa.array(who)), pa.array(near.astype(np.int64)), best], ["word", "n_near", "best"])


def frequent_words(words: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST) -> DataFrame:
    """``(word, n)`` for the words of at least ``shortest`` letters that occur at least ``rarest`` times."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= rarest)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, n_near, best)`` for distinct ``words(word, n)``: near words, and the most frequent one.

    Of equally frequent ones, ``best`` is the first in code-point order.
    """
    for depth in DEPTHS:
        cells = words.mapInArrow(partial(_cells, depth, False), "word string, n long, cell long, home boolean")
        largest = cells.groupBy("cell").count().agg(F.max("count")).first()[0]
        if (largest or 0) <= CELL_WORDS:
            break
    found = (words.mapInArrow(partial(_cells, depth, True), "word string, n long, cell long, home boolean")
             .groupBy("cell").applyInArrow(_search, _NEAR))
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<less:long,form:string>").alias("best"))
    return (alone.unionByName(found, allowMissingColumns=True).groupBy("word")
            .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best")))


def spelling_groups(words: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST, times: int = TIMES) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for the frequent words among the occurrences ``words(word)``.

    A word's form is its most frequent near word if that occurs at least ``times`` as often,
    and its root is where following forms ends: the word itself if it has none.  Null words
    are left out, and an empty table has no words.
    """
    near = near_words(frequent_words(words, shortest, rarest).checkpoint())
    often = -F.col("best.less") >= times * F.col("n")
    near = near.select("word", F.when(often, F.col("best.form")).alias("form"), "n", "n_near", F.when(often, -F.col("best.less")).alias("form_n")).checkpoint()
    # Follow forms twice as far each time; each step multiplies the frequency, so few are needed.
    up = near.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        step = measured(up.select(F.col("word").alias("root"), F.col("root").alias("next")), FORMS_BROADCAST)
        further = up.join(step, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        up = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return near.join(up, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
