"""Near words, forms and roots against comparing every two words."""

from collections import Counter
import random

import pytest
from pyspark.sql import functions as F

from dockflow.llm import spellings


def near(a, b):
    """One letter inserted, deleted or replaced, by trying every place."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1:] == a for k in range(len(b))) and len(b) - len(a) == 1


def expected(words, shortest, rarest, times):
    n = {w: k for w, k in Counter(w for w in words if w is not None).items() if len(w) >= shortest and k >= rarest}
    close = {w: [v for v in n if near(w, v)] for w in n}
    best = {w: min(c, key=lambda v: (-n[v], v)) for w, c in close.items() if c}
    form = {w: v for w, v in best.items() if n[v] >= times * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(close[w]), n.get(form.get(w))) for w in n}


@pytest.fixture(scope="module")
def occurrences():
    """Made-up words: random ones with few letters, misspelt ones, anagrams, chains of rarer forms and very long ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abné", k=rng.randint(5, 7))) for _ in range(900)]
    chain = ["station", "statioon", "statiooon", "statioooon", "statiooooon"]
    words += [w for k, w in enumerate(chain) for _ in range(2 * 5 ** (4 - k))]
    words += ["b" * 300, "b" * 299 + "c", "b" * 150 + "c" + "b" * 149, "b" * 301] * 7 + ["ÿÿÿÿÿÿ", "ÿÿÿÿÿ", "ÿÿÿ×ÿÿ"] * 5 + [None, None, ""]
    return words


@pytest.mark.parametrize("shortest, rarest, cell", [(6, 2, 200_000), (5, 1, 20)])
def test_against_all_pairs(spark, monkeypatch, occurrences, shortest, rarest, cell):
    monkeypatch.setattr(spellings, "CELL_WORDS", cell)
    monkeypatch.setattr(spellings, "_BLOCK", 500)
    words = spark.createDataFrame([(w,) for w in occurrences], "word string").repartition(5)
    got = {r.word: tuple(r[1:]) for r in spellings.spelling_groups(words, shortest, rarest, 5).collect()}
    assert got == expected(occurrences, shortest, rarest, 5)


def test_no_words(spark):
    assert spellings.spelling_groups(spark.createDataFrame([], "word string")).collect() == []


def test_runs_of_letters(spark):
    row = spark.createDataFrame([("Naïve CAFÉ-owners, x2 resümee\nŁódźka",)], "t string")
    assert row.select(spellings.letter_runs(F.col("t"), 4)).first()[0] == ["naïve", "cafÉ", "owners", "resümee"]
