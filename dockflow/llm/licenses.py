"""Licence notices by exact set-similarity join of text blocks with notice templates.

A passage a quarter longer than a template matches it when it contains at least ``CONTAINMENT``
of the template's distinct words, so notices with changed, missing and added words match too;
words such as the licence's name and version must all be there.  A text is read in overlapping
blocks of words, and words are ordered by how many documents have them, rarest first, over the
whole corpus: a block with a match must contain one of the template's first few words (prefix
filter) and enough template words from the first common one on (positional filter).
"""

from __future__ import annotations

from collections.abc import Iterator
from collections import Counter
import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.benchmarks import normalised
from dockflow.llm.texts import text_batches, text_bytes

# Exact phrases and the licence that each names.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Common notices, as their owners ask to place them.
TEMPLATES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    # Whole grants of permission.
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the rights "
    "to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to "
    "whom the software is furnished to do so subject to the following conditions the above copyright notice and this "
    "permission notice shall be included in all copies or substantial portions of the software": "mit",
}
# Without these, a notice is that of another licence or version, or (without "released") none at all.
NAMES = frozenset("mit apache gnu mozilla creative commons attribution cc by nc 2 3 released".split())
CONTAINMENT = 0.8
# Blocks start every so many words, or more where a template is longer, and are twice as long.
STEP = 32


class Templates:
    """Template word sets in a global order, with the prefix each must share with a matching block."""

    def __init__(self, frequency: dict[bytes, int], templates: dict[str, str], containment: float):
        words = sorted({w for t in templates for w in t.encode().split()}, key=lambda w: (frequency.get(w, 0), w))
        self.rank = {w: k for k, w in enumerate(words)}
        self.sets, self.starts = [], {}
        for text, label in templates.items():
            ranks = sorted({self.rank[w] for w in text.encode().split()})
            need = math.ceil(round(len(ranks) * containment, 6))
            for rank in ranks[:len(ranks) - need + 1]:
                self.starts.setdefault(rank, []).append(len(self.sets))
            names = {self.rank[w.encode()] for w in NAMES.intersection(text.split())}
            self.sets.append((label, frozenset(ranks), need, names, passage_length(text)))
        self.first = {words[r] for r in self.starts}
        # A passage of up to one word more than a step lies whole in a block of two steps.
        self.step = max(STEP, *(length - 1 for *_, length in self.sets))

    def matches(self, words: list[bytes]) -> dict[str, float]:
        """Labels of the templates that some block of ``words`` contains well enough, and the best share of each."""
        blocks = set()
        for k, word in enumerate(words):
            if word in self.first:
                blocks.update(b for b in (k // self.step - 1, k // self.step) if b >= 0)
        found: dict[str, float] = {}
        for b in blocks:
            block = [self.rank.get(w) for w in words[b * self.step:(b + 2) * self.step]]
            common, seen = sorted(set(block) - {None}), set()
            for k, rank in enumerate(common):
                for number in self.starts.get(rank, ()):
                    label, ranks, need, names, length = self.sets[number]
                    if number in seen or len(common) - k < need:
                        continue
                    seen.add(number)
                    if names.issubset(common) and len(ranks.intersection(common)) >= need:
                        best = _best_passage(block, ranks, names, length)
                        if best >= need:
                            found[label] = max(best / len(ranks), found.get(label, 0))
        return found


def passage_length(template: str) -> int:
    """Words that a notice may have: a quarter more than its template, and one at least."""
    n = len(template.split())
    return n + max(1, n // 4)


def _best_passage(block: list[int | None], ranks: frozenset[int], names: set[int], length: int) -> int:
    """The most of ``ranks`` in any ``length`` words of a block that hold all ``names``."""
    places, held, best, first = [(k, r) for k, r in enumerate(block) if r in ranks], Counter(), 0, 0
    for end, rank in places:
        held[rank] += 1
        while places[first][0] <= end - length:
            gone = places[first][1]
            held[gone] -= 1
            if not held[gone]:
                del held[gone]
            first += 1
        if len(held) > best and names <= held.keys():
            best = len(held)
    return best


def _occurrences(text: bytes, phrase: bytes) -> list[int]:
    """Word numbers at which a phrase stands in a text whose words have single blanks around them."""
    found, at, word, seen = [], text.find(phrase), 0, 0
    while at >= 0:
        word, seen = word + text.count(b" ", seen, at), at
        found.append(word)
        at = text.find(phrase, at + 1)
    return found


def _frequencies(vocabulary: set[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in text_batches(batches):
            for text in text_bytes(batch):
                seen.update(vocabulary.intersection(normalised(text)))
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                         ["word", "n"])
    return run


_ARROW = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])


def scan(docs: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None,
         containment: float = CONTAINMENT) -> DataFrame:
    """Licences in every row of ``docs(doc_id, text)``.

    ``n_base`` counts the exact phrases and ``first_word`` and ``last_word`` are the smallest and
    largest word number at which one starts (null without any).  ``base_labels`` come from
    phrases alone, ``labels`` from templates too; ``score`` is the best containment found, 1 for
    a phrase.  A null text has no words.
    """
    phrases, templates = phrases or PHRASES, templates or TEMPLATES
    vocabulary = {w for t in templates for w in t.encode().split()}
    rows = docs.select("doc_id", "text")
    counted = rows.mapInArrow(_frequencies(vocabulary), "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    known = Templates({bytes(r.word): r.n for r in counted.collect()}, templates, containment)  # one row per template word
    wanted = [(f" {p} ".encode(), label) for p, label in phrases.items()]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            found = []
            for text in text_bytes(batch):
                words = normalised(text)
                joined = b" " + b" ".join(words) + b" "
                places = [(label, at) for phrase, label in wanted if (at := _occurrences(joined, phrase))]
                starts, shares = sorted(sum((at for _, at in places), [])), known.matches(words)
                named = {label for label, _ in places}
                found.append({"n_words": len(words), "n_base": len(starts), "first_word": starts[0] if starts else None,
                              "last_word": starts[-1] if starts else None, "base_labels": ",".join(sorted(named)),
                              "labels": ",".join(sorted(named | shares.keys())),
                              "score": 1.0 if starts else max(shares.values(), default=0.0)})
            table = pa.RecordBatch.from_pylist(found, _ARROW)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *table.columns], ["doc_id", *_ARROW.names])
    return rows.mapInArrow(run, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
                                "base_labels string, labels string, score double")
