"""Benchmark decontamination: find the passages of test questions and answers that documents quote.

The normalised windows of all items form one Aho-Corasick automaton, which reads each
document once.  Matches are mapped back to word numbers and to places in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
import hashlib
import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from dockflow.llm.texts import ALPHANUMERIC, text_batches, text_bytes

WINDOW = 10
# Windows in one automaton, which takes about a kilobyte for each; more items are read in several passes.
AUTOMATON_WINDOWS = 200_000
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def normalised(text: bytes | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or b"").translate(ALPHANUMERIC).split()


def item_windows(items: list[tuple[str, bytes]], size: int = WINDOW) -> list[dict[str, tuple[int, list[str]]]]:
    """Window text -> (its number of words, the items that contain it), in blocks of bounded size.

    An item with fewer words is one window; one without words has none.
    """
    blocks: list[dict[str, tuple[int, list[str]]]] = [{}]
    for item, text in items:
        words = normalised(text)
        if len(blocks[-1]) + len(words) > AUTOMATON_WINDOWS and blocks[-1]:
            blocks.append({})
        for k in range(max(1, len(words) - size + 1) if words else 0):
            part = words[k:k + size]
            # One character per byte, so that a place in the string is a place in the bytes.
            window = f" {b' '.join(part).decode('latin-1')} "
            blocks[-1].setdefault(window, (len(part), []))[1].append(item)
    return [b for b in blocks if b]


def _automaton(block: dict[str, tuple[int, list[str]]]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for window, (n, items) in block.items():
        found.add_word(window, (len(window), n, items))
    found.make_automaton()
    return found


def matches(words: list[bytes], automata: list[ahocorasick.Automaton]) -> tuple[list[tuple[int, int]], set[str]]:
    """Merged runs of word numbers (end exclusive) inside any window, and the items they come from."""
    text = f" {b' '.join(words).decode('latin-1')} "
    runs, items = [], set()
    for automaton in automata:
        word, at = 0, 0
        for end, (length, n, names) in automaton.iter(text):
            start = end - length + 1
            # Matches come by their end, so a start may lie a little before the last one.
            word = word + text.count(" ", at, start) if start >= at else word - text.count(" ", start, at)
            at = start
            runs.append((word, word + n))
            items.update(names)
    merged: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged, items


def original_spans(text: str, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """The places of runs of words in the text as it was, in code points, end exclusive."""
    if not runs:
        return []
    places = [m.span() for m in _WORD.finditer(text)]
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in runs]


_SCHEMA = ("n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
           "spans array<struct<start: long, end: long>>")
_ARROW = pa.schema([("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()),
                    ("items_sha256", pa.string()), ("contaminated", pa.bool_()),
                    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def read_items(benchmark: DataFrame) -> list[tuple[str, bytes]]:
    """The test items; a benchmark is a hand-made set, some megabytes at most, and fits on the driver."""
    return [(str(r.item_id), r.text.encode()) for r in benchmark.select("item_id", "text").where(
        "item_id is not null and text is not null").toLocalIterator()]


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """What each document of ``docs(doc_id, text)`` shares with the ``benchmark(item_id, text)``.

    ``n_words`` counts its words, ``n_hit`` those inside any run of ``size`` words that an
    item has too (shorter items: all their words), ``n_items`` such items, ``items_sha256``
    is the digest of their sorted, comma-joined ids, and ``spans`` locates the quoted
    passages in the original text.  A null text has no words.
    """
    automata = _shared(tuple(read_items(benchmark)), size)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built = automata()
        for batch in text_batches(batches):
            rows = []
            for text in text_bytes(batch):
                words = normalised(text)
                runs, items = matches(words, built)
                rows.append({"n_words": len(words), "n_hit": sum(b - a for a, b in runs), "n_items": len(items),
                             "items_sha256": hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(),
                             "contaminated": bool(runs), "spans": original_spans((text or b"").decode(), runs)})
            table = pa.RecordBatch.from_pylist(rows, _ARROW)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *table.columns], ["doc_id", *_ARROW.names])
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {_SCHEMA}")


class _shared:
    """Items that travel to the workers as text; each worker builds their automata once."""

    def __init__(self, items: tuple[tuple[str, bytes], ...], size: int):
        self.items, self.size = items, size

    def __call__(self) -> list[ahocorasick.Automaton]:
        return _built(self.items, self.size)


@lru_cache(maxsize=2)
def _built(items: tuple[tuple[str, bytes], ...], size: int) -> list[ahocorasick.Automaton]:
    return [_automaton(b) for b in item_windows(list(items), size)]


def without_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that quote no benchmark item."""
    automata = _shared(tuple(read_items(benchmark)), size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built = automata()
        for batch in text_batches(batches):
            yield batch.filter(pa.array([not matches(normalised(t), built)[0] for t in text_bytes(batch)], pa.bool_()))
    return docs.mapInArrow(run, docs.schema)
