"""Language identification by rank-order profiles.

A profile lists a language's most frequent character n-grams (1 to 3 letters, words padded
with blanks) in order.  A document gets its own such list, and its distance to a language
is the sum over its n-grams of how far their ranks differ, where an n-gram that the
language lacks counts as the full profile length.  The nearest profile wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.texts import text_batches

PROFILE_LENGTH = 400
UNKNOWN = "und"
_WINDOW = 1 << 19
# Texts in a learned language keep over 0.6 of the median score of their size; those in others, and noise, under 0.5.
KNOWN_SHARE = 0.55
# Texts are of one size when their numbers of different n-grams have equally many binary digits, up to this many.
_SIZES, _ENOUGH = 14, 20
# Beginnings of so many characters stand for short texts; scores are counted in so many steps.
_BEGINNINGS, _STEPS = (8, 32, 128, 512), 200


@dataclass(frozen=True)
class Profiles:
    """The n-grams of all profiles in ascending order, and their rank in each language."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


@lru_cache(maxsize=1)
def _letter_or_blank() -> np.ndarray:
    """Every code point that is a letter as itself, any other as a blank."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(sys.maxunicode + 1)], np.int64)


def _letters(text: str) -> np.ndarray:
    """Lower-case code points with each run of anything but letters as one blank, and blanks around."""
    points = _letter_or_blank()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)]
    blank = points == 32
    return points[np.concatenate(([True], ~(blank[1:] & blank[:-1])))]


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 1- to 3-grams of a text and their counts.

    Long texts are counted in windows that end at a blank, each with the last two characters
    before it, so the counts are those of the whole text.
    """
    found, counts, at, last = [], [], 0, np.zeros(0, np.int64)
    while at < len(text):
        end = at + _WINDOW
        if end < len(text):
            end = text.rfind(" ", at, end) + 1 or text.find(" ", end) + 1 or len(text)
        new = _letters(text[at:end])[min(1, len(last)):]
        c = np.concatenate((last, new))
        ones, p = new[new != 32], c[max(0, len(last) - 1):]
        pairs, triples = p[:-1] << 21 | p[1:], c[:-2] << 42 | c[1:-1] << 21 | c[2:]
        g, n = np.unique(np.concatenate((ones, pairs, triples)), return_counts=True)
        found.append(g)
        counts.append(n)
        at, last = end, c[-2:]
    if len(found) == 1:
        return found[0], counts[0]
    grams, index = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_inverse=True)
    return grams, np.bincount(index, np.concatenate(counts or [[]]), len(grams)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        texts, langs = batch["text"].to_pylist(), batch["lang"].to_pylist()
        for lang in sorted(set(langs)):
            grams, counts = ngram_counts("\n".join(t for t, x in zip(texts, langs) if x == lang))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams),
                                              pa.array(counts.astype(np.int64))], ["lang", "gram", "n"])


def learn_profiles(docs: DataFrame, length: int = PROFILE_LENGTH) -> Profiles:
    """Count the n-grams of every row of ``docs(text, lang)`` and keep each language's most frequent ones.

    Rows without text or language teach nothing.  Equal counts rank in code order.  The
    driver receives ``length`` n-grams per language.
    """
    counts = (docs.where("text is not null and lang is not null").select("text", "lang")
              .mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= length).collect()
    languages = sorted({r.lang for r in top})
    grams = np.array(sorted({r.gram for r in top}), np.int64)
    ranks = np.full((len(grams) + 1, len(languages)), length, np.int64)  # the last row: in no profile
    for r in top:
        ranks[np.searchsorted(grams, r.gram), languages.index(r.lang)] = r.rank - 1
    return Profiles(languages, grams, ranks)


def nearest(text: str | None, profiles: Profiles, length: int = PROFILE_LENGTH) -> tuple[str, float]:
    """The nearest language of a text and how much of the largest possible distance is missing, 0 to 1."""
    return _nearest(text, profiles, length)[:2]


def _nearest(text: str | None, profiles: Profiles, length: int) -> tuple[str, float, int]:
    """As ``nearest``, and the number of different n-grams in the text."""
    grams, counts = ngram_counts(text or "")
    if not (grams < 1 << 21).any() or not profiles.languages:  # no single letter
        return UNKNOWN, 0.0, 0
    size = len(grams)
    grams = grams[np.lexsort((grams, -counts))[:length]]
    at = np.searchsorted(profiles.grams[:-1], grams)
    ranks = profiles.ranks[np.where(profiles.grams[at] == grams, at, len(profiles.grams))]
    apart = np.where(ranks == length, length, np.abs(ranks - np.arange(len(grams))[:, None])).sum(axis=0)
    best = int(apart.argmin())
    return profiles.languages[best], float(1 - apart[best] / (length * len(grams))), size


def identify(docs: DataFrame, profiles: Profiles, length: int = PROFILE_LENGTH) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs(doc_id, text)``.

    Only the text is read.  A null text, or one without any letter, is ``und`` with score 0;
    equally near languages go to the first in name order.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            found = [nearest(t, profiles, length) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([x for x, _ in found], pa.string()),
                                              pa.array([s for _, s in found], pa.float64())],
                                             ["doc_id", "lang_pred", "score"])
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by the checksum of their id, that no model here learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def _size_class(n_grams: int) -> int:
    return min(n_grams.bit_length(), _SIZES)


def usual_scores(docs: DataFrame, profiles: Profiles, length: int = PROFILE_LENGTH) -> dict[tuple[str, int], float]:
    """The median score in each language by size class, over all ``docs(text, lang)``.

    Every text counts whole and by one of its beginnings, so that short texts are judged by short
    ones.  A few foreign or mislabelled documents hardly move a median; a size that fewer than
    ``_ENOUGH`` texts have takes the median of all texts in the language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[str, int, int]] = Counter()
        for batch in text_batches(batches):
            for text in batch["text"].to_pylist():
                for part in {text, text[:_BEGINNINGS[len(text) % len(_BEGINNINGS)]]}:
                    lang, score, n_grams = _nearest(part, profiles, length)
                    seen[lang, _size_class(n_grams), round(score * _STEPS)] += 1
        columns = zip(*((*key, n) for key, n in seen.items())) if seen else ([], [], [], [])
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "size", "step", "n"])
    found = (docs.where("text is not null and lang is not null").select("text")
             .mapInArrow(run, "lang string, size long, step long, n long")
             .rollup("lang", "size").agg(F.expr("percentile(step, 0.5, n)").alias("step"), F.sum("n").alias("n")).collect())
    whole = {r.lang: r.step / _STEPS for r in found if r.lang and r.size is None}
    usual = {(r.lang, r.size): r.step / _STEPS for r in found if r.size is not None and r.n >= _ENOUGH}
    return {(g, z): usual.get((g, z), whole.get(g, 0.0)) for g in profiles.languages for z in range(1, _SIZES + 1)}


def in_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages its own ``lang`` column names.

    Texts without letters go, and so do texts that score far less than is usual for the nearest
    language and their size: other languages, other scripts, noise.  The fewer n-grams a text
    has, the more its score varies by chance and the lower it may be, so a few words mostly stay.
    """
    learned = docs.where(~held_out(F.col("doc_id")))
    profiles = learn_profiles(learned)
    usual = usual_scores(learned, profiles)
    columns = docs.columns

    def known(text: str | None) -> bool:
        lang, score, n_grams = _nearest(text, profiles, PROFILE_LENGTH)
        return lang != UNKNOWN and score >= KNOWN_SHARE * usual[lang, _size_class(n_grams)] - n_grams ** -0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            yield batch.filter(pa.array([known(t) for t in batch["text"].to_pylist()], pa.bool_()))
    return docs.mapInArrow(run, docs.schema).select(columns)
