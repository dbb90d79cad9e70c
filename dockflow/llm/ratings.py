"""Graded quality by ordinal cumulative-link regression on hashed text.

One set of weights scores a text, and ordered thresholds cut the score into grades:
``P(grade > k) = sigmoid(score - threshold_k)``.  Features are the words and the byte pairs
that occur in the text, hashed into two ranges of equal size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.language import held_out
from dockflow.llm.texts import ALPHANUMERIC, batch_words, list_column, text_batches, text_bytes

BUCKETS = 1 << 16
# Labelled documents that the model is fitted to at most, by the order of a hash of their ids.
TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class Model:
    """Weights of the hashed features and ascending thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def features(texts: list[bytes | None]) -> list[np.ndarray]:
    """The distinct features of each text: its words without ASCII symbols, and its byte pairs."""
    words, bounds = batch_words(texts, ALPHANUMERIC)
    found = []
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        data = np.frombuffer(text or b"", np.uint8).astype(np.int64)
        seen = np.zeros(2 * BUCKETS, bool)
        seen[(words[a:b] % np.uint64(BUCKETS)).astype(np.int64)] = True
        seen[BUCKETS + (data[:-1] << 8 | data[1:])] = True
        found.append(np.flatnonzero(seen).astype(np.int32))
    return found


def fit(rows: list[np.ndarray], grades: np.ndarray, steps: int = 200, rate: float = 0.05, penalty: float = 1e-3) -> Model:
    """Fit weights and thresholds by gradient steps on all rows; features of under 0.2 % of the rows stay at 0.

    There is always a grade 1: where all rows have grade 0, hardly any text gets it.
    """
    levels = max(1, int(grades.max()))
    row, feature = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows)
    often = np.bincount(feature, minlength=2 * BUCKETS) >= max(2, 0.002 * len(rows))
    row, feature = row[often[feature]], feature[often[feature]]
    above = grades[:, None] > np.arange(levels)
    share = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    x = np.concatenate((np.zeros(2 * BUCKETS), -np.log(share / (1 - share))))
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        score = np.bincount(row, x[feature], len(rows))
        error = 1 / (1 + np.exp(np.clip(x[2 * BUCKETS:] - score[:, None], -30, 30))) - above
        slope = np.concatenate((np.bincount(feature, error.sum(axis=1)[row], 2 * BUCKETS), -error.sum(axis=0))) / len(rows)
        slope[:2 * BUCKETS] += penalty * x[:2 * BUCKETS]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x = x - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(x[:2 * BUCKETS].astype(np.float32), np.sort(x[2 * BUCKETS:]))


def chances(rows: list[np.ndarray], model: Model) -> np.ndarray:
    """``P(grade > k)`` for each row and threshold."""
    score = np.array([model.weights[r].sum(dtype=np.float64) for r in rows])
    return 1 / (1 + np.exp(np.clip(model.thresholds - score[:, None], -30, 30)))


def learn(docs: DataFrame, grades: DataFrame, most: int = TRAINING_ROWS) -> Model | None:
    """Fit a model to at most about ``most`` rows of ``grades(doc_id, grade)``; None without any."""
    known = grades.where("doc_id is not null and grade is not null")
    share = min(1.0, most / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            yield pa.RecordBatch.from_arrays([batch["grade"], list_column(features(text_bytes(batch)), pa.int32())],
                                             ["grade", "features"])

    def fitted(table: pa.Table) -> pa.Table:
        lists = table["features"].combine_chunks()
        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        model = fit([values[a:b] for a, b in zip(ends[:-1], ends[1:])], table["grade"].to_numpy())
        return pa.table({"weights": [model.weights.tobytes()], "thresholds": [model.thresholds.tobytes()]})

    # The sample is bounded by ``most``, so one task may hold it.
    row = (docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", F.col("grade").cast("int").alias("grade"))), "doc_id")
           .mapInArrow(hashed, "grade int, features array<int>").groupBy()
           .applyInArrow(fitted, "weights binary, thresholds binary").first())
    return row and Model(np.frombuffer(row.weights, np.float32), np.frombuffer(row.thresholds, np.float64))


def rate(docs: DataFrame, model: Model | None) -> DataFrame:
    """``(doc_id, expected_grade, p_top)`` for every row of ``docs(doc_id, text)``.

    ``p_top`` is the chance of the highest grade.  A null text has no features and gets what
    the thresholds alone say; without a model both values are null.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    if model is None:
        return docs.select("doc_id", *(F.lit(None).cast("double").alias(c) for c in ("expected_grade", "p_top")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            p = chances(features(text_bytes(batch)), model)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(p.sum(axis=1)), pa.array(p[:, -1].copy())],
                                             ["doc_id", "expected_grade", "p_top"])
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, expected_grade double, p_top double")


def grade_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade every document; ``selected`` ones have the top grade rather than not.

    A label's grade counts what speaks for the document: good quality, and no toxicity (0 to
    2).  Labels of held-out documents teach nothing.
    """
    grade = (F.col("quality") + 1 - F.col("toxic")).alias("grade")
    model = learn(docs, labels.where(~held_out(F.col("doc_id"))).select("doc_id", grade))
    return rate(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "expected_grade", "p_top",
                                    (F.col("p_top") >= 0.5).alias("selected"))
