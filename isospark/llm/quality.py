"""Text quality as graded ratings: ordinal regression with one hashed weight vector and ordered thresholds."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isospark.runtime import ship_package

BUCKETS = 1 << 18
# The model is fitted on the driver on this many rated documents at most, drawn by a hash of their ids.
MAX_RATED = 12_000
# Features carry weight only if their correlation with the grade is this many standard errors from zero.
MIN_DEVIATION = 5.0
PREFIX_BYTES = 5

_ASCII_SIGNS = np.array([c for c in range(33, 127) if not chr(c).islower() and not chr(c).isdigit()])


class _Buckets(dict):
    """The bucket of each word, cached up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = bucket = 128 + zlib.crc32(word) % (BUCKETS - 128)
        return bucket


def text_features(text: str | None, buckets: _Buckets) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values of a whole text: which words occur, how often words begin alike, how dense
    each capital or sign is, and how often words repeat."""
    raw = (text or "").encode()
    words = raw.lower().translate(None, b".,;:!?\"'()*#$%&|<>").split()
    if not words:
        return np.array([0]), np.array([1.0])
    distinct = set(words)
    begins = Counter(b"^" + w[:PREFIX_BYTES] for w in words if len(w) > PREFIX_BYTES)
    signs = np.bincount(np.frombuffer(raw, np.uint8), minlength=128)[_ASCII_SIGNS]
    found = np.flatnonzero(signs)
    index = np.concatenate([
        [1], _ASCII_SIGNS[found],
        np.fromiter(map(buckets.__getitem__, distinct), np.int64, len(distinct)),
        np.fromiter(map(buckets.__getitem__, begins), np.int64, len(begins)),
    ])
    value = np.concatenate([
        [1 - np.sqrt(len(distinct) / len(words))], np.sqrt(signs[found] / len(words)),
        np.ones(len(distinct)), np.sqrt(np.fromiter(begins.values(), float, len(begins))),
    ])
    return index, value


@dataclass
class GradeModel:
    """``P(grade <= k) = sigmoid(thresholds[k] - weights . features)``; thresholds rise with k."""

    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, index: np.ndarray, value: np.ndarray) -> float:
        return float(self.weights[index] @ value)

    def above(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the probabilities that the grade is above 0, 1, ..."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def fit_grades(features: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, top_grade: int, penalty: float = 3e-4,
               steps: int = 600, rate: float = 0.1) -> GradeModel:
    """Maximum likelihood with an L2 penalty, by full-batch Adam steps from zero, for grades from 0 to ``top_grade``."""
    row = np.repeat(np.arange(len(features)), [len(i) for i, _ in features])
    col = np.concatenate([i for i, _ in features])
    val = np.concatenate([v for _, v in features])
    n, k = len(grades), top_grade
    centred = (grades - grades.mean()) / max(grades.std(), 1e-9)
    sums = [np.bincount(col, v, BUCKETS) for v in (val * centred[row], val, val * val)]
    telling = (np.abs(sums[0]) > MIN_DEVIATION * np.sqrt(np.maximum(sums[2] - sums[1] ** 2 / n, 1e-9)))[col]
    used, col = np.unique(col[telling], return_inverse=True)
    row, val = row[telling], val[telling]
    # Thresholds are a first value and positive gaps, so they stay ordered.
    params = np.zeros(len(used) + k)
    params[len(used)] = -1.0
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        w, t = params[: len(used)], params[len(used):]
        gaps = np.exp(t[1:])
        cuts = t[0] + np.concatenate([[0], np.cumsum(gaps)])
        s = np.bincount(row, val * w[col], n)
        below = 1 / (1 + np.exp(np.clip(s[:, None] - cuts, -50, 50)))  # P(grade <= k)
        padded = np.hstack([np.zeros((n, 1)), below, np.ones((n, 1))])
        upper, lower = padded[np.arange(n), grades + 1], padded[np.arange(n), grades]
        p = np.maximum(upper - lower, 1e-12)
        slope = padded * (1 - padded)
        d_upper, d_lower = slope[np.arange(n), grades + 1] / p, slope[np.arange(n), grades] / p
        d_score = (d_upper - d_lower) / n  # of the loss
        d_cut = np.array([(d_lower[grades == j + 1].sum() - d_upper[grades == j].sum()) / n for j in range(k)])
        d_t = np.concatenate([[d_cut.sum()], [d_cut[j:].sum() * gaps[j - 1] for j in range(1, k)]])
        grad = np.concatenate([np.bincount(col, val * d_score[row], len(used)) + penalty * w, d_t])
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        params -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = params[: len(used)]
    t = params[len(used):]
    return GradeModel(weights, t[0] + np.concatenate([[0], np.cumsum(np.exp(t[1:]))]))


def fit_quality(docs: DataFrame, ratings: DataFrame, top_grade: int, id: str = "doc_id", text: str = "text",
                max_rated: int = MAX_RATED) -> GradeModel:
    """Fit on ``ratings`` (the id and an integer ``grade`` from 0 to ``top_grade``).

    Null grades are left out, and a document rated more than once takes its
    lowest grade. At most ``max_rated`` documents are used. Features are built on
    the executors. Grades that no document has become improbable. Without any
    rated document the model gives every text the top grade, so none is dropped.
    """
    ship_package(docs.sparkSession)
    rated = (ratings.where("grade is not null").groupBy(id).agg(F.min("grade").alias("_grade"))
             .orderBy(F.xxhash64(id), id).limit(max_rated))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = _Buckets()
        for batch in batches:
            found = [text_features(t, buckets) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([i.astype(np.int32) for i, _ in found], pa.list_(pa.int32())),
                 pa.array([v.astype(np.float32) for _, v in found], pa.list_(pa.float32()))],
                names=["grade", "i", "v"])

    sample = docs.select(id, text).join(F.broadcast(rated), id).select(F.col("_grade").cast("int").alias("grade"), text)
    table = sample.mapInArrow(features, "grade int, i array<int>, v array<float>").toArrow()
    if not table.num_rows:
        return GradeModel(np.zeros(BUCKETS, np.float32), np.full(top_grade, -np.inf))
    pairs = zip(*([x.values.to_numpy() for x in table.column(n)] for n in ("i", "v")))
    return fit_grades(list(pairs), table.column("grade").to_numpy(), top_grade)


def grade_documents(docs: DataFrame, model: GradeModel, wanted_grade: int, text: str = "text",
                    min_probability: float = 0.5) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``wanted_grade`` or better) and ``kept``.

    Every whole text is scored where it lies; null and empty texts share one
    feature of their own. Columns of those names are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))

    @F.pandas_udf("expected_grade double, tail_probability double")
    def grade(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted, buckets = GradeModel(*shared.value), _Buckets()
        for batch in texts:
            above = fitted.above(np.array([fitted.score(*text_features(t, buckets)) for t in batch]))
            yield pd.DataFrame({"expected_grade": above.sum(axis=1), "tail_probability": above[:, wanted_grade - 1]})

    docs = docs.drop("expected_grade", "tail_probability", "kept")
    return docs.withColumn("_g", grade(F.col(text))).select(
        *docs.columns, "_g.*", (F.col("_g.tail_probability") >= min_probability).alias("kept"))
