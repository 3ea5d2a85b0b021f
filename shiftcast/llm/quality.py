"""Grade documents by ordinal cumulative-link regression on hashed text.

All grades share one weight per hashed feature; ordered thresholds cut the resulting score into
grades. That gives each document an expected grade and the probability of reaching the top grade.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shiftcast.llm.common import read_table
from shiftcast.session import ship_package

BUCKETS = 1 << 18
#: The model is fitted on at most this many labelled documents, taken by a hash of their id.
TRAINING_DOCUMENTS = 8_000
#: Grades: 0 toxic, 1 low quality, 2 good.
GRADES = 3
MARKS, CAPITALS = string.punctuation.encode(), string.ascii_uppercase.encode()


class _Buckets(dict):
    """Maps a lower-case word to the bucket of its letters and digits."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        core = re.sub(r"^[\W_]+|[\W_]+$", "", word)
        self[word] = bucket = zlib.crc32((core or word).encode()) % BUCKETS
        return bucket


_buckets = _Buckets()


def text_features(text: str | None) -> np.ndarray:
    """Distinct feature buckets of a whole text: its words, and how much of it is punctuation,
    capitals and repeated words, in steps. Null counts as empty."""
    raw = (text or "").encode()
    words = (text or "").lower().split()
    distinct = set(words)
    size, n = max(1, len(raw)), max(1, len(words))
    shares = (
        ("marks", 2 * (len(raw) - len(raw.translate(None, MARKS))) / size),
        ("capitals", (len(raw) - len(raw.translate(None, CAPITALS))) / size),
        ("distinct", len(distinct) / n),
    )
    steps = [zlib.crc32(f"\n{name}{min(9, int(10 * share))}".encode()) % BUCKETS for name, share in shares]
    return np.unique(np.fromiter((*map(_buckets.__getitem__, distinct), *steps), np.int32))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade, one row per score."""
        below = 1 / (1 + np.exp(np.clip(scores[:, None] - self.thresholds, -60, 60)))
        return np.diff(below, axis=1, prepend=0, append=1)


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray, sparsity: float = 0.2, least: int = 3) -> OrdinalModel:
    """Fit twice: an L1 penalty picks the features that tell grades apart, and those are then
    weighted almost without penalty.

    The penalty falls with the root of the number of documents, as chance differences do. Buckets
    seen in fewer than ``least`` documents stay at weight 0.
    """
    counts = np.bincount(np.concatenate([*features, np.zeros(0, np.int32)]), minlength=BUCKETS)
    picked = _fit(features, grades, counts >= least, sparsity / np.sqrt(max(1, len(grades))))
    return _fit(features, grades, picked.weights != 0, 1e-5, passes=600)


def _fit(features: list[np.ndarray], grades: np.ndarray, usable: np.ndarray, penalty: float, passes: int = 150) -> OrdinalModel:
    """Maximum likelihood with an L1 penalty, by full-gradient steps scaled per weight."""
    buckets = np.concatenate([*features, np.zeros(0, np.int32)])
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    buckets, rows = buckets[usable[buckets]], rows[usable[buckets]]
    shares = np.array([(np.sum(grades <= j) + 1) / (len(grades) + GRADES) for j in range(GRADES - 1)])
    model = OrdinalModel(np.zeros(BUCKETS), np.log(shares / (1 - shares)))
    seen, seen_cuts, n = np.full(BUCKETS, 1e-8), np.full(GRADES - 1, 1e-8), max(1, len(grades))
    for _ in range(passes):
        scores = np.bincount(rows, model.weights[buckets], len(features))
        below = 1 / (1 + np.exp(np.clip(scores[:, None] - model.thresholds, -60, 60)))
        slope = np.pad(below * (1 - below), ((0, 0), (1, 1)))
        chance = np.maximum(np.diff(below, axis=1, prepend=0, append=1)[np.arange(len(grades)), grades], 1e-9)
        upper, lower = (slope[np.arange(len(grades)), grades + k] / chance for k in (1, 0))
        step = np.bincount(buckets, (upper - lower)[rows], BUCKETS) / n
        cuts = np.array([(lower[grades == j + 1].sum() - upper[grades == j].sum()) / n for j in range(GRADES - 1)])
        seen += step**2
        seen_cuts += cuts**2
        rate = 0.3 / np.sqrt(seen)
        moved = model.weights - rate * step
        model.weights = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        model.thresholds = np.sort(model.thresholds - 0.3 / np.sqrt(seen_cuts) * cuts)
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, at_most: int = TRAINING_DOCUMENTS) -> OrdinalModel:
    """Fit on at most ``at_most`` labelled documents. Labels with a null are left out."""
    ship_package(documents.sparkSession)
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    graded = labels.where("toxic is not null and quality is not null and doc_id is not null")
    graded = graded.select("doc_id", grade.alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(at_most)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(text.as_py()).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["grade"], pa.array(found, pa.binary())], names=["grade", "features"])

    rows = documents.select("doc_id", "text").join(graded, "doc_id").select("text", "grade")
    rows = sorted((r.grade, bytes(r.features)) for r in rows.mapInArrow(featured, "grade int, features binary").toLocalIterator())
    return fit_ordinal([np.frombuffer(f, np.int32) for _, f in rows], np.array([g for g, _ in rows], int))


def grade_documents(documents: DataFrame, model: OrdinalModel, keep_from: float = 0.5) -> DataFrame:
    """``documents`` with ``expected_grade``, ``good_probability`` and ``kept``.

    ``kept`` is true where the top grade is at least ``keep_from`` likely. Every row is graded; a
    null text like an empty one. Columns of these names are replaced.
    """
    ship_package(documents.sparkSession)
    weights, thresholds = model.weights.astype(np.float32), model.thresholds

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda text: float(weights[text_features(text)].sum()))

    below = [1 / (1 + F.exp(F.col("score") - F.lit(float(t)))) for t in thresholds]
    # The other columns travel in one, so that their names can't clash.
    scored = documents.select(F.struct(*documents.columns).alias("row"), score("text").alias("score"))
    kept = [F.col("row").getField(c).alias(c) for c in documents.columns if c not in ("expected_grade", "good_probability", "kept")]
    return scored.select(
        *kept, (F.lit(float(GRADES - 1)) - sum(below)).alias("expected_grade"), (1 - below[-1]).alias("good_probability"),
        (1 - below[-1] >= keep_from).alias("kept"),
    )


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade, probability of the top grade and the decision for every document."""
    documents = read_table(spark, folder, "documents")
    model = fit_quality(documents, read_table(spark, folder, "labels"))
    return grade_documents(documents.select("doc_id", "text"), model).drop("text")
