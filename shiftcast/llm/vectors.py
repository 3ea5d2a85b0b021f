"""Usable embedding rows as matrices."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without null ids, null or empty vectors, and vectors
    that hold a null or a number that isn't finite."""
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    usable = embeddings.where(f"vec_id is not null and size(embedding) > 0 and {finite}")
    return usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))


def matrix(rows, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones count as followed by zeros."""
    if all(len(row) == width for row in rows):
        return np.array(list(rows), float).reshape(-1, width)
    return np.array([np.pad(row, (0, width - len(row))) for row in rows], float).reshape(-1, width)


def vector_width(vectors: DataFrame) -> int:
    return vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
