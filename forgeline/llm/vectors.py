"""Vectors that can be compared, as whole numbers, and exact distances between them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Steps per unit when components become whole numbers.
STEPS = 256


def finite_vectors(vectors: DataFrame, id_col: str, vector_col: str, width: int | None = None, **others: Column) -> DataFrame:
    """``id``, ``vector`` (doubles) and ``others`` of the rows whose vector has ``width`` components, all finite.

    Without ``width``, the commonest length counts (of equally common ones, the longest). Rows
    without an id are left out.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), *[c.alias(name) for name, c in others.items()]
    )
    rows = rows.where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    if width is None:
        lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"))
        commonest = lengths.orderBy(F.desc("n"), F.desc("length")).first()
        width = commonest["length"] if commonest else 0
    return rows.where(F.size("vector") == width)


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    """One row per vector, each component times ``STEPS`` and rounded down."""
    scaled = np.floor(STEPS * np.stack(vectors).astype(float))
    if len(scaled) and scaled.shape[1] * (2 * np.abs(scaled).max(initial=0)) ** 2 >= 2.0**62:
        raise ValueError("components are too large for squared distances in 64 bits")
    return scaled.astype(np.int64)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point (rows) from every centre (columns), all whole numbers."""
    largest = max(np.abs(points).max(initial=0), np.abs(centres).max(initial=0))
    if points.shape[1] * (2.0 * largest) ** 2 >= 2.0**53:
        return np.stack([((points - centre) ** 2).sum(axis=1) for centre in centres], axis=1)
    # Floating point holds all these whole numbers exactly.
    x, c = points.astype(float), centres.astype(float)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)
