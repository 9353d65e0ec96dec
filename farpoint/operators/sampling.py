"""Repeatable sampling and random projection.

``bernoulli_sample`` keeps each row with probability ``fraction`` by testing
a hash of a seed and the row's key, so the same seed and rows give the same
sample under any partitioning, retry or ordering; it is a filter and needs no
shuffle.

``projection_matrix`` draws a Gaussian d x m matrix from a seed and scales
each of its rows to unit length; ``project`` applies it as m linear column
expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.expressions import uniform_hash


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key_cols: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(uniform_hash(seed, *key_cols) < F.lit(float(fraction)))


def projection_matrix(d: int, m: int = 3, seed: int = 7) -> np.ndarray:
    """A d x m standard normal matrix with each row scaled to unit length."""
    rng = np.random.default_rng(seed)
    return normalise_rows(rng.standard_normal((d, m)))


def normalise_rows(matrix) -> np.ndarray:
    """Divide each row by its Euclidean length; rows must not be all zero."""
    mat = np.asarray(matrix, dtype=np.float64)
    norms = np.sqrt(np.square(mat).sum(axis=1))
    if np.any(norms == 0) or not np.all(np.isfinite(norms)):
        raise ValueError("projection matrix rows must be finite and not all zero")
    return mat / norms[:, None]


def project(features: Column, matrix: np.ndarray, names=("x", "y", "z")) -> list[Column]:
    """features (width d) times matrix (d x m), as m named columns."""
    mat = np.asarray(matrix, dtype=np.float64)
    out = []
    for j, name in enumerate(names):
        terms = [features[i] * F.lit(float(mat[i, j])) for i in range(mat.shape[0])]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        out.append(total.alias(name))
    return out
