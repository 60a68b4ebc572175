"""Text quality from document statistics, by regularised quadratic discriminant analysis.

Each document becomes a few transformed statistics. Either class is a Gaussian over them whose
covariance is shrunk towards its diagonal; the score comes from the difference of the two
log-densities, with Mahalanobis distances from Cholesky factors that are computed once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.llm import scan

FEATURES = ["words", "word_length", "upper_case", "symbols", "digits", "repeated_words", "lone_marks", "word_length_spread"]
# Share of the diagonal in each class's covariance, and the least variance of a feature.
SHRINKAGE, LEAST_VARIANCE = 0.1, 0.01
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>!=~^_{}[]\\/@+")] = True
_UPPER = np.zeros(256, bool)
_UPPER[0x41:0x5B] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[0x30:0x3A] = True


def _statistics(texts: pa.Array) -> np.ndarray:
    words = scan.find_words(texts)
    n = np.diff(words.first)
    text_of, hashes, size = scan.text_of_words(words), scan.hash_words(words), words.ends - words.starts
    per_text = lambda values: np.bincount(text_of, values, len(n))
    per_byte = lambda table: np.diff(np.r_[0, np.cumsum(table[words.data])][words.offsets])
    some, n_bytes = np.maximum(n, 1), np.maximum(np.diff(words.offsets), 1)
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])
    lone = (size == 1) & (_SYMBOLS[words.data[words.starts]] if len(size) else np.zeros(0, bool))
    mean = per_text(size) / some
    spread = np.sqrt(np.maximum(per_text(size * size) / some - mean**2, 0))
    share = lambda part: np.log(0.02 + part)  # shares are mostly near 0; the logarithm spreads them
    return np.stack([np.log1p(n), np.log1p(mean), share(per_byte(_UPPER) / n_bytes), share(per_byte(_SYMBOLS) / n_bytes),
                     share(per_byte(_DIGIT) / n_bytes), share(per_text(again) / some), share(per_text(lone) / some), np.log1p(spread)], 1)


def document_statistics(text: Column) -> Column:
    """The values of ``FEATURES`` for each whole text; null counts as empty."""
    def of(texts: pa.Array) -> pa.Array:
        rows = [_statistics(texts.slice(a, b - a)) for a, b in scan.chunks(texts)]
        flat = np.concatenate(rows).ravel() if rows else np.zeros(0)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * len(FEATURES), pa.int32()), pa.array(flat))

    return F.arrow_udf(of, "array<double>")(text)


class Gaussian(NamedTuple):
    """One class: its mean, the inverse Cholesky factor of its covariance, and log(prior / volume)."""

    mean: np.ndarray
    factor: np.ndarray
    constant: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        return self.constant - 0.5 * (((x - self.mean) @ self.factor.T) ** 2).sum(1)


def fit(labelled: DataFrame, features: str = "features", label: str = "label", shrinkage: float = SHRINKAGE) -> dict[int, Gaussian]:
    """Both classes' Gaussians from all rows labelled 0 or 1; other labels and nulls are left out.

    Counts, means and covariances are aggregated where the rows are. A class without rows gets the
    mean and covariance of the other one and a prior as if it had one row.
    """
    k = len(FEATURES)
    x = [F.col(features)[i] for i in range(k)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    sums = (labelled.where(F.col(label).isin(0, 1) & F.col(features).isNotNull()).groupBy(F.col(label).alias("y"))
            .agg(F.count("*").alias("n"), F.array(*[F.avg(c) for c in x]).alias("mean"), F.array(*[F.covar_pop(x[i], x[j]) for i, j in pairs]).alias("covariance")))
    found = {row.y: row for row in sums.collect()}
    if not found:
        raise ValueError("no labelled rows to learn from")
    total, classes = sum(row.n for row in found.values()), {}
    for y in (0, 1):
        row = found.get(y) or found[1 - y]
        covariance = np.zeros((k, k))
        for (i, j), value in zip(pairs, row.covariance):
            covariance[i, j] = covariance[j, i] = value
        spread = np.diag(np.maximum(np.diag(covariance), LEAST_VARIANCE))
        lower = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread + LEAST_VARIANCE * np.eye(k))
        prior = (row.n if y in found else 1) / (total + 1)
        classes[y] = Gaussian(np.array(row.mean), np.linalg.inv(lower), float(np.log(prior) - np.log(np.diag(lower)).sum()))
    return classes


def score(features: Column, classes: dict[int, Gaussian]) -> Column:
    """Probability of label 1, from 0 to 1."""
    def of(rows: pa.Array) -> pa.Array:
        x = rows.flatten().to_numpy().reshape(-1, len(FEATURES))
        difference = classes[1].log_density(x) - classes[0].log_density(x)
        return pa.array(1 / (1 + np.exp(-np.clip(difference, -700, 700))))

    return F.arrow_udf(of, "double")(features)
