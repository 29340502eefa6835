"""Covariance summaries and the small dense algebra built on them.

The data pass is distributed: counts, means, standard deviations and the
Gram matrix of centred columns come from one tree aggregation. Only the
p × p result reaches the driver, where eigen-decompositions for PCA and
variance inflation run in NumPy.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tessera.operators.summaries import summarize

# Eigenvalues below this share of the largest count as zero.
RELATIVE_TOLERANCE = 1e-10


class MissingValues(ValueError):
    """A matrix statistic was asked for rows with missing values."""


@dataclass
class Moments:
    """Second-order summary of complete rows: n, means, population stds, correlation."""

    names: list[str]
    n: int
    means: np.ndarray
    stds: np.ndarray
    corr: np.ndarray  # NaN where a column is constant

    @property
    def constant(self) -> np.ndarray:
        return ~(self.stds > 0)


def moments(df: DataFrame, cols: Sequence[str], check_missing: bool = True,
            with_correlation: bool = True) -> Moments:
    """Summarise complete rows of ``cols`` in one distributed pass."""
    cols = list(cols)
    found = summarize(df, cols, products=with_correlation)
    bad = [c for c, n in zip(cols, found.counts) if n < found.rows]
    if check_missing and bad:
        raise MissingValues(f"rows have missing values in {bad}; keep complete rows first")
    means, stds = np.where(found.counts > 0, found.means, np.nan), found.stds
    if found.rows < 2 or not with_correlation:
        return Moments(cols, found.rows, means, stds, np.full((len(cols), len(cols)), np.nan))
    spread = np.where(stds > 0, stds, np.nan)
    corr = found.products / found.rows / np.outer(spread, spread)
    np.fill_diagonal(corr, np.where(stds > 0, 1.0, np.nan))
    return Moments(cols, found.rows, means, stds, corr)


def correlation_table(spark, m: Moments):
    """The correlation matrix of complete rows as (feature_a, feature_b, r); null for constant columns."""
    rows = []
    for i, a in enumerate(m.names):
        for j, b in enumerate(m.names):
            r = m.corr[i, j]
            rows.append((a, b, None if np.isnan(r) else float(1.0 if i == j else r)))
    return spark.createDataFrame(rows, "feature_a string, feature_b string, r double")


def variance_inflation(m: Moments, tol: float = RELATIVE_TOLERANCE) -> np.ndarray:
    """Centred VIF per column: the diagonal of the inverse correlation matrix.

    Constant columns get NaN. A column with weight in the null space of the
    correlation matrix lies in the span of the others and gets +inf; the
    rest get the pseudo-inverse diagonal.
    """
    p = len(m.names)
    out = np.full(p, np.nan)
    keep = np.where(~m.constant)[0]
    if len(keep) == 0:
        return out
    r = m.corr[np.ix_(keep, keep)]
    r = (r + r.T) / 2
    vals, vecs = np.linalg.eigh(r)
    cut = max(vals.max(), 0.0) * tol if len(vals) else 0.0
    null = vals <= cut
    inv_diag = (vecs[:, ~null] ** 2 / vals[~null]).sum(axis=1)
    in_null = (vecs[:, null] ** 2).sum(axis=1) > 1e-8 if null.any() else np.zeros(len(keep), bool)
    out[keep] = np.where(in_null, np.inf, inv_diag)
    return out


@dataclass
class Components:
    """Principal axes (columns of ``vectors``) and their variances, largest first."""

    names: list[str]
    values: np.ndarray
    vectors: np.ndarray

    @property
    def ratios(self) -> np.ndarray:
        total = self.values.sum()
        return self.values / total if total > 0 else np.zeros_like(self.values)

    def kept_for(self, threshold: float) -> int:
        """Fewest leading components whose cumulative share exceeds ``threshold``."""
        cum = np.cumsum(self.ratios)
        over = np.nonzero(cum > threshold)[0]
        return int(over[0]) + 1 if len(over) else len(cum)
