"""Means, spreads and products of many numeric columns in one pass.

Each task sums up its rows batch by batch in NumPy, centred, so that large
values lose no digits. The summaries, of the size of the columns, are merged
in a tree. Dozens of columns take about as long as reading them, where one
aggregate for each outgrows the code that Spark compiles.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.functions import qcol


@dataclass
class Summary:
    """What is known of some rows: per column over its values that aren't missing, ``products`` over all rows."""

    rows: int
    counts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    means: np.ndarray
    squares: np.ndarray  # of the distances from the mean
    products: np.ndarray | None  # of two columns' distances from their means; NaN where a value is missing

    @staticmethod
    def of(values: np.ndarray, products: bool) -> Summary:
        """The summary of a batch (column, row), NaN where a value is missing."""
        there = ~np.isnan(values)
        counts = there.sum(axis=1)
        with np.errstate(invalid="ignore", over="ignore"):
            means = np.where(there, values, 0.0).sum(axis=1) / np.maximum(1, counts)
            apart = values - means[:, None]
            squares = np.where(there, apart, 0.0)
            return Summary(values.shape[1], counts, np.where(there, values, np.inf).min(axis=1, initial=np.inf),
                           np.where(there, values, -np.inf).max(axis=1, initial=-np.inf), means,
                           np.einsum("ij,ij->i", squares, squares), apart @ apart.T if products else None)

    def merged(self, other: Summary) -> Summary:
        counts = self.counts + other.counts
        with np.errstate(invalid="ignore", over="ignore"):
            part = other.counts / np.maximum(1, counts)
            apart = other.means - self.means
            both = self.products
            if both is not None:
                both = both + other.products + np.outer(apart, apart) * (self.rows * other.rows / max(1, self.rows + other.rows))
            return Summary(self.rows + other.rows, counts, np.minimum(self.low, other.low), np.maximum(self.high, other.high),
                           self.means + apart * part, self.squares + other.squares + apart * apart * self.counts * part, both)

    @property
    def stds(self) -> np.ndarray:
        """Population standard deviations, exactly 0 for columns of one value."""
        return np.where(self.low >= self.high, 0.0, np.sqrt(self.squares / np.maximum(1, self.counts)))


def summarize(df: DataFrame, cols: Sequence[str], products: bool = False) -> Summary:
    """Sum up numeric columns; nulls and NaN are missing."""
    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = Summary.of(np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns]), products)
                total = total.merged(found) if total else found
        if total:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(total)], pa.binary())], names=["summary"])

    def merged(one: Summary | None, other: Summary | None) -> Summary | None:
        return one.merged(other) if one and other else one or other

    p = len(cols)
    empty = Summary(0, np.zeros(p, int), np.full(p, np.inf), np.full(p, -np.inf), np.zeros(p), np.zeros(p), np.zeros((p, p)) if products else None)
    if not p:
        return empty
    parts = df.select(*[qcol(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)]).mapInArrow(sum_up, "summary binary")
    return parts.rdd.map(lambda row: pickle.loads(row["summary"])).treeAggregate(None, merged, merged) or empty
