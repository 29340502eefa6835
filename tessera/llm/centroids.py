"""Clusters of vectors, with exact whole-number distances.

A vector's nearest centroid is searched without measuring all of them. The
centroids lie in order of their component sums. From the place where the
vector's own sum belongs, the search goes outwards to both sides: for sums S
and squared distance d over n components, (S - S')**2 <= n * d, so a side ends
where its next sum is too far off. A centroid is also passed over if its sum
and deviation together are too different. The rest are measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import qcol
from tessera.llm.text import written

SCALE = 256
ROWS = 16_384  # vectors that are searched together


def largest(dimensions: int) -> int:
    """The largest whole-number component for which no sum of squares leaves 62 bits."""
    return (1 << 30) // dimensions


class Centroids:
    """Centroids in the order of their component sums."""

    def __init__(self, values: np.ndarray):
        sums = values.sum(axis=1)
        self.numbers = np.argsort(sums, kind="stable")
        self.values, self.sums = values[self.numbers], sums[self.numbers]
        self.deviations = _deviations(self.values, self.sums)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid of each vector; of equally near ones the smallest number."""
        n, k = vectors.shape[1], len(self.sums)
        sums = vectors.sum(axis=1)
        deviations = _deviations(vectors, sums)
        best = np.full(len(vectors), np.iinfo(np.int64).max // n)
        number = np.full(len(vectors), k)
        right = np.searchsorted(self.sums, sums)
        left, rows = right - 1, np.arange(len(vectors))
        far = np.iinfo(np.int64).max
        while len(rows):
            to_left = np.where(left[rows] >= 0, sums[rows] - self.sums[left[rows]], far)
            to_right = np.where(right[rows] < k, self.sums[np.minimum(right[rows], k - 1)] - sums[rows], far)
            go_left = to_left <= to_right
            gap = np.minimum(to_left, to_right)
            # Both sides end together: the nearer sum is already too far off.
            near = gap <= np.sqrt(n * best[rows].astype(float)) * (1 + 1e-12) + 1
            near &= gap < far
            rows, go_left, gap = rows[near], go_left[near], gap[near]
            at = np.where(go_left, left[rows], right[rows])
            left[rows] -= go_left
            right[rows] += ~go_left
            # A little slack for rounding, so that only distances that are certainly greater are left out.
            apart = gap.astype(float) ** 2 / n + (deviations[rows] - self.deviations[at]) ** 2
            measured = np.flatnonzero(apart <= best[rows] * (1 + 1e-9) + 1)
            at, who = at[measured], rows[measured]
            away = vectors[who] - self.values[at]
            distance = np.einsum("ij,ij->i", away, away)
            found = self.numbers[at]
            better = (distance < best[who]) | ((distance == best[who]) & (found < number[who]))
            best[who[better]], number[who[better]] = distance[better], found[better]
        return number, best


def _deviations(values: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The length of each vector's differences from its own mean."""
    n = values.shape[1]
    return np.sqrt((n * np.einsum("ij,ij->i", values, values) - sums * sums) / n)


def whole_numbers(vectors: DataFrame, dimensions: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The vectors with ``dimensions`` finite components, each as floor(256 * x), written to the shared folder.

    Vectors with a component beyond :func:`largest` aren't kept either: their distances can't be told in 64 bits.
    """
    scaled = F.transform(qcol(vector).cast("array<double>"), lambda x: F.lit(float(SCALE)) * x)
    # NaN is greater than any number in Spark, and a null makes the condition null.
    kept = (F.size(scaled) == dimensions) & F.forall(scaled, lambda x: F.abs(x) <= F.lit(float(largest(dimensions))))
    found = vectors.filter(kept).select(qcol(key).alias("vec_id"), F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector"))
    return written(vectors.sparkSession, found, "whole_vectors")


def _in_batches(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            yield part.column(0), part.column(1).flatten().to_numpy().reshape(-1, dimensions).astype(np.int64)


def first_centroids(vectors: DataFrame, clusters: int, seed: str) -> np.ndarray:
    """The vectors whose keys have the smallest hashes, in their order; equal keys are ordered by their components."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(drawn.alias("drawn"), "vector").orderBy("drawn", "vector").limit(clusters).collect()
    return np.array([row["vector"] for row in rows], np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of the vectors nearest to it, rounded down; those without any stay."""
    k, dimensions = centroids.shape
    search = Centroids(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for _, part in _in_batches(batches, dimensions):
            number, _ = search.nearest(part)
            order = np.argsort(number, kind="stable")
            there, starts, many = np.unique(number[order], return_index=True, return_counts=True)
            if len(there):
                counts[there] += many
                sums[there] += np.add.reduceat(part[order], starts, axis=0)
        there = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(there, pa.int32()), pa.array(counts[there]), pa.array(list(sums[there]), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "sums"])

    exact = "decimal(38,0)"
    totals = vectors.mapInArrow(add, "cluster int, n bigint, sums array<bigint>").groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i].cast(exact)) for i in range(dimensions)]).alias("sums"))
    centroids = centroids.copy()
    for row in totals.collect():  # one row for each cluster
        centroids[row["cluster"]] = [int(total) // row["n"] for total in row["sums"]]
    return centroids


@dataclass
class Clustering:
    """``assigned``: ``vec_id``, ``cluster`` and squared ``distance`` of every kept vector. ``centroids``: a row for each cluster."""

    assigned: DataFrame
    centroids: np.ndarray

    def described(self) -> DataFrame:
        """``assigned`` with the distances summed over the vector's cluster and over all, and the centroid's digest."""
        spark = self.assigned.sparkSession
        sums = {row["cluster"]: int(row["total"]) for row in
                self.assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
        rows = [(cluster, total, sum(sums.values()), sha256(",".join(map(str, self.centroids[cluster].tolist())).encode()).hexdigest())
                for cluster, total in sums.items()]
        clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
        return self.assigned.join(F.broadcast(clusters), "cluster") \
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, seed: str = "2", key: str = "vec_id",
            vector: str = "embedding") -> Clustering:
    """Assign every vector to one of ``clusters`` centroids that move ``rounds`` times to the middle of their vectors.

    Components count as floor(256 * x). Vectors of another length or with null,
    non-finite or huge components are left out. Repeated rows count each, null
    keys as empty text; if fewer vectors are kept than clusters are wanted,
    each is a centroid at first. An empty table gives no rows. Other columns
    are ignored. Only the centroids and their sums reach the driver.
    """
    spark, whole = vectors.sparkSession, whole_numbers(vectors, dimensions, key, vector)
    centroids = first_centroids(whole, clusters, seed).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(whole, centroids)
    search = Centroids(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, part in _in_batches(batches, dimensions):
            number, distance = search.nearest(part)
            yield pa.RecordBatch.from_arrays([keys, pa.array(number, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    schema = f"vec_id {vectors.schema[key].dataType.simpleString()}, cluster int, distance bigint"
    return Clustering(written(spark, whole.mapInArrow(assign, schema), "clustered_vectors"), centroids)
