"""Whiten embeddings: rotate them to their principal components and scale each to unit variance.

The covariance is summed over partitions, on centred vectors. Its eigenvectors are found in
two precisions: single precision gives a start, which Ogita-Aishima steps correct. Each step
consists of matrix products only, in extended precision, and squares the error. Where
eigenvalues lie too close together to be told apart by a step, the small problem of that
cluster is solved by itself.

Only sums of the size of the dimension, or its square, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps after which a correction stops even if it still changes; three to five suffice.
MOST_STEPS = 20


def symmetric_eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns, to double precision."""
    scale = np.abs(matrix).max(initial=0.0)
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    exact = matrix.astype(np.longdouble) / scale
    one = np.eye(len(matrix), dtype=np.longdouble)
    vectors = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(MOST_STEPS):
        skew = one - vectors.T @ vectors
        seen = vectors.T @ exact @ vectors
        seen = (seen + seen.T) / 2  # rounding must not tilt close pairs towards each other
        values = np.diag(seen) / (1 - np.diag(skew))
        blur = 2 * (np.linalg.norm(seen - np.diag(values)) + np.linalg.norm(exact) * np.linalg.norm(skew))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > blur
        correction = np.where(apart, (seen + values[None, :] * skew) / np.where(apart, gaps, 1), skew / 2)
        vectors = vectors + vectors @ correction
        vectors = _separate_clusters(exact, vectors, values, blur)
        if np.abs(correction).max() < np.finfo(np.longdouble).eps * len(matrix):
            break
    values = np.einsum("ij,ij->j", vectors, exact @ vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order] / np.sqrt((vectors[:, order] ** 2).sum(axis=0))
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    return (values[order] * scale).astype(float), (vectors * signs).astype(float)


def _separate_clusters(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, blur: float) -> np.ndarray:
    """Turn the vectors of each cluster of eigenvalues so that they solve the cluster's own small problem."""
    order = np.argsort(values, kind="stable")
    starts = np.flatnonzero(np.diff(values[order]) > blur) + 1
    for cluster in np.split(order, starts):
        if len(cluster) > 1:
            basis = vectors[:, cluster]
            small = basis.T @ matrix @ basis
            small = small - np.eye(len(cluster)) * np.diag(small).mean()
            size = np.abs(small).max()
            if size:
                turn = np.linalg.eigh((small / size).astype(float))[1]
                vectors[:, cluster] = basis @ turn.astype(np.longdouble)
    return vectors


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


@dataclass(frozen=True)
class Moments:
    """Number, sums and covariance (divisor n) of a table of vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


def moments(vectors: DataFrame) -> Moments:
    """Moments of the usable vectors in the only column of ``vectors``.

    Vectors of another length than most are left out; of lengths equally frequent, the
    longest counts.
    """
    rows = vectors.select(F.col(f"`{vectors.columns[0]}`").cast("array<double>").alias("v")).where(is_usable(F.col("v")))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            column = batch.column(0)
            lengths = column.value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(lengths).tolist():
                part = _as_matrix(column.filter(pa.array(lengths == size)))
                sums[size] = sums.get(size, 0) + np.append(part.sum(axis=0), len(part))
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(list(sums.values()))], names=["size", "sums"])

    by_size = rows.mapInArrow(add_up, "size int, sums array<double>").select("size", F.posexplode("sums"))
    totals = by_size.groupBy("size", "pos").agg(F.sum("col").alias("total"))
    most = totals.where("pos = size").orderBy(F.desc("total"), F.desc("size")).first()
    if most is None:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    size, n = most["size"], int(most["total"])
    sums = np.zeros(size)
    for row in totals.where((F.col("size") == size) & (F.col("pos") < size)).collect():
        sums[row["pos"]] = row["total"]
    mean = sums / n

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            centred = _as_matrix(batch.column(0)) - mean
            products += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(products))], names=["i", "products"])

    parts = rows.where(F.size("v") == size).mapInArrow(multiply, "i int, products array<double>")
    cells = parts.select("i", F.posexplode("products").alias("j", "product")).where("i <= j").groupBy("i", "j").agg(F.sum("product"))
    covariance = np.zeros((size, size))
    for i, j, product in cells.collect():
        covariance[i, j] = covariance[j, i] = product / n
    return Moments(n, sums, covariance)


@dataclass(frozen=True)
class Whitening:
    """A fitted rotation and scaling; ``variances`` are those of the components, falling."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray

    def explained(self) -> list[float]:
        """The share of the total variance that each component holds."""
        return (self.variances / np.trace(self.moments.covariance)).tolist()

    def apply(self, vector: Column) -> Column:
        """The whitened form of a vector column; null for a vector that is unusable or of another length."""
        mean = self.moments.sums / max(self.moments.n, 1)
        scaled = self.components / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            usable = vectors.is_valid()
            found = (_as_matrix(vectors.filter(usable)) - mean) @ scaled if usable.true_count else np.zeros((0, 1))
            places = np.cumsum(usable.to_numpy(zero_copy_only=False)) - 1
            return pa.array(list(found), pa.list_(pa.float64())).take(pa.array(places, mask=~usable.to_numpy(zero_copy_only=False)))

        numbers = vector.cast("array<double>")
        return whiten(F.when(is_usable(numbers) & (F.size(numbers) == len(mean)), numbers))


def fit_whitening(vectors: DataFrame, n_components: int | None = None) -> Whitening:
    """Fit a whitening to the usable vectors in the only column of ``vectors``.

    Components without variance are left out, so repeated or too few vectors give fewer
    components than asked for, and a table without usable vectors gives none.
    """
    found = moments(vectors)
    values, components = symmetric_eigen(found.covariance)
    held = values > max(values.max(initial=0.0), 0.0) * np.finfo(float).eps * max(len(values), 1)
    kept = np.flatnonzero(held)[:n_components]
    return Whitening(found, components[:, kept], values[kept])
