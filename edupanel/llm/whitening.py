"""Whiten vectors: turn them onto the principal axes of their covariance and scale each axis to variance 1.

The covariance is summed up by tasks over all vectors. Its eigenvectors start as those of a
float32 solver and are corrected by the iteration of Ogita and Aishima, which needs only matrix
products in higher precision and about doubles the number of right digits each time. It cannot
turn vectors whose eigenvalues lie closer together than the present error. Such a cluster is
solved on its own: the covariance, less the cluster's mean eigenvalue, is projected on the space
that its vectors span, where even small differences are large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.llm.common import read_table

COMPONENTS = 32
#: Corrections of the eigenvectors, at most. Four are enough from float32 without clusters.
CORRECTIONS = 20
#: Eigenvalues closer than this share of the matrix's norm are always solved as a cluster.
CLOSE = 1e-9
#: Eigenvalues below this share of the largest are rounding errors: their axes have no variance.
NO_VARIANCE = 1e-14


def usable_vectors(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose vector has only finite entries, at least one, and as many as most others have."""
    values = F.col(column)
    fine = values.isNotNull() & (F.size(values) > 0) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(fine)
    usual = rows.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size(column) == (usual["size"] if usual else 0))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if len(batch):
            yield batch.column(0).flatten().to_numpy().reshape(len(batch), -1)


def _summed(rows: DataFrame, column: str, terms: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``terms(matrix)`` over blocks of vectors. Tasks add up their own; Spark adds those, entry by entry."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(terms(matrix) for matrix in _matrices(batches))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    whole = dict(rows.dtypes)[column] in ("array<bigint>", "array<int>")
    parts = rows.select(column).mapInArrow(add, f"place long, value {'long' if whole else 'double'}")
    return parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toPandas()["value"].to_numpy()


@dataclass
class Moments:
    n: int
    sums: np.ndarray  # exact for whole numbers
    covariance: np.ndarray  # divisor n


def moments(rows: DataFrame, column: str) -> Moments:
    """Number, sums and covariance of vectors, which must be usable and of one length.

    Vectors are centred before they are multiplied; what the mean lacks in precision is measured
    in the same pass and taken off again.
    """
    first = _summed(rows, column, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]).astype(x.dtype if x.dtype.kind == "i" else np.float64))
    if not len(first):
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    n, sums = int(first[0]), first[1:]
    mean, size = sums / n, len(sums)
    upper = np.triu_indices(size)

    def products(x: np.ndarray) -> np.ndarray:
        x = x - mean
        return np.concatenate([x.sum(axis=0), (x.T @ x)[upper]])

    second = _summed(rows.withColumn(column, F.col(column).cast("array<double>")), column, products) / n
    covariance = np.zeros((size, size))
    covariance[upper] = second[size:]
    covariance = covariance + np.triu(covariance, 1).T - np.outer(second[:size], second[:size])
    return Moments(n, sums, covariance)


def _correction(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
    """One step of Ogita and Aishima.

    Returns better vectors, their eigenvalues, the gap that the old vectors could resolve, and how
    far they were turned.
    """
    off = np.eye(len(matrix)) - vectors.T @ vectors
    projected = vectors.T @ (matrix @ vectors)
    # Exactly symmetric, so that a small gap does not make vectors lean towards each other.
    off, projected = (off + off.T) / 2, (projected + projected.T) / 2
    values = np.diag(projected) / (1 - np.diag(off))
    wrong, whole, slack = (float(np.linalg.norm(m.astype(np.float64), 2)) for m in (projected - np.diag(values), matrix, off))
    resolved = max(2 * (wrong + whole * slack), CLOSE * whole)
    gaps = values[None, :] - values[:, None]
    far = np.abs(gaps) > resolved
    turn = np.where(far, (projected + values[None, :] * off) / np.where(far, gaps, 1), off / 2)
    return vectors + vectors @ turn, values, resolved, float(np.abs(turn).max(initial=0))


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision.

    A vector's entry of largest size is positive.
    """
    scale = float(np.abs(matrix).max(initial=0)) or 1.0
    matrix = matrix.astype(np.longdouble) / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(CORRECTIONS):
        vectors, values, resolved, turned_by = _correction(matrix, vectors)
        order = np.argsort(-values)
        vectors, values = vectors[:, order], values[order]
        for cluster in np.split(np.arange(len(values)), np.flatnonzero(-np.diff(values) > resolved) + 1):
            if len(cluster) > 1:
                own = vectors[:, cluster]
                middle = values[cluster].mean()
                inside = own.T @ (matrix @ own - middle * own)
                turned = np.linalg.eigh(((inside + inside.T) / 2).astype(np.float64))[1][:, ::-1].astype(np.longdouble)
                # The turn is orthogonal to double precision only; this squares its error.
                turned = turned @ (3 * np.eye(len(cluster)) - turned.T @ turned) / 2
                vectors[:, cluster] = own @ turned
        # The next error is the square of this turn.
        if turned_by < CLOSE:
            break
    # What the last turn has left of an angle between the vectors is squared too.
    vectors = vectors @ (3 * np.eye(len(matrix)) - vectors.T @ vectors) / 2
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors) / np.einsum("ij,ij->j", vectors, vectors)
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    largest = np.take_along_axis(vectors, np.abs(vectors).argmax(axis=0)[None, :], axis=0)
    return (values * scale).astype(np.float64), (vectors * np.sign(largest)).astype(np.float64)


@dataclass
class Whitening:
    """What whitening needs to know of the vectors it was fitted on."""

    n: int
    sums: np.ndarray
    axes: np.ndarray  # unit eigenvectors as columns
    variances: np.ndarray
    explained: np.ndarray  # share of the whole variance


def fit_whitening(rows: DataFrame, column: str, components: int = COMPONENTS) -> Whitening:
    """The first ``components`` principal axes of the vectors. Axes without variance are left out."""
    found = moments(rows, column)
    values, vectors = eigenvectors(found.covariance) if found.n else (np.zeros(0), np.zeros((0, 0)))
    kept = np.flatnonzero(values[:components] > NO_VARIANCE * values.max(initial=0))
    return Whitening(found.n, found.sums, vectors[:, kept], values[kept], values[kept] / max(np.trace(found.covariance), np.finfo(float).tiny))


def whiten(rows: DataFrame, column: str, fitted: Whitening, out: str = "whitened") -> DataFrame:
    """Add ``out``: each vector on the fitted axes, with mean 0 and variance 1 on each. A column of that name is replaced."""
    rows = rows.drop(out)
    whole = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    table = rows.select(F.col(column).cast("array<double>").alias("vector"), whole)
    mean, axes = fitted.sums / max(fitted.n, 1), fitted.axes / np.sqrt(fitted.variances)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                turned = (batch["vector"].flatten().to_numpy().reshape(len(batch), -1) - mean) @ axes
                ends = pa.array(np.arange(len(batch) + 1) * axes.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([batch["row"], pa.ListArray.from_arrays(ends, pa.array(turned.ravel()))], ["row", out])

    kind = table.schema["row"].dataType.simpleString()
    return table.mapInArrow(turn, f"row {kind}, `{out}` array<double>").select("row.*", out)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Each vector of ``embeddings``, in whole 64ths, on its 32 principal axes, and how well whitening worked.

    ``deviation`` is the squared distance from the mean, times n squared. ``identity_error`` is the
    largest difference between the covariance of the whitened vectors and the identity.
    """
    rows = usable_vectors(read_table(spark, base, "embeddings").select("vec_id", "embedding"), "embedding")
    rows = rows.select("vec_id", F.transform("embedding", lambda c: F.floor(64 * c.cast("double")).cast("long") + 1_000_000).alias("x"))
    fitted = fit_whitening(rows, "x")
    whitened = whiten(rows, "x", fitted)
    error = np.abs(moments(whitened, "whitened").covariance - np.eye(len(fitted.variances))).max(initial=0) if len(fitted.variances) else 0.0
    sums, shares = (F.array(*[F.lit(v) for v in values.tolist()]) for values in (fitted.sums, fitted.explained))
    squares = F.zip_with("x", sums, lambda x, s: (fitted.n * x - s) * (fitted.n * x - s))
    return (
        whitened.withColumn("deviation", F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x))
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                F.element_at(shares, F.col("place") + 1).alias("explained"), F.lit(float(error)).alias("identity_error"))
    )
