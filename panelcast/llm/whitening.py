"""Whitening of embeddings: directions of largest variance, scaled to variance 1.

The directions are the right singular vectors of the matrix X of centred rows, found by
Golub-Kahan-Lanczos bidiagonalisation: orthonormal vectors v and u with X v = b u' + a u and
X^T u = a v + b' v', whose factors a and b form a small bidiagonal matrix with the singular
values of X. Each step needs the products X v and X^T u, which the tasks compute over blocks
of rows. Every u is a product of X with a short vector w, so it is never stored: a step reads
the blocks once, and only vectors as long as one embedding travel. Both sides are made
orthogonal to all earlier vectors in every step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

BLOCK_BYTES = 8 << 20
EXACT = 1e-15  # what may be left of a direction, as a share of the largest


@dataclass(frozen=True)
class Whitening:
    """Directions as rows, by falling variance, with the mean of the fitted vectors."""

    n: int
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float  # largest entry of the whitened vectors' covariance less the identity

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance


def usable(vector: Column) -> Column:
    """True for vectors with entries, all of them known and finite."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def fit_whitening(vectors: DataFrame, path: str, column: str = "embedding", components: int = 8) -> Whitening | None:
    """Fit on all rows of ``vectors`` whose ``column`` is usable and has the commonest length.

    Repeated rows count each time. Directions without variance are left out, so fewer than
    ``components`` may come back; of equal variances any orthogonal directions are right. None if no
    row can be used. ``path`` takes the table of row blocks that all steps read.
    """
    rows = vectors.select(F.col(column).cast("array<double>").alias("v")).where(usable(F.col("v")))
    lengths = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return None
    d, n = lengths
    rows.where(F.size("v") == d).mapInArrow(_to_blocks(d), "block binary").write.parquet(path)
    blocks = vectors.sparkSession.read.parquet(path)

    mean = _sum_blocks(blocks, d, lambda x: x.sum(axis=0)) / n
    # A mean of large numbers is a little off: centre again on what is left.
    mean = mean + _sum_blocks(blocks, d, lambda x: (x - mean).sum(axis=0)) / n
    total = _sum_blocks(blocks, d, lambda x: np.square(x - mean).sum(axis=0)).sum() / n
    values, directions = _bidiagonalise(blocks, mean, components)
    found = values > 1e-10 * values[:1]
    values, directions = values[found], directions[found]
    scaled = directions.T / values * np.sqrt(n)

    def moments(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ scaled
        return np.concatenate([y.T @ y, y.sum(axis=0)[None]]).ravel()

    error = 0.0
    if len(values):
        sums = _sum_blocks(blocks, d, moments).reshape(len(values) + 1, -1) / n
        error = float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(len(values))).max())
    return Whitening(n, mean, directions, np.square(values) / n, float(total), error)


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``whitened``: each vector's coordinates along the directions, of variance 1.

    Null where the vector is not usable or has another length than the fitted ones. All rows and
    other columns stay; an input column called whitened gives way.
    """
    kept = vectors.drop("whitened")
    scaled = model.directions.T / np.sqrt(model.variances)
    d, k = scaled.shape
    ready = kept.withColumn("whitened", F.when(usable(F.col(column)) & (F.size(column) == d), F.col(column).cast("array<double>")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column(batch.num_columns - 1)
            y = ((given.flatten().to_numpy().reshape(-1, d) - model.mean) @ scaled).ravel()
            known = given.is_valid().to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(known) * k]).astype(np.int32)
            made = pa.ListArray.from_arrays(pa.array(ends, mask=np.append(~known, False)), pa.array(y))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], names=batch.schema.names)

    return ready.mapInArrow(run, StructType([*kept.schema, StructField("whitened", ArrayType(DoubleType()))]))


def _to_blocks(d: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, BLOCK_BYTES // (8 * d))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                block = batch.column(0).slice(at, step).flatten().to_numpy().tobytes()
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.binary())})

    return run


def _sum_blocks(blocks: DataFrame, d: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` (a short vector) over all blocks; each task sends one vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block in batch.column(0):
                total = total + part(np.frombuffer(block.as_buffer()).reshape(-1, d))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total), dtype=np.int32), "value": total})

    sums = blocks.mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value"))
    return np.array([value for _, value in sorted(sums.collect())])


def _bidiagonalise(blocks: DataFrame, mean: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of the centred rows, and their right vectors as rows."""
    d = len(mean)
    draw = np.random.Generator(np.random.PCG64(7))
    v = draw.standard_normal(d)
    v /= np.linalg.norm(v)
    right, short, back = (np.zeros((0, d)) for _ in range(3))  # all v, all w, and X^T u for all u
    bidiagonal = np.zeros((d, d))
    scale, beta = 0.0, 0.0
    for k in range(d):
        right = np.vstack([right, v])
        w = v - beta * short[-1] if k else v

        def products(x: np.ndarray, w: np.ndarray = w) -> np.ndarray:
            x = x - mean
            u = x @ w
            return np.append(u @ x, u @ u)

        *z, square = _sum_blocks(blocks, d, products)
        z = np.array(z)
        # w_j . z is the product of u_j with the new u: take the share of every earlier u out.
        overlap = short @ z
        w, z = w - overlap @ short, z - overlap @ back
        alpha = np.sqrt(max(square - overlap @ overlap, 0.0))
        scale = max(scale, alpha)
        w, z = (w / alpha, z / alpha) if alpha > 1e-12 * scale else (np.zeros(d), np.zeros(d))
        bidiagonal[k, k] = alpha
        short, back = np.vstack([short, w]), np.vstack([back, z])

        rest = z - alpha * v
        for _ in range(2):
            rest = rest - (right @ rest) @ right
        beta = float(np.linalg.norm(rest))
        left, values, mixed = np.linalg.svd(bidiagonal[: k + 1, : k + 1])
        if k + 1 == d or (k + 1 >= wanted and np.all(beta * np.abs(left[-1, :wanted]) <= EXACT * values[0])):
            break
        if beta <= 1e-12 * scale:  # nothing new in reach of v: go on from another direction
            beta, rest = 0.0, draw.standard_normal(d)
            for _ in range(2):
                rest = rest - (right @ rest) @ right
        v = rest / np.linalg.norm(rest)
        bidiagonal[k, k + 1] = beta
    return values[:wanted], (mixed @ right)[:wanted]
