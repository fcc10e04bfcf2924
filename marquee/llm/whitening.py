"""Whitening of embeddings: centred vectors, turned onto their principal axes, with variance 1 on each.

Vectors are rounded down to whole multiples of ``1 / scale`` first, so that counts and sums are exact.
Every distinct vector counts once, however many copies there are. Two passes over the distinct vectors
give the mean and then the covariance of the centred vectors: each task adds up its own rows and sends
one matrix, so the driver holds ``width`` squared numbers at any table size.

The principal axes start as single-precision eigenvectors. Each round of refinement (Ogita and
Aishima) measures in double precision how far the axes are from orthogonal and from diagonalizing the
covariance, and corrects them by matrix products; the error is about squared each time. Eigenvalues too
close to be told apart by such a correction form a cluster, whose axes are turned by solving the small
problem within the space that they span.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.sinks import materialize

SCALE = 256
LARGEST = 2.0**52  # whole numbers up to here are exact as doubles
ROUNDS = 12  # of refinement, at most; three or four are usual
CLOSE = 1e-6  # eigenvalues nearer to each other than this share of the largest are always one cluster
SETTLED = 1e-9  # a correction this small leaves an error of about its square


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with their sums ``total``; unit ``axes`` (columns) by falling variance."""
    n: int
    total: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    trace: float

    def project(self, x: np.ndarray, components: int) -> np.ndarray:
        """Whitened coordinates of rows of whole numbers; NaN on an axis without variance."""
        e = self.variances[:components]
        with np.errstate(divide="ignore", invalid="ignore"):
            return (x - self.total / self.n) @ self.axes[:, :components] / np.sqrt(np.where(e > self.trace * 1e-14, e, np.nan))


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int = SCALE) -> DataFrame:
    """``(key, x)`` with entries ``floor(scale * c)`` as whole numbers. Left out: a NULL or empty vector
    and one with an entry that is NULL, not finite or too large to be exact."""
    scaled = F.transform(vector, lambda c: c.cast("double") * scale)
    bad = F.exists("scaled", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) > LARGEST))
    return (vectors.where(F.size(vector) > 0).select(F.col(key).alias("key"), scaled.alias("scaled")).where(~bad)
            .select("key", F.transform("scaled", lambda c: F.floor(c).cast("long")).alias("x")))


def rows_of(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def added_up(fit: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``of(rows)`` over all rows of ``fit(x)``. A task sends one such array."""
    def add(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(rows_of(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "value": total})
    sums = fit.select("x").mapInArrow(add, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return sums.orderBy("at").toArrow().column("value").to_numpy()


def turn_clusters(a: np.ndarray, x: np.ndarray, values: np.ndarray, near: float) -> None:
    """Solve the eigenproblem within each run of ``values`` with steps of at most ``near``, in place."""
    cuts = np.flatnonzero(np.diff(values) > near) + 1
    for own in np.split(np.arange(len(values)), cuts):
        if len(own) > 1:
            shifted = a @ x[:, own] - x[:, own] * values[own].mean()
            x[:, own] = x[:, own] @ np.linalg.eigh(x[:, own].T @ shifted)[1]


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, the largest first, and unit eigenvectors as columns, to double precision."""
    scale = np.abs(covariance).max(initial=0.0) or 1.0
    a, one = covariance / scale, np.eye(len(covariance))
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    for _ in range(ROUNDS):
        skew, s = one - x.T @ x, x.T @ (a @ x)
        skew, s = (skew + skew.T) / 2, (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(skew))
        order = np.argsort(values, kind="stable")
        x, values, skew, s = x[:, order], values[order], skew[np.ix_(order, order)], s[np.ix_(order, order)]
        size = np.linalg.norm(a, 2)
        near = max(CLOSE * size, 2 * (np.linalg.norm(s - np.diag(values), 2) + size * np.linalg.norm(skew, 2)))
        step = values - values[:, None]
        apart = np.abs(step) > near
        correction = np.where(apart, (s + values * skew) / np.where(apart, step, 1), skew / 2)
        x = x + x @ correction
        turn_clusters(a, x, values, near)
        if np.abs(correction).max() < SETTLED:
            break
    x /= np.linalg.norm(x, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    largest = x[np.abs(x).argmax(0), np.arange(len(x))]
    return np.maximum(values[order], 0) * scale, x * np.where(largest < 0, -1, 1)


def fit_whitening(fit: DataFrame) -> Whitening:
    """Learn from the distinct vectors ``fit(x)``, which must not be empty."""
    *total, n = added_up(fit, lambda x: np.append(x.sum(0), len(x)), "long").tolist()
    total = np.array(total)

    def products(x):
        centred = x - total / n
        return centred.T @ centred
    covariance = added_up(fit, products, "double").reshape(len(total), -1) / n
    variances, axes = principal_axes((covariance + covariance.T) / 2)
    return Whitening(n, total, variances, axes, float(np.trace(covariance)))


def identity_error(fit: DataFrame, model: Whitening, components: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, measured on all of them."""
    def products(x):
        z = np.hstack([model.project(x, components), np.ones((len(x), 1))])
        return z.T @ z
    sums = added_up(fit, products, "double").reshape(components + 1, -1) / model.n
    mean = sums[-1, :-1]
    return float(np.abs(sums[:-1, :-1] - np.outer(mean, mean) - np.eye(components)).max())


def squared_deviations(x: np.ndarray, model: Whitening) -> pa.Array:
    """``sum((n * x - total) ** 2)`` of each row, exact; NULL where it is too large for a long."""
    near = ((x * float(model.n) - model.total) ** 2).sum(1)
    fits = near < 2.0**63 * (1 - 1e-9)
    exact = ((np.where(fits[:, None], x, 0) * model.n - model.total) ** 2).sum(1)
    return pa.array(exact, pa.int64(), mask=~fits)


def whiten(vectors: DataFrame, components: int = 4, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row for each usable vector and component, numbered from 1 by falling variance: ``key``,
    ``component``, ``n`` (distinct vectors), ``deviation`` (see ``squared_deviations``), ``whitened`` (NULL on
    an axis without variance), ``explained`` (its share of the variance) and ``identity_error``.

    Repeated rows are all returned and count once in the fit. Shorter vectors are filled up with zeros.
    An empty table, or one without a usable vector, gives no rows; other columns are ignored."""
    rows = materialize(whole_vectors(vectors, key, vector))
    kind = rows.schema["key"].dataType.simpleString()
    schema = (f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    least, width = rows.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], schema)
    if least < width:
        rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))))
    fit = materialize(rows.select("x").distinct())
    model, components = fit_whitening(fit), min(components, width)
    error = identity_error(fit, model, components)
    share = model.variances[:components] / (model.trace or 1.0)

    def project(batches):
        for batch in batches:
            x = rows_of(batch.column("x")) if batch.num_rows else np.zeros((0, width), np.int64)
            row, size = np.repeat(np.arange(len(x)), components), len(x) * components
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(pa.array(row)), pa.array(np.tile(np.arange(1, components + 1, dtype=np.int32), len(x))),
                pa.array(np.full(size, model.n)), squared_deviations(x, model).take(pa.array(row)),
                pa.array(model.project(x, components).ravel(), from_pandas=True),
                pa.array(np.tile(share, len(x))), pa.array(np.full(size, error), from_pandas=True)],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding on the four axes with the most variance."""
    return whiten(spark.read.parquet(f"{tables}/embeddings.parquet"))
