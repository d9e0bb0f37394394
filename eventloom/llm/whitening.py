"""Whitening of embeddings: uncorrelated components of variance 1, largest variance first.

The covariance is summed up by Spark from centred vectors. Its eigenvectors are found in single
precision and then corrected by the iteration of Ogita and Aishima, which consists of matrix products
in extended precision and doubles the correct digits each time. Eigenvalues too close for the
correction are solved by themselves, after subtracting their mean, which makes their distances large.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 12
CLOSE = 1e-10  # eigenvalues that differ by less than this share of the matrix are always solved by themselves
NOTHING = 1e-12  # a variance of this share of the largest one counts as none


@dataclass(frozen=True)
class Centre:
    n: int
    sums: list[int] | list[float]  # by dimension; exact for whole numbers

    def remove(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean, which is subtracted in two parts so that large means cost no digits."""
        whole = np.array([round(s / self.n) for s in self.sums], float)
        rest = np.array([(s - self.n * round(s / self.n)) / self.n for s in self.sums])
        return (vectors - whole) - rest


@dataclass(frozen=True)
class Whitening:
    centre: Centre
    variances: np.ndarray  # of the components kept
    directions: np.ndarray  # a unit vector in each column
    total: float  # variance of all dimensions

    @property
    def explained(self) -> list[float]:
        """The share of each component in the total variance."""
        return [float(v) for v in self.variances / self.total]


def finite_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows without those whose vector is null or holds null, infinite or undefined numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    return rows.where(F.col(vector).isNotNull() & F.forall(vector, finite))


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    out = np.zeros((len(vectors), size), vectors.iloc[0].dtype if len(vectors) else float)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def centre(rows: DataFrame, vector: str) -> Centre:
    """The number of vectors and their sum."""
    element = rows.schema[vector].dataType.elementType.simpleString()
    size = rows.agg(F.max(F.size(vector))).first()[0] or 0

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sums = 0, 0
        for batch in batches:
            n, sums = n + len(batch), sums + _matrix(batch[vector], size).sum(0)
        if n:
            yield pd.DataFrame({"n": [n], "sums": [sums]})

    kind = "long" if element in ("tinyint", "smallint", "int", "bigint") else "double"
    parts = rows.select(vector).mapInPandas(add, f"n long, sums array<{kind}>")
    found = parts.select("n", F.posexplode("sums")).groupBy("pos").agg(F.sum("n"), F.sum("col")).sort("pos").collect()
    return Centre(found[0][1] if found else 0, [r[2] for r in found])


def covariance(rows: DataFrame, vector: str, middle: Centre) -> np.ndarray:
    """The covariance of the vectors around ``middle``, divided by their number."""
    size = len(middle.sums)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            for i in range(0, len(batch), 4096):
                part = middle.remove(_matrix(batch[vector].iloc[i : i + 4096], size))
                total += part.T @ part
        yield pd.DataFrame({"i": range(size), "products": list(total)})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines = defaultdict(lambda: np.zeros(size))
        for batch in batches:
            for i, products in zip(batch.i, batch.products):
                lines[i] += products
        yield pd.DataFrame(list(lines.items()), columns=["i", "products"], dtype=object)

    # Each line of the matrix is summed up in one task, so no task or driver holds one matrix per partition.
    parts = rows.select(vector).mapInPandas(multiply, "i int, products array<double>")
    lines = parts.repartition("i").mapInPandas(add, "i int, products array<double>").collect()
    return np.array([r.products for r in sorted(lines)]).reshape(size, size) / middle.n


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors in columns."""
    scale = np.abs(matrix).max(initial=0) or 1.0
    a = matrix.astype(np.longdouble) / scale
    x = np.linalg.eigh((matrix / scale).astype(np.float32))[1].astype(np.longdouble)
    size, one = np.linalg.norm(matrix / scale), np.eye(len(a), dtype=np.longdouble)
    for _ in range(ROUNDS):
        product, off = x.T @ (a @ x), one - x.T @ x
        product, off = (product + product.T) / 2, (off + off.T) / 2  # else rounding turns close vectors apart
        values = np.diag(product) / (1 - np.diag(off))
        doubt = 2 * (np.linalg.norm((product - np.diag(values)).astype(float)) + size * np.linalg.norm(off.astype(float)))
        doubt = max(doubt, CLOSE * size)
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > doubt
        change = np.where(apart, (product + values[None, :] * off) / np.where(apart, gaps, 1), off / 2)
        x = x + x @ change
        order = np.argsort(values, kind="stable")
        clusters = [c for c in np.split(order, np.flatnonzero(np.diff(values[order]) > doubt) + 1) if len(c) > 1]
        for cluster in clusters:
            part, middle = x[:, cluster], values[cluster].mean()
            inner = part.T @ (a @ part - middle * part)
            width = np.abs(inner).max() or 1
            turn = np.linalg.eigh(((inner + inner.T) / (2 * width)).astype(float))[1].astype(np.longdouble)
            x[:, cluster] = part @ (turn @ (3 * np.eye(len(turn)) - turn.T @ turn) / 2)  # as orthogonal as the rest
        if np.abs(change).max(initial=0) < 1e-17:
            break
    values = np.diag(x.T @ (a @ x)) / np.diag(x.T @ x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.sqrt((x[:, order] ** 2).sum(0))
    return (values[order] * scale).astype(float), x.astype(float)


def fit_whitening(rows: DataFrame, vector: str = "embedding", most: int = 32) -> Whitening:
    """Fit on all vectors, which must be finite, and keep up to ``most`` components.

    Directions in which the vectors don't vary are no components, so there are none for a single vector,
    for copies of one vector or without rows. Shorter vectors count as if zeros followed. The matrix
    goes through the driver, so dimensions should number some thousands at most.
    """
    middle = centre(rows, vector)
    if not middle.sums:
        return Whitening(middle, np.zeros(0), np.zeros((0, 0)), 0.0)
    matrix = covariance(rows, vector, middle)
    values, vectors = eigenvectors(matrix)
    kept = min(most, int((values > NOTHING * values[0]).sum())) if values[0] > 0 else 0
    return Whitening(middle, values[:kept], vectors[:, :kept], float(np.trace(matrix)))


def whitened(vector: Column, model: Whitening) -> Column:
    """The components of each vector: no correlation, mean 0 and variance 1 over the vectors of the fit."""

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        moved = model.centre.remove(_matrix(vectors, len(model.centre.sums)))
        return pd.Series(list(moved @ model.directions / np.sqrt(model.variances)))

    return project(vector)


def identity_error(rows: DataFrame, vector: str) -> float:
    """How far the covariance of ``vector`` is from the identity, at the worst place of the matrix."""
    found = covariance(rows, vector, centre(rows, vector))
    return float(np.abs(found - np.eye(len(found))).max(initial=0))
