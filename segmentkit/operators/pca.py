"""Principal component analysis on DataFrame columns.

The covariance matrix is the only thing that reaches the driver: one pass
takes the column means, a second sums the products of mean-centred values
(one matrix product a batch, well conditioned whatever the scale of the data). The d x d
eigenproblem is then solved locally, and projecting rows is a literal
linear combination of columns, evaluated on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.operators.kmeans import matrices
from segmentkit.operators.sums import matrix, numbers, vector_sum


@dataclass(frozen=True)
class PCAModel:
    """Means, unit eigenvectors (rows, by descending eigenvalue) and all eigenvalues."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    components: tuple[tuple[float, ...], ...]
    eigenvalues: tuple[float, ...]

    @property
    def trace(self) -> float:
        return float(sum(self.eigenvalues))

    def transform(self, df: DataFrame, prefix: str = "pc") -> DataFrame:
        """Add ``pc1..pcn``: centred rows projected on the components (not whitened)."""
        cols = {}
        for i, comp in enumerate(self.components):
            expr = None
            for f, m, w in zip(self.features, self.means, comp):
                term = (F.col(f) - F.lit(float(m))) * F.lit(float(w))
                expr = term if expr is None else expr + term
            cols[f"{prefix}{i + 1}"] = expr
        return df.withColumns(cols)

    def loadings(self) -> list[tuple[int, str, float]]:
        return [(i + 1, f, float(w)) for i, comp in enumerate(self.components) for f, w in zip(self.features, comp)]

    def explained(self) -> list[tuple[int, float, float]]:
        return [(i + 1, float(self.eigenvalues[i]), float(self.eigenvalues[i]) / self.trace)
                for i in range(len(self.components))]


def covariance(df: DataFrame, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Sample covariance matrix, column means and row count, in two passes over ``df``. A missing value counts as the mean."""
    d = len(features)
    first = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)]).first()
    n = int(first["n"])
    means = np.array([first[f"m{i}"] or 0.0 for i in range(d)], float)
    centred = df.select(numbers([F.coalesce(F.col(f) - F.lit(float(m)), F.lit(0.0)) for f, m in zip(features, means)]).alias("x"))

    def products(batches):
        total = np.zeros((d, d))
        for batch in batches:
            X = matrix(batch.column(0), d)
            total += X.T @ X
        at = np.arange(d * d)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["at", "v"])

    sums = centred.mapInArrow(products, "at long, v double").groupBy("at").agg(F.sum("v")).collect()
    return np.array([v for _, v in sorted(sums)] or np.zeros(d * d)).reshape(d, d) / max(n - 1, 1), means, n


def block_covariance(blocks: DataFrame, d: int) -> tuple[np.ndarray, np.ndarray, int]:
    """As ``covariance``, for rows without missing values that are kept as blocks (see ``kmeans.packed``)."""

    def each(of: Callable[[np.ndarray], np.ndarray]) -> Callable[[pd.DataFrame], np.ndarray]:
        return lambda pdf: sum(of(X) for X, _ in matrices(pdf))

    n, *sums = vector_sum(blocks, each(lambda X: np.array([len(X), *X.sum(0)])), 1 + d)
    means = np.array(sums) / max(n, 1)
    return vector_sum(blocks, each(lambda X: (X - means).T @ (X - means)), d * d).reshape(d, d) / max(n - 1, 1), means, int(n)


def fit(df: DataFrame, features: Sequence[str], n_components: int = 2, blocks: DataFrame | None = None) -> PCAModel:
    """Leading principal components; each component's largest-magnitude entry is positive.

    If the rows are at hand as ``blocks``, those are read instead of ``df``.
    """
    cov, means, _ = covariance(df, features) if blocks is None else block_covariance(blocks, len(features))
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    comps = []
    for i in range(n_components):
        v = vectors[:, i]
        if v[int(np.argmax(np.abs(v)))] < 0:
            v = -v
        comps.append(tuple(float(x) for x in v))
    return PCAModel(tuple(features), tuple(float(m) for m in means), tuple(comps),
                    tuple(float(x) for x in values))
