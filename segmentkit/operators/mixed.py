"""Clusters of rows with measures and categories (k-prototypes, Huang 1998).

A centre has the mean of each measure and the most frequent level of each
trait. A row's cost is its squared distance over the measures plus the number
of traits that differ; a missing level never does. Starts are tried on a
sample of bounded size; the best then runs on all rows until none changes its
cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.operators.kmeans import matrices, squared_distances, stored_blocks
from segmentkit.operators.sums import matrix, numbers, vector_sum

SAMPLE = 2_000       # rows on which starts are tried
STARTS = 20
MOST_LEVELS = 1_000  # of one trait


def level_codes(df: DataFrame, traits: Sequence[str]) -> tuple[list[Column], int]:
    """Each trait as the place of its level among all in order, from 1; 0 if missing. And the highest place."""
    found = df.agg(*[F.sort_array(F.collect_set(t)).alias(f"t{i}") for i, t in enumerate(traits)]).first()
    most = max(map(len, found), default=0)
    if most > MOST_LEVELS:
        raise ValueError(f"a trait has {most} levels; at most {MOST_LEVELS} are supported")
    codes = [F.coalesce(F.array_position(F.array(*map(F.lit, levels)).cast(f"array<{df.schema[t].dataType.simpleString()}>"), F.col(t)), F.lit(0))
             for t, levels in zip(traits, found)]
    return [c.cast("int") for c in codes], most


def costs(X: np.ndarray, T: np.ndarray, centers: np.ndarray, modes: np.ndarray) -> np.ndarray:
    """Cost of every row against every centre."""
    return np.stack([squared_distances(X, c[None]) + ((T != m) & (T > 0) & (m > 0)).sum(1) for c, m in zip(centers, modes)], 1)


def _sums(X: np.ndarray, T: np.ndarray, label: np.ndarray, k: int, levels: int) -> np.ndarray:
    """Per cluster: rows, sum of each measure, and rows of each trait's levels."""
    places = T + np.arange(T.shape[1]) * (levels + 1)
    return np.stack([np.concatenate([[own.sum()], X[own].sum(0), np.bincount(places[own].ravel(), minlength=T.shape[1] * (levels + 1))])
                     for own in (label == j for j in range(k))])


def _centers(sums: np.ndarray, measures: int, levels: int) -> tuple[np.ndarray, np.ndarray]:
    counts = sums[:, 1 + measures:].reshape(len(sums), -1, levels + 1)[:, :, 1:]
    return sums[:, 1:1 + measures] / sums[:, :1], np.where(counts.any(2), counts.argmax(2) + 1, 0)


def _starts(X: np.ndarray, T: np.ndarray, k: int, levels: int, seed: int) -> list[tuple]:
    """Centres found on the sample from different rows, best first."""
    rnd, found = np.random.default_rng(seed), []
    for turn in range(STARTS):
        rows = rnd.choice(len(X), k, replace=False)
        centers, modes, label = X[rows], T[rows], None
        for _ in range(100):
            cost = costs(X, T, centers, modes)
            before, label = label, cost.argmin(1)
            if len(np.unique(label)) < k or before is not None and (before == label).all():
                break
            centers, modes = _centers(_sums(X, T, label, k, levels), X.shape[1], levels)
        found.append((len(np.unique(label)) < k, cost.min(1).sum(), turn, centers, modes))
    return [(c, m) for *_, c, m in sorted(found, key=lambda f: f[:3])]


def _lowest(blocks: DataFrame, names: Sequence[str], size: int) -> np.ndarray:
    """The rows with the lowest hashes, found in each task first."""
    names = ["h", *names]

    def lowest(batches):
        best = np.zeros((0, len(names) - 1)), np.zeros(0, np.int64)
        for pdf in batches:
            for M, h in matrices(pdf):
                M, h = np.concatenate([best[0], M]), np.concatenate([best[1], h])
                first = np.lexsort((*M.T[::-1], h))[:size]
                best = M[first], h[first]
        yield pd.DataFrame(best[0], columns=names[1:]).assign(h=best[1])[names]

    rows = blocks.mapInPandas(lowest, "h long, " + ", ".join(f"{n} double" for n in names[1:]))
    return rows.orderBy(*names).limit(size).select(*names[1:]).toPandas().to_numpy(float)


def mixed_clusters(df: DataFrame, measures: Sequence[str], traits: Sequence[str], order: Sequence[str], k: int = 4, seed: int = 42,
                   max_iter: int = 10_000) -> DataFrame:
    """``df`` with ``cluster`` (1 to k by descending size, ties to the lower) and ``cost``.

    ``measures`` are on comparable scales and without nulls. Every centre is
    the mean and mode of its rows, and no row would cost less elsewhere. The
    sample of the starts is drawn by a hash of the columns ``order``.
    """
    codes, levels = level_codes(df, traits)
    x, t = [f"_x{i}" for i in range(len(measures))], [f"_t{i}" for i in range(len(traits))]
    coded = df.select("*", *[F.col(m).alias(n) for m, n in zip(measures, x)], *[c.alias(n) for c, n in zip(codes, t)])

    def parts(M: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return M[:, :len(x)], M[:, len(x):].astype(np.int64)

    def settle(data: DataFrame, centers: np.ndarray, modes: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """From these centres on to a labelling that stays; None if a cluster runs empty."""
        before = None
        for _ in range(max_iter):
            def step(pdf: pd.DataFrame) -> np.ndarray:
                found = np.zeros(k * (1 + len(x) + len(t) * (levels + 1)) + 1)
                for M, _ in matrices(pdf):
                    X, T = parts(M)
                    label = costs(X, T, centers, modes).argmin(1)
                    moved = len(X) if before is None else (costs(X, T, *before).argmin(1) != label).sum()
                    found += np.append(_sums(X, T, label, k, levels).ravel(), moved)
                return found

            found = vector_sum(data, step, k * (1 + len(x) + len(t) * (levels + 1)) + 1)
            sums, order_now = found[:-1].reshape(k, -1), np.argsort(-found[:-1].reshape(k, -1)[:, 0], kind="stable")
            if not sums[:, 0].all():
                return None
            if found[-1]:
                before = centers, modes
                centers, modes = _centers(sums, len(x), levels)
            elif (np.diff(order_now) == 1).all():
                return centers, modes
            else:  # ties go to the lower label, so new numbers need another look
                centers, modes, before = centers[order_now], modes[order_now], None
        raise RuntimeError(f"no stable labelling after {max_iter} iterations")

    with stored_blocks(coded, [*x, *t], order) as data:
        sample = _lowest(data, [*x, *t], SAMPLE)
        if len(sample) < k:
            raise ValueError(f"fewer rows than k = {k}")
        settled = next((s for s in (settle(data, c, m) for c, m in _starts(*parts(sample), k, levels, seed)) if s), None)
    if settled is None:
        raise ValueError(f"no labelling with {k} clusters found")

    @F.arrow_udf("cluster int, cost double")
    def label(rows: pa.Array) -> pa.Array:
        cost = costs(*parts(matrix(rows, len(x) + len(t))), *settled)
        return pa.StructArray.from_arrays([pa.array(cost.argmin(1) + 1, pa.int32()), pa.array(cost.min(1))], ["cluster", "cost"])

    return coded.withColumn("_label", label(numbers([*x, *t]))).select(*df.columns, "_label.cluster", "_label.cost")
