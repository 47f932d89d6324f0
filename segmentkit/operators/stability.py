"""Stability of a k-means segmentation under resampling of the rows.

Every row enters each resample a Poisson-distributed number of times, drawn
from a hash of its number. All resamples are clustered together: one pass over
the rows advances each by an iteration, so ten resamples cost as many passes
as the slowest of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import comb, exp, factorial

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.operators import kmeans as KM
from segmentkit.operators.sums import vector_sum

UPTO = np.cumsum([exp(-1) / factorial(n) for n in range(20)])  # Poisson with mean 1
STARTS = 10


def times_drawn(row_hash: np.ndarray, resample: int, seed: int) -> np.ndarray:
    """How often each row enters a resample."""
    return np.searchsorted(UPTO, KM._uniforms(row_hash, KM._salt(seed, 1000 + resample)), side="right")


def resampled_centers(rows: DataFrame, features: Sequence[str], row: str, k: int, resamples: int, seed: int,
                      max_iter: int = 10_000) -> np.ndarray:
    """Centres (resample, cluster, feature) of k-means on each resample, clusters by descending size.

    Each is a fixed point: a centre is the mean of its rows, which are nearest to it.
    """
    data = KM.packed(rows, features, F.xxhash64(row)).persist(StorageLevel.MEMORY_AND_DISK)
    points = KM._oversample(data, seed, KM.LEAST_SAMPLE, len(features))

    def weights(pdf: pd.DataFrame) -> np.ndarray:
        held = np.zeros((resamples, len(points)))
        for X, h in KM.matrices(pdf):
            label = KM.nearest_center(X, points)
            held += np.stack([np.bincount(label, times_drawn(h, r, seed), len(points)) for r in range(resamples)])
        return held

    held = vector_sum(data, weights, resamples * len(points)).reshape(resamples, -1)
    centers = np.array([min(KM._cluster_points(points, w, k, seed + s) for s in range(STARTS))[1] for w in held])
    sums_of = KM.LloydSums(None, features, lambda hashes, r: times_drawn(hashes, r, seed), data)
    compared: set[int] = set()  # resamples whose last two labellings went by the same numbers
    running = set(range(resamples))
    for _ in range(max_iter):
        if not running:
            data.unpersist()
            return centers
        found = sums_of.step({r: centers[r] for r in sorted(running)})
        for r in sorted(running):
            n, moved, total = found[r][:, 0], found[r][:, 1], found[r][:, 3:]
            order = np.argsort(-n, kind="stable")
            if not n.all():  # a cluster without rows starts again from the sampled point farthest from all centres
                away = ((points[:, None] - centers[r][None]) ** 2).sum(2).min(1) * (held[r] > 0)
                centers[r, np.argmin(n)] = points[np.argmax(away)]
                compared.discard(r)
            elif moved.any() or r not in compared:
                centers[r] = total / n[:, None]
                compared.add(r)
            elif (np.diff(order) == 1).all():
                running.remove(r)
            else:  # ties between centres go to the lower label, so the new numbers need another look
                centers[r] = centers[r][order]
                sums_of.renumber(r, order)
                compared.discard(r)
    raise RuntimeError(f"no stable labelling of every resample after {max_iter} iterations")


def label_pairs(rows: DataFrame, features: Sequence[str], centers: np.ndarray, refits: np.ndarray) -> np.ndarray:
    """Rows by (refit, cluster of ``centers``, cluster of the refit)."""
    names, k = list(features), len(centers)

    def counts(pdf: pd.DataFrame) -> np.ndarray:
        X = pdf[names].to_numpy(float)
        label = KM.nearest_center(X, centers)
        return np.stack([np.bincount(label * k + KM.nearest_center(X, c), minlength=k * k) for c in refits])

    return vector_sum(rows.select(*names), counts, len(refits) * k * k).reshape(len(refits), k, k).astype(int)


def adjusted_rand(table: np.ndarray) -> float:
    """Agreement of two labellings from their cross table: 1 if equal, about 0 if unrelated."""
    pairs = sum(comb(int(n), 2) for n in table.ravel())
    a, b = (sum(comb(int(n), 2) for n in table.sum(axis)) for axis in (1, 0))
    chance = a * b / max(comb(int(table.sum()), 2), 1)
    return 1.0 if (a + b) / 2 == chance else (pairs - chance) / ((a + b) / 2 - chance)
