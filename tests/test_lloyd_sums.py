"""Sums of k-means iterations that read only the rows that may change their cluster, against plain ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from segmentkit.operators import pca
from segmentkit.operators.kmeans import LloydSums, _oversample, from_bytes, matrices, nearest_center, packed, stored_blocks, to_bytes


def test_later_iterations_read_few_rows_and_sum_all(spark):
    rnd = np.random.default_rng(3)
    X = rnd.normal(rnd.integers(0, 3, (3000, 1)) * 2.0, 1.0, (3000, 2))
    rows = spark.createDataFrame([(i, *x) for i, x in enumerate(X.tolist())], "_h long, a double, b double")
    sums = LloydSums(rows, ["a", "b"], times=lambda hashes, model: 1.0 + (hashes + model) % 3)
    centers = {0: X[:3].copy(), 4: X[10:12].copy()}
    for turn in range(40):
        found = sums.step(centers)
        for i, c in centers.items():
            label, times = ((X[:, None] - c[None]) ** 2).sum(2).argmin(1), 1.0 + (np.arange(3000) + i) % 3
            want = [[times[label == j].sum(), (times[:, None] * X)[label == j].sum()] for j in range(len(c))]
            assert np.allclose(np.column_stack([found[i][:, 0], found[i][:, 3:].sum(1)]), want)
        if turn == 30:  # numbers given anew, as for clusters sorted by size
            sums.renumber(0, np.array([2, 0, 1]))
            centers[0] = centers[0][[2, 0, 1]]
        else:
            centers = {i: f[:, 3:] / f[:, :1] for i, f in found.items()}
    assert not any(f[:, 1].any() for f in found.values())
    assert sums.open.count() < len(X) / 2


def test_rows_of_one_key_are_dealt_over_all_cores_as_few_blocks(spark):
    rows = spark.range(60_000).selectExpr("id", "7 as key", "cast(id as double) a", "id % 5 b")
    blocks = packed(rows.coalesce(1), ["a", "b"], F.xxhash64("key"))
    sizes = [sum(len(h) // 8 for h in part) for part in blocks.select("h").rdd.map(lambda r: bytes(r.h)).glom().collect()]
    assert sum(sizes) == 60_000 and blocks.count() < 100
    assert max(sizes) < 30_000
    found = np.concatenate([X for X, _ in matrices(blocks.toPandas())])
    assert (found[np.argsort(found[:, 0])] == np.column_stack([np.arange(60_000.0), np.arange(60_000) % 5])).all()


def test_labels_are_the_nearest_centres_and_ties_go_to_the_lower():
    rnd = np.random.default_rng(5)
    X = rnd.integers(0, 4, (2000, 3)).astype(float)
    for k in (1, 5, 40):
        C = rnd.integers(0, 4, (k, 3)).astype(float)
        assert (nearest_center(X, C) == ((X[:, None] - C[None]) ** 2).sum(2).argmin(1)).all()


def test_flags_and_counts_take_few_bytes_in_a_block():
    rnd = np.random.default_rng(7)
    X = np.column_stack([rnd.integers(0, 2, 5000) / 0.3, rnd.integers(0, 900, 5000) * 1.7, rnd.normal(size=5000)])
    data = to_bytes(X)
    assert (from_bytes(data, len(X)) == X).all()
    assert len(data) < len(X) * (1 + 2 + 8) + 8 * 1000
    assert from_bytes(to_bytes(X[:0]), 0).shape == (0, 3)


def test_drawn_sample_is_the_same_however_rows_lie_in_blocks(spark):
    rows = spark.range(30_000).selectExpr("id", "id % 211 * 1.0 a", "id % 1009 * 1.0 b")
    one, many = (packed(rows.repartition(n), ["a", "b"], F.xxhash64("id")).persist() for n in (1, 16))
    assert (_oversample(one, 3, 50, 2) == _oversample(many, 3, 50, 2)).all()


def test_components_of_blocks_are_those_of_their_rows(spark):
    rows = spark.range(5000).selectExpr("id", "id % 7 + 1e6 a", "id % 7 * 2.0 + id % 11 b", "id % 5 * 1.0 c")
    with stored_blocks(rows, ["a", "b", "c"], ["id"]) as blocks:
        ours = pca.fit(rows, ["a", "b", "c"], blocks=blocks)
    want = pca.fit(rows, ["a", "b", "c"])
    assert np.allclose(ours.components, want.components) and np.allclose(ours.eigenvalues, want.eigenvalues)
    assert np.allclose(ours.means, want.means)
