"""Mined negatives against all scores."""

from __future__ import annotations

import numpy as np
import pytest

from segmentkit.llm.hard_negatives import hard_negatives, spanning_tree


def plain_negatives(ids, labels, vectors, anchors, positives=5, negatives=10):
    scaled = np.floor(256 * vectors.astype(float)).astype(int)
    rows = []
    for a in np.flatnonzero(np.isin(ids, anchors)):
        scores = scaled @ scaled[a]
        order = np.lexsort((ids, -scores))
        for p in [k for k in order if labels[k] == labels[a] and k != a][:positives]:
            hard = [k for k in order if labels[k] != labels[a] and 30 * scores[p] <= 100 * scores[k] <= 90 * scores[p]]
            rows += [(ids[a], ids[p], rank, ids[k], scores[p], scores[k]) for rank, k in enumerate(hard[:negatives], 1)]
    return sorted(rows)


def test_negatives_of_the_table(spark, tables):
    vectors = spark.read.parquet(f"{tables['sf0.1']}/embeddings.parquet")
    table = vectors.toPandas().dropna()
    ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy().astype(int)
    want = plain_negatives(ids, labels, np.stack(table["embedding"]), ids[ids % 50 == 0])
    assert sorted(map(tuple, hard_negatives(vectors, vectors.where("vec_id % 50 = 0")).collect())) == want


@pytest.mark.parametrize("block, chunk", [(1000, 1000), (40, 7)])
def test_ties_copies_and_small_blocks(spark, block, chunk):
    rnd = np.random.default_rng(4)
    vectors = np.concatenate([rnd.normal(rnd.integers(-1, 2, (1, 4)), 0.4, (150, 4)), np.tile([[0.5, 0.5, 0.0, 0.25]], (60, 1)), np.zeros((5, 4))])
    labels, ids = rnd.integers(0, 3, len(vectors)), rnd.permutation(len(vectors))
    frame = spark.createDataFrame(list(zip(ids.tolist(), labels.tolist(), vectors.tolist())), "vec_id long, label int, embedding array<double>")
    got = hard_negatives(frame, frame.where("vec_id % 10 = 0"), block=block, chunk=chunk)
    assert sorted(map(tuple, got.collect())) == plain_negatives(ids, labels, vectors, np.arange(0, len(ids), 10))


def test_odd_rows_and_empty_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 1.0]), (2, 2, [0.5, 0.5]), (2, 2, [0.5, 0.5]), (3, None, [0.5, 0.5]), (4, 2, None), (5, 2, [nan, 0.5]), (6, 2, [inf, 0.5]),
            (7, 2, [None, 0.5]), (8, 2, [0.5]), (9, 2, []), (None, 2, [0.5, 0.5])]
    frame = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, label int, embedding array<double>, rank int")
    assert [tuple(r) for r in hard_negatives(frame, frame.where("vec_id in (0, 3, 5, 8)")).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives(frame.limit(0), frame).collect() == [] == hard_negatives(frame, frame.limit(0)).collect()


def test_spanning_tree_is_minimal():
    points = np.array([[0.0], [10.0], [1.0], [11.0], [3.0]])
    below, lengths = spanning_tree(points)
    assert lengths.tolist() == [0, 7, 1, 1, 2] and below == [[2], [3], [4], [], [1]]


def test_chunks_are_not_copied_through_the_driver(spark, tables, capsys):
    vectors = spark.read.parquet(f"{tables['sf0.01']}/embeddings.parquet")
    found = hard_negatives(vectors, vectors.where("vec_id % 10 = 0"), block=50, chunk=5)
    found.collect()
    found.explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" in plan and "Broadcast" not in plan
