"""Recall of the neighbour search against all distances, on the embeddings table and small made-up rows."""

from __future__ import annotations

import numpy as np

from segmentkit.llm.neighbours import embedding_neighbours, nearest_vectors


def test_recall_on_the_table(spark, tables):
    table = spark.read.parquet(f"{tables['sf0.1']}/embeddings.parquet").toPandas()
    ids, vectors = table["vec_id"].to_numpy(), np.stack(table["embedding"]).astype(float)
    got = embedding_neighbours(spark, tables["sf0.1"]).toPandas().sort_values(["query_id", "rank"])
    hits = total = 0
    for q in ids[ids % 100 == 0]:
        distances = np.sqrt(((vectors - vectors[ids == q]) ** 2).sum(1))
        distances[ids == q] = np.inf
        best = np.lexsort((ids, distances))[:10]
        mine = got[got["query_id"] == q]
        assert mine["rank"].tolist() == list(range(1, 11))
        known = dict(zip(ids, distances))
        assert np.allclose(mine["score"], [known[i] for i in mine["vec_id"]], rtol=1e-12) and (np.diff(mine["score"]) >= 0).all()
        hits, total = hits + len(set(mine["vec_id"]) & set(ids[best])), total + 10
    assert hits / total >= 0.95


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]),
            (7, [0.0, 1.0, 1.0]), (8, [1.0, 1.0]), (9, [1.0, 0.0]), (9, [1.0, 0.0]), (None, [1.0, 0.0]), (10, [])]
    vectors = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<float>, rank int")
    got = nearest_vectors(vectors, vectors.where("vec_id in (0, 3, 7)"), block=2).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 9, 0.0), (0, 2, 1, 1.0), (0, 3, 8, 1.0)]
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).collect() == []
