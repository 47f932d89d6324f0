"""Nearest neighbours of many vectors through low-dimensional stable projections.

Each vector is projected onto a few random Gaussian directions; a squared
projected distance divided by the true one is then chi-square distributed.
Rows are dealt into blocks, each with a kd-tree over its projections. A query
meets the tree's leaves nearest first and verifies their vectors in full. It
stops once the chance that a projection this far hides a nearer vector than
the worst one found is small. Blocks' findings are merged per query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentkit.llm.block_pairs import CHUNKS_OF_A_TASK, every_pair, in_groups

DIRECTIONS = 8         # projected dimensions; even, for the closed form below
CERTAINTY = 0.97       # chi-square probability at which a query stops
BLOCK = 16_384         # vectors of one tree
QUERIES = 1_024        # queries that visit a block together
LEAF = 64


def chi_square(x: float, half: int = DIRECTIONS // 2) -> float:
    """Chi-square distribution function with an even number of degrees of freedom."""
    term, total = 1.0, 1.0
    for k in range(1, half):
        term *= x / 2 / k
        total += term
    return 1 - exp(-x / 2) * total


class Tree:
    """kd-tree over projections: split at the median of the widest dimension, down to small leaves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.directions = np.random.default_rng(8).standard_normal((vectors.shape[1], DIRECTIONS))
        points = vectors @ self.directions
        self.low, self.high, self.rows, self.below = [], [], [], []
        self._grow(np.arange(len(ids)), points)

    def _grow(self, rows: np.ndarray, points: np.ndarray) -> int:
        node, own = len(self.low), points[rows]
        self.low.append(own.min(0))
        self.high.append(own.max(0))
        self.rows.append(rows)
        self.below.append(())
        if len(rows) > LEAF:
            order = np.argpartition(own[:, np.argmax(self.high[node] - self.low[node])], len(rows) // 2)
            half = len(rows) // 2
            self.below[node] = (self._grow(rows[order[:half]], points), self._grow(rows[order[half:]], points))
        return node

    def nearest(self, query_id: int, query: np.ndarray, k: int, certainty: float) -> list[tuple[float, int]]:
        """The k nearest found: (distance, id), nearest first, ties to the smaller id."""
        at = query @ self.directions
        waiting, best = [(0.0, 0)], []
        while waiting:
            bound, node = heapq.heappop(waiting)
            if len(best) == k and bound and chi_square(min(bound / max(best[-1][0] ** 2, 1e-300), 1e3)) >= certainty:
                break
            for child in self.below[node]:
                gap = np.maximum(np.maximum(self.low[child] - at, at - self.high[child]), 0)
                heapq.heappush(waiting, (float(gap @ gap), child))
            if not self.below[node]:
                rows = self.rows[node][self.ids[self.rows[node]] != query_id]
                distances = np.sqrt(((self.vectors[rows] - query) ** 2).sum(1))
                near = distances <= best[-1][0] if len(best) == k else slice(None)
                best = sorted(best + list(zip(distances[near].tolist(), self.ids[rows][near].tolist())))[:k]
        return best


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all zero."""
    size = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < size))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, certainty: float = CERTAINTY, block: int = BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): up to ``k`` nearest ``vectors`` of every row of ``queries``.

    Both have vec_id and embedding; score is the Euclidean distance in double
    precision, and ties go to the smaller vec_id. Vectors that are null, zero
    or hold null or non-finite components take no part, nor do rows without
    vec_id; vectors of different length never meet. A row is no neighbour of
    its own id. Repeated rows are found once; empty tables give no rows.
    """
    def rows(frame: DataFrame) -> DataFrame:
        kept = frame.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        return kept.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("v"), F.size("embedding").alias("width"))

    members = F.collect_list(F.struct("id", "v"))
    index = in_groups(rows(vectors), block, "index", members)
    asked = in_groups(rows(queries), QUERIES, "asked", members, CHUNKS_OF_A_TASK)

    def matrix(cell: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        ids, flat = (cell.values.field(k) for k in range(2))
        return ids.to_numpy(), flat.flatten().to_numpy().reshape(len(ids), -1)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, tree = None, None
        for batch in found:
            for key, members, wanted in zip(zip(batch.column("width").to_pylist(), batch.column("index_no").to_pylist()), batch.column("index"), batch.column("asked")):
                if key != last:
                    ids, data = matrix(members)
                    ids, once = np.unique(ids, return_index=True)
                    last, tree = key, Tree(ids, data[once])
                near = [(int(q), i, d) for q, v in zip(*matrix(wanted)) for d, i in tree.nearest(q, v, k, certainty)]
                if near:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*near)], ["query_id", "vec_id", "score"])

    found = every_pair(index, asked).select("width", "index_no", "index", "asked").mapInArrow(
        batches, "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_root: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{tables_root}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
