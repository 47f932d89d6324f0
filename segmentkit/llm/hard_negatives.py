"""Mining hard negatives: rows of another label that score almost as high with an anchor as its positives do.

A score is an inner product, so two anchors' scores for a candidate differ by
at most the anchors' distance times the candidate's norm. Anchors that are
searched together form a minimum spanning tree. Its root is scored with every
candidate of a block; from there each anchor gets bounds for its scores from
those of its parent, and only candidates whose bounds reach into the wanted
window of scores are scored again.

Candidates stay in blocks that hold a bounded number of rows, and anchors meet
them in chunks; what each pair of them finds is merged per anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentkit.llm.block_pairs import CHUNKS_OF_A_TASK, every_pair, in_groups
from segmentkit.session import durable

POSITIVES = 5
NEGATIVES = 10
WINDOW = (30, 90)   # percent of the positive's score that a negative's may have
SCALE = 256         # components are multiplied by this and rounded down
BLOCK = 8_192       # candidates of a block
CHUNK = 512         # anchors of a tree

Rows = tuple[np.ndarray, np.ndarray, np.ndarray]  # ids, labels, vectors


def spanning_tree(points: np.ndarray) -> tuple[list[list[int]], np.ndarray]:
    """Children of every point in the minimum spanning tree rooted at the first, and each one's distance to its parent."""
    squares = (points ** 2).sum(1)
    below: list[list[int]] = [[] for _ in points]
    edge, parent, out = np.full(len(points), np.inf), np.zeros(len(points), np.int64), np.ones(len(points), bool)
    lengths, at = np.zeros(len(points)), 0
    for _ in range(len(points) - 1):
        out[at] = False
        away = np.sqrt(np.maximum(squares + squares[at] - 2 * (points @ points[at]), 0))
        nearer = away < edge
        edge[nearer], parent[nearer] = away[nearer], at
        at = int(np.argmin(np.where(out, edge, np.inf)))
        below[parent[at]].append(at)
        lengths[at] = edge[at]
    return below, lengths


def bounded_scores(anchors: np.ndarray, vectors: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple]:
    """(anchor, candidates, scores) for the candidates that ``wanted(anchor, low, high)`` marks by their scores' bounds."""
    below, lengths = spanning_tree(anchors)
    norms = np.sqrt((vectors ** 2).sum(1))
    everywhere = np.full(len(vectors), np.inf)
    waiting = [(0, -everywhere, everywhere)]
    while waiting:
        at, low, high = waiting.pop()
        rows = np.arange(len(vectors)) if at == 0 else np.flatnonzero(wanted(at, low, high))
        scores = vectors[rows] @ anchors[at]
        if at == 0:
            marked = wanted(at, scores, scores)
            yield at, rows[marked], scores[marked]
        else:
            yield at, rows, scores
        low[rows] = high[rows] = scores
        for child in below[at]:
            reach = lengths[child] * norms * (1 + 1e-9) + 1e-3
            waiting.append((child, low - reach, high + reach))


def first_ones(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _positives(anchors: Rows, candidates: Rows, k: int) -> Iterator[tuple]:
    """(anchor, positive, score): the k first rows of each anchor's label in this block."""
    def mates(at: int) -> np.ndarray:
        return (candidates[1] == anchors[1][at]) & (candidates[0] != anchors[0][at])

    def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        own = mates(at)
        least = np.partition(low[own], -k)[-k] if own.sum() > k else -np.inf
        return own & (high >= least)

    for at, rows, scores in bounded_scores(anchors[2], candidates[2], wanted):
        best = first_ones(scores, candidates[0][rows], k)
        yield from ((int(anchors[0][at]), int(i), int(s)) for i, s in zip(candidates[0][rows[best]], scores[best]))


def _negatives(anchors: Rows, candidates: Rows, k: int, window: tuple[int, int], positives: list[list[dict]]) -> Iterator[tuple]:
    """(anchor, positive, positive's score, negative, score): the k first rows of this block in each positive's window."""
    def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        # A window below a negative score is empty.
        own = [p["score"] for p in positives[at] if p["score"] >= 0]
        if not own:
            return np.zeros(len(low), bool)
        return (candidates[1] != anchors[1][at]) & (100 * high >= window[0] * min(own)) & (100 * low <= window[1] * max(own))

    for at, rows, scores in bounded_scores(anchors[2], candidates[2], wanted):
        for p in positives[at]:
            inside = np.flatnonzero((100 * scores >= window[0] * p["score"]) & (100 * scores <= window[1] * p["score"]))
            best = inside[first_ones(scores[inside], candidates[0][rows[inside]], k)]
            yield from ((int(anchors[0][at]), p["id"], p["score"], int(i), int(s)) for i, s in zip(candidates[0][rows[best]], scores[best]))


def _opened(cell: pa.Scalar, scale: int) -> Rows:
    ids, labels, flat = (cell.values.field(k) for k in range(3))
    vectors = np.floor(scale * flat.flatten().to_numpy().astype(float)).reshape(len(ids), -1)
    return ids.to_numpy(), labels.to_numpy(), vectors


def complete(vector: Column) -> Column:
    """Whether a vector is there, with finite components only."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)) & (F.size(vector) > 0)


def _members(*more: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("id", "label", "v", *more)))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, scale: int = SCALE, block: int = BLOCK, chunk: int = CHUNK) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for all ``anchors`` among all ``vectors``.

    Both have vec_id, label and embedding. A score is the inner product of two
    vectors whose components are multiplied by ``scale`` and rounded down;
    scores must stay below 2**53. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores; for each,
    the ``negatives`` highest-scoring rows of other labels are returned whose
    score lies in ``window``, in percent of the positive's. Ties go to the
    smaller vec_id.

    Rows without vec_id, label or vector, or with a null or non-finite
    component, take no part; vectors of different length never meet. Of rows
    that repeat a vec_id, the first by label and vector counts. Empty tables
    give no rows.
    """
    def usable(frame: DataFrame) -> DataFrame:
        kept = frame.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & complete(F.col("embedding")))
        rows = kept.select(F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").alias("v")).alias("row"))
        return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*", F.size("row.v").alias("width"))

    blocks = in_groups(usable(vectors), block, "block", _members())
    asked = durable(usable(anchors))

    def meet(groups: DataFrame, search: Callable[[Rows, Rows, pa.Scalar], Iterator[tuple]], schema: str) -> DataFrame:
        """All that ``search`` finds for each chunk of anchors in each block."""
        names = [field.split()[0] for field in schema.split(", ")]

        def batches(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            last, rows = None, None
            for batch in pairs:
                for key, held, wanted in zip(zip(batch["width"].to_pylist(), batch["block_no"].to_pylist()), batch["block"], batch["chunk"]):
                    if key != last:
                        last, rows = key, _opened(held, scale)
                    found = list(search(_opened(wanted, scale), rows, wanted))
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)

        return every_pair(blocks, groups).select("width", "block_no", "block", "chunk").mapInArrow(batches, schema)

    def first_of(found: DataFrame, keys: list[str], name: str, score: str, k: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), name))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    near = meet(in_groups(asked, chunk, "chunk", _members(), CHUNKS_OF_A_TASK), lambda a, c, _: _positives(a, c, positives), "anchor_id long, positive_id long, score long")
    near = first_of(near, ["anchor_id"], "positive_id", "score", positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), "score")).alias("positives"))
    with_positives = durable(asked.join(near, asked["id"] == near["anchor_id"]).drop("anchor_id"))
    found = meet(in_groups(with_positives, chunk, "chunk", _members("positives"), CHUNKS_OF_A_TASK),
                 lambda a, c, cell: _negatives(a, c, negatives, window, cell.values.field(3).to_pylist()),
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first_of(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
