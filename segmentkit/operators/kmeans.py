"""Reproducible k-means on DataFrames.

Starts come from k-means|| (Bahmani et al., 2012): a few passes draw a sample
that follows the data's spread, many rows at a time and each by its squared
distance ``D2`` to those drawn before. Every point of it is weighted by the
rows nearest to it, and the restarts cluster this small weighted sample; the
best of them go on to all rows. The draws are weighted sampling (Efraimidis
and Spirakis, 2006): every row's keys are hashed once in the JVM
(``xxhash64``), each task mixes that hash with a salt of the seed and pass
through the SplitMix64 finaliser (Steele et al., 2014) to get
``u = (top 53 bits + 0.5) / 2^53``, and the rows with the smallest
``-ln(u) / D2`` are taken. They depend on the keys and values only, never on
partitioning, so the result is the same on 1 or 1000 executors.

Lloyd iterations then assign every row to its nearest centre (ties to the
lower index) and average per cluster. All restarts (and, for the elbow
curve, all k) advance together: one scan per iteration computes every
model's assignment and per-cluster sums, and only the k x d sums reach the
driver. As centres come to rest, iterations read only the rows that could
still change their cluster (see ``LloydSums``). The rows are read from their
source once and kept as blocks: each holds the feature matrix of some thousand
rows (see ``packed``), so a pass costs a few matrix operations a block and no
conversion of single rows. Labels come from the same function as the fit's.

Restarts are compared once their centres settle (summed squared shift below
a tolerance times the mean feature variance); one that has settled waits
without being computed. The best one then runs until
no row changes its cluster from one iteration to the next: each centre is the mean of its rows
and each row is nearest its own centre. An empty cluster is re-seeded with
the row farthest from its centre.

Clusters are numbered 1..k by descending size, ties by centre coordinates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.operators.sums import matrix, numbers, vector_sum
from segmentkit.session import durable

ROUNDS = 2          # passes that draw the sample, after one for its first row
OVERSAMPLING = 20   # rows drawn in each, for each cluster
LEAST_SAMPLE = 200  # and at least so many
FINALISTS = 2       # starts of each k that run on all rows
REACH = 10          # a centre may go so many times its last move before all rows are read again
NEARBY = 0.1        # share of the distance between two centres that such a reach may have
ROWS_OF_A_TASK = 500_000
FEW = 16            # centres that are compared one after the other
FEW_VALUES = 65_536  # of a feature in a block, each known by its place

_MASK64 = (1 << 64) - 1
# SplitMix64 constants: the golden-ratio increment and the two finaliser multipliers.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX1 = 0xBF58476D1CE4E5B9
_MIX2 = 0x94D049BB133111EB


def _sq_dist(xs: Sequence[Column], center: Sequence[float]) -> Column:
    terms = [(x - F.lit(float(c))) * (x - F.lit(float(c))) for x, c in zip(xs, center)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def nearest(xs: Sequence[Column], centers: Sequence[Sequence[float]]) -> Column:
    """struct(d, j): squared distance to, and 0-based index of, the nearest centre (ties to lower j)."""
    options = [F.struct(_sq_dist(xs, c).alias("d"), F.lit(j).alias("j")) for j, c in enumerate(centers)]
    return options[0] if len(options) == 1 else F.least(*options)


def _mix64(z: int) -> int:
    """SplitMix64 finaliser on a Python int (the driver-side salt)."""
    z = ((z ^ (z >> 30)) * _MIX1) & _MASK64
    z = ((z ^ (z >> 27)) * _MIX2) & _MASK64
    return z ^ (z >> 31)


def _salt(seed: int, draw: int) -> int:
    return _mix64((seed * _GOLDEN + draw + 1) & _MASK64)


def _uniforms(row_hash, salt: int):
    """Per-row uniforms in (0, 1) from the keys' hash (int64 array) and a draw's salt."""
    z = row_hash.astype(np.int64).view(np.uint64) ^ np.uint64(salt)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(_MIX1)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(_MIX2)
    z = z ^ (z >> np.uint64(31))
    return ((z >> np.uint64(11)).astype(float) + 0.5) / float(2 ** 53)


@dataclass
class _Run:
    k: int
    centers: list
    before: list | None = None  # centres of the previous iteration
    settled: bool = False  # waits, without being computed, until it wins or loses
    winner: bool = False
    done: bool = False
    iterations: int = 0
    counts: list | None = None
    wcss: float | None = None
    wcss_means: float | None = None

    @property
    def active(self) -> bool:
        return not self.done and (self.winner or not self.settled)


@dataclass(frozen=True)
class KMeansModel:
    """Fitted centres, numbered 1..k by descending size."""

    features: tuple[str, ...]
    centers: tuple[tuple[float, ...], ...]
    sizes: tuple[int, ...]
    wcss: float
    iterations: int

    @property
    def k(self) -> int:
        return len(self.centers)

    def assign(self, df: DataFrame, label: str = "cluster", dist: str = "dist2") -> DataFrame:
        """Add the nearest cluster (1..k, ties to the lower label) and the squared distance to it."""
        centers = np.array(self.centers, float)

        @F.arrow_udf("j int, d double")
        def near(rows: pa.Array) -> pa.Array:
            X = matrix(rows, centers.shape[1])
            j = nearest_center(X, centers)
            return pa.StructArray.from_arrays([pa.array(j + 1, pa.int32()), pa.array(squared_distances(X, centers[j]))], ["j", "d"])

        return (df.withColumn("_near", near(numbers(self.features)))
                  .withColumn(label, F.col("_near.j"))
                  .withColumn(dist, F.col("_near.d"))
                  .drop("_near"))


def packed(df: DataFrame, features: Sequence[str], row_hash: Column) -> DataFrame:
    """Blocks of rows: ``x`` has the feature matrix of a batch as bytes (see ``to_bytes``), ``h`` the rows' hashes.

    They are dealt evenly over all cores, in parts of bounded size, for many passes.
    """
    rows, d = df.select(numbers(features).alias("x"), row_hash.alias("h")), len(features)

    def pack(batches):
        for batch in batches:
            X, h = matrix(batch.column(0), d), batch.column(1).to_numpy()
            if np.isnan(X).any():
                raise ValueError("k-means features hold missing values; fill them before clustering")
            yield block(X, h)

    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_OF_A_TASK))
    return rows.mapInArrow(pack, "x binary, h binary").repartition(parts)


@contextmanager
def stored_blocks(df: DataFrame, features: Sequence[str], keys: Sequence[str]) -> Iterator[DataFrame]:
    """The rows in blocks that are made once, for all that reads them within the context."""
    blocks = packed(df, features, F.xxhash64(*keys)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def block(X: np.ndarray, h: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"x": pa.array([to_bytes(X)], pa.binary()), "h": pa.array([h.astype(np.int64).tobytes()], pa.binary())})


def to_bytes(X: np.ndarray) -> bytes:
    """A feature matrix, column by column: its distinct values, then each row's place among them.

    Flags and counts have few values, so a place takes one or two bytes. A
    column with more values than that is kept as it is, with no distinct values.
    """
    sizes, parts = [], []
    for x in X.T:
        coded = pa.array(np.ascontiguousarray(x, float)).dictionary_encode()
        n = len(coded.dictionary)
        if n > FEW_VALUES or 8 * n > 6 * len(x):
            sizes.append(0)
            parts.append(np.ascontiguousarray(x, float).tobytes())
        else:
            sizes.append(n)
            parts += [coded.dictionary.to_numpy().tobytes(), coded.indices.to_numpy().astype(np.uint8 if n <= 256 else np.uint16).tobytes()]
    return b"".join([np.array([len(sizes), *sizes], np.int64).tobytes(), *parts])


def from_bytes(data: bytes, rows: int) -> np.ndarray:
    """The feature matrix that ``to_bytes`` was given."""
    d = int(np.frombuffer(data, np.int64, 1)[0])
    columns, at = np.empty((d, rows)), 8 * (d + 1)
    for column, n in zip(columns, np.frombuffer(data, np.int64, d, 8).tolist()):
        values = np.frombuffer(data[at:at + 8 * (n or rows)])
        at += values.nbytes
        if n:
            places = np.frombuffer(data, np.uint8 if n <= 256 else np.uint16, rows, at)
            at += places.nbytes
            np.take(values, places, out=column, mode="clip")
        else:
            column[:] = values
    return columns.T


def matrices(pdf: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature matrix and hashes of every block that has rows."""
    for x, h in zip(pdf["x"], pdf["h"]):
        if len(h):
            hashes = np.frombuffer(h, np.int64)
            yield from_bytes(x, len(hashes)), hashes


def squared_distances(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    """Of each row to its own line of ``C``, or to the same centre; feature by feature, so all rows of equal values get the same."""
    total = np.zeros(len(X))
    for x, c in zip(X.T, C.T):
        total += (x - c) ** 2
    return total


def nearest_center(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    """Index of each row's nearest centre, ties to the lower.

    Ranks centres with one matrix product (|c|^2 - 2 x.c) and looks again at
    rows whose two best centres are within rounding of each other, with
    direct differences.
    """
    c2 = np.einsum("ij,ij->i", C, C)
    if len(C) <= FEW:
        D = c2[:, None] - 2.0 * (C @ X.T)
        lab, first, second = np.zeros(len(X), np.int64), D[0], np.full(len(X), np.inf)
        for j in range(1, len(C)):
            second = np.minimum(second, np.maximum(first, D[j]))
            lab[D[j] < first] = j
            first = np.minimum(first, D[j])
    else:
        D, each = c2 - 2.0 * (X @ C.T), np.arange(len(X))
        lab = D.argmin(axis=1)
        first = D[each, lab]
        D[each, lab] = np.inf
        second = D.min(axis=1)
    close = np.flatnonzero(second - first <= 1e-9 * (1.0 + np.einsum("ij,ij->i", X, X) + c2.max()))
    if close.size:
        lab[close] = np.stack([squared_distances(X[close], c) for c in C]).argmin(axis=0)
    return lab


def _oversample(blocks: DataFrame, seed: int, per_round: int, d: int) -> np.ndarray:
    """Distinct rows drawn in a few passes: one at random, then ``per_round`` at a time, by their squared distance to those before.

    A row's chance comes from its hash, so the draw does not depend on
    how rows are dealt. Each task returns its leading candidates.
    """
    names = [f"x{t}" for t in range(d)]
    schema = "score double, " + ", ".join(f"{n} double" for n in names)
    chosen = np.zeros((0, d))
    for turn in range(ROUNDS + 1):
        salt, take, before = _salt(seed, turn), per_round if turn else 1, chosen
        some = before[::len(before) // FEW + 1]  # no row is farther from all points than from these

        def leading(batches):
            best = np.zeros((0, d + 1))
            for pdf in batches:
                for X, h in matrices(pdf):
                    drawn = -np.log(_uniforms(h, salt))
                    if len(best) == take and len(some):
                        most = squared_distances(X, some[nearest_center(X, some)])
                        hopeful = drawn <= best[-1, 0] * most * (1 + 1e-9)
                        X, drawn = X[hopeful], drawn[hopeful]
                    for at in range(0, len(X), 500):
                        own = X[at:at + 500]
                        d2 = squared_distances(own, before[nearest_center(own, before)]) if len(before) else np.ones(len(own))
                        far = d2 > 0
                        score = drawn[at:at + 500][far] / d2[far]
                        fresh = np.column_stack([score, own[far]])
                        if len(best) == take:
                            fresh = fresh[score <= best[-1, 0]]
                        if len(fresh):
                            best = np.unique(np.concatenate([best, fresh]), axis=0)[:take]
            yield pd.DataFrame(best, columns=["score", *names])

        found = blocks.mapInPandas(leading, schema).distinct().orderBy("score", *names).limit(take).collect()
        chosen = np.unique(np.concatenate([chosen, np.array([r[1:] for r in found], float).reshape(-1, d)]), axis=0)
    return chosen


def _weights(blocks: DataFrame, points: np.ndarray) -> np.ndarray:
    """Rows nearest to each point."""

    def counted(pdf: pd.DataFrame) -> np.ndarray:
        return sum(np.bincount(nearest_center(X[at:at + 500], points), minlength=len(points))
                   for X, _ in matrices(pdf) for at in range(0, len(X), 500))

    return vector_sum(blocks, counted, len(points))


def _cluster_points(points: np.ndarray, weights: np.ndarray, k: int, seed: int) -> tuple[float, list[list[float]]]:
    """Weighted k-means of a small set of points: sum of squares and centres."""
    rnd = np.random.default_rng(seed)
    centers = points[[rnd.choice(len(points), p=weights / weights.sum())]]
    d2 = ((points - centers[0]) ** 2).sum(axis=1)
    while len(centers) < k:
        chance = weights * d2
        if not chance.sum():  # points without rows of their own
            chance = d2
        centers = np.vstack([centers, points[rnd.choice(len(points), p=chance / chance.sum())]])
        d2 = np.minimum(d2, ((points - centers[-1]) ** 2).sum(axis=1))
    label = None
    for _ in range(300):
        distances = ((points[:, None, :] - centers[None]) ** 2).sum(axis=2)
        before, label = label, distances.argmin(axis=1)
        if before is not None and (before == label).all():
            break
        for j in range(k):
            own = weights * (label == j)
            if own.sum():
                centers[j] = own @ points / own.sum()
    return float(weights @ distances.min(axis=1)), centers.tolist()


def _seeds(blocks: DataFrame, ks: Sequence[int], seed: int, n_init: int, d: int) -> list[_Run]:
    """The most promising starts for each k.

    A sample that follows the data's spread is drawn in a few passes and
    weighted by the rows that each point stands for. The restarts run on it
    here, which costs no pass; the best ``FINALISTS`` of each k go on to all rows.
    """
    points = _oversample(blocks, seed, max(LEAST_SAMPLE, OVERSAMPLING * max(ks)), d)
    if len(points) < max(ks):
        raise ValueError(f"fewer distinct points than k = {max(ks)}")
    weights = _weights(blocks, points)
    runs = []
    for k in ks:
        starts = sorted(_cluster_points(points, weights, k, seed + r) for r in range(n_init))
        distinct = [c for i, (w, c) in enumerate(starts) if not i or w > starts[i - 1][0] * (1 + 1e-9)]
        runs += [_Run(k=k, centers=c) for c in distinct[:FINALISTS]]
    return runs


def _relocate(data: DataFrame, run: _Run, empty: list[int], features: Sequence[str], keys: Sequence[str]) -> None:
    """Move each empty cluster's centre onto the row farthest from its own centre."""
    xs = [F.col(f) for f in features]
    near = nearest(xs, run.centers)["d"]
    taken = data
    for j in empty:
        order = F.struct(near.alias("d"), *[F.col(k) for k in keys], *xs)
        value = taken.agg(F.max_by(F.array(*xs), order)).first()[0]
        run.centers[j] = [float(v) for v in value]
        taken = taken.where(~(F.array(*xs) == F.array(*[F.lit(v) for v in value])))


class LloydSums:
    """What the iterations of several models need of the same rows: per cluster the rows, those that moved, and sums.

    Once centres move little, one pass parts the rows. A row whose second
    nearest centre is farther away than its nearest by more than twice some
    reach keeps its cluster while no centre goes farther than that (Hamerly,
    2010). Such rows are added up once, and the next iterations read only the
    others. The sums are always those of all rows.

    ``times(hashes, model)`` says how often rows count, by their column ``_h``.
    Rows that are packed already are given as ``blocks``.
    """

    def __init__(self, data: DataFrame | None, features: Sequence[str], times: Callable[[np.ndarray, int], np.ndarray] | None = None,
                 blocks: DataFrame | None = None):
        self.features, self.times = list(features), times
        self.blocks = packed(data, features, F.col("_h")) if blocks is None else blocks
        self.last: dict[int, np.ndarray] = {}   # centres of the latest iteration
        self.moves: dict[int, float] = {}       # how far the farthest of them went in it
        self._forget()

    @property
    def open(self) -> DataFrame:
        """The rows that the next iteration reads, unless centres go far."""
        features = self.features

        def rows(batches):
            for pdf in batches:
                for X, h in matrices(pdf):
                    yield pd.DataFrame(X, columns=features).assign(_h=h)

        return self.left.mapInPandas(rows, ", ".join(f"`{f}` double" for f in features) + ", _h long")

    def _forget(self) -> None:
        self.left, self.start, self.reach, self.held = self.blocks, {}, {}, {}

    def renumber(self, model: int, order: np.ndarray) -> None:
        """Clusters of a model get new numbers."""
        for kept in (self.last, self.start, self.held):
            if model in kept:
                kept[model] = kept[model][order]

    def step(self, centers: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        """For every model an array with a row per cluster: rows, rows that moved into it, sum of squares, sum of each feature.

        Until a model's rows are parted, all of them count as moved.
        """
        self.moves = {i: _farthest(c, self.last[i]) if i in self.last else np.inf for i, c in centers.items()}
        left = {i: self.reach[i] - _farthest(c, self.start[i]) if i in self.start else -1.0 for i, c in centers.items()}
        if min(left.values()) < 0:
            self._forget()
            left = dict.fromkeys(centers, np.inf)
        wanted = {i: min(REACH * self.moves[i], left[i]) for i in centers}
        if all(wanted[i] <= (self.reach[i] / 4 if i in self.reach else NEARBY * _apart(c)) and (wanted[i] or not self.reach) for i, c in centers.items()):
            self._part(centers, wanted)
        before = {i: self.last[i] for i in centers} if self.reach else {}
        found = self._summed(self._pass(self.left, centers, before), centers)
        self.last.update({i: c.copy() for i, c in centers.items()})
        return {i: found[i] + self.held[i] if i in self.held else found[i] for i in centers}

    def _part(self, centers: dict[int, np.ndarray], reach: dict[int, float]) -> None:
        """Add up the rows that keep their clusters within ``reach`` and go on with the others."""
        parted = durable(self._pass(self.left, centers, centers, reach))
        more = self._summed(parted.where("m >= 0"), centers)
        self.held = {i: more[i] + self.held.get(i, 0) for i in centers}
        left = parted.where("m < 0").select("x", "h")
        rows = left.agg(F.sum(F.length("h"))).first()[0] or 0
        self.left = left.coalesce(max(left.sparkSession.sparkContext.defaultParallelism, rows // 8 // ROWS_OF_A_TASK + 1))
        self.start, self.reach = {i: c.copy() for i, c in centers.items()}, reach

    def totals(self) -> np.ndarray:
        """Rows, their sum of squares and the sum of each feature."""
        origin = {0: np.zeros((1, len(self.features)))}
        return np.delete(self._summed(self._pass(self.blocks, origin, origin), origin)[0][0], 1)

    def _pass(self, blocks: DataFrame, centers: dict[int, np.ndarray], before: dict[int, np.ndarray], reach: dict[int, float] | None = None) -> DataFrame:
        """Each task's sums by model ``m`` and cluster ``j``; with ``reach`` without the rows that may move, which follow in blocks with m = -1."""
        d, times = len(self.features), self.times
        names = ["m", "j", "n", "moved", "squares", *[f"s{t}" for t in range(d)]]

        def partial(batches):
            sums = {i: np.zeros((len(C), d + 3)) for i, C in centers.items()}
            for pdf in batches:
                kept = []
                for X, h in matrices(pdf):
                    x2 = np.einsum("ij,ij->i", X, X)
                    if reach is not None:
                        near = np.zeros(len(X), bool)
                        for i, C in centers.items():
                            if len(C) > 1:
                                away = np.sqrt(np.maximum((C ** 2).sum(1)[:, None] - 2 * (C @ X.T) + x2, 0))
                                two = np.partition(away, 1, axis=0)
                                near |= two[1] - two[0] <= 2 * reach[i] + 1e-6 * (1 + np.sqrt(x2))
                        kept.append((X[near], h[near]))
                        X, h, x2 = X[~near], h[~near], x2[~near]
                    for i, C in centers.items():
                        label = nearest_center(X, C)
                        if i not in before:
                            moved = np.ones(len(X))
                        else:
                            moved = np.zeros(len(X)) if before is centers else nearest_center(X, before[i]) != label
                        own = (label == np.arange(len(C))[:, None]) * (1.0 if times is None else times(h, i))
                        sums[i] += np.column_stack([own.sum(1), own @ moved, own @ x2, own @ X])
                if sum(len(h) for _, h in kept):
                    X, h = (np.concatenate(each) for each in zip(*kept))
                    yield pd.DataFrame({"m": -1, "x": [to_bytes(X)], "h": [h.tobytes()]}).reindex(columns=[*names, "x", "h"])
            rows = [(i, j, *row) for i, found in sums.items() for j, row in enumerate(found.tolist()) if row[0]]
            yield pd.DataFrame(rows, columns=names).assign(x=None, h=None)

        return blocks.mapInPandas(partial, "m int, j int, " + ", ".join(f"{n} double" for n in names[2:]) + ", x binary, h binary")

    def _summed(self, partial: DataFrame, centers: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        values = ["n", "moved", "squares", *[f"s{t}" for t in range(len(self.features))]]
        out = {i: np.zeros((len(c), len(values))) for i, c in centers.items()}
        for row in partial.groupBy("m", "j").agg(*[F.sum(v).alias(v) for v in values]).collect():
            out[row["m"]][row["j"]] = row[2:]
        return out


def _farthest(a: np.ndarray, b: np.ndarray) -> float:
    return float(np.sqrt(((a - b) ** 2).sum(1)).max())


def _apart(centers: np.ndarray) -> float:
    """Distance of the two nearest centres."""
    between = np.sqrt(((centers[:, None] - centers[None]) ** 2).sum(2))
    return float(between[~np.eye(len(centers), dtype=bool)].min()) if len(centers) > 1 else np.inf


def fit_many(df: DataFrame, features: Sequence[str], keys: Sequence[str], ks: Sequence[int], seed: int = 42,
             n_init: int = 10, max_iter: int = 100_000, tol: float = 1e-4,
             finish: bool = True, blocks: DataFrame | None = None) -> dict[int, KMeansModel]:
    """Fit k-means for every k in ``ks``: best of ``n_init`` restarts each, in shared scans.

    The restarts that did best on the weighted sample compete on all rows: each runs until its
    centres move less than ``tol`` times the mean feature variance (summed
    squared shift), and the restart with the lowest within-cluster sum of
    squares at that point wins. With ``finish`` only the winner then
    continues until no row changes its cluster, so losing restarts stop
    costing scans; a fit that has not got there after ``max_iter`` iterations
    is an error. Without it the winner stops too, and its
    model is that last labelling with centres at the labelling's means and
    the within-cluster sum of squares to those means (enough to compare
    values of k; use ``finish`` to label rows).

    ``blocks`` are the same rows from ``stored_blocks``, if the caller has more use for them.
    """
    features = tuple(features)
    if blocks is None:
        with stored_blocks(df, features, keys) as blocks:
            return fit_many(df, features, keys, ks, seed, n_init, max_iter, tol, finish, blocks)
    sums_of = LloydSums(None, features, blocks=blocks)
    n, squares, *sums = sums_of.totals()
    threshold = tol * max(squares - float(np.square(sums).sum()) / max(n, 1), 0.0) / max(n, 1) / len(features)
    runs = _seeds(blocks, ks, seed, n_init, len(features))
    chosen: dict[int, int] = {}
    for _ in range(max_iter):
        if all(r.done for r in runs):
            break
        found = sums_of.step({i: np.array(r.centers, float) for i, r in enumerate(runs) if r.active})
        for i, run in enumerate(runs):
            if not run.active:
                continue
            counts, changed, squares, sums = found[i][:, 0], found[i][:, 1], found[i][:, 2], found[i][:, 3:]
            run.iterations += 1
            empty = np.flatnonzero(counts == 0).tolist()
            if empty:
                _relocate(df, run, empty, features, keys)
                run.before, run.settled = None, False
                continue
            at = np.array(run.centers, float)
            run.counts = counts.astype(int).tolist()
            run.wcss = float((squares - 2 * (at * sums).sum(axis=1) + counts * (at ** 2).sum(axis=1)).sum())
            if run.winner and run.before is not None and not changed.any():
                run.done = True
                run.wcss_means = run.wcss
                continue
            new_centers = (sums / counts[:, None]).tolist()
            moved = (np.array(new_centers) - np.array(run.centers)) ** 2
            shift = float(np.sum(moved))
            # Same labels, centres at their means: each cluster's sum of squares
            # drops by its size times the squared move of its centre.
            run.wcss_means = run.wcss - float(np.dot(counts, moved.sum(axis=1)))
            run.settled = run.settled or shift <= threshold
            run.before, run.centers = run.centers, new_centers
        for k in ks:
            if k in chosen:
                continue
            members = [i for i, r in enumerate(runs) if r.k == k]
            if all(runs[i].settled for i in members):
                winner = min(members, key=lambda i: (runs[i].wcss, i))
                chosen[k] = winner
                for i in members:
                    runs[i].winner = i == winner
                    runs[i].done = i != winner or not finish
    if not all(r.done for r in runs):
        raise RuntimeError(f"k-means has no stable labelling after {max_iter} iterations")
    best: dict[int, KMeansModel] = {}
    for k in ks:
        members = [i for i, r in enumerate(runs) if r.k == k and r.wcss is not None]
        run = runs[chosen[k]] if k in chosen else runs[min(members, key=lambda i: (runs[i].wcss, i))]
        order = sorted(range(k), key=lambda j: (-run.counts[j], tuple(run.centers[j])))
        wcss = run.wcss if finish or run.wcss_means is None else run.wcss_means
        best[k] = KMeansModel(features, tuple(tuple(float(v) for v in run.centers[j]) for j in order),
                              tuple(int(run.counts[j]) for j in order), wcss, run.iterations)
    return best


def fit(df: DataFrame, features: Sequence[str], keys: Sequence[str], k: int = 4, seed: int = 42,
        n_init: int = 10, max_iter: int = 100_000, tol: float = 1e-4, blocks: DataFrame | None = None) -> KMeansModel:
    """Fit k-means with k clusters: best of ``n_init`` k-means++ restarts (seeds seed, seed+1, ...)."""
    return fit_many(df, features, keys, [k], seed, n_init, max_iter, tol, blocks=blocks)[k]


def silhouette(labelled: DataFrame, features: Sequence[str], label: str = "cluster") -> DataFrame:
    """Add ``next_cluster`` and ``silhouette``, by mean squared distances to all rows of each cluster.

    A row's mean squared distance to a cluster is that to its centre plus the
    cluster's own mean squared distance to it, so no two rows are paired. A
    row alone in its cluster has silhouette 0; ties go to the lower label.
    """
    stats = labelled.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(f) for f in features]).alias("center"),
        sum((F.var_pop(f) for f in features), F.lit(0.0)).alias("spread")).collect()
    stats.sort(key=lambda r: r[label])
    xs = [F.col(f) for f in features]
    far = {r[label]: _sq_dist(xs, r["center"]) + F.lit(r["spread"]) for r in stats}
    own = F.coalesce(*[F.when((F.col(label) == r[label]) & (r["n"] > 1), far[r[label]] * F.lit(r["n"] / max(r["n"] - 1, 1))) for r in stats])
    others = F.array_min(F.array(*[F.when(F.col(label) != j, F.struct(d.alias("d"), F.lit(j).alias("j"))) for j, d in far.items()]))
    out = labelled.withColumn("_own", own).withColumn("_next", others)
    most = F.greatest("_own", "_next.d")
    value = F.when(F.col("_own").isNull() | (most == 0), 0.0).otherwise((F.col("_next.d") - F.col("_own")) / F.nullif(most, F.lit(0.0)))
    return out.withColumn("next_cluster", F.col("_next.j")).withColumn("silhouette", value).drop("_own", "_next")


def total_sum_of_squares(df: DataFrame, features: Sequence[str]) -> float:
    """Sum of squared distances to the overall mean (the WCSS of k = 1)."""
    row = df.agg(*[F.var_pop(f).alias(f"v{i}") for i, f in enumerate(features)],
                 F.count(F.lit(1)).alias("n")).first()
    return float(sum((row[f"v{i}"] or 0.0) for i in range(len(features))) * row["n"])


__all__ = ["KMeansModel", "fit", "fit_many", "nearest", "silhouette", "total_sum_of_squares"]
