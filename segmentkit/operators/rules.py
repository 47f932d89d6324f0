"""Readable rules for groups of rows: a shallow decision tree, grown by aggregates only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Condition = tuple[str, str, float]  # feature, '<=' or '>', value


@dataclass
class Group:
    """Rows that meet all of some conditions, and how many of them have each label."""

    conditions: list[Condition]
    counts: list[int]

    @property
    def rows(self) -> Column:
        tests = [F.col(f) <= v if op == "<=" else F.col(f) > v for f, op, v in self.conditions]
        return reduce(Column.__and__, tests, F.lit(True))


def _purity(counts: Sequence[Column]) -> Column:
    """Rows less their weighted Gini impurity; higher is purer."""
    return F.coalesce(F.try_divide(sum((c * c for c in counts), F.lit(0.0)), sum(counts, F.lit(0.0))), F.lit(0.0))


def _best_splits(rows: DataFrame, groups: list[Group], features: Sequence[str], label: str, labels: Sequence[int]) -> dict[int, tuple]:
    """For each group that a split improves: feature, value, and the counts of both parts.

    Rows are counted per group, feature, value and label before anything is
    ordered; the running totals then go over distinct values only.
    """
    number = reduce(lambda rest, g: F.when(g[1].rows, g[0]).otherwise(rest), enumerate(groups), F.lit(None).cast("int"))
    values = F.array(*[F.struct(F.lit(i).alias("feature"), F.col(f).alias("value")) for i, f in enumerate(features)])
    cells = rows.select(number.alias("g"), label, F.inline(values)).where("g is not null").groupBy("g", "feature", "value").agg(
        *[F.count_if(F.col(label) == j).cast("double").alias(f"n{j}") for j in labels])
    upto = Window.partitionBy("g", "feature").orderBy("value")
    whole = Window.partitionBy("g", "feature")
    left = [F.sum(f"n{j}").over(upto) for j in labels]
    all_ = [F.sum(f"n{j}").over(whole) for j in labels]
    scored = cells.select("g", "feature", "value", F.array(*left).alias("left"), F.array(*all_).alias("all"))
    lefts, alls = ([F.get(c, F.lit(i)) for i in range(len(labels))] for c in ("left", "all"))
    rights = [a - b for a, b in zip(alls, lefts)]
    scored = scored.withColumn("score", _purity(lefts) + _purity(rights)).where(F.col("score") > _purity(alls) * (1 + 1e-12))
    best = scored.groupBy("g").agg(F.max_by(F.struct("feature", "value", "left", "all"), F.struct("score", -F.col("feature"), -F.col("value"))).alias("b"))
    return {r["g"]: (features[r["b"]["feature"]], r["b"]["value"], [int(x) for x in r["b"]["left"]],
                     [int(a - b) for a, b in zip(r["b"]["all"], r["b"]["left"])]) for r in best.collect()}


def rules_for(rows: DataFrame, features: Sequence[str], label: str, depth: int = 4) -> list[Group]:
    """Groups of ``rows`` with mostly one ``label`` (an integer), largest first; every row is in exactly one.

    A group is split at the feature and value that make the labels of its two
    parts purest, up to ``depth`` times in a row; one that no split improves
    stays whole. ``features`` are numbers without nulls.
    """
    sizes = sorted(tuple(r) for r in rows.groupBy(label).agg(F.count(F.lit(1))).collect())
    labels = [j for j, _ in sizes]
    open_, done = [Group([], [n for _, n in sizes])] if sizes else [], []
    for _ in range(depth):
        splits = _best_splits(rows, open_, features, label, labels) if open_ else {}
        done += [g for i, g in enumerate(open_) if i not in splits]
        open_ = [Group([*open_[i].conditions, (f, op, v)], counts) for i, (f, v, left, right) in sorted(splits.items())
                 for op, counts in (("<=", left), (">", right))]
    return sorted(done + open_, key=lambda g: -sum(g.counts))
