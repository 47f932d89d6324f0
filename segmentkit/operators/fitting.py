"""Single-pass fitting of small models.

A *fit* declares aggregate expressions and how to build a fitted model from
their values. ``fit_all`` runs the aggregates of several fits in one Spark
job over the same rows, so a job needing an age mean, two sets of quantile
cut points and standardisation statistics scans its input once. Only the
one aggregated row reaches the driver; the fitted models then apply as
literal expressions (constant-folded, inside whole-stage codegen).
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.operators.quantiles import exact_quantiles

_ids = itertools.count()

# percentile_approx accuracy: rank error at most 1/accuracy of the count.
APPROX_ACCURACY = 10000


class Fit(Protocol):
    def exprs(self) -> list[Column]: ...

    def build(self, row: dict[str, Any]) -> Any: ...


def fit_all(df: DataFrame, *fits: Fit) -> list[Any]:
    """Fit every model on ``df`` in one aggregation job."""
    exprs = [e for f in fits for e in f.exprs()]
    values = df.agg(*exprs).first().asDict() if exprs else {}
    return [f.build(values) for f in fits]


def _tag() -> str:
    return f"_f{next(_ids)}"


def quantile_expr(col: Column, probs: Sequence[float]) -> Column:
    """Rank-bounded approximate quantiles with memory bounded per column."""
    return F.percentile_approx(col, list(probs), APPROX_ACCURACY)


class Means:
    """Mean of each column over its non-null values."""

    def __init__(self, columns: dict[str, Column]):
        self.columns = columns
        self.tag = _tag()

    def exprs(self) -> list[Column]:
        return [F.avg(c).alias(f"{self.tag}_{i}") for i, c in enumerate(self.columns.values())]

    def build(self, row: dict[str, Any]) -> dict[str, float | None]:
        return {n: row.get(f"{self.tag}_{i}") for i, n in enumerate(self.columns)}


class Quantiles:
    """Quantiles of each column at the given probabilities, nulls skipped.

    Exact quantiles (linear interpolation) take no part in the shared
    aggregation: they sort the distinct values of ``frame`` instead.
    """

    def __init__(self, columns: dict[str, Column], probs: Sequence[float], exact: bool = True,
                 frame: DataFrame | None = None):
        if exact and frame is None:
            raise ValueError("exact quantiles need the frame their columns come from")
        self.columns = columns
        self.probs = tuple(probs)
        self.exact = exact
        self.frame = frame
        self.tag = _tag()

    def exprs(self) -> list[Column]:
        if self.exact:
            return []
        return [quantile_expr(c, self.probs).alias(f"{self.tag}_{i}")
                for i, c in enumerate(self.columns.values())]

    def build(self, row: dict[str, Any]) -> dict[str, tuple[float | None, ...]]:
        if self.exact:
            return exact_quantiles(self.frame, self.columns, self.probs)
        out = {}
        for i, n in enumerate(self.columns):
            value = row.get(f"{self.tag}_{i}")
            out[n] = tuple(value) if value is not None else tuple(None for _ in self.probs)
        return out


class Moments:
    """Row count, non-null count, mean and population variance of each column."""

    def __init__(self, columns: dict[str, Column]):
        self.columns = columns
        self.tag = _tag()

    def exprs(self) -> list[Column]:
        out = [F.count(F.lit(1)).alias(f"{self.tag}_n")]
        for i, c in enumerate(self.columns.values()):
            out += [F.count(c).alias(f"{self.tag}_c{i}"), F.avg(c).alias(f"{self.tag}_m{i}"),
                    F.var_pop(c).alias(f"{self.tag}_v{i}")]
        return out

    def build(self, row: dict[str, Any]) -> dict[str, tuple[int, int, float | None, float | None]]:
        n = row.get(f"{self.tag}_n") or 0
        return {name: (n, row.get(f"{self.tag}_c{i}") or 0, row.get(f"{self.tag}_m{i}"),
                       row.get(f"{self.tag}_v{i}"))
                for i, name in enumerate(self.columns)}
