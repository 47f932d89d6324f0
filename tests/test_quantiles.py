"""Exact quantiles agree with Spark's own percentile, including hot values,
nulls, tiny and constant columns, and values spread over many partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from segmentkit.operators import quantiles as Q

PROBS = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)


def _spark_percentiles(df, cols, probs):
    row = df.agg(*[F.percentile(F.col(c), list(probs)).alias(c) for c in cols]).first()
    return {c: tuple(row[c]) if row[c] is not None else tuple(None for _ in probs) for c in cols}


def _same(got, want):
    if any(v is None for v in want):
        return tuple(got) == tuple(want)
    return tuple(got) == pytest.approx(want, rel=1e-12, abs=1e-9)


def _frame(spark, n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        hot = 7.0 if i % 3 == 0 else rng.uniform(-1e6, 1e6)
        rows.append((
            float(i),                                        # unique identifier-like
            hot,                                             # a third of rows share one value
            None if i % 5 == 0 else float(rng.randint(0, 40)),  # few levels with nulls
            3.5,                                             # constant
            None,                                            # all missing
        ))
    return spark.createDataFrame(rows, "ident double, hot double, levels double, const double, empty double")


@pytest.mark.parametrize("n", [1, 2, 5, 997])
def test_exact_quantiles_match_percentile(spark, n):
    df = _frame(spark, n, seed=n)
    cols = ["ident", "hot", "levels", "const", "empty"]
    got = Q.exact_quantiles(df, {c: F.col(c) for c in cols}, PROBS)
    want = _spark_percentiles(df, cols, PROBS)
    for c in cols:
        assert _same(got[c], want[c]), (c, got[c], want[c])


def test_quantiles_across_many_partitions(spark):
    df = _frame(spark, 30_000, seed=11).repartition(9)
    cols = ["ident", "hot", "levels"]
    probs = tuple(k / 37 for k in range(38))
    got = Q.exact_quantiles(df, {c: F.col(c) for c in cols}, probs)
    want = _spark_percentiles(df, cols, probs)
    for c in cols:
        assert _same(got[c], want[c]), (c, got[c], want[c])


def test_nan_sorts_last(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,), (2.0,), (None,)], "x double")
    low, middle, high = Q.exact_quantiles(df, {"x": F.col("x")}, (0.0, 0.5, 1.0))["x"]
    assert (low, middle) == (1.0, 2.0) and high != high
