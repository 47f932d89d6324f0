"""Exact quantiles without a per-value map in one task.

Spark's ``percentile`` keeps a count per distinct value and merges all of them
in one final task, which grows with the data on an identifier or a continuous
measure. Here the distinct values of all columns are counted, then sorted
across partitions. One line per partition (lowest value, highest value, rows)
tells which partition holds a wanted rank, and only its values are read again
to find the value at that rank. A value shared by a third of the rows is one
counted value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ranks(p: float, n: int) -> tuple[int, int]:
    position = (n - 1) * p
    return math.floor(position), math.ceil(position)


def _interpolate(p: float, n: int, at: dict[int, float]) -> float:
    lower, higher = _ranks(p, n)
    if lower == higher or at[lower] == at[higher]:
        return at[lower]
    position = (n - 1) * p
    return (higher - position) * at[lower] + (position - lower) * at[higher]


def _values_at(counts: DataFrame, wanted: dict[tuple, set[int]]) -> dict[tuple[int, int], float]:
    """Value at each wanted (column, rank); ``wanted`` has ranks by (column, lowest, highest, rows before)."""
    places = []
    for (c, low, high, before), ranks in wanted.items():
        place = F.struct(F.lit(before).cast("long").alias("before"), F.array(*map(F.lit, sorted(ranks))).cast("array<long>").alias("ranks"))
        places.append(F.when((F.col("c") == c) & F.col("v").between(F.lit(low), F.lit(high)), place))
    in_order = Window.partitionBy("c", "place.before").orderBy("v")
    ranked = (counts.withColumn("place", F.coalesce(*places)).where("place is not null")
              .withColumn("upto", F.col("place.before") + F.sum("n").over(in_order)))
    held = F.filter("place.ranks", lambda r: (r < F.col("upto")) & (r >= F.col("upto") - F.col("n")))
    found = ranked.select("c", "v", F.explode(held).alias("rank")).collect()
    return {(r["c"], r["rank"]): r["v"] for r in found}


def exact_quantiles(df: DataFrame, columns: dict[str, Column], probs: Sequence[float]
                    ) -> dict[str, tuple[float | None, ...]]:
    """Quantiles of each named column expression at ``probs``, nulls skipped.

    The value at position ``p * (n - 1)`` of the sorted values, interpolated
    linearly as ``percentile`` does; None for a column without values. NaN
    sorts above every number.
    """
    names = list(columns)
    pairs = F.array(*[F.struct(F.lit(i).alias("c"), columns[name].cast("double").alias("v")) for i, name in enumerate(names)])
    counts = (df.select(F.inline(pairs)).where(F.col("v").isNotNull())
              .groupBy("c", "v").agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        ranges = (counts.repartitionByRange("c", "v").withColumn("part", F.spark_partition_id()).groupBy("part", "c")
                  .agg(F.min("v").alias("low"), F.max("v").alias("high"), F.sum("n").alias("n")).collect())
        totals, starts = [0] * len(names), []
        for r in sorted(ranges, key=lambda r: (r["c"], r["part"])):
            starts.append((r["c"], r["low"], r["high"], totals[r["c"]], r["n"]))
            totals[r["c"]] += r["n"]
        wanted: dict[tuple, set[int]] = {}
        for c, low, high, before, n in starts:
            held = {r for p in probs for r in _ranks(p, totals[c]) if before <= r < before + n}
            if held:
                wanted[(c, low, high, before)] = held
        values = _values_at(counts, wanted) if wanted else {}
    finally:
        counts.unpersist()
    return {name: tuple(_interpolate(p, totals[c], {r: values[(c, r)] for r in _ranks(p, totals[c])}) if totals[c] else None
                        for p in probs)
            for c, name in enumerate(names)}
