"""Sums over all rows that one task or one window can't hold."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentkit.session import durable


def numbers(columns: Sequence[str | Column]) -> Column:
    """A row's numbers as one array, which reaches a Python task in about half the time of many columns."""
    return F.array(*[F.col(c).cast("double") if isinstance(c, str) else c.cast("double") for c in columns])


def matrix(arrays: pa.ListArray, width: int) -> np.ndarray:
    """The arrays of ``numbers`` as the rows of a matrix; a missing number is NaN."""
    return arrays.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(-1, width)


def vector_sum(rows: DataFrame, vector: Callable[[pd.DataFrame], np.ndarray], size: int) -> np.ndarray:
    """The sum of what ``vector`` makes of every batch of rows: an array of ``size`` numbers, added up in tasks first."""

    def partial(batches):
        total = np.zeros(size)
        for pdf in batches:
            if len(pdf):
                total += vector(pdf).ravel()
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "v": total[at]})

    out = np.zeros(size)
    for r in rows.mapInPandas(partial, "at long, v double").groupBy("at").agg(F.sum("v").alias("v")).collect():
        out[r["at"]] = r["v"]
    return out


def running_totals(rows: DataFrame, group: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``rows`` with ``upto_<value>``: the sum of each value over its group's rows up to this one, in ``order``.

    Rows are sorted across partitions. Each adds up its own, after what the
    partitions before it hold, so that a group may be as large as the table.
    """
    dealt = durable(rows.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()))
    parts = dealt.groupBy(group, "_part").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(F.col(group).alias("_group"), F.col("_part").alias("_of"),
                          *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    own = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = dealt.join(before, dealt[group].eqNullSafe(before["_group"]) & (dealt["_part"] == before["_of"]))
    return joined.select(*rows.columns, *[(F.col(f"_{v}") + F.sum(v).over(own)).alias(f"upto_{v}") for v in values])
