"""Values known at a moment: filling gaps from earlier rows without looking ahead."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MANY = 100_000  # rows of a group

def known_values(rows: DataFrame, group: str, ts: str, cols: Sequence[str]) -> DataFrame:
    """For every (``group``, ``ts``) of ``rows``: each column's latest non-null value up to that moment.

    Of several values of one moment the smallest counts. A group's rows are
    first combined per moment and its timeline is cut into minutes: what was
    known before a minute and what became known within it are found apart, so
    no task sorts a whole group, however many rows it has.
    """
    def latest(c: str, window) -> Column:
        return F.last(c, ignorenulls=True).over(window).alias(c)

    moments = rows.groupBy(group, ts).agg(*[F.min(c).alias(c) for c in cols]).withColumn("_minute", F.date_trunc("minute", ts))
    minutes = moments.groupBy(group, "_minute").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(ts))).alias(c) for c in cols])
    before = Window.partitionBy(group).orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(group, "_minute").orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    earlier = minutes.select(group, "_minute", *[latest(c, before).alias(f"_before_{c}") for c in cols])
    found = moments.select(group, "_minute", ts, *[latest(c, within) for c in cols]).join(earlier, [group, "_minute"])
    return found.select(group, ts, *[F.coalesce(c, f"_before_{c}").alias(c) for c in cols])


def _filled_in_order(rows: DataFrame, group: str, ts: str, cols: Sequence[str]) -> DataFrame:
    """What ``known_values`` finds, filled in by sorting each group once; rows are shuffled once."""
    moment = Window.partitionBy(group, ts)
    upto = Window.partitionBy(group).orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    smallest = rows.repartition(group).select("*", *[F.min(c).over(moment).alias(f"_known_{c}") for c in cols])
    known = smallest.select(*rows.columns, *[F.last(f"_known_{c}", ignorenulls=True).over(upto).alias(f"_known_{c}") for c in cols])
    return known.withColumns({c: F.coalesce(c, f"_known_{c}") for c in cols}).select(*rows.columns)


def fill_as_of(rows: DataFrame, group: str, ts: str, cols: Sequence[str], no_group: int | None = None) -> DataFrame:
    """``rows`` with nulls of ``cols`` filled by what was known of their group at ``ts``.

    Values that are there stay, and filled ones are no source for others.
    Rows of ``no_group``, which stands for no group at all, are left as they are.
    Groups of more than ``MANY`` rows, which one task should not sort, are filled by ``known_values``.
    """
    alone = F.col(group).isNull() if no_group is None else F.col(group).isNull() | (F.col(group) == no_group)
    every = rows.where(~alone)
    large = F.broadcast(every.groupBy(group).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > MANY).select(F.col(group).alias("_large")))
    of_large = F.col(group) == F.col("_large")
    small, grouped = every.join(large, of_large, "left_anti"), every.join(large, of_large, "left_semi")
    known = known_values(grouped, group, ts, cols).select(
        F.col(group).alias("_group"), F.col(ts).alias("_ts"), *[F.col(c).alias(f"_known_{c}") for c in cols])
    joined = grouped.join(known, (F.col(group) == F.col("_group")) & (F.col(ts) == F.col("_ts")), "left")
    filled = joined.withColumns({c: F.coalesce(c, f"_known_{c}") for c in cols}).select(*rows.columns)
    filled = filled.unionByName(_filled_in_order(small, group, ts, cols))
    return filled.unionByName(rows.where(alone))
