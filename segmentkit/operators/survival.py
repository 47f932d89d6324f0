"""Survival curves (Kaplan and Meier, 1958) of customers observed over part of their tenure only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def survival_curves(spells: DataFrame, groups: Sequence[str]) -> DataFrame:
    """(``groups``, month, at_risk, lost, survival) from ``spells`` with ``start``, ``end`` and ``lost``.

    A spell is at risk in every month after ``start`` up to ``end``; one that
    is ``lost`` ends with a departure in its last month. Those who were there
    before the observation began thus count from then on, and those still
    there at its end until then. One row per month with anyone at risk;
    ``survival`` is the share still there after it.

    Only the months in which someone enters or leaves are counted, and summed
    up per group, so the work grows with rows and not with rows times months.
    """
    spells = spells.where(F.col("end") > F.col("start"))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    events = F.array(
        F.struct((F.col("start") + 1).alias("month"), one.alias("entered"), none.alias("lost")),
        F.struct(F.col("end").alias("month"), none.alias("entered"), F.when(F.col("lost"), one).otherwise(none).alias("lost")),
        F.struct((F.col("end") + 1).alias("month"), (-one).alias("entered"), none.alias("lost")))
    months = spells.select(*groups, F.inline(events)).groupBy(*groups, "month").agg(F.sum("entered").alias("entered"), F.sum("lost").alias("lost"))
    onward = Window.partitionBy(*groups).orderBy("month")
    months = months.withColumn("at_risk", F.sum("entered").over(onward)).withColumn("until", F.lead("month").over(onward) - 1)
    months = months.withColumn("survival", F.product(1 - F.coalesce(F.try_divide("lost", "at_risk"), F.lit(0.0))).over(onward))
    # Nothing changes until the next event, where the curve stays level.
    return months.where("at_risk > 0").select(
        *groups, F.explode(F.sequence("month", "until")).alias("_month"), "month", "at_risk", "lost", "survival").select(
        *groups, F.col("_month").cast("int").alias("month"), "at_risk",
        F.when(F.col("_month") == F.col("month"), F.col("lost")).otherwise(0).alias("lost"), "survival")
