"""How far the columns of two tables differ in their distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.functions.stats import unpivot
from segmentkit.operators.sums import running_totals


def distribution_shift(prior: DataFrame, current: DataFrame, measures: Sequence[str], traits: Sequence[str]) -> DataFrame:
    """(column, prior_null_share, current_null_share, distance) for numeric ``measures`` and categorical ``traits``.

    The distance of a measure is the largest difference between the two shares
    of values up to any number (Kolmogorov-Smirnov); that of a trait half the
    sum of its levels' differences in share (total variation). Null without
    values on either side. Both follow from the counts of distinct values.
    """
    def counted(columns: Sequence[str], kind: str) -> DataFrame:
        both = [unpivot(t, [], columns, "column", "value", kind).withColumn("side", F.lit(i)) for i, t in enumerate((prior, current))]
        return both[0].union(both[1]).groupBy("column", "value").agg(F.count_if(F.col("side") == 0).alias("p"), F.count_if(F.col("side") == 1).alias("c"))

    def totals(counts: DataFrame) -> DataFrame:
        there = F.col("value").isNotNull()
        return counts.groupBy("column").agg(*[F.sum(F.when(there, F.col(c)).otherwise(0)).alias(f"{c}_there") for c in "pc"],
                                            *[F.sum(c).alias(f"{c}_all") for c in "pc"])

    def shares(p: str, c: str):
        return F.abs(F.try_divide(F.col(p), F.col("p_there")) - F.try_divide(F.col(c), F.col("c_there")))

    numbers, levels = counted(measures, "double"), counted(traits, "string")
    running = running_totals(numbers.where("value is not null"), "column", ["value"], ["p", "c"])
    sums = totals(numbers).union(totals(levels))
    farthest = running.join(sums, "column").groupBy("column").agg(F.max(shares("upto_p", "upto_c")).alias("distance"))
    apart = levels.where("value is not null").join(sums, "column").groupBy("column").agg((F.sum(shares("p", "c")) / 2).alias("distance"))

    def missing(side: str):
        return 1 - F.try_divide(F.col(f"{side}_there"), F.col(f"{side}_all"))

    return sums.join(farthest.union(apart), "column", "left").select(
        "column", missing("p").alias("prior_null_share"), missing("c").alias("current_null_share"), "distance")
