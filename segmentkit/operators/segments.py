"""Explaining segments: sizes, personas, z-scores, lift, the passport heat map,
its top traits, typical values and mean activation.

Segments are few (a handful of clusters or bands), while rows are many. So
every statistic is one aggregation over the rows with one conditional
aggregate per segment (``avg(when(segment = s, x))``): all segments and the
overall baseline come out of the same pass, the level x segment grid is
complete by construction (absent levels count 0), and the heat map's
min/max across segments is a ``least``/``greatest`` over columns of one
row, never a window over customer rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentkit.functions.stats import unpivot

# Offset that keeps lift and log-lift finite for absent levels.
EPS = 1e-9


@dataclass(frozen=True)
class Segments:
    """The segments of a labelled frame, with their row counts (in label order)."""

    column: str
    labels: tuple
    sizes: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, by: str) -> "Segments":
        rows = (df.groupBy(by).agg(F.count(F.lit(1)).alias("n")).where(F.col(by).isNotNull()).collect())
        rows = sorted(rows, key=lambda r: r[by])
        return cls(by, tuple(r[by] for r in rows), tuple(r["n"] for r in rows))

    @property
    def total(self) -> int:
        return sum(self.sizes)

    def is_(self, i: int) -> Column:
        return F.col(self.column) == F.lit(self.labels[i])

    def require(self, label) -> None:
        if label not in self.labels:
            raise ValueError(f"segment {label!r} not found; segments are {list(self.labels)}")


def sizes(df: DataFrame, by: str, decimals: int = 2) -> DataFrame:
    """Rows and percentage share per segment (half-to-even rounding), with the label order as rank."""
    counts = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(F.col(by).alias("segment"), "n",
                         F.bround(F.col("n") * 100.0 / total, decimals).alias("pct"))


def _long(wide: DataFrame, seg: Segments, fields: dict[str, str], keep: Sequence[str] = ("feature",)) -> DataFrame:
    """Wide per-segment columns ``<field>_<i>`` to long rows with a segment column."""
    items = []
    for i, label in enumerate(seg.labels):
        parts = [F.lit(label).alias("segment")]
        parts += [F.col(f"{src}_{i}").alias(out) for out, src in fields.items()]
        items.append(F.struct(*parts))
    return wide.select(*keep, F.inline(F.array(*items)))


def personas(df: DataFrame, seg: Segments, cols: Sequence[str]) -> DataFrame:
    """Mean of each feature per segment in original units (a flag's mean is a share)."""
    aggs = [F.avg(F.when(seg.is_(i), F.col(c).cast("double"))).alias(f"m{k}_{i}")
            for k, c in enumerate(cols) for i in range(len(seg.labels))]
    agg = df.agg(*aggs)
    items = [F.struct(F.lit(label).alias("segment"), F.lit(c).alias("feature"), F.col(f"m{k}_{i}").alias("mean"))
             for k, c in enumerate(cols) for i, label in enumerate(seg.labels)]
    return agg.select(F.inline(F.array(*items)))


def zscore_wide(df: DataFrame, seg: Segments, cols: Sequence[str], zero_when_constant: bool = False) -> DataFrame:
    """One row per feature: overall mean, population deviation, and per segment mean and z-score.

    z = (segment mean - overall mean) / population deviation over all rows;
    null when the deviation is 0 (or 0 when ``zero_when_constant``).
    """
    n = len(seg.labels)
    aggs = []
    for k, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"all{k}"), F.stddev_pop(x).alias(f"sd{k}")]
        aggs += [F.avg(F.when(seg.is_(i), x)).alias(f"m{k}_{i}") for i in range(n)]
    agg = df.agg(*aggs)
    rows = []
    for k, c in enumerate(cols):
        sd = F.col(f"sd{k}")
        fields = [F.lit(c).alias("feature"), F.col(f"all{k}").alias("overall_mean"), sd.alias("std")]
        for i in range(n):
            z = (F.col(f"m{k}_{i}") - F.col(f"all{k}")) / sd
            z = F.when(sd > 0, z).otherwise(F.lit(0.0) if zero_when_constant else F.lit(None).cast("double"))
            fields += [F.col(f"m{k}_{i}").alias(f"mean_{i}"), z.alias(f"score_{i}")]
        rows.append(F.struct(*fields))
    return agg.select(F.inline(F.array(*rows)))


def zscores(df: DataFrame, seg: Segments, cols: Sequence[str]) -> DataFrame:
    """(segment, feature, seg_mean, overall_mean, zscore) for numeric features."""
    wide = zscore_wide(df, seg, cols)
    return _long(wide, seg, {"seg_mean": "mean", "zscore": "score"}, keep=("feature", "overall_mean")) \
        .select("segment", "feature", "seg_mean", "overall_mean", "zscore")


def lift_wide(df: DataFrame, seg: Segments, attrs: Sequence[str]) -> DataFrame:
    """One row per 'attribute=level': overall share and per segment share, lift and log-lift.

    Attributes must already be text with missing values labelled. Counting
    happens on the unpivoted (attribute, level, segment) rows with one
    conditional count per segment, so absent levels get 0, not a gap.
    """
    n = len(seg.labels)
    long = unpivot(df, [seg.column], attrs, "attribute", "level", "string")
    counts = long.groupBy("attribute", "level").agg(
        F.count(F.lit(1)).alias("n_all"),
        *[F.count_if(seg.is_(i)).alias(f"n_{i}") for i in range(n)])
    p_all = F.col("n_all") / F.lit(float(seg.total))
    cols = [F.concat(F.col("attribute"), F.lit("="), F.col("level")).alias("feature"), p_all.alias("p_overall")]
    for i in range(n):
        p = F.col(f"n_{i}") / F.lit(float(seg.sizes[i]))
        lift = p / (p_all + F.lit(EPS))
        cols += [p.alias(f"p_{i}"), lift.alias(f"lift_{i}"), F.log(lift + F.lit(EPS)).alias(f"score_{i}")]
    return counts.select(*cols)


def lift(df: DataFrame, seg: Segments, attrs: Sequence[str]) -> DataFrame:
    """(segment, feature, p_segment, p_overall, lift, log_lift) over the complete grid."""
    wide = lift_wide(df, seg, attrs)
    return _long(wide, seg, {"p_segment": "p", "lift": "lift", "log_lift": "score"},
                 keep=("feature", "p_overall")) \
        .select("segment", "feature", "p_segment", "p_overall", "lift", "log_lift")


def with_heat(wide: DataFrame, seg: Segments) -> DataFrame:
    """Add ``heat_<i>``: per feature, (score - min) / (max - min) across segments.

    All scores equal, or all missing, give 0.5 for every segment.
    """
    n = len(seg.labels)
    scores = [F.col(f"score_{i}") for i in range(n)]
    lo, hi = (F.least(*scores), F.greatest(*scores)) if n > 1 else (scores[0], scores[0])
    flat = lo.isNull() | hi.isNull() | (lo == hi)
    return wide.withColumns({
        f"heat_{i}": F.when(flat, F.lit(0.5)).otherwise((scores[i] - lo) / (hi - lo)) for i in range(n)
    })


def passport(numeric_wide: DataFrame, categorical_wide: DataFrame, seg: Segments) -> DataFrame:
    """Segment passport: (segment, feature, score, heat) for z-scored and lifted features."""
    n = len(seg.labels)
    keep = ["feature"] + [f"score_{i}" for i in range(n)]
    wide = with_heat(numeric_wide.select(*keep).unionByName(categorical_wide.select(*keep)), seg)
    return _long(wide, seg, {"score": "score", "heat": "heat"})


def top_features(passport_long: DataFrame, seg: Segments, chosen, n: int = 20) -> DataFrame:
    """Rank features by the chosen segment's heat (then score, nulls last, then name); top n for all segments.

    Fails when the chosen segment does not occur. The ranking runs over the
    passport's feature rows, which are few, not over customer rows.
    """
    seg.require(chosen)
    order = Window.orderBy(F.col("heat").desc(), F.col("score").desc_nulls_last(), F.col("feature").asc())
    top = (passport_long.where(F.col("segment") == F.lit(chosen))
                        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
                        .select("feature", "rank"))
    return passport_long.join(top, "feature").select("rank", "segment", "feature", "score", "heat")


def typical_values(df: DataFrame, seg: Segments, text: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """Per segment: the mode of each text feature (ties to the smallest) and the mean of each numeric one."""
    aggs, items = [], []
    for i, label in enumerate(seg.labels):
        for k, c in enumerate(text):
            aggs.append(F.mode(F.when(seg.is_(i), F.col(c)), True).alias(f"t{k}_{i}"))
            items.append(F.struct(F.lit(label).alias("segment"), F.lit(c).alias("feature"),
                                  F.col(f"t{k}_{i}").cast("string").alias("mode"),
                                  F.lit(None).cast("double").alias("mean")))
        for k, c in enumerate(numeric):
            aggs.append(F.avg(F.when(seg.is_(i), F.col(c).cast("double"))).alias(f"n{k}_{i}"))
            items.append(F.struct(F.lit(label).alias("segment"), F.lit(c).alias("feature"),
                                  F.lit(None).cast("string").alias("mode"), F.col(f"n{k}_{i}").alias("mean")))
    return df.agg(*aggs).select(F.inline(F.array(*items)))


def activation(numeric_wide: DataFrame, categorical_wide: DataFrame, seg: Segments) -> DataFrame:
    """Mean of each transformed feature per segment: standardised numerics and 0/1 indicators.

    The mean of a standardised feature over a segment is its z-score (0 for
    a constant feature); the mean of an indicator is the segment's share.
    """
    n = len(seg.labels)
    num = numeric_wide.select("feature", *[F.col(f"score_{i}").alias(f"mean_{i}") for i in range(n)])
    cat = categorical_wide.select("feature", *[F.col(f"p_{i}").alias(f"mean_{i}") for i in range(n)])
    return _long(num.unionByName(cat), seg, {"mean": "mean"}).select("segment", "feature", "mean")
