"""Feature preparation: imputation, category text, one-hot encoding, quantile
bands and standardisation.

Every learned step has a fit (one aggregation over the rows, see
``fitting.fit_all``) and a transform (column expressions with the fitted
values as literals). Transforms add or replace columns on the same row;
nothing is ever matched back by row position.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StringType

from segmentkit.columns import UNKNOWN_LEVEL
from segmentkit.functions.parsing import to_double
from segmentkit.functions.stats import unpivot
from segmentkit.operators.fitting import Means, Moments, Quantiles, fit_all


FEW_GROUPS = 10_000


def _lit(value) -> Column:
    return F.lit(value).cast("double")


# --------------------------------------------------------------------------- fills

@dataclass(frozen=True)
class FillValues:
    """Replace nulls of each column by a fitted value (mean, median)."""

    values: dict[str, float | None]

    def transform(self, df: DataFrame, as_double: bool = True) -> DataFrame:
        cols = {}
        for name, value in self.values.items():
            base = to_double(df, name) if as_double else F.col(name)
            cols[name] = F.coalesce(base, _lit(value)) if value is not None else base
        return df.withColumns(cols)


def mean_fit(df: DataFrame, cols: Sequence[str]) -> Means:
    return Means({c: to_double(df, c) for c in cols})


def median_fit(df: DataFrame, cols: Sequence[str], exact: bool = True) -> Quantiles:
    return Quantiles({c: to_double(df, c) for c in cols}, (0.5,), exact, frame=df)


def medians_to_fill(fitted: dict[str, tuple]) -> FillValues:
    return FillValues({c: q[0] for c, q in fitted.items()})


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill each column's nulls with its mean; an all-null column stays null."""
    (means,) = fit_all(df, mean_fit(df, cols))
    return FillValues(means).transform(df)


def impute_median(df: DataFrame, cols: Sequence[str], exact: bool = True) -> DataFrame:
    """Fill nulls with the linear-interpolation median (approximate if not ``exact``)."""
    (medians,) = fit_all(df, median_fit(df, cols, exact))
    return medians_to_fill(medians).transform(df)


def impute_group_mean(df: DataFrame, col: str, by: str, out: str | None = None) -> DataFrame:
    """Fill nulls with the mean of the row's own group.

    The group means are an aggregate joined back on the group key. Up to
    ``FEW_GROUPS`` of them are broadcast, so that no row is shuffled on its
    group; more are joined by a shuffle that adaptive execution can split.
    """
    out = out or col
    value = to_double(df, col)
    means = df.groupBy(by).agg(F.avg(value).alias("_group_mean"))
    few = means.limit(FEW_GROUPS + 1).collect()
    if len(few) <= FEW_GROUPS:
        means = F.broadcast(df.sparkSession.createDataFrame(few, means.schema))
    joined = df.join(means, on=df[by].eqNullSafe(means[by]), how="left").drop(means[by])
    return joined.withColumn(out, F.coalesce(value, F.col("_group_mean"))).drop("_group_mean")


# ---------------------------------------------------------------------- categories

def category_text(df: DataFrame, name: str) -> Column:
    """A column as category text: integers as digits ('3'), text unchanged."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, StringType):
        return col
    if isinstance(dtype, IntegralType) or (isinstance(dtype, DecimalType) and dtype.scale == 0):
        return col.cast("string")
    return col.cast("string")


def impute_category(df: DataFrame, cols: Sequence[str], label: str = UNKNOWN_LEVEL) -> DataFrame:
    """Turn columns into text levels and label missing values ``label``.

    The label merges with a stored level of the same text.
    """
    return df.withColumns({c: F.coalesce(category_text(df, c), F.lit(label)) for c in cols})


def distinct_levels(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-null values of a column (a small fitted vocabulary)."""
    rows = (df.where(F.col(col).isNotNull()).select(F.col(col).cast("string").alias("v"))
              .distinct().collect())
    return sorted(r.v for r in rows)


def one_hot(df: DataFrame, col: str, levels: Sequence[str] | None = None,
            name=lambda col, level: f"{col}_{level}") -> DataFrame:
    """Replace ``col`` by one 0/1 column per level (sorted); null gives all zeros."""
    levels = list(levels) if levels is not None else distinct_levels(df, col)
    names = [name(col, lv) for lv in levels]
    _check_names(names)
    indicators = {n: F.coalesce((F.col(col) == F.lit(lv)), F.lit(False)).cast("int")
                  for n, lv in zip(names, levels)}
    return df.withColumns(indicators).drop(col)


def one_hot_long(df: DataFrame, ids: Sequence[str], col: str, prefix: str | None = None) -> DataFrame:
    """Long-form one-hot: one row per input row and level found, with ``column`` and ``value``.

    The levels stay in the plan as a subquery; without any level there are no rows.
    """
    prefix = f"{col}_" if prefix is None else prefix
    levels = df.select(F.col(col).cast("string").alias("v")).agg(F.sort_array(F.collect_set("v"))).scalar()
    rows = df.select(*ids, F.col(col).alias("_level"), F.explode(levels).alias("_of"))
    return rows.select(*ids, F.concat(F.lit(prefix), F.col("_of")).alias("column"),
                       F.coalesce(F.col("_level") == F.col("_of"), F.lit(False)).cast("int").alias("value"))


def _check_names(names: Sequence[str]) -> None:
    seen = {}
    for n in names:
        key = n.lower()
        if key in seen:
            raise ValueError(f"encoded columns {seen[key]!r} and {n!r} collide")
        seen[key] = n


def vocabulary_frame(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Vocabulary of text columns: (feature, level, position, column='feature=level').

    Levels are numbered per feature in ascending binary order. The window
    runs over the distinct levels only, never over customer rows.
    """
    levels = unpivot(df, [], cols, "feature", "level", "string").distinct()
    w = Window.partitionBy("feature").orderBy("level")
    return (levels.where(F.col("level").isNotNull())
                  .withColumn("position", F.row_number().over(w))
                  .withColumn("column", F.concat(F.col("feature"), F.lit("="), F.col("level"))))


@dataclass(frozen=True)
class Vocabulary:
    """Fitted one-hot vocabulary: levels per feature; unseen levels encode as all zeros."""

    levels: dict[str, tuple[str, ...]]

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]) -> "Vocabulary":
        rows = vocabulary_frame(df, cols).select("feature", "level").collect()
        out: dict[str, list[str]] = {c: [] for c in cols}
        for r in rows:
            out[r.feature].append(r.level)
        return cls({c: tuple(sorted(v)) for c, v in out.items()})

    @property
    def columns(self) -> list[tuple[str, str, str]]:
        return [(f, lv, f"{f}={lv}") for f, lvs in self.levels.items() for lv in lvs]

    def indicators(self) -> dict[str, Column]:
        return {name: (F.col(f) == F.lit(lv)).cast("int") for f, lv, name in self.columns}

    def transform(self, df: DataFrame) -> DataFrame:
        """Add one 0/1 column ``feature=level`` per vocabulary entry."""
        return df.withColumns({n: F.coalesce(c, F.lit(0)) for n, c in self.indicators().items()})


# ------------------------------------------------------------------------- bands

@dataclass(frozen=True)
class QuantileBands:
    """Four bands by two cut points, closed on the right.

    missing -> labels[0]; x <= low -> labels[1]; low < x <= high -> labels[2];
    x > high -> labels[3].
    """

    column: str
    low: float | None
    high: float | None
    labels: tuple[str, str, str, str]

    def expr(self, value: Column) -> Column:
        missing, first, second, third = self.labels
        if self.low is None or self.high is None:
            return F.when(value.isNull(), F.lit(missing))
        return (F.when(value.isNull(), F.lit(missing))
                 .when(value <= F.lit(self.low), F.lit(first))
                 .when(value <= F.lit(self.high), F.lit(second))
                 .otherwise(F.lit(third)))

    def transform(self, df: DataFrame, out: str) -> DataFrame:
        return df.withColumn(out, self.expr(to_double(df, self.column)))


def bands_fit(df: DataFrame, cols: Sequence[str], probs=(0.25, 0.5), exact: bool = True) -> Quantiles:
    return Quantiles({c: to_double(df, c) for c in cols}, probs, exact, frame=df)


def quantile_band(df: DataFrame, col: str, labels: tuple[str, str, str, str], out: str,
                  probs=(0.25, 0.5), exact: bool = True) -> DataFrame:
    """Band a column by its quantiles at ``probs`` (25th and 50th percentile)."""
    (q,) = fit_all(df, bands_fit(df, [col], probs, exact))
    low, high = q[col]
    return QuantileBands(col, low, high, labels).transform(df, out)


# ------------------------------------------------------------------ standardising

@dataclass(frozen=True)
class Standardizer:
    """z = (x - mean) / population deviation, nulls first set to the mean.

    A constant column (deviation 0) becomes 0 on every row.
    """

    means: dict[str, float | None]
    stds: dict[str, float | None]
    prefix: str = "z_"
    features: tuple[str, ...] = field(default=())

    @classmethod
    def from_moments(cls, moments: dict[str, tuple], prefix: str = "z_") -> "Standardizer":
        means, stds = {}, {}
        for name, (n, count, mean, var_pop) in moments.items():
            means[name] = mean
            # Filling nulls with the mean leaves the squared deviations and
            # adds zeros, so the filled variance is var_pop * count / n.
            stds[name] = math.sqrt(max(var_pop, 0.0) * count / n) if (n and var_pop is not None) else None
        return cls(means, stds, prefix, tuple(moments))

    def expr(self, df: DataFrame, name: str) -> Column:
        mean, std = self.means[name], self.stds[name]
        if mean is None:
            return F.lit(None).cast("double")
        x = F.coalesce(to_double(df, name), _lit(mean))
        if not std:
            return F.lit(0.0)
        return (x - _lit(mean)) / _lit(std)

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Key columns ``keep`` plus one ``<prefix><feature>`` column per feature."""
        return df.select(*keep, *[self.expr(df, f).alias(self.prefix + f) for f in self.features])

    def as_rows(self) -> list[tuple[str, float | None, float | None]]:
        return [(f, self.means[f], self.stds[f]) for f in self.features]


def standardizer_fit(df: DataFrame, cols: Sequence[str]) -> Moments:
    return Moments({c: to_double(df, c) for c in cols})


def standardize(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), prefix: str = "z_") -> DataFrame:
    """Fit and apply a ``Standardizer`` in one pass over the rows plus the transform."""
    (moments,) = fit_all(df, standardizer_fit(df, cols))
    return Standardizer.from_moments(moments, prefix).transform(df, keep)


def feature_matrix(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], by: str | None = None,
                   label: str = UNKNOWN_LEVEL, exact: bool = True,
                   vocabulary: Vocabulary | None = None, keep: Sequence[str] = ()) -> tuple[DataFrame, Vocabulary]:
    """Columns ``keep``, median-filled numerics, one 0/1 column per category level and the segment label, side by side.

    Categories become text with missing values labelled ``label``; the
    vocabulary is fitted on ``df`` unless given, and levels it does not know
    encode as all zeros. One select builds the matrix on the same rows; the
    fitted vocabulary is returned for reuse on other data.
    """
    (medians,) = fit_all(df, median_fit(df, numeric, exact))
    texts = impute_category(medians_to_fill(medians).transform(df), categorical, label)
    vocab = vocabulary or Vocabulary.fit(texts, categorical)
    indicators = [F.coalesce(expr, F.lit(0)).alias(name) for name, expr in vocab.indicators().items()]
    return texts.select(*keep, *[F.col(c) for c in numeric], *indicators, *([F.col(by)] if by else [])), vocab
