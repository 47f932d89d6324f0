"""Profiling: column roles, missing values, summary statistics, value counts,
histograms, kernel density curves and correlation matrices.

Reports are computed wide in one aggregation pass over the rows and then
reshaped to long form on the single aggregated row, or computed in long form
(``unpivot`` then ``groupBy``) where the number of groups is the report's own
size. Windows only ever run over aggregated rows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from segmentkit.functions.parsing import is_readable_number, to_double
from segmentkit.functions.stats import unpivot
from segmentkit.operators.fitting import quantile_expr
from segmentkit.operators.quantiles import exact_quantiles
from segmentkit.operators.sums import matrix, numbers


def _numeric(dtype) -> bool:
    return isinstance(dtype, NumericType) and not isinstance(dtype, BooleanType)


def column_profile(df: DataFrame, categorical_prefix: str = "edm_") -> DataFrame:
    """One row per column: position, Spark type, role and whether it is a 0/1 flag.

    Role is 'numeric' for integer, decimal and floating point columns whose
    name lacks ``categorical_prefix``, else 'categorical'. A flag has at
    least one value and only values 0 and 1. One pass over the rows.
    """
    fields = list(df.schema.fields)
    aggs = []
    for i, f in enumerate(fields):
        if _numeric(f.dataType):
            v = F.col(f"`{f.name}`")
            aggs.append((F.count(v) > 0) & F.coalesce(F.bool_and(v.isin(0, 1)), F.lit(True)))
        else:
            aggs.append(F.lit(False))
    agg = df.agg(*[a.alias(f"flag_{i}") for i, a in enumerate(aggs)])
    items = []
    for i, f in enumerate(fields):
        role = "numeric" if _numeric(f.dataType) and not f.name.startswith(categorical_prefix) else "categorical"
        items.append(F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                              F.lit(f.dataType.simpleString()).alias("spark_type"),
                              F.lit(role).alias("role"), F.col(f"flag_{i}").alias("is_flag")))
    return agg.select(F.inline(F.array(*items)))


def missing_values(df: DataFrame) -> DataFrame:
    """Per column: position, all rows, SQL nulls and their share. Text like '' is a value."""
    fields = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"null_{i}") for i, c in enumerate(fields)])
    items = [F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"),
                      F.col("n_rows").alias("n_rows"), F.col(f"null_{i}").alias("n_null"))
             for i, c in enumerate(fields)]
    return (agg.select(F.inline(F.array(*items)))
               .withColumn("null_share", F.try_divide(F.col("n_null").cast("double"), F.col("n_rows"))))


def describe(df: DataFrame, cols: Sequence[str], exact: bool = True, names=("column", "std")) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column, one pass.

    Quartiles interpolate linearly when ``exact``; otherwise they are values
    whose rank is within 1/10000 of the count of the exact rank, with memory
    bounded per column.
    """
    col_name, std_name = names
    probs = (0.25, 0.5, 0.75)
    xs = [to_double(df, c) for c in cols]
    aggs = []
    for i, x in enumerate(xs):
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        aggs += [] if exact else [quantile_expr(x, probs).alias(f"q{i}")]
    if not exact:
        agg = df.agg(*aggs)
        items = [F.struct(F.lit(c).alias(col_name), F.col(f"n{i}").alias("count"), F.col(f"m{i}").alias("mean"),
                          F.col(f"s{i}").alias(std_name), F.col(f"lo{i}").alias("min"),
                          F.col(f"q{i}")[0].alias("p25"), F.col(f"q{i}")[1].alias("p50"),
                          F.col(f"q{i}")[2].alias("p75"), F.col(f"hi{i}").alias("max"))
                 for i, c in enumerate(cols)]
        return agg.select(F.inline(F.array(*items)))
    row = df.agg(*aggs).first()
    quartiles = exact_quantiles(df, dict(zip(cols, xs)), probs)
    rows = [(c, row[f"n{i}"], row[f"m{i}"], row[f"s{i}"], row[f"lo{i}"], *quartiles[c], row[f"hi{i}"])
            for i, c in enumerate(cols)]
    schema = (f"{col_name} string, count bigint, mean double, {std_name} double, min double, "
              "p25 double, p50 double, p75 double, max double")
    return df.sparkSession.createDataFrame(rows, schema)


def min_max_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Minimum, maximum and mean per column over non-null values, one pass."""
    aggs = []
    for i, c in enumerate(cols):
        x = to_double(df, c)
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"), F.avg(x).alias(f"m{i}")]
    items = [F.struct(F.lit(c).alias("feature"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
                      F.col(f"m{i}").alias("mean")) for i, c in enumerate(cols)]
    return df.agg(*aggs).select(F.inline(F.array(*items)))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sorted distinct non-null values per column as double, with rank from 1."""
    long = unpivot(df.select(*[to_double(df, c).alias(c) for c in cols]), [], cols, "column", "value")
    vals = long.where(F.col("value").isNotNull()).distinct()
    return vals.withColumn("rank", F.row_number().over(Window.partitionBy("column").orderBy("value")))


def ranked_counts(long: DataFrame, group: str, level: str) -> DataFrame:
    """Count rows per (group, level), nulls left out, ranked by count desc then level."""
    counts = (long.where(F.col(level).isNotNull()).groupBy(group, level)
                  .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col(level).asc())
    return counts.withColumn("rank", F.row_number().over(w))


def value_counts(df: DataFrame, cols: Sequence[str], group_name: str = "column") -> DataFrame:
    """Rows per exact level of each text column, most frequent first, nulls left out."""
    long = unpivot(df, [], cols, group_name, "level", "string")
    return ranked_counts(long, group_name, "level")


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


def group_means(df: DataFrame, by: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Mean of each numeric column per group (groups with a missing key are dropped)."""
    cols = cols or [f.name for f in df.schema.fields if _numeric(f.dataType) and f.name != by]
    return (df.where(F.col(by).isNotNull()).groupBy(by)
              .agg(*[F.avg(to_double(df, c)).alias(c) for c in cols]))


def flag_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: whether it is a 0/1 flag, zeros, ones, non-null count, min and max."""
    aggs = []
    for i, c in enumerate(cols):
        x = to_double(df, c)
        aggs += [F.count(x).alias(f"n{i}"), F.count_if(x == 0).alias(f"z{i}"), F.count_if(x == 1).alias(f"o{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    items = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("count"), F.col(f"z{i}").alias("zeros"),
                      F.col(f"o{i}").alias("ones"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
             for i, c in enumerate(cols)]
    stats = df.agg(*aggs).select(F.inline(F.array(*items)))
    is_flag = (F.col("count") > 0) & (F.col("zeros") + F.col("ones") == F.col("count"))
    return stats.withColumn("is_flag", is_flag)


def flag_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Zeros and ones of each column that is a flag (a value, and only 0 and 1)."""
    return flag_stats(df, cols).where("is_flag").select("column", "zeros", "ones")


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 20, skip_flags: bool = True) -> DataFrame:
    """Equal-width histogram per column over [min, max], empty bins included.

    Bins are closed on the left, the last on both sides; a constant column
    spans [v - 0.5, v + 0.5]. Flags are left out when ``skip_flags``. The
    per-column edges are fitted in one pass, the counts in a second, and the
    empty bins come from a grid generated from the edges (no cross join).
    """
    stats = flag_stats(df, cols).collect()
    edges = {}
    for s in stats:
        if s["count"] == 0 or (skip_flags and s["is_flag"]):
            continue
        lo, hi = s["min"], s["max"]
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        edges[s["column"]] = (lo, hi)
    spark = df.sparkSession
    if not edges:
        return spark.createDataFrame([], "column string, bin int, bin_lo double, bin_hi double, n bigint")
    items = []
    for c, (lo, hi) in edges.items():
        x = to_double(df, c)
        b = F.least(F.floor((x - F.lit(lo)) * F.lit(bins) / F.lit(hi - lo)), F.lit(bins - 1)).cast("int")
        items.append(F.struct(F.lit(c).alias("column"), F.when(x.isNotNull(), b).alias("bin")))
    counts = (df.select(F.inline(F.array(*items))).where(F.col("bin").isNotNull())
                .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid_rows = [(c, float(lo), float(hi)) for c, (lo, hi) in edges.items()]
    grid = (spark.createDataFrame(grid_rows, "column string, lo double, hi double")
                 .select("column", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return (grid.join(counts, ["column", "bin"], "left")
                .select("column", "bin", (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
                        (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_hi"),
                        F.coalesce(F.col("n"), F.lit(0)).alias("n")))


def auto_bins(n: int, lo: float, hi: float, p25: float, p75: float) -> tuple[int, float, float]:
    """Automatic bin count and span: the smaller of Freedman-Diaconis and Sturges widths.

    Returns (bins, lo, hi); a constant column gets one bin [v - 0.5, v + 0.5].
    """
    span = hi - lo
    if span == 0:
        return 1, lo - 0.5, hi + 0.5
    sturges = span / (math.log2(n) + 1.0)
    iqr = p75 - p25
    fd = 2.0 * iqr * n ** (-1.0 / 3.0)
    width = min(fd, sturges) if iqr > 0 else sturges
    return int(math.ceil(span / width)), lo, hi


def density_bins(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, dict[str, tuple]]:
    """Automatically binned histogram per column, empty bins included.

    Returns the table (feature, bin, lo, hi, n) and the fitted layout
    {feature: (bins, lo, hi, n, std)} that the density curve reuses.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = to_double(df, c)
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                 F.stddev_samp(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    quartiles = exact_quantiles(df, {c: to_double(df, c) for c in cols}, (0.25, 0.75))
    layout = {}
    for i, c in enumerate(cols):
        n = row[f"n{i}"]
        if not n:
            continue
        q = quartiles[c]
        bins, lo, hi = auto_bins(n, row[f"lo{i}"], row[f"hi{i}"], q[0], q[1])
        layout[c] = (bins, lo, hi, n, row[f"s{i}"])
    spark = df.sparkSession
    schema = "feature string, bin int, lo double, hi double, n bigint"
    if not layout:
        return spark.createDataFrame([], schema), layout
    items = []
    for c, (bins, lo, hi, _, _) in layout.items():
        x = to_double(df, c)
        b = F.least(F.floor((x - F.lit(lo)) * F.lit(bins) / F.lit(hi - lo)), F.lit(bins - 1)).cast("int")
        items.append(F.struct(F.lit(c).alias("feature"), F.when(x.isNotNull(), b).alias("bin")))
    counts = (df.select(F.inline(F.array(*items))).where(F.col("bin").isNotNull())
                .groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = (spark.createDataFrame([(c, v[0], float(v[1]), float(v[2])) for c, v in layout.items()],
                                  "feature string, bins int, glo double, ghi double")
                 .select("feature", "bins", "glo", "ghi",
                         F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin")))
    width = (F.col("ghi") - F.col("glo")) / F.col("bins")
    table = (grid.join(counts, ["feature", "bin"], "left")
                 .select("feature", "bin", (F.col("glo") + F.col("bin") * width).alias("lo"),
                         (F.col("glo") + (F.col("bin") + 1) * width).alias("hi"),
                         F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
    return table, layout


def density_curve(df: DataFrame, layout: dict[str, tuple], points: int = 200) -> DataFrame:
    """Gaussian kernel density per column at ``points`` points from min to max, scaled to counts.

    Bandwidth is Scott's rule, s * n^(-1/5). Rows are first reduced to
    (value, count), then each distinct value adds its kernel to every grid
    point, summed per point: the work is distinct values x points, spread
    over tasks, with partial sums combined before the shuffle.
    """
    spark = df.sparkSession
    schema = "feature string, point int, t double, curve double"
    params = []
    for c, (bins, lo, hi, n, std) in layout.items():
        if n < 2 or not std:
            continue
        bw = std * n ** (-0.2)
        width = (hi - lo) / bins
        params.append((c, float(lo), float(hi), int(n), float(bw), float(width)))
    if not params:
        return spark.createDataFrame([], schema)
    names = [p[0] for p in params]
    long = unpivot(df.select(*[to_double(df, c).alias(c) for c in names]), [], names, "feature", "x")
    values = long.where(F.col("x").isNotNull()).groupBy("feature", "x").agg(F.count(F.lit(1)).alias("k"))
    p = spark.createDataFrame(params, "feature string, lo double, hi double, n long, bw double, width double")
    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    with_grid = (values.join(F.broadcast(p), "feature")
                       .select("feature", "x", "k", "n", "bw", "width", "lo", "hi",
                               F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
                       .withColumn("t", F.col("lo") + F.col("point") * step))
    z = (F.col("t") - F.col("x")) / F.col("bw")
    contrib = F.col("k") * F.exp(-0.5 * z * z)
    sums = with_grid.groupBy("feature", "point").agg(
        F.sum(contrib).alias("s"), F.first("t").alias("t"), F.first("n").alias("n"),
        F.first("bw").alias("bw"), F.first("width").alias("width"))
    density = F.col("s") / (F.col("n") * F.col("bw") * F.lit(math.sqrt(2 * math.pi)))
    return sums.select("feature", "point", "t", (density * F.col("n") * F.col("width")).alias("curve"))


def _pair_sums(values: DataFrame, width: int) -> list[tuple]:
    """Per pair of columns i <= j: rows where both are present, and the sums of a, b, aa, bb and ab over them.

    Every batch is multiplied with itself and with the table of its present
    values. Each task takes a column from the median of its first values, and
    returns its sums with those medians; here they are brought to one median
    for all tasks. ``values`` has one column, from ``numbers``.
    """

    def sums(batches):
        total, start = np.zeros((4, width, width)), np.full(width, np.nan)
        for batch in batches:
            x = matrix(batch.column(0), width)
            there = ~np.isnan(x)
            for c in np.flatnonzero(np.isnan(start) & there.any(0)):
                start[c] = np.median(x[there[:, c], c])
            x, there = np.where(there, x - start, 0.0), there.astype(float)
            total += there.T @ there, x.T @ there, (x * x).T @ there, x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([start.tobytes()]), pa.array([total.tobytes()])], ["start", "sums"])

    tasks = [(np.frombuffer(t["start"]), np.frombuffer(t["sums"]).reshape(4, width, width)) for t in values.mapInArrow(sums, "start binary, sums binary").collect()]
    common = np.array([np.median(seen) if len(seen) else 0.0 for seen in (np.array([t[c] for t, _ in tasks if t[c] == t[c]]) for c in range(width))])
    total = np.zeros((4, width, width))
    for start, (n, one, square, both) in tasks:
        away = np.where(np.isnan(start), 0.0, start - common)
        a, b = away[:, None], away[None]
        total += n, one + n * a, square + 2 * a * one + n * a * a, both + a * one.T + b * one + n * a * b
    n, one, square, both = total
    i, j = np.triu_indices(width)
    return list(zip(*(v.tolist() for v in (i, j, n[i, j], one[i, j], one[j, i], square[i, j], square[j, i], both[i, j]))))


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns, pairwise complete.

    n counts rows where both are present (NaN is not); corr is null when either
    column is constant there or n < 2. Values are taken from a median of the
    column: large values keep their precision, also beside a rare code far
    from all others. The rows are read once.
    """
    cols = list(cols) if cols is not None else [f.name for f in df.schema.fields if _numeric(f.dataType)]
    sums = _pair_sums(df.select(numbers([to_double(df, c) for c in cols]).alias("x")), len(cols))
    found = df.sparkSession.createDataFrame(sums, "i long, j long, n double, a double, b double, aa double, bb double, ab double")

    rows = F.nullif("n", F.lit(0.0))

    def spread(one: str, square: str) -> Column:  # null for a constant, whose spread is nothing but rounding
        around = F.col(square) - F.col(one) * F.col(one) / rows
        return F.when(around > 1e-12 * F.col(square), F.sqrt(around))

    r = (F.col("ab") - F.col("a") * F.col("b") / rows) / spread("a", "aa") / spread("b", "bb")
    r = F.when(F.col("i") == F.col("j"), 1.0).when(r > 1, 1.0).when(r < -1, -1.0).otherwise(r)
    corr = F.when((F.col("n") > 1) & spread("a", "aa").isNotNull() & spread("b", "bb").isNotNull(), r)
    names = F.array(*[F.lit(c) for c in cols])
    both = F.array_distinct(F.array(F.struct(F.col("i").alias("a"), F.col("j").alias("b")), F.struct(F.col("j").alias("a"), F.col("i").alias("b"))))
    return found.select(F.col("n").cast("long").alias("n"), corr.alias("corr"), F.inline(both)).select(
        F.get(names, F.col("a")).alias("feature_a"), F.get(names, F.col("b")).alias("feature_b"), "n", "corr")


def level_pairs(df: DataFrame, traits: Sequence[str]) -> DataFrame:
    """Rows ``o`` per two traits and their levels, where both are present: a count for every batch of rows, to be added up."""
    traits = list(traits)

    def count(batches):
        for batch in batches:
            found, levels, codes = [], [], []
            for column in batch.columns:
                coded = column.dictionary_encode()
                levels.append(coded.dictionary)
                codes.append(coded.indices.fill_null(-1).to_numpy().astype(np.int64))
            for i, j in itertools.combinations(range(len(traits)), 2):
                width, both = len(levels[j]), (codes[i] >= 0) & (codes[j] >= 0)
                cell = codes[i][both] * width + codes[j][both]
                if len(levels[i]) * width <= batch.num_rows:
                    n = np.bincount(cell)
                    cell = np.flatnonzero(n)
                    n = n[cell]
                else:
                    cell, n = np.unique(cell, return_counts=True)
                if len(cell):
                    found.append([pa.array([traits[i]] * len(cell)), pa.array([traits[j]] * len(cell)),
                                  levels[i].take(pa.array(cell // width)), levels[j].take(pa.array(cell % width)), pa.array(n.astype(np.int64))])
            if found:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(each) for each in zip(*found)], ["trait_a", "trait_b", "level_a", "level_b", "o"])

    texts = df.select(*[F.col(t).cast("string").alias(f"t{i}") for i, t in enumerate(traits)])
    return texts.mapInArrow(count, "trait_a string, trait_b string, level_a string, level_b string, o long")


def trait_association(df: DataFrame, traits: Sequence[str]) -> DataFrame:
    """Chi-squared, degrees of freedom and Cramer's V of every two traits, on rows where both are present.

    Rows are counted per pair of traits and pair of levels; everything else
    is arithmetic on those counts. Combinations of levels that never occur
    add their expected rows. A pair without rows has null figures.
    """
    names = [(a, b) for i, a in enumerate(traits) for b in traits[i + 1:]]
    cells = level_pairs(df, traits).groupBy("trait_a", "trait_b", "level_a", "level_b").agg(F.sum("o").alias("o"))
    pair = ("trait_a", "trait_b")
    rows = F.sum("o").over(Window.partitionBy(*pair))
    expected = F.sum("o").over(Window.partitionBy(*pair, "level_a")) * F.sum("o").over(Window.partitionBy(*pair, "level_b")) / rows
    cells = cells.withColumn("e", expected)
    sums = cells.groupBy(*pair).agg(
        F.sum("o").alias("n"), F.count_distinct("level_a").alias("r"), F.count_distinct("level_b").alias("c"),
        F.sum((F.col("o") - F.col("e")) ** 2 / F.col("e")).alias("seen"), F.sum("e").alias("e"), F.count(F.lit(1)).alias("cells"))
    full = F.col("cells") == F.col("r") * F.col("c")
    chi2 = F.col("seen") + F.when(full, 0.0).otherwise(F.greatest(F.col("n") - F.col("e"), F.lit(0.0)))
    least = F.least("r", "c") - 1
    found = sums.select(*pair, "n", chi2.alias("chi2"), ((F.col("r") - 1) * (F.col("c") - 1)).alias("dof"),
                        F.sqrt(F.try_divide(chi2, F.col("n") * least)).alias("cramers_v"))
    every = df.sparkSession.createDataFrame(names, "trait_a string, trait_b string")
    return every.join(found, list(pair), "left").withColumn("n", F.coalesce("n", F.lit(0).cast("long")))


def coercion_failures(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per text column, the present raw values that do not read as numbers, with counts."""
    text = [c for c in cols if isinstance(df.schema[c].dataType, StringType)]
    if not text:
        return df.sparkSession.createDataFrame([], "column string, raw string, n bigint")
    items = [F.struct(F.lit(c).alias("column"),
                      F.when(F.col(c).isNotNull() & ~is_readable_number(F.col(c)), F.col(c)).alias("raw"))
             for c in text]
    return (df.select(F.inline(F.array(*items))).where(F.col("raw").isNotNull())
              .groupBy("column", "raw").agg(F.count(F.lit(1)).alias("n")))


def approx_top_levels(df: DataFrame, cols: Sequence[str], k: int = 10, tracked: int = 100_000) -> DataFrame:
    """Most frequent levels per column with estimated counts, nulls left out, in one pass.

    A frequent-items sketch per column tracks at most ``tracked`` levels,
    whatever the number of distinct ones; it is exact while they fit.
    """
    tops = df.agg(*[F.expr(f"approx_top_k(cast(`{c}` as string), {k}, {tracked}) filter (where `{c}` is not null)").alias(f"t{i}")
                    for i, c in enumerate(cols)])
    items = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"t{i}").alias("top")) for i, c in enumerate(cols)])
    long = tops.select(F.inline(items)).select("column", F.inline("top")).toDF("column", "level", "est_count")
    w = Window.partitionBy("column").orderBy(F.col("est_count").desc(), F.col("level").asc())
    return long.withColumn("rank", F.row_number().over(w)).select("column", "level", "est_count", "rank")


__all__ = [
    "approx_top_levels",
    "auto_bins",
    "coercion_failures",
    "column_profile",
    "correlation_matrix",
    "density_bins",
    "density_curve",
    "describe",
    "distinct_values",
    "flag_counts",
    "flag_stats",
    "group_means",
    "histogram",
    "min_max_mean",
    "missing_values",
    "ranked_counts",
    "text_columns",
    "trait_association",
    "value_counts",
]
