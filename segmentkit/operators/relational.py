"""Projections, filters, strict casts, the enrichment join and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from segmentkit.functions.parsing import is_readable_number, to_double


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the listed columns in list order; an unknown name fails before any work."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s) {missing}; the table has {df.columns}")
    return df.select(*[F.col(f"`{c}`") for c in cols])


def numeric_columns(df: DataFrame, cols: Sequence[str] | None = None) -> list[str]:
    """Names of integer, decimal and floating point columns, in table order."""
    wanted = set(cols) if cols is not None else None
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and (wanted is None or f.name in wanted)]


def select_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep the numeric-typed columns (of ``cols`` if given); fails when there are none."""
    names = numeric_columns(df, cols)
    if not names:
        raise ValueError("no numeric column found")
    return df.select(*[F.col(f"`{c}`") for c in names])


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Strict casts (ANSI): a value that does not convert fails the job."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Lenient numeric reading: unreadable values become null; absent columns are skipped."""
    return df.withColumns({c: to_double(df, c) for c in cols if c in df.columns})


def strict_numeric(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Read columns as double, failing when any present value is unreadable.

    One aggregation counts the failing rows of every column; the error names
    each failing column with its count. Otherwise returns ``keep`` plus the
    columns as double, nulls kept.
    """
    checks = []
    for c in cols:
        dtype = df.schema[c].dataType
        if isinstance(dtype, StringType):
            bad = F.col(c).isNotNull() & ~F.coalesce(is_readable_number(F.col(c)), F.lit(False))
        elif isinstance(dtype, (DoubleType, FloatType)):
            bad = F.isnan(F.col(c))
        elif isinstance(dtype, NumericType):
            continue
        else:
            bad = F.col(c).isNotNull()
        checks.append(F.count_if(bad).alias(c))
    if checks:
        counts = df.agg(*checks).first().asDict()
        failing = {c: n for c, n in counts.items() if n}
        if failing:
            detail = ", ".join(f"{c}: {n} row(s)" for c, n in failing.items())
            raise ValueError(f"unreadable numeric values: {detail}")
    return df.select(*keep, *[to_double(df, c).alias(c) for c in cols])


def drop_missing(df: DataFrame, col: str) -> DataFrame:
    return df.dropna(subset=[col])


def filter_segment(df: DataFrame, segment_col: str, segment) -> DataFrame:
    return df.where(F.col(segment_col) == F.lit(segment))


def enrich_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join on ``keys``; shared non-key columns come from the left.

    Output: the left columns in order, then the right columns the left lacks.
    Keys compare as stored; when the two sides' key types differ they compare
    as text, and floating point keys are refused (their text is not stable).
    Rows without a match drop, null keys never match, and k by m matching
    rows give k * m rows. Both sides hold one row per customer, so neither is
    broadcast by force; adaptive execution splits skewed keys.
    """
    for k in keys:
        for side in (left, right):
            if isinstance(side.schema[k].dataType, (DoubleType, FloatType)):
                raise TypeError(f"join key {k} is floating point; cast it to an exact type first")
    extra = [c for c in right.columns if c not in left.columns]
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *extra)
    cond = None
    for k in keys:
        lt, rt = left.schema[k].dataType, right.schema[k].dataType
        lcol, rcol = left[k], r[f"_r_{k}"]
        if lt != rt:
            lcol, rcol = lcol.cast("string"), rcol.cast("string")
        term = lcol == rcol
        cond = term if cond is None else cond & term
    joined = left.join(r, on=cond, how="inner")
    return joined.select(*[left[c] for c in left.columns], *[r[c] for c in extra])


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows in a stated order (all columns ascending, nulls first), with ``pos``.

    Spark rows have no inherent order, so the order is explicit; the plan is
    a top-n (``TakeOrderedAndProject``), never a full sort.
    """
    order = [F.col(f"`{c}`").asc_nulls_first() for c in (order_by or df.columns)]
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("pos"), *[F.col(f"`{c}`") for c in df.columns])
