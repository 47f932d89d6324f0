"""Statistics expressions that behave on constant and missing data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name_col: str,
            value_col: str, value_type: str | None = None) -> DataFrame:
    """Long form: one row per input row and listed column, as (ids..., name, value).

    Built on ``explode`` of an array of structs so values of different
    columns can be cast to one type first.
    """
    def value(c: str) -> Column:
        return F.col(c).cast(value_type) if value_type else F.col(c)

    pairs = F.array(*[
        F.struct(F.lit(c).alias(name_col), value(c).alias(value_col)) for c in columns
    ])
    return (df.select(*ids, F.explode(pairs).alias("_pair"))
              .select(*ids, F.col(f"_pair.{name_col}").alias(name_col),
                      F.col(f"_pair.{value_col}").alias(value_col)))


def stack_row(aggregated: DataFrame, items: Sequence[tuple], names: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate into rows: one per item tuple of columns/literals.

    Each item gives, in order, a Column per output name. Used to reshape
    wide single-pass aggregates into long reports without another scan.
    """
    rows = F.array(*[
        F.struct(*[c.alias(n) for c, n in zip(item, names)]) for item in items
    ])
    return aggregated.select(F.inline(rows))
