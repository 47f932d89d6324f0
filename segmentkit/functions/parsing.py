"""Strict reading of numbers stored as text.

Spark's own cast is too lenient for extract data: it reads ``'NaN'``,
``'Infinity'`` and Java suffixes such as ``'1d'`` as numbers. Here a text
value reads as a number only when, after trimming white space, it is a
plain decimal: optional sign, digits with an optional ``.`` fraction, and an
optional exponent. Everything else (``''``, ``'n/a'``, ``'NaN'``, ``'6,5'``)
is not a number. The checks are regular expressions evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, FractionalType, IntegralType, NumericType, StringType

# Optional sign, digits with optional '.' fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The same between white space, which the cast to a number skips.
PADDED_DECIMAL_TEXT = rf"^\s*{DECIMAL_TEXT[1:-1]}\s*$"

# A score written with '.' or ',' as decimal separator, no sign or exponent.
SCORE_TEXT = r"^([0-9]+([.,][0-9]*)?|[.,][0-9]+)$"


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_readable_number(c: Column) -> Column:
    """True when a text value reads as a plain decimal number (null stays null)."""
    return c.rlike(PADDED_DECIMAL_TEXT)


def parse_number(c: Column) -> Column:
    """Text to double by the strict rule; anything unreadable becomes null."""
    return F.when(is_readable_number(c), c.cast("double"))


def is_numeric_type(dtype: DataType) -> bool:
    return isinstance(dtype, NumericType)


def is_integral_or_decimal(dtype: DataType) -> bool:
    return isinstance(dtype, (IntegralType, DecimalType, FractionalType))


def to_double(df: DataFrame, name: str) -> Column:
    """Column ``name`` as double: numbers cast, text read strictly, NaN as null."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, StringType):
        return parse_number(col)
    if isinstance(dtype, FractionalType) and not isinstance(dtype, DecimalType):
        return F.nanvl(col.cast("double"), F.lit(None).cast("double"))
    if isinstance(dtype, NumericType):
        return col.cast("double")
    return F.lit(None).cast("double")
