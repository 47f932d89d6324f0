"""Column expressions shared by the operators."""

from segmentkit.functions.parsing import (
    DECIMAL_TEXT,
    is_readable_number,
    parse_number,
    to_double,
    trim_ws,
)
from segmentkit.functions.stats import unpivot

__all__ = [
    "DECIMAL_TEXT",
    "is_readable_number",
    "parse_number",
    "to_double",
    "trim_ws",
    "unpivot",
]
