"""Numbers written as text, such as the published GDP table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardlake.functions.text import strip_ws

# A plain or exponent decimal: 12, -3.5, .5, 2.809015E+10.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def parse_decimal_text(col: Column) -> Column:
    """Double from decimal text; null for '..', 'n/a', '', NaN or other text."""
    text = strip_ws(col)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_int_text(col: Column) -> Column:
    """Integer from integer text, surrounding white space ignored."""
    text = strip_ws(col)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
