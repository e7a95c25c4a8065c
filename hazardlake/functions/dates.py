"""Strict day/month/year date parsing.

``try_to_date`` alone accepts three-digit days; the pattern check first makes
sure the text is one or two digits of day and month and four of year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardlake.functions.text import strip_ws


def is_blank(col: Column) -> Column:
    """Null, empty or only white space."""
    return col.isNull() | (strip_ws(col) == "")


def parse_dmy(col: Column, sep: str = "/", trim: bool = False) -> Column:
    """The date a day/month/year text writes, or null if it writes none.

    ``sep`` is ``'/'`` for notification dates and ``'-'`` for sampling dates.
    With ``trim`` the text may carry surrounding white space.
    """
    text = strip_ws(col) if trim else col
    pattern = rf"^[0-9]{{1,2}}{sep}[0-9]{{1,2}}{sep}[0-9]{{4}}$"
    return F.when(text.rlike(pattern), F.try_to_date(text, f"d{sep}M{sep}yyyy"))


def strict_dmy_valid(col: Column, sep: str = "/") -> Column:
    """True when the text is exactly a valid day/month/year date."""
    return parse_dmy(col, sep).isNotNull()


def staged_date(col: Column, sep: str = "/") -> tuple[Column, Column]:
    """Staged date text to ``(date, refused)``.

    Blank or null text gives a null date and is not refused; any other text
    must be a strict day/month/year date, else the row is refused.
    """
    parsed = parse_dmy(col, sep)
    blank = is_blank(col)
    return F.when(blank, F.lit(None).cast("date")).otherwise(parsed), (~blank) & parsed.isNull()
