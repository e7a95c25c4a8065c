"""Choosing which listing pages and references a date-range load reads.

The list is ordered newest first by page offset.  A page's marker is its
third-latest listed date, which a stray newer date or a few late
notifications cannot move.  A load for ``(lo, hi]`` reads pages from the
start of the list, skips those whose marker is after ``hi``, and stops after
the first page whose marker is at or before ``lo``.

Everything is computed per page row; the one global quantity, the stopping
offset, is a scalar subquery (a single-row aggregate), not a window over all
pages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.sources.listing import marker_of, page_dates, reference_links, references_of


def page_markers(pages: DataFrame) -> DataFrame:
    """``start_row, marker`` for every page with at least one listed date."""
    return (
        pages.select("start_row", marker_of(page_dates(F.col("html"))).alias("marker"))
        .where(F.col("marker").isNotNull())
    )


def pages_in_range(
    markers: DataFrame, lo: dt.date | None, hi: dt.date, start_row: int = 1
) -> DataFrame:
    """The whole pages a load of ``(lo, hi]`` reads: ``start_row, marker``.

    ``lo=None`` means no lower bound: every page up to ``hi`` qualifies.
    """
    scoped = markers.where(F.col("start_row") >= start_row)
    if lo is None:
        return scoped.where(F.col("marker") <= F.lit(hi))
    if hi <= lo:
        return markers.where(F.lit(False))
    stop = scoped.where(F.col("marker") <= F.lit(lo)).agg(F.min("start_row")).scalar()
    return scoped.where(
        (F.col("marker") <= F.lit(hi)) & (stop.isNull() | (F.col("start_row") <= stop))
    )


def references_to_fetch(
    pages: DataFrame, lo: dt.date | None, hi: dt.date, start_row: int = 1
) -> DataFrame:
    """Distinct upper-cased references listed on the pages a load reads.

    Each page is parsed once into (start_row, marker, references), which is
    checkpointed: the stopping offset and the selection both read that
    small summary instead of the pages.
    """
    summary = (
        pages.select(
            "start_row",
            marker_of(page_dates(F.col("html"))).alias("marker"),
            references_of(reference_links(F.col("html"))).alias("refs"),
        )
        .where(F.col("marker").isNotNull())
        .checkpoint(eager=True)
    )
    chosen = pages_in_range(summary, lo, hi, start_row)
    refs = chosen.select(F.explode("refs").alias("r"))
    return refs.select(F.upper("r").alias("reference")).distinct()


def new_references(to_fetch: DataFrame, notifications: DataFrame) -> DataFrame:
    """References to fetch that are not loaded yet.

    Off by default in loads: it hides updates of loaded notifications.
    """
    loaded = notifications.select("reference")
    return to_fetch.join(loaded, "reference", "left_anti")
