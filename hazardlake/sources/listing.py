"""Extraction from fetched notification listing pages.

Each page row is handled on its own with array functions, so extraction is
a narrow map over pages: no shuffle, and per-page work is bounded by the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.dates import parse_dmy
from hazardlake.functions.text import decode_entities, strip_ws

# An href attribute and its quoted value, double or single quotes (group 1,
# quotes included).
HREF_PATTERN = r"""(?i)\shref\s*=\s*("[^"]*"|'[^']*')"""
# A text node: what lies between a '>' and the next '<'.
TEXT_NODE_PATTERN = r">([^<]*)<"
REFERENCE_MARKER = "REFERENCE="


def reference_links(html: Column) -> Column:
    """Array of the decoded href values that carry a reference, in page order."""
    quoted = F.regexp_extract_all(html, F.lit(HREF_PATTERN), 1)
    decoded = F.transform(
        quoted, lambda q: decode_entities(F.substring(q, F.lit(2), F.length(q) - 2))
    )
    return F.filter(decoded, lambda h: F.instr(h, REFERENCE_MARKER) > 0)


def references_of(links: Column) -> Column:
    """Everything after the first marker in each link."""
    return F.transform(
        links,
        lambda h: F.substring(h, F.instr(h, REFERENCE_MARKER) + len(REFERENCE_MARKER), 1 << 30),
    )


def page_dates(html: Column) -> Column:
    """Array of the dates that text nodes wholly write, in page order."""
    nodes = F.regexp_extract_all(html, F.lit(TEXT_NODE_PATTERN), 1)
    # Only nodes with two slashes can be dates; the rest skip the parse.
    candidates = F.filter(nodes, lambda t: F.length(t) - F.length(F.replace(t, F.lit("/"), F.lit(""))) == 2)
    parsed = F.transform(candidates, lambda t: parse_dmy(t, "/", trim=True))
    return F.filter(parsed, lambda d: d.isNotNull())


def listing_references(pages: DataFrame) -> DataFrame:
    """One row per reference link of each page: ``start_row, pos, reference``.

    ``pos`` is the 1-based place of the link among the page's reference
    links; repeated references are kept.
    """
    refs = pages.select("start_row", references_of(reference_links(F.col("html"))).alias("refs"))
    return refs.select(
        "start_row",
        F.posexplode("refs").alias("pos", "reference"),
    ).select("start_row", (F.col("pos") + 1).cast("int").alias("pos"), "reference")


def listing_dates(pages: DataFrame) -> DataFrame:
    """One row per listed date of each page: ``start_row, listed_on``."""
    return pages.select("start_row", F.explode(page_dates(F.col("html"))).alias("listed_on"))


def marker_of(dates: Column) -> Column:
    """The third-latest date counting repeats; the earliest for fewer than
    three; null for none."""
    desc = F.sort_array(dates, asc=False)
    return F.when(
        F.size(dates) > 0, F.coalesce(F.try_element_at(desc, F.lit(3)), F.array_min(dates))
    )


def strip_reference(col: Column) -> Column:
    return strip_ws(col)
