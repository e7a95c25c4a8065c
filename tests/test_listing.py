"""Listing-page extraction and page selection on pages built here."""

import datetime as dt

from hazardlake.operators import listing as L
from hazardlake.sources import listing as SL


def page(rows, extra=""):
    cells = "".join(
        f"<tr><td> {d} </td><td><a href={q}?event=notificationDetail{amp}NOTIF_REFERENCE={r}{q}>{r}</a></td></tr>\n"
        for d, r, q, amp in rows
    )
    return (
        "<html><body><div class=\"nav\"><a href=\"?event=notificationsList&amp;StartRow=1\">previous</a></div>"
        f"<p>Last update: 03/01/2025</p>{extra}<table>{cells}</table></body></html>"
    )


def pages_frame(spark, pages):
    return spark.createDataFrame(
        [(s, h, None) for s, h in pages], "start_row bigint, html string, fetched_at timestamp_ntz"
    )


def test_references_and_dates(spark):
    # Made-up listing pages, including an error page and bad date cells.
    html = page(
        [
            ("31/12/2024", "2024.0001", '"', "&amp;"),
            ("1/2/2024", "2024.0002add", "'", "&"),
            ("31/02/2024", "2024.0001", '"', "&amp;"),
        ],
        extra="<td>12/13/2024</td><td>001/01/2024</td>",
    )
    df = pages_frame(spark, [(1, html), (101, "<html>Error: no list</html>")])
    refs = [tuple(r) for r in SL.listing_references(df).orderBy("start_row", "pos").collect()]
    assert refs == [(1, 1, "2024.0001"), (1, 2, "2024.0002add"), (1, 3, "2024.0001")]
    dates = sorted(r["listed_on"] for r in SL.listing_dates(df).collect())
    assert dates == [dt.date(2024, 2, 1), dt.date(2024, 12, 31)]


def test_markers_and_range(spark):
    # Made-up pages: a stray newer date, late notifications, no dates.
    def dated(*days):
        return page([(d, f"R{i}", '"', "&amp;") for i, d in enumerate(days)])

    pages = [
        (1, dated("05/03/2021", "01/03/2021", "20/02/2021", "10/02/2021")),
        (101, dated("30/01/2021", "20/01/2021", "10/01/2021")),
        (201, dated("15/06/2022", "25/12/2019", "20/12/2019", "10/12/2019")),
        (301, dated("01/12/2019", "30/11/2019", "20/11/2019")),
        (401, dated("01/12/2019")),
        (501, "<html>no dates</html>"),
    ]
    df = pages_frame(spark, pages)
    markers = {r["start_row"]: r["marker"] for r in L.page_markers(df).collect()}
    assert markers == {
        1: dt.date(2021, 2, 20),
        101: dt.date(2021, 1, 10),
        201: dt.date(2019, 12, 20),
        301: dt.date(2019, 11, 20),
        401: dt.date(2019, 12, 1),
    }
    chosen = L.pages_in_range(L.page_markers(df), dt.date(2020, 1, 1), dt.date(2021, 2, 1))
    assert sorted(r["start_row"] for r in chosen.collect()) == [101, 201]
    assert L.pages_in_range(L.page_markers(df), dt.date(2021, 2, 1), dt.date(2020, 1, 1)).count() == 0
    assert sorted(r["start_row"] for r in L.pages_in_range(L.page_markers(df), None, dt.date(2021, 2, 1)).collect()) == [101, 201, 301, 401]
    refs = sorted(r["reference"] for r in L.references_to_fetch(df, dt.date(2020, 1, 1), dt.date(2021, 2, 1)).collect())
    assert refs == ["R0", "R1", "R2", "R3"]
