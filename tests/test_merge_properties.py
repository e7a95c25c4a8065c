"""Generated staged and target rows: the merge keeps parent keys unique,
leaves no orphan children, picks the latest version, and is idempotent."""

from collections import Counter

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazardlake.operators import merge as M
from hazardlake.schemas import NOTIFICATION_COLUMNS

REFS = ["R1", "R2", "R3", "X", ""]
DATES = ["1/2/2020", "03/02/2020", "4/2/2020", "", "31/02/2020", "2020-02-05"]
STG_COLS = ", ".join(f"{c} string" for c in NOTIFICATION_COLUMNS) + ", batch_id bigint"

staged_row = st.tuples(
    st.sampled_from(REFS),
    st.sampled_from(["a", "b", "c"]),
    st.sampled_from(DATES),
    st.sampled_from(DATES),
    st.integers(1, 3),
)
country_row = st.tuples(st.sampled_from(REFS + ["R9"]), st.sampled_from(["N", "P", "", None]), st.integers(0, 2), st.integers(1, 3))
target_country = st.tuples(st.sampled_from(["R1", "R4"]), st.sampled_from(["N", "Q"]), st.integers(0, 2))


def parse(text):
    """(date or None, refused) of a staged day/month/year text."""
    if text.strip() == "":
        return None, False
    if not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None, True
    d, m, y = (int(p) for p in text.split("/"))
    try:
        return dt.date(y, m, d), False
    except ValueError:
        return None, True


def expected_latest(staged):
    best = {}
    for ref, subject, nd, lu, batch in staged:
        if len(ref.rstrip(" ")) <= 1:
            continue
        (_, bad1), (lu_d, bad2) = parse(nd), parse(lu)
        if bad1 or bad2:
            continue
        key = (lu_d or dt.date.min, batch, subject)
        if ref not in best or key > best[ref]:
            best[ref] = key
    return {ref: (k[1], k[2]) for ref, k in best.items()}


def as_staged(rows):
    blank = [""] * 10
    return [(r, s, nd, lu, *blank, b) for r, s, nd, lu, b in rows]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    staged=st.lists(staged_row, min_size=1, max_size=8),
    countries=st.lists(country_row, max_size=8),
    targets=st.lists(target_country, max_size=4),
)
def test_merge_properties(spark, staged, countries, targets):
    stg = spark.createDataFrame(as_staged(staged), STG_COLS)
    target_n = spark.createDataFrame([("R1",), ("R4",)], "reference string").select(
        "reference",
        *[
            F.lit(None).cast("date" if c in ("notification_date", "last_update") else "string").alias(c)
            for c in NOTIFICATION_COLUMNS[1:]
        ],
    )
    latest = M.latest_staged_notifications(stg).persist()
    merged = M.upsert_notifications(target_n, latest).persist()
    refs = [r["reference"] for r in merged.collect()]
    assert len(refs) == len(set(refs)), "parent keys stay unique"
    assert set(refs) >= {"R1", "R4"}, "nothing is deleted"
    assert not {"X", ""} & set(refs), "short references are refused"
    # Latest version: greatest last_update (null earliest), then batch, subject.
    got = {r["reference"]: (r["batch_id"], r["subject"]) for r in latest.collect()}
    assert got == expected_latest(staged)
    tc = spark.createDataFrame([(i, *t) for i, t in enumerate(targets)], "id bigint, reference string, country string, role int")
    sc = spark.createDataFrame(countries, "reference string, country string, role int, batch_id bigint")
    parents = merged.select("reference")
    once = M.replace_countries(tc, sc, parents).persist()
    rows = once.collect()
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids)), "child ids stay unique"
    staged_refs = {c[0] for c in countries}
    for r in rows:
        assert r["reference"] in set(refs) or r["reference"] not in staged_refs, "no new orphan"
    twice = M.replace_countries(once, sc, parents).collect()
    strip = lambda rs: Counter((r["reference"], r["country"], r["role"]) for r in rs)
    assert strip(twice) == strip(rows), "replacing again changes nothing but ids"
    latest.unpersist()
    merged.unpersist()
    once.unpersist()
