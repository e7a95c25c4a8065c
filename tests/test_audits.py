"""Audits of loads and merges, and the refresh of the reports."""

import datetime as dt

from hazardlake import jobs
from hazardlake.functions.dates import parse_dmy
from hazardlake.operators import audits
from hazardlake.operators import merge as M
from hazardlake.plans import load, refresh
from hazardlake.sources.tables import read_table


def test_backlog_matches_row_by_row_reading(spark, small):
    listed = {r.reference.upper() for r in jobs.listing_references(spark, small).collect()}
    documents, updates = {}, {}
    for r in jobs.parse_documents(spark, small).collect():
        documents.setdefault(r.reference, []).append(r.accepted)
    shredded = jobs.document_notifications(spark, small)
    for r in shredded.select("reference", parse_dmy(shredded.last_update).alias("day")).collect():
        if r.day:
            updates[r.reference] = max(updates.get(r.reference, r.day), r.day)
    loaded = {r.reference: r.last_update for r in read_table(spark, small, "notifications").collect()}
    expected = {}
    for ref in listed | set(documents):
        if len(ref.rstrip(" ")) <= 1:
            continue
        found, update = documents.get(ref, []), updates.get(ref)
        if ref in loaded:
            stale = update is not None and (loaded[ref] is None or update > loaded[ref])
            state = "outdated" if stale else None
        else:
            state = "not_fetched" if not found else "not_loaded" if any(found) else "rejected"
        if state:
            expected[ref] = (ref in listed, len(found), sum(found), update, state)
    rows = jobs.load_backlog(spark, small).collect()
    assert len(rows) == len(expected)
    assert {r[0]: tuple(r)[1:] for r in rows} == expected
    assert {"not_loaded", "outdated"} <= {e[-1] for e in expected.values()}


def test_nothing_differs_after_the_merge(spark, small, store_root):
    latest = M.latest_staged_notifications(read_table(spark, small, "stg_notifications"))
    target = read_table(spark, small, "notifications")
    assert audits.merge_changes(target, latest).count() > 0
    assert audits.merge_changes(M.upsert_notifications(target, latest), latest).count() == 0
