"""Merge semantics against a plain-Python reading of the same rules."""

import datetime as dt
import re
from collections import Counter

import pytest

from hazardlake.operators import merge as M
from hazardlake.sources.tables import read_table


def strict_date(text, sep):
    """(date or None, refused) for a staged date text."""
    if text is None or text.strip() == "":
        return None, False
    if not re.fullmatch(rf"[0-9]{{1,2}}{sep}[0-9]{{1,2}}{sep}[0-9]{{4}}", text):
        return None, True
    d, m, y = (int(p) for p in text.split(sep))
    try:
        return dt.date(y, m, d), False
    except ValueError:
        return None, True


def brute_merge(folder, spark):
    rows = lambda name: [r.asDict() for r in read_table(spark, folder, name).collect()]
    target_n, target_c, target_h = rows("notifications"), rows("countries"), rows("hazards")
    stg_n, stg_c, stg_h = rows("stg_notifications"), rows("stg_hazards") and rows("stg_countries"), rows("stg_hazards")
    latest = {}
    for r in stg_n:
        if len(r["reference"].rstrip(" ")) <= 1:
            continue
        nd, bad1 = strict_date(r["notification_date"], "/")
        lu, bad2 = strict_date(r["last_update"], "/")
        if bad1 or bad2:
            continue
        key = (lu or dt.date.min, r["batch_id"], r["subject"])
        best = latest.get(r["reference"])
        if best is None or key > best[0]:
            latest[r["reference"]] = (key, r)
    staged_refs = set(latest)
    parents = {r["reference"] for r in target_n} | staged_refs
    merged_n = [r["reference"] for r in target_n if r["reference"] not in staged_refs] + sorted(staged_refs)

    def replace(target, staged, cols, sep_col=None):
        refs = {s["reference"] for s in staged}
        kept = [t for t in target if t["reference"] not in refs]
        typed = []
        for s in staged:
            s = dict(s)
            if sep_col:
                s[sep_col], bad = strict_date(s[sep_col], "-")
                if bad:
                    continue
            typed.append(s)
        newest = {}
        for s in typed:
            newest[s["reference"]] = max(newest.get(s["reference"], s["batch_id"]), s["batch_id"])
        fresh = {
            tuple(s[c] for c in cols)
            for s in typed
            if s["batch_id"] == newest[s["reference"]] and s["reference"] in parents
        }
        return kept, fresh

    c_kept, c_fresh = replace(target_c, stg_c, ["reference", "country", "role"])
    h_kept, h_fresh = replace(
        target_h, stg_h, ["reference", "substance_hazard", "category", "analytical_result", "units", "sampling_date"], "sampling_date"
    )
    return merged_n, (c_kept, c_fresh), (h_kept, h_fresh)


def check_children(result, kept, fresh, cols):
    got = [r.asDict() for r in result.collect()]
    ids = [r["id"] for r in got]
    assert len(ids) == len(set(ids)), "child ids must be unique"
    kept_ids = Counter(k["id"] for k in kept)
    old = [r for r in got if r["id"] in kept_ids]
    new = [r for r in got if r["id"] not in kept_ids]
    assert Counter(tuple(r[c] for c in ["id", *cols]) for r in old) == Counter(
        tuple(k[c] for c in ["id", *cols]) for k in kept
    )
    assert Counter(tuple(r[c] for c in cols) for r in new) == Counter(fresh)


def test_latest_version_rules(spark):
    # Made-up staged versions of two references.
    cols = "reference string, subject string, notification_date string, last_update string, notification_type string, notification_category string, notification_source string, notification_status string, action_taken string, notification_from string, distribution_status string, product string, product_category string, risk_decision string, batch_id bigint"
    blank = [""] * 10
    rows = [
        ("R1", "old", "01/02/2020", "03/02/2020", *blank, 1),
        ("R1", "new", "01/02/2020", "4/2/2020", *blank, 1),
        ("R1", "undated", "01/02/2020", "", *blank, 9),
        ("R2", "a", "01/02/2020", "03/02/2020", *blank, 1),
        ("R2", "b", "01/02/2020", "03/02/2020", *blank, 2),
        ("R3", "bad", "31/02/2019", "03/02/2020", *blank, 1),
        ("X", "short", "", "", *blank, 1),
        ("R4 ", "spaces", " ", "003/02/2020", *blank, 1),
    ]
    latest = {r["reference"]: r for r in M.latest_staged_notifications(spark.createDataFrame(rows, cols)).collect()}
    assert set(latest) == {"R1", "R2"}
    assert latest["R1"]["subject"] == "new" and latest["R1"]["last_update"] == dt.date(2020, 2, 4)
    assert latest["R2"]["subject"] == "b"


def test_integrity_violations(spark):
    # Made-up target rows breaking each key rule once.
    n = spark.createDataFrame([("A1",), ("A1",), ("X",), ("B2",)], "reference string")
    h = spark.createDataFrame([(1, "A1"), (1, "B2"), (2, "ZZ")], "id bigint, reference string")
    c = spark.createDataFrame([(5, "A1", 0), (6, "B2", 7), (7, "QQ", 1)], "id bigint, reference string, role int")
    got = {tuple(r) for r in M.check_target_integrity(n, h, c).collect()}
    assert got == {
        ("notifications", "duplicate_reference", "A1"),
        ("notifications", "short_reference", "X"),
        ("hazards", "duplicate_id", "1"),
        ("hazards", "orphan", "ZZ"),
        ("countries", "orphan", "QQ"),
        ("countries", "bad_role", "B2"),
    }


def test_integrity_of_repeated_and_null_keys(spark):
    # Made-up target rows: keys on many rows, and null ones in every table.
    n = spark.createDataFrame([(None,), ("A1",)], "reference string")
    h = spark.createDataFrame([(1, None), (1, "ZZ"), (1, "ZZ"), (None, "A1"), (None, "A1")], "id bigint, reference string")
    c = spark.createDataFrame([(1, None, None), (2, "ZZ", 3), (3, "ZZ", 4)], "id bigint, reference string, role int")
    assert Counter(tuple(r) for r in M.check_target_integrity(n, h, c).collect()) == Counter([
        ("hazards", "duplicate_id", "1"),
        ("hazards", "duplicate_id", None),
        ("hazards", "orphan", None),
        ("hazards", "orphan", "ZZ"),
        ("countries", "orphan", None),
        ("countries", "orphan", "ZZ"),
        ("countries", "bad_role", None),
        ("countries", "bad_role", "ZZ"),
    ])


def test_integrity_check_takes_more_tasks_for_more_rows(spark, monkeypatch, capsys):
    from pyspark.sql import functions as F

    monkeypatch.setattr(M, "IDS_PER_TASK", 100)
    n = spark.range(500).select(F.col("id").cast("string").alias("reference"))
    h = spark.range(1000).select("id", F.lit("10").alias("reference"))
    c = spark.range(1501).select("id", F.lit("10").alias("reference"), F.lit(0).alias("role"))
    found = M.check_target_integrity(n, h, c)
    found.explain()
    plan = capsys.readouterr().out
    assert re.findall(r"hashpartitioning\(id#\d+L?, (\d+)\)", plan) == ["10", "16"], plan
    assert "Join" not in plan, plan
    assert {r["value"] for r in found.collect()} == {str(i) for i in range(10)}


def test_clashing_ids_are_rehashed(spark):
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([("A1", "x", 0), ("A1", None, 1), ("B2", "y", 2)], "reference string, country string, role int")
    first = rows.select(F.xxhash64(F.to_json(F.struct(*rows.columns)), F.lit(0)).alias("id"))
    # Every first-round id is already taken, so each row must be re-hashed.
    taken = first.unionByName(spark.createDataFrame([(123,)], "id bigint"))
    out = M._new_ids(rows, M.ids_of(taken)).collect()
    ids = [r["id"] for r in out]
    assert len(set(ids)) == 3
    assert not set(ids) & {r["id"] for r in taken.collect()}
    assert Counter((r["reference"], r["country"], r["role"]) for r in out) == Counter(tuple(r) for r in rows.collect())
