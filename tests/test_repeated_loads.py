"""Loads that are repeated, cleared or started afresh, and odd documents.
All documents here are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from hazardlake.functions.text import decode_entities
from hazardlake.operators import facts
from hazardlake.plans import load
from hazardlake.session import build_session
from hazardlake.sources.listing import listing_references
HAZARDS = "<Hazards><row><Substance>a</Substance></row></Hazards><Hazards><row><Substance>b</Substance></row></Hazards>"


def docs(spark, *rows):
    stamp = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(r, x, stamp) for r, x in rows], "reference string, xml string, fetched_at timestamp_ntz")


def test_character_references_are_decoded_once(spark):
    cases = {"&#61;&#x2F;&eacute;": "=/é", "&#38;amp;": "&amp;", "&amp;lt;": "&lt;", "a & b &x; &": "a & b &x; &", "": "", "&#0;": "&#0;"}
    rows = spark.createDataFrame([(c,) for c in cases], "t string").select("t", decode_entities(F.col("t")).alias("d"))
    assert {r.t: r.d for r in rows.collect()} == cases
    page = "<a href='x?NOTIF_REFERENCE&#61;B2'>1</a><a data-href='x?NOTIF_REFERENCE=C3'>2</a>"
    pages = spark.createDataFrame([(1, page)], "start_row long, html string")
    assert [r.reference for r in listing_references(pages).collect()] == ["B2"]


def test_facts_without_notifications_keep_their_types(spark, small, tmp_path):
    from hazardlake import jobs

    path = str(tmp_path / "facts")
    facts.write_fact_table(jobs._facts(spark, small).limit(0), path)
    assert dict(facts.read_fact_table(spark, path).dtypes)["year"] == "int"


def test_a_session_keeps_the_clusters_shuffle_setting(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert build_session(None).conf.get("spark.sql.shuffle.partitions") == before
