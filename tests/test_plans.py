"""Physical plans stay inside the JVM, build no Cartesian products, and
read only the columns they use."""

import contextlib
import io

import pytest

from hazardlake import jobs

QUERIES = [
    "build_fact_table", "country_totals", "hazard_totals", "yearly_median", "most_common_hazard",
    "country_box_stats", "notifications_vs_gdp", "country_profile", "gdp_notification_density",
    "listing_references", "references_to_fetch", "parse_documents", "document_hazards",
    "latest_staged_notifications", "invalid_staging_dates", "check_target_integrity",
]


def plan_text(df):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_python_or_cartesian(spark, small, name):
    if name == "build_fact_table":
        df = jobs._facts(spark, small)
    else:
        df = getattr(jobs, name)(spark, small)
    text = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plan contains {bad}"


def test_scan_reads_only_used_columns(spark, small):
    text = plan_text(jobs.high_water_mark(spark, small))
    assert "ReadSchema: struct<notification_date:date>" in text, text


def test_written_facts_prune_years(spark, small, tmp_path):
    from hazardlake.operators import facts as FT
    from hazardlake.operators import reports as R

    path = str(tmp_path / "facts")
    FT.write_fact_table(jobs._facts(spark, small), path)
    filtered = R.filter_facts(FT.read_fact_table(spark, path), R.FactFilter(lo=2015, hi=2020))
    text = plan_text(R.country_totals(filtered))
    assert "PartitionFilters: [isnotnull(year" in text and "(year" in text, text


def test_facts_shuffle_each_table_once(spark, small):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(jobs._facts(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert text.count("Arguments: hashpartitioning") == 3, text
