"""Report filters and views against a plain-Python reading of the facts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazardlake import jobs
from hazardlake.operators import indicators as I
from hazardlake.operators import reports as R
from hazardlake.plans import dashboard as DB
from hazardlake.sources.tables import read_table


@pytest.fixture(scope="module")
def fact_rows(spark, small):
    facts = jobs._facts(spark, small).persist()
    return facts, [r.asDict() for r in facts.collect()]


@pytest.mark.parametrize(
    "flt",
    [
        R.FactFilter(role="origin", lo=2005, hi=2015),
        R.FactFilter(role="reporter", include_start=True, lo=2010, hi=2012),
        R.FactFilter(notification_category="alert", lo=1990, hi=2030),
        R.FactFilter(hazard_category="pathogenic micro-organisms", lo=1990, hi=2030),
    ],
)
def test_filters_match_brute_force(spark, fact_rows, flt):
    facts, rows = fact_rows
    source = R.ROLES[flt.role]
    expected = Counter()
    for r in rows:
        country = r[source] if source else r["country"]
        y = r["year"]
        if y is None or not ((y >= flt.lo) if flt.include_start else (y > flt.lo)) or y > flt.hi:
            continue
        if flt.notification_category != "All" and r["notification_category"] != flt.notification_category:
            continue
        if flt.hazard_category != "All" and r["hazard_category"] != flt.hazard_category:
            continue
        if country is not None:
            expected[country] += 1
    got = {r["country"]: r["num_instances"] for r in R.country_totals(R.filter_facts(facts, flt)).collect()}
    assert got == dict(expected)


def test_dashboard_update_holds_every_view(spark, small):
    out = jobs.dashboard_update(spark, small)
    views = {r["view"] for r in out.select("view").distinct().collect()}
    assert views == {"map", "hazard_bar", "country_bar", "yearly_line", "yearly_median", "box", "product_hazard"}
    totals = {r["country"]: r["num_instances"] for r in jobs.country_totals(spark, small).collect()}
    mapped = {r["label"]: r["value"] for r in out.where("view = 'map'").collect()}
    assert mapped == {k: float(v) for k, v in totals.items()}


def test_gdp_dashboard_update(spark, small):
    out = jobs.gdp_dashboard_update(spark, small)
    dens = out.where("view = 'smoking_density'").collect()
    assert len(dens) == 30
    width = jobs.gdp_smoking_density(spark, small).first()
    area = sum(r["value"] for r in dens) * (width["bin_end"] - width["bin_start"])
    assert area == pytest.approx(1.0, rel=1e-9)


def test_approximate_counts_within_five_percent(spark, small, odd):
    for folder in (small, odd):
        exact = {(r["country"], r["value"], r["year"]): r["num_instances"] for r in jobs.notifications_vs_gdp(spark, folder).collect()}
        approx = {(r["country"], r["value"], r["year"]): r["approx_instances"] for r in jobs.approx_notifications_vs_gdp(spark, folder).collect()}
        assert set(exact) == set(approx)
        for key, n in exact.items():
            assert abs(approx[key] - n) <= 0.05 * n


def test_histogram_edges(spark):
    same = spark.createDataFrame([(5.0, 2), (5.0, 3)], "value double, num_instances bigint").withColumn("year", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(2000))
    rows = I.histogram(same, "value", "num_instances").collect()
    assert [(r["bin"], r["bin_start"], r["bin_end"], r["density"]) for r in rows] == [(0, 5.0, 6.0, 5.0)]
    empty = same.where("value > 100")
    assert I.histogram(empty, "value", "num_instances").count() == 0
    spread = spark.createDataFrame([(0.0, 1), (30.0, 1), (29.999, 1), (1.0, 4)], "value double, num_instances bigint")
    got = {r["bin"]: r["density"] for r in I.histogram(spread, "value", "num_instances").collect()}
    assert len(got) == 30 and got[29] == 2.0 and got[1] == 4.0 and got[0] == 1.0


def test_views_of_dashboard_share_filters(spark, small):
    facts = jobs._facts(spark, small)
    views = DB.dashboard_views(facts, R.FactFilter(lo=2000, hi=2020), country="Norvalia")
    line = {r["year"]: r["num_instances"] for r in views["yearly_line"].collect()}
    assert all(2000 < y <= 2020 for y in line)
    assert read_table(spark, small, "notifications").count() > 0


def test_sketch_path_for_large_groups(spark, small):
    # With no exact path every group is sketched; large groups stay within 5%.
    from hazardlake.sources.tables import read_table

    n = read_table(spark, small, "notifications")
    g = read_table(spark, small, "gdp")
    exact = {(r["country"], r["value"], r["year"]): r["num_instances"] for r in I.notifications_vs_gdp(n, g).collect()}
    sketched = {(r["country"], r["value"], r["year"]): r["approx_instances"] for r in I.approx_notifications_vs_gdp(n, g).collect()}
    assert set(exact) == set(sketched)
    assert sum(sketched.values()) == pytest.approx(sum(exact.values()), rel=0.05)


def test_repeated_references_counted_once(spark, small):
    from hazardlake.sources.tables import read_table

    n = read_table(spark, small, "notifications")
    g = read_table(spark, small, "gdp")
    once = {tuple(r[:3]): r[3] for r in I.notifications_vs_gdp(n, g).collect()}
    twice = {tuple(r[:3]): r[3] for r in I.notifications_vs_gdp(n.unionByName(n), g, unique_references=False).collect()}
    assert once == twice


def test_lenient_names_match_case_and_trailing_spaces(spark, small):
    from hazardlake.sources.tables import read_table

    tob = read_table(spark, small, "tobacco_indicators")
    gdp = read_table(spark, small, "gdp")
    gdp_rows = [r.asDict() for r in I.gdp_values(gdp).collect()]
    key = lambda name: name.rstrip(" ").lower()
    sums = {}
    for t in tob.where(F.col("indicator") == "Percentage of youth who currently smoke cigarettes").collect():
        if t["country"] is None or t["year"] is None:
            continue
        pairs = {(g["country"], g["value"]) for g in gdp_rows if g["country"] is not None and g["year"] == t["year"] and key(g["country"]) == key(t["country"])}
        for country, value in pairs:
            acc = sums.setdefault((t["year"], country, value), [0.0, 0])
            if t["data_value"] is not None:
                acc[0] += t["data_value"]
                acc[1] += 1
    expected = {k: (v[0] / v[1] if v[1] else None) for k, v in sums.items()}
    got = {(r["year"], r["country"], r["value"]): r["perc_smoke"] for r in I.smoking_vs_gdp(tob, gdp, lenient_names=True).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert (got[k] is None and v is None) or got[k] == pytest.approx(v, rel=1e-12)
    exact = I.smoking_vs_gdp(tob, gdp).count()
    assert len(got) > exact, "the tables spell some countries differently"
