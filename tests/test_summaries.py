"""Reports from yearly summaries, against plain sets and sorted values."""

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from hazardlake import jobs
from hazardlake.operators import summaries as SM
from hazardlake.operators.surveillance import read_levels


def year_of(reference):
    start = reference[:4]
    return int(start) if start.isdigit() else -1


def rank_gap(values, found, share):
    """How far the value found is from the wanted rank, as a share of all."""
    low, high = bisect.bisect_left(values, found), bisect.bisect_right(values, found)
    wanted = share * len(values)
    return max(0, low - wanted, wanted - high) / len(values)


def test_level_trends(spark, small, odd):
    for folder in (small, odd):
        levels = defaultdict(list)
        for r in read_levels(spark.read.parquet(f"{folder}/hazards.parquet")).where("value is not null").collect():
            if year_of(r.reference) > 0:
                levels[r.substance, r.unit, year_of(r.reference)].append(float(r.value))
        rows = jobs.level_trends(spark, folder).collect()
        assert {(r.substance, r.unit, r.to_year) for r in rows} == set(levels) and len(rows) == len(levels)
        for r in rows:
            assert r.from_year == r.to_year - 4
            values = sorted(v for y in range(r.from_year, r.to_year + 1) for v in levels.get((r.substance, r.unit, y), []))
            assert r.measured == len(values)
            assert rank_gap(values, r["median"], 0.5) <= max(0.01, 1 / len(values))
            assert rank_gap(values, r.p95, 0.95) <= max(0.01, 1 / len(values))


def test_quantiles_of_many_values_stay_within_their_bound(spark):
    # One substance with all rows, so that its summaries cannot keep every value.
    rows = spark.range(60_000).select(
        F.format_string("%d.%05d", 2000 + F.col("id") % 3, "id").alias("reference"),
        F.lit("lead").alias("substance_hazard"), F.lit("mg/l").alias("units"),
        (F.col("id") * 7919 % 60_000).cast("string").alias("analytical_result"),
    )
    last = SM.level_trends(SM.yearly_levels(rows)).orderBy("to_year").collect()[-1]
    assert (last.measured, last.to_year) == (60_000, 2002)
    assert abs(last["median"] / 1000 / 60_000 - 0.5) < 0.01 and abs(last.p95 / 1000 / 60_000 - 0.95) < 0.01


def plain_places(rows, lo, hi):
    made, sold = defaultdict(set), defaultdict(set)
    for r in rows:
        if r.country is not None and lo <= year_of(r.reference) <= hi:
            made[r.country], sold[r.country]
            (made if r.role == 0 else sold)[r.country].add(r.reference)
    return {c: (len(made[c]), len(made[c] & sold[c]), len(made[c] - sold[c]), len(sold[c] - made[c])) for c in made}


def test_home_and_abroad(spark, small, odd):
    for folder in (small, odd):
        rows = spark.read.parquet(f"{folder}/countries.parquet").collect()
        for lo, hi in ((None, None), (2005, 2012), (1, 2)):
            found = jobs.home_and_abroad(spark, folder, lo, hi).collect()
            want = plain_places(rows, -1 if lo is None else lo, 9999 if hi is None else hi)
            assert {r.country: r[1:] for r in found} == want and len(found) == len(want)


def test_shared_notifications_of_large_sets(spark):
    # Made here: 0 to 80,000; sold here: 60,000 to 200,000.
    rows = spark.range(200_000).select(F.format_string("%d.%06d", 2000 + F.col("id") % 4, "id").alias("reference"), "id")
    made = rows.where("id < 80000").select("reference", F.lit("A").alias("country"), F.lit(0).alias("role"))
    sold = rows.where("id >= 60000").select("reference", F.lit("A").alias("country"), F.lit(1).alias("role"))
    (found,) = SM.home_and_abroad(SM.yearly_roles(made.union(sold))).collect()
    for value, want in zip(found[1:], (80_000, 20_000, 60_000, 120_000)):
        assert abs(value - want) < 0.03 * 200_000
