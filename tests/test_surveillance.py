"""Levels of results and forecasts, against plain computations."""

import datetime as dt
import re
from collections import Counter

from hazardlake import jobs
from hazardlake.operators import surveillance as SV

NUMBER = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def plain_levels(rows):
    seen, found = set(), {}
    for r in rows:
        substance, unit = (r.substance_hazard or "").strip().lower(), (r.units or "").strip().lower()
        key = (r.reference, substance, unit, r.analytical_result)
        if not substance or r.analytical_result is None or key in seen:
            continue
        seen.add(key)
        text = re.sub(r"\s", "", r.analytical_result)
        unit, times = {"mg/kg": ("µg/kg", 1000), "ppb": ("µg/kg", 1), "mg/l": ("µg/l", 1000)}.get(unit, (unit, 1))
        measured = re.fullmatch(f"({NUMBER})(?:±{NUMBER})?", text)
        if measured or re.fullmatch(f"<{NUMBER}", text):
            values = found.setdefault((substance, unit), ([], []))
            values[0 if measured else 1].append(float(measured[1]) * times if measured else 0)
    return found


def test_result_levels(spark, small, odd):
    for folder in (small, odd):
        want = plain_levels(spark.read.parquet(f"{folder}/hazards.parquet").collect())
        rows = jobs.result_levels(spark, folder).collect()
        assert {(r.substance, r.unit) for r in rows} == set(want) and len(rows) == len(want)
        for r in rows:
            values, below = want[r.substance, r.unit]
            assert (r.measured, r.below_limit) == (len(values), len(below))
            assert r.greatest == max(values, default=None)
            for found, low, high in ((r["median"], 0.49, 0.49), (r.p95, 0.94, 0.04)):
                if values:
                    assert found in values
                    assert sum(v <= found for v in values) >= low * len(values)
                    assert sum(v >= found for v in values) >= high * len(values)
                else:
                    assert found is None


def test_result_texts(spark):
    texts = ["12.5", " 1.20 ± 0.12 ", "<0.01", "2e3", "< 5", "-3", "5 mg", "1±", ".5", "", "absent", None]
    hazards = spark.createDataFrame(
        [(1, f"r{i}", " Lead ", None, t, "MG/KG", None) for i, t in enumerate(texts)],
        "id long, reference string, substance_hazard string, category string, analytical_result string, units string, sampling_date date")
    (row,) = SV.result_levels(hazards).collect()
    assert tuple(row) == ("lead", "µg/kg", 4, 2, 1200.0, 2000000.0, 2000000.0)


def test_forecast_counts_and_accuracy(spark, small):
    notifications = {r.reference: r.notification_date for r in spark.read.parquet(f"{small}/notifications.parquet").collect()}
    pairs = {(r.reference, r.category) for r in spark.read.parquet(f"{small}/hazards.parquet").collect() if r.category is not None}
    counts = Counter()
    for reference, category in pairs:
        day = notifications.get(reference)
        if day and day != dt.date(1900, 1, 1):
            counts[category, 12 * day.year + day.month - 1] += 1
    last = max(month for _, month in counts)
    categories = {c for c, month in counts if month <= last - 12}
    rows = jobs.notification_forecast(spark, small).collect()
    found = {(r.hazard_category, 12 * r.month.year + r.month.month - 1): r for r in rows}
    assert set(found) == {(c, last + i) for c in categories for i in range(-11, 13)} and len(found) == len(rows)
    assert all(r.month.day == 1 and r.forecast >= 0 for r in rows)
    held_out = {k: r for k, r in found.items() if k[1] <= last}
    assert all(r.actual == counts[k] for k, r in held_out.items())
    assert all(r.actual is None for k, r in found.items() if k[1] > last)
    error = sum((r.forecast - r.actual) ** 2 for r in held_out.values())
    assert error <= sum((counts[c, m - 12] - r.actual) ** 2 for (c, m), r in held_out.items())
