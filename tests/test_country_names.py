"""Name matching against the edit distance to every name, and the panel
against a plain computation."""

import random
from collections import Counter

from hazardlake import jobs
from hazardlake.operators import country_names as CN


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def reporter(text):
    at = (text or "").find("(")
    return text[: at - 1] if at >= 1 else None


def plain_mapping(tables):
    names = Counter(reporter(r.notification_from) for r in tables["notifications"])
    names += Counter(r.country for r in tables["countries"]) + Counter(r.country for r in tables["tobacco_indicators"])
    names += Counter(r.country_name for r in tables["gdp"])
    key = lambda name: name.strip().lower()
    official = {}
    for r in tables["gdp"]:
        if r.country_name and key(r.country_name):
            official[key(r.country_name)] = min(r.country_name, official.get(key(r.country_name), r.country_name))
    found = {}
    for name, rows in names.items():
        if name is None or not key(name):
            continue
        near = sorted((edits(key(name), other), other) for other in official)
        best = [x for x in near if x[0] == near[0][0]] if near else []
        if len(best) == 1 and 4 * best[0][0] <= len(key(name)):
            found[name] = (rows, official[best[0][1]], best[0][0])
        else:
            found[name] = (rows, None, None)
    return found


def tables(spark, folder):
    names = ("notifications", "countries", "gdp", "tobacco_indicators")
    return {n: spark.read.parquet(f"{folder}/{n}.parquet").collect() for n in names}


def test_mapping_equals_comparing_all_names(spark, small, odd):
    for folder in (small, odd):
        rows = jobs.country_mapping(spark, folder).collect()
        got = {r.name: (r.name_rows, r.gdp_country, r.distance) for r in rows}
        assert len(got) == len(rows) and got == plain_mapping(tables(spark, folder))


def test_no_similar_name_is_missed(spark):
    rng = random.Random(3)
    known = {"".join(rng.choice("abcé ") for _ in range(rng.randint(1, 18))) for _ in range(60)}
    names = set(known)
    for name in list(known) * 4:
        letters = list(name)
        for _ in range(rng.randint(0, 5)):
            at = rng.randint(0, len(letters))
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "a", "b"])
        names.add("".join(letters))
    names.discard("")
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "name string")
    got = {tuple(r) for r in CN.similar_names(frame(names), frame(known)).collect()}
    want = {(a, b, edits(a, b)) for a in names for b in known if 4 * edits(a, b) <= len(a)}
    assert got == want and len(want) > len(known)


def test_panel(spark, small):
    given, mapping = tables(spark, small), plain_mapping(tables(spark, small))
    to = lambda name: mapping.get(name, (0, None))[1]
    values, surveys, counts = {}, {}, Counter()
    for r in jobs.gdp_values(spark, small).collect():
        values.setdefault((to(r.country), r.year), set()).add(r.value)
    for r in given["tobacco_indicators"]:
        if r.indicator == "Percentage of youth who currently smoke cigarettes" and r.data_value is not None:
            surveys.setdefault((to(r.country), r.year), []).append(r.data_value)
    for r in given["notifications"]:
        counts[to(reporter(r.notification_from)), r.notification_date and r.notification_date.year] += 1
    years = [y for _, y in values if y]
    means = {k: [x for x in v if x is not None] for k, v in values.items()}

    def latest(figures, country, year):
        found = [y for (c, y), v in figures.items() if c == country and v and y <= year]
        figure = figures[country, max(found)] if found else None
        return (round(sum(figure) / len(figure), 6), max(found)) if found else (None, None)

    want = {
        (c, y, counts[c, y], *latest(means, c, y), *latest(surveys, c, y))
        for c in {c for c, _ in counts if c}
        for y in range(min(years), max(years) + 1)
    }
    rows = jobs.country_year_panel(spark, small).collect()
    rounded = lambda x: x if x is None else round(x, 6)
    assert {(*r[:3], rounded(r[3]), r[4], rounded(r[5]), r[6]) for r in rows} == want and len(rows) == len(want)
