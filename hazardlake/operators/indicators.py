"""Relating notifications to GDP and tobacco indicators.

Matches are exact equi-joins on (country, year): the notification's
reporting country, the GDP country name and the tobacco country must be
equal text, and years equal.  The GDP and tobacco tables are small and of
fixed size; every join with them first aggregates the large side down to
one row per (country, year), so the joins move a few thousand rows whatever
the number of notifications, and a hot reporting country is combined
map-side before any shuffle.

Three-way profile (notification x GDP row x tobacco row, grouped by country
and GDP value): with, per country and year, ``n`` notifications, ``s`` and
``c`` the sum and non-null count of indicator values, ``t`` the tobacco rows
and ``g`` the GDP rows with value ``v``,

    num_instances = sum over years of n        (years with t > 0)
    perc_smoke    = sum(n g s) / sum(n g c)

This equals the row-level three-way join because references are unique to
one country and year; it never builds notifications x indicators rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.numbers import parse_decimal_text, parse_int_text
from hazardlake.functions.text import reported_by
from hazardlake.schemas import YOUTH_SMOKING

BINS = 30

# Collation for matching country names across tables when ``lenient_names``
# is set: case-insensitive, trailing spaces ignored.
LENIENT_COLLATION = "UTF8_LCASE_RTRIM"


def name_key(col, lenient: bool = False):
    """Join key for a country name: exact text, or its lenient collation."""
    return F.collate(col, LENIENT_COLLATION) if lenient else col


def gdp_values(gdp: DataFrame) -> DataFrame:
    """GDP with integer year and numeric value; null where not a number."""
    return gdp.select(
        F.col("country_name").alias("country"),
        parse_int_text(F.col("year").cast("string")).alias("year"),
        parse_decimal_text(F.col("value").cast("string")).alias("value"),
    )


def notification_years(notifications: DataFrame) -> DataFrame:
    """``country, year, reference`` of notifications with both keys."""
    return notifications.select(
        reported_by(F.col("notification_from")).alias("country"),
        F.year("notification_date").alias("year"),
        "reference",
    ).where(F.col("country").isNotNull() & F.col("year").isNotNull())


def notifications_per_country_year(
    notifications: DataFrame, unique_references: bool = True, lenient_names: bool = False
) -> DataFrame:
    """Distinct references per (country, year).

    ``reference`` is the notifications table's key, so by default the rows
    per group are counted: a partial count, with no shuffle of the
    references themselves.  Pass ``unique_references=False`` for an input in
    which a reference can repeat (such as staged versions); that counts
    distinct values, shuffling the (country, year, reference) keys.
    """
    ny = notification_years(notifications).withColumn("country", name_key(F.col("country"), lenient_names))
    n = F.count("reference") if unique_references else F.count_distinct("reference")
    return ny.groupBy("country", "year").agg(n.alias("n")).withColumnRenamed("country", "key")


def _gdp_keys(gdp: DataFrame, lenient_names: bool = False) -> DataFrame:
    """GDP rows with both keys, plus the country's join ``key``."""
    return (
        gdp_values(gdp)
        .where(F.col("country").isNotNull() & F.col("year").isNotNull())
        .withColumn("key", name_key(F.col("country"), lenient_names))
    )


def notifications_vs_gdp(
    notifications: DataFrame, gdp: DataFrame, unique_references: bool = True, lenient_names: bool = False
) -> DataFrame:
    """Distinct notifications per (country, value, year) of matched GDP rows.

    Names match exactly unless ``lenient_names``; the GDP spelling is shown.
    """
    counts = notifications_per_country_year(notifications, unique_references, lenient_names)
    g = _gdp_keys(gdp, lenient_names).distinct()
    return g.join(counts, ["key", "year"]).select(
        "country", "value", "year", F.col("n").cast("bigint").alias("num_instances")
    )


def approx_notifications_per_country_year(
    notifications: DataFrame, log_registers: int = 14, lenient_names: bool = False
) -> DataFrame:
    """Distinct references per (country, year), estimated by one HyperLogLog
    sketch per group.

    With 2^14 registers the usual error is under 1%, and small groups are
    counted almost exactly.  Each sketch has a fixed size and merges before the
    shuffle, so a busy reporting country never gathers its references in one
    task.
    """
    ny = notification_years(notifications).withColumn("country", name_key(F.col("country"), lenient_names))
    sketch = F.hll_sketch_agg("reference", log_registers)
    return ny.groupBy("country", "year").agg(F.hll_sketch_estimate(sketch).cast("double").alias("n")).withColumnRenamed(
        "country", "key"
    )


def approx_notifications_vs_gdp(
    notifications: DataFrame, gdp: DataFrame, log_registers: int = 14, lenient_names: bool = False
) -> DataFrame:
    """As ``notifications_vs_gdp`` with an approximate distinct count."""
    counts = approx_notifications_per_country_year(notifications, log_registers, lenient_names)
    g = _gdp_keys(gdp, lenient_names).distinct()
    return g.join(counts, ["key", "year"]).select(
        "country", "value", "year", F.col("n").alias("approx_instances")
    )


def tobacco_per_country_year(
    indicators: DataFrame, indicator: str | None = YOUTH_SMOKING, lenient_names: bool = False
) -> DataFrame:
    """Per (country key, year): sum and non-null count of values, row count."""
    rows = indicators if indicator is None else indicators.where(F.col("indicator") == indicator)
    return rows.where(F.col("country").isNotNull() & F.col("year").isNotNull()).groupBy(
        name_key(F.col("country"), lenient_names).alias("key"), "year"
    ).agg(
        F.sum("data_value").alias("s"),
        F.count("data_value").alias("c"),
        F.count(F.lit(1)).alias("t"),
    )


def smoking_vs_gdp(indicators: DataFrame, gdp: DataFrame, lenient_names: bool = False) -> DataFrame:
    """Mean youth cigarette-smoking rate per (year, country, GDP value).

    Repeated GDP rows multiply every pair of a group alike, so distinct GDP
    rows give the same mean.
    """
    tob = tobacco_per_country_year(indicators, lenient_names=lenient_names)
    g = _gdp_keys(gdp, lenient_names).distinct()
    return g.join(tob, ["key", "year"]).select(
        "year", "country", "value", F.try_divide(F.col("s"), F.col("c")).alias("perc_smoke")
    )


def country_profile(
    notifications: DataFrame,
    gdp: DataFrame,
    indicators: DataFrame,
    indicator: str | None = None,
    unique_references: bool = True,
    lenient_names: bool = False,
) -> DataFrame:
    """Per (country, GDP value) over the three-way match: distinct
    notifications and mean indicator value.  ``indicator=None`` keeps every
    indicator and stratum; pass the youth-smoking text for that variant."""
    counts = notifications_per_country_year(notifications, unique_references, lenient_names)
    tob = tobacco_per_country_year(indicators, indicator, lenient_names)
    g = (
        _gdp_keys(gdp, lenient_names)
        .groupBy("key", "country", "year", "value")
        .agg(F.count(F.lit(1)).alias("g"))
    )
    cy = counts.join(tob, ["key", "year"])
    joined = cy.join(g, ["key", "year"])
    weight = F.col("n") * F.col("g")
    return joined.groupBy("country", "value").agg(
        F.sum("n").cast("bigint").alias("num_instances"),
        F.try_divide(F.sum(weight * F.col("s")), F.sum(weight * F.col("c"))).alias("perc_smoke"),
    )


def country_means(profile: DataFrame) -> DataFrame:
    """Unweighted mean of each measure per country: the bubble chart points."""
    return profile.groupBy("country").agg(
        F.avg("value").alias("value"),
        F.avg("num_instances").alias("num_instances"),
        F.avg("perc_smoke").alias("perc_smoke"),
    )


def year_range(df: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Rows with ``lo < year <= hi``; bounds default to the rows' own."""
    bounds = df.agg(F.struct(F.min("year").alias("lo"), F.max("year").alias("hi"))).scalar()
    lo_c = F.lit(lo) if lo is not None else bounds["lo"]
    hi_c = F.lit(hi) if hi is not None else bounds["hi"]
    return df.where((F.col("year") > lo_c) & (F.col("year") <= hi_c))


def histogram(df: DataFrame, x: str, weight: str, bins: int = BINS, normalise: bool = False) -> DataFrame:
    """Equal-width histogram of ``x`` weighted by ``weight``.

    ``bins`` bins over [min, max], the maximum in the last; one bin of width
    1 when all values are equal.  Empty bins are included.  density = summed
    weight / width, or with ``normalise`` summed weight / (total weight x
    width), so densities integrate to one.  The input is aggregated rows,
    checkpointed once since the bounds (scalar subqueries) and the bin sums
    all read it; the bin list comes from ``sequence``.
    """
    df = df.checkpoint(eager=True)
    stats = df.agg(
        F.struct(
            F.min(x).alias("m"),
            F.max(x).alias("mx"),
            F.sum(weight).alias("total"),
            F.count(F.lit(1)).alias("k"),
        ).alias("s")
    )
    s = stats.scalar()
    m, mx, total = s["m"], s["mx"], s["total"]
    same = mx == m
    w = F.when(same, F.lit(1.0)).otherwise((mx - m) / F.lit(float(bins)))
    nbins = F.when(same, F.lit(1)).otherwise(F.lit(bins))
    raw = F.floor((F.col(x) - m) / w).cast("int")
    b = F.least(F.greatest(raw, F.lit(0)), nbins - 1)
    summed = df.select(b.alias("bin"), F.col(weight).alias("wt")).groupBy("bin").agg(F.sum("wt").alias("sw"))
    grid = stats.where(F.col("s.k") > 0).select(
        F.explode(F.sequence(F.lit(0), nbins - 1)).alias("bin")
    )
    joined = grid.join(summed, "bin", "left")
    start = m + F.col("bin") * w
    denom = (total * w) if normalise else w
    density = F.coalesce(F.col("sw"), F.lit(0.0)) / denom
    if normalise:
        density = F.when(total != 0, density)
    return joined.select(
        "bin",
        start.cast("double").alias("bin_start"),
        (start + w).cast("double").alias("bin_end"),
        density.cast("double").alias("density"),
    )


def gdp_notification_density(
    vs_gdp: DataFrame, lo: int | None = None, hi: int | None = None, bins: int = BINS
) -> DataFrame:
    """Notifications over GDP for ``lo < year <= hi``: count / bin width."""
    rows = year_range(vs_gdp, lo, hi).where(F.col("value").isNotNull())
    return histogram(rows, "value", "num_instances", bins)


def gdp_smoking_density(smoking: DataFrame, bins: int = BINS) -> DataFrame:
    """Youth smoking over GDP, normalised to area one; no year filter."""
    rows = smoking.where(F.col("value").isNotNull() & F.col("perc_smoke").isNotNull())
    return histogram(rows, "value", "perc_smoke", bins, normalise=True)


def gdp_year_domain(vs_gdp: DataFrame) -> DataFrame:
    from hazardlake.operators.reports import year_domain

    return year_domain(vs_gdp)
