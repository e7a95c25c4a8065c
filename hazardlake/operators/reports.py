"""Dashboard reports over the fact table.

Filters (``FactFilter``) replace ``country`` by a role's country, keep years
``lo < year <= hi`` (by default the least and greatest fact year, so the
first year never shows) and apply optional category filters, ``'All'``
meaning none.  Null group keys are dropped, ``''`` is a value, and text
compares exactly.

Every total is a partial aggregate.  Rankings number aggregated rows (one per
country or category, a bounded domain), which is the only place a
single-partition ordering is used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLES = {"all": None, "reporter": "reported_by", "origin": "origin", "distribution": "distribution"}


@dataclass(frozen=True)
class FactFilter:
    """One set of dashboard filters."""

    role: str = "all"
    lo: int | None = None
    hi: int | None = None
    notification_category: str = "All"
    hazard_category: str = "All"
    include_start: bool = False


def year_bounds(years: DataFrame) -> tuple[Column, Column]:
    """Least and greatest non-null ``year`` as scalar subqueries.

    Pass the facts, or any frame with the same years (every notification
    yields at least one fact row, so its years are the facts' years).
    """
    bounds = years.agg(F.struct(F.min("year").alias("lo"), F.max("year").alias("hi"))).scalar()
    return bounds["lo"], bounds["hi"]


def filter_facts(facts: DataFrame, flt: FactFilter = FactFilter(), years: DataFrame | None = None) -> DataFrame:
    """Apply one set of filters to the fact rows."""
    if flt.role not in ROLES:
        raise ValueError(f"role must be one of {sorted(ROLES)}")
    out = facts
    source = ROLES[flt.role]
    if source is not None:
        out = out.withColumn("country", F.col(source))
    lo_c, hi_c = (None, None)
    if flt.lo is None or flt.hi is None:
        lo_c, hi_c = year_bounds(years if years is not None else facts)
    lo = F.lit(flt.lo) if flt.lo is not None else lo_c
    hi = F.lit(flt.hi) if flt.hi is not None else hi_c
    lower = F.col("year") >= lo if flt.include_start else F.col("year") > lo
    out = out.where(lower & (F.col("year") <= hi))
    if flt.notification_category != "All":
        out = out.where(F.col("notification_category") == flt.notification_category)
    if flt.hazard_category != "All":
        out = out.where(F.col("hazard_category") == flt.hazard_category)
    return out


def filter_country(facts: DataFrame, country: str | None) -> DataFrame:
    """Optional single-country filter for the yearly line."""
    return facts if country is None else facts.where(F.col("country") == country)


def ranked(totals: DataFrame, key: str) -> DataFrame:
    """Add ``rank``: by num_instances descending, then key ascending."""
    w = Window.orderBy(F.col("num_instances").desc(), F.col(key).asc())
    return totals.withColumn("rank", F.row_number().over(w))


def totals_by(facts: DataFrame, key: str) -> DataFrame:
    """Sum of num_instances per non-null ``key``."""
    return (
        facts.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum("num_instances").cast("bigint").alias("num_instances"))
    )


def sum_facts(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Facts summed per distinct set of ``keys``: far fewer rows, and the same
    totals for every report that groups by some of them."""
    return facts.groupBy(*keys).agg(F.sum("num_instances").cast("bigint").alias("num_instances"))


def country_totals(filtered: DataFrame) -> DataFrame:
    return ranked(totals_by(filtered, "country"), "country")


def hazard_totals(filtered: DataFrame) -> DataFrame:
    return ranked(totals_by(filtered, "hazard_category"), "hazard_category")


def yearly_totals(filtered: DataFrame, country: str | None = None) -> DataFrame:
    """Per year over all rows (null countries count), or for one country."""
    return (
        filter_country(filtered, country)
        .groupBy("year")
        .agg(F.sum("num_instances").cast("bigint").alias("num_instances"))
    )


def year_country_totals(filtered: DataFrame) -> DataFrame:
    return (
        filtered.where(F.col("country").isNotNull())
        .groupBy("year", "country")
        .agg(F.sum("num_instances").cast("bigint").alias("num_instances"))
    )


def yearly_median(year_country: DataFrame) -> DataFrame:
    """Median over countries per year, rounded half to even to 2 places.

    Labelled an average on the dashboard; it is a median, and countries
    absent in a year are not zeros.
    """
    return year_country.groupBy("year").agg(
        F.bround(F.median("num_instances"), 2).alias("median_instances")
    )


def most_common_hazard(filtered: DataFrame) -> DataFrame:
    """Most frequent non-null hazard category per product category.

    Ties go to the smallest category.  Counted per (product, hazard) first,
    then the best count chosen with a ``min`` over ``(-count, hazard)``:
    two partial aggregates.
    """
    counted = (
        filtered.where(F.col("product_category").isNotNull() & F.col("hazard_category").isNotNull())
        .groupBy("product_category", "hazard_category")
        .agg(F.sum("num_instances").alias("n"))
    )
    best = counted.groupBy("product_category").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("hazard_category").alias("h"))).alias("b")
    )
    return best.select(
        F.col("product_category").alias("product"), F.col("b.h").alias("most_common_hazard")
    )


def countries_above(totals: DataFrame, threshold: int = 50) -> DataFrame:
    return totals.where(F.col("num_instances") > threshold).select("country", "num_instances")


def country_box_stats(totals: DataFrame) -> DataFrame:
    """Box-plot statistics of per-country totals, one row per country.

    Quartiles interpolate linearly at position (n-1)p; whiskers are the
    extreme totals within 1.5 IQR of the quartiles.  Statistics come from
    scalar subqueries over the (per-country, bounded) totals, which are
    checkpointed once so the subqueries do not recompute the facts.
    """
    totals = totals.checkpoint(eager=True)
    t = F.col("num_instances").cast("double")
    q = totals.agg(F.percentile(t, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))).scalar()
    q1, med, q3 = q[0], q[1], q[2]
    iqr = q3 - q1
    lo_fence, hi_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    whiskers = totals.agg(
        F.struct(
            F.min(F.when(t >= lo_fence, t)).alias("lower"),
            F.max(F.when(t <= hi_fence, t)).alias("upper"),
        )
    ).scalar()
    lower, upper = whiskers["lower"], whiskers["upper"]
    return totals.select(
        "country",
        "num_instances",
        q1.alias("q1"),
        med.alias("median"),
        q3.alias("q3"),
        lower.alias("lower_whisker"),
        upper.alias("upper_whisker"),
        ((t < lo_fence) | (t > hi_fence)).alias("is_outlier"),
    )


def year_domain(years: DataFrame) -> DataFrame:
    """Distinct non-null years with the least and greatest."""
    lo, hi = year_bounds(years)
    return (
        years.where(F.col("year").isNotNull())
        .select("year")
        .distinct()
        .select("year", lo.alias("min_year"), hi.alias("max_year"))
    )


def rising_hazards(notifications: DataFrame, countries: DataFrame, hazards: DataFrame) -> DataFrame:
    """Per origin, hazard category and year: the notifications, those of the
    year before, the change, and its rank among the year's rows.

    A notification counts once for each of its origins and categories, however
    often its child rows repeat them; null values are left out.  Ties share a
    rank.  The windows order counts, one row per origin, category and year.
    """
    per_notification = (
        notifications.groupBy("reference").agg(F.collect_set(F.year("notification_date")).alias("years"))
        .join(countries.where("role = 0").groupBy("reference").agg(F.collect_set("country").alias("origins")), "reference")
        .join(hazards.groupBy("reference").agg(F.collect_set("category").alias("categories")), "reference")
    )
    counted = (
        per_notification.select(F.explode("years").alias("year"), "origins", "categories")
        .select("year", F.explode("origins").alias("origin"), "categories")
        .select("year", "origin", F.explode("categories").alias("hazard_category"))
        .groupBy("origin", "hazard_category", "year")
        .agg(F.count(F.lit(1)).alias("notifications"))
    )
    by_year = Window.partitionBy("origin", "hazard_category").orderBy("year")
    follows = F.lag("year").over(by_year) == F.col("year") - 1
    previous = F.when(follows, F.lag("notifications").over(by_year)).otherwise(F.lit(0))
    change = F.col("notifications") - F.col("previous")
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.col("change").desc()))
    return (
        counted.withColumn("previous", previous).withColumn("change", change).withColumn("rank", rank)
        .select("origin", "hazard_category", "year", "notifications", "previous", "change", "rank")
    )


def options(values: DataFrame, column: str) -> DataFrame:
    """Filter choices: ``('All', 0)`` then each distinct stored value with 1.

    ``position`` numbers them by ord, then value with nulls first, over the
    distinct values (a bounded, low-cardinality domain).
    """
    distinct = values.select(F.col(column).alias(column)).distinct().select(
        column, F.lit(1).alias("ord")
    )
    allrow = values.sparkSession.createDataFrame([("All", 0)], f"{column} string, ord int")
    both = allrow.unionByName(distinct)
    w = Window.orderBy(F.col("ord").asc(), F.col(column).asc_nulls_first())
    return both.withColumn("position", F.row_number().over(w))


CUBE_KEYS = ["country", "notification_category", "hazard_category"]


def report_cube(facts: DataFrame) -> DataFrame:
    """Totals for every choice of the dashboard's filters.

    Returns ``role, year``, the columns of ``CUBE_KEYS`` and ``num_instances``.
    A null key means no filter on it: all facts count, also those without a
    value.  Any other key counts the facts that have exactly this value.

    Facts are summed per distinct combination before they are counted once for
    each role and choice of filters.
    """
    sources = {role: source or "country" for role, source in ROLES.items()}
    summed = sum_facts(
        facts.where("year is not null"), ["year", *sources.values(), "notification_category", "hazard_category"]
    )
    roles = F.array(*[F.struct(F.lit(r).alias("role"), F.col(c).alias("country")) for r, c in sources.items()])
    viewed = summed.select("year", F.inline(roles), "notification_category", "hazard_category", "num_instances")
    base = sum_facts(viewed, ["role", "year", *CUBE_KEYS])
    # Each key appears as its value and as no filter; a null value only as the latter.
    for key in CUBE_KEYS:
        base = base.withColumn(key, F.explode(F.array_distinct(F.array(F.col(key), F.lit(None)))))
    return sum_facts(base, ["role", "year", *CUBE_KEYS])
