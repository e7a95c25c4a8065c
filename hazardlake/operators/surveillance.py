"""Reports for those who control food: outbreaks, routes, levels and priorities.

Every report first reduces the child tables to distinct values per
notification.  Groups are then counted with partial aggregates, so a substance
or country on a large share of all rows is combined before it is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.functions.numbers import parse_decimal_text
from hazardlake.functions.text import WHITESPACE, reported_by, strip_ws

#: The date that stands for a blank one in tables loaded long ago.
BLANK_DATE = dt.date(1900, 1, 1)


def _plain(text: Column) -> Column:
    """Lower case without surrounding white space; null if nothing is left."""
    return F.nullif(F.lower(strip_ws(text)), F.lit(""))


def _sets(children: DataFrame, value: Column, name: str) -> DataFrame:
    """The distinct non-null values of each reference."""
    return children.groupBy("reference").agg(F.collect_set(value).alias(name))


def _findings(notifications: DataFrame, hazards: DataFrame, countries: DataFrame) -> DataFrame:
    """Each notification's columns with each of its distinct ``origin`` and ``substance``."""
    origins = _sets(countries.where("role = 0"), _plain(F.col("country")), "origins")
    substances = _sets(hazards, _plain(F.col("substance_hazard")), "substances")
    return (
        notifications.join(origins, "reference")
        .join(substances, "reference")
        .withColumn("origin", F.explode("origins"))
        .withColumn("substance", F.explode("substances"))
        .drop("origins", "substances")
    )


def import_control_list(
    notifications: DataFrame, hazards: DataFrame, countries: DataFrame, one_in: int = 10_000
) -> DataFrame:
    """Products by origin in which the same substance is found most often.

    A finding is one notification of a substance in a product from an origin.
    Combinations with at least one in ``one_in`` of all findings are listed, so
    there are never more than ``one_in`` rows to rank.
    """
    named = notifications.select("reference", _plain(F.col("product")).alias("product"), "notification_date")
    found = _findings(named.where("product is not null"), hazards, countries)
    counted = (
        found.groupBy("origin", "product", "substance")
        .agg(F.count("*").alias("notifications"), F.max("notification_date").alias("latest"))
        .checkpoint()
    )
    total = counted.agg(F.sum("notifications").alias("n")).scalar()
    listed = counted.where(F.col("notifications") * one_in >= total)
    return listed.withColumn("rank", F.rank().over(Window.orderBy(F.desc("notifications"))))


def outbreaks(notifications: DataFrame, hazards: DataFrame, countries: DataFrame, gap: int = 30) -> DataFrame:
    """Series of two or more notifications of the same substance in the same
    product category from the same origin, each dated at most ``gap`` days
    after the one before.

    Notifications are counted per day first, so however many a combination
    has, no more rows than days are put in order.
    """
    dated = notifications.where(F.col("notification_date") != BLANK_DATE).select(
        "reference",
        _plain(F.col("product_category")).alias("product_category"),
        F.col("notification_date").alias("day"),
        reported_by(F.col("notification_from")).alias("reporter"),
    )
    found = _findings(dated.where("product_category is not null"), hazards, countries)
    keys = ["origin", "product_category", "substance"]
    days = found.groupBy(*keys, "day").agg(
        F.count("*").alias("notifications"), F.collect_set("reporter").alias("reporters")
    )
    by_day = Window.partitionBy(*keys).orderBy("day")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(by_day)) > gap, F.lit(True)).cast("int")
    series = days.withColumn("starts", starts).withColumn("number", F.sum("starts").over(by_day))
    return (
        series.groupBy(*keys, "number")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.sum("notifications").alias("notifications"),
            F.size(F.array_distinct(F.flatten(F.collect_set("reporters")))).cast("bigint").alias("reporters"),
        )
        .where("notifications >= 2")
        .drop("number")
    )


def trade_routes(countries: DataFrame) -> DataFrame:
    """Which countries' products reach which: notifications with both an origin
    and a destination, and their share of all notifications of the origin."""
    origin = F.when(F.col("role") == 0, F.col("country"))
    destination = F.when(F.col("role").isin(1, 2), F.col("country"))
    both = countries.groupBy("reference").agg(
        F.collect_set(origin).alias("origins"), F.collect_set(destination).alias("destinations")
    )
    # A null destination stands for all of a notification, distributed or not.
    ends = F.concat("destinations", F.array(F.lit(None).cast("string")))
    routes = both.withColumn("origin", F.explode("origins")).select("origin", F.explode(ends).alias("destination"))
    counted = routes.groupBy("origin", "destination").agg(F.count("*").alias("notifications"))
    all_of = F.max(F.when(F.col("destination").isNull(), F.col("notifications"))).over(Window.partitionBy("origin"))
    return (
        counted.withColumn("origin_notifications", all_of)
        .where("destination is not null")
        .select(
            "origin",
            "destination",
            "notifications",
            "origin_notifications",
            (F.col("notifications") / F.col("origin_notifications")).alias("share"),
        )
    )


#: Units that are given in another one, and how many of that one they hold.
UNITS = {"mg/kg": ("µg/kg", 1000), "ppb": ("µg/kg", 1), "mg/l": ("µg/l", 1000)}
_UNSIGNED = r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def read_levels(hazards: DataFrame) -> DataFrame:
    """Analytical results as numbers: ``reference``, ``substance``, ``unit``,
    ``value`` (null for a result below the limit of measurement) and ``below``.
    Results that state neither are left out, repeated ones count once."""
    unit = F.coalesce(F.lower(strip_ws(F.col("units"))), F.lit(""))
    results = (
        hazards.select("reference", _plain(F.col("substance_hazard")).alias("substance"), unit.alias("unit"), "analytical_result")
        .where("substance is not null")
        .distinct()
    )
    text = F.translate("analytical_result", WHITESPACE, "")
    number = lambda pattern: parse_decimal_text(F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")))
    factor = F.lit(1)
    common = F.col("unit")
    for name, (other, times) in UNITS.items():
        factor = F.when(F.col("unit") == name, times).otherwise(factor)
        common = F.when(F.col("unit") == name, other).otherwise(common)
    return results.select(
        "reference",
        "substance",
        common.alias("unit"),
        (number(f"^({_UNSIGNED})(?:±{_UNSIGNED})?$") * factor).alias("value"),
        text.rlike(f"^<{_UNSIGNED}$").alias("below"),
    ).where("value is not null or below")


def result_levels(hazards: DataFrame) -> DataFrame:
    """Levels at which each substance is found: measured values and those below
    the limit of measurement, per substance and unit.

    Percentiles come from summaries that tasks merge, with a rank error below
    one in a thousand, so the values of a common substance are never sorted in
    one place.
    """
    levels = read_levels(hazards)
    share = lambda p: F.percentile_approx("value", p, 1000)
    return levels.groupBy("substance", "unit").agg(
        F.count("value").alias("measured"),
        F.count_if("below").alias("below_limit"),
        share(0.5).alias("median"),
        share(0.95).alias("p95"),
        F.max("value").alias("greatest"),
    )


def notification_forecast(notifications: DataFrame, hazards: DataFrame, years: int = 3) -> DataFrame:
    """Expected monthly notifications per hazard category: for the last twelve
    months, learned from those before them, and for the next twelve.

    The forecast is the mean of two estimates: the same month in the last
    ``years`` years, and all months of the last year.  Series are as long as
    there are months, so each is held in one row.
    """
    categories = _sets(hazards, F.struct("category"), "found")
    index = 12 * F.year("notification_date") + F.month("notification_date") - 1
    dated = notifications.where(F.col("notification_date") != BLANK_DATE).select("reference", index.alias("month"))
    counts = (
        dated.join(categories, "reference")
        .select("month", F.inline("found"))
        .where("category is not null")
        .groupBy("category", "month")
        .agg(F.count("*").alias("n"))
        .checkpoint()
    )
    last = counts.agg(F.max("month").alias("m")).scalar()
    series = counts.groupBy("category").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("counts"), F.min("month").alias("first")
    )
    rows = series.withColumn("last", last).where(F.col("first") <= F.col("last") - 12)
    rows = rows.withColumn("month", F.explode(F.sequence(F.col("last") - 11, F.col("last") + 12)))
    count = lambda month: F.coalesce(F.try_element_at("counts", month), F.lit(0))
    mean = lambda months: F.aggregate(months, F.lit(0).cast("double"), lambda a, m: a + count(m)) / F.size(months)
    end = F.when(F.col("month") > F.col("last"), F.col("last")).otherwise(F.col("last") - 12)
    same = mean(F.array(*[F.col("month") - 12 * i for i in range(1, years + 1)]))
    recent = mean(F.sequence(end - 11, end))
    return rows.select(
        F.col("category").alias("hazard_category"),
        F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        ((same + recent) / 2).alias("forecast"),
        F.when(F.col("month") <= F.col("last"), count(F.col("month"))).cast("bigint").alias("actual"),
    )
