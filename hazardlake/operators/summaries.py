"""Reports from yearly summaries that merge over any range of years.

A summary (a sketch) has a bounded size however many rows it stands for, and
summaries of several years give the same report as the rows of those years
would.  So summaries can be kept: after a load only the years that it changed
need new ones, and reports for any years never read the rows.

- Quantiles come from KLL sketches.  Up to ``LEVEL_SIZE`` values are kept as
  they are; beyond, the rank of a quantile is off by about half a percent.
- Distinct notifications come from theta sketches, which also tell how many
  notifications two sets share.  Up to ``2 ** REFERENCE_BITS`` notifications are
  counted exactly; beyond, a count is off by about one percent of both sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.operators.surveillance import read_levels
from hazardlake.sources.store import ref_year

LEVEL_SIZE = 1000
REFERENCE_BITS = 14


def yearly_levels(hazards: DataFrame) -> DataFrame:
    """One summary of the measured levels per substance, unit and year."""
    return (
        read_levels(hazards)
        .where("value is not null")
        .groupBy("substance", "unit", ref_year(F.col("reference")).alias("year"))
        .agg(F.kll_sketch_agg_double(F.col("value").cast("double"), LEVEL_SIZE).alias("levels"))
    )


def level_trends(summaries: DataFrame, years: int = 5) -> DataFrame:
    """Median and 95th percentile of each substance's levels over the ``years``
    up to each year that has results, to see whether levels rise.

    One year has too few results of most substances.  Each yearly summary is
    therefore merged into every range it belongs to; references without a year
    belong to none.
    """
    dated = summaries.where("year > 0")
    ends = F.explode(F.sequence(F.col("year"), F.col("year") + years - 1))
    merged = (
        dated.withColumn("to_year", ends)
        .groupBy("substance", "unit", "to_year")
        .agg(F.kll_merge_agg_double("levels").alias("levels"), F.max("year").alias("latest"))
        .where("latest = to_year")
    )
    quantile = lambda share: F.kll_sketch_get_quantile_double("levels", F.lit(share))
    return merged.select(
        "substance",
        "unit",
        (F.col("to_year") - years + 1).alias("from_year"),
        "to_year",
        F.kll_sketch_get_n_double("levels").alias("measured"),
        quantile(0.5).alias("median"),
        quantile(0.95).alias("p95"),
    )


def yearly_roles(countries: DataFrame) -> DataFrame:
    """Summaries of the notifications in which a country is the origin, and of
    those in which it is a destination, per country and year."""
    notified = lambda roles: F.theta_sketch_agg(F.when(F.col("role").isin(roles), F.col("reference")), REFERENCE_BITS)
    return (
        countries.where("country is not null")
        .groupBy("country", ref_year(F.col("reference")).alias("year"))
        .agg(notified([0]).alias("made"), notified([1, 2]).alias("sold"))
    )


def home_and_abroad(summaries: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Where each country's unsafe products end up: notifications of products
    made there, how many of those were also sold there, how many only
    elsewhere or nowhere, and notifications of products that came from
    elsewhere.  ``lo`` and ``hi`` bound the years, both included."""
    if lo is not None:
        summaries = summaries.where(F.col("year") >= lo)
    if hi is not None:
        summaries = summaries.where(F.col("year") <= hi)
    merged = summaries.groupBy("country").agg(
        F.theta_union_agg("made", REFERENCE_BITS).alias("made"),
        F.theta_union_agg("sold", REFERENCE_BITS).alias("sold"),
    )
    count = lambda sketch: F.theta_sketch_estimate(sketch)
    return merged.select(
        "country",
        count("made").alias("made_here"),
        count(F.theta_intersection("made", "sold")).alias("sold_at_home"),
        count(F.theta_difference("made", "sold")).alias("only_elsewhere"),
        count(F.theta_difference("sold", "made")).alias("from_elsewhere"),
    )
