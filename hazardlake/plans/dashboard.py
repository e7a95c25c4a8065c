"""Recomputing the dashboards for one set of filters.

The notification dashboard's six views (map totals, hazard bar, country bar,
yearly line with its median, box plot, product-hazard table) share the filtered
facts, summed per distinct set of the columns they group by.  The GDP dashboard's three
views (two histograms and the bubble means) read the aggregated
cross-dataset tables.  Each returns the views together in one long frame:
``view, label, year, value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.operators import indicators as I
from hazardlake.operators import reports as R

VIEW_SCHEMA = "view string, label string, year int, value double"


def _long(view: str, df: DataFrame, label: str | None, value: str, year: str | None = None) -> DataFrame:
    return df.select(
        F.lit(view).alias("view"),
        (F.col(label).cast("string") if label else F.lit(None).cast("string")).alias("label"),
        (F.col(year).cast("int") if year else F.lit(None).cast("int")).alias("year"),
        F.col(value).cast("double").alias("value"),
    )


def dashboard_views(
    facts: DataFrame,
    flt: R.FactFilter = R.FactFilter(),
    country: str | None = None,
    threshold: int = 50,
    years: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The six notification views for one set of filters.

    The filtered sums are checkpointed: they are small, and every view reads
    them instead of the facts.
    """
    keys = ["country", "hazard_category", "year", "product_category"]
    filtered = R.sum_facts(R.filter_facts(facts, flt, years), keys).checkpoint(eager=True)
    totals = R.country_totals(filtered)
    return {
        "map": totals,
        "hazard_bar": R.hazard_totals(filtered),
        "country_bar": totals,
        "yearly_line": R.yearly_totals(filtered, country),
        "yearly_median": R.yearly_median(R.year_country_totals(filtered)),
        "box": R.country_box_stats(R.countries_above(totals, threshold)),
        "product_hazard": R.most_common_hazard(filtered),
    }


def dashboard_update(
    facts: DataFrame,
    flt: R.FactFilter = R.FactFilter(),
    country: str | None = None,
    threshold: int = 50,
    years: DataFrame | None = None,
) -> DataFrame:
    """All six views in one long frame (the map and country bar share rows)."""
    v = dashboard_views(facts, flt, country, threshold, years)
    parts = [
        _long("map", v["map"], "country", "num_instances"),
        _long("hazard_bar", v["hazard_bar"], "hazard_category", "num_instances"),
        _long("country_bar", v["country_bar"], "country", "num_instances"),
        _long("yearly_line", v["yearly_line"], None, "num_instances", "year"),
        _long("yearly_median", v["yearly_median"], None, "median_instances", "year"),
        _long("box", v["box"], "country", "num_instances"),
        v["product_hazard"].select(
            F.lit("product_hazard").alias("view"),
            F.concat_ws(" | ", "product", "most_common_hazard").alias("label"),
            F.lit(None).cast("int").alias("year"),
            F.lit(None).cast("double").alias("value"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gdp_dashboard_update(
    notifications: DataFrame,
    gdp: DataFrame,
    indicators: DataFrame,
    lo: int | None = None,
    hi: int | None = None,
) -> DataFrame:
    """The GDP histograms of notifications and of youth smoking, and the
    per-country bubble means, in one long frame."""
    vs = I.notifications_vs_gdp(notifications, gdp).checkpoint(eager=True)
    smoke = I.smoking_vs_gdp(indicators, gdp)
    means = I.country_means(I.country_profile(notifications, gdp, indicators))
    bubbles = F.array(
        *[
            F.struct(F.lit(f"bubble_{c}").alias("view"), F.col(c).cast("double").alias("value"))
            for c in ("value", "num_instances", "perc_smoke")
        ]
    )
    parts = [
        _long("notification_density", I.gdp_notification_density(vs, lo, hi), "bin", "density"),
        _long("smoking_density", I.gdp_smoking_density(smoke), "bin", "density"),
        means.select("country", F.inline(bubbles)).select(
            "view", F.col("country").alias("label"), F.lit(None).cast("int").alias("year"), "value"
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
