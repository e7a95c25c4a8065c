"""Matching country names by spelling, and the panel that this makes possible.

Names are compared in lower case without surrounding white space.  Two names
match if few single characters must be inserted, deleted or replaced to turn
one into the other: at most a quarter of the first one's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.functions.text import reported_by, strip_ws
from hazardlake.operators.indicators import gdp_values
from hazardlake.schemas import YOUTH_SMOKING

#: A name may differ from its match in one of so many characters.
CHARACTERS_PER_EDIT = 4


def compared(name: Column) -> Column:
    return F.lower(strip_ws(name))


def similar_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs ``name, match, distance`` of distinct names within reach.

    With at most ``k`` edits, one of ``k + 1`` pieces of a name is left whole
    and stands at most ``k`` characters from its place.  So only names that
    share a piece are compared, found by an equi-join, and no match is missed.
    """
    edits = F.floor(F.length("name") / CHARACTERS_PER_EDIT).cast("int")
    start = lambda i: F.floor(i * F.length("name") / (F.col("edits") + 1)).cast("int")
    pieces = names.withColumn("edits", edits).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("edits"))))
    begin, end = start(F.col("i")), start(F.col("i") + 1)
    pieces = pieces.select("name", "edits", begin.alias("at"), F.substring("name", begin + 1, end - begin).alias("piece"))
    lengths = F.array(*[F.lit(n) for n in range(1, CHARACTERS_PER_EDIT + 1)])
    parts = (
        known.select(F.col("name").alias("match"), F.explode(lengths).alias("size"))
        .where(F.length("match") >= F.col("size"))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.length("match") - F.col("size"))))
        .select("match", "place", F.substring("match", F.col("place") + 1, F.col("size")).alias("piece"))
    )
    near = pieces.join(parts, "piece").where(F.abs(F.col("place") - F.col("at")) <= F.col("edits"))
    pairs = near.select("name", "match", "edits").distinct()
    return pairs.withColumn("distance", F.levenshtein("name", "match")).where("distance <= edits").drop("edits")


def country_mapping(
    notifications: DataFrame, countries: DataFrame, gdp: DataFrame, tobacco: DataFrame
) -> DataFrame:
    """The GDP table's name for every country name in the data.

    Returns ``name`` (exact text), ``name_rows`` (rows that have it, in all
    four tables), ``gdp_country`` and ``distance``; the last two are null for a
    name that is close to no GDP name, or to several alike.  Rows are counted
    per name first, so the matching work depends on distinct names only.
    """
    columns = [
        notifications.select(reported_by(F.col("notification_from")).alias("name")),
        countries.select(F.col("country").alias("name")),
        gdp.select(F.col("country_name").alias("name")),
        tobacco.select(F.col("country").alias("name")),
    ]
    used = columns[0].groupBy("name").agg(F.count("*").alias("rows"))
    for column in columns[1:]:
        used = used.unionByName(column.groupBy("name").agg(F.count("*").alias("rows")))
    names = (
        used.groupBy("name")
        .agg(F.sum("rows").alias("name_rows"))
        .withColumn("key", compared(F.col("name")))
        .where("key != ''")
    )
    official = columns[2].groupBy(compared(F.col("name")).alias("key")).agg(F.min("name").alias("gdp_country"))
    official = official.where("key != ''")
    pairs = similar_names(
        names.select(F.col("key").alias("name")).distinct(), official.select(F.col("key").alias("name"))
    )
    least = pairs.groupBy("name").agg(F.min(F.struct("distance", "match")).alias("best"), F.min("distance").alias("d"))
    ties = pairs.groupBy("name", "distance").agg(F.count("*").alias("n"))
    best = least.join(ties.where("n = 1"), "name").where("d = distance")
    found = best.join(official, F.col("best.match") == official["key"]).select(
        F.col("name").alias("key"), "gdp_country", "distance"
    )
    return names.join(found, "key", "left").select("name", "name_rows", "gdp_country", F.col("distance").cast("int"))


def country_year_panel(notifications: DataFrame, gdp: DataFrame, tobacco: DataFrame, mapping: DataFrame) -> DataFrame:
    """Notifications, GDP and youth smoking for every reporting country and
    every year of the GDP table, under the names of ``mapping``.

    A year without its own figure has the latest earlier one, with the year it
    is from; later figures never fill an earlier year.
    """
    mapping = mapping.where("gdp_country is not null").select(F.col("name").alias("country"), "gdp_country")

    def named(rows: DataFrame) -> DataFrame:
        return rows.join(mapping, "country").drop("country").withColumnRenamed("gdp_country", "country")

    # Rows are reduced to one per name and year before their names are looked up.
    reported = named(
        notifications.select(
            reported_by(F.col("notification_from")).alias("country"), F.year("notification_date").alias("year")
        )
        .groupBy("country", "year")
        .agg(F.count("*").alias("rows"))
    )
    values = named(gdp_values(gdp).where("value is not null and year is not null")).distinct()
    surveys = tobacco.where((F.col("indicator") == YOUTH_SMOKING) & F.col("data_value").isNotNull())
    per_year = (
        reported.select("country", "year", "rows")
        .unionByName(values.select("country", "year", "value"), allowMissingColumns=True)
        .unionByName(named(surveys.select("country", "year", "data_value")), allowMissingColumns=True)
    )
    span = gdp_values(gdp).agg(F.struct(F.min("year").alias("lo"), F.max("year").alias("hi"))).scalar()
    years = reported.select("country").distinct().select("country", F.explode(F.sequence(span["lo"], span["hi"])).alias("year"))
    figures = (
        per_year.unionByName(years.withColumn("wanted", F.lit(True)), allowMissingColumns=True)
        .where("year is not null")
        .groupBy("country", "year")
        .agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("notifications"),
            F.avg("value").alias("value"),
            F.avg("data_value").alias("smoking"),
            F.max("wanted").alias("wanted"),
        )
    )
    so_far = Window.partitionBy("country").orderBy("year")
    latest = lambda figure: F.last(F.when(F.col(figure).isNotNull(), F.struct(figure, "year")), True).over(so_far)
    return (
        figures.select("country", "year", "notifications", "wanted", latest("value").alias("g"), latest("smoking").alias("s"))
        .where("wanted")
        .select(
            "country",
            "year",
            "notifications",
            F.col("g.value").alias("gdp_value"),
            F.col("g.year").alias("gdp_year"),
            F.col("s.smoking").alias("perc_smoke"),
            F.col("s.year").alias("survey_year"),
        )
    )
