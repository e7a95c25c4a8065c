"""The reporting fact table.

Each notification is paired with each of its flagged countries and each of
its hazard categories; a missing side gives one null partner.  One fact row
per distinct (reference, country, origin, distribution, reported_by, year,
notification_category, hazard_category, product_category), reference then
dropped, with ``num_instances = 1``: totals therefore count fact rows, and a
notification with two countries and three hazard categories adds six.

Plan: both child tables are shrunk before the joins to one row per reference,
holding its distinct values.  Repeated child rows and hazards sharing a
category collapse map-side, and the join uses the grouping's own partitioning,
so each child table is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.text import reported_by

FACT_COLUMNS = [
    "country",
    "origin",
    "distribution",
    "reported_by",
    "year",
    "notification_category",
    "hazard_category",
    "num_instances",
    "product_category",
]


def notification_attributes(notifications: DataFrame) -> DataFrame:
    """Per notification: reference, reporter, year and the two categories."""
    return notifications.select(
        "reference",
        reported_by(F.col("notification_from")).alias("reported_by"),
        F.year("notification_date").alias("year"),
        "notification_category",
        "product_category",
    )


def build_fact_table(
    notifications: DataFrame,
    countries: DataFrame,
    hazards: DataFrame,
    other_as_distribution: bool = True,
) -> DataFrame:
    """Fact rows for the reports, in the columns of ``FACT_COLUMNS``.

    ``country`` is the flagged country or else the reporter; ``origin`` is
    the flagged country of role 0 and ``distribution`` that of role 1, and
    of role 2 ("other") too unless ``other_as_distribution`` is False: the
    reports have two roles, origin and distribution.
    """
    n = notification_attributes(notifications)
    distr_roles = [1, 2] if other_as_distribution else [1]
    # Structs, so that null values are kept as values.
    flagged = F.struct("country", (F.col("role") == 0).alias("o"), F.col("role").isin(*distr_roles).alias("d"))
    flags = countries.groupBy("reference").agg(F.collect_set(flagged).alias("flags"))
    found = hazards.groupBy("reference").agg(F.collect_set(F.struct("category")).alias("found"))
    # The reporter stands in for a missing country and may repeat a flagged one.
    nobody = F.struct(F.lit(None).cast("string").alias("country"), F.lit(False).alias("o"), F.lit(False).alias("d"))
    named = F.transform(
        F.coalesce("flags", F.array(nobody)),
        lambda f: F.struct(
            F.coalesce(f["country"], F.col("reported_by")).alias("country"),
            F.when(f["o"], f["country"]).alias("origin"),
            F.when(f["d"], f["country"]).alias("distribution"),
        ),
    )
    facts = (
        n.join(flags, "reference", "left")
        .join(found, "reference", "left")
        .withColumn("flag", F.explode(F.array_distinct(named)))
        .withColumn("hazard", F.explode_outer("found"))
        .select("*", "flag.*", F.col("hazard.category").alias("hazard_category"))
    )
    return facts.select(
        *[
            F.lit(1).cast("bigint").alias(c) if c == "num_instances" else F.col(c)
            for c in FACT_COLUMNS
        ]
    )


def write_fact_table(facts: DataFrame, path: str) -> None:
    """Write the fact table partitioned by year, so year filters prune files."""
    facts.hint("rebalance", "year").write.mode("errorifexists").partitionBy("year").parquet(path)


_WHOLE = {"year": "int", "num_instances": "bigint"}
FACT_SCHEMA = ", ".join(f"{c} {_WHOLE.get(c, 'string')}" for c in FACT_COLUMNS)


def read_fact_table(spark, path: str) -> DataFrame:
    """Read a fact table written by ``write_fact_table``, columns in order.

    Report filters on ``year`` then prune whole year folders.
    """
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


def read_fact_folders(spark, paths: list[str]) -> DataFrame:
    """Read fact rows from folders that hold all their columns; none for no folder."""
    if not paths:
        return spark.createDataFrame([], FACT_SCHEMA)
    return spark.read.schema(FACT_SCHEMA).parquet(*paths)


def reporter_countries(notifications: DataFrame) -> DataFrame:
    """Each distinct sender text with its reporting country and use count."""
    return notifications.groupBy("notification_from").agg(
        F.count(F.lit(1)).alias("notifications")
    ).select(
        "notification_from",
        reported_by(F.col("notification_from")).alias("reported_by"),
        "notifications",
    )
