"""Audits across tables: what is still to be loaded, what a merge changes,
and which country names fail to join.

Each one reduces its tables to keyed facts and combines them with partial
aggregates, so a country or reference that holds a third of the rows reaches
the shuffle as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.dates import staged_date
from hazardlake.functions.text import reported_by, strip_ws
from hazardlake.operators.merge import valid_reference
from hazardlake.schemas import NOTIFICATION_COLUMNS


def country_coverage(
    notifications: DataFrame, countries: DataFrame, gdp: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Per country, the rows that name it in each source.

    Names that differ only in case or surrounding white space are one country;
    ``spellings`` counts them as they stand, and ``joins`` tells whether one
    exact spelling links notifications, GDP and tobacco rows.  Null and blank
    names are left out.
    """
    sources = {
        "notifications": notifications.select(reported_by(F.col("notification_from")).alias("name")),
        "flagged": countries.select(F.col("country").alias("name")),
        "gdp_rows": gdp.select(F.col("country_name").alias("name")),
        "tobacco_rows": indicators.select(F.col("country").alias("name")),
    }
    named = None
    for source, names in sources.items():
        part = names.withColumn("source", F.lit(source))
        named = part if named is None else named.unionByName(part)
    per_name = named.groupBy("name").agg(
        *[F.count_if(F.col("source") == source).alias(source) for source in sources]
    )
    linked = (F.col("notifications") > 0) & (F.col("gdp_rows") > 0) & (F.col("tobacco_rows") > 0)
    return (
        per_name.withColumn("joins", linked)
        .withColumn("country", F.lower(strip_ws(F.col("name"))))
        .where(F.col("country") != "")
        .groupBy("country")
        .agg(
            *[F.sum(source).alias(source) for source in sources],
            F.count(F.lit(1)).alias("spellings"),
            F.bool_or("joins").alias("joins"),
        )
    )


def load_backlog(listed: DataFrame, parsed: DataFrame, notifications: DataFrame) -> DataFrame:
    """References that were listed or fetched but are absent or out of date.

    ``listed`` holds the references of listing pages and ``parsed`` the
    documents of ``parse_documents``.  ``state`` is ``not_fetched``,
    ``rejected``, ``not_loaded`` or ``outdated``: a document's latest valid
    ``last_update`` is newer than the loaded one.

    Pages, documents and loaded rows are each one fact about a reference, so
    one aggregate combines them without a join.
    """
    update, _ = staged_date(F.when(F.col("accepted"), F.col("doc.Notification.Details.LastUpdate")))
    reference = F.upper("reference").alias("reference")
    facts = [
        listed.select(reference, F.lit(True).alias("listed")),
        parsed.select(
            reference,
            F.lit(1).alias("documents"),
            F.col("accepted").cast("int").alias("accepted"),
            update.alias("document_update"),
        ),
        notifications.select("reference", F.lit(True).alias("loaded"), F.col("last_update").alias("loaded_update")),
    ]
    known = facts[0]
    for part in facts[1:]:
        known = known.unionByName(part, allowMissingColumns=True)
    per_reference = (
        known.where(valid_reference(F.col("reference")))
        .groupBy("reference")
        .agg(
            F.coalesce(F.bool_or("listed"), F.lit(False)).alias("listed"),
            F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"),
            F.coalesce(F.sum("accepted"), F.lit(0)).alias("accepted"),
            F.max("document_update").alias("document_update"),
            F.max("loaded").alias("loaded"),
            F.max("loaded_update").alias("loaded_update"),
        )
    )
    newer = F.col("document_update").isNotNull() & (
        F.col("loaded_update").isNull() | (F.col("document_update") > F.col("loaded_update"))
    )
    state = (
        F.when(F.col("loaded") & newer, "outdated")
        .when(F.col("loaded"), None)
        .when(F.col("documents") == 0, "not_fetched")
        .when(F.col("accepted") == 0, "rejected")
        .otherwise("not_loaded")
    )
    return (
        per_reference.withColumn("state", state)
        .where("state is not null")
        .select("reference", "listed", "documents", "accepted", "document_update", "state")
    )


def merge_changes(notifications: DataFrame, latest: DataFrame) -> DataFrame:
    """What merging ``latest`` (``latest_staged_notifications``) would do: a
    row per added reference, and one per changed column of a loaded one."""
    values = [c for c in NOTIFICATION_COLUMNS if c != "reference"]
    target = notifications.select("reference", F.struct(*values).alias("old"))
    both = latest.select("reference", F.struct(*values).alias("new")).join(target, "reference", "left")

    def change(kind, column, old, new):
        return F.struct(
            F.lit(kind).alias("change"),
            F.lit(column).alias("column_name"),
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
        )

    updated = F.array(*[change("updated", c, F.col(f"old.{c}"), F.col(f"new.{c}")) for c in values])
    differing = F.filter(updated, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    added = F.array(change("added", "reference", F.lit(None), F.col("reference")))
    return both.select("reference", F.inline(F.when(F.col("old").isNull(), added).otherwise(differing)))
