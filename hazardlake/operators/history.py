"""Every known version of each notification, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.operators.merge import typed_staged_notifications
from hazardlake.schemas import NOTIFICATION_COLUMNS

CONTENT = [c for c in NOTIFICATION_COLUMNS if c not in ("reference", "last_update")]


def notification_history(notifications: DataFrame, staged: DataFrame) -> DataFrame:
    """Validity intervals of loaded and staged versions.

    A version holds from its ``last_update`` (null: since ever) to that of the
    reference's next one; both are ``valid_from`` and ``valid_to``.  One that
    changes nothing makes no row.  Of versions with the same ``last_update``
    the staged one counts, then that of the greatest batch, then the greatest
    by content.  A version that is staged late takes its place by date.

    Versions of one date are reduced before the sort by date, so a reference
    sent many times is no larger than the days on which it changed.
    """
    known = notifications.select(*NOTIFICATION_COLUMNS, F.lit(None).cast("bigint").alias("batch_id")).unionByName(
        typed_staged_notifications(staged)
    )
    order = [F.col("batch_id").isNotNull().alias("staged"), "batch_id"]
    best = known.groupBy("reference", "last_update").agg(
        F.max(F.struct(*order, F.struct(*CONTENT).alias("content"))).alias("best")
    )
    by_date = Window.partitionBy("reference").orderBy(F.col("last_update").asc_nulls_first())
    versions = best.select("reference", "last_update", "best.content").withColumn(
        "before", F.lag("content").over(by_date)
    )
    changed = versions.where(~F.col("content").eqNullSafe(F.col("before")))
    return changed.select(
        "reference",
        F.col("last_update").alias("valid_from"),
        F.lead("last_update").over(by_date).alias("valid_to"),
        "content.*",
    )
