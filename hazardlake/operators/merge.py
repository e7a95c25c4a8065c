"""Merging staged rows into the target tables.

Semantics:

* Staged notifications lose rows with references of one character or less
  (trailing spaces ignored) and rows with an invalid date; blank dates become
  null.  Per reference the latest version wins: greatest ``last_update``
  (null earliest), then ``batch_id``, then ``subject``.
* The upsert keeps every target row whose reference is not staged and adds
  every surviving staged row, which overwrites any target row.  Nothing is
  deleted.  References compare exactly.
* Children: target rows of references with no staged child rows stay as
  they are (ids kept); staged references with a merged parent get the
  distinct rows of their greatest batch; staged rows without a parent are
  dropped.

Scale: the per-reference choice is a ``max`` over a struct, a partial
aggregate that combines map-side, so a reference repeated across a third of
the staged rows still reaches the shuffle as one row per map task.  Joins are
on ``reference`` and are left to adaptive execution, which broadcasts a side
only when its measured size is under the threshold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.dates import staged_date
from hazardlake.schemas import HAZARD_COLUMNS, NOTIFICATION_COLUMNS, NOTIFICATION_TEXT

#: Those of the given ids that may not be used for new rows.
TakenIds = Callable[[DataFrame], DataFrame]

#: Rows that one task looks through for repeated ids, on average.
IDS_PER_TASK = 500_000


def valid_reference(col: Column) -> Column:
    """A key longer than one character once trailing spaces are removed."""
    return F.length(F.rtrim(col)) > 1


def typed_staged_notifications(staged: DataFrame) -> DataFrame:
    """Staged versions that may be loaded, with typed dates: none with a short
    reference or an invalid date."""
    nd, nd_bad = staged_date(F.col("notification_date"))
    lu, lu_bad = staged_date(F.col("last_update"))
    return staged.where(valid_reference(F.col("reference"))).select(
        *[F.col(c) for c in NOTIFICATION_TEXT],
        nd.alias("notification_date"),
        lu.alias("last_update"),
        "batch_id",
        (nd_bad | lu_bad).alias("_refused"),
    ).where(~F.col("_refused")).drop("_refused")


def latest_staged_notifications(staged: DataFrame) -> DataFrame:
    """One typed, valid row per staged reference: its latest version."""
    typed = typed_staged_notifications(staged)
    order = ["last_update", "batch_id", "subject"] + [
        c for c in NOTIFICATION_COLUMNS if c not in ("reference", "last_update", "subject")
    ]
    best = typed.groupBy("reference").agg(
        F.max(F.struct(*[F.col(c) for c in order])).alias("v")
    )
    return best.select("reference", *[F.col(f"v.{c}").alias(c) for c in order]).select(
        *NOTIFICATION_COLUMNS, "batch_id"
    )


def upsert_notifications(target: DataFrame, latest: DataFrame) -> DataFrame:
    """Target rows whose reference is not staged, plus every staged row."""
    kept = target.join(latest.select("reference"), "reference", "left_anti")
    return kept.select(*NOTIFICATION_COLUMNS).unionByName(latest.select(*NOTIFICATION_COLUMNS))


def _new_ids(rows: DataFrame, taken: TakenIds, max_rounds: int = 16) -> DataFrame:
    """Give ``rows`` (distinct) ids that are not ``taken`` and that are unique
    among them.

    An id is the 64-bit hash of the row's JSON text (names included, so
    nulls cannot swap places) and a salt.  Ids that clash with a taken id or
    with each other are re-hashed with the next salt, and the check repeats
    until none clash, so uniqueness is exact.  ``taken`` may also name ids that
    are free: their rows just get others.  The assigned rows are checkpointed,
    so each round reads them rather than recomputing them.
    """
    content = F.to_json(F.struct(*[F.col(c) for c in rows.columns]))
    assigned = rows.withColumn("_content", content).withColumn(
        "id", F.xxhash64(F.col("_content"), F.lit(0))
    ).checkpoint(eager=True)
    for salt in range(1, max_rounds + 1):
        new_ids = assigned.select("id")
        dup = new_ids.groupBy("id").count().where(F.col("count") > 1).select("id")
        bad_ids = dup.unionByName(taken(new_ids)).distinct().checkpoint(eager=True)
        if bad_ids.isEmpty():
            return assigned.drop("_content")
        good = assigned.join(bad_ids, "id", "left_anti")
        redo = assigned.join(bad_ids, "id", "left_semi").withColumn(
            "id", F.xxhash64(F.col("_content"), F.lit(salt))
        )
        assigned = good.unionByName(redo).checkpoint(eager=True)
    raise RuntimeError("could not assign unique child ids")


def ids_of(table: DataFrame) -> TakenIds:
    """Ids that rows of a table have, found by reading its ids."""
    return lambda ids: table.select("id").join(ids, "id", "left_semi")


def _latest_batch_rows(staged: DataFrame, parents: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct staged child rows of each reference's greatest batch, kept
    only where the reference has a merged parent.

    Duplicates collapse first (map-side), so the semi joins see at most one
    row per distinct child value.
    """
    distinct = staged.select("reference", "batch_id", *columns).distinct()
    newest = staged.groupBy("reference").agg(F.max("batch_id").alias("batch_id"))
    return (
        distinct.join(newest, ["reference", "batch_id"], "left_semi")
        .drop("batch_id")
        .join(parents.select("reference"), "reference", "left_semi")
    )


def replace_countries(
    target: DataFrame, staged: DataFrame, parents: DataFrame, taken: TakenIds | None = None
) -> DataFrame:
    """New countries table: unstaged references' rows plus latest staged rows.

    ``taken`` finds the ids in use when ``target`` is only part of the table
    (the years a merge rewrites); new ids avoid all of them.
    """
    staged = staged.select("reference", "country", F.col("role").cast("int"), "batch_id")
    staged_refs = staged.select("reference").distinct()
    kept = target.join(staged_refs, "reference", "left_anti").select(
        "id", "reference", "country", "role"
    )
    fresh = _latest_batch_rows(staged, parents, ["country", "role"])
    return kept.unionByName(
        _new_ids(fresh, taken or ids_of(target)).select("id", "reference", "country", "role")
    )


def typed_staged_hazards(staged: DataFrame) -> DataFrame:
    """Staged hazards with sampling dates parsed; rows with invalid dates go."""
    sd, bad = staged_date(F.col("sampling_date"), "-")
    return staged.select(
        *[F.col(c) for c in HAZARD_COLUMNS if c != "sampling_date"],
        sd.alias("sampling_date"),
        "batch_id",
        bad.alias("_refused"),
    ).where(~F.col("_refused")).drop("_refused")


def replace_hazards(
    target: DataFrame, staged: DataFrame, parents: DataFrame, taken: TakenIds | None = None
) -> DataFrame:
    """New hazards table: unstaged references' rows plus latest staged rows.

    Target rows are kept only for references with no staged hazard row at
    all; rows refused for an invalid date still count as staged.
    """
    staged_refs = staged.select("reference").distinct()
    kept = target.join(staged_refs, "reference", "left_anti").select("id", *HAZARD_COLUMNS)
    fresh = _latest_batch_rows(
        typed_staged_hazards(staged), parents, [c for c in HAZARD_COLUMNS if c != "reference"]
    )
    return kept.unionByName(_new_ids(fresh, taken or ids_of(target)).select("id", *HAZARD_COLUMNS))


def invalid_staging_dates(stg_notifications: DataFrame, stg_hazards: DataFrame) -> DataFrame:
    """Staged date texts that are neither blank nor a valid date."""
    parts = []
    for table, df, column, sep in (
        ("stg_notifications", stg_notifications, "notification_date", "/"),
        ("stg_notifications", stg_notifications, "last_update", "/"),
        ("stg_hazards", stg_hazards, "sampling_date", "-"),
    ):
        _, refused = staged_date(F.col(column), sep)
        parts.append(
            df.where(refused).select(
                F.lit(table).alias("table_name"),
                "reference",
                F.lit(column).alias("column_name"),
                F.col(column).alias("value"),
                "batch_id",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merged_parent_references(notifications: DataFrame, latest: DataFrame) -> DataFrame:
    """References of the upsert result, without building its rows."""
    return notifications.select("reference").unionByName(latest.select("reference")).distinct()


def orphan_staged_children(
    stg_hazards: DataFrame, stg_countries: DataFrame, parents: DataFrame
) -> DataFrame:
    """Staged child rows without a merged parent, counted per reference."""
    out = None
    for table, df in (("stg_hazards", stg_hazards), ("stg_countries", stg_countries)):
        counted = (
            df.groupBy("reference")
            .agg(F.count(F.lit(1)).alias("rows"))
            .join(parents, "reference", "left_anti")
            .select(F.lit(table).alias("table_name"), "reference", "rows")
        )
        out = counted if out is None else out.unionByName(counted)
    return out


def repeated_ids(table: DataFrame) -> DataFrame:
    """Ids that more than one row has.

    Hardly any id repeats, so counting before the shuffle would keep nearly
    all of them in memory and save nothing.  Rows are dealt out by id first,
    to more tasks the more rows there are, so a task's memory does not grow
    with the table.  Rows that share one id take up a single counter.
    """
    tasks = max(1, -(-table.count() // IDS_PER_TASK))
    return table.select("id").repartition(tasks, "id").groupBy("id").count().where("count > 1").select("id")


def check_target_integrity(
    notifications: DataFrame, hazards: DataFrame, countries: DataFrame
) -> DataFrame:
    """Violations of the key rules: duplicates, short keys, orphans, roles."""

    def row(table: str, violation: str, value: Column) -> Column:
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(violation).alias("violation"),
            value.cast("string").alias("value"),
        )

    # One grouping of all three tables' references (collapsed map-side) answers
    # every rule on them; joins would have to sort them all.
    yes, ref = F.lit(True), F.col("reference")
    bad_role = ~F.col("role").isin(0, 1, 2) | F.col("role").isNull()
    uses = (
        notifications.select(ref, yes.alias("parent"))
        .unionByName(hazards.select(ref, yes.alias("hazard")), allowMissingColumns=True)
        .unionByName(
            countries.select(ref, yes.alias("country"), bad_role.alias("bad_role")), allowMissingColumns=True
        )
    )
    found = uses.groupBy("reference").agg(
        F.count("parent").alias("parents"),
        *[F.bool_or(c).alias(c) for c in ("hazard", "country", "bad_role")],
    )
    # A null reference matches no parent.
    orphan = (F.col("parents") == 0) | ref.isNull()
    rules = [
        (F.col("parents") > 1, row("notifications", "duplicate_reference", ref)),
        ((F.col("parents") > 0) & ~valid_reference(ref), row("notifications", "short_reference", ref)),
        (orphan & F.col("hazard"), row("hazards", "orphan", ref)),
        (orphan & F.col("country"), row("countries", "orphan", ref)),
        (F.col("bad_role"), row("countries", "bad_role", ref)),
    ]
    out = found.select(F.inline(F.array_compact(F.array(*[F.when(broken, violation) for broken, violation in rules]))))
    for table, df in (("hazards", hazards), ("countries", countries)):
        out = out.unionByName(
            repeated_ids(df).select(row(table, "duplicate_id", F.col("id")).alias("row")).select("row.*")
        )
    return out


def staged_batch_counts(
    stg_notifications: DataFrame, stg_hazards: DataFrame, stg_countries: DataFrame
) -> DataFrame:
    """Rows and distinct references per staging table and batch."""
    out = None
    for table, df in (
        ("stg_notifications", stg_notifications),
        ("stg_hazards", stg_hazards),
        ("stg_countries", stg_countries),
    ):
        counted = df.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("reference").alias("references")
        ).select(F.lit(table).alias("table_name"), "batch_id", "rows", "references")
        out = counted if out is None else out.unionByName(counted)
    return out


def high_water_mark(notifications: DataFrame) -> DataFrame:
    """The latest loaded notification date, one row (null if none)."""
    return notifications.agg(F.max("notification_date").alias("high_water_mark"))
