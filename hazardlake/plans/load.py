"""Loading documents: stage a batch, merge it, publish the targets.

A load is: choose listing pages for a date range, take the documents of the
references they list, judge and shred the documents, write one staging
batch (rejected documents to quarantine), merge only that batch into the
three target tables, and publish the three new versions with one commit.
The commit records the batch id, so running a batch again is a no-op.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.operators import merge as M
from hazardlake.operators.listing import references_to_fetch
from hazardlake.schemas import STAGING_TABLES, TABLE_SCHEMAS, TARGET_TABLES
from hazardlake.sources import documents as D
from hazardlake.sources.staging import quarantine, read_batch, write_batch
from hazardlake.sources.store import Snapshot, TableStore, folder_year, ref_year

STAGING_OF = {
    "notifications": "stg_notifications",
    "countries": "stg_countries",
    "hazards": "stg_hazards",
}
COUNT_SCHEMA = "table_name string, staged_rows bigint, rows_before bigint, rows_after bigint, rows_added bigint"


def parse_batch(docs: DataFrame) -> DataFrame:
    """Parse documents once and cut the lineage, so the four outputs of a
    batch read the parsed rows instead of parsing the XML four times."""
    parsed = D.parse_documents(docs)
    return parsed.checkpoint(eager=True)


def stage_documents(store: TableStore, docs: DataFrame, batch_id: int) -> DataFrame:
    """Shred documents into the three staging tables as batch ``batch_id``.

    Returns ``table_name, rows_written``: rows the batch now holds per table.
    """
    parsed = parse_batch(docs)
    snap = stage_parsed(store, parsed, batch_id)
    counts = store.counts(STAGING_TABLES, snap, batch_ids=[batch_id])
    rows = [(name, counts[name]) for name in STAGING_TABLES]
    return store.spark.createDataFrame(rows, "table_name string, rows_written bigint")


def stage_parsed(store: TableStore, parsed: DataFrame, batch_id: int) -> Snapshot:
    """Write the shredded rows of parsed documents as one staging batch, and
    the rejected documents to quarantine."""
    folders, snap = store.staging_folders(STAGING_TABLES)
    shredded = {
        "stg_notifications": D.document_notifications(parsed).drop("fetched_at"),
        "stg_hazards": D.document_hazards(parsed).drop("fetched_at"),
        "stg_countries": D.document_countries(parsed).drop("fetched_at"),
    }
    for name, df in shredded.items():
        write_batch(df, folders[name], batch_id, TABLE_SCHEMAS[name])
    quarantine(store, parsed.where(~F.col("accepted")), batch_id)
    return snap


def merge_tables(
    store: TableStore,
    staged: dict[str, DataFrame],
    batch_ids: list[int] | None = None,
    snap: Snapshot | None = None,
    before: dict[str, int] | None = None,
    tables: tuple[str, ...] = TARGET_TABLES,
    count: bool = True,
) -> tuple[Snapshot, dict[str, int] | None, dict[str, int] | None]:
    """Merge staged frames into new target versions and publish them.

    Tables are stored per reference year.  Only the years of the staged
    references are read and rewritten; the other years' folders carry over
    into the new version unchanged (a table stored whole, such as one
    registered from outside, is rewritten once, split by year).

    Returns the new snapshot and the target counts before and after (None
    without ``count``).  ``tables`` picks the children to replace besides the
    notifications, which are always merged since they are the children's
    parents; the tables are published together.  When every batch in
    ``batch_ids`` has been applied already, nothing changes.
    """
    snap = snap or store.snapshot()
    if count:
        before = before or store.counts(TARGET_TABLES, snap)
    if batch_ids and set(batch_ids) <= set(snap.batches):
        return snap, before, before
    touched = _touched_years(staged)
    current = {name: snap.tables.get(name, []) for name in TARGET_TABLES}
    keep, part = {}, {}
    for name, folders in current.items():
        yearly = all(folder_year(p) is not None for p in folders)
        keep[name] = [p for p in folders if yearly and folder_year(p) not in touched]
        part[name] = store.read_paths(name, [p for p in folders if not yearly or folder_year(p) in touched])
    latest = M.latest_staged_notifications(staged["stg_notifications"])
    written = store.write_years("notifications", M.upsert_notifications(part["notifications"], latest))
    paths = {"notifications": keep["notifications"] + written}
    # Every staged child lies in a touched year, and so does its parent.
    parents = store.read_paths("notifications", written).select("reference")
    if "countries" in tables:
        taken = partial(store.taken_ids, "countries", current["countries"])
        paths["countries"] = keep["countries"] + store.write_years(
            "countries", M.replace_countries(part["countries"], staged["stg_countries"], parents, taken)
        )
    if "hazards" in tables:
        taken = partial(store.taken_ids, "hazards", current["hazards"])
        paths["hazards"] = keep["hazards"] + store.write_years(
            "hazards", M.replace_hazards(part["hazards"], staged["stg_hazards"], parents, taken)
        )
    new = store.commit(paths, batches=batch_ids or [], base=snap)
    after = store.counts(TARGET_TABLES, new) if count else None
    return new, before, after


def _touched_years(staged: dict[str, DataFrame]) -> set[int]:
    """Reference years of every staged row: the only years a merge rewrites.

    One small aggregate (a row per year) brought to the driver.
    """
    refs = None
    for name in STAGING_TABLES:
        part = staged[name].select("reference")
        refs = part if refs is None else refs.unionByName(part)
    return {r[0] for r in refs.select(ref_year(F.col("reference"))).distinct().collect()}


def _count_rows(spark: SparkSession, staged_counts: dict[str, int], before: dict, after: dict) -> DataFrame:
    rows = [
        (name, staged_counts[name] or 0, before[name] or 0, after[name] or 0, (after[name] or 0) - (before[name] or 0))
        for name in TARGET_TABLES
    ]
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def merge_staging(store: TableStore, staged: dict[str, DataFrame], batch_ids: list[int] | None = None) -> DataFrame:
    """Merge all given staging rows; one count row per target table."""
    _, before, after = merge_tables(store, staged, batch_ids)
    staged_counts = {t: staged[STAGING_OF[t]].count() for t in TARGET_TABLES}
    return _count_rows(store.spark, staged_counts, before, after)


def load_between_dates(
    store: TableStore,
    pages: DataFrame,
    docs: DataFrame,
    lo: dt.date | None,
    hi: dt.date,
    batch_id: int,
) -> DataFrame:
    """Load every notification listed on the pages chosen for ``(lo, hi]``."""
    snap = store.snapshot()
    if batch_id not in snap.batches:
        if lo is not None and hi <= lo:
            counts = store.counts(TARGET_TABLES, snap)
            return _count_rows(store.spark, {t: 0 for t in TARGET_TABLES}, counts, counts)
        refs = references_to_fetch(pages, lo, hi)
        docs = docs.join(refs, F.upper(docs["reference"]) == refs["reference"], "left_semi")
    return load_documents(store, docs, batch_id)


def load_documents(store: TableStore, docs: DataFrame, batch_id: int) -> DataFrame:
    """Stage documents as batch ``batch_id`` and merge that batch; one count
    row per target table.  A batch that has been merged changes nothing."""
    spark = store.spark
    snap = store.snapshot()
    applied = batch_id in snap.batches
    if not applied:
        snap = stage_parsed(store, parse_batch(docs), batch_id)
    before = store.counts(TARGET_TABLES, snap)
    staged_all = store.counts(STAGING_TABLES, snap, batch_ids=[batch_id])
    staged_counts = {t: staged_all[STAGING_OF[t]] or 0 for t in TARGET_TABLES}
    if applied:
        return _count_rows(spark, staged_counts, before, before)
    if not any(staged_counts.values()):
        store.commit({}, batches=[batch_id], base=snap)
        return _count_rows(spark, staged_counts, before, before)
    staged = {name: read_batch(store, name, [batch_id], snap) for name in STAGING_TABLES}
    _, before, after = merge_tables(store, staged, [batch_id], snap, before)
    return _count_rows(spark, staged_counts, before, after)


def load_document_files(store: TableStore, folder: str, batch_id: int) -> DataFrame:
    """Load a folder of fetched XML files (see ``read_document_files``).
    Files that cannot be used go to quarantine with their path and reason."""
    docs = D.read_document_files(store.spark, folder)
    return load_documents(store, docs, batch_id)


def latest_loaded_date(store: TableStore) -> dt.date | None:
    """The high-water mark of the target notifications (a single value)."""
    return M.high_water_mark(store.read("notifications")).first()["high_water_mark"]


def load_latest(
    store: TableStore,
    pages: DataFrame,
    docs: DataFrame,
    as_of: dt.date | None = None,
    batch_id: int | None = None,
) -> DataFrame:
    """Load from the high-water mark up to ``as_of`` (today if not given);
    everything if nothing is loaded yet.  Without ``batch_id`` the batch gets
    the number after the greatest one applied."""
    if batch_id is None:
        batch_id = max(store.snapshot().batches, default=0) + 1
    return load_between_dates(store, pages, docs, latest_loaded_date(store), as_of or dt.date.today(), batch_id)


def backfill_monthly(
    store: TableStore,
    pages: DataFrame,
    docs: DataFrame,
    lo: dt.date,
    hi: dt.date,
    batch_id: int,
) -> DataFrame:
    """Stage a long range as one batch without merging; report per month.

    One job over the whole range: the per-month figures are a group-by over
    the parsed documents, with staged child rows counted from the array
    sizes, so no staging table is read back.
    """
    refs = references_to_fetch(pages, lo, hi)
    chosen = docs.join(refs, F.upper(docs["reference"]) == refs["reference"], "left_semi")
    parsed = parse_batch(chosen)
    stage_parsed(store, parsed, batch_id)
    acc = F.col("accepted")
    per_doc = parsed.select(
        D.case_month(parsed).alias("month"),
        acc.alias("accepted"),
        F.when(acc, F.coalesce(F.array_size(D.block_rows("Hazards")), F.lit(0))).otherwise(0).alias("h"),
        F.when(acc, F.coalesce(F.array_size(D.block_rows("Flagged")), F.lit(0))).otherwise(0).alias("c"),
    )
    return per_doc.groupBy("month").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(acc.cast("bigint")).alias("accepted"),
        F.sum(acc.cast("bigint")).alias("notifications_staged"),
        F.sum(F.col("h").cast("bigint")).alias("hazards_staged"),
        F.sum(F.col("c").cast("bigint")).alias("countries_staged"),
    )


def create_tables(store: TableStore) -> DataFrame:
    """Create each of the six staging and target tables that is absent, as
    an empty table; existing tables are left as they are."""
    names = [*TARGET_TABLES, *STAGING_TABLES]
    snap = store.snapshot()
    missing = [n for n in names if n not in snap.tables]
    if missing:
        snap = store.commit({n: [] for n in missing}, base=snap)
    counts = store.counts(names, snap)
    rows = [(n, n in missing, counts[n]) for n in names]
    return store.spark.createDataFrame(rows, "table_name string, created boolean, row_count bigint")


def clear_tables(store: TableStore, action: str = "truncate") -> DataFrame:
    """Empty (``truncate``), drop (``delete``) or empty then drop (``all``)
    the six staging and target tables, children before parents.

    Emptying publishes empty versions of all six tables in one commit;
    files of earlier versions are left in place and nothing is deleted.  The
    batches applied so far are forgotten, so they can be loaded again.
    """
    if action not in ("truncate", "delete", "all"):
        raise ValueError("action must be 'truncate', 'delete' or 'all'")
    names = ["hazards", "countries", "notifications", *STAGING_TABLES]
    snap = store.snapshot()
    if action in ("truncate", "all"):
        snap = store.commit({n: [] for n in names}, base=snap, forget_batches=True)
    if action in ("delete", "all"):
        snap = store.commit({n: None for n in names}, base=snap, forget_batches=True)
    counts = store.counts(names, snap)
    rows = [(n, counts[n] is not None, counts[n]) for n in names]
    return store.spark.createDataFrame(rows, "table_name string, exists boolean, row_count bigint")
