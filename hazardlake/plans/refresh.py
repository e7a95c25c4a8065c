"""Load a date range and bring the reports up to date with it."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.operators import facts as FT
from hazardlake.operators import reports as R
from hazardlake.plans.load import load_between_dates
from hazardlake.schemas import STAGING_TABLES, TARGET_TABLES
from hazardlake.sources.staging import read_batch
from hazardlake.sources.store import Snapshot, TableStore, folder_year

# The name under which the store publishes the reports' fact table, and the
# names under which it keeps the target folders that those facts come from.
FACT_TABLE = "facts"
SOURCES = {name: f"{FACT_TABLE}_of_{name}" for name in TARGET_TABLES}
# Facts are stored in one folder for each year of their notifications' dates.
_FOLDER = "fact_year"
_NO_YEAR = -1


def _facts(store: TableStore, paths: dict[str, list[str]], references: DataFrame | None = None) -> DataFrame:
    """Facts of the given target folders (only of some references, if given),
    summed per distinct combination."""
    tables = {name: store.read_paths(name, paths[name]) for name in TARGET_TABLES}
    if references is not None:
        tables = {name: table.join(references, "reference", "left_semi") for name, table in tables.items()}
    facts = FT.build_fact_table(tables["notifications"], tables["countries"], tables["hazards"])
    # An origin or distribution is the row's country or null, so whether there
    # is one says it all, and the sums move one name instead of three.
    roles = ["origin", "distribution"]
    summed = R.sum_facts(facts.withColumns({c: F.col(c).isNotNull() for c in roles}), _KEYS)
    return summed.withColumns({c: F.when(F.col(c), F.col("country")) for c in roles})


_KEYS = [c for c in FT.FACT_COLUMNS if c != "num_instances"]


def current_facts(store: TableStore) -> DataFrame:
    """The published fact table, for the reports to read: one row for each
    distinct combination of fact columns, ``num_instances`` counting its facts."""
    return FT.read_fact_folders(store.spark, store.snapshot().tables.get(FACT_TABLE, []))


def staged_references(store: TableStore, batch_id: int) -> DataFrame | None:
    """References with rows in a staged batch: the only ones whose target rows
    its merge changes.  None if nothing was ever staged."""
    if not all(map(store.exists, STAGING_TABLES)):
        return None
    staged = [read_batch(store, name, [batch_id]).select("reference") for name in STAGING_TABLES]
    return reduce(DataFrame.union, staged).distinct()


def refresh_facts(store: TableStore, references: DataFrame | None = None) -> set[int]:
    """Bring the published facts up to date with the target tables, whatever
    loads came between.  Returns the years whose facts were written again.

    Only reference years whose target folders have changed since are read: the
    facts of their old folders are subtracted and those of their new ones
    added.  Facts that a load leaves alone cancel out, and what remains is
    added to the stored facts of the years it belongs to.  A first call, or a
    table that is not stored by year, reads everything.

    ``references`` may name all those whose target rows have changed since the
    last call; then only their facts are worked out.
    """
    snap = store.snapshot()
    now = {name: snap.tables.get(name, []) for name in TARGET_TABLES}
    then = {name: snap.tables.get(SOURCES[name], []) for name in TARGET_TABLES}
    touched = {folder_year(p) for name in TARGET_TABLES for p in set(now[name]) ^ set(then[name])}
    if not touched:
        return set()

    def part(paths: dict[str, list[str]]) -> dict[str, list[str]]:
        return {n: [p for p in ps if None in touched or folder_year(p) in touched] for n, ps in paths.items()}

    change = _facts(store, part(now), references)
    if any(then.values()):
        minus = _facts(store, part(then), references).withColumn("num_instances", -F.col("num_instances"))
        change = R.sum_facts(change.unionByName(minus), _KEYS).where("num_instances != 0")
    change = change.checkpoint()
    year = F.coalesce("year", F.lit(_NO_YEAR))
    years = {r[0] for r in change.select(year).distinct().collect()}
    folders = {int(p.rpartition("=")[2]): p for p in snap.tables.get(FACT_TABLE, [])}
    stored = [p for y, p in folders.items() if y in years]
    facts = change
    if stored:
        facts = R.sum_facts(FT.read_fact_folders(store.spark, stored).unionByName(change), _KEYS)
    facts = facts.where("num_instances > 0")
    path = store.new_data_path(FACT_TABLE)
    facts.withColumn(_FOLDER, year).hint("rebalance", _FOLDER).write.partitionBy(_FOLDER).parquet(path)
    written = {r[0] for r in store.spark.read.schema(f"{_FOLDER} int").parquet(path).distinct().collect()}
    folders = {y: p for y, p in folders.items() if y not in years} | {y: f"{path}/{_FOLDER}={y}" for y in written}
    store.commit({FACT_TABLE: list(folders.values()), **{SOURCES[name]: now[name] for name in TARGET_TABLES}}, base=snap)
    return years


def report_totals(facts: DataFrame, years: DataFrame) -> DataFrame:
    """Totals per country, hazard category and year under the default filters,
    in one frame: ``report, item, total``.

    Facts are summed per distinct set of the three before each set counts for
    its three reports, so the facts are computed and shuffled once.
    """
    summed = R.sum_facts(R.filter_facts(facts, years=years), ["country", "hazard_category", "year"])
    items = {"country": "country", "hazard": "hazard_category", "year": "year"}
    pairs = F.array(
        *[F.struct(F.lit(r).alias("report"), F.col(c).cast("string").alias("item")) for r, c in items.items()]
    )
    return (
        summed.select("num_instances", F.inline(pairs))
        .where("item is not null")
        .groupBy("report", "item")
        .agg(F.sum("num_instances").alias("total"))
    )


def refresh_reports(
    store: TableStore, pages: DataFrame, docs: DataFrame, lo: dt.date | None, hi: dt.date, batch_id: int
) -> DataFrame:
    """Load ``(lo, hi]``, bring the fact table up to date, and return every
    report total before and after: ``report, item, total_before, total_after``.

    Versions in the store never change, so the totals before the load are read
    from the version that was current then.
    """

    def totals(snap: Snapshot) -> DataFrame:
        notifications = store.read_paths("notifications", snap.tables.get("notifications", []))
        facts = FT.read_fact_folders(store.spark, snap.tables.get(FACT_TABLE, []))
        return report_totals(facts, notifications.select(F.year("notification_date").alias("year")))

    refresh_facts(store)
    before = store.snapshot()
    load_between_dates(store, pages, docs, lo, hi, batch_id)
    refresh_facts(store, staged_references(store, batch_id))
    old = totals(before).withColumnRenamed("total", "total_before")
    new = totals(store.snapshot()).withColumnRenamed("total", "total_after")
    return (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy("report", "item")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("total_before", "total_after")])
    )
