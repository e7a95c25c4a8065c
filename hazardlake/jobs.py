"""One job per named query: each takes ``(spark, folder)``, reads the tables
it needs from ``folder`` (one Parquet file per table) and returns its result.

Jobs that write (staging, merges, loads, the fact table) work in a new
table store under the session's shared checkpoint folder, with the folder's
tables registered in place as the starting versions; the given files are
only read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.operators import audits as A
from hazardlake.operators import country_names as CN
from hazardlake.operators import facts as FT
from hazardlake.operators import history as H
from hazardlake.operators import indicators as I
from hazardlake.operators import listing as L
from hazardlake.operators import merge as M
from hazardlake.operators import regression as G
from hazardlake.operators import reports as R
from hazardlake.operators import summaries as SM
from hazardlake.operators import surveillance as SV
from hazardlake.plans import dashboard as DB
from hazardlake.plans import load as LD
from hazardlake.plans import refresh as RF
from hazardlake.schemas import STAGING_TABLES, TARGET_TABLES, YOUTH_SMOKING
from hazardlake.session import scratch_location
from hazardlake.sources import documents as D
from hazardlake.sources import listing as SL
from hazardlake.sources import staging as ST
from hazardlake.sources.store import TableStore
from hazardlake.sources.tables import read_table, spread, table_path
from hazardlake.streaming import load_stream as LS

RANGE_LO = dt.date(2020, 1, 1)
RANGE_HI = dt.date(2021, 2, 1)


# Tables whose rows carry whole pages or documents to parse, with a key
# unique per row where the table promises one.
TEXT_TABLES = {"listing_pages": ["start_row"], "xml_documents": None}


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = read_table(spark, folder, name)
    return spread(df, TEXT_TABLES[name]) if name in TEXT_TABLES else df


def _store(spark: SparkSession, folder: str, label: str, tables=()) -> TableStore:
    """A new store whose starting versions are the folder's tables."""
    store = TableStore(spark, scratch_location(spark, label))
    if tables:
        store.register({name: table_path(folder, name) for name in tables})
    return store


# -- GDP and indicators -----------------------------------------------------

def gdp_values(spark, folder):
    return I.gdp_values(_t(spark, folder, "gdp"))


def notifications_vs_gdp(spark, folder):
    return I.notifications_vs_gdp(_t(spark, folder, "notifications"), _t(spark, folder, "gdp"))


def approx_notifications_vs_gdp(spark, folder):
    return I.approx_notifications_vs_gdp(_t(spark, folder, "notifications"), _t(spark, folder, "gdp"))


def smoking_vs_gdp(spark, folder):
    return I.smoking_vs_gdp(_t(spark, folder, "tobacco_indicators"), _t(spark, folder, "gdp"))


def smoking_vs_gdp_lenient(spark, folder):
    return I.smoking_vs_gdp(_t(spark, folder, "tobacco_indicators"), _t(spark, folder, "gdp"), lenient_names=True)


def country_coverage(spark, folder):
    return A.country_coverage(
        *[_t(spark, folder, n) for n in ("notifications", "countries", "gdp", "tobacco_indicators")]
    )


def _profile(spark, folder, indicator=None):
    return I.country_profile(
        _t(spark, folder, "notifications"),
        _t(spark, folder, "gdp"),
        _t(spark, folder, "tobacco_indicators"),
        indicator,
    )


def country_profile(spark, folder):
    return _profile(spark, folder)


def country_profile_youth(spark, folder):
    return _profile(spark, folder, YOUTH_SMOKING)


def country_mapping(spark, folder):
    return CN.country_mapping(
        *[_t(spark, folder, n) for n in ("notifications", "countries", "gdp", "tobacco_indicators")]
    )


def country_year_panel(spark, folder):
    tables = [_t(spark, folder, n) for n in ("notifications", "gdp", "tobacco_indicators")]
    return CN.country_year_panel(*tables, country_mapping(spark, folder).checkpoint())


def country_means(spark, folder):
    return I.country_means(_profile(spark, folder))


def gdp_notification_density(spark, folder):
    return I.gdp_notification_density(notifications_vs_gdp(spark, folder))


def gdp_smoking_density(spark, folder):
    return I.gdp_smoking_density(smoking_vs_gdp(spark, folder))


def gdp_year_domain(spark, folder):
    return I.gdp_year_domain(notifications_vs_gdp(spark, folder))


def gdp_dashboard_update(spark, folder):
    return DB.gdp_dashboard_update(
        _t(spark, folder, "notifications"), _t(spark, folder, "gdp"), _t(spark, folder, "tobacco_indicators")
    )


# -- regression -------------------------------------------------------------

def regression_with_intercept(spark, folder):
    return G.regression_with_intercept(_profile(spark, folder))


def regression_through_origin(spark, folder):
    return G.regression_through_origin(_profile(spark, folder))


def regression_fit_stats(spark, folder):
    return G.regression_fit_stats(_profile(spark, folder))


def regression_diagnostics(spark, folder):
    return G.regression_diagnostics(_profile(spark, folder))


def regression_report(spark, folder):
    return G.regression_report(_profile(spark, folder))


# -- listing pages ------------------------------------------------------------

def listing_references(spark, folder):
    return SL.listing_references(_t(spark, folder, "listing_pages"))


def listing_dates(spark, folder):
    return SL.listing_dates(_t(spark, folder, "listing_pages"))


def page_markers(spark, folder):
    return L.page_markers(_t(spark, folder, "listing_pages"))


def pages_in_range(spark, folder, lo=RANGE_LO, hi=RANGE_HI):
    return L.pages_in_range(page_markers(spark, folder).checkpoint(eager=True), lo, hi)


def references_to_fetch(spark, folder, lo=RANGE_LO, hi=RANGE_HI):
    return L.references_to_fetch(_t(spark, folder, "listing_pages"), lo, hi)


def new_references(spark, folder, lo=RANGE_LO, hi=RANGE_HI):
    return L.new_references(references_to_fetch(spark, folder, lo, hi), _t(spark, folder, "notifications"))


def high_water_mark(spark, folder):
    return M.high_water_mark(_t(spark, folder, "notifications"))


# -- documents ----------------------------------------------------------------

def _parsed(spark, folder):
    return D.parse_documents(_t(spark, folder, "xml_documents"))


def parse_documents(spark, folder):
    return D.judged(_parsed(spark, folder))


def document_notifications(spark, folder):
    return D.document_notifications(_parsed(spark, folder))


def document_hazards(spark, folder):
    return D.document_hazards(_parsed(spark, folder))


def document_countries(spark, folder):
    return D.document_countries(_parsed(spark, folder))


def quarantine_summary(spark, folder):
    return D.quarantine_summary(_parsed(spark, folder))


# -- staging, merge and loads -------------------------------------------------

def stage_documents(spark, folder, batch_id=1):
    store = _store(spark, folder, "stage")
    return LD.stage_documents(store, _t(spark, folder, "xml_documents"), batch_id)


def _given_staging(spark, folder):
    return {name: _t(spark, folder, name) for name in STAGING_TABLES}


def merge_staging(spark, folder):
    store = _store(spark, folder, "merge", TARGET_TABLES)
    return LD.merge_staging(store, _given_staging(spark, folder))


def _merged_store(spark, folder, tables=TARGET_TABLES) -> TableStore:
    store = _store(spark, folder, "merge", TARGET_TABLES)
    LD.merge_tables(store, _given_staging(spark, folder), tables=tables, count=False)
    return store


def upsert_notifications(spark, folder):
    return _merged_store(spark, folder, ("notifications",)).read("notifications")


def replace_countries(spark, folder):
    return _merged_store(spark, folder, ("notifications", "countries")).read("countries")


def replace_hazards(spark, folder):
    return _merged_store(spark, folder, ("notifications", "hazards")).read("hazards")


def latest_staged_notifications(spark, folder):
    return M.latest_staged_notifications(_t(spark, folder, "stg_notifications"))


def invalid_staging_dates(spark, folder):
    return M.invalid_staging_dates(_t(spark, folder, "stg_notifications"), _t(spark, folder, "stg_hazards"))


def orphan_staged_children(spark, folder):
    latest = M.latest_staged_notifications(_t(spark, folder, "stg_notifications"))
    parents = M.merged_parent_references(_t(spark, folder, "notifications"), latest)
    return M.orphan_staged_children(_t(spark, folder, "stg_hazards"), _t(spark, folder, "stg_countries"), parents)


def check_target_integrity(spark, folder):
    return M.check_target_integrity(
        _t(spark, folder, "notifications"), _t(spark, folder, "hazards"), _t(spark, folder, "countries")
    )


def staging_refusals(spark, folder):
    return ST.staging_refusals({n: _t(spark, folder, n) for n in STAGING_TABLES})


def staged_batch_counts(spark, folder):
    return M.staged_batch_counts(*[_t(spark, folder, n) for n in STAGING_TABLES])


def load_between_dates(spark, folder, lo=RANGE_LO, hi=RANGE_HI, batch_id=1):
    store = _store(spark, folder, "load", TARGET_TABLES)
    return LD.load_between_dates(
        store, _t(spark, folder, "listing_pages"), _t(spark, folder, "xml_documents"), lo, hi, batch_id
    )


def load_latest(spark, folder, as_of=dt.date(2025, 2, 1), batch_id=2):
    store = _store(spark, folder, "load", TARGET_TABLES)
    return LD.load_latest(
        store, _t(spark, folder, "listing_pages"), _t(spark, folder, "xml_documents"), as_of, batch_id
    )


def refresh_reports(spark, folder, lo=RANGE_LO, hi=RANGE_HI, batch_id=1):
    store = _store(spark, folder, "refresh", TARGET_TABLES)
    return RF.refresh_reports(
        store, _t(spark, folder, "listing_pages"), _t(spark, folder, "xml_documents"), lo, hi, batch_id
    )


def load_backlog(spark, folder):
    return A.load_backlog(listing_references(spark, folder), _parsed(spark, folder), _t(spark, folder, "notifications"))


def merge_changes(spark, folder):
    return A.merge_changes(_t(spark, folder, "notifications"), latest_staged_notifications(spark, folder))


def notification_history(spark, folder):
    return H.notification_history(_t(spark, folder, "notifications"), _t(spark, folder, "stg_notifications"))


def backfill_monthly(spark, folder, lo=dt.date(1997, 1, 1), hi=dt.date(2006, 12, 31), batch_id=1):
    store = _store(spark, folder, "backfill")
    return LD.backfill_monthly(
        store, _t(spark, folder, "listing_pages"), _t(spark, folder, "xml_documents"), lo, hi, batch_id
    )


def load_stream(spark, folder):
    store = _store(spark, folder, "stream", TARGET_TABLES)
    stream = LS.document_stream(spark, folder, glob="xml_documents.parquet")
    return LS.load_stream(store, stream, f"{store.root}/_stream")


def clear_tables(spark, folder, action="truncate"):
    store = _store(spark, folder, "clear", [*TARGET_TABLES, *STAGING_TABLES])
    return LD.clear_tables(store, action)


def create_tables(spark, folder):
    """Create the tables that a location with loaded notifications lacks."""
    return LD.create_tables(_store(spark, folder, "create", TARGET_TABLES))


# -- facts and reports ----------------------------------------------------------

def _facts(spark, folder) -> DataFrame:
    return FT.build_fact_table(
        _t(spark, folder, "notifications"), _t(spark, folder, "countries"), _t(spark, folder, "hazards")
    )


def _years(spark, folder) -> DataFrame:
    return _t(spark, folder, "notifications").select(F.year("notification_date").alias("year"))


def _filtered(spark, folder, role="all"):
    return R.filter_facts(_facts(spark, folder), R.FactFilter(role=role), _years(spark, folder))


def build_fact_table(spark, folder):
    path = scratch_location(spark, "facts")
    FT.write_fact_table(_facts(spark, folder), path)
    return FT.read_fact_table(spark, path)


def dashboard_update(spark, folder):
    return DB.dashboard_update(_facts(spark, folder), years=_years(spark, folder))


def country_totals(spark, folder):
    return R.country_totals(_filtered(spark, folder))


def reporter_totals(spark, folder):
    return R.country_totals(_filtered(spark, folder, "reporter"))


def origin_totals(spark, folder):
    return R.country_totals(_filtered(spark, folder, "origin"))


def distribution_totals(spark, folder):
    return R.country_totals(_filtered(spark, folder, "distribution"))


def hazard_totals(spark, folder):
    return R.hazard_totals(_filtered(spark, folder))


def yearly_totals(spark, folder):
    return R.yearly_totals(_filtered(spark, folder))


def country_yearly_totals(spark, folder, country="Norvalia"):
    return R.yearly_totals(_filtered(spark, folder), country)


def year_country_totals(spark, folder):
    return R.year_country_totals(_filtered(spark, folder))


def yearly_median(spark, folder):
    return R.yearly_median(R.year_country_totals(_filtered(spark, folder)))


def most_common_hazard(spark, folder):
    return R.most_common_hazard(_filtered(spark, folder))


def rising_hazards(spark, folder):
    return R.rising_hazards(*[_t(spark, folder, n) for n in ("notifications", "countries", "hazards")])


def report_cube(spark, folder):
    """Write the totals for every choice of filters, and read them back."""
    path = scratch_location(spark, "report-cube")
    R.report_cube(_facts(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def _surveyed(spark, folder):
    return [_t(spark, folder, n) for n in ("notifications", "hazards", "countries")]


def import_control_list(spark, folder):
    return SV.import_control_list(*_surveyed(spark, folder))


def outbreaks(spark, folder):
    return SV.outbreaks(*_surveyed(spark, folder))


def trade_routes(spark, folder):
    return SV.trade_routes(_t(spark, folder, "countries"))


def result_levels(spark, folder):
    return SV.result_levels(_t(spark, folder, "hazards"))


def level_trends(spark, folder):
    return SM.level_trends(SM.yearly_levels(_t(spark, folder, "hazards")))


def home_and_abroad(spark, folder, lo=None, hi=None):
    return SM.home_and_abroad(SM.yearly_roles(_t(spark, folder, "countries")), lo, hi)


def notification_forecast(spark, folder):
    return SV.notification_forecast(_t(spark, folder, "notifications"), _t(spark, folder, "hazards"))


def countries_above_threshold(spark, folder, threshold=50):
    return R.countries_above(country_totals(spark, folder), threshold)


def country_box_stats(spark, folder, threshold=50):
    return R.country_box_stats(R.countries_above(country_totals(spark, folder), threshold))


def year_domain(spark, folder):
    return R.year_domain(_facts(spark, folder))


def category_options(spark, folder):
    return R.options(_t(spark, folder, "notifications").select("notification_category"), "notification_category")


def hazard_options(spark, folder):
    return R.options(
        _t(spark, folder, "hazards").select(F.col("category").alias("hazard_category")), "hazard_category"
    )


def reporter_countries(spark, folder):
    return FT.reporter_countries(_t(spark, folder, "notifications"))
