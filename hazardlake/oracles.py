"""DuckDB SQL stating what each checkable query returns.

Each query's SQL is its own ``.sql`` file beside the code that computes it;
queries that share a derived input start with a shared prefix file (a
``WITH`` clause), and a body starting with ``,`` adds further common table
expressions to it.  The SQL reads the tables as views under their names.
It is written in the plain row-level form (raw joins, then grouping), so
comparing it with the Spark plans also checks their rewrites.

Queries with no entry: those whose output is not fixed (dashboards, the
regression report), approximate ones, ones with free-valued ids, document
parsing and the loads that start from documents (DuckDB has no XML reader).
"""

from __future__ import annotations

from importlib import resources

FACTS = ("operators", "fact_rows")
GDP = ("operators", "gdp_rows")
STAGED = ("operators", "staged_rows")
LISTING = ("operators", "listing_rows")

# query name -> (package folder, shared prefix or None)
ORACLES: dict[str, tuple[str, tuple[str, str] | None]] = {
    "build_fact_table": ("operators", FACTS),
    "country_totals": ("operators", FACTS),
    "reporter_totals": ("operators", FACTS),
    "origin_totals": ("operators", FACTS),
    "distribution_totals": ("operators", FACTS),
    "hazard_totals": ("operators", FACTS),
    "yearly_totals": ("operators", FACTS),
    "country_yearly_totals": ("operators", FACTS),
    "year_country_totals": ("operators", FACTS),
    "yearly_median": ("operators", FACTS),
    "most_common_hazard": ("operators", FACTS),
    "countries_above_threshold": ("operators", FACTS),
    "country_box_stats": ("operators", FACTS),
    "year_domain": ("operators", FACTS),
    "category_options": ("operators", None),
    "hazard_options": ("operators", None),
    "reporter_countries": ("operators", None),
    "gdp_values": ("operators", GDP),
    "notifications_vs_gdp": ("operators", GDP),
    "smoking_vs_gdp": ("operators", GDP),
    "country_profile": ("operators", GDP),
    "country_profile_youth": ("operators", GDP),
    "country_means": ("operators", GDP),
    "gdp_year_domain": ("operators", GDP),
    "gdp_notification_density": ("operators", GDP),
    "gdp_smoking_density": ("operators", GDP),
    "latest_staged_notifications": ("operators", STAGED),
    "upsert_notifications": ("operators", STAGED),
    "orphan_staged_children": ("operators", STAGED),
    "invalid_staging_dates": ("operators", None),
    "check_target_integrity": ("operators", None),
    "staged_batch_counts": ("operators", None),
    "high_water_mark": ("operators", None),
    "merge_changes": ("operators", STAGED),
    "country_coverage": ("operators", None),
    "rising_hazards": ("operators", None),
    "notification_history": ("operators", STAGED),
    "report_cube": ("operators", FACTS),
    "import_control_list": ("operators", None),
    "outbreaks": ("operators", None),
    "trade_routes": ("operators", None),
    "merge_staging": ("plans", STAGED),
    "staging_refusals": ("sources", None),
    "listing_references": ("sources", LISTING),
    "listing_dates": ("sources", LISTING),
    "page_markers": ("operators", LISTING),
    "pages_in_range": ("operators", LISTING),
    "references_to_fetch": ("operators", LISTING),
    "new_references": ("operators", LISTING),
}


def _read(folder: str, name: str) -> str:
    return resources.files(f"hazardlake.{folder}").joinpath(f"{name}.sql").read_text()


def oracle_sql(name: str) -> str:
    """The full DuckDB statement for one query."""
    folder, prefix = ORACLES[name]
    body = _read(folder, name).strip()
    if prefix is None:
        return body
    head = _read(*prefix).strip()
    return f"{head}\n{body}"


def oracle_queries() -> dict[str, str]:
    return {name: oracle_sql(name) for name in ORACLES}
