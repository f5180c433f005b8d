"""Reference SQL (DuckDB dialect) that states what some reports return.

Each ``sql/<name>.sql`` file is one query over the raw tables, registered as
views under their own names.  A query may read other reference queries by
name; ``query(name)`` prefixes the ones it needs as CTEs, in dependency
order.  The tests compare every report that has a file with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Reference queries each query reads, beyond the raw tables.
DEPENDS: dict[str, tuple[str, ...]] = {
    "budget_rollup": ("item_history",),
    "current_client_attributes": ("client_mapping",),
    "meta_ads_daily": ("client_mapping",),
    "meta_ads_daily_latest": ("client_mapping",),
    "campaign_spend": ("meta_ads_daily",),
    "meta_spend_leads": ("meta_ads_daily", "current_clients"),
    "meta_spend_leads_latest_mapping": ("meta_ads_daily", "current_clients"),
    "current_clients": ("client_mapping",),
    "google_daily_spend": ("client_mapping",),
    "google_spend_by_ad_group": ("client_mapping",),
    "monthly_client_leads_spend": ("meta_spend_leads",),
    "campaign_cost_per_lead": ("meta_spend_leads",),
    "client_kpis": ("meta_spend_leads",),
    "appointment_outcomes": ("client_mapping",),
    "budget_tracker_full": ("meta_ads_daily", "google_daily_spend"),
    "budget_pacing_monthly": ("budget_tracker_full",),
    "location_metrics_by_client": ("client_mapping",),
    "listing_metrics_monthly": ("client_mapping",),
    "eligible_locations": ("listing_locations_flat",),
    "eligible_board_items": ("board_items",),
    "leads_and_spend_latest_mapping": ("client_mapping", "campaign_spend"),
    "leads_and_spend": ("client_mapping", "campaign_spend"),
    "unmapped_sources": ("client_mapping",),
    "client_coverage": ("meta_spend_leads", "current_clients"),
    "location_daily_upsert": ("location_metrics",),
    "location_upsert_changes": ("location_metrics",),
    "location_load_report": ("location_metrics", "eligible_locations"),
    "board_cell_updates": ("eligible_board_items", "client_kpis"),
    "board_kpi_sync": ("eligible_board_items", "client_kpis"),
    "sync_summary": ("board_items", "client_kpis"),
    "first_board_items": ("eligible_board_items",),
    "rolling_client_kpis": ("meta_spend_leads",),
    "ad_account_mismatches": ("client_mapping", "meta_ads_daily"),
    "attribution_match_rates": ("meta_ads_daily", "current_clients"),
    "client_daily_events": ("client_mapping",),
    "budget_tracker": ("budget_rollup", "google_daily_spend"),
    "client_daily_summary": ("event_report_rollup", "ads_overview"),
    "google_spend_leads": ("client_mapping", "current_clients"),
    "client_scorecard_monthly": ("client_mapping",),
    "spend_reconciliation": ("client_mapping", "meta_ads_daily", "google_daily_spend"),
    "lead_source_costs": ("client_mapping", "current_clients", "meta_ads_daily_latest", "google_spend_by_ad_group"),
    "tracking_outages": ("client_mapping", "current_clients", "meta_ads_daily_latest", "google_daily_spend"),
}

# Building blocks that are not reports of their own.
_HELPERS = {"current_clients"}


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    for dep in DEPENDS.get(name, ()):
        _order(dep, seen)
    if name not in seen:
        seen.append(name)


def query(name: str) -> str:
    """The full SQL of ``name`` with the queries it reads inlined as CTEs."""
    chain: list[str] = []
    _order(name, chain)
    deps = chain[:-1]
    if not deps:
        return _text(name)
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_text(name)}\n)"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _HELPERS)


def all_queries() -> dict[str, str]:
    return {name: query(name) for name in available()}
