"""Mapping from column names to business-facing display headers."""

from fieldreach.plans.reports.disposition import TOTAL, ZONES, share_column

# Overrides for headers that differ from the title-cased column name. Spelling follows the business convention.
HEADERS = {
    "application_no": "Allocated Accounts",
    "accounts": "Allocated Accounts",
    "opening_pos": "OpeningPos",
    "state_name": "State",
    "zone_name": "Zone",
    "cluster_name": "Cluster",
    "risk_segment_1": "Risk Segmentation 1",
    "risk_segment_2": "Risk Segmentation 2",
    "click_to_ftd_calls": "FTD Click to Call",
    "click_to_ftd_calls_pct": "click_to_ftd_calls%",
    "total_ftd_calls": "FTD Total Call",
    "total_ftd_calls_pct": "FTD Total Calls%",
    "ftd_visits": "FTD Visit",
    "ftd_visits_pct": "FTD Visit%",
    "call_coverage": "Unique Call Attempt",
    "visit_coverage": "Unique Visit Attempt",
    "total_coverage": "Unique Total Attempt",
    "call_coverage_pct": "Call Coverage%",
    "visit_coverage_pct": "Visit Coverage %",
    "total_coverage_pct": "Total Coverage%",
    "called": "Call Coverage",
    "visited": "Visit Coverage",
    **{share_column(zone): f"{zone} %" for zone in (*ZONES, TOTAL)},
}


def header(column: str) -> str:
    """Return a column's display header, e.g. ``Officer Emp Id`` for ``officer_emp_id``."""
    return HEADERS.get(column, column.replace("_", " ").title())
