"""DuckDB reference SQL for queries whose result SQL can state directly.

Each query's SQL lives in ``sql/<query>.sql`` beside this module and reads the landed
tables registered as views under their names. Shared steps (the bookings table, the
flattened and deduplicated spend) are common table expressions prepended here. The
SQL restates the rules independently of the Spark operators and is used to test them.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

# Queries over the bookings table, the spend tables, or the landed tables directly.
_NEEDS_BOOKINGS = {
    "daily_calls_booked_by_source", "bookings_trend_over_time", "cost_per_booking_true_spend", "channel_attribution_split_spend",
    "booking_volume_by_timeslot", "meeting_load_per_employee", "meeting_load_year_aware",
    "bookings_transform", "attribute_channel", "utm_quality_profile", "booking_outcomes_by_source", "daily_funnel_summary",
    "spend_booking_lag",
}
_NEEDS_SPEND = {
    "cost_per_booking_true_spend", "channel_attribution_split_spend", "flatten_spend", "spend_transform", "spend_dedup_keep_last",
    "spend_conflicts", "spend_dedup_stats", "spend_overlap_profile", "spend_conflict_sample",
    "daily_funnel_summary", "spend_booking_lag",
}
_STANDALONE = {"lead_owner_missing_rate", "dead_letter_routing", "host_double_bookings"}


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text().strip()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over the landed tables."""
    out = {}
    for name in sorted(_NEEDS_BOOKINGS | _NEEDS_SPEND | _STANDALONE):
        ctes = []
        if name in _NEEDS_BOOKINGS:
            ctes.append(_strip_comments(_read("_bookings")))
        if name in _NEEDS_SPEND:
            ctes.append(_strip_comments(_read("_spend")))
        body = _read(name)
        out[name] = f"WITH {', '.join(ctes)}\n{body}" if ctes else body
    return out
