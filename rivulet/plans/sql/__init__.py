"""DuckDB statements that state, independently of Spark, what each query
returns.  Each file is named after a query it describes and reads the
tables as views under their own names; tests compare the Spark result with
the statement's result."""

from __future__ import annotations

from importlib import resources


# Queries that return the rows of another query's statement.
SAME_ROWS = {
    "account_enrichment_backfill": "account_enrichment",
    "account_snapshot_upsert_backfill": "account_snapshot_upsert",
    "allowlist_message_filter_backfill": "allowlist_message_filter",
    "changelog_retractions_stream": "changelog_retractions",
    "changelog_totals_upsert_sink": "changelog_score_totals",
    "config_change_events_stream": "config_change_events",
    "global_marker_segments_backfill": "global_marker_segments",
    "inactivity_alerts_backfill": "inactivity_alerts",
    "lateness_window_firings_stream": "lateness_window_firings",
    "publish_dedup_backfill": "publish_dedup",
    "purchase_path_alerts_backfill": "purchase_path_alerts",
    "purchase_segments_backfill": "purchase_segments",
}


def oracle_statements() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    folder = resources.files(__name__)
    own = {entry.name[:-4]: entry.read_text(encoding="utf-8")
           for entry in folder.iterdir() if entry.name.endswith(".sql")}
    return own | {name: own[same] for name, same in SAME_ROWS.items()}
