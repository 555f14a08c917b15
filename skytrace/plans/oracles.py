"""Independent SQL statements of results DuckDB can state from the input tables alone.

Queries that decode snapshot bodies (gzip, JSON) have no entry here; tests
check those against brute-force Python versions instead.
"""

from skytrace.operators import acquire
from skytrace.sources import landing

ORACLE_SQL: dict[str, str] = {
    "parse_fetch_log": acquire.PARSE_FETCH_LOG_SQL,
    "fetch_outcomes": acquire.FETCH_OUTCOMES_SQL,
    "fetch_run_summary": acquire.FETCH_RUN_SUMMARY_SQL,
    "fetch_error_summary": acquire.FETCH_ERROR_SUMMARY_SQL,
    "snapshot_manifest": acquire.SNAPSHOT_MANIFEST_SQL,
    "pending_snapshots": acquire.PENDING_SNAPSHOTS_SQL,
    "retry_backlog": acquire.RETRY_BACKLOG_SQL,
    "list_snapshot_files": landing.LIST_SNAPSHOT_FILES_SQL,
}
