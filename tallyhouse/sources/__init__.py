"""Table schemas, scans and table-level maintenance jobs."""
