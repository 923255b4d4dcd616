"""DataFrame operators: scans, deduplication, star tables, checks and reports."""
