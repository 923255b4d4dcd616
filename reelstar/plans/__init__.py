"""Multi-step jobs: bookmarks, incremental loads, merges and the daily runs."""
