"""Sales filter, report jobs, ingest and incremental loads, and storage helpers."""
