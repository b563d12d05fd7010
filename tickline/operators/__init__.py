"""DataFrame operators: ingestion, corrections, time-series windows, analytics, reports."""
