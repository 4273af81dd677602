"""Structured Streaming forms of the counters, window rates, alert, cache replay and review ingest."""
