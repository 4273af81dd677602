"""Streaming jobs over the input tables: each runs every available file to completion and can be restarted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glint.session import job_dir
from glint.streaming import cache as SC
from glint.streaming import ingest as SI
from glint.streaming import monitoring as SM
from glint.streaming.sources import stream_table


def event_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of cache events and errors, read as a stream with checkpointed state."""
    base = job_dir(spark, "event-counters")
    events = stream_table(spark, data_dir, "metric_events")
    return SM.run_event_counters(spark, events, f"{base}/totals", f"{base}/checkpoint")


def windowed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per minute over sliding five-minute windows, as an event-time stream; late events count."""
    base = job_dir(spark, "windowed-rates")
    events = stream_table(spark, data_dir, "metric_events")
    return SM.run_windowed_rates(spark, events, f"{base}/rates", f"{base}/checkpoint")


def error_rate_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute-by-minute alert state kept up to date from the event stream, with state-change notifications."""
    base = job_dir(spark, "error-alert")
    events = stream_table(spark, data_dir, "metric_events")
    return SM.run_error_rate_alert(spark, events, f"{base}/alerts", f"{base}/checkpoint")


def ttl_cache_replay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache replay as a stream with per-key state."""
    base = job_dir(spark, "cache-replay-stream")
    requests = stream_table(spark, data_dir, "cache_requests")
    return SC.run_ttl_replay(spark, requests, f"{base}/labels", f"{base}/checkpoint")


def incremental_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review shards ingested as a stream into the typed table, once per review_id, bad ratings quarantined."""
    base = job_dir(spark, "review-ingest")
    shards = stream_table(spark, data_dir, "reviews")
    return SI.run_review_ingest(spark, shards, f"{base}/typed", f"{base}/quarantine", f"{base}/checkpoint")
