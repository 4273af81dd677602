"""Monitoring queries over the metric event log (batch forms)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glint.operators import monitoring as M
from glint.sources.tables import read_table


def _events(spark, data_dir):
    return read_table(spark, data_dir, "metric_events")


def event_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of cache events by layer and result and of errors by kind, each event counted once."""
    return M.event_counters(_events(spark, data_dir))


EVENT_COUNTERS_SQL = """
SELECT metric, labels['layer'] AS layer, labels['result'] AS result, labels['kind'] AS kind, sum(value) AS total
FROM (SELECT DISTINCT ON (event_id) * FROM metric_events
      WHERE metric IN ('cache_events_total', 'errors_total') ORDER BY event_id)
GROUP BY ALL
"""


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative request-latency histogram over fixed bounds, with sum and count."""
    return M.latency_histogram(_events(spark, data_dir))


def windowed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per minute over five-minute windows sliding by one minute, per label set."""
    return M.windowed_rates(_events(spark, data_dir))


WINDOWED_RATES_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM metric_events
           WHERE metric IN ('cache_events_total', 'errors_total') ORDER BY event_id),
w AS (SELECT date_trunc('minute', ts) - INTERVAL (k) MINUTE AS window_start, metric,
             labels['layer'] AS layer, labels['result'] AS result, labels['kind'] AS kind
      FROM e, range(0, 5) r(k))
SELECT window_start, metric, layer, result, kind, count(*) AS n, count(*) / 5.0 AS rate_per_min
FROM w GROUP BY ALL
"""


def windowed_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile latency per sliding five-minute window, from histogram buckets."""
    return M.windowed_latency_quantiles(_events(spark, data_dir))


def error_rate_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute-by-minute alert state of the five-minute error rate (threshold 0.05 per second)."""
    return M.error_rate_alert(_events(spark, data_dir))


LATENCY_HISTOGRAM_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM metric_events
           WHERE metric = 'request_latency_seconds' AND value IS NOT NULL ORDER BY event_id),
b AS (SELECT unnest([0.1, 0.3, 0.5, 1.0, 2.0, 5.0, 10.0, 20.0, 30.0, 60.0, NULL]) AS le)
SELECT CAST(b.le AS DOUBLE) AS le, (SELECT count(*) FROM e WHERE b.le IS NULL OR e.value <= b.le) AS cumulative,
       (SELECT coalesce(sum(value), 0.0) FROM e) AS sum, (SELECT count(*) FROM e) AS count
FROM b
"""
