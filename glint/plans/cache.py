"""Cache request log queries: expiry-aware replay and unexpired lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glint.operators import cache
from glint.session import materialize
from glint.sources.tables import read_table


def ttl_cache_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request labelled hit or miss under per-layer expiry, with the value served on a hit."""
    requests = read_table(spark, data_dir, "cache_requests")
    return materialize(cache.replay(requests), spark, "cache-replay")


def cache_lookup_unexpired(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, the latest earlier write of its key that had not expired."""
    return cache.lookup_unexpired(read_table(spark, data_dir, "cache_requests"))
