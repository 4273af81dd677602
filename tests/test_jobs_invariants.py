"""Invariants of whole jobs on the small tables: round trips, additivity and consistency."""

import pytest

from glint.plans import web


def test_sources_are_consistent_with_kept_hits(spark, sf0001):
    kept = web.top_unique_hits(spark, sf0001).filter("position >= 1").groupBy("search_id").count()
    sources = web.collect_sources(spark, sf0001)
    joined = sources.join(kept, "search_id").collect()
    assert len(joined) == sources.count() == kept.count()
    for r in joined:
        assert r.sources_count == r["count"] and r.usable + r.errors_count == r.sources_count
        assert r.failed == (r.usable == 0)


def test_each_call_adds_to_the_same_history_log(spark, sf0001):
    first, second = (web.append_history(spark, sf0001).select("entry_id").collect() for _ in range(2))
    logged = [r[0] for r in spark.read.parquet(web.history_log_path(spark)).select("entry_id").collect()]
    assert len(first) == len(second) > 0 and len(set(logged)) == len(logged)
    assert {r[0] for r in first + second} <= set(logged)
