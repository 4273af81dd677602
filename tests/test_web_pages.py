"""Pages of search hits against a plain search for the latest fetch, and the times of logged summaries."""

import datetime

from pyspark.sql import functions as F

from glint.operators import web as W
from glint.plans import web


def _latest(pages):
    best = {}
    for url, at, status, html in pages:
        if status == 200 and html is not None:
            key = (at is not None, at or datetime.datetime.min, len(html), html)
            best[url] = max(best.get(url, key), key)
    return {url: key[-1] for url, key in best.items()}


def test_latest_page_of_small_rows(spark):
    day = [datetime.datetime(2026, 1, d) for d in (1, 2, 3)]
    pages = [("a", day[0], 200, "old"), ("a", day[1], 200, "new"), ("a", day[1], 200, "newer"), ("a", day[2], 500, "error"),
             ("a", day[2], 200, None), ("b", None, 200, "undated"), ("b", None, 200, "undated"), ("c", day[0], 404, "gone"), (None, day[0], 200, "x")]
    hits = [(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (2, 2, "missing"), (3, 1, "a"), (4, 0, None)]
    got = W.attach_pages(spark.createDataFrame([(*h, "t") for h in hits], "search_id long, position int, address string, title string"),
                         spark.createDataFrame(pages, "url string, fetched_at timestamp, status int, html string")).collect()
    assert sorted((r.search_id, r.position, r.html, r.error) for r in got if r.html) == \
        [(1, 1, "newer", None), (1, 2, "undated", None), (3, 1, "newer", None)]
    assert sorted((r.search_id, r.position, r.fetched, r.error) for r in got if not r.html) == \
        [(2, 1, False, "fetch failed"), (2, 2, False, "fetch failed")]


def test_attached_pages_equal_a_plain_search(spark, sf001):
    pages = [tuple(r) for r in spark.read.parquet(f"{sf001}/web_pages.parquet").select("url", "fetched_at", "status", "html").collect()]
    latest = _latest(pages)
    got = web.attach_pages(spark, sf001).collect()
    assert len(got) == web.top_unique_hits(spark, sf001).filter(F.col("position") >= 1).count() > 0
    for r in got:
        assert r.html == latest.get(r.address) and r.fetched == (r.html is not None)
        assert r.error == (None if r.fetched else "fetch failed")
