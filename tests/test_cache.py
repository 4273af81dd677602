"""Cache replay and lookup against a sequential brute-force replay of the same requests."""

import datetime

import pandas as pd
import pytest

from glint.operators import cache

TTL = {"search": datetime.timedelta(days=1), "page": datetime.timedelta(days=7), "llm": None}


def brute_replay(pdf: pd.DataFrame) -> dict:
    out = {}
    for _, g in pdf.sort_values(["ts", "request_id"]).groupby("key", sort=False):
        stored = None
        for r in g.itertuples():
            ttl = TTL[r.layer]
            if stored is not None and (ttl is None or r.ts < stored[0] + ttl):
                out[r.request_id] = ("hit", stored[1])
            else:
                out[r.request_id] = ("miss", None)
                if r.ok:
                    stored = (r.ts, r.value)
    return out


def brute_lookup(pdf: pd.DataFrame) -> dict:
    out = {}
    for _, g in pdf.sort_values(["ts", "request_id"]).groupby("key", sort=False):
        last = None
        for r in g.itertuples():
            ttl = TTL[r.layer]
            if last is not None and (ttl is None or r.ts < last[0] + ttl):
                out[r.request_id] = (True, last[1], last[0])
            else:
                out[r.request_id] = (False, None, None)
            if r.ok:
                last = (r.ts, r.value)
    return out


def _ts(x):
    return pd.Timestamp("2026-01-01", tz="UTC") + pd.Timedelta(days=x)


def test_replay_known_sequence(spark):
    # one key with requests at days 0, 0.6, 1.2, 1.8, 2.3 under a one-day expiry
    rows = [(i, _ts(d).to_pydatetime(), "search", "search:k", True, f"v{i}") for i, d in enumerate([0, 0.6, 1.2, 1.8, 2.3])]
    df = spark.createDataFrame(rows, "request_id long, ts timestamp, layer string, key string, ok boolean, value string")
    got = {r.request_id: r.result for r in cache.replay(df, slice_seconds=6 * 3600).collect()}
    assert [got[i] for i in range(5)] == ["miss", "hit", "miss", "hit", "miss"]


@pytest.mark.parametrize("slice_seconds", [3600, 86400 * 3])
def test_replay_and_lookup_match_brute_force(spark, sf001, slice_seconds):
    requests = spark.read.parquet(f"{sf001}/cache_requests.parquet")
    pdf = requests.toPandas()
    want = brute_replay(pdf)
    got = {r.request_id: (r.result, r.served_value)
           for r in cache.replay(requests, slice_seconds=slice_seconds).collect()}
    assert got == want
    want_lookup = brute_lookup(pdf)
    got_lookup = {r.request_id: (r.found, r.value, pd.Timestamp(r.written_at, tz="UTC") if r.written_at else None)
                  for r in cache.lookup_unexpired(requests, slice_seconds=slice_seconds).collect()}
    assert {k: v[:2] for k, v in got_lookup.items()} == {k: v[:2] for k, v in want_lookup.items()}
