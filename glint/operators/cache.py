"""Expiring cache semantics replayed over a log of cache lookups.

Two questions about the same request log:

- *Lookup*: every successful request writes its value; what was the latest
  unexpired write for the key at each request?  One as-of lookup.
- *Replay*: only a successful *miss* stores a value, a hit does not extend
  it and a failure stores nothing.  The stores form a chain per key:
  the first successful request, then the first successful request at or
  after ``store + TTL``, and so on.  The successor of every successful
  request comes from a forward as-of lookup; the chain from the first store
  is then found by pointer doubling (about ``2 log2(chain length)`` joins
  keyed by request), and every request is classified by a backward as-of
  lookup against the stores.  No step groups a whole key into one task.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glint.operators.asof import asof_lookup

# Expiry per cache layer; None never expires.
LAYER_TTL = {"search": datetime.timedelta(days=1), "page": datetime.timedelta(days=7), "llm": None}


def ttl_seconds(layer: Column, ttl: dict = LAYER_TTL) -> Column:
    """TTL in seconds per layer; NULL means no expiry."""
    out = None
    for name, span in ttl.items():
        value = F.lit(None).cast("double") if span is None else F.lit(span.total_seconds())
        out = F.when(layer == name, value) if out is None else out.when(layer == name, value)
    return out.otherwise(F.lit(None).cast("double"))


def _unexpired(ts: Column, written: Column, ttl: Column) -> Column:
    return ttl.isNull() | (F.unix_micros(ts) < F.unix_micros(written) + (ttl * 1_000_000).cast("long"))


def lookup_unexpired(requests: DataFrame, ttl: dict = LAYER_TTL, slice_seconds: int = 3600) -> DataFrame:
    """Per request: the latest earlier write of its key (every ok request writes) if unexpired."""
    base = requests.select("request_id", "key", "layer", "ts", F.col("ts").alias("__t"),
                           F.col("request_id").alias("__o"))
    writes = requests.filter("ok").select("key", F.col("ts").alias("__t"), F.col("request_id").alias("__o"),
                                          F.col("value").alias("w_value"), F.col("ts").alias("w_ts"))
    found = asof_lookup(base, writes, "key", ["w_value", "w_ts"], "backward", slice_seconds)
    live = F.col("hit").isNotNull() & _unexpired(F.col("ts"), F.col("hit.w_ts"), ttl_seconds(F.col("layer"), ttl))
    return found.select("request_id", live.alias("found"), F.when(live, F.col("hit.w_value")).alias("value"),
                        F.when(live, F.col("hit.w_ts")).alias("written_at"))


def store_chain(ok: DataFrame) -> DataFrame:
    """(key, request_id) of the stores of each key, by path doubling.

    ``ok`` has (key, request_id, ts, nxt), ``nxt`` being the successor store
    candidate of each successful request (NULL at the end).  After round k the
    found set holds the first 2^k stores of the chain and the jump table maps
    each request 2^k steps ahead; the loop ends when a round adds nothing,
    which means the chain is complete.  Each round is checkpointed to cut
    lineage.
    """
    chain = ok.groupBy("key").agg(F.min_by("request_id", F.struct("ts", "request_id")).alias("request_id"))
    jump = ok.select("request_id", F.col("nxt").alias("j")).checkpoint(eager=True)
    chain = chain.checkpoint(eager=True)
    size = chain.count()
    while True:
        reached = chain.join(jump, "request_id").filter(F.col("j").isNotNull()).select("key", F.col("j").alias("request_id"))
        grown = chain.unionByName(reached).distinct().checkpoint(eager=True)
        new_size = grown.count()
        chain = grown
        if new_size == size:
            return chain
        size = new_size
        jump = (jump.alias("a").join(jump.alias("b"), F.col("a.j") == F.col("b.request_id"), "left")
                .select(F.col("a.request_id"), F.col("b.j").alias("j"))).checkpoint(eager=True)


def replay(requests: DataFrame, ttl: dict = LAYER_TTL, slice_seconds: int = 3600) -> DataFrame:
    """Hit or miss of every request under per-layer expiry, with the value served on a hit."""
    from glint.session import shared_base_dir

    shared_base_dir(requests.sparkSession)
    ttl_s = ttl_seconds(F.col("layer"), ttl)
    ok = requests.filter("ok").select("key", "request_id", "ts", ttl_s.alias("ttl"))
    # Successor candidate: the first ok request of the key at or after ts + TTL (none without expiry).
    probes = ok.filter(F.col("ttl").isNotNull()).select(
        "key", "request_id", (F.col("ts") + F.make_dt_interval(secs=F.col("ttl"))).alias("__t"),
        F.col("request_id").alias("__o"))
    targets = ok.select("key", F.col("ts").alias("__t"), F.col("request_id").alias("__o"),
                        F.col("request_id").alias("target"))
    nxt = asof_lookup(probes, targets, "key", ["target"], "forward", slice_seconds) \
        .select("request_id", F.col("hit.target").alias("nxt"))
    stores = store_chain(ok.join(nxt, "request_id", "left"))
    store_rows = requests.join(stores.select("request_id"), "request_id", "left_semi").select(
        "key", F.col("ts").alias("__t"), F.col("request_id").alias("__o"), F.col("value").alias("s_value"),
        F.col("ts").alias("s_ts"))
    base = requests.select("request_id", "key", "layer", "ts", F.col("ts").alias("__t"), F.col("request_id").alias("__o"))
    found = asof_lookup(base, store_rows, "key", ["s_value", "s_ts"], "backward", slice_seconds)
    hit = F.col("hit").isNotNull() & _unexpired(F.col("ts"), F.col("hit.s_ts"), ttl_seconds(F.col("layer"), ttl))
    return found.select("request_id", "key", F.when(hit, F.lit("hit")).otherwise(F.lit("miss")).alias("result"),
                        F.when(hit, F.col("hit.s_value")).alias("served_value"))
