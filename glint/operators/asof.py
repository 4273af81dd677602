"""As-of lookups per key without collecting a key's rows into one task.

Rows are cut into (key, time slice) groups; inside a slice a window finds the
nearest earlier (or later) match, and a small per-key table of slice
summaries carries the nearest match across slice boundaries.  A hot key is
therefore spread over as many tasks as it has slices, and the carry table
holds one row per key and slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _slice(t: Column, slice_seconds: int) -> Column:
    return F.floor(F.unix_micros(t) / F.lit(slice_seconds * 1_000_000)).cast("long")


def asof_lookup(probes: DataFrame, matches: DataFrame, key: str, payload: list[str], direction: str = "backward",
                slice_seconds: int = 3600) -> DataFrame:
    """For each probe, the payload of the nearest match of the same key.

    Both frames carry ``key``, ``__t`` (timestamp) and ``__o`` (a long
    tie-break, unique per row).  ``backward``: the latest match strictly before
    the probe in (__t, __o) order.  ``forward``: the earliest match with
    ``__t`` at or after the probe's ``__t``.  Returns the probe rows with a
    struct column ``hit`` (NULL when there is none).
    """
    pay = F.struct(*[F.col(c) for c in payload], F.col("__t").alias("__mt"), F.col("__o").alias("__mo"))
    p = probes.select(*[F.col(c) for c in probes.columns], F.lit(None).cast(matches.select(pay).schema[0].dataType)
                      .alias("__pay"), F.lit(0).alias("__side"))
    m_cols = [F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in probes.columns if c not in (key, "__t", "__o")]
    m = matches.select(F.col(key), F.col("__t"), F.col("__o"), *m_cols, pay.alias("__pay"), F.lit(1).alias("__side"))
    both = p.unionByName(m.select(*p.columns)).withColumn("__s", _slice(F.col("__t"), slice_seconds))
    if direction == "backward":
        order = [F.col("__t"), F.col("__o"), F.col("__side")]
        frame = (Window.unboundedPreceding, -1)
        inner = F.last("__pay", ignorenulls=True)
        summary = F.max_by("__pay", F.when(F.col("__side") == 1, F.struct("__t", "__o")))
        carry_frame = (Window.unboundedPreceding, -1)
        carry_fn = F.last("__best", ignorenulls=True)
    else:
        order = [F.col("__t"), F.col("__side"), F.col("__o")]
        frame = (0, Window.unboundedFollowing)
        inner = F.first("__pay", ignorenulls=True)
        summary = F.min_by("__pay", F.when(F.col("__side") == 1, F.struct("__t", "__o")))
        carry_frame = (1, Window.unboundedFollowing)
        carry_fn = F.first("__best", ignorenulls=True)
    in_slice = Window.partitionBy(key, "__s").orderBy(*order).rowsBetween(*frame)
    local = both.withColumn("__near", inner.over(in_slice)).filter(F.col("__side") == 0)
    slices = both.groupBy(key, "__s").agg(summary.alias("__best"))
    per_key = Window.partitionBy(key).orderBy("__s").rowsBetween(*carry_frame)
    carry = slices.select(key, "__s", carry_fn.over(per_key).alias("__carry"))
    out = local.join(carry, [key, "__s"], "left")
    return out.select(*probes.columns, F.coalesce("__near", "__carry").alias("hit"))
