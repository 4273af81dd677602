"""Exact interpolated quantiles per group without holding a group's values in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer.  Here the work is split in passes that stay bounded:

1. Per group: count, min, max and an approximate quantile sketch
   (``percentile_approx`` with accuracy A, rank error at most n / A).
2. Each wanted order statistic is bracketed: groups with at most 4A values use
   [min, max]; larger groups use sketch values 2/A below and above the
   quantile, whose ranks are then guaranteed to enclose it.
3. Values inside a bracket are counted per distinct value (combined on the map
   side, so a value repeated millions of times is one row), values below it
   are counted, and cumulative counts over the few distinct bracket values
   give the exact order statistics.

The result is the linear interpolation between order statistics used by
``percentile`` and ``quantile_cont``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


def exact_quantiles(df: DataFrame, groups: list[str], value: str, qs, accuracy: int = DEFAULT_ACCURACY,
                    prefix: str = "q") -> DataFrame:
    """Per group: ``n`` (non-NULL values) and one column ``<prefix><i>`` per quantile in ``qs``."""
    qs = list(qs)
    groups = list(groups)
    clean = df.select(*groups, F.col(value).cast("double").alias("__x"))
    clean = clean.filter(F.col("__x").isNotNull() & ~F.isnan("__x"))
    if not groups:
        clean = clean.withColumn("__all", F.lit(0))
    keys = groups or ["__all"]
    margin = 2.0 / accuracy
    probes = sorted({min(max(q + d, 0.0), 1.0) for q in qs for d in (-margin, margin)})
    sketch = clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__x").alias("__min"), F.max("__x").alias("__max"),
        F.percentile_approx("__x", probes, accuracy).alias("__p"))
    small = F.col("__n") <= 4 * accuracy
    cols = []
    for i, q in enumerate(qs):
        lo = F.col("__p")[probes.index(min(max(q - margin, 0.0), 1.0))]
        hi = F.col("__p")[probes.index(min(max(q + margin, 0.0), 1.0))]
        cols.append(F.struct(F.lit(i).alias("i"), F.when(small, F.col("__min")).otherwise(lo).alias("lo"),
                             F.when(small, F.col("__max")).otherwise(hi).alias("hi")))
    bounds = sketch.select(*keys, "__n", F.array(*cols).alias("__b"))
    # One row per (group, quantile, value side): below the bracket, or a distinct value inside it.
    tagged = clean.join(bounds, keys).select(*keys, "__n", F.inline("__b"), "__x")
    below = F.col("__x") < F.col("lo")
    inside = (F.col("__x") >= F.col("lo")) & (F.col("__x") <= F.col("hi"))
    per_value = (tagged.filter(below | inside)
                 .select(*keys, "__n", "i", F.when(below, F.lit(None)).otherwise(F.col("__x")).alias("v"))
                 .groupBy(*keys, "__n", "i", "v").agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy(*keys, "i").orderBy(F.asc_nulls_first("v")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_value.withColumn("__end", F.sum("c").over(w)).withColumn("__start", F.col("__end") - F.col("c"))
    qcol = F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1)
    h = (F.col("__n") - 1) * qcol
    k_lo, k_hi = F.floor(h), F.ceil(h)
    def hit(k):
        return F.col("v").isNotNull() & (F.col("__start") <= k) & (k < F.col("__end"))

    picked = ranked.groupBy(*keys, "__n", "i").agg(
        F.max(F.when(hit(k_lo), F.col("v"))).alias("a"), F.max(F.when(hit(k_hi), F.col("v"))).alias("b"),
        F.first(h - F.floor(h)).alias("f"))
    value_q = F.col("a") + (F.col("b") - F.col("a")) * F.col("f")
    wide = picked.groupBy(*keys, "__n").pivot("i", list(range(len(qs)))).agg(F.first(value_q))
    out = wide.select(*keys, F.col("__n").alias("n"), *[F.col(str(i)).alias(f"{prefix}{i}") for i in range(len(qs))])
    return out.drop("__all") if not groups else out
