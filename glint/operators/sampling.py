"""Seeded, exact and partition-independent splitting, folds and sampling.

Every row gets a seeded 64-bit hash of its id.  Rows are ordered by that hash
(ties by id), which gives a random order that depends only on the seed and
the ids, never on partitioning.  To keep the ordering distributed, hashes are
cut into range buckets (the top bits): per-bucket counts are tiny and tell
each row's offset, so only rows inside one bucket are ever ranked together.
No window spans a whole class.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def seeded_hash(seed: int, id_col: str = "row_id"):
    return F.xxhash64(F.lit(int(seed)), F.col(id_col))


def _bucket_bits(n: int, target_per_bucket: int = 50_000) -> int:
    return int(min(16, max(6, math.ceil(math.log2(max(n, 1) / target_per_bucket + 1)))))


def _with_order(df: DataFrame, seed: int, id_col: str, bits: int) -> DataFrame:
    h = seeded_hash(seed, id_col)
    return df.withColumn("__h", h).withColumn("__b", F.shiftright(F.col("__h"), 64 - bits).cast("int"))


def _bucket_counts(ordered: DataFrame, label: str) -> dict:
    """{label: [(bucket, count), ...] ascending} - at most classes x 2^bits rows."""
    out: dict = {}
    for row in ordered.groupBy(label, "__b").count().collect():
        out.setdefault(row[0], []).append((row[1], row[2]))
    for k in out:
        out[k].sort()
    return out


def class_quotas(class_sizes: dict, total: int) -> dict:
    """Share ``total`` among classes in proportion to size by largest remainder.

    Ties in the remainder go to the larger class, then the smaller label.
    """
    n = sum(class_sizes.values())
    if n == 0:
        return {k: 0 for k in class_sizes}
    exact = {k: Fraction(v * total, n) for k, v in class_sizes.items()}
    quota = {k: math.floor(x) for k, x in exact.items()}
    left = total - sum(quota.values())
    order = sorted(class_sizes, key=lambda k: (-(exact[k] - quota[k]), -class_sizes[k], k))
    for k in order[:left]:
        quota[k] += 1
    return quota


def stratified_split(df: DataFrame, label: str, test_size: float = 0.2, seed: int = 42,
                     id_col: str = "row_id") -> DataFrame:
    """Exact stratified train/test split; adds ``split`` ('train' or 'test').

    ``ceil(test_size * n)`` rows are test, shared among classes by largest
    remainder; within a class the test rows are the first ones in seeded hash
    order.  Only ids and labels are ranked: whole rows are compared with the last
    test row of their class, so they are neither moved nor sorted.  Rows that share
    an id go to the same side.  ``df`` should be materialized: it is read several times.
    """
    n = df.count()
    bits = _bucket_bits(n)
    ordered = _with_order(df, seed, id_col, bits)
    counts = _bucket_counts(ordered, label)
    sizes = {k: sum(c for _, c in v) for k, v in counts.items()}
    quotas = class_quotas(sizes, math.ceil(test_size * n))
    # Per class: every bucket below `edge` is test, and the first `need` rows of bucket `edge`.
    bounds = []
    for k, buckets in counts.items():
        need, edge = quotas[k], None
        for b, c in buckets:
            if need <= c:
                edge = b
                break
            need -= c
        if edge is None:
            edge, need = buckets[-1][0] + 1, 0
        bounds.append((k, edge, need))
    spark = df.sparkSession
    label_type = df.schema[label].dataType.simpleString()
    limits = F.broadcast(spark.createDataFrame(bounds, f"__k {label_type}, __edge int, __need long"))
    edge = ordered.join(limits, ordered[label].eqNullSafe(limits["__k"]) & (ordered["__b"] == limits["__edge"]))
    w = Window.partitionBy("__k").orderBy("__h", id_col)
    last = (edge.select("__k", "__h", id_col, "__need").withColumn("__rank", F.row_number().over(w))
            .filter(F.col("__rank") == F.col("__need")).select("__k", "__h", id_col).collect())
    id_type = df.schema[id_col].dataType.simpleString()
    ends = F.broadcast(spark.createDataFrame([tuple(r) for r in last], f"__k {label_type}, __last_h long, __last_id {id_type}"))
    joined = ordered.join(ends, ordered[label].eqNullSafe(ends["__k"]), "left")
    first = F.col("__last_h").isNotNull() & (F.struct("__h", id_col) <= F.struct("__last_h", "__last_id"))
    return joined.withColumn("split", F.when(first, "test").otherwise("train")).drop("__h", "__b", "__k", "__last_h", "__last_id")


def stratified_folds(df: DataFrame, label: str, k: int = 5, seed: int = 42, id_col: str = "row_id") -> DataFrame:
    """Adds ``fold`` (0..k-1): the rank in seeded order within the class, modulo ``k``.

    Fold sizes within a class therefore differ by at most one.  Ranks are the
    bucket offset plus the rank inside the bucket.
    """
    n = df.count()
    bits = _bucket_bits(n)
    ordered = _with_order(df, seed, id_col, bits)
    counts = _bucket_counts(ordered, label)
    offsets = []
    for key, buckets in counts.items():
        running = 0
        for b, c in buckets:
            offsets.append((key, b, running))
            running += c
    spark = df.sparkSession
    label_type = df.schema[label].dataType.simpleString()
    table = F.broadcast(spark.createDataFrame(offsets, f"__k {label_type}, __kb int, __off long"))
    joined = ordered.join(table, ordered[label].eqNullSafe(table["__k"]) & (ordered["__b"] == table["__kb"]))
    w = Window.partitionBy(label, "__b").orderBy("__h", id_col)
    rank = F.col("__off") + F.row_number().over(w) - 1
    return joined.withColumn("fold", (rank % k).cast("int")).drop("__h", "__b", "__k", "__kb", "__off")


def sample_exact(df: DataFrame, n: int, seed: int = 42, id_col: str = "row_id") -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows: the first ``n`` in seeded hash order.

    Each partition keeps only its first ``n`` candidates before the merge.
    """
    return (df.withColumn("__h", seeded_hash(seed, id_col)).orderBy("__h", id_col).limit(n).drop("__h"))


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: rows ``n`` and weight ``total / (classes * n)``."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy()
    return counts.select(label, "n", (F.sum("n").over(w) / (F.count(F.lit(1)).over(w) * F.col("n"))).alias("weight"))


def majority_label(df: DataFrame, label: str) -> DataFrame:
    """One-row frame with the most frequent label (ties to the smaller)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc(label)).limit(1).select(F.col(label).alias("majority"))


def draw_without_replacement(items, n: int, seed: int = 42) -> list:
    """``n`` of ``items`` without replacement, fixed by the seed (first ``n`` in seeded hash order)."""
    import hashlib

    def key(x):
        return hashlib.sha256(f"{seed}:{x}".encode()).hexdigest()
    return sorted(items, key=key)[:n]
