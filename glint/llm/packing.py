"""Training batches with little padding: optimal length buckets, then token-budget batches inside each.

Every document of a bucket is padded to the bucket's length. Dynamic programming over the histogram of all
lengths finds the bucket lengths with the least padding. Batches are formed inside a bucket in hash order of
the ids, in parallel shards, so that a bucket with a third of all documents is still many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glint.llm import tokens
from glint.llm.shingles import slices
from glint.llm.tokens import tokenizer_path
from glint.session import materialize
from glint.sources.tables import read_table

BUCKETS = 16
BATCH_TOKENS = 65_536
# Lengths up to this are histogram bins of their own; each doubling beyond it has half as many bins.
EXACT_LENGTHS = 512
SHARD_DOCUMENTS = 50_000


def _bin_top(length: Column) -> Column:
    """The largest length in the same histogram bin."""
    width = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.ceil(F.log2(length / F.lit(EXACT_LENGTHS)))) * 1.0)
    return (F.ceil(length / width) * width).cast("long")


def optimal_buckets(lengths: np.ndarray, counts: np.ndarray, totals: np.ndarray, k: int) -> list[int]:
    """At most k bucket lengths that minimise padding.

    ``lengths`` are ascending bin tops, with the number of documents and of tokens in each bin. The largest
    length always ends the last bucket.
    """
    n = len(lengths)
    if not n:
        return []
    docs = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    tokens = np.concatenate([[0], np.cumsum(totals)]).astype(np.float64)
    best = np.full(n + 1, np.inf)
    best[0] = 0.0
    choices = []
    for _ in range(min(k, n)):
        step, choice = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        step[0] = 0.0
        for end in range(1, n + 1):
            cost = best[:end] + lengths[end - 1] * (docs[end] - docs[:end]) - (tokens[end] - tokens[:end])
            choice[end] = int(np.argmin(cost))
            step[end] = cost[choice[end]]
        best = step
        choices.append(choice)
    out, end = [], n
    for choice in reversed(choices):
        if end == 0:
            break
        out.append(int(lengths[end - 1]))
        end = int(choice[end])
    return sorted(out)


def count_tokens(docs: DataFrame, text_col: str, path: str) -> DataFrame:
    """Each row of ``docs`` without its text as struct ``doc``, with ``n_tokens``, one end id included."""
    def count(batches):
        for batch in batches:
            for start, texts in slices(batch.column(1), 8 << 20):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)),
                                                  pa.array(tokens.count(texts, path) + 1)], names=["doc", "n_tokens"])

    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col] or [F.lit(None).cast("string").alias("none")]
    nested = docs.select(F.struct(*rest).alias("doc"), F.col(text_col).alias("text"))
    return nested.mapInArrow(count, T.StructType([nested.schema["doc"], T.StructField("n_tokens", T.LongType())]))


def pack(measured: DataFrame, id_col: str = "id", length_col: str = "n_tokens", buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Add ``bucket_tokens`` (padded length) and ``batch_id`` to rows with a length.

    A batch holds as many documents as fit ``batch_tokens`` when padded, and at least one. Only the last batch
    of a shard may be smaller. Repeated ids are documents of their own. Every length must be at least 1.
    """
    bins = (measured.groupBy(_bin_top(F.col(length_col)).alias("top"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(length_col).alias("tokens"), F.max(length_col).alias("longest"))
            .orderBy("top").collect())  # a few hundred bins per doubling at most, whatever the input
    tops = np.array([r["longest"] for r in bins], np.int64)
    chosen = optimal_buckets(tops, np.array([r["n"] for r in bins]), np.array([r["tokens"] for r in bins]), buckets)
    if not chosen:
        return measured.withColumns({"bucket_tokens": F.lit(0).cast("long"), "batch_id": F.lit("")})
    counts, low = [], 0
    for top in chosen:
        counts.append(sum(r["n"] for r in bins if low < r["longest"] <= top))
        low = top
    shards = F.lit(1)
    bucket = F.lit(chosen[-1])
    for top, n in reversed(list(zip(chosen, counts, strict=True))):
        bucket = F.when(F.col(length_col) <= top, F.lit(top)).otherwise(bucket)
        shards = F.when(F.col(length_col) <= top, F.lit(-(-n // SHARD_DOCUMENTS))).otherwise(shards)
    # Equal ids hash alike, so the length and a spread of equal rows keep a much repeated id from filling a shard.
    spread = F.xxhash64(F.col(id_col), F.spark_partition_id())
    placed = measured.withColumns({"bucket_tokens": bucket.cast("long"), "_shard": F.pmod(spread, shards), "_order": F.xxhash64(id_col)})
    in_order = Window.partitionBy("bucket_tokens", "_shard").orderBy("_order", id_col)
    each = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_tokens")))
    number = F.floor((F.row_number().over(in_order) - 1) / each)
    return placed.withColumn("batch_id", F.concat_ws("-", "bucket_tokens", "_shard", number)).drop("_shard", "_order")


def packed_batches(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", buckets: int = BUCKETS,
                   batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """(id, n_tokens, bucket_tokens, batch_id) of every document. NULL and empty texts hold only the end id."""
    counted = count_tokens(docs.select(id_col, text_col), text_col, path).select(F.col(f"doc.{id_col}").alias("id"), "n_tokens")
    return pack(materialize(counted, docs.sparkSession, "token-counts"), "id", "n_tokens", buckets, batch_tokens).withColumnRenamed("id", id_col)


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training batches of at most ``BATCH_TOKENS`` padded tokens."""
    return packed_batches(read_table(spark, data_dir, "documents"), tokenizer_path())
