"""Approximate nearest neighbours by largest inner product, with a permutation index.

A few hundred vectors serve as pivots. Every vector is represented by the order of its nearest pivots, and is
posted in the inverted file of each of them. A query walks the files of its own nearest pivots, which gives the
footrule distance between its order and that of every posted vector. The nearest by footrule are ranked again
by their exact inner products.

Vectors are lengthened by one value that gives all of them the same norm, so that the largest inner product is
also the smallest angle and orders of pivots are comparable.

Index and queries are dealt into blocks; each pair of blocks is one task, and each query keeps its best few of
every block, so no task or driver holds the whole index.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glint.session import materialize
from glint.sources.tables import read_table

# Pivots are a sample of this size, chosen by hash; all vectors are indexed.
PIVOTS = 256
POSTED = 128
# Share of a block, and at least 20 vectors per wanted neighbour, that is ranked again by exact inner products.
RERANKED = 0.08
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 4_000


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) as doubles, without NULL ids and vectors that are NULL, zero, or hold a NULL, NaN or infinity.

    Vectors whose length is not the most common one are left out too: they have no inner product with the rest.
    """
    v = F.col("vector")
    clean = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & v.isNotNull() & F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists(v, lambda x: x != 0))
    size = clean.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return clean.where(F.size(v) == (size[0] if size else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = np.asarray(column.flatten())
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _same_norm(vectors: np.ndarray, norm: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(norm * norm - np.square(vectors).sum(axis=1), 0.0))
    return np.hstack([vectors, rest[:, None]])


def _pivot_orders(vectors: np.ndarray, pivots: np.ndarray, posted: int) -> np.ndarray:
    """Each vector's ``posted`` nearest pivots, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :posted]


def _search_block(ids, vectors, query_ids, queries, pivots, norm, posted, reranked, k):
    """The k best of one block for every query: (query, id, score) rows."""
    orders = _pivot_orders(_same_norm(vectors, norm), pivots, posted)
    # One inverted file per pivot: how early the pivot stands in each vector's order, and 0 where it is not posted.
    files = np.zeros((len(pivots), len(ids)), np.uint16)
    files[orders.T, np.arange(len(ids))] = (posted - np.arange(posted, dtype=np.uint16))[:, None]
    wanted = min(len(ids), max(20 * k, int(np.ceil(reranked * len(ids)))))
    out = []
    for query_id, query, order in zip(query_ids.tolist(), queries, _pivot_orders(np.hstack([queries, np.zeros((len(queries), 1))]), pivots, posted), strict=True):
        # A pivot that both orders hold brings them closer than one that only one of them holds.
        closeness = np.zeros(len(ids), np.uint16)
        for place, pivot in enumerate(order.tolist()):
            closeness += np.minimum(files[pivot], np.uint16(posted - place))
        near = np.argpartition(closeness, len(ids) - wanted)[len(ids) - wanted:] if wanted < len(ids) else np.arange(len(ids))
        near = near[ids[near] != query_id]
        scores = vectors[near] @ query
        best = np.lexsort((ids[near], -scores))[:k]
        out += zip([query_id] * len(best), ids[near[best]].tolist(), scores[best].tolist(), strict=True)
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            pivots: int = PIVOTS, posted: int = POSTED, reranked: float = RERANKED) -> DataFrame:
    """(query_id, rank, id, score): the k nearest found for each query, itself excluded, ties to the smaller id.

    Rows that ``usable_vectors`` leaves out take no part on either side. Rows that repeat an id are vectors of
    their own.
    """
    spark = vectors.sparkSession
    index = materialize(usable_vectors(vectors, id_col, vector_col), spark, "vector-index")
    asked = usable_vectors(queries, id_col, vector_col)
    chosen = [r[0] for r in index.orderBy(F.xxhash64("id"), "id").limit(pivots).select("vector").collect()]
    if not chosen:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    n, longest = index.agg(F.count(F.lit(1)), F.sqrt(F.max(square))).first()
    pivot_matrix = _same_norm(np.array(chosen), longest)
    posted, index_blocks, query_blocks = min(posted, len(chosen)), -(-n // BLOCK_VECTORS), max(1, -(-asked.count() // BLOCK_QUERIES))

    def blocks(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)
        return rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int").alias(own), every)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if left.num_rows and right.num_rows:
            (ids, found), (query_ids, wanted) = ((np.asarray(t["id"].combine_chunks()), _matrix(t["vector"].combine_chunks())) for t in (left, right))
            rows = _search_block(ids, found, query_ids, wanted, pivot_matrix, longest, posted, reranked, k)
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    found = (blocks(index, "i", index_blocks, "q", query_blocks).groupBy("i", "q")
             .cogroup(blocks(asked, "q", query_blocks, "i", index_blocks).groupBy("i", "q"))
             .applyInArrow(search, "query_id long, id long, score double"))
    # k rows per query and block meet here.
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every row whose id is divisible by 20."""
    rows = read_table(spark, data_dir, "embeddings")
    return nearest(rows, rows.where("vec_id % 20 = 0")).withColumnRenamed("id", "vec_id")
