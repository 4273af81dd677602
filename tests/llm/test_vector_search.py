"""Recall against brute force, exact scores and odd vectors."""

import numpy as np
from pyspark.sql import functions as F

from glint.llm.vector_search import embedding_neighbours, nearest


def _brute(ids, vectors, query_ids, k=20):
    out = {}
    for q in query_ids:
        scores = vectors @ vectors[ids.index(q)]
        out[q] = [(-s, i) for s, i in sorted((-s, i) for s, i in zip(scores, ids, strict=True) if i != q)[:k]]
    return out


def test_recall_on_embeddings(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding IS NOT NULL").collect()
    ids, vectors = [r["vec_id"] for r in rows], np.array([r["embedding"] for r in rows], float)
    exact = _brute(ids, vectors, [i for i in ids if i % 20 == 0])
    found = embedding_neighbours(spark, folder).toPandas()
    hits = sum(len({i for _, i in exact[q]} & set(g["vec_id"])) for q, g in found.groupby("query_id"))
    assert hits >= 0.95 * sum(map(len, exact.values()))
    assert (found.groupby("query_id").size() == 20).all() and found["query_id"].nunique() == len(exact)
    place = {v: k for k, v in enumerate(ids)}
    for row in found.sample(200, random_state=1).itertuples():
        assert abs(row.score - vectors[place[row.query_id]] @ vectors[place[row.vec_id]]) < 1e-12


def test_norms_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6) * rng.uniform(0.1, 9)]) for i in range(1, 400)]
    rows += [(400 + i, rows[7][1]) for i in range(5)]
    odd = [(500, None), (501, [0.0] * 6), (502, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (503, [float("nan")] * 6), (504, [float("inf")] + [1.0] * 5), (505, [1.0]), (None, [1.0] * 6)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("vector", F.lit(1))
    found = nearest(df, df.where("vec_id % 20 = 0 OR vec_id >= 500"), k=5, reranked=1.0)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["id"])
    exact = _brute([r[0] for r in rows], np.array([r[1] for r in rows]), [r[0] for r in rows if r[0] % 20 == 0], 5)
    assert got == {q: [i for _, i in best] for q, best in exact.items()}
    assert nearest(df.limit(0), df).collect() == [] and nearest(df.where("vec_id = 1"), df.where("vec_id = 1")).collect() == []
