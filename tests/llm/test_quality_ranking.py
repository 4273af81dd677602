"""Held-out accuracy of the quality ranking, and its odd cases."""

import numpy as np
from pyspark.sql import functions as F

from glint.llm.quality_ranking import (fit_ranking, keep_better_documents, learn_ranking, quality_scores,
                                       score_documents)


def test_held_out_accuracy(spark, sf001):
    scored = quality_scores(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").select("quality", "predicted", "score").collect()
    assert len(rows) > 80
    assert np.mean([r[0] == r[1] for r in rows]) > 0.95
    assert all(0 <= r[2] <= 1 for r in rows)
    assert scored.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_odd_texts_columns_and_missing_labels(spark):
    rows = [(1, "good plain words here", "x"), (2, None, "y"), (3, "", None), (None, "##!! ##!!", "z"), (4, "word " * 100_000, "v")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    none = learn_ranking(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in score_documents(docs, none).select("score").collect()} == {0.5}
    labels = spark.createDataFrame([(1, 1), (3, 0), (4, None), (9, 0)], "doc_id long, quality int")
    kept = keep_better_documents(docs, learn_ranking(docs, labels))
    assert kept.columns == docs.columns and {r[0] for r in kept.select("doc_id").collect()} >= {1}
    assert keep_better_documents(docs.limit(0), none).collect() == []
    assert keep_better_documents(docs.withColumn("doc", F.lit(1)), none).count() == len(rows)


def test_preferences_order_scores():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 3))
    good = x[:, 1] > 0.5
    ranking = fit_ranking(x, good)
    assert np.mean((ranking.score(x) >= 0.5) == good) > 0.97


def test_every_labelled_document_counts(spark):
    # Made-up texts: one kind of bad document is so rare that a sample would miss it.
    rows = [(i, "plain words in a row " * 3, 1) if i % 2 else (i, "## !! ## !!" * 3, 0) for i in range(7_000)] + [(7_000, "\u0436" * 40, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    ranking = learn_ranking(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    assert ranking.mean[0xD0] > 0
    predicted = score_documents(table, ranking).selectExpr("doc.quality", "score >= 0.5 AS good").groupBy("quality", "good").count().collect()
    assert {tuple(r) for r in predicted} == {(0, False, 3_501), (1, True, 3_500)}
