"""Known answers of the text statistics on three tiny documents.

Rows [2, 0, 1], [1, 0, 1], [0, 1, 1] over terms t0, t1, t2 with labels 1, 1, 0.
"""

import math

import pytest
from pyspark.sql import functions as F
from glint.operators import features as FE
from glint.operators import sampling
from glint.operators.models import confusion_matrix, metrics_from_confusion

COUNTS = [[2, 0, 1], [1, 0, 1], [0, 1, 1]]
LABELS = [1, 1, 0]


@pytest.fixture
def small(spark):
    counts = spark.createDataFrame([(r, t, float(c)) for r, row in enumerate(COUNTS) for t, c in enumerate(row) if c],
                                   "row_id long, term_index int, tf double")
    labels = spark.createDataFrame(list(enumerate(LABELS)), "row_id long, label int")
    vocab = spark.createDataFrame([(f"t{i}", i, 0, sum(1 for r in COUNTS if r[i])) for i in range(3)],
                                  "term string, term_index int, total_count long, doc_freq long")
    return counts, labels, vocab


def test_tfidf_first_row(spark, small):
    counts, _, vocab = small
    weights = {(r.row_id, r.term_index): r.weight for r in FE.tfidf(counts, FE.idf_table(vocab, 3)).collect()}
    assert weights[(0, 0)] == pytest.approx(0.932192, abs=1e-6)
    assert (0, 1) not in weights
    assert weights[(0, 2)] == pytest.approx(0.361965, abs=1e-6)


def test_chi2_on_counts(spark, small):
    counts, labels, _ = small
    feats = counts.select("row_id", F.col("term_index").alias("feature_index"), F.col("tf").alias("value"))
    got = {r.feature_index: r.chi2 for r in FE.chi2_scores(feats, labels).collect()}
    assert got[0] == pytest.approx(1.5) and got[1] == pytest.approx(2.0) and got[2] == pytest.approx(0.0, abs=1e-12)


def test_metrics_of_a_known_confusion_matrix(spark):
    rows = [(0, 0, 35515), (1, 1, 164821), (1, 0, 14457), (0, 1, 3620)]
    conf = spark.createDataFrame(rows, "label int, prediction int, n long")
    m = metrics_from_confusion(conf).first()
    assert (m.f1_macro, m.f1_weighted, m.accuracy, m.precision_macro, m.recall_macro) == \
        (0.8726, 0.9210, 0.9172, 0.8446, 0.9134)


def test_confusion_includes_zero_cells(spark):
    scored = spark.createDataFrame([(1, 1), (1, 1), (0, 1)], "label int, prediction int")
    got = {(r.label, r.prediction): r.n for r in confusion_matrix(scored).collect()}
    assert got == {(0, 0): 0, (0, 1): 1, (1, 0): 0, (1, 1): 2}


def test_class_quotas_largest_remainder():
    assert sampling.class_quotas({0: 3, 1: 7}, 3) == {0: 1, 1: 2}
    assert sum(sampling.class_quotas({0: 776, 1: 2708, 2: 5}, 698).values()) == 698


def test_split_exact_and_partition_independent(spark):
    df = spark.range(0, 5003).select(F.col("id").alias("row_id"), (F.col("id") % 7 == 0).cast("int").alias("y"))
    a = sampling.stratified_split(df, "y", 0.2, 42)
    b = sampling.stratified_split(df.repartition(13), "y", 0.2, 42)
    test_a = {r.row_id for r in a.filter("split = 'test'").collect()}
    test_b = {r.row_id for r in b.filter("split = 'test'").collect()}
    assert test_a == test_b and len(test_a) == math.ceil(0.2 * 5003)
    assert a.count() == 5003 and a.select("row_id").distinct().count() == 5003
    folds = sampling.stratified_folds(df, "y", 5, 42).groupBy("y", "fold").count().collect()
    for y in (0, 1):
        sizes = [r["count"] for r in folds if r.y == y]
        assert max(sizes) - min(sizes) <= 1


def test_sample_exact_size(spark):
    df = spark.range(0, 300).withColumnRenamed("id", "row_id")
    assert sampling.sample_exact(df, 120, 42).count() == 120
    assert sampling.sample_exact(df, 1000, 42).count() == 300
