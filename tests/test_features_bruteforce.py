"""Feature queries recomputed with pandas from the same prepared rows and split."""

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from glint.plans import modeling


@pytest.fixture(scope="module")
def data(spark, sf0001):
    d = modeling.ReviewData(spark, sf0001)
    rows = d.split.toPandas()
    return d, rows


def _tokens(text):
    return re.findall(r"\w\w+", text.lower())


def test_vocabulary_and_tfidf(spark, data):
    d, rows = data
    train = rows[rows.split == "train"]
    total, docs = Counter(), Counter()
    for t in train.text:
        toks = _tokens(t)
        total.update(toks)
        docs.update(set(toks))
    kept = sorted(sorted(total, key=lambda w: (-total[w], w))[:50000])
    vocab = d.vocabulary.toPandas().sort_values("term_index")
    assert list(vocab.term) == kept
    assert list(vocab.total_count) == [total[w] for w in kept]
    assert list(vocab.doc_freq) == [docs[w] for w in kept]
    index = {w: i for i, w in enumerate(kept)}
    n = len(train)
    want = {}
    for rid, t in zip(rows.row_id, rows.text):
        tf = Counter(w for w in _tokens(t) if w in index)
        weights = {index[w]: c * (math.log((1 + n) / (1 + docs[w])) + 1) for w, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in weights.values()))
        want.update({(rid, i): v / norm for i, v in weights.items()})
    got = {(r.row_id, r.term_index): r.weight for r in d.tfidf.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_scalers(spark, data):
    d, rows = data
    got = d.scaled().toPandas()
    train = rows[rows.split == "train"]
    for col in modeling.SCALED_COLUMNS:
        x = train[col].astype(float)
        fill = float(np.nanmedian(x))
        v = x.fillna(fill)
        lo, hi, mean, std = v.min(), v.max(), v.mean(), v.std(ddof=0)
        q25, med, q75 = np.percentile(v, [25, 50, 75])
        g = got[got.column_name == col].set_index("row_id")
        for rid, raw in zip(rows.row_id, rows[col].astype(float)):
            value = fill if pd.isna(raw) else raw
            assert g.loc[rid, "imputed"] == pytest.approx(value)
            assert g.loc[rid, "minmax"] == pytest.approx(0.0 if hi == lo else (value - lo) / (hi - lo))
            assert g.loc[rid, "standard"] == pytest.approx(0.0 if std == 0 else (value - mean) / std)
            assert g.loc[rid, "robust"] == pytest.approx(0.0 if q75 == q25 else (value - med) / (q75 - q25))


def test_one_hot(spark, data):
    d, rows = data
    encoded, _ = d.categories()
    got = {(r.row_id, r.column_name): r.category_index for r in encoded.collect()}
    train = rows[rows.split == "train"]
    for col in modeling.CATEGORY_COLUMNS:
        cats = sorted(train[col].fillna("unknown").astype(str).unique())
        index = {c: i for i, c in enumerate(cats)}
        for rid, v in zip(rows.row_id, rows[col]):
            key = "unknown" if v is None or (isinstance(v, float) and math.isnan(v)) else str(v)
            assert got[(rid, col)] == index.get(key)


def test_mean_word_vectors(spark):
    # made-up texts and vectors
    from glint.functions.text import clean_light
    from glint.operators.features import mean_word_vectors
    texts = [(1, "Soft <b>cream</b>, soft!"), (2, "see https://soft.example cream"), (3, "unknown words"), (4, None), (5, "")]
    vectors = spark.createDataFrame([("soft", [1.0, 0.0]), ("cream", [4.0, 3.0]), ("Soft", [9.0, 9.0])],
                                    "token string, vector array<float>")
    docs = spark.createDataFrame(texts, "id long, raw string").select("id", clean_light("raw").alias("text"))
    got = {r.id: (r.n_found, list(r.embedding)) for r in mean_word_vectors(docs, vectors, "text", "id", 2).collect()}
    assert got == {1: (3, [2.0, 1.0]), 2: (1, [4.0, 3.0]), 3: (0, [0.0, 0.0]), 4: (0, [0.0, 0.0]), 5: (0, [0.0, 0.0])}


def test_terms_are_counted_without_grouping_rows(spark):
    # Made-up tokens. Two rows share an id, and each still counts for itself.
    from glint.operators import features as FE
    rows = [(1, ["b", "a", "b"]), (1, ["a", "c"]), (2, []), (3, None), (4, ["c", "c", "z"])]
    docs = spark.createDataFrame(rows, "row_id long, tokens array<string>")
    stats = FE.term_statistics(docs)
    assert stats._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {tuple(r) for r in stats.collect()} == {("a", 2, 2), ("b", 2, 1), ("c", 3, 2), ("z", 1, 1)}
    encoded = FE.encode_terms(docs, FE.most_frequent(stats, 3), 5)
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()
    got = sorted((r.row_id, [(t.term_index, t.tf) for t in r.terms]) for r in encoded.collect())
    assert got == [(1, [(0, 1.0), (1, 2.0)]), (1, [(0, 1.0), (2, 1.0)]), (2, []), (3, []), (4, [(2, 2.0)])]


def test_word_vectors_are_not_moved_once_per_token(spark):
    # Made-up texts and vectors; the small limit makes each pass add a part of the vectors.
    from glint.operators.features import mean_word_vectors
    words = [f"w{i}" for i in range(50)]
    vectors = spark.createDataFrame([(w, [float(i), 1.0]) for i, w in enumerate(words)], "token string, vector array<float>")
    docs = spark.createDataFrame([(i % 30, " ".join(words[i:i + 9])) for i in range(40)], "id long, text string")
    means = mean_word_vectors(docs, vectors, "text", "id", 2, max_table_bytes=200)
    assert "Exchange" not in means._jdf.queryExecution().executedPlan().toString()
    got = sorted((r.id, r.n_found, *r.embedding) for r in means.collect())
    assert got == sorted((i % 30, 9, i + 4.0, 1.0) for i in range(40))


def test_tfidf_rows_have_unit_norm(spark, data):
    from pyspark.sql import functions as F
    d, _ = data
    norms = d.tfidf.groupBy("row_id").agg(F.sum(F.col("weight") * F.col("weight")).alias("s")).collect()
    assert len(norms) > 0 and all(abs(r.s - 1.0) < 1e-9 for r in norms)
