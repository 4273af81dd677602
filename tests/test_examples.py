"""Worked examples and tolerance checks of the monitoring, matrix, role and approximate queries."""

import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from glint.operators import monitoring as M
from glint.operators import profile
from glint.operators.tracts import matrix_scores
from glint.plans import catalog, prepared, reviews

LATENCIES = [0.05, 0.2, 0.4, 0.8, 1.5, 1.5, 3, 4, 8, 70]


def _latency_events(spark):
    t = datetime.datetime(2026, 1, 1, 0, 0, 30, tzinfo=datetime.timezone.utc)
    rows = [(i, t, t, "request_latency_seconds", {}, float(v)) for i, v in enumerate(LATENCIES)]
    rows.append((0, t, t, "request_latency_seconds", {}, 0.05))  # a redelivered copy
    rows.append((99, t, t, "request_latency_seconds", {}, None))
    return spark.createDataFrame(rows, "event_id long, ts timestamp, arrived_at timestamp, metric string, "
                                       "labels map<string,string>, value double")


def test_latency_histogram_example(spark):
    got = M.latency_histogram(_latency_events(spark)).collect()
    cumulative = [r.cumulative for r in sorted(got, key=lambda r: (r.le is None, r.le or 0))]
    assert cumulative == [1, 2, 3, 4, 6, 8, 9, 9, 9, 9, 10]
    assert {r["count"] for r in got} == {10} and {round(r["sum"], 6) for r in got} == {round(sum(LATENCIES), 6)}


def test_latency_quantiles_example(spark):
    got = M.windowed_latency_quantiles(_latency_events(spark)).collect()
    assert len(got) == 5
    assert all(r.p50 == pytest.approx(1.5) and r.p95 == pytest.approx(60.0) and r.n == 10 for r in got)


def test_matrix_score_example(spark):
    cells = [(1, "a", i, j, float(3 * i + j + 1)) for i in range(3) for j in range(3)]
    cells += [(1, "b", i, j, float(9 - (3 * i + j))) for i in range(3) for j in range(3)]
    cells += [(2, "a", 0, 0, 1.0), (2, "b", 0, 0, 1.0), (2, "b", 0, 1, 2.0)]
    df = spark.createDataFrame(cells, "pair_id long, matrix string, i int, j int, value double")
    got = {r.pair_id: (r.score, r.error) for r in matrix_scores(df).collect()}
    assert got[1][0] == pytest.approx(500 / 27) and got[1][1] is None
    assert got[2] == (None, "shape mismatch")


def test_column_roles_against_pandas(spark, sf001):
    got = {r.column_name: (r.role, r.mean_length) for r in catalog.infer_column_roles(spark, sf001).collect()}
    pdf = pd.read_parquet(f"{sf001}/products.parquet")
    for col in pdf.columns:
        if col == "product_id":
            continue
        values = pdf[col].dropna()
        is_text = pdf[col].dtype == object
        binary = values.isin([0, 1]).all() if not is_text else len(values) == 0
        mean_len = values.str.len().mean() if is_text and len(values) else None
        role = "boolean" if binary else ("numeric" if not is_text else ("text" if mean_len > 15 else "categorical"))
        assert got[col][0] == role, col


def test_distinct_authors_within_tolerance(spark, sf001):
    got = {r.brand_name: (r.n_authors, r.n_reviews) for r in reviews.distinct_authors(spark, sf001).collect()}
    pdf = pd.read_parquet(f"{sf001}/reviews.parquet")
    for brand, g in pdf.groupby("brand_name", dropna=False):
        key = None if pd.isna(brand) else brand
        exact = g.author_id.dropna().nunique()
        assert got[key][1] == len(g)
        assert abs(got[key][0] - exact) <= max(1, 0.05 * exact)


def test_length_quantiles_rank_within_one_percent(spark, sf001):
    got = {r.primary_category: r for r in prepared.review_length_quantiles(spark, sf001).collect()}
    rows = prepared.prepared(spark, sf001).select("primary_category", "review_text_length").toPandas()
    for cat, g in rows.groupby("primary_category", dropna=False):
        values = sorted(g.review_text_length)
        n = len(values)
        row = got[None if pd.isna(cat) else cat]
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_value_distribution_shares(spark):
    df = spark.createDataFrame([(5,), (5,), (4,), (None,), (3,)], "r int")
    got = {r.r: (r.n, r.pct_all, r.pct_known, r.top5) for r in profile.value_distribution(df, "r").collect()}
    assert got[5] == (2, 40.0, 50.0, True) and got[3][0] == 1


def test_alert_states_helper():
    assert M.alert_states([False, True, True, True, False]) == ["OK", "pending", "pending", "firing", "OK"]
    assert F is not None
