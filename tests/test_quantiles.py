"""Exact quantiles from bracketed sketches equal numpy's interpolated percentiles."""

import numpy as np
import pytest

from glint.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("accuracy", [50, 10_000])
def test_exact_quantiles_match_numpy(spark, accuracy):
    rng = np.random.default_rng(5)
    rows = []
    for g, n in (("a", 3000), ("b", 7), ("c", 1)):
        values = np.round(rng.gamma(2.0, 3.0, n), 1)
        values[: n // 3] = 4.0  # a value repeated across a third of the group
        rows += [(g, float(v)) for v in values]
    rows += [("a", None), ("b", float("nan"))]
    df = spark.createDataFrame(rows, "g string, x double")
    qs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "x", qs, accuracy=accuracy).collect()}
    for g in ("a", "b", "c"):
        values = np.array([v for k, v in rows if k == g and v is not None and not np.isnan(v)])
        assert got[g].n == len(values)
        for i, q in enumerate(qs):
            assert got[g][f"q{i}"] == pytest.approx(np.percentile(values, q * 100), abs=1e-9)
    whole = exact_quantiles(df, [], "x", [0.5], accuracy=accuracy).first()
    every = np.array([v for _, v in rows if v is not None and not np.isnan(v)])
    assert whole.q0 == pytest.approx(np.percentile(every, 50))
