"""Expected domain tokens meet the targets; odd rows keep defined rates."""

import numpy as np
from pyspark.sql import functions as F

from glint.llm.mixing import LANGUAGE_TARGETS, fit_rates, language_rates, mix_documents, mixing_rates


def _shares(rates, n):
    rows = rates.select("n_tokens", "posterior", "rate").collect()
    total = sum(np.array(r[1]) * r[0] * r[2] for r in rows)
    return total / total.sum(), [r[2] for r in rows], total.sum()


def test_rates_meet_targets(spark):
    rng = np.random.default_rng(0)
    rows = [(int(i), int(rng.integers(0, 3000)), [float(x) for x in rng.dirichlet([0.3, 0.1, 0.05])]) for i in range(2000)]
    members = spark.createDataFrame(rows, "id long, n_tokens long, posterior array<double>").cache()
    shares, rates, total = _shares(fit_rates(members, [0.2, 0.3, 0.5]), 3)
    assert np.abs(shares - [0.2, 0.3, 0.5]).max() < 0.01 and min(rates) >= 0
    assert abs(total / sum(r[1] for r in rows) - 1) < 0.02
    shares, rates, _ = _shares(fit_rates(members, [0.5, 0.3, 0.2], least=1.0), 3)
    assert np.abs(shares - [0.5, 0.3, 0.2]).max() < 0.02 and min(rates) >= 1


def test_targets_are_met_from_a_rare_domain_or_the_gap_is_reported(spark, caplog):
    rng = np.random.default_rng(3)
    sharp = [[0.97, 0.02, 0.01], [0.05, 0.9, 0.05], [0.1, 0.1, 0.8]]
    rows = [(int(i), int(rng.integers(1, 900)), sharp[min(2, int(rng.exponential(0.35)))]) for i in range(3000)]
    members = spark.createDataFrame(rows, "id long, n_tokens long, posterior array<double>").cache()
    for least in (0.0, 1.0):
        shares, rates, _ = _shares(fit_rates(members, [0.4, 0.4, 0.2], least), 3)
        assert np.abs(shares - [0.4, 0.4, 0.2]).max() < 0.005 and min(rates) >= least
    assert not caplog.records
    fit_rates(members, [0.0, 0.0, 1.0])  # every document belongs to the first domain in part
    assert "miss the targets" in caplog.text


def test_languages_of_documents(spark, sf001):
    rates = mixing_rates(spark, sf001).cache()
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert rates.count() == docs.count()
    tokens = rates.agg(*[F.sum(F.col(f"p_{d}") * F.col("n_tokens") * F.col("rate")) for d in LANGUAGE_TARGETS]).first()
    assert np.abs(np.array(tokens) / sum(tokens) - list(LANGUAGE_TARGETS.values())).max() < 0.01
    likeliest = rates.join(docs.where("n_chars > 300"), "doc_id").where("lang = 'de'").agg(F.avg("p_de")).first()[0]
    assert likeliest > 0.9


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (1, "the cat and the dog", "en"), (2, None, "de"), (3, "", None), (None, "der die das", "de"),
            (4, "der " * 50_000, "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("rate", F.lit(0))
    rates = language_rates(docs, docs, {"en": 0.5, "de": 0.5}, least=1.0)
    mixed = mix_documents(docs, rates)
    assert mixed.columns == docs.columns
    assert {r[0] for r in mixed.collect()} == {1, 2, 3, 4, None}
    empty = docs.limit(0)
    assert mix_documents(empty, language_rates(empty, empty, {"en": 1.0})).collect() == []
