"""Licence labels against a plain search for the phrases."""

import re
import time

from pyspark.sql import functions as F

from glint.llm.license_scan import license_labels, scan

PHRASES = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}


def _plain(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", folded)
    hits = sorted((i, label) for label, p in PHRASES.items() for i in range(len(words)) if words[i:i + len(p)] == p)
    places = [i for i, _ in hits]
    return (len(words), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({h[1] for h in hits})))


def test_base_phrases_equal_a_plain_search(spark, tmp_path):
    texts = [None, "", "...", "MIT License", " the mit-license; Apache\nLICENSE General public license.", "mit licenses", "É mit license é " * 3,
             "license mit license mit license", "word " * 30_000 + "mit license", "general general public public license", "permit license mit  _license_",
             "Licensed under CC BY-NC 4.0.", "Released under the MIT License.", "GNU General Public License, version 3."]
    rows = [(i, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in license_labels(spark, str(tmp_path)).collect()}
    assert {i: tuple(r)[1:6] for i, r in got.items()} == {i: _plain(t) for i, t in rows}
    assert got[11]["labels"] == "cc-by-nc" and got[11]["score"] == 1.0 and got[11]["base_labels"] == ""
    assert got[0]["score"] == 0.0 and got[13]["labels"] == "gpl"


def test_time_grows_with_the_number_of_licence_words(spark, tmp_path):
    """Comparing all proposed places of the longer text with each other would take many minutes."""
    texts = ["mit license " * n for n in (500, 50_000)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    started = time.monotonic()
    assert {tuple(r)[1:6] for r in license_labels(spark, str(tmp_path)).collect()} == {_plain(t) for t in texts}
    assert time.monotonic() - started < 60


def test_documents_equal_a_plain_search(spark, sf001):
    docs = {r[0]: r[1] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    assert {r[0]: tuple(r)[1:6] for r in license_labels(spark, sf001).collect()} == {i: _plain(t) for i, t in docs.items()}


def test_clashing_columns_and_empty_table(spark):
    docs = spark.createDataFrame([("mit license", 1)], "text string, matches int").withColumn("doc", F.lit(3))
    assert scan(docs).select("n_words").collect()[0][0] == 2
    assert scan(docs.limit(0)).collect() == []
