from pyspark.sql import functions as F

from glint.functions import ratings as R
from glint.functions import text as T
from glint.plans import catalog, prepared, reviews


def test_catalog_queries_match_sql(spark, sf001, oracle):
    oracle(catalog.brand_summary(spark, sf001), catalog.BRAND_SUMMARY_SQL, sf001)
    oracle(catalog.top_product_per_brand(spark, sf001), catalog.TOP_PRODUCT_PER_BRAND_SQL, sf001)
    oracle(catalog.rating_bands(spark, sf001), catalog.RATING_BANDS_SQL, sf001)


def test_rating_bands_known_scores(spark):
    df = spark.createDataFrame([(6.5,), (7.0,), (8.5,), (5.0,), (9.0,), (7.5,), (None,)], "score double")
    got = [r[0] for r in df.select(R.band("score")).collect()]
    assert got == ["bad", "good", "legendary", "bad", "legendary", "good", None]


def test_rating_coercion_known_values(spark):
    raw = ["1", "3", "4.0", "5", "6", "x", "", "N/A", "five", None, " 5", "4.5", "0"]
    df = spark.createDataFrame([(v,) for v in raw], "r string")
    rows = df.select(R.coerce_whole_number("r").alias("n")).withColumn("c", R.sentiment_label("n")).collect()
    assert [r.n for r in rows] == [1, 3, 4, 5, 6, None, None, None, None, None, 5, None, 0]
    assert [r.c for r in rows] == [0, 0, 1, 1, None, None, None, None, None, None, 1, None, None]


def test_text_known_answers(spark):
    texts = ["I do NOT like it! <b>Never again</b> www.x.com 10/10", "No no good", "not, good",
             "Café ÉTÉ not été", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    neg, rest = T.negation_parts("t")
    rows = df.select(T.text_length("t").alias("n"), T.caps_ratio("t").alias("caps"),
                     T.clean_light("t").alias("light"), neg.alias("neg"), rest.alias("rest")).collect()
    assert [r.n for r in rows] == [52, 10, 9, 16, 0, 0]
    assert [round(r.caps, 6) for r in rows] == [round(5 / 31, 6), round(1 / 8, 6), 0.0, 0.25, 0.0, 0.0]
    assert [r.light for r in rows] == ["i do not like it never again", "no no good", "not good", "caf t not t", "", ""]
    assert [r.neg for r in rows] == [["NOT_like", "NOT_again"], ["NOT_no"], [], ["NOT_été"], [], []]
    assert [r.rest for r in rows] == ["i do it", "good", "not good", "caf t", "", ""]


def test_concat_keeps_space(spark):
    df = spark.createDataFrame([("a", "b"), (None, None), ("x", None)], "a string, b string")
    assert [r[0] for r in df.select(T.concat_text("a", "b")).collect()] == ["a b", " ", "x "]


def test_review_queries_match_sql(spark, sf001, oracle):
    oracle(reviews.rating_category(spark, sf001), reviews.RATING_CATEGORY_SQL, sf001)
    oracle(reviews.review_text_stats(spark, sf001), reviews.REVIEW_TEXT_STATS_SQL, sf001)
    oracle(reviews.concat_review_text(spark, sf001), reviews.CONCAT_REVIEW_TEXT_SQL, sf001)
    oracle(reviews.clean_text_light(spark, sf001), reviews.CLEAN_TEXT_LIGHT_SQL, sf001)
    oracle(reviews.fill_review_gaps(spark, sf001), reviews.FILL_REVIEW_GAPS_SQL, sf001)
    oracle(reviews.rating_distribution(spark, sf001), reviews.RATING_DISTRIBUTION_SQL, sf001)
    oracle(reviews.load_review_shards(spark, sf001), reviews.LOAD_REVIEW_SHARDS_SQL, sf001)


def test_dedup_keeps_one_row_per_review(spark, sf001, oracle):
    got = oracle(reviews.dedup_reviews(spark, sf001), reviews.DEDUP_REVIEWS_SQL, sf001,
                 columns=["review_id", "author_id", "label_rating", "review_text", "product_id"])
    assert got["review_id"].is_unique


def test_prepared_queries_match_sql(spark, sf001, oracle):
    oracle(prepared.prepare_reviews(spark, sf001), prepared.PREPARED_SQL, sf001)
    oracle(prepared.product_review_summary(spark, sf001), prepared.PRODUCT_REVIEW_SUMMARY_SQL, sf001)
    oracle(prepared.top_words_by_class(spark, sf001), prepared.TOP_WORDS_BY_CLASS_SQL, sf001)


def test_load_review_shards_partitions_every_row(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/reviews.parquet")
    from glint.operators.prepare import load_review_shards
    typed, quarantine = load_review_shards(raw)
    assert typed.count() + quarantine.count() == raw.count()
    assert quarantine.filter(F.col("raw_rating").isin("1", "2", "3", "4", "5")).count() == 0


def test_review_outcomes_cover_every_row_once(spark, sf001):
    from glint.operators.prepare import load_review_shards, review_outcomes
    raw = spark.read.parquet(f"{sf001}/reviews.parquet")
    outcomes = review_outcomes(raw)
    typed, quarantine = load_review_shards(raw)
    counts = {r.outcome: r["count"] for r in outcomes.groupBy("outcome").count().collect()}
    assert counts["typed"] == typed.count() and counts["quarantine"] == quarantine.count()
    assert sum(counts.values()) == raw.count()
    bad = outcomes.filter("outcome = 'quarantine'")
    assert bad.filter(F.col("rating").isNotNull()).count() == 0
    assert bad.select("review_id", "raw_rating").exceptAll(
        quarantine.select("review_id", "raw_rating")).count() == 0
