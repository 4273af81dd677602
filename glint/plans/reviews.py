"""Review queries over the raw shards: typing, text features, cleaning, dedup and profiles."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glint.functions import cleaning, ratings
from glint.functions import text as T
from glint.operators import prepare, profile
from glint.session import job_dir
from glint.sources.tables import read_table

log = logging.getLogger(__name__)

REVIEW_CATEGORY_COLUMNS = ["skin_tone", "eye_color", "skin_type", "hair_color"]
PRODUCT_CATEGORY_COLUMNS = ["brand_name", "primary_category", "secondary_category", "tertiary_category",
                            "variation_type"]


def _reviews(spark, data_dir):
    return read_table(spark, data_dir, "reviews")


def rating_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw star rating read as a whole number and mapped to the binary sentiment label."""
    rated = prepare.with_rating(_reviews(spark, data_dir))
    return rated.select("review_id", "rating", "label_rating_category")


RATING_CATEGORY_SQL = """
SELECT review_id, rating,
       CASE WHEN rating IN (1, 2, 3) THEN 0 WHEN rating IN (4, 5) THEN 1 END AS label_rating_category
FROM (SELECT review_id, CASE WHEN NOT isnan(x) AND x = floor(x) THEN TRY_CAST(x AS INTEGER) END AS rating
      FROM (SELECT review_id, TRY_CAST(trim(label_rating) AS DOUBLE) AS x FROM reviews))
"""


def review_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, exclamation flag and capital-letter ratio of each review text."""
    stats = prepare.with_text_stats(_reviews(spark, data_dir))
    return stats.select("review_id", "review_text_length", "has_exclamation", "caps_ratio")


REVIEW_TEXT_STATS_SQL = """
SELECT review_id, length(t) AS review_text_length,
       CASE WHEN contains(t, '!') THEN 1 ELSE 0 END AS has_exclamation,
       length(regexp_replace(t, '[^A-Z]', '', 'g'))
         / greatest(length(regexp_replace(t, '[^a-zA-Z]', '', 'g')), 1) AS caps_ratio
FROM (SELECT review_id, coalesce(review_text, '') AS t FROM reviews)
"""


def concat_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review body and title joined by one space (NULL read as ''), the classifier's text input."""
    return _reviews(spark, data_dir).select("review_id", T.concat_text("review_text", "review_title").alias("text"))


CONCAT_REVIEW_TEXT_SQL = """
SELECT review_id, coalesce(review_text, '') || ' ' || coalesce(review_title, '') AS text FROM reviews
"""


def clean_text_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Light cleaning of review text and title (feeds the word-vector features)."""
    return _reviews(spark, data_dir).select(
        "review_id", T.clean_light("review_text").alias("text_clean"), T.clean_light("review_title").alias("title_clean"))


def _duck_light(col: str) -> str:
    inner = f"lower(coalesce({col}, ''))"
    inner = f"regexp_replace({inner}, '<[^>]+>', ' ', 'g')"
    inner = f"regexp_replace({inner}, 'https?://\\S+|www\\.\\S+', ' ', 'g')"
    inner = f"regexp_replace({inner}, '[^a-z\\s]', ' ', 'g')"
    return f"trim(regexp_replace({inner}, '\\s+', ' ', 'g'))"


CLEAN_TEXT_LIGHT_SQL = f"""
SELECT review_id, {_duck_light('review_text')} AS text_clean, {_duck_light('review_title')} AS title_clean
FROM reviews
"""


def tag_negations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negation phrases as NOT_word tokens, split from the remaining letters."""
    negations, rest = T.negation_parts("review_text")
    return _reviews(spark, data_dir).select("review_id", negations.alias("negations"), rest.alias("rest"))


def clean_text_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full cleaning of review text and title for the bag-of-words features.

    Contractions expanded, tags and addresses removed, negations tagged, stop
    words and short tokens dropped, lemmas applied, negation tokens appended.
    """
    return _reviews(spark, data_dir).select(
        "review_id", cleaning.clean_full("review_text").alias("text_clean"),
        cleaning.clean_full("review_title").alias("title_clean"))


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct review rows, comparing every column (NULL equal to NULL)."""
    return _reviews(spark, data_dir).dropDuplicates()


DEDUP_REVIEWS_SQL = "SELECT DISTINCT * FROM reviews"


def fill_review_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reviews lacking text or product; fill missing categories and titles."""
    kept = prepare.drop_missing(_reviews(spark, data_dir), ["review_text", "product_id"])
    return prepare.fill_gaps(kept, unknown=REVIEW_CATEGORY_COLUMNS, empty=["review_title"])


FILL_REVIEW_GAPS_SQL = """
SELECT review_id, review_text, coalesce(review_title, '') AS review_title, product_id,
       coalesce(skin_tone, 'unknown') AS skin_tone, coalesce(eye_color, 'unknown') AS eye_color,
       coalesce(skin_type, 'unknown') AS skin_type, coalesce(hair_color, 'unknown') AS hair_color
FROM reviews WHERE review_text IS NOT NULL AND product_id IS NOT NULL
"""


def load_review_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review table; rows with an unreadable rating go to a quarantine with their raw value.

    One pass over the input writes both, as the two ``outcome`` partitions of
    a fresh shared folder; the typed partition is returned.
    """
    out = job_dir(spark, "review-shards")
    prepare.review_outcomes(_reviews(spark, data_dir)).write.mode("overwrite").partitionBy("outcome").parquet(out)
    written = spark.read.parquet(out)
    return written.filter(F.col("outcome") == "typed").select(*prepare.TYPED_REVIEW_COLUMNS)


LOAD_REVIEW_SHARDS_SQL = """
SELECT review_id, source_file, author_id, rating,
       coalesce(CASE WHEN regexp_full_match(trim(submission_time), '\\d{4}-\\d{2}-\\d{2}')
                     THEN TRY_CAST(trim(submission_time) AS DATE) END,
                TRY_CAST(try_strptime(trim(submission_time), '%m/%d/%Y') AS DATE)) AS submission_date,
       review_text, review_title, product_id, total_feedback_count, helpfulness
FROM (SELECT *, CASE WHEN NOT isnan(x) AND x = floor(x) AND x BETWEEN 1 AND 5 THEN CAST(x AS INTEGER) END AS rating
      FROM (SELECT *, TRY_CAST(trim(label_rating) AS DOUBLE) AS x FROM reviews))
WHERE rating IS NOT NULL
"""


def sparse_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows missing at least five fields, with how many lack a product or a rating."""
    return prepare.sparse_rows(_reviews(spark, data_dir), min_missing=5)


def missing_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the number of NULL fields per review row."""
    return profile.missing_per_row(_reviews(spark, data_dir))


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and share per column of reviews enriched with products, before cleaning."""
    from glint.operators.joins import enrich_left

    reviews, products = _reviews(spark, data_dir), read_table(spark, data_dir, "products")
    joined = enrich_left(reviews, products, "product_id", overlap=prepare.REVIEW_PRODUCT_OVERLAP)
    return profile.missing_by_column(joined)


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct count and missing share of the categorical review and product columns."""
    reviews, products = _reviews(spark, data_dir), read_table(spark, data_dir, "products")
    return profile.cardinality_profile(reviews, REVIEW_CATEGORY_COLUMNS, "reviews").unionByName(
        profile.cardinality_profile(products, PRODUCT_CATEGORY_COLUMNS, "products"))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each readable star rating, flagging the five most frequent."""
    rated = prepare.with_rating(_reviews(spark, data_dir)).select("rating")
    return profile.value_distribution(rated, "rating", top=5)


RATING_DISTRIBUTION_SQL = f"""
WITH r AS ({RATING_CATEGORY_SQL}),
c AS (SELECT rating, count(*) AS n FROM r WHERE rating IS NOT NULL GROUP BY rating)
SELECT rating, n, 100.0 * n / (SELECT count(*) FROM r) AS pct_all,
       100.0 * n / (SELECT count(rating) FROM r) AS pct_known,
       row_number() OVER (ORDER BY n DESC, rating) <= 5 AS top5
FROM c
"""


def distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct authors (about 1% standard error) and exact review rows per brand."""
    return _reviews(spark, data_dir).groupBy("brand_name").agg(
        F.approx_count_distinct("author_id", rsd=0.01).alias("n_authors"),
        F.count(F.lit(1)).alias("n_reviews"))


def review_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with their typed rating (whole number or NULL) in place of the raw text."""
    return _reviews(spark, data_dir).withColumn("label_rating", ratings.coerce_whole_number("label_rating"))


# Columns of the raw review table, for the reference SQL of the row-wise NULL counts.
REVIEW_TABLE_COLUMNS = ["review_id", "row_index", "source_file", "author_id", "label_rating", "helpfulness",
                        "total_feedback_count", "total_neg_feedback_count", "total_pos_feedback_count",
                        "submission_time", "review_text", "review_title", "skin_tone", "eye_color", "skin_type",
                        "hair_color", "product_id", "product_name", "brand_name", "price_usd"]
_NULLS = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in REVIEW_TABLE_COLUMNS)

MISSING_PER_ROW_SQL = f"""
SELECT CAST(n_null AS INTEGER) AS n_null, count(*) AS n_rows FROM (SELECT {_NULLS} AS n_null FROM reviews)
GROUP BY n_null
"""

SPARSE_REVIEW_ROWS_SQL = f"""
SELECT count(*) FILTER (WHERE n >= 5) AS sparse_rows,
       count(*) FILTER (WHERE n >= 5 AND product_id IS NULL) AS missing_product,
       count(*) FILTER (WHERE n >= 5 AND label_rating IS NULL) AS missing_rating
FROM (SELECT {_NULLS} AS n, product_id, label_rating FROM reviews)
"""

CARDINALITY_PROFILE_SQL = " UNION ALL ".join(
    [f"SELECT 'reviews' AS table_name, '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct, "
     f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS pct_missing FROM reviews"
     for c in REVIEW_CATEGORY_COLUMNS]
    + [f"SELECT 'products' AS table_name, '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct, "
       f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS pct_missing FROM products"
       for c in PRODUCT_CATEGORY_COLUMNS])


def brand_sentiment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of positive reviews per brand, and its change from the month before.

    Reviews without a readable rating, a date or a known product are left out. ``change`` is NULL when the brand
    has no review in the calendar month before.
    """
    typed, _ = prepare.load_review_shards(_reviews(spark, data_dir))
    once = typed.groupBy("review_id").agg(F.min(F.struct("product_id", "submission_date", "rating")).alias("r")).select("r.*")
    dated = once.filter(F.col("submission_date").isNotNull())
    per_product = dated.groupBy("product_id", F.trunc("submission_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("rating") >= 4).alias("positive"))
    brands = read_table(spark, data_dir, "products").groupBy("product_id").agg(F.min("brand_id").alias("brand_id"))
    share = F.sum("positive") / F.sum("n")
    monthly = per_product.join(brands, "product_id").groupBy("brand_id", "month").agg(
        F.sum("n").alias("n_reviews"), share.alias("positive_share"))
    # One row per brand and month by now, so a brand's window is short.
    before = Window.partitionBy("brand_id").orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    change = F.when(follows, F.col("positive_share") - F.lag("positive_share").over(before))
    return monthly.withColumn("change", change)


BRAND_SENTIMENT_BY_MONTH_SQL = f"""
WITH typed AS (SELECT DISTINCT ON (review_id) * FROM ({LOAD_REVIEW_SHARDS_SQL})),
monthly AS (SELECT brand_id, CAST(date_trunc('month', submission_date) AS DATE) AS month, count(*) AS n_reviews,
                   avg(CASE WHEN typed.rating >= 4 THEN 1.0 ELSE 0.0 END) AS positive_share
            FROM typed JOIN products USING (product_id) WHERE submission_date IS NOT NULL GROUP BY ALL)
SELECT m.*, m.positive_share - p.positive_share AS change
FROM monthly m LEFT JOIN monthly p ON m.brand_id IS NOT DISTINCT FROM p.brand_id AND p.month = m.month - INTERVAL 1 MONTH
"""
