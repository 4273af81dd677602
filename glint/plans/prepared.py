"""The review preparation job and the profiles of its output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.operators import prepare, profile
from glint.session import job_dir
from glint.sources.tables import read_table

log = logging.getLogger(__name__)

CORRELATION_COLUMNS = ["review_text_length", "has_exclamation", "caps_ratio", "price_usd", "loves_count",
                       "rating", "reviews", "child_count"]
DESCRIBE_COLUMNS = ["review_text_length", "caps_ratio", "price_usd", "loves_count", "rating"]
GROUP_COLUMNS = ["skin_tone", "skin_type", "eye_color", "hair_color"]


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared reviews (with ``row_id``) as a lazy plan over the raw tables."""
    return prepare.prepared_reviews(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "products"))


def run_prepare_job(spark: SparkSession, reviews: DataFrame, products: DataFrame, out_dir: str) -> dict:
    """Prepare reviews, write the table to ``out_dir`` and log row counts per step.

    The counts come from one pass over the deduplicated rows, which are written
    once and reused, rather than from a count after every step.
    """
    distinct = prepare.distinct_enriched_reviews(reviews, products)
    distinct.write.mode("overwrite").parquet(f"{out_dir}/deduplicated")
    distinct = spark.read.parquet(f"{out_dir}/deduplicated")
    complete = F.col("label_rating_category").isNotNull() & F.col("review_text").isNotNull() & \
        F.col("product_id").isNotNull()
    row = distinct.agg(F.sum("copies").alias("read"), F.count(F.lit(1)).alias("deduplicated"),
                       F.count_if(complete).alias("complete")).first()
    counts = {"read": int(row["read"] or 0), "deduplicated": int(row["deduplicated"]),
              "complete": int(row["complete"])}
    for step, n in counts.items():
        log.info("prepare_reviews %s: %d rows", step, n)
    result = prepare.fill_gaps(distinct.filter(complete)).select("row_id", *prepare.PREPARED_COLUMNS)
    result.write.mode("overwrite").parquet(f"{out_dir}/prepared")
    return counts


def prepare_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole preparation job: writes the prepared review table and returns it."""
    out = job_dir(spark, "prepared-reviews")
    run_prepare_job(spark, read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "products"), out)
    return spark.read.parquet(f"{out}/prepared").drop("row_id")


PREPARED_SQL = """
WITH r AS (
  SELECT *, CASE WHEN NOT isnan(x) AND x = floor(x) THEN TRY_CAST(x AS INTEGER) END AS star
  FROM (SELECT *, TRY_CAST(trim(label_rating) AS DOUBLE) AS x FROM reviews)
), j AS (
  SELECT r.review_id, r.product_id, r.review_text, r.review_title, r.skin_tone, r.eye_color, r.skin_type,
         r.hair_color, r.star, p.product_name, p.brand_id, p.brand_name, p.loves_count, p.rating, p.reviews,
         p.size, p.variation_type, p.variation_value, p.ingredients, p.price_usd, p.limited_edition, p.new,
         p.online_only, p.out_of_stock, p.store_exclusive, p.highlights, p.primary_category,
         p.secondary_category, p.tertiary_category, p.child_count
  FROM r LEFT JOIN products p ON r.product_id = p.product_id
), f AS (
  SELECT * EXCLUDE (star, review_id),
         CASE WHEN star IN (1, 2, 3) THEN 0 WHEN star IN (4, 5) THEN 1 END AS label_rating_category,
         length(coalesce(review_text, '')) AS review_text_length,
         CASE WHEN contains(coalesce(review_text, ''), '!') THEN 1 ELSE 0 END AS has_exclamation,
         length(regexp_replace(coalesce(review_text, ''), '[^A-Z]', '', 'g'))
           / greatest(length(regexp_replace(coalesce(review_text, ''), '[^a-zA-Z]', '', 'g')), 1) AS caps_ratio
  FROM j
), d AS (SELECT DISTINCT * FROM f
         WHERE label_rating_category IS NOT NULL AND review_text IS NOT NULL AND product_id IS NOT NULL)
SELECT product_id, review_text, coalesce(review_title, '') AS review_title,
       coalesce(skin_tone, 'unknown') AS skin_tone, coalesce(eye_color, 'unknown') AS eye_color,
       coalesce(skin_type, 'unknown') AS skin_type, coalesce(hair_color, 'unknown') AS hair_color,
       product_name, brand_id, brand_name, loves_count, rating, reviews, coalesce(size, 'unknown') AS size,
       coalesce(variation_type, 'unknown') AS variation_type,
       coalesce(variation_value, 'unknown') AS variation_value, coalesce(ingredients, '') AS ingredients,
       price_usd, limited_edition, new, online_only, out_of_stock, store_exclusive,
       coalesce(highlights, '') AS highlights, primary_category, secondary_category,
       coalesce(tertiary_category, 'unknown') AS tertiary_category, child_count, label_rating_category,
       review_text_length, has_exclamation, caps_ratio
FROM d
"""

# Prepared rows before the gap filling, for the group rates.
PREPARED_UNFILLED_SQL = PREPARED_SQL.split("SELECT product_id, review_text, coalesce")[0] + "SELECT * FROM d"

PREPARE_REVIEWS_SQL = PREPARED_SQL


def product_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: review count, positive share, mean text length, and whether the catalogue knows it."""
    return prepared(spark, data_dir).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("label_rating_category").alias("positive_rate"),
        F.avg("review_text_length").alias("mean_length"),
        F.max(F.col("brand_id").isNotNull()).alias("matched"))


PRODUCT_REVIEW_SUMMARY_SQL = f"""
WITH p AS ({PREPARED_SQL})
SELECT product_id, count(*) AS n_reviews, avg(label_rating_category) AS positive_rate,
       avg(review_text_length) AS mean_length, bool_or(brand_id IS NOT NULL) AS matched
FROM p GROUP BY product_id
"""


def review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of review length per primary category."""
    return profile.approx_quantiles(prepared(spark, data_dir), "review_text_length", "primary_category")


def describe_numeric_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of numeric features per sentiment class and overall."""
    return profile.describe_numeric(prepared(spark, data_dir), DESCRIBE_COLUMNS, "label_rating_category")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric prepared features."""
    return profile.correlation_matrix(prepared(spark, data_dir), CORRELATION_COLUMNS)


def correlation_with_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each numeric or flag feature with the sentiment label."""
    return profile.correlation_with_target(prepared(spark, data_dir),
                                           CORRELATION_COLUMNS + prepare.FLAG_FEATURES, "label_rating_category")


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class histogram densities of review length and capital ratio (50 bins per class)."""
    return profile.density_by_class(prepared(spark, data_dir), ["review_text_length", "caps_ratio"],
                                    "label_rating_category", bins=50)


def positive_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive share per skin tone, skin type, eye and hair colour beside the overall share."""
    unfilled = prepare.prepared_before_fill(read_table(spark, data_dir, "reviews"),
                                            read_table(spark, data_dir, "products"))
    return profile.rate_by_group(unfilled, GROUP_COLUMNS, "label_rating_category")


def top_words_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty most frequent words of review text per sentiment class."""
    return profile.top_words(prepared(spark, data_dir), "review_text", "label_rating_category", n=20)


TOP_WORDS_BY_CLASS_SQL = f"""
WITH p AS ({PREPARED_SQL}),
w AS (SELECT label_rating_category AS label_class,
             unnest(regexp_extract_all(lower(review_text), 'not_[a-z]+|[a-z]+')) AS word FROM p),
c AS (SELECT label_class, word, count(*) AS n FROM w WHERE length(word) >= 3 GROUP BY label_class, word),
r AS (SELECT *, row_number() OVER (PARTITION BY label_class ORDER BY n DESC, word) AS rank FROM c)
SELECT label_class, rank, word, n FROM r WHERE rank <= 20
"""


def _long_sql(cols, source: str, group: str) -> str:
    parts = [f"SELECT '{c}' AS column_name, {group} AS label_class, CAST({c} AS DOUBLE) AS x FROM {source}"
             for c in cols]
    return " UNION ALL ".join(parts)


DESCRIBE_NUMERIC_BY_CLASS_SQL = f"""
WITH p AS ({PREPARED_SQL}), l AS ({_long_sql(DESCRIBE_COLUMNS, 'p', 'label_rating_category')})
SELECT column_name, label_class, count(x) AS n, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM l GROUP BY GROUPING SETS ((column_name, label_class), (column_name))
"""

CORRELATION_MATRIX_SQL = f"""
WITH p AS ({PREPARED_SQL})
""" + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_count(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) >= 2 "
    f"AND regr_sxx(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) > 0 AND regr_syy(CAST({a} AS DOUBLE), "
    f"CAST({b} AS DOUBLE)) > 0 THEN corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END AS r FROM p"
    for ai, a in enumerate(CORRELATION_COLUMNS) for b in CORRELATION_COLUMNS[:ai])

CORRELATION_WITH_LABEL_SQL = f"""
WITH p AS ({PREPARED_SQL})
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN regr_count(CAST(label_rating_category AS DOUBLE), CAST({c} AS DOUBLE)) "
    f">= 2 AND regr_sxx(CAST(label_rating_category AS DOUBLE), CAST({c} AS DOUBLE)) > 0 AND "
    f"regr_syy(CAST(label_rating_category AS DOUBLE), CAST({c} AS DOUBLE)) > 0 THEN "
    f"corr(CAST(label_rating_category AS DOUBLE), CAST({c} AS DOUBLE)) END AS r FROM p"
    for c in CORRELATION_COLUMNS + prepare.FLAG_FEATURES)

POSITIVE_RATE_BY_GROUP_SQL = f"""
WITH p AS ({PREPARED_UNFILLED_SQL}), o AS (SELECT avg(label_rating_category) AS overall_rate FROM p)
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS group_column, {c} AS group_value, count(*) AS n, avg(label_rating_category) AS positive_rate, "
    f"(SELECT overall_rate FROM o) AS overall_rate FROM p WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in GROUP_COLUMNS)

DENSITY_BY_CLASS_SQL = f"""
WITH p AS ({PREPARED_SQL}),
l AS (SELECT * FROM ({_long_sql(['review_text_length', 'caps_ratio'], 'p', 'label_rating_category')})
      WHERE x IS NOT NULL),
r AS (SELECT column_name, label_class, min(x) AS lo, max(x) AS hi, count(*) AS total FROM l
      GROUP BY column_name, label_class),
b AS (SELECT l.column_name, l.label_class, r.lo, r.hi, r.total,
             CASE WHEN r.hi = r.lo THEN 0 ELSE least(greatest(CAST(floor((l.x - r.lo) * 50.0 / (r.hi - r.lo)) AS INTEGER), 0), 49) END AS bin
      FROM l JOIN r USING (column_name, label_class))
SELECT column_name, CAST(label_class AS INTEGER) AS label_class, bin,
       lo + bin * CASE WHEN hi = lo THEN 1.0 ELSE (hi - lo) / 50 END AS lower, count(*) AS n,
       count(*) / (any_value(total) * CASE WHEN hi = lo THEN 1.0 ELSE (hi - lo) / 50 END) AS density
FROM b GROUP BY column_name, label_class, bin, lo, hi
"""


# Types of the review columns when shards arrive as CSV text.
REVIEW_TYPES = {"review_id": "bigint", "row_index": "bigint", "helpfulness": "double", "total_feedback_count": "bigint",
                "total_neg_feedback_count": "bigint", "total_pos_feedback_count": "bigint", "price_usd": "double"}


def prepare_reviews_from_shards(spark: SparkSession, shard_pattern: str, products: DataFrame, out_dir: str) -> dict:
    """Preparation job over raw CSV review shards, aligned by column name, written to ``out_dir``.

    Returns the row counts per step.  Numeric review columns are cast to their
    types; every other column stays text as read.
    """
    from glint.sources.files import read_csv_shards

    shards = read_csv_shards(spark, shard_pattern)
    typed = shards.select(*[F.col(f"`{c}`").try_cast(REVIEW_TYPES[c]).alias(c) if c in REVIEW_TYPES else F.col(f"`{c}`")
                            for c in shards.columns])
    return run_prepare_job(spark, typed, products, out_dir)
