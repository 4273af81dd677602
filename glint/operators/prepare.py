"""Review preparation: typing, enrichment, labels, text statistics, dedup and gap filling.

Every function is lazy and composes into one plan; Catalyst prunes the
columns each downstream query needs back to the Parquet scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glint.functions import ratings as R
from glint.functions import text as T
from glint.operators.joins import enrich_left

log = logging.getLogger(__name__)

# Review columns that the product file also carries; the product file's copies win.
REVIEW_PRODUCT_OVERLAP = ["product_name", "brand_name", "price_usd"]

# Columns dropped after enrichment: identifiers, raw feedback, the raw rating and
# product prices and descriptions the features do not use.
PREPARE_DROP = [
    "review_id", "row_index", "source_file", "author_id", "helpfulness", "total_feedback_count",
    "total_neg_feedback_count", "total_pos_feedback_count", "submission_time", "label_rating",
    "variation_desc", "sale_price_usd", "value_price_usd", "child_min_price", "child_max_price",
]

# Rows lacking any of these are dropped after dedup.
PREPARE_REQUIRED = ["label_rating_category", "review_text", "product_id"]

# Missing categories become 'unknown', missing free text ''.
FILL_UNKNOWN = ["skin_tone", "eye_color", "skin_type", "hair_color", "tertiary_category", "variation_type",
                "variation_value", "size"]
FILL_EMPTY = ["review_title", "highlights", "ingredients"]

# Column order of the prepared table.
PREPARED_COLUMNS = [
    "product_id", "review_text", "review_title", "skin_tone", "eye_color", "skin_type", "hair_color",
    "product_name", "brand_id", "brand_name", "loves_count", "rating", "reviews", "size", "variation_type",
    "variation_value", "ingredients", "price_usd", "limited_edition", "new", "online_only", "out_of_stock",
    "store_exclusive", "highlights", "primary_category", "secondary_category", "tertiary_category",
    "child_count", "label_rating_category", "review_text_length", "has_exclamation", "caps_ratio",
]

NUMERIC_FEATURES = ["review_text_length", "caps_ratio", "price_usd", "loves_count", "rating", "reviews",
                    "child_count"]
FLAG_FEATURES = ["limited_edition", "new", "online_only", "out_of_stock", "store_exclusive"]
CATEGORY_FEATURES = ["skin_tone", "eye_color", "skin_type", "hair_color", "primary_category",
                     "secondary_category", "tertiary_category", "variation_type"]


def with_rating(reviews: DataFrame, source: str = "label_rating") -> DataFrame:
    """Add ``rating`` (whole number or NULL) and ``label_rating_category`` (0/1/NULL)."""
    rating = R.coerce_whole_number(source)
    return reviews.withColumn("rating", rating).withColumn("label_rating_category", R.sentiment_label("rating"))


def with_text_stats(df: DataFrame, source: str = "review_text") -> DataFrame:
    """Add length, exclamation flag and capital ratio of a text column."""
    return df.withColumns({
        "review_text_length": T.text_length(source),
        "has_exclamation": T.has_exclamation(source),
        "caps_ratio": T.caps_ratio(source),
    })


def fill_gaps(df: DataFrame, unknown=FILL_UNKNOWN, empty=FILL_EMPTY) -> DataFrame:
    """Fill missing categories with 'unknown' and missing free text with '' (absent columns skipped)."""
    fill = {c: "unknown" for c in unknown if c in df.columns}
    fill.update({c: "" for c in empty if c in df.columns})
    return df.na.fill(fill)


def drop_missing(df: DataFrame, cols) -> DataFrame:
    """Drop rows with a NULL in any listed column that exists."""
    present = [c for c in cols if c in df.columns]
    return df.na.drop(subset=present) if present else df


def dedup_with_ids(df: DataFrame, id_col: str, out_col: str = "row_id") -> DataFrame:
    """Remove exact duplicate rows (ignoring ``id_col``), NULL equal to NULL.

    Each distinct row keeps the smallest ``id_col`` among its copies as
    ``out_col``, a stable id that does not depend on partitioning.  The
    aggregation combines copies on the map side before the shuffle, so a group
    of copies holding a large share of the table costs one row per partition.
    """
    keys = [c for c in df.columns if c != id_col]
    return df.groupBy(*keys).agg(F.min(id_col).alias(out_col), F.count(F.lit(1)).alias("copies"))


def enrich_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Typed rating, product columns from the catalogue, label and text statistics.

    Rows keep their ``review_id``; nothing is dropped or deduplicated yet.
    """
    rated = reviews.withColumn("label_rating", R.coerce_whole_number("label_rating"))
    joined = enrich_left(rated, products, "product_id", overlap=REVIEW_PRODUCT_OVERLAP)
    labelled = joined.withColumn("label_rating_category", R.sentiment_label("label_rating"))
    return with_text_stats(labelled)


def distinct_enriched_reviews(reviews: DataFrame, products: DataFrame, columns=None) -> DataFrame:
    """Distinct reviews with label, product columns and text statistics, as ``row_id`` and ``copies`` of each.

    Duplicates are removed on the review's own columns before the join, so that
    no product text is shuffled with the reviews. Product columns depend on
    ``product_id`` alone, so the result is that of removing them afterwards.
    With ``columns``, only those of the catalogue are joined.
    """
    labelled = reviews.withColumn("label_rating_category", R.sentiment_label(R.coerce_whole_number("label_rating")))
    own = labelled.drop(*[c for c in PREPARE_DROP if c != "review_id"], *REVIEW_PRODUCT_OVERLAP)
    catalogue = products.drop(*PREPARE_DROP).distinct()
    if columns is not None:
        catalogue = catalogue.select([c for c in catalogue.columns if c == "product_id" or c in columns])
    return with_text_stats(enrich_left(dedup_with_ids(own, "review_id"), catalogue, "product_id"))


def prepared_reviews(reviews: DataFrame, products: DataFrame, columns=None) -> DataFrame:
    """The prepared review table with a stable ``row_id`` first.

    In order: type the rating, add the label, drop unused columns, remove exact
    duplicates, left-join the catalogue, add text statistics, drop rows without
    label, text or product, fill gaps.
    ``row_id`` is the smallest ``review_id`` among a distinct row's copies.
    ``columns`` are those to return (default: all); the rows are the same.
    """
    return fill_gaps(prepared_before_fill(reviews, products, columns))


def prepared_before_fill(reviews: DataFrame, products: DataFrame, columns=None) -> DataFrame:
    """Prepared rows before the gap filling (NULL categories still NULL)."""
    distinct = distinct_enriched_reviews(reviews, products, columns)
    return drop_missing(distinct, PREPARE_REQUIRED).select("row_id", *(PREPARED_COLUMNS if columns is None else columns))


def unrated_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews with text and product but without a readable rating, once per ``review_id``, enriched like prepared ones."""
    unrated = reviews.filter(R.star_rating("label_rating").isNull() & F.col("review_text").isNotNull() & F.col("product_id").isNotNull())
    own = unrated.dropDuplicates(["review_id"]).drop(*[c for c in PREPARE_DROP if c != "review_id"])
    catalogue = products.drop(*PREPARE_DROP).distinct()
    return fill_gaps(with_text_stats(enrich_left(own, catalogue, "product_id", overlap=REVIEW_PRODUCT_OVERLAP)))


TYPED_REVIEW_COLUMNS = ["review_id", "source_file", "author_id", "rating", "submission_date", "review_text",
                        "review_title", "product_id", "total_feedback_count", "helpfulness"]


def review_outcomes(reviews: DataFrame) -> DataFrame:
    """Every input row once, typed, with ``outcome`` 'typed' or 'quarantine' and the raw rating kept.

    Writing this partitioned by ``outcome`` produces the typed table and the
    quarantine in a single pass over the input.
    """
    rated = reviews.withColumn("rating", R.star_rating("label_rating"))
    return rated.select(
        "review_id", "source_file", "author_id", "rating",
        R.parse_review_date("submission_time").alias("submission_date"),
        "review_text", "review_title", "product_id", "total_feedback_count", "helpfulness",
        F.col("label_rating").alias("raw_rating"),
        F.when(F.col("rating").isNull(), F.lit("unreadable rating")).alias("reason"),
        F.when(F.col("rating").isNull(), F.lit("quarantine")).otherwise(F.lit("typed")).alias("outcome"))


def load_review_shards(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw reviews into a typed table and a quarantine of unreadable ratings.

    A row is typed when its trimmed ``label_rating`` is a whole number 1-5; its
    ``submission_time`` becomes ``submission_date`` (ISO or US form, else NULL).
    Every input row lands in exactly one of the two outputs.
    """
    rated = reviews.withColumn("rating", R.star_rating("label_rating"))
    typed = rated.filter(F.col("rating").isNotNull()).select(
        "review_id", "source_file", "author_id", "rating",
        R.parse_review_date("submission_time").alias("submission_date"),
        "review_text", "review_title", "product_id", "total_feedback_count", "helpfulness",
    )
    quarantine = rated.filter(F.col("rating").isNull()).select(
        "review_id", "source_file", F.col("label_rating").alias("raw_rating"),
        F.lit("unreadable rating").alias("reason"),
    )
    return typed, quarantine


def sparse_rows(df: DataFrame, min_missing: int = 5, key: str = "product_id", label: str = "label_rating"):
    """Count rows with at least ``min_missing`` NULL fields and, of those, NULL keys and labels."""
    nulls = sum((F.col(c).isNull().cast("int") for c in df.columns), F.lit(0))
    flagged = df.select(nulls.alias("n_null"), F.col(key).isNull().alias("no_key"),
                        F.col(label).isNull().alias("no_label"))
    sparse = F.col("n_null") >= min_missing
    return flagged.agg(
        F.count_if(sparse).alias("sparse_rows"),
        F.count_if(sparse & F.col("no_key")).alias("missing_product"),
        F.count_if(sparse & F.col("no_label")).alias("missing_rating"),
    )


def project_columns(df: DataFrame, keep=None, drop=(), rename: dict | None = None) -> DataFrame:
    """Keep, drop and rename columns; names that are absent are ignored."""
    if keep is not None:
        df = df.select(*[c for c in keep if c in df.columns])
    df = df.drop(*[c for c in drop if c in df.columns])
    present = {a: b for a, b in (rename or {}).items() if a in df.columns}
    return df.withColumnsRenamed(present) if present else df


def filter_records(df: DataFrame, equals: dict | None = None, not_equals: dict | None = None,
                   at_least: dict | None = None, at_most: dict | None = None) -> DataFrame:
    """Equality (NULL-safe), inequality and threshold filters, all combined with AND."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & F.col(c).eqNullSafe(v)
    for c, v in (not_equals or {}).items():
        cond = cond & ~F.col(c).eqNullSafe(v)
    for c, v in (at_least or {}).items():
        cond = cond & (F.col(c) >= v)
    for c, v in (at_most or {}).items():
        cond = cond & (F.col(c) <= v)
    return df.filter(cond)
