"""Product catalogue queries: brand summaries, top products, rating bands, column roles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.functions.ratings import band
from glint.operators import profile
from glint.sources.tables import read_table


def brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: its name (smallest if several), product count and mean rating (0.0 if none rated)."""
    products = read_table(spark, data_dir, "products")
    return products.groupBy("brand_id").agg(
        F.min("brand_name").alias("brand_name"),
        F.count(F.lit(1)).alias("n_products"),
        F.coalesce(F.avg("rating"), F.lit(0.0)).alias("mean_rating"),
    )


BRAND_SUMMARY_SQL = """
SELECT brand_id, min(brand_name) AS brand_name, count(*) AS n_products,
       coalesce(avg(rating), 0.0) AS mean_rating
FROM products GROUP BY brand_id
"""


def top_product_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most loved product of each brand; ties go to the smallest product_id.

    A plain aggregate (``min_by`` over a composite order key), so a brand with
    a large share of the catalogue is combined on the map side.
    """
    products = read_table(spark, data_dir, "products")
    order = F.struct(-F.col("loves_count"), F.col("product_id"))
    best = F.min_by(F.struct("product_id", "loves_count"), order)
    return (products.groupBy("brand_id").agg(best.alias("b"))
            .select("brand_id", "b.product_id", "b.loves_count"))


TOP_PRODUCT_PER_BRAND_SQL = """
SELECT brand_id, product_id, loves_count FROM (
  SELECT brand_id, product_id, loves_count,
         row_number() OVER (PARTITION BY brand_id ORDER BY loves_count DESC, product_id) AS rn
  FROM products) WHERE rn = 1
"""


def rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-point score (twice the rating) and its band: legendary, good or bad."""
    products = read_table(spark, data_dir, "products")
    score = (F.col("rating") * 2).alias("score")
    return products.select("product_id", score).withColumn("band", band("score"))


RATING_BANDS_SQL = """
SELECT product_id, 2 * rating AS score,
       CASE WHEN rating IS NULL THEN NULL WHEN 2 * rating >= 8.5 THEN 'legendary'
            WHEN 2 * rating >= 7.0 THEN 'good' ELSE 'bad' END AS band
FROM products
"""


def infer_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of each product column (boolean, numeric, text, categorical) for feature planning."""
    products = read_table(spark, data_dir, "products")
    return profile.infer_column_roles(products, exclude=("product_id",))
