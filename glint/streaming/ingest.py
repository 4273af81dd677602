"""Exactly-once streaming ingest of review shards into the typed review table.

Each micro-batch is typed like the batch loader; rows whose rating cannot be
read go to the quarantine with the raw value.  Typed rows are merged by
``review_id``: a batch keeps one copy per id and only ids the table does not
hold yet.  Batch outputs are written under their batch id, so a batch that is
replayed after a failure overwrites itself, and the stream checkpoint makes a
restart skip files already ingested.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.operators.prepare import load_review_shards
from glint.streaming.sources import run_to_completion

TYPED_COLUMNS = ["review_id", "source_file", "author_id", "rating", "submission_date", "review_text", "review_title",
                 "product_id", "total_feedback_count", "helpfulness"]


def _merge_batch(table: str, quarantine: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed, bad = load_review_shards(batch)
        fresh = typed.dropDuplicates(["review_id"])
        try:
            existing = spark.read.parquet(table).filter(F.col("batch_id") != batch_id).select("review_id")
            fresh = fresh.join(existing, "review_id", "left_anti")
        except AnalysisException as missing:  # the first batch finds no table
            if "PATH_NOT_FOUND" not in str(missing):
                raise
        fresh.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
    return sink


def run_review_ingest(spark: SparkSession, shards: DataFrame, table: str, quarantine: str,
                      checkpoint: str) -> DataFrame:
    """Ingest every available shard file; returns the typed table."""
    run_to_completion(shards.writeStream.foreachBatch(_merge_batch(table, quarantine)), checkpoint)
    return spark.read.parquet(table).select(*TYPED_COLUMNS)
