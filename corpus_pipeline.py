"""From raw documents to training batches: the stages of the corpus pipeline, in order.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame`` over what the stage before it kept. ``run``
writes every stage's result as Parquet to shared storage and reads it back for the next, so a lost executor
never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glint.llm import mixing, packing, quality_ranking, quality_rules, shingle_join
from glint.llm.tokens import tokenizer_path
from glint.session import materialize
from glint.sources.tables import read_table


def passing_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the limits of their language and source."""
    return quality_rules.keep_good_documents(docs)


def of_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality ranking places below its limit. It learns from all labelled documents."""
    ranking = quality_ranking.learn_ranking(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return quality_ranking.keep_better_documents(docs, ranking)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and every text without words."""
    return shingle_join.keep_one_of_each_group(docs)


def mixed_by_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of rarer languages until languages reach their target shares; none is lost."""
    labelled = mixing.labelled_languages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return mixing.mix_documents(docs, mixing.language_rates(docs, labelled, mixing.LANGUAGE_TARGETS, least=1.0))


def packed_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every document to a training batch."""
    return packing.packed_batches(docs, tokenizer_path())


STAGES = [
    ("quality rules", passing_quality_rules),
    ("quality classifier", of_good_quality),
    ("near copies", without_near_copies),
    ("language mix", mixed_by_language),
    ("packing", packed_for_training),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), spark, "corpus-" + name.replace(" ", "-"))
    return docs
