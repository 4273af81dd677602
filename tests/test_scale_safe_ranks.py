"""Ranks and prefix sums on tables that outgrow one range sample, and odd history records."""

from pyspark.sql import functions as F

from glint.operators import sampling
from glint.operators.ordering import global_row_number
from glint.operators.tracts import parse_tract_records
from glint.plans.web import answer_followups


def test_each_rank_once(spark):
    rows = spark.range(300_000).withColumn("v", F.xxhash64("id"))
    ranked = global_row_number(rows, [F.col("v"), F.col("id")])
    assert ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first() == (300_000, 1, 300_000)


def test_splitting_neither_moves_nor_sorts_whole_rows(spark):
    rows = spark.range(5_000).select(F.col("id").alias("row_id"), (F.col("id") % 3 == 0).cast("int").alias("y"), F.lit("text").alias("text"))
    split = sampling.stratified_split(rows, "y", 0.2, 42)
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Sort" not in plan and "hashpartitioning" not in plan
    # Within a class, the test rows are the first in seeded order.
    for label, quota in ((0, 667), (1, 333)):
        own = split.filter(F.col("y") == label).orderBy(sampling.seeded_hash(42), "row_id").select("split").collect()
        assert [r[0] for r in own] == ["test"] * quota + ["train"] * (len(own) - quota)


def test_tracts_equal_a_sequential_parse(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.1/housing_lines.parquet")
    numbers = {}
    for r in lines.where("line_no > 22").orderBy("file_name", "line_no").collect():
        numbers.setdefault(r["file_name"], []).extend(map(float, r["line"].split()))
    expected = {(f, i // 14 + 1, *v[i:i + 14]) for f, v in numbers.items() for i in range(0, len(v), 14)}
    assert {tuple(r) for r in parse_tract_records(lines).collect()} == expected


def test_answers_depend_on_the_question(spark, sf001):
    answers = [r[0] for r in answer_followups(spark, sf001).select("answer").collect()]
    assert len(set(answers)) > 1 and None not in answers
