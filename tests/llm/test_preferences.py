"""Preference pairs of small conversations. All turns are made up for the tests."""

from pyspark.sql import functions as F

from glint.llm.preferences import format_preferences

SCHEMA = "pair_id long, is_chosen boolean, turn int, role string, text string"


def _pairs(spark, rows):
    return {r["pair_id"]: r for r in format_preferences(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_shared_prompt_and_spans(spark):
    rows = []
    for good, last in ((True, "Ja, é!"), (False, "no")):
        rows += [(1, good, 0, "system", "Be kind."), (1, good, 1, " User", "Hi"), (1, good, 2, "assistant", last), (1, good, 3, "user", "ok"), (1, good, 4, "assistant", "bye")]
    row = _pairs(spark, rows + rows[:3])[1]
    assert row["prompt"] == "<|system|>\nBe kind.<|end|>\n<|user|>\nHi<|end|>\n" and row["n_shared_turns"] == 2
    for side, last in (("chosen", "Ja, é!"), ("rejected", "no")):
        assert row[side].startswith(f"<|assistant|>\n{last}<|end|>\n<|user|>")
        assert [row[side][s["start"]:s["start"] + s["length"]] for s in row[f"{side}_spans"]] == [last, "bye"]


def test_odd_pairs(spark):
    rows = [(1, True, 0, None, None), (1, False, 0, None, None), (2, True, 0, "assistant", "alone"), (3, False, 5, "user", "x"), (3, True, 5, "assistant", "x"),
            (None, True, 0, "user", "x"), (4, None, 0, "user", "x"), (5, True, 0, "user", "a"), (5, False, 0, "user", "a"), (5, True, 1, "assistant", "w " * 100_000)]
    got = _pairs(spark, rows)
    assert set(got) == {1, 2, 3, 5}
    assert (got[1]["prompt"], got[1]["chosen"], got[1]["rejected"]) == ("<|user|>\n<|end|>\n", "", "")
    assert got[2]["rejected"] == "" and got[2]["prompt"] == "" and "alone" in got[2]["chosen"]
    assert got[3]["n_shared_turns"] == 0 and got[5]["rejected"] == "" and got[5]["chosen_spans"][0]["length"] == 200_000
    df = spark.createDataFrame(rows, SCHEMA).withColumn("pair", F.lit(1)).withColumn("n", F.lit(1))
    assert format_preferences(df).count() == 4 and format_preferences(df.limit(0)).collect() == []
    assert "Python" not in format_preferences(df)._jdf.queryExecution().executedPlan().toString()
