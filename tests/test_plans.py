"""Physical plans: text functions stay in the JVM, and top-k reports cut rows before the shuffle."""

from glint.functions import cleaning, html, keys, ratings
from glint.functions import text as T
from glint.plans import prepared


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_functions_have_no_python_evaluation(spark, sf001):
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet")
    neg, rest = T.negation_parts("review_text")
    df = reviews.select(
        T.text_length("review_text"), T.has_exclamation("review_text"), T.caps_ratio("review_text"),
        T.clean_light("review_text"), neg, rest, T.concat_text("review_text", "review_title"),
        T.truncate_label("review_title", 24), T.tokens("review_text"), T.counted_words("review_text"),
        cleaning.clean_full("review_text"), ratings.coerce_whole_number("label_rating"),
        ratings.parse_review_date("submission_time"), keys.content_key("search", "product_id", {"n": 3}),
        html.extract_main_text("review_text"))
    plan = _plan(df)
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_top_words_limit_runs_before_the_shuffle(spark, sf001):
    plan = _plan(prepared.top_words_by_class(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BroadcastHashJoin" in plan
