"""Small operators: projection, filters, group means, baselines, supplied text generation, pipeline reload."""

import pandas as pd
from pyspark.sql import functions as F

from glint.operators import models, prepare, profile, web


def test_project_and_filter(spark):
    df = spark.createDataFrame([(1, "a", 9.0), (2, None, 7.0), (3, "b", 8.5)], "id int, name string, score double")
    out = prepare.project_columns(df, drop=["missing", "name"], rename={"score": "s", "absent": "x"})
    assert out.columns == ["id", "s"]
    kept = prepare.filter_records(df, equals={"name": None}, at_least={"score": 7.0})
    assert [r.id for r in kept.collect()] == [2]


def test_group_means(spark):
    df = spark.createDataFrame([("x", 1, 2.0), ("x", 3, 4.0), ("y", 5, None)], "g string, a int, b double")
    got = {r.g: (r.a, r.b) for r in profile.group_means(df, "g").collect()}
    assert got == {"x": (2.0, 3.0), "y": (5.0, None)}


def test_dummy_baselines(spark):
    rows = spark.range(0, 1000).withColumnRenamed("id", "row_id")
    labels = spark.createDataFrame([(0,), (1,), (1,)], "label int")
    assert {r.prediction for r in models.dummy_predictions(rows, labels).collect()} == {1}
    uniform = models.dummy_predictions(rows, labels, "uniform").groupBy("prediction").count().collect()
    shares = {r.prediction: r["count"] for r in uniform}
    assert set(shares) == {0, 1} and 400 < shares[0] < 600


def test_supplied_generator_runs_in_batches(spark):
    texts = spark.createDataFrame([(1, 1, "first text. more."), (1, 2, "second text")],
                                  "search_id long, position int, text string").withColumn("error", F.lit(None).cast("string"))
    topics = spark.createDataFrame([(1, "topic")], "search_id long, topic string")

    def shout(prompts: pd.Series) -> pd.Series:
        return prompts.str.len().astype(str)

    notes = web.summarize_documents(texts, topics, shout).orderBy("position").collect()
    assert [n.note for n in notes] == [str(len(n.prompt)) for n in notes]
    default = web.summarize_documents(texts, topics).orderBy("position").collect()
    assert default[0].note == "first text. more."


def test_main_text_extraction_rules(spark):
    from glint.functions.html import extract_main_text
    # a made-up page: boilerplate around an article, a script holding a closing tag, entities of every kind
    page = ("<html><head><script>var s = '</p>';</script><style>p{}</style></head><body>"
            "<nav><a href='/'>Home</a></nav><article><h1>Title</h1><p>Caf&#233; &amp; tea &#x41;&#128512; "
            "&lt;ok&gt;<!-- hidden --></p><table><tr><td>cell</td></tr></table><p>Second</article>"
            "<footer>legal</footer></body></html>")
    df = spark.createDataFrame([(page,), ("<html><nav>menu</nav></html>",), (None,)], "html string")
    got = [r[0] for r in df.select(extract_main_text("html")).collect()]
    assert got[0] == "Title\nCafé & tea A😀 <ok>\nSecond"
    assert got[1] == "" and got[2] == ""
