"""Rule counts against a plain recount, and limits that follow each group."""

import re
from collections import Counter

from pyspark.sql import functions as F

from glint.llm.quality_rules import judge, keep_good_documents, measure

SCHEMA = "doc_id long, text string, lang string, source string"


def _recount(text):
    words = [w for w in re.split("[ \t-\r]+", text or "") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_counts(spark):
    texts = [None, "", " \n\t", "one", "a b", "a b c", "a b c a b c", "a a a a a", "x  y\tz\x0bx y z # <b>|", "é ß\né ß\n\né ß\r",
             "a b c d a b c e b c e", "word " * 30_000, " ".join(f"w{i % 700}" for i in range(5000)), "  a b"]
    df = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], SCHEMA)
    got = {r[0]: tuple(r)[1:] for r in measure(df).select("doc.doc_id", "m.n_words", "m.word_chars", "m.n_symbols",
                                                        "m.n_dup_lines", "m.n_repeat_words").collect()}
    assert got == {i: _recount(t) for i, t in enumerate(texts)}


def test_limits_adapt_to_the_group(spark):
    plain = " ".join(f"w{i}" for i in range(80))
    code = " ".join(f"w{i} <{i}>" for i in range(40)) + " " + " ".join(f"v{i}" for i in range(20))
    rows = [(i, plain + f" {i}", "en", "web") for i in range(300)] + [(1000 + i, code + f" {i}", "en", "code") for i in range(300)]
    rows += [(5000, code, "en", "web"), (5001, plain, None, None), (5002, None, "en", "web")]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = {r[0] for r in judge(measure(df)).where("kept").select("doc.doc_id").collect()}
    assert kept == {r[0] for r in rows} - {5000, 5002}


def test_junk_does_not_widen_its_own_limit(spark):
    # The junk is made up for the test: about a quarter of its characters are symbols.
    rows = []
    for source, junk in (("third", 90), ("half", 135)):
        for i in range(300):
            mark = "#" if i < junk else ""
            text = " ".join(f"w{k}{mark}" for k in range(80)) + " &" * (i % 4) + f" {i}"
            rows.append((len(rows), text, "en", source))
    kept = {r[0] for r in judge(measure(spark.createDataFrame(rows, SCHEMA))).where("kept").select("doc.doc_id").collect()}
    assert kept == {r[0] for r in rows if "#" not in r[1]}


def test_columns_stay_and_empty_table(spark):
    df = spark.createDataFrame([(1, " ".join(map(str, range(60))), "en", "s")], SCHEMA).withColumn("m", F.lit(1)).withColumn("g0", F.lit(2))
    assert keep_good_documents(df).collect() == df.collect()
    assert keep_good_documents(df.limit(0)).columns == df.columns
    assert keep_good_documents(df.limit(0)).collect() == []
