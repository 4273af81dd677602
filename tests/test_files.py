"""Raw file sources: lenient CSV, shards aligned by name, type inference and wrapped text files."""

import os
import tempfile

from pyspark.sql import functions as F

from glint.operators.tracts import parse_tract_records
from glint.sources import files

LENIENT = 'a,b,c\n1,x,y\n2,short\n3,l,o,ng\n4,"m\nl ""q""",N/A\n5,"",None\n6,x,y,\n7,x,y,""\n8,"a,b\nc"\n9,"a,b\nc",2,\n'


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_lenient_csv_known_rows(spark):
    folder = tempfile.mkdtemp(prefix="glint-csv-")
    _write(folder, "one.csv", LENIENT)
    rows = sorted(tuple(r) for r in files.read_csv_lenient(spark, f"{folder}/one.csv").collect())
    assert rows == [("1", "x", "y"), ("2", "short", None), ("4", 'm\nl "q"', None), ("5", None, None), ("8", "a,b\nc", None)]
    assert files.read_csv_lenient(spark, f"{folder}/one.csv").count() == len(rows)
    typed = files.read_csv_typed(spark, f"{folder}/one.csv")
    assert dict(typed.dtypes)["a"] == "bigint" and dict(typed.dtypes)["b"] == "string"


def test_shards_align_by_name(spark):
    folder = tempfile.mkdtemp(prefix="glint-shards-")
    _write(folder, "reviews_0-250.csv", "id,text,rating\n1,good,5\n2,bad,1\n")
    _write(folder, "reviews_250-500.csv", "rating,id,extra\n4,3,z\n")
    df = files.read_csv_shards(spark, f"{folder}/reviews_*.csv")
    got = sorted((r["id"], r["text"], r["rating"], r["extra"]) for r in df.collect())
    assert got == [("1", "good", "5", None), ("2", "bad", "1", None), ("3", None, "4", "z")]


def test_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="glint-out-")
    df = spark.createDataFrame([(1, 'say "hi"\nthere'), (2, None)], "id long, text string")
    files.write_csv(df, f"{folder}/out")
    back = files.read_csv_typed(spark, f"{folder}/out/*.csv")
    assert sorted(tuple(r) for r in back.collect()) == [(1, 'say "hi"\nthere'), (2, None)]


def test_text_files_parse_like_the_line_table(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/housing_lines.parquet")
    folder = tempfile.mkdtemp(prefix="glint-tracts-")
    for (name,) in lines.select("file_name").distinct().collect():
        text = "\n".join(r.line for r in lines.filter(F.col("file_name") == name).orderBy("line_no").collect())
        _write(folder, name, text + "\n")
    got = parse_tract_records(files.read_text_lines(spark, folder)).toPandas()
    want = parse_tract_records(lines).toPandas()
    key = ["file_name", "record_no"]
    assert got.sort_values(key).reset_index(drop=True).equals(want.sort_values(key).reset_index(drop=True))


def test_prepare_from_csv_shards_matches_the_table(spark, sf0001):
    from glint.plans import prepared
    reviews = spark.read.parquet(f"{sf0001}/reviews.parquet")
    products = spark.read.parquet(f"{sf0001}/products.parquet")
    # CSV cannot tell an empty string from a missing value, so compare on input where both read as missing.
    text_cols = [f.name for f in reviews.schema.fields if f.dataType.simpleString() == "string"]
    reviews = reviews.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if c in text_cols else F.col(c)
                               for c in reviews.columns])
    folder = tempfile.mkdtemp(prefix="glint-review-shards-")
    names = sorted(r[0] for r in reviews.select("source_file").distinct().collect())
    for i, name in enumerate(names):
        cols = reviews.columns[::-1] if i % 2 else reviews.columns
        files.write_csv(reviews.filter(F.col("source_file") == name).select(*cols), f"{folder}/{name}")
    out_csv, out_table = tempfile.mkdtemp(), tempfile.mkdtemp()
    counts_csv = prepared.prepare_reviews_from_shards(spark, f"{folder}/*/*.csv", products, out_csv)
    counts_table = prepared.run_prepare_job(spark, reviews, products, out_table)
    assert counts_csv == counts_table
    a = spark.read.parquet(f"{out_csv}/prepared")
    b = spark.read.parquet(f"{out_table}/prepared")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
