"""Training over a table against a fit in memory, and labels of reviews without a rating."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from glint.functions.ratings import coerce_whole_number
from glint.plans.modeling import CATEGORY_COLUMNS, SCALED_COLUMNS


def _table(n=240):
    rng = np.random.default_rng(4)
    words = np.array("fine good bad poor box lid red".split())
    rows = []
    for i in range(n):
        tokens = rng.choice(words, 6).tolist()
        score = tokens.count("good") + tokens.count("fine") - tokens.count("bad") - tokens.count("poor") + rng.normal() * 0.5
        rows.append({"row_id": i, "label": int(score > -0.5), "tokens": tokens, "numbers": [float(i % 7), None if i % 5 else 1.0],
                     "categories": [str(i % 3)], "fold": i % 5, "place": i})
    return pa.Table.from_pylist(rows)


def test_ratings_with_type_suffixes_are_no_numbers(spark):
    texts = spark.createDataFrame([("4",), ("4.0",), (" 5 ",), ("4d",), ("4f",), ("4D",), ("1e0",), ("five",), (None,)], "t string")
    assert [r[0] for r in texts.select(coerce_whole_number(F.col("t"))).collect()] == [4, 4, 5, None, None, None, 1, None, None]
