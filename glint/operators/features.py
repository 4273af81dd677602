"""Feature engineering fitted on training rows: vocabulary, TF-IDF, scalers, one-hot, chi-squared, embeddings.

Features are kept in long form, ``(row_id, index, value)`` with non-zeros
only, which is what the statistics (chi-squared, naive Bayes, attributions)
aggregate over; :mod:`glint.operators.models` turns them into sparse vectors
for the MLlib learners.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glint.functions import text as T
from glint.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small
from glint.operators.ordering import global_row_number
from glint.session import materialize

# ---------------------------------------------------------------------------
# Vocabulary and term counts
# ---------------------------------------------------------------------------


def fit_vocabulary(tokens: DataFrame, max_features: int = 50000, id_col: str = "row_id") -> DataFrame:
    """The ``max_features`` most frequent terms (ties by term), indexed alphabetically.

    Returns (term, term_index, total_count, doc_freq).  Counting combines on
    the map side, and terms are ranked in range partitions, so that no task
    sees the whole vocabulary.
    """
    per_doc = tokens.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))
    return most_frequent(per_doc.groupBy("term").agg(F.sum("tf").alias("total_count"), F.count(F.lit(1)).alias("doc_freq")), max_features)


def most_frequent(stats: DataFrame, max_features: int = 50000) -> DataFrame:
    """The vocabulary of :func:`fit_vocabulary` from (term, total_count, doc_freq)."""
    kept = global_row_number(stats, [F.desc("total_count"), F.asc("term")], "place").filter(F.col("place") <= max_features)
    # Indexing runs over the kept terms only, at most max_features rows.
    w = Window.orderBy("term")
    return kept.select("term", (F.row_number().over(w) - 1).cast("int").alias("term_index"),
                       "total_count", "doc_freq")


def term_statistics(docs: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """(term, total_count, doc_freq) over the rows' token arrays.

    Each row marks the first of its equal tokens, so terms need no grouping by row.
    """
    ordered = docs.select(F.sort_array(tokens_col).alias("t"))
    marked = F.transform("t", lambda x, i: F.struct(x.alias("term"), (F.coalesce(F.get("t", i - 1) != x, F.lit(True))).alias("first")))
    return ordered.select(F.inline(marked)).groupBy("term").agg(F.count(F.lit(1)).alias("total_count"), F.count_if("first").alias("doc_freq"))


def count_terms(tokens: pa.ListArray, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, place in ``terms``, count) of the known tokens of each row, in row and term order."""
    row, width = pc.list_parent_indices(tokens).to_numpy(), max(1, len(terms))
    code = pc.index_in(pc.list_flatten(tokens), value_set=terms)
    pairs, counts = np.unique(row[code.is_valid().to_numpy(zero_copy_only=False)] * width + code.drop_null().to_numpy(), return_counts=True)
    return pairs // width, pairs % width, counts


def encode_terms(docs: DataFrame, vocabulary: DataFrame, n_docs: int, tokens_col: str = "tokens") -> DataFrame:
    """``docs`` with ``terms`` in place of the tokens: each row's (term_index, tf, weight) over the vocabulary.

    Weights are those of :func:`tfidf`.  The vocabulary, whose size is bounded, goes to the rows; nothing is shuffled.
    """
    known = vocabulary.orderBy("term_index").select("term", "doc_freq").toArrow()
    idf = np.log((1.0 + n_docs) / (known["doc_freq"].to_numpy() + 1.0)) + 1.0
    shared = docs.sparkSession.sparkContext.broadcast((known["term"].combine_chunks(), idf))
    others = [c for c in docs.columns if c != tokens_col]

    def encode(batches):
        terms, own_idf = shared.value
        for batch in batches:
            row, code, counts = count_terms(batch.column(tokens_col), terms)
            weights = counts * own_idf[code]
            weights = weights / np.sqrt(np.bincount(row, weights ** 2, minlength=batch.num_rows))[row]
            parts = pa.StructArray.from_arrays([code.astype(np.int32), counts.astype(float), weights], names=["term_index", "tf", "weight"])
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=batch.num_rows))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.ListArray.from_arrays(ends, parts)], names=[*others, "terms"])

    terms = StructType.fromDDL("terms array<struct<term_index:int,tf:double,weight:double>>")
    return docs.mapInArrow(encode, StructType([*docs.select(*others).schema, *terms]))


def term_counts(tokens: DataFrame, vocabulary: DataFrame, id_col: str = "row_id") -> DataFrame:
    """(row_id, term_index, tf) over vocabulary terms."""
    vocab = broadcast_if_small(vocabulary.select("term", "term_index"))
    return (tokens.join(vocab, "term").groupBy(id_col, "term_index")
            .agg(F.count(F.lit(1)).cast("double").alias("tf")))


def idf_table(vocabulary: DataFrame, n_docs: int) -> DataFrame:
    """Smoothed IDF per term: ``ln((1 + n) / (1 + df)) + 1``."""
    return vocabulary.select("term_index", "term", (F.log((F.lit(1.0) + n_docs) / (F.col("doc_freq") + 1.0)) + 1.0)
                             .alias("idf"))


def tfidf(counts: DataFrame, idf: DataFrame, id_col: str = "row_id") -> DataFrame:
    """(row_id, term_index, weight): tf * idf, each row scaled to unit L2 norm."""
    weighted = counts.join(broadcast_if_small(idf.select("term_index", "idf")), "term_index") \
        .select(id_col, "term_index", (F.col("tf") * F.col("idf")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(id_col)))
    return weighted.select(id_col, "term_index", (F.col("w") / norm).alias("weight")).filter(F.col("weight") != 0)


# ---------------------------------------------------------------------------
# Numeric scaling
# ---------------------------------------------------------------------------


def long_numeric(df: DataFrame, cols, id_col: str = "row_id", extra=()) -> DataFrame:
    """(row_id, column_name, x) for the given numeric columns, NULLs kept."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols]
    return df.select(id_col, *extra, F.inline(F.array(*structs)))


def fit_scalers(train_long: DataFrame) -> DataFrame:
    """Per column, statistics fitted on training rows after median imputation.

    Returns (column_name, fill, lo, hi, mean, std, median, iqr) where the
    median is interpolated between order statistics and std is the population
    standard deviation.
    """
    from glint.operators.quantiles import exact_quantiles

    medians = exact_quantiles(train_long, ["column_name"], "x", [0.5]).select("column_name", F.col("q0").alias("fill"))
    imputed = train_long.join(F.broadcast(medians), "column_name") \
        .select("column_name", F.coalesce("x", "fill").alias("v"), "fill")
    moments = imputed.groupBy("column_name").agg(
        F.first("fill").alias("fill"), F.min("v").alias("lo"), F.max("v").alias("hi"),
        F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"))
    quartiles = exact_quantiles(imputed, ["column_name"], "v", [0.25, 0.5, 0.75])
    return moments.join(quartiles, "column_name").select(
        "column_name", "fill", "lo", "hi", "mean", "std", F.col("q1").alias("median"),
        (F.col("q2") - F.col("q0")).alias("iqr"))


def _scaled(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def apply_scalers(long: DataFrame, stats: DataFrame) -> DataFrame:
    """Imputed value and its min-max, standard and robust scalings (unclipped; a zero divisor gives 0)."""
    v = F.coalesce(F.col("x"), F.col("fill"))
    return long.join(F.broadcast(stats), "column_name").select(
        *[c for c in long.columns if c not in ("x",)],
        v.alias("imputed"),
        _scaled(v - F.col("lo"), F.col("hi") - F.col("lo")).alias("minmax"),
        _scaled(v - F.col("mean"), F.col("std")).alias("standard"),
        _scaled(v - F.col("median"), F.col("iqr")).alias("robust"),
    )


# ---------------------------------------------------------------------------
# One-hot categories
# ---------------------------------------------------------------------------


def long_categories(df: DataFrame, cols, id_col: str = "row_id", extra=()) -> DataFrame:
    """(row_id, column_name, value) with NULL read as 'unknown'."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c).cast("string"), F.lit("unknown"))
                        .alias("value")) for c in cols]
    return df.select(id_col, *extra, F.inline(F.array(*structs)))


def fit_categories(train_long: DataFrame) -> DataFrame:
    """(column_name, value, category_index): distinct training values, indexed ascending per column."""
    distinct = train_long.select("column_name", "value").distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.withColumn("category_index", (F.row_number().over(w) - 1).cast("int"))


def apply_categories(long: DataFrame, index: DataFrame) -> DataFrame:
    """Adds ``category_index`` (NULL for a value unseen in training)."""
    return long.join(broadcast_if_small(index), ["column_name", "value"], "left")


# ---------------------------------------------------------------------------
# Chi-squared selection
# ---------------------------------------------------------------------------


def chi2_scores(features: DataFrame, labels: DataFrame, index_col: str = "feature_index",
                id_col: str = "row_id", label: str = "label", indices: DataFrame | None = None) -> DataFrame:
    """Chi-squared score of each feature against the label, from per-class feature sums.

    observed = sum of the feature's values in a class; expected = the feature's
    total times the class's share of rows.  ``features`` is long form
    (row_id, index, value) of non-negative values, with or without the row's label; ``labels`` is (row_id, label).
    A feature with zero total scores NULL; ``indices`` lists every feature
    (default: those with a non-zero value).
    """
    sizes = {r[0]: r[1] for r in labels.groupBy(label).count().collect()}
    total = sum(sizes.values())
    classes = F.array(*[F.struct(F.lit(k).alias(label), F.lit(v / total).alias("share")) for k, v in sorted(sizes.items())])
    labelled = features if label in features.columns else features.join(labels, id_col)
    sums = labelled.groupBy(index_col, label).agg(F.sum("value").alias("observed"))
    idx = indices.select(index_col) if indices is not None else features.select(index_col).distinct()
    grid = idx.select(index_col, F.inline(classes))
    cells = grid.join(sums, [index_col, label], "left").fillna({"observed": 0.0})
    totals = F.sum("observed").over(Window.partitionBy(index_col))
    cells = cells.withColumn("expected", totals * F.col("share"))
    term = F.when(F.col("expected") > 0, (F.col("observed") - F.col("expected")) ** 2 / F.col("expected"))
    return cells.groupBy(index_col).agg(
        F.when(F.sum("expected") > 0, F.sum(term)).alias("chi2"))


def top_k_scores(scores: DataFrame, k: int, index_col: str = "feature_index", score: str = "chi2") -> DataFrame:
    """The ``k`` highest scores (NULL last, ties by index) with rank 1..k."""
    kept = scores.orderBy(F.desc_nulls_last(score), F.asc(index_col)).limit(k)
    # Ranks are numbered over the k kept rows only.
    w = Window.orderBy(F.desc_nulls_last(score), F.asc(index_col))
    return kept.withColumn("rank", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------------------
# Mean word vectors
# ---------------------------------------------------------------------------


def mean_word_vectors(docs: DataFrame, vectors: DataFrame, text_col: str, id_col: str, dim: int,
                      max_table_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """(id, n_found, embedding) of every row of ``docs``: element-wise mean of the known tokens' vectors, zeros if none.

    Tokens split on single spaces, repeats kept, exact case-sensitive lookup.  Vectors go to the texts and are
    summed there, so that no vector is moved once per token.  Only vectors of tokens in the texts are sent; where
    they exceed ``max_table_bytes``, each pass over the texts adds one part of them.
    """
    spark = docs.sparkSession
    rows = materialize(docs.select(id_col, F.col(text_col).alias("text")), spark, "vector-texts")
    used = rows.select(F.explode(T.whitespace_tokens("text")).alias("token")).distinct()
    known = materialize(vectors.select("token", "vector").join(used, "token", "left_semi"), spark, "used-vectors")
    n_parts = max(1, math.ceil(known.count() * dim * 8 / max_table_bytes))
    rows = rows.withColumns({"n_found": F.lit(0), "sums": F.array_repeat(F.lit(0.0), dim)})
    for part in range(n_parts):
        if part:
            rows = materialize(rows, spark, "vector-sums")
        rows = _add_vectors(rows, known.filter(F.pmod(F.xxhash64("token"), F.lit(n_parts)) == part), dim)
    return rows.select(id_col, "n_found", F.transform("sums", lambda x: x / F.greatest("n_found", F.lit(1))).alias("embedding"))


def _add_vectors(rows: DataFrame, vectors: DataFrame, dim: int) -> DataFrame:
    """``rows`` with the vectors of each ``text``'s tokens added to ``sums``, and their number to ``n_found``."""
    table = vectors.toArrow().combine_chunks()
    codes = table["token"].combine_chunks().dictionary_encode()
    if isinstance(codes, pa.ChunkedArray):
        codes = codes.combine_chunks()
    # A token listed more than once counts as often.
    at, copies = codes.indices.to_numpy(), np.bincount(codes.indices.to_numpy(), minlength=len(codes.dictionary))
    sums = np.zeros((len(codes.dictionary), dim))
    np.add.at(sums, at, pc.list_flatten(table["vector"]).to_numpy().reshape(-1, dim))
    shared = rows.sparkSession.sparkContext.broadcast((codes.dictionary, copies, np.ascontiguousarray(sums.T)))

    def add(batches):
        terms, times, columns = shared.value
        for batch in batches:
            texts, n = batch.column("text"), batch.num_rows
            tokens = pc.split_pattern(pc.if_else(pc.equal(texts, ""), None, texts), " ")
            row = pc.list_parent_indices(tokens).to_numpy()
            code = pc.index_in(pc.list_flatten(tokens), value_set=terms)
            row, code = row[code.is_valid().to_numpy(zero_copy_only=False)], code.drop_null().to_numpy()
            found = batch.column("n_found").to_numpy() + np.bincount(row, times[code], minlength=n)
            total = batch.column("sums").flatten().to_numpy().reshape(n, dim).copy()
            for i, column in enumerate(columns):
                total[:, i] += np.bincount(row, column[code], minlength=n)
            lists = pa.ListArray.from_arrays(np.arange(0, n * dim + 1, dim, dtype=np.int32), total.ravel())
            done = {"n_found": pa.array(found.astype(np.int32)), "sums": lists}
            yield pa.RecordBatch.from_arrays([done.get(c, batch.column(c)) for c in batch.schema.names], names=batch.schema.names)

    return rows.mapInArrow(add, rows.schema)


def idf_weight(n_docs: int, df: int) -> float:
    """Smoothed IDF of one term (for tests and small checks)."""
    return math.log((1 + n_docs) / (1 + df)) + 1
