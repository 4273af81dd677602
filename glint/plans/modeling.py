"""Splits, folds, samples and features of the prepared reviews.

:class:`ReviewData` builds the shared steps once per query: the prepared
table with its split is written to a shared folder (a lineage cut every later
step starts from), then tokens, vocabulary and TF-IDF weights are derived
from it lazily.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.functions import text as T
from glint.operators import features as FE
from glint.operators import prepare, sampling
from glint.session import job_dir, materialize
from glint.sources.tables import read_table

log = logging.getLogger(__name__)

LABEL = "label_rating_category"
SCALED_COLUMNS = ["review_text_length", "caps_ratio", "price_usd", "loves_count", "rating", "reviews",
                  "child_count"]
CATEGORY_COLUMNS = ["skin_tone", "eye_color", "skin_type", "hair_color", "primary_category", "secondary_category",
                    "tertiary_category", "variation_type"]
# The prepared columns that features, models and reports on them read.
MODEL_COLUMNS = ["review_text", "review_title", LABEL, *SCALED_COLUMNS, *CATEGORY_COLUMNS]


class ReviewData:
    """Prepared, split review rows and the features derived from them.

    ``split`` rows carry ``row_id``, the prepared columns that models read, the
    model text (body and title) and ``split``.  All fitted statistics use
    training rows only.
    """

    def __init__(self, spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42,
                 max_features: int = 50000):
        self.spark, self.data_dir = spark, data_dir
        self.test_size, self.seed, self.max_features = test_size, seed, max_features

    @cached_property
    def prepared(self) -> DataFrame:
        reviews, products = read_table(self.spark, self.data_dir, "reviews"), read_table(self.spark, self.data_dir,
                                                                                         "products")
        return materialize(prepare.prepared_reviews(reviews, products, MODEL_COLUMNS), self.spark, "prepared-reviews")

    @cached_property
    def split(self) -> DataFrame:
        path = job_dir(self.spark, "review-split")
        rows = sampling.stratified_split(self.prepared, LABEL, self.test_size, self.seed)
        # One write per side: a single partitioned write would sort all rows of a task in memory.
        for side in ("train", "test"):
            rows.filter(F.col("split") == side).drop("split").write.parquet(f"{path}/split={side}")
        return self.spark.read.parquet(path).withColumn("text", T.concat_text("review_text", "review_title"))

    @property
    def train(self) -> DataFrame:
        return self.split.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.split.filter(F.col("split") == "test")

    @cached_property
    def n_train(self) -> int:
        return self.train.count()

    @cached_property
    def tokens(self) -> DataFrame:
        """(row_id, split, label, tokens): every token of every row, in text order."""
        return self.split.select("row_id", "split", F.col(LABEL).alias("label"), T.tokens("text").alias("tokens"))

    @cached_property
    def vocabulary(self) -> DataFrame:
        stats = FE.term_statistics(self.tokens.filter(F.col("split") == "train"))
        return materialize(FE.most_frequent(stats, self.max_features), self.spark, "vocabulary")

    @cached_property
    def term_rows(self) -> DataFrame:
        """(row_id, split, label, terms) for train and test rows, written once; terms hold term_index, tf and weight."""
        return materialize(FE.encode_terms(self.tokens, self.vocabulary, self.n_train), self.spark, "term-rows")

    @property
    def counts(self) -> DataFrame:
        """(row_id, split, label, term_index, tf) for train and test rows."""
        return self.term_rows.select("row_id", "split", "label", F.inline("terms")).drop("weight")

    @property
    def tfidf(self) -> DataFrame:
        """(row_id, split, label, term_index, weight) for train and test rows."""
        return self.term_rows.select("row_id", "split", "label", F.inline("terms")).drop("tf")

    @cached_property
    def scaler_stats(self) -> DataFrame:
        """Per numeric column: median fill, range, mean, population std, median and IQR of training rows."""
        long = FE.long_numeric(self.train, SCALED_COLUMNS)
        return materialize(FE.fit_scalers(long), self.spark, "scaler-stats")

    @cached_property
    def category_index(self) -> DataFrame:
        """(column_name, value, category_index) of the training categories."""
        long = FE.long_categories(self.train.select("row_id", *CATEGORY_COLUMNS), CATEGORY_COLUMNS)
        return materialize(FE.fit_categories(long), self.spark, "category-index")

    def scaled(self) -> DataFrame:
        long = FE.long_numeric(self.split, SCALED_COLUMNS, extra=["split"])
        return FE.apply_scalers(long, self.scaler_stats)

    def categories(self) -> tuple[DataFrame, DataFrame]:
        long = FE.long_categories(self.split.select("row_id", *CATEGORY_COLUMNS), CATEGORY_COLUMNS)
        return FE.apply_categories(long, self.category_index), self.category_index

    def labels(self, which: str | None = None) -> DataFrame:
        df = self.split if which is None else self.split.filter(F.col("split") == which)
        return df.select("row_id", F.col(LABEL).alias("label"))


def split_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified 80/20 train-test split; train and test are written as separate partitions."""
    data = ReviewData(spark, data_dir)
    shares = data.split.groupBy("split", LABEL).count().collect()
    for row in sorted(shares, key=lambda r: (r[0], r[1])):
        log.info("split %s class %s: %d rows", row[0], row[1], row[2])
    return data.split.select("row_id", LABEL, "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five shuffled folds of the training rows that keep class proportions."""
    train = ReviewData(spark, data_dir).train.select("row_id", LABEL)
    return sampling.stratified_folds(train, LABEL, k=5, seed=42)


def sample_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of exactly 10,000 training rows (all of them when fewer)."""
    train = ReviewData(spark, data_dir).train.select("row_id", LABEL)
    return sampling.sample_exact(train, 10000, seed=42)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced per-class weights of the training rows."""
    train = ReviewData(spark, data_dir).train
    return sampling.balanced_weights(train, LABEL).select(F.col(LABEL).alias("label"), "n", "weight")


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent training label predicted for every test row."""
    data = ReviewData(spark, data_dir)
    majority = sampling.majority_label(data.train, LABEL).first()[0]
    return data.test.select("row_id", F.col(LABEL).alias("label"), F.lit(majority).cast("int").alias("prediction"))


def vocabulary_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50,000 most frequent training tokens, indexed alphabetically."""
    return ReviewData(spark, data_dir).vocabulary


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length TF-IDF weights of every prepared row over the training vocabulary."""
    return ReviewData(spark, data_dir).tfidf.select("row_id", "term_index", "weight")


def scale_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-imputed numeric features with min-max, standard and robust scalings fitted on train rows."""
    return ReviewData(spark, data_dir).scaled().drop("split")


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of each row's category among the training categories of each column (NULL if unseen)."""
    encoded, _ = ReviewData(spark, data_dir).categories()
    return encoded.select("row_id", "column_name", "category_index")


def chi2_top_features(spark: SparkSession, data_dir: str, k: int = 5000) -> DataFrame:
    """The k text terms with the highest chi-squared score against the label (train rows)."""
    data = ReviewData(spark, data_dir)
    train = data.labels("train")
    weights = data.tfidf.filter(F.col("split") == "train").select("row_id", "label", F.col("term_index").alias("feature_index"),
                                                                  F.col("weight").alias("value"))
    scores = FE.chi2_scores(weights, train, indices=data.vocabulary.select(F.col("term_index").alias("feature_index")))
    top = FE.top_k_scores(scores, k)
    return (top.join(data.vocabulary.select(F.col("term_index").alias("feature_index"), "term"), "feature_index")
            .select(F.col("feature_index").cast("int").alias("term_index"), "term", "chi2", "rank"))


def feature_table(data: ReviewData) -> tuple[DataFrame, DataFrame]:
    """The training rows' features of all blocks as long form, and the names of the features.

    Blocks: text terms (vocabulary order), the scaled numeric columns
    (min-max), then each category column's training categories in index
    order.  Returns ((row_id, label, feature_index, value), (feature_index, block, name)).
    """
    vocab = data.vocabulary
    n_terms = vocab.count()
    train = data.train.withColumn("label", F.col(LABEL))
    text = data.tfidf.filter(F.col("split") == "train").select("row_id", "label", F.col("term_index").alias("feature_index"), F.col("weight").alias("value"))
    numeric_pos = {c: i for i, c in enumerate(SCALED_COLUMNS)}
    num_index = F.create_map(*[x for c, i in numeric_pos.items() for x in (F.lit(c), F.lit(i))])
    scaled = FE.apply_scalers(FE.long_numeric(train, SCALED_COLUMNS, extra=["label"]), data.scaler_stats)
    scaled = scaled.select("row_id", "label", (F.lit(n_terms) + num_index[F.col("column_name")]).alias("feature_index"),
                                  F.col("minmax").alias("value"))
    index = data.category_index
    encoded = FE.apply_categories(FE.long_categories(train, CATEGORY_COLUMNS, extra=["label"]), index)
    sizes = {r[0]: r[1] for r in index.groupBy("column_name").count().collect()}
    starts, offset = {}, n_terms + len(SCALED_COLUMNS)
    for c in CATEGORY_COLUMNS:
        starts[c] = offset
        offset += sizes.get(c, 0)
    start_map = F.create_map(*[x for c, s in starts.items() for x in (F.lit(c), F.lit(s))])
    onehot = encoded.filter(F.col("category_index").isNotNull()).select(
        "row_id", "label", (start_map[F.col("column_name")] + F.col("category_index")).alias("feature_index"),
        F.lit(1.0).alias("value"))
    values = text.unionByName(scaled.filter(F.col("value") != 0)).unionByName(onehot)
    names = vocab.select(F.col("term_index").alias("feature_index"), F.lit("text").alias("block"),
                         F.col("term").alias("name"))
    names = names.unionByName(data.spark.createDataFrame(
        [(n_terms + i, "numeric", c) for i, c in enumerate(SCALED_COLUMNS)], "feature_index int, block string, name string"))
    names = names.unionByName(index.select(
        (start_map[F.col("column_name")] + F.col("category_index")).cast("int").alias("feature_index"),
        F.lit("category").alias("block"), F.concat_ws("_", "column_name", "value").alias("name")))
    return values.select("row_id", "label", F.col("feature_index").cast("int"), "value"), names


def selected_feature_names(spark: SparkSession, data_dir: str, k: int = 5000) -> DataFrame:
    """Names of the k features (of all blocks) that chi-squared selection keeps."""
    data = ReviewData(spark, data_dir)
    values, names = feature_table(data)
    names = materialize(names, spark, "feature-names")
    scores = FE.chi2_scores(values, data.labels("train"), indices=names.select("feature_index"))
    top = FE.top_k_scores(scores, k)
    return top.join(names, "feature_index").select("feature_index", "block", "name")


def mean_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pretrained vector of each review's lightly cleaned text (zeros when no token is known)."""
    reviews = read_table(spark, data_dir, "reviews")
    vectors = read_table(spark, data_dir, "word_vectors")
    dim = vectors.select(F.size("vector")).first()[0]
    docs = reviews.select("review_id", T.clean_light("review_text").alias("text_clean"))
    return FE.mean_word_vectors(docs, vectors, "text_clean", "review_id", dim)
