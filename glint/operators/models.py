"""Classifiers over long-form term counts, and classification metrics.

Multinomial naive Bayes is fitted and applied with plain aggregates and
joins: per-class term sums are combined on the map side, the model is one
row per vocabulary term (bounded by the vocabulary size) and scoring is a
join of the row's term counts to that table followed by a per-row sum.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.operators.joins import broadcast_if_small

CLASSES = (0, 1)


class NaiveBayesModel:
    """Binary multinomial naive Bayes: per-term log probabilities and class log priors.

    ``terms`` is (term_index, lp0, lp1) with ``lp_c = ln p(term | c)``;
    ``priors`` maps class to ``ln prior``.
    """

    def __init__(self, terms: DataFrame, priors: dict, alpha: float, fit_prior: bool):
        self.terms, self.priors, self.alpha, self.fit_prior = terms, priors, alpha, fit_prior

    @classmethod
    def fit(cls, counts: DataFrame, labels: DataFrame, vocabulary: DataFrame, alpha: float = 1.0,
            fit_prior: bool = True) -> "NaiveBayesModel":
        """Fit on (row_id, term_index, tf) counts, with or without the row's label, and (row_id, label) of training rows.

        ``p(t|c) = (sum of t's counts in c + alpha) / (all counts in c + alpha * V)``;
        the prior is the class share of rows, or uniform when ``fit_prior`` is false.
        """
        from glint.session import shared_base_dir

        shared_base_dir(counts.sparkSession)
        labelled = counts if "label" in counts.columns else counts.join(labels, "row_id")
        sums = (labelled
                .groupBy("term_index").pivot("label", list(CLASSES)).agg(F.sum("tf")))
        # The per-class sums feed the totals, the probabilities and every later scoring: compute them once.
        terms = vocabulary.select("term_index").join(sums, "term_index", "left").fillna(0.0).checkpoint(eager=True)
        totals = terms.agg(*[F.sum(str(c)).alias(f"n{c}") for c in CLASSES], F.count(F.lit(1)).alias("v")).first()
        sizes = {r[0]: r[1] for r in labels.groupBy("label").count().collect()}
        n = sum(sizes.values())
        priors = {c: (math.log(sizes.get(c, 0) / n) if sizes.get(c, 0) else float("-inf")) if fit_prior
                  else math.log(1.0 / len(CLASSES)) for c in CLASSES}
        v = totals["v"]
        lp = [F.log((F.col(str(c)) + alpha) / F.lit(totals[f"n{c}"] + alpha * v)).alias(f"lp{c}") for c in CLASSES]
        return cls(terms.select("term_index", *lp).checkpoint(eager=True), priors, alpha, fit_prior)

    def scores(self, counts: DataFrame, rows: DataFrame) -> DataFrame:
        """(row_id, score0, score1, prediction) for every row of ``rows``; ties predict 0."""
        table = broadcast_if_small(self.terms)
        sums = (counts.join(table, "term_index")
                .groupBy("row_id").agg(*[F.sum(F.col("tf") * F.col(f"lp{c}")).alias(f"s{c}") for c in CLASSES]))
        out = rows.select("row_id").join(sums, "row_id", "left")
        s = {c: F.lit(self.priors[c]) + F.coalesce(F.col(f"s{c}"), F.lit(0.0)) for c in CLASSES}
        return out.select("row_id", s[0].alias("score0"), s[1].alias("score1"),
                          F.when(s[1] > s[0], 1).otherwise(0).alias("prediction"))

    def linear_form(self) -> DataFrame:
        """(term_index, coef) with coef = lp1 - lp0, plus (-1, intercept) for the prior ratio."""
        intercept = self.priors[1] - self.priors[0]
        coefs = self.terms.select("term_index", (F.col("lp1") - F.col("lp0")).alias("coef"))
        spark = self.terms.sparkSession
        return coefs.unionByName(spark.createDataFrame([(-1, float(intercept))], "term_index int, coef double"))

    def save(self, path: str) -> None:
        spark = self.terms.sparkSession
        self.terms.write.mode("overwrite").parquet(f"{path}/terms")
        meta = [(int(c), float(p)) for c, p in self.priors.items()]
        spark.createDataFrame(meta, "label int, log_prior double").withColumn("alpha", F.lit(float(self.alpha))) \
            .withColumn("fit_prior", F.lit(bool(self.fit_prior))).coalesce(1).write.mode("overwrite") \
            .parquet(f"{path}/priors")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayesModel":
        meta = spark.read.parquet(f"{path}/priors").collect()
        priors = {r["label"]: r["log_prior"] for r in meta}
        return cls(spark.read.parquet(f"{path}/terms"), priors, meta[0]["alpha"], meta[0]["fit_prior"])


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                     by=()) -> DataFrame:
    """Counts of (label, prediction) over classes 0 and 1, zero cells included."""
    spark = scored.sparkSession
    cells = F.inline(F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"))
                               for a in CLASSES for b in CLASSES]))
    counts = scored.groupBy(*by, F.col(label).cast("int").alias("label"),
                            F.col(prediction).cast("int").alias("prediction")).agg(F.count(F.lit(1)).alias("n"))
    if by:
        grid = counts.select(*by).distinct().select(*by, cells)
    else:
        grid = spark.range(1).select(cells)
    return (grid.join(counts, [*by, "label", "prediction"], "left")
            .select(*by, "label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def metrics_from_confusion(confusion: DataFrame, by=(), digits: int | None = 4) -> DataFrame:
    """Macro and weighted F1, accuracy, macro precision and recall (undefined ratios are 0)."""
    cell = {(a, b): F.sum(F.when((F.col("label") == a) & (F.col("prediction") == b), F.col("n")).otherwise(0))
            for a in CLASSES for b in CLASSES}
    wide = confusion.groupBy(*by).agg(*[v.cast("double").alias(f"c{a}{b}") for (a, b), v in cell.items()])
    c = {(a, b): F.col(f"c{a}{b}") for a in CLASSES for b in CLASSES}
    total = sum(c.values())
    per = {}
    for k in CLASSES:
        tp = c[(k, k)]
        fp = sum(c[(o, k)] for o in CLASSES if o != k)
        fn = sum(c[(k, o)] for o in CLASSES if o != k)
        p, r = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
        per[k] = (p, r, _ratio(2 * p * r, p + r), tp + fn)
    f1_macro = sum(v[2] for v in per.values()) / len(CLASSES)
    f1_weighted = _ratio(sum(v[2] * v[3] for v in per.values()), total)
    accuracy = _ratio(sum(c[(k, k)] for k in CLASSES), total)
    precision = sum(v[0] for v in per.values()) / len(CLASSES)
    recall = sum(v[1] for v in per.values()) / len(CLASSES)
    rnd = (lambda x: F.round(x, digits)) if digits is not None else (lambda x: x)
    return wide.select(*by, rnd(f1_macro).alias("f1_macro"), rnd(f1_weighted).alias("f1_weighted"),
                       rnd(accuracy).alias("accuracy"), rnd(precision).alias("precision_macro"),
                       rnd(recall).alias("recall_macro"))


METRIC_NAMES = ["f1_macro", "f1_weighted", "accuracy", "precision_macro", "recall_macro"]


def dummy_predictions(rows: DataFrame, train_labels: DataFrame, strategy: str = "most_frequent", seed: int = 42,
                      id_col: str = "row_id") -> DataFrame:
    """Baseline predictions that ignore the features.

    ``most_frequent`` predicts the most common training label (ties to the
    smaller); ``uniform`` draws each row's label uniformly from the training
    labels with a seeded hash of the row id.
    """
    labels = sorted(r[0] for r in train_labels.select("label").distinct().collect())
    if strategy == "most_frequent":
        counts = train_labels.groupBy("label").count().orderBy(F.desc("count"), F.asc("label")).first()
        return rows.withColumn("prediction", F.lit(counts["label"]).cast("int"))
    if strategy == "uniform":
        pick = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(len(labels)))
        choice = F.element_at(F.array(*[F.lit(x) for x in labels]), (pick + 1).cast("int"))
        return rows.withColumn("prediction", choice.cast("int"))
    raise ValueError(f"unknown strategy {strategy!r}")
