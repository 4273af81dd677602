"""Document quality from preference pairs: a Bradley-Terry model over text features.

In each training pair the better document is preferred to the worse one. The model gives every document a
score, and the chance that one beats another is the logistic function of their difference, so fitting is
logistic regression on feature differences. The limit between good and bad is a quantile of the training
scores: the share of bad documents among the labelled ones.

Spark computes the features of all documents in Arrow batches. The fit reads every labelled document: tasks sum loss
and curvature over their pairs, and the limit is an exact quantile of all their scores.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glint.llm.shingles import slices, word_hashes
from glint.operators.joins import broadcast_if_small
from glint.operators.linear_fit import add_up
from glint.operators.quantiles import exact_quantiles
from glint.session import materialize
from glint.sources.tables import read_table

MAX_OPPONENTS = 2_000
PAIRS_PER_DOCUMENT = 4
_N_BYTES = 256


@dataclass(frozen=True)
class Ranking:
    """Fitted weights of the standardised features; ``limit`` and ``scale`` place scores between 0 and 1."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    limit: float
    scale: float

    def score(self, features: np.ndarray) -> np.ndarray:
        raw = ((features - self.mean) / self.spread) @ self.weights
        return 1.0 / (1.0 + np.exp(-np.clip((raw - self.limit) / self.scale, -30.0, 30.0)))


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text: roots of its byte shares, share of distinct words and word pairs, word length.

    NULL counts as the empty text, whose features are all zero.
    """
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    words, starts = word_hashes(texts)
    out = np.zeros((len(texts), _N_BYTES + 3))
    for i in range(len(texts)):
        length = offsets[i + 1] - offsets[i]
        own = words[starts[i]:starts[i + 1]]
        if not len(own):
            continue
        out[i, :_N_BYTES] = np.sqrt(np.bincount(data[offsets[i]:offsets[i + 1]], minlength=_N_BYTES) / length)
        pairs = own[:-1] * np.uint64(3) + own[1:]
        out[i, _N_BYTES:] = (len(np.unique(own)) / len(own), len(np.unique(pairs)) / max(1, len(pairs)),
                             np.log1p(length / len(own)))
    return out


def _moments(features: np.ndarray, good: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Number of rows and of good ones, then sums and square sums of the features."""
    return np.concatenate([[len(good), good.sum()], features.sum(axis=0), np.square(features).sum(axis=0)])


def _pair_sums(weights: np.ndarray, spread: np.ndarray, opponents: dict[bool, np.ndarray]) -> Callable:
    """A function that sums loss, gradient and curvature over the pairs of each row with opponents of the other kind."""
    def sums(features, good, keys):
        total = np.zeros(1 + len(weights) + len(weights) ** 2)
        for kind in (False, True):
            own, others, places = features[good == kind], opponents[not kind], keys[good == kind]
            for i in range(PAIRS_PER_DOCUMENT):
                won = (own - others[(places >> np.uint64(16 * i)) % np.uint64(len(others))]) / spread * (1 if kind else -1)
                margin = np.clip(won @ weights, -30, 30)
                lost = 1.0 / (1.0 + np.exp(margin))
                total += np.concatenate([[np.log1p(np.exp(-margin)).sum()], -(lost @ won), ((won * (lost * (1 - lost))[:, None]).T @ won).ravel()])
        return total

    return sums


def _fit(total: Callable, opponents: Callable, quantile: Callable, width: int, penalty: float) -> Ranking:
    """Fit by Newton steps. ``total`` sums a function over all rows, and ``quantile`` takes one of all raw scores."""
    moments = total(_moments)
    n, n_good = (int(moments[0]), int(moments[1])) if np.size(moments) > 1 else (0, 0)
    if n_good in (0, n):
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width), 0.0, 1.0)
    mean, squares = moments[2:].reshape(2, width) / n
    spread = np.sqrt(np.maximum(squares - mean ** 2, 0)) + 1e-3
    others = {kind: opponents(kind) for kind in (False, True)}
    weights = last = step = np.zeros(width)
    best = np.inf
    while True:
        sums = total(_pair_sums(weights, spread, others)) / (n * PAIRS_PER_DOCUMENT)
        value = sums[0] + penalty / 2 * weights @ weights
        if value <= best:
            last, best = weights, value
            slope = sums[1:width + 1] + penalty * weights
            step = np.linalg.solve(sums[width + 1:].reshape(width, width) + penalty * np.eye(width), slope)
        else:
            step = step / 2
        if slope @ step <= 1e-4 * best:
            break
        weights = last - step
    # Between the scores of the last bad and the first good document, if they were in order.
    limit = quantile(mean, spread, last, (n - n_good - 0.5) / (n - 1), None)
    scale = max(quantile(mean, spread, last, 0.5, limit) / 3.0, 1e-6)
    return Ranking(mean, spread, last, limit, scale)


def fit_ranking(features: np.ndarray, good: np.ndarray, seed: int = 7, penalty: float = 1e-3) -> Ranking:
    """Fit to features in memory, each row paired with random rows of the other kind.

    Without documents of both kinds nothing can be learned: every score is then 0.5.
    """
    keys = np.random.default_rng(seed).integers(0, 1 << 64, len(good), np.uint64)

    def quantile(mean, spread, weights, q, centre):
        raw = ((features - mean) / spread) @ weights
        return float(np.quantile(raw if centre is None else np.abs(raw - centre), q))

    return _fit(lambda part: part(features, good, keys), lambda kind: features[good == kind], quantile, features.shape[1], penalty)


def learn_ranking(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  quality_col: str = "quality", penalty: float = 1e-3) -> Ranking:
    """Learn from all documents that ``labels`` marks 1 (good) or 0 (bad); other and NULL marks are ignored.

    Each document is compared with some of at most ``MAX_OPPONENTS`` of the other kind, chosen by a hash of their ids.
    """
    spark, width = docs.sparkSession, _N_BYTES + 3
    marked = labels.where(F.col(quality_col).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, quality_col)

    def features(batches):
        for batch in batches:
            for start, texts in slices(batch.column(2)):
                rows = text_features(texts).astype(np.float32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), batch.column(1).slice(start, len(texts)),
                                                  pa.array([r.tobytes() for r in rows], pa.binary())], names=["good", "key", "features"])

    rows = docs.select(id_col, text_col).join(broadcast_if_small(marked), id_col)
    rows = rows.select((F.col(quality_col) == 1).alias("good"), F.xxhash64(id_col).alias("key"), text_col)
    rows = materialize(rows.mapInArrow(features, "good boolean, key long, features binary"), spark, "quality-features")
    n_tasks = rows.rdd.getNumPartitions()

    def matrix(column) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, width).astype(float)

    def total(part):
        def run(batches):
            sums = [part(matrix(b.column("features")), b.column("good").to_numpy(zero_copy_only=False), b.column("key").to_numpy().view(np.uint64))
                    for b in batches if b.num_rows]
            if sums:
                yield pa.RecordBatch.from_arrays([pa.array([np.sum(sums, axis=0)], pa.list_(pa.float64()))], names=["sums"])

        return add_up(rows.mapInArrow(run, "sums array<double>"), n_tasks)

    def opponents(kind):
        return matrix(rows.where(F.col("good") == kind).orderBy("key", "features").limit(MAX_OPPONENTS).toArrow()["features"])

    def quantile(mean, spread, weights, q, centre):
        def score(batches):
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array(((matrix(batch.column("features")) - mean) / spread) @ weights)], names=["raw"])

        raw = rows.mapInArrow(score, "raw double")
        raw = raw if centre is None else raw.select(F.abs(F.col("raw") - centre).alias("raw"))
        return float(exact_quantiles(raw, [], "raw", [q]).first()["q0"])

    return _fit(total, opponents, quantile, width, penalty)


def score_documents(docs: DataFrame, ranking: Ranking, text_col: str = "text", columns: list[str] | None = None) -> DataFrame:
    """Each row's ``columns`` (default: all) as struct ``doc``, with its ``score`` from 0 (bad) to 1 (good)."""
    def score(batches):
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)),
                                                  pa.array(ranking.score(text_features(texts)))], names=["doc", "score"])

    nested = docs.select(F.struct(*(columns or ["*"])).alias("doc"), F.col(text_col).alias("text"))
    return nested.mapInArrow(score, T.StructType([nested.schema["doc"], T.StructField("score", T.DoubleType())]))


def is_held_out(id_col: str) -> Column:
    """Whether a document is kept away from training: a third of the ids, by checksum."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def keep_better_documents(docs: DataFrame, ranking: Ranking, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with a score of at least 0.5, with their columns unchanged."""
    return score_documents(docs, ranking, text_col).where("score >= 0.5").select("doc.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and prediction for every document, learned without the held-out third of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ranking = learn_ranking(docs, read_table(spark, data_dir, "labels").where(~is_held_out("doc_id")))
    scored = score_documents(docs, ranking, columns=["doc_id"])
    return scored.select("doc.doc_id", is_held_out("doc.doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
