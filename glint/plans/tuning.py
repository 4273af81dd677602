"""Tuning of the review classifiers: every model searched with every method, and the winner explained."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glint.functions import text as T
from glint.operators import sampling
from glint.operators.models import METRIC_NAMES, confusion_matrix, metrics_from_confusion
from glint.operators.review_features import ReviewFeatures, encoder_input
from glint.operators.tuning import Candidate, Search, Tuner, grids, plan_searches, run_searches
from glint.plans.modeling import CATEGORY_COLUMNS, LABEL, SCALED_COLUMNS, ReviewData
from glint.session import job_dir, materialize
from glint.sources import runs as run_log

SAMPLE_ROWS = 10_000
SEED = 42


@dataclass
class Winner:
    search: Search
    model_path: str
    metrics: dict[str, float]


class TuningJob:
    """Searches on a seeded sample of the training rows; winners are tested on the test rows."""

    def __init__(self, spark: SparkSession, data_dir: str, sample_rows: int = SAMPLE_ROWS):
        self.spark, self.data, self.sample_rows = spark, ReviewData(spark, data_dir), sample_rows

    @cached_property
    def sample(self) -> DataFrame:
        rows = materialize(sampling.sample_exact(self.data.train.select("row_id", LABEL), self.sample_rows, SEED), self.spark, "tuning-sample")
        folds = sampling.stratified_folds(rows, LABEL, 5, SEED)
        # One window over the sample, whose size is bounded.
        place = F.row_number().over(Window.orderBy(sampling.seeded_hash(SEED, "row_id"), "row_id")) - 1
        folds = folds.select("row_id", "fold", place.alias("place"))
        # The sample is picked first, so that only its texts are cut into tokens.
        sampled = self.data.train.join(F.broadcast(folds), "row_id")
        rows = encoder_input(sampled, SCALED_COLUMNS, CATEGORY_COLUMNS, "row_id", F.col(LABEL).cast("int").alias("label"), "fold", "place")
        return materialize(rows, self.spark, "tuning-rows")

    @cached_property
    def test(self) -> DataFrame:
        rows = encoder_input(self.data.test, SCALED_COLUMNS, CATEGORY_COLUMNS, "row_id", F.col(LABEL).cast("int").alias("label"))
        return materialize(rows, self.spark, "tuning-test-rows")

    @cached_property
    def tuner(self) -> Tuner:
        return Tuner(self.sample, SCALED_COLUMNS, CATEGORY_COLUMNS)

    @cached_property
    def searches(self) -> list[Search]:
        searches = plan_searches(grids(), self.sample.count())
        run_searches(self.tuner, searches)
        return searches

    @cached_property
    def winners(self) -> list[Winner]:
        """Refit, save and test the best candidate of every search, and log all candidates."""
        best = list(dict.fromkeys(s.best for s in self.searches))
        path = job_dir(self.spark, "tuned-models")
        self.tuner.refit(best).write.partitionBy("candidate").parquet(path)
        metrics = self._test(best, path)
        winners = [Winner(s, f"{path}/candidate={best.index(s.best)}", metrics[s.best]) for s in self.searches]
        self._log(winners)
        return winners

    def _test(self, candidates: list[Candidate], path: str) -> dict[Candidate, dict[str, float]]:
        models = [load_model(self.spark, f"{path}/candidate={i}") for i in range(len(candidates))]
        # All were fitted on the same rows, so they share their features.
        shared = self.spark.sparkContext.broadcast((models[0][0], np.column_stack([m[1] for m in models])))

        def run(batches):
            features, weights = shared.value
            for batch in batches:
                predicted = features.encode(batch).times(weights) > 0
                n = predicted.shape[1]
                yield pa.RecordBatch.from_arrays([np.tile(np.arange(n, dtype=np.int32), len(predicted)), np.repeat(batch.column("label").to_numpy(), n),
                                                  predicted.astype(np.int32).ravel()], names=["candidate", "label", "prediction"])

        scored = self.test.mapInArrow(run, "candidate int, label int, prediction int")
        rows = metrics_from_confusion(confusion_matrix(scored, by=["candidate"]), by=["candidate"], digits=None).collect()
        return {candidates[r["candidate"]]: {m: float(r[m]) for m in METRIC_NAMES} for r in rows}

    def _log(self, winners: list[Winner]) -> None:
        records = []
        for winner in winners:
            search = winner.search
            for candidate, result in search.results.items():
                is_best = candidate == search.best
                metrics = {f"cv_f1_macro_fold_{i}": f for i, f in enumerate(result["folds"])}
                metrics |= {"cv_f1_macro": np.mean(result["folds"]), "cv_f1_std": np.std(result["folds"]),
                            "fit_time_seconds": result["fit"], "score_time_seconds": result["score"]}
                metrics |= {f"test_{k}": v for k, v in winner.metrics.items()} if is_best else {}
                records.append(run_log.RunRecord(
                    experiment="tuning", run_name=f"{search.model}_{search.method}", params={"model": search.model, **candidate.text_params()}, metrics=metrics,
                    tags={"search_method": search.method, "is_best": str(is_best).lower(), "model_path": winner.model_path if is_best else ""}))
        run_log.log_runs(self.spark, records)

    def rows(self) -> list[tuple]:
        return [(w.search.model, w.search.method, w.search.n_evaluations, w.search.best.text_params(),
                 float(np.mean(w.search.results[w.search.best]["folds"])), w.metrics["f1_macro"], w.search.seconds) for w in self.winners]


RESULTS = ("model string, method string, n_candidates int, best_params map<string,string>, cv_f1_macro double, "
           "test_f1_macro double, fit_seconds double")


def load_model(spark: SparkSession, path: str) -> tuple[ReviewFeatures, np.ndarray, np.ndarray]:
    """A saved model: its features, weights (the intercept last) and the feature means of its training rows."""
    return ReviewFeatures.load(spark.read.parquet(path))


def tune_review_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search three classifiers with four methods each; refit, save, test and log every winner.

    ``fit_seconds`` adds up what the tasks took to fit and score the search's candidates.
    """
    rows = TuningJob(spark, data_dir).rows()
    names = [c.split()[0] for c in RESULTS.replace("string,string", "").split(", ")]
    run_log.write_results_json(spark, [dict(zip(names, r, strict=True)) for r in rows], "tuning-results")
    return spark.createDataFrame(rows, RESULTS)


def halving_search_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds and evaluations that successive halving took for the grid of each classifier."""
    searches = plan_searches(grids(), (job := TuningJob(spark, data_dir)).sample.count())
    searches = [s for s in searches if s.method == "halving_grid_search"]
    planned = [(len(s.alive), len(s.rounds)) for s in searches]
    run_searches(job.tuner, searches)
    return spark.createDataFrame([(*p, s.n_evaluations) for p, s in zip(planned, searches, strict=True)], "grid_size int, n_rounds int, n_evaluations int")


def explain_best_model(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The features that push the test predictions of the best tuned model most.

    Also writes every test row's attributions and five misclassified rows. Features that a row lacks all have the
    attribution -coef * background mean, so only the others are written, beside the margin at the background means.
    """
    job = TuningJob(spark, data_dir)
    winner = min(job.winners, key=lambda w: (-w.metrics["f1_macro"], w.search.seconds))
    features, weights, means = load_model(spark, winner.model_path)
    coefficients = weights[:-1]
    shared = spark.sparkContext.broadcast((features, features.names(), weights, means))

    def attribute(batches):
        encoder, names, coef, mean = shared.value
        for batch in batches:
            rows = encoder.encode(batch)
            own = rows.columns < len(mean)  # all but the column of ones
            columns, values = rows.columns[own], rows.values[own]
            ends = np.concatenate([[0], np.cumsum(rows.sizes - 1)]).astype(np.int32)
            parts = pa.StructArray.from_arrays([pa.array(names, pa.string()).take(pa.array(columns)), pa.array(columns.astype(np.int32)), pa.array(values),
                                                pa.array(coef[columns] * (values - mean[columns]))], names=["feature", "index", "x", "phi"])
            yield pa.RecordBatch.from_arrays([batch.column("row_id"), batch.column("label"), pa.array(rows.times(coef[:, None])[:, 0]),
                                              pa.ListArray.from_arrays(ends, parts)], names=["row_id", "label", "margin", "parts"])

    attributions = materialize(job.test.mapInArrow(
        attribute, "row_id long, label int, margin double, parts array<struct<feature:string,index:int,x:double,phi:double>>")
        .withColumn("base", F.lit(float(means @ coefficients + weights[-1]))), spark, "model-attributions")
    _write_errors(spark, job, attributions)

    n = attributions.count()
    present = attributions.select(F.inline("parts")).groupBy("index").agg(F.sum("x").alias("x"), F.sum(F.abs("phi")).alias("phi"), F.count("*").alias("k")).collect()
    sums = np.zeros((3, len(means)))
    for r in present:
        sums[:, r["index"]] = r["x"], r["phi"], r["k"]
    test_means = sums[0] / max(1, n)
    mean_phi = coefficients * (test_means - means)
    mean_abs = np.maximum((sums[1] + (n - sums[2]) * np.abs(coefficients * means)) / max(1, n), np.abs(mean_phi))
    names = features.names()
    order = sorted(range(len(names)), key=lambda i: (-abs(mean_phi[i]), names[i]))[:top]
    rows = [(rank, winner.search.model, winner.search.method, names[i], *(float(v[i]) for v in (coefficients, means, test_means, mean_phi, mean_abs)))
            for rank, i in enumerate(order, 1)]
    return spark.createDataFrame(rows, "rank int, model string, method string, feature string, coef double, background_mean double, "
                                       "test_mean double, mean_phi double, mean_abs_phi double")


def _write_errors(spark: SparkSession, job: TuningJob, attributions: DataFrame, n_rows: int = 5, n_parts: int = 15) -> None:
    """Write the first misclassified rows with their texts and largest contributions."""
    prediction = (F.col("margin") > 0).cast("int")
    wrong = attributions.filter(F.col("label") != prediction).orderBy("row_id").limit(n_rows)
    largest = F.slice(F.array_sort("parts", lambda a, b: F.signum(F.abs(b["phi"]) - F.abs(a["phi"])).cast("int")), 1, n_parts)
    texts = job.data.test.select("row_id", F.col("text").alias("original_text"), T.clean_light("text").alias("cleaned_text"))
    texts.join(F.broadcast(wrong.select("row_id", "label", prediction.alias("prediction"), largest.alias("contributions"))), "row_id") \
        .write.json(job_dir(spark, "misclassified-reviews"))
