"""Reports over the experiment run log: leaderboards, labels, best runs, pivots and medians."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.operators.ordering import global_row_number
from glint.operators.quantiles import exact_quantiles
from glint.sources.tables import read_table

METHODS = ["grid", "random", "halving_grid", "halving_random"]
MODELS = ["linear_svc", "logistic_regression", "multinomial_nb", "random_forest", "dummy"]


def metric(name: str) -> Column:
    """A run metric, NULL when absent or NaN."""
    v = F.col("metrics")[name]
    return F.when(~F.isnan(v), v)


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _runs(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "tuning_runs")


def run_leaderboard(spark: SparkSession, data_dir: str, experiment: str = "ablation",
                    tag: str = "features") -> DataFrame:
    """Runs of one experiment carrying a non-empty tag, metrics as columns, best test macro F1 first."""
    runs = _runs(spark, data_dir).filter((F.col("experiment") == experiment) & _present(F.col("tags")[tag]))
    board = runs.select("run_id", "run_name", F.col("tags")[tag].alias("tag_value"),
                        metric("test_f1_macro").alias("test_f1_macro"), metric("test_accuracy").alias("test_accuracy"),
                        metric("cv_f1_macro").alias("cv_f1_macro"))
    return global_row_number(board, [F.desc_nulls_last("test_f1_macro"), F.asc("run_id")])


def _duck_metric(name: str) -> str:
    return f"CASE WHEN isnan(metrics['{name}']) THEN NULL ELSE metrics['{name}'] END"


RUN_LEADERBOARD_SQL = f"""
SELECT run_id, run_name, tags['features'] AS tag_value, {_duck_metric('test_f1_macro')} AS test_f1_macro,
       {_duck_metric('test_accuracy')} AS test_accuracy, {_duck_metric('cv_f1_macro')} AS cv_f1_macro,
       row_number() OVER (ORDER BY {_duck_metric('test_f1_macro')} DESC NULLS LAST, run_id) AS rank
FROM tuning_runs
WHERE experiment = 'ablation' AND tags['features'] IS NOT NULL AND tags['features'] <> ''
"""


def run_config_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short chart label of each run's feature selection: sk_<k>, svd_<n>, both, or the search method."""
    runs = _runs(spark, data_dir)
    k, n, method = F.col("params")["k_best"], F.col("params")["svd_components"], F.col("tags")["search_method"]
    short_k = F.replace(k, F.lit("000"), F.lit("k"))
    label = (F.when(_present(k) & _present(n), F.concat(F.lit("both\n"), short_k, F.lit("/"), n))
             .when(_present(k), F.concat(F.lit("sk_"), short_k))
             .when(_present(n), F.concat(F.lit("svd_"), n))
             .when(_present(method), method)
             .otherwise(F.lit("none")))
    return runs.select("run_id", label.alias("label"))


RUN_CONFIG_LABEL_SQL = """
SELECT run_id,
  CASE WHEN coalesce(params['k_best'], '') <> '' AND coalesce(params['svd_components'], '') <> ''
         THEN 'both' || chr(10) || replace(params['k_best'], '000', 'k') || '/' || params['svd_components']
       WHEN coalesce(params['k_best'], '') <> '' THEN 'sk_' || replace(params['k_best'], '000', 'k')
       WHEN coalesce(params['svd_components'], '') <> '' THEN 'svd_' || params['svd_components']
       WHEN coalesce(tags['search_method'], '') <> '' THEN tags['search_method']
       ELSE 'none' END AS label
FROM tuning_runs
"""


def best_runs_of(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("tags")["is_best"] == "true").select(
        "run_id", F.col("params")["model"].alias("model"), F.col("tags")["search_method"].alias("method"),
        metric("cv_f1_macro").alias("cv_f1_macro"), metric("test_f1_macro").alias("test_f1_macro"),
        metric("fit_time_seconds").alias("fit_time_seconds"), "end_time")


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best candidate of every search with its quality and fit time."""
    return best_runs_of(_runs(spark, data_dir))


BEST_RUNS_SQL = f"""
SELECT run_id, params['model'] AS model, tags['search_method'] AS method,
       {_duck_metric('cv_f1_macro')} AS cv_f1_macro, {_duck_metric('test_f1_macro')} AS test_f1_macro,
       {_duck_metric('fit_time_seconds')} AS fit_time_seconds, end_time
FROM tuning_runs WHERE tags['is_best'] = 'true'
"""


def pivot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method-by-model grid of mean test macro F1 over best runs; every method row is present."""
    best = best_runs(spark, data_dir)
    grid = best.groupBy("method").pivot("model", MODELS).agg(F.avg("test_f1_macro"))
    methods = spark.createDataFrame([(m, i) for i, m in enumerate(METHODS)], "method string, position int")
    return (methods.join(grid, "method", "left").orderBy("position")
            .select("method", *[F.col(m).cast("double").alias(m) for m in MODELS]))


PIVOT_RUNS_SQL = f"""
WITH b AS ({BEST_RUNS_SQL}), m AS (SELECT unnest(['grid', 'random', 'halving_grid', 'halving_random']) AS method)
SELECT m.method,
  {', '.join(f"(SELECT avg(test_f1_macro) FROM b WHERE b.method = m.method AND b.model = '{x}') AS {x}" for x in MODELS)}
FROM m
"""


def cv_score_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median cross-validation macro F1 per model and search method over all candidates."""
    runs = _runs(spark, data_dir).select(F.col("params")["model"].alias("model"),
                                         F.col("tags")["search_method"].alias("method"),
                                         metric("cv_f1_macro").alias("cv"))
    kept = runs.filter(_present(F.col("method")) & F.col("cv").isNotNull())
    return exact_quantiles(kept, ["model", "method"], "cv", [0.5]).select(
        "model", "method", F.col("q0").alias("median_cv_f1"), F.col("n").cast("long").alias("n"))


CV_SCORE_MEDIANS_SQL = f"""
SELECT model, method, median(cv) AS median_cv_f1, count(*) AS n FROM (
  SELECT params['model'] AS model, tags['search_method'] AS method, {_duck_metric('cv_f1_macro')} AS cv
  FROM tuning_runs)
WHERE method IS NOT NULL AND method <> '' AND cv IS NOT NULL
GROUP BY model, method
"""


def best_method_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the search method whose best run scored highest (faster, then smaller run_id, on ties)."""
    best = best_runs(spark, data_dir).filter(F.col("test_f1_macro").isNotNull())
    order = F.struct(-F.col("test_f1_macro"), F.col("fit_time_seconds").isNull(), F.col("fit_time_seconds"),
                     F.col("run_id"))
    pick = F.min_by(F.struct("method", "run_id", "test_f1_macro", "fit_time_seconds"), order)
    return best.groupBy("model").agg(pick.alias("b")).select("model", "b.method", "b.run_id", "b.test_f1_macro",
                                                            "b.fit_time_seconds")


BEST_METHOD_PER_MODEL_SQL = f"""
SELECT model, method, run_id, test_f1_macro, fit_time_seconds FROM (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY test_f1_macro DESC, fit_time_seconds ASC NULLS LAST,
                                                   run_id) AS rn
  FROM ({BEST_RUNS_SQL}) WHERE test_f1_macro IS NOT NULL) WHERE rn = 1
"""


def latest_best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recently finished best run per model and search method."""
    best = best_runs(spark, data_dir).filter(F.col("end_time").isNotNull())
    pick = F.max_by(F.struct("run_id", "end_time"), F.struct("end_time", "run_id"))
    return best.groupBy("model", "method").agg(pick.alias("b")).select("model", "method", "b.run_id", "b.end_time")


LATEST_BEST_RUN_SQL = f"""
SELECT model, method, run_id, end_time FROM (
  SELECT *, row_number() OVER (PARTITION BY model, method ORDER BY end_time DESC, run_id DESC) AS rn
  FROM ({BEST_RUNS_SQL}) WHERE end_time IS NOT NULL) WHERE rn = 1
"""
