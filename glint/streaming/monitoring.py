"""Structured Streaming forms of the monitoring jobs.

Each micro-batch keeps the events that no earlier batch delivered, adds its own
counts under its batch id, and the result is the sum over all batches. Events
therefore count once and however late they arrive, and the results equal the
batch forms. A batch that is replayed after a failure overwrites its own
folders, so every query can be restarted from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.operators import monitoring as M
from glint.streaming.sources import run_to_completion

LABEL_KEYS = ["metric", "layer", "result", "kind"]


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def new_events(batch: DataFrame, batch_id: int, names, path: str) -> DataFrame:
    """Events of the batch with an exact name whose ``event_id`` no earlier batch had; their ids are kept in ``path``."""
    spark = batch.sparkSession
    fresh = M.clean_events(batch, names)
    if batch_id > 0:
        seen = spark.read.parquet(path).filter(F.col("batch_id") < batch_id).select(F.col("event_id").alias("seen_id"))
        fresh = fresh.join(seen, F.col("event_id").eqNullSafe(F.col("seen_id")), "left_anti")
    _write_batch(fresh.select("event_id", "ts", "metric", "labels", "value"), path, batch_id)
    return spark.read.parquet(f"{path}/batch_id={batch_id}")


def run_event_counters(spark: SparkSession, events: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Running totals as a stream."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = new_events(batch, batch_id, M.COUNTER_METRICS, f"{out}/events")
        _write_batch(M.event_counters(fresh), f"{out}/totals", batch_id)

    run_to_completion(events.writeStream.foreachBatch(sink), checkpoint)
    return spark.read.parquet(f"{out}/totals").groupBy(*LABEL_KEYS).agg(F.sum("total").alias("total"))


def run_windowed_rates(spark: SparkSession, events: DataFrame, out: str, checkpoint: str,
                       length_minutes: int = 5) -> DataFrame:
    """Sliding-window rates as a stream.

    The watermark shows in the query's progress how far event time has come; no event is dropped for it.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = new_events(batch, batch_id, M.COUNTER_METRICS, f"{out}/events")
        _write_batch(M.windowed_rates(fresh, length_minutes), f"{out}/windows", batch_id)

    run_to_completion(events.withWatermark("ts", "1 day").writeStream.foreachBatch(sink), checkpoint)
    counts = spark.read.parquet(f"{out}/windows").groupBy("window_start", *LABEL_KEYS).agg(F.sum("n").alias("n"))
    return counts.withColumn("rate_per_min", F.col("n") / float(length_minutes))


def run_error_rate_alert(spark: SparkSession, events: DataFrame, out: str, checkpoint: str, threshold: float = 0.05,
                         window_minutes: int = 5, hold: int = 3) -> DataFrame:
    """Alert evaluations as a stream, complete to the last minute.

    The state is the number of errors per minute. After each batch the changes
    of state that were not announced before go to ``notifications``, those that
    late events bring about included.
    """
    def evaluations(up_to: int | None = None) -> DataFrame:
        minutes = spark.read.parquet(f"{out}/minutes")
        if up_to is not None:
            minutes = minutes.filter(F.col("batch_id") <= up_to)
        return M.alert_evaluations(minutes.groupBy("m").agg(F.sum("c").alias("c")), threshold, window_minutes, hold)

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = new_events(batch, batch_id, ["errors_total"], f"{out}/events")
        _write_batch(M.errors_per_minute(fresh), f"{out}/minutes", batch_id)
        changes = M.state_changes(evaluations(batch_id))
        if batch_id > 0:
            sent = spark.read.parquet(f"{out}/notifications").filter(F.col("batch_id") < batch_id)
            changes = changes.join(sent, ["eval_time", "state"], "left_anti")
        _write_batch(changes, f"{out}/notifications", batch_id)

    run_to_completion(events.writeStream.foreachBatch(sink), checkpoint)
    return evaluations()
