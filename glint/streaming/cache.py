"""Streaming cache replay: labels that agree with the batch form however late requests arrive.

A late request can change the labels of later requests of its key. So each micro-batch replays the whole known log
of the keys it touches, with the distributed batch form of :mod:`glint.operators.cache`, and the newest label of a
request counts. The log lies in key buckets, of which a batch reads only those with keys of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.operators.cache import LAYER_TTL, replay
from glint.operators.joins import broadcast_if_small
from glint.streaming.sources import run_to_completion

KEY_BUCKETS = 64


def run_ttl_replay(spark: SparkSession, requests: DataFrame, out: str, checkpoint: str, ttl: dict = LAYER_TTL) -> DataFrame:
    """Label the stream's requests and return the newest label of each: request_id, key, result, served_value.

    A repeated ``request_id`` counts once. A restarted run goes on where the last one ended; a batch that is run
    again overwrites its own files.
    """
    log, labels = f"{out}/requests", f"{out}/labels"

    def sink(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("key"), F.lit(KEY_BUCKETS)).cast("int")
        batch.withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket").parquet(f"{log}/batch_id={batch_id}")
        own = batch.sparkSession.read.parquet(f"{log}/batch_id={batch_id}").select("bucket", "key").distinct()
        if own.isEmpty():
            return
        buckets = [r[0] for r in own.select("bucket").distinct().collect()]
        known = batch.sparkSession.read.parquet(log).filter(F.col("bucket").isin(buckets) & (F.col("batch_id") <= batch_id))
        touched = known.join(broadcast_if_small(own.select("key")), "key", "left_semi").drop("bucket", "batch_id").dropDuplicates(["request_id"])
        replay(touched, ttl).write.mode("overwrite").parquet(f"{labels}/batch_id={batch_id}")

    run_to_completion(requests.writeStream.outputMode("append").foreachBatch(sink), checkpoint)
    newest = F.max_by(F.struct("key", "result", "served_value"), "batch_id").alias("label")
    return spark.read.parquet(labels).groupBy("request_id").agg(newest).select("request_id", "label.*")
