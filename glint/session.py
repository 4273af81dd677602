"""Session helpers: a local session for tests and shared work folders for jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every glint session wants: UTC timestamps, adaptive execution with
# skew-join splitting (one product holds a large share of all reviews), and
# Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(app_name: str = "glint", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with the recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_base_dir(spark: SparkSession) -> str:
    """Folder for lineage cuts and job outputs.

    Uses the cluster's ``spark.checkpoint.dir`` when it is set.  Otherwise the
    folder goes under the SQL warehouse, which is shared storage on a cluster,
    and it is registered as the checkpoint folder so ``checkpoint()`` works too.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = warehouse.rstrip("/") + "/glint-work"
        spark.sparkContext.setCheckpointDir(base + "/checkpoints")
    return base.rstrip("/")


def job_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder for one job's outputs."""
    return f"{shared_base_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, spark: SparkSession, purpose: str):
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    This cuts the lineage (a lost executor recomputes from the written files,
    not from the raw inputs) and lets later steps reuse the result.
    """
    path = job_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
