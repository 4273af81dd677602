"""A linear model fitted to a table of any size: tasks sum loss and gradient over their rows, the driver takes the steps."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from glint.operators import linear
from glint.operators.review_features import ReviewFeatures
from glint.session import materialize

# Beyond so many tasks, their sums are added up on executors before they reach the driver.
_DIRECT_PARTS = 64


def add_up(parts: DataFrame, n_tasks: int) -> np.ndarray:
    """The sum of all rows of an array column ``sums``, of one row per task."""
    if n_tasks > _DIRECT_PARTS:
        def add(rows):
            return pa.table({"sums": pa.array([np.sum(rows["sums"].to_pylist(), axis=0)], pa.list_(pa.float64()))})

        part = (F.spark_partition_id() % math.isqrt(n_tasks)).alias("part")
        parts = parts.select(part, "sums").groupBy("part").applyInArrow(add, "sums array<double>")
    return np.sum([r["sums"] for r in parts.collect()], axis=0)


def fit_on_table(rows: DataFrame, features: ReviewFeatures, loss: str = "squared_hinge", C: float = 1.0, tolerance: float = 1e-5,
                 l1_ratio: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """(weights, feature means) of one class-balanced model with an elastic-net penalty, to the tolerance of the solver.

    ``rows`` is encoder input with a 0/1 ``label``. Every step of the solver is a pass over the encoded rows.
    """
    spark, width = rows.sparkSession, len(features.kept) + 1
    shared = spark.sparkContext.broadcast(features)
    sizes = {int(r["label"]): r["count"] for r in rows.groupBy("label").count().collect()}
    n = sum(sizes.values())
    class_weights = np.array([n / (len(sizes) * sizes[c]) if c in sizes else 0.0 for c in (0, 1)])

    def encode(batches):
        for batch in batches:
            encoded = shared.value.encode(batch)
            ends = np.concatenate([[0], np.cumsum(encoded.sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.ListArray.from_arrays(ends, encoded.columns.astype(np.int32)),
                                              pa.ListArray.from_arrays(ends, encoded.values)], names=["label", "columns", "values"])

    rows = rows.withColumn("label", F.col("label").cast("int"))
    encoded = materialize(rows.mapInArrow(encode, "label int, columns array<int>, values array<double>"), spark, "encoded-rows")
    # Kept for the many passes; a lost part is read again from the written table.
    encoded = encoded.persist(StorageLevel.MEMORY_AND_DISK)
    n_tasks = encoded.rdd.getNumPartitions()

    def sums(function) -> np.ndarray:
        """The function's result for each batch (rows, labels), summed over the table."""
        def run(batches):
            total = None
            for batch in batches:
                columns = batch.column("columns")
                block = linear.SparseRows(columns.flatten().to_numpy(), batch.column("values").flatten().to_numpy(), np.diff(columns.offsets.to_numpy()), width)
                part = function(block, batch.column("label").to_numpy())
                total = part if total is None else total + part
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["sums"])

        return add_up(encoded.mapInArrow(run, "sums array<double>"), n_tasks)

    def evaluate(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        total = sums(lambda block, labels: np.concatenate([np.ravel(p) for p in linear.loss_sums(block, 2.0 * labels - 1, class_weights[labels], loss, weights)]))
        return total[:1] / n, total[1:, None] / n

    try:
        first = sums(lambda block, labels: np.concatenate([block.square_sums(class_weights[labels]), block.sums(np.ones((len(labels), 1)))[:, 0]]))
        curvature = linear.LOSS_CURVATURE[loss] * first[:width] / n
        weights = linear.minimise(evaluate, width, np.array([1 / (C * n)]), np.array([l1_ratio]), curvature, tolerance)[:, 0]
    finally:
        encoded.unpersist()
    return weights, first[width:-1] / n


def predict(rows: DataFrame, features: ReviewFeatures, weights: np.ndarray, key: str = "row_id") -> DataFrame:
    """(key, prediction): 1 where the model's margin is positive, for encoder input of any size."""
    return margins(rows, features, weights, [key]).select(key, (F.col("margin") > 0).cast("int").alias("prediction"))


def margins(rows: DataFrame, features: ReviewFeatures, weights: np.ndarray, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the model's ``margin`` of each row, for encoder input of any size."""
    shared = rows.sparkSession.sparkContext.broadcast((features, weights[:, None]))

    def run(batches):
        own_features, own_weights = shared.value
        for batch in batches:
            found = pa.array(own_features.encode(batch).times(own_weights)[:, 0])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), found], names=[*keep, "margin"])

    return rows.mapInArrow(run, rows.select(*keep).schema.add("margin", "double"))
