"""Distributed global ranking.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into a
single task.  Here rows are range-partitioned on the order key, numbered
inside each partition, and shifted by the sizes of the partitions before
them (one small count per partition), so the numbering stays parallel.
The order key must be total (end it with a unique column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glint.session import materialize


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    # Range bounds are sampled anew each time a plan runs, so both uses below must read the same written rows.
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("__part", F.spark_partition_id()), spark, "ranked")
    sizes = sorted((r[0], r[1]) for r in ranged.groupBy("__part").count().collect())
    offsets, running = [], 0
    for part, count in sizes:
        offsets.append((part, running))
        running += count
    table = F.broadcast(spark.createDataFrame(offsets or [(0, 0)], "__part int, __off long"))
    w = Window.partitionBy("__part").orderBy(*order)
    return (ranged.join(table, "__part").withColumn(name, (F.row_number().over(w) + F.col("__off")).cast("int"))
            .drop("__part", "__off"))
