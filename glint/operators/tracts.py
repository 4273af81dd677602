"""Wrapped census-tract text files and matrix-pair scores.

Parsing numbers every value of a file in line order.  A file may be very
large, so the running count of values before each line is a segmented prefix
sum over range partitions (per-partition sums plus a small per-file carry
table) instead of one window over the whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glint.operators.quantiles import exact_quantiles
from glint.session import materialize

# Field names of one tract record, in file order.
TRACT_FIELDS = ["CRIM", "ZN", "INDUS", "CHAS", "NOX", "RM", "AGE", "DIS", "RAD", "TAX", "PTRATIO", "B", "LSTAT",
                "MEDV"]


def segmented_prefix(df: DataFrame, key: str, order: list[str], size: str, out: str = "before",
                     partitions: int | None = None) -> DataFrame:
    """Adds ``out``: the sum of ``size`` over earlier rows of the same ``key`` in ``order``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    # Range bounds are sampled anew each time a plan runs, so both uses below must read the same written rows.
    ranged = materialize(df.repartitionByRange(n, key, *order).withColumn("__p", F.spark_partition_id()), spark, "ranged")
    part_sums = ranged.groupBy(key, "__p").agg(F.sum(size).alias("__ps"))
    carry = part_sums.select(key, "__p", F.coalesce(F.sum("__ps").over(
        Window.partitionBy(key).orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__carry"))
    inside = Window.partitionBy("__p", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__run", F.coalesce(F.sum(size).over(inside), F.lit(0)))
    return (local.join(carry, [key, "__p"])
            .withColumn(out, (F.col("__run") + F.col("__carry")).cast("long")).drop("__p", "__run", "__carry"))


def parse_tract_records(lines: DataFrame, skip: int = 22, width: int = len(TRACT_FIELDS)) -> DataFrame:
    """One row per record: file_name, record_no (from 1) and the fields as doubles.

    Lines after the preamble are split on white-space runs; every ``width``
    consecutive numbers of a file form one record.
    """
    body = lines.filter(F.col("line_no") > skip).select(
        "file_name", "line_no",
        F.filter(F.split(F.regexp_replace("line", r"^\s+|\s+$", ""), r"\s+"), lambda x: x != "").alias("nums"))
    body = body.withColumn("n", F.size("nums"))
    placed = segmented_prefix(body, "file_name", ["line_no"], "n")
    values = placed.select("file_name", "before", F.posexplode("nums").alias("pos", "v")).select(
        "file_name", (F.col("before") + F.col("pos")).alias("idx"), F.col("v").try_cast("double").alias("v"))
    cells = values.select("file_name", (F.floor(F.col("idx") / width) + 1).cast("int").alias("record_no"),
                          (F.col("idx") % width).cast("int").alias("field"), "v")
    wide = cells.groupBy("file_name", "record_no").pivot("field", list(range(width))).agg(F.first("v"))
    return wide.select("file_name", "record_no", *[F.col(str(i)).alias(name) for i, name in enumerate(TRACT_FIELDS)])


def median_split_gaps(records: DataFrame, target: str = "MEDV", cols=TRACT_FIELDS) -> DataFrame:
    """Per column: means above and at-or-below the exact median of ``target``, the gap and its rank."""
    median = exact_quantiles(records, [], target, [0.5]).first()["q0"]
    above = F.col(target) > F.lit(median)
    means = records.agg(*[F.avg(F.when(above, F.col(c))).alias(f"a_{c}") for c in cols],
                        *[F.avg(F.when(~above, F.col(c))).alias(f"b_{c}") for c in cols])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"a_{c}").alias("mean_above"),
                     F.col(f"b_{c}").alias("mean_below")) for c in cols]
    long = means.select(F.inline(F.array(*rows))).withColumn("gap", F.abs(F.col("mean_above") - F.col("mean_below")))
    w = Window.orderBy(F.desc("gap"), F.asc("column_name"))
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def with_median_flag(records: DataFrame, target: str = "MEDV") -> DataFrame:
    """Adds ``above``: the target is strictly greater than its exact median (one scalar aggregate)."""
    median = exact_quantiles(records, [], target, [0.5]).first()["q0"]
    return records.withColumn("above", F.col(target) > F.lit(median))


def matrix_scores(cells: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Per pair: 100 * (sum over rows of the mean of c) / (sum of b), c = |a - b| where a > threshold else 1.

    Pairs whose matrices differ in row or column count get a NULL score and
    the error 'shape mismatch'.  A zero sum of b gives NULL.
    """
    shape = cells.groupBy("pair_id", "matrix").agg(F.count_distinct("i").alias("rows"),
                                                   F.count_distinct("j").alias("cols"))
    shapes = shape.groupBy("pair_id").agg(
        (F.count_distinct("rows") == 1) & (F.count_distinct("cols") == 1) & (F.count(F.lit(1)) == 2))
    shapes = shapes.toDF("pair_id", "same")
    a = cells.filter(F.col("matrix") == "a").select("pair_id", "i", "j", F.col("value").alias("a"))
    b = cells.filter(F.col("matrix") == "b").select("pair_id", "i", "j", F.col("value").alias("b"))
    c = a.join(b, ["pair_id", "i", "j"]).select(
        "pair_id", "i", F.when(F.col("a") > threshold, F.abs(F.col("a") - F.col("b"))).otherwise(F.lit(1.0)).alias("c"))
    row_means = c.groupBy("pair_id", "i").agg(F.avg("c").alias("m")).groupBy("pair_id").agg(F.sum("m").alias("num"))
    b_sum = b.groupBy("pair_id").agg(F.sum("b").alias("den"))
    score = F.when(F.col("den") != 0, 100.0 * F.col("num") / F.col("den"))
    out = shapes.join(row_means, "pair_id", "left").join(b_sum, "pair_id", "left")
    return out.select("pair_id", F.when(F.col("same"), score).alias("score"),
                      F.when(~F.col("same"), F.lit("shape mismatch")).alias("error"))

