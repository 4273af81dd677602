"""Data profiling: distributions, missing values, roles, summaries, correlations, histograms.

Wide profiles are computed in a single aggregation pass over the table and
then turned into long rows with ``inline`` of an array of structs, so the
number of scans does not grow with the number of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glint.functions import text as TX


def _rows(*structs: Column) -> Column:
    return F.inline(F.array(*structs))


def value_distribution(df: DataFrame, col: str, top: int = 5) -> DataFrame:
    """Count and share of each non-NULL value, and whether it is among the ``top`` most frequent.

    ``pct_all`` divides by all rows (NULLs included), ``pct_known`` by non-NULL rows.
    Ties for the top go to the smaller value.
    """
    n_all, n_known = df.agg(F.count(F.lit(1)), F.count(col)).first()
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    leaders = counts.orderBy(F.desc("n"), F.asc(col)).limit(top).select(col, F.lit(True).alias("top"))
    return (counts.join(F.broadcast(leaders), on=col, how="left")
            .select(col, "n",
                    (100.0 * F.col("n") / F.lit(n_all)).alias("pct_all"),
                    (100.0 * F.col("n") / F.lit(n_known)).alias("pct_known"),
                    F.coalesce(F.col("top"), F.lit(False)).alias(f"top{top}")))


def missing_by_column(df: DataFrame) -> DataFrame:
    """NULL count and percentage of every column that has any NULL (one pass)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__m{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("n_missing"))
               for i, c in enumerate(df.columns)]
    return (wide.select("__rows", _rows(*structs))
            .filter(F.col("n_missing") > 0)
            .select("column_name", "n_missing",
                    (100.0 * F.col("n_missing") / F.col("__rows")).alias("pct_missing")))


def null_count(cols) -> Column:
    return sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))


def missing_per_row(df: DataFrame) -> DataFrame:
    """Distribution of the number of NULL fields per row."""
    return (df.select(null_count(df.columns).cast("int").alias("n_null"))
            .groupBy("n_null").agg(F.count(F.lit(1)).alias("n_rows")))


def infer_column_roles(df: DataFrame, exclude=(), text_length: float = 15.0) -> DataFrame:
    """Role of every column: boolean, numeric, text or categorical.

    Boolean when every non-NULL value is 0 or 1 (an all-NULL column counts);
    else numeric for number columns; else text when the mean length of non-NULL
    values exceeds ``text_length``; else categorical.
    """
    cols = [f for f in df.schema.fields if f.name not in exclude]
    aggs = []
    for i, f in enumerate(cols):
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            binary = F.bool_and(F.when(c.isNotNull(), F.lit(False)))
            aggs += [binary.alias(f"b{i}"), F.avg(F.length(c)).cast("double").alias(f"l{i}")]
        elif isinstance(f.dataType, T.NumericType) or isinstance(f.dataType, T.BooleanType):
            binary = F.bool_and(F.when(c.isNotNull(), c.cast("double").isin(0.0, 1.0)))
            aggs += [binary.alias(f"b{i}"), F.lit(None).cast("double").alias(f"l{i}")]
        else:
            aggs += [F.lit(False).alias(f"b{i}"), F.lit(None).cast("double").alias(f"l{i}")]
    wide = df.agg(*aggs)
    structs = []
    for i, f in enumerate(cols):
        is_number = isinstance(f.dataType, (T.NumericType, T.BooleanType))
        boolean = F.coalesce(F.col(f"b{i}"), F.lit(True))
        role = (F.when(boolean, F.lit("boolean"))
                .when(F.lit(is_number), F.lit("numeric"))
                .when(F.coalesce(F.col(f"l{i}"), F.lit(0.0)) > text_length, F.lit("text"))
                .otherwise(F.lit("categorical")))
        structs.append(F.struct(F.lit(f.name).alias("column_name"), role.alias("role"),
                                F.col(f"l{i}").alias("mean_length")))
    return wide.select(_rows(*structs))


def cardinality_profile(df: DataFrame, cols, table_name: str) -> DataFrame:
    """Exact distinct non-NULL count and missing percentage of each column, one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs += [F.count_distinct(F.col(c)).alias(f"d{i}"), F.count_if(F.col(c).isNull()).alias(f"m{i}")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                        F.col(f"d{i}").alias("n_distinct"),
                        (100.0 * F.col(f"m{i}") / F.col("__rows")).alias("pct_missing"))
               for i, c in enumerate(cols)]
    return wide.select(_rows(*structs))


def describe_numeric(df: DataFrame, cols, by: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column and class.

    A row with ``label_class`` NULL summarises all rows together (a rollup).
    Quartiles are exact, interpolated between order statistics, and computed
    without holding a group's values in one task.
    """
    from glint.operators.quantiles import exact_quantiles

    long = df.select(F.col(by).alias("label_class"), _rows(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols]))
    stats = (long.rollup("column_name", "label_class")
             .agg(F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
                  F.min("x").alias("min"), F.max("x").alias("max"), F.grouping("column_name").alias("g"),
                  F.grouping("label_class").alias("gc"))
             .filter(F.col("g") == 0))
    per_class = exact_quantiles(long, ["column_name", "label_class"], "x", [0.25, 0.5, 0.75]).drop("n")
    overall = exact_quantiles(long, ["column_name"], "x", [0.25, 0.5, 0.75]).drop("n") \
        .withColumn("label_class", F.lit(None).cast(long.schema["label_class"].dataType))
    quart = per_class.withColumn("gc", F.lit(0)).unionByName(overall.withColumn("gc", F.lit(1)))
    joined = stats.join(quart, (stats["column_name"] == quart["column_name"]) & (stats["gc"] == quart["gc"]) &
                        stats["label_class"].eqNullSafe(quart["label_class"]), "left")
    return joined.select(stats["column_name"], stats["label_class"].cast("int").alias("label_class"), "n", "mean",
                         F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min",
                         F.col("q0").alias("q25"), F.col("q1").alias("median"), F.col("q2").alias("q75"), "max")


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are non-NULL; NULL when undefined (constant or < 2 rows)."""
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    valid = (F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0)
    return F.when(valid, F.try_divide(sxy, F.sqrt(sxx * syy)))


def correlation_matrix(df: DataFrame, cols) -> DataFrame:
    """Pearson r of every pair (``col_a`` after ``col_b`` in the given order), one pass."""
    pairs = [(a, b) for ai, a in enumerate(cols) for b in cols[:ai]]
    wide = df.agg(*[pearson(F.col(b).cast("double"), F.col(a).cast("double")).alias(f"r{i}")
                    for i, (a, b) in enumerate(pairs)])
    return wide.select(_rows(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                        F.col(f"r{i}").alias("r")) for i, (a, b) in enumerate(pairs)]))


def correlation_with_target(df: DataFrame, cols, target: str) -> DataFrame:
    """Pearson r of each column with the target, one pass."""
    y = F.col(target).cast("double")
    wide = df.agg(*[pearson(F.col(c).cast("double"), y).alias(f"r{i}") for i, c in enumerate(cols)])
    return wide.select(_rows(*[F.struct(F.lit(c).alias("column_name"), F.col(f"r{i}").alias("r"))
                               for i, c in enumerate(cols)]))


def _long_values(df: DataFrame, cols, group: str | None) -> DataFrame:
    g = [F.col(group).alias("grp")] if group else [F.lit(None).alias("grp")]
    return (df.select(*g, _rows(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x"))
                                  for c in cols]))
            .filter(F.col("x").isNotNull()))


def _bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    raw = F.floor((x - lo) * F.lit(float(bins)) / (hi - lo)).cast("int")
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)))


def density_by_class(df: DataFrame, cols, by: str, bins: int = 50) -> DataFrame:
    """Histogram densities per column and class, each class binned over its own range.

    Bin b holds [lo, hi) and the last bin also the maximum; a constant class
    puts everything in bin 0 with width 1.  density = count / (n * width).
    """
    long = _long_values(df, cols, by)
    ranges = long.groupBy("column_name", "grp").agg(F.min("x").alias("lo"), F.max("x").alias("hi"),
                                                    F.count(F.lit(1)).alias("total"))
    width = F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise((F.col("hi") - F.col("lo")) / bins)
    binned = (long.join(F.broadcast(ranges), ["column_name", "grp"])
              .withColumn("bin", _bin_index(F.col("x"), F.col("lo"), F.col("hi"), bins)))
    counts = binned.groupBy("column_name", "grp", "bin").agg(F.count(F.lit(1)).alias("n"))
    return (counts.join(F.broadcast(ranges), ["column_name", "grp"])
            .select("column_name", F.col("grp").cast("int").alias("label_class"), "bin",
                    (F.col("lo") + F.col("bin") * width).alias("lower"), "n",
                    (F.col("n") / (F.col("total") * width)).alias("density")))


def shared_histogram(df: DataFrame, cols, by: str, groups, bins: int = 20) -> DataFrame:
    """Counts per column, group (one of ``groups``) and bin over shared bin edges; empty bins kept."""
    long = _long_values(df, cols, by)
    ranges = long.groupBy("column_name").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    grid = (ranges.select("column_name", "lo", "hi", F.explode(F.array(*[F.lit(g) for g in groups])).alias("grp"))
            .select("column_name", "grp", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")))
    counts = (long.join(F.broadcast(ranges), "column_name")
              .withColumn("bin", _bin_index(F.col("x"), F.col("lo"), F.col("hi"), bins))
              .groupBy("column_name", "grp", "bin").agg(F.count(F.lit(1)).alias("n")))
    width = F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise((F.col("hi") - F.col("lo")) / bins)
    return (grid.join(counts, ["column_name", "grp", "bin"], "left")
            .select("column_name", F.col("grp").alias(by), "bin", (F.col("lo") + F.col("bin") * width).alias("lower"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def rate_by_group(df: DataFrame, group_cols, flag: str) -> DataFrame:
    """Mean of a 0/1 column per non-NULL value of each grouping column, beside the overall mean."""
    overall = df.agg(F.avg(F.col(flag).cast("double"))).first()[0]
    long = df.select(F.col(flag).cast("double").alias("f"), _rows(*[
        F.struct(F.lit(c).alias("group_column"), F.col(c).cast("string").alias("group_value")) for c in group_cols]))
    rates = (long.filter(F.col("group_value").isNotNull())
             .groupBy("group_column", "group_value")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("f").alias("positive_rate")))
    return rates.withColumn("overall_rate", F.lit(overall).cast("double"))


def top_words(df: DataFrame, text: str, by: str, n: int = 20, min_length: int = 3) -> DataFrame:
    """The ``n`` most frequent words per class, ties by word ascending.

    Word counts are combined on the map side; the per-class ranking is a window
    whose group limit Spark applies before the shuffle, so each class ships at
    most ``n`` candidates per partition.
    """
    words = df.select(F.col(by).alias("label_class"), F.explode(TX.counted_words(text, min_length)).alias("word"))
    counts = words.groupBy("label_class", "word").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("label_class").orderBy(F.desc("n"), F.asc("word"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select(F.col("label_class").cast("int"), F.col("rank").cast("int"), "word", "n"))


def approx_quantiles(df: DataFrame, col: str, by: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group (rank error about 1/accuracy of the group size)."""
    q = F.percentile_approx(F.col(col).cast("double"), list(qs), accuracy)
    names = ["p" + format(x * 100, "g") for x in qs]
    return (df.groupBy(by).agg(q.alias("q"))
            .select(by, *[F.col("q")[i].cast("double").alias(name) for i, name in enumerate(names)]))


def group_means(df: DataFrame, by: str) -> DataFrame:
    """Mean of every numeric column per group."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name != by]
    return df.groupBy(by).agg(*[F.avg(c).alias(c) for c in numeric])
