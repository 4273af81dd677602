"""Quality rules with thresholds that adapt to each language and source.

Fixed cut-offs punish sources whose normal text differs from the average, such as code or tables. Here each
(language, source) group gets its own upper limits, read from quantile sketches of its documents. Sketches
merge, so groups with few documents borrow the limits of their language, and small languages those of the
whole corpus, without another pass over the texts.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.operators.joins import broadcast_if_small
from glint.session import materialize
from glint.sources.tables import read_table

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# A document fails a rule above: the group's median plus this many spreads, and never less than the rule's floor
# above the median, so that uniform groups do not reject their best. The spread is the distance from the median to
# the nearer quartile. Junk fills one side of the median at most, so it cannot widen the limit of its own group.
QUANTILES = (0.25, 0.5, 0.75)
SPREADS = 10.0
FLOORS = {"symbols": 0.08, "repeats": 0.45, "copied_lines": 0.6}
# Groups with fewer documents use the limits of the next wider group.
MIN_GROUP = 200


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body refers to it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    trimmed = F.btrim(text, F.lit(WHITE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, "[\\x20\\x09-\\x0D]+")).otherwise(
        F.array().cast("array<string>"))


def repeated_words(tokens: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the text holds at least twice.

    Windows are compared by hash. Packed (hash, place) numbers are sorted first, which leaves only windows
    whose leading hash bits repeat; those are compared by their whole 64-bit hashes.
    """
    def window_hash(w: Column, place: Column) -> Column:
        return F.xxhash64(*[F.get(w, place + k) for k in range(width)])

    def near(s: Column) -> Column:
        return F.filter(s, lambda x, k: (F.shiftright(x.bitwiseXOR(F.coalesce(F.get(s, k - 1), F.bitwise_not(x))), 31) == 0)
                        | (F.shiftright(x.bitwiseXOR(F.coalesce(F.get(s, k + 1), F.bitwise_not(x))), 31) == 0))

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-width).cast("long").alias("last"))
        return F.aggregate(places, start, lambda a, i: F.struct(
            (a["n"] + F.least(F.lit(width).cast("long"), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])

    def exact(w: Column, candidates: Column) -> Column:
        keyed = F.array_sort(F.transform(candidates, lambda x: F.struct(
            window_hash(w, x.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")).alias("h"),
            x.bitwiseAND(F.lit(0x7FFFFFFF)).alias("i"))))
        return _let(keyed, lambda s: covered(F.array_sort(F.transform(
            F.filter(s, lambda e, k: F.coalesce(e["h"] == F.get(s, k - 1)["h"], F.lit(False))
                     | F.coalesce(e["h"] == F.get(s, k + 1)["h"], F.lit(False))), lambda e: e["i"]))))

    def count(w: Column) -> Column:
        packed = F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: window_hash(w, i).bitwiseAND(
            F.lit(~0x7FFFFFFF)).bitwiseOR(i.cast("long")))
        return F.when(F.size(w) <= width, F.lit(0).cast("long")).otherwise(_let(
            F.sort_array(packed), lambda s: _let(near(s), lambda c: F.when(F.size(c) == 0, F.lit(0).cast("long"))
                                                 .otherwise(exact(w, c)))))

    return _let(tokens, count)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with the counts that the rules read as struct ``m``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    tokens = words(text)
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(WHITE))) > 0)
    return docs.select(F.struct("*").alias("doc"), F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        F.length(F.translate(text, WHITE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.size(lines).cast("long").alias("n_lines"),
        repeated_words(tokens).alias("n_repeat_words")).alias("m"))


def _ratios() -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.col(f"m.{part}") / F.nullif(F.col(f"m.{whole}"), F.lit(0)), F.lit(0.0))

    return {"symbols": share("n_symbols", "word_chars"), "repeats": share("n_repeat_words", "n_words"),
            "copied_lines": share("n_dup_lines", "n_lines")}


def adaptive_limits(measured: DataFrame, group_cols: list[str], min_group: int = MIN_GROUP) -> DataFrame:
    """One row per group: the upper limit of each ratio.

    ``group_cols`` go from wide to narrow. A group's limits come from the narrowest level at which it has
    ``min_group`` documents, else from all documents.
    """
    names = list(_ratios())
    keys = [F.col(f"doc.{c}").cast("string").alias(f"g{i}") for i, c in enumerate(group_cols)]
    groups = [f"g{i}" for i in range(len(group_cols))]
    finest = measured.select(*keys, *[c.alias(n) for n, c in _ratios().items()]).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(n).alias(n) for n in names])
    finest = materialize(finest, measured.sparkSession, "quality-sketches")

    def limits(level: DataFrame, depth: int) -> DataFrame:
        out = []
        for name in names:
            lower, middle, upper = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in QUANTILES)
            spread = F.least(middle - lower, upper - middle)
            out.append((middle + F.greatest(SPREADS * spread, F.lit(FLOORS[name]))).alias(f"{name}{depth}"))
        return level.select(*groups[:depth], F.col("n").alias(f"n{depth}"), *out)

    table = limits(finest, len(groups))
    for depth in range(len(groups)):
        merged = finest.groupBy(*groups[:depth]).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(n).alias(n) for n in names])
        wider = limits(merged, depth)
        if depth:
            wider = wider.select(*[F.col(g).alias(f"w{g}") for g in groups[:depth]], *wider.columns[depth:])
            same = [F.col(g).eqNullSafe(F.col(f"w{g}")) for g in groups[:depth]]
            table = table.join(broadcast_if_small(wider), same).drop(*[f"w{g}" for g in groups[:depth]])
        else:
            table = table.join(F.broadcast(wider))  # one row
    levels = range(len(groups), -1, -1)
    return table.select(*groups, *[F.coalesce(*[F.when(F.col(f"n{d}") >= min_group, F.col(f"{name}{d}")) for d in levels],
                                              F.col(f"{name}0")).alias(f"max_{name}") for name in names])


def judge(measured: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the output of ``measure``.

    A document fails the base rules with fewer than 50 words or with over half of its words in repeated
    windows. It is kept if it passes them and no ratio exceeds the limit of its language and source. NULL
    languages and sources are groups of their own. An empty text fails.
    """
    limits = adaptive_limits(measured, [lang_col, source_col])
    same = (F.col(f"doc.{lang_col}").cast("string").eqNullSafe(F.col("g0"))
            & F.col(f"doc.{source_col}").cast("string").eqNullSafe(F.col("g1")))
    base = (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))
    over = [ratio > F.col(f"max_{name}") for name, ratio in _ratios().items()]
    passed = ~base
    for rule in over:
        passed = passed & ~rule
    return measured.join(broadcast_if_small(limits), same).select("doc", "m", base.alias("base_failed"), passed.alias("kept"))


def keep_good_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                        source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns unchanged."""
    measured = materialize(measure(docs, text_col), docs.sparkSession, "quality-measured")
    return judge(measured, lang_col, source_col).where("kept").select("doc.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    measured = measure(docs).withColumn("doc", F.col("doc").dropFields("text"))
    judged = judge(materialize(measured, spark, "quality-measured"))
    return judged.select("doc.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                         "base_failed", "kept")
