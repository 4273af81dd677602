"""Search hits to pages to sources to summaries, for a whole table of searches at once.

Per-search work is windowed by ``search_id`` (a handful of hits each), so a
topic that is searched very often spreads over many small groups.  Text
generation is pluggable: the default is a native leading-sentences extract,
and a supplied ``generate(prompts: pandas.Series) -> pandas.Series`` runs in
Arrow batches on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glint.functions.html import extract_main_text
from glint.operators.joins import broadcast_if_small

Generate = Callable  # pandas.Series of prompts -> pandas.Series of outputs

# Prompt wording of the map and combine steps.
NOTE_PROMPT = "Summarize the key facts of this source about '%s' in a few sentences:\n\n%s"
COMBINE_PROMPT = "Combine these notes about '%s' into one concise summary:\n\n%s"
SYSTEM_PROMPT = "You answer follow-up questions about a web summary. Use only the sources in the context."
ACKNOWLEDGEMENT = "Understood. I will answer from these sources."


def _blank(c: Column) -> Column:
    return c.isNull() | (F.regexp_replace(c, r"^\s+|\s+$", "") == "")


def top_unique_hits(hits: DataFrame, n: int = 3) -> DataFrame:
    """First ``n`` distinct usable addresses per search, in rank order; failures as position-0 rows.

    Only the first ``2n`` hits are read.  The address is ``href`` when
    non-empty, else ``url``; hits without one and repeats of an earlier
    address are skipped.  A blank topic gives 'empty topic', no kept hit
    'no results'.
    """
    by_rank = Window.partitionBy("search_id").orderBy("rank")
    address = F.coalesce(F.nullif(F.col("href"), F.lit("")), F.nullif(F.col("url"), F.lit("")))
    read = (hits.withColumn("_r", F.row_number().over(by_rank)).filter(F.col("_r") <= 2 * n)
            .withColumn("address", address))
    first_seen = Window.partitionBy("search_id", "address").orderBy("rank")
    usable = (read.filter(F.col("address").isNotNull() & ~_blank(F.col("topic")))
              .withColumn("_first", F.row_number().over(first_seen)).filter(F.col("_first") == 1))
    kept = (usable.withColumn("position", F.row_number().over(by_rank).cast("int")).filter(F.col("position") <= n)
            .select("search_id", "position", "address", F.coalesce("title", F.lit("")).alias("title"),
                    F.coalesce("body", F.lit("")).alias("snippet"), F.lit(None).cast("string").alias("error")))
    searches = hits.groupBy("search_id").agg(F.first("topic").alias("topic"))
    has_kept = kept.select("search_id").distinct()
    failed = (searches.join(has_kept, "search_id", "left_anti")
              .select("search_id", F.lit(0).alias("position"), F.lit(None).cast("string").alias("address"),
                      F.lit("").alias("title"), F.lit("").alias("snippet"),
                      F.when(_blank(F.col("topic")), F.lit("empty topic")).otherwise(F.lit("no results")).alias("error")))
    return kept.unionByName(failed)


def latest_pages(pages: DataFrame, wanted: DataFrame) -> DataFrame:
    """(url, html) of each address in ``wanted``: its latest successful fetch (status 200, html present).

    Ties go to the longer html, then to the greater text. The fetch is chosen by time and length alone, and only
    then is its html read, so other pages are not shuffled while the choices fit a broadcast.
    """
    good = pages.filter((F.col("status") == 200) & F.col("html").isNotNull())
    fetch = F.struct(F.coalesce(F.unix_micros("fetched_at"), F.lit(-2**63)).alias("at"), F.length("html").alias("size"))
    addresses = wanted.select(F.col("address").alias("url")).distinct()
    chosen = (good.select("url", fetch.alias("fetch")).join(broadcast_if_small(addresses), "url", "left_semi")
              .groupBy("url").agg(F.max("fetch").alias("fetch")))
    return (good.select("url", "html", fetch.alias("fetch")).join(broadcast_if_small(chosen), ["url", "fetch"])
            .groupBy("url").agg(F.max("html").alias("html")))


def attach_pages(kept_hits: DataFrame, pages: DataFrame) -> DataFrame:
    """Each kept hit with its latest successful page, or the error 'fetch failed'."""
    hits = kept_hits.filter(F.col("position") >= 1)
    latest = latest_pages(pages, hits)
    joined = hits.join(latest, hits["address"] == latest["url"], "left")
    fetched = F.col("html").isNotNull()
    return joined.select("search_id", "position", "address", fetched.alias("fetched"),
                         F.when(fetched, F.lit(None).cast("string")).otherwise(F.lit("fetch failed")).alias("error"),
                         "html", "title")


def with_text(attached: DataFrame, max_chars: int = 60000) -> DataFrame:
    """Adds the extracted ``text`` (capped at ``max_chars``), ``chars`` and the error 'no text'."""
    text = F.substring(extract_main_text("html"), 1, max_chars)
    out = attached.withColumn("text", F.when(F.col("fetched"), text))
    error = F.when(F.col("error").isNotNull(), F.col("error")).when(F.col("text") == "", F.lit("no text"))
    return (out.withColumn("error", error)
            .withColumn("chars", F.when(F.col("error").isNull(), F.length("text")).otherwise(F.lit(0)).cast("long")))


def collect_sources(texts: DataFrame) -> DataFrame:
    """Per search: source list in position order, counts, total characters and usable documents."""
    src = F.struct("position", F.col("address").alias("url"), F.col("title"), "chars", "error")
    usable = F.col("error").isNull()
    return texts.groupBy("search_id").agg(
        F.transform(F.array_sort(F.collect_list(src)), lambda s: s.dropFields("position")).alias("sources"),
        F.count(F.lit(1)).cast("int").alias("sources_count"),
        F.count_if(~usable).cast("int").alias("errors_count"),
        F.sum("chars").cast("long").alias("original_chars"),
        F.count_if(usable).cast("int").alias("usable"),
    ).withColumn("failed", F.col("usable") == 0)


def key_sentences(text: Column, question: Column, count: int = 4) -> Column:
    """Default generator: the ``count`` best sentences of the whole text, in text order.

    Sentences with more words of the question come first, then those with more different words, then earlier
    ones.
    """
    def word_set(value: Column) -> Column:
        return F.array_distinct(F.split(F.lower(value), r"[^\p{L}\p{N}]+"))

    def best(asked: Column) -> Column:
        sentences = F.split(F.trim(F.regexp_replace(text, r"\s+", " ")), r"(?<=[.!?]) ")
        ranked = F.array_sort(F.transform(sentences, lambda s, i: F.struct(
            (-F.size(F.array_intersect(word_set(s), asked))).alias("shared"), (-F.size(word_set(s))).alias("rich"),
            i.alias("place"), s.alias("sentence"))))
        chosen = F.array_sort(F.transform(F.slice(ranked, 1, count), lambda r: F.struct(r["place"], r["sentence"])))
        return F.array_join(F.transform(chosen, lambda r: r["sentence"]), " ")

    # An array of one value computes the question's words once per row.
    asked = F.array_remove(word_set(F.coalesce(question, F.lit(""))), "")
    return F.transform(F.array(asked), best)[0]


def run_generate(df: DataFrame, prompt_col: str, out_col: str, generate: Generate | None,
                 fallback: Column) -> DataFrame:
    """Fill ``out_col`` from prompts with ``generate`` in Arrow batches, or with the native ``fallback``."""
    if generate is None:
        return df.withColumn(out_col, fallback)
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType(df.schema.fields + [StructField(out_col, StringType())])

    def call(batches):
        for pdf in batches:
            out = pdf.copy()
            out[out_col] = list(generate(pdf[prompt_col]))
            yield out

    return df.mapInPandas(call, schema)


def summarize_documents(texts: DataFrame, topics: DataFrame, generate: Generate | None = None) -> DataFrame:
    """One note per usable document (the map step)."""
    docs = texts.filter(F.col("error").isNull()).join(topics, "search_id")
    docs = docs.withColumn("prompt", F.format_string(NOTE_PROMPT, F.col("topic"), F.col("text")))
    return run_generate(docs, "prompt", "note", generate, key_sentences(F.col("text"), F.col("topic")))


def combine_notes(notes: DataFrame, topics: DataFrame, generate: Generate | None = None) -> DataFrame:
    """Per search: notes joined in source order, then combined into one trimmed summary."""
    ordered = notes.groupBy("search_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "note"))), lambda s: s["note"]).alias("notes"))
    joined = ordered.join(topics, "search_id").withColumn("all_notes", F.array_join("notes", "\n\n"))
    joined = joined.withColumn("prompt", F.format_string(COMBINE_PROMPT, F.col("topic"), F.col("all_notes")))
    out = run_generate(joined, "prompt", "summary", generate, key_sentences(F.col("all_notes"), F.col("topic"), 8))
    return out.withColumn("summary", F.trim("summary")).select("search_id", "summary")
