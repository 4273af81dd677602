"""Web summary jobs over stored search hits, fetched pages, the history log and follow-up chats."""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glint.functions.html import extract_main_text as main_text
from glint.functions.keys import content_key
from glint.operators import web as W
from glint.plans.history import NO_SOURCES, context_block, records
from glint.session import materialize, shared_base_dir
from glint.sources.history import history_entries
from glint.sources.tables import read_table


def _hits(spark, data_dir):
    return read_table(spark, data_dir, "search_hits")


def content_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable cache key of each distinct search topic (as typed)."""
    topics = _hits(spark, data_dir).select("topic").distinct()
    return topics.select("topic", content_key("search", "topic", {"n": 3}).alias("key"))


def hot_topics(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The twenty most searched topics (trimmed, lower-cased) with their number of searches."""
    topic = F.lower(F.regexp_replace("topic", r"^\s+|\s+$", ""))
    searches = _hits(spark, data_dir).select("search_id", topic.alias("topic")).filter(F.col("topic") != "")
    counts = searches.groupBy("topic").agg(F.count_distinct("search_id").alias("n_searches"))
    top = counts.orderBy(F.desc("n_searches"), F.asc("topic")).limit(n)
    # Ranked over the n rows the limit kept.
    w = Window.orderBy(F.desc("n_searches"), F.asc("topic"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "topic", "n_searches")


HOT_TOPICS_SQL = """
SELECT rank, topic, n_searches FROM (
  SELECT topic, count(DISTINCT search_id) AS n_searches,
         row_number() OVER (ORDER BY count(DISTINCT search_id) DESC, topic) AS rank
  FROM (SELECT search_id, lower(regexp_replace(topic, '^\\s+|\\s+$', '', 'g')) AS topic FROM search_hits)
  WHERE topic <> '' GROUP BY topic) WHERE rank <= 20
"""


def top_unique_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """First three distinct usable addresses of each search; failed searches as one error row."""
    return W.top_unique_hits(_hits(spark, data_dir), 3)


def _attached(spark, data_dir):
    kept = W.top_unique_hits(_hits(spark, data_dir), 3)
    return W.attach_pages(kept, read_table(spark, data_dir, "web_pages"))


def attach_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept hit with its latest successful page, or 'fetch failed'."""
    return _attached(spark, data_dir).select("search_id", "position", "address", "fetched", "error", "html")


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main readable text of every fetched page; an empty result is the error 'no text'."""
    pages = read_table(spark, data_dir, "web_pages")
    text = main_text("html")
    return pages.select("url", "fetched_at", "status", text.alias("text"),
                        F.when(text == "", F.lit("no text")).alias("error"))


def collect_sources(spark: SparkSession, data_dir: str, max_chars: int = 60000) -> DataFrame:
    """Per search: source counts, errors, total characters and usable documents."""
    texts = W.with_text(_attached(spark, data_dir), max_chars)
    return W.collect_sources(texts).select("search_id", "sources_count", "errors_count", "original_chars", "usable",
                                           "failed")


def summarize(spark: SparkSession, data_dir: str, generate=None, max_chars: int = 60000) -> DataFrame:
    """Summary records of every search with usable sources (the history record fields)."""
    hits = _hits(spark, data_dir)
    topics = hits.groupBy("search_id").agg(F.first("topic").alias("topic"), F.max("searched_at").alias("searched_at"))
    texts = W.with_text(_attached(spark, data_dir), max_chars)
    sources = W.collect_sources(texts)
    notes = W.summarize_documents(texts, topics.select("search_id", "topic"), generate)
    summaries = W.combine_notes(notes, topics.select("search_id", "topic"), generate)
    docs = texts.filter(F.col("error").isNull()).groupBy("search_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", F.coalesce(F.nullif("title", F.lit("")),
                                                                                "address").alias("title"),
                                                         F.col("address").alias("url"), "text"))),
                    lambda d: d.dropFields("position")).alias("context_docs"))
    out = (sources.filter(~F.col("failed")).join(topics, "search_id").join(summaries, "search_id")
           .join(docs, "search_id", "left"))
    return out.select("search_id", "searched_at", "topic", "summary", "sources", "sources_count", "errors_count",
                      "original_chars", F.length("summary").cast("int").alias("summary_chars"),
                      F.lit(0.0).alias("llm_seconds"), F.lit(0.0).alias("total_seconds"),
                      F.lit(False).alias("cache_hit"), F.create_map().cast("map<string,bigint>").alias("tokens"),
                      F.coalesce("context_docs", F.array().cast("array<struct<title:string,url:string,text:string>>"))
                      .alias("context_docs"))


def timed_summaries(spark: SparkSession, data_dir: str, generate=None) -> DataFrame:
    """The written records of ``summarize`` with their times.

    All summaries of a run are ready together, so each search waited for the whole run: both times are its length.
    """
    started = time.monotonic()
    written = materialize(summarize(spark, data_dir, generate), spark, "summaries")
    seconds = F.lit(time.monotonic() - started)
    return written.withColumns({"llm_seconds": seconds, "total_seconds": seconds})


def summarize_topics(spark: SparkSession, data_dir: str, generate=None) -> DataFrame:
    """Whole summary job: hits, pages, sources, per-document notes, combined summary, appended history."""
    written = timed_summaries(spark, data_dir, generate)
    append_to_history(spark, written)
    return written.select("search_id", "topic", "summary", "sources_count", "errors_count", "original_chars",
                          "summary_chars")


def history_log_path(spark: SparkSession) -> str:
    """The shared history log that summary jobs append to."""
    return f"{shared_base_dir(spark)}/history_log"


def append_to_history(spark: SparkSession, summaries: DataFrame, path: str | None = None) -> DataFrame:
    """Append one JSON history entry per summary; entry ids continue after the log's largest."""
    path = path or history_log_path(spark)
    try:
        start = spark.read.parquet(path).agg(F.max("entry_id")).first()[0] or 0
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        start = 0
    entry_id = F.lit(start) + F.col("search_id")
    entries = materialize(history_entries(summaries, entry_id, F.col("searched_at")), spark, "history-entries")
    entries.write.mode("append").parquet(path)
    return entries


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one summary record per completed search to the shared history log, as JSON; returns the new entries."""
    return append_to_history(spark, timed_summaries(spark, data_dir))


def chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered messages of each follow-up conversation; any role but 'user' becomes 'assistant'."""
    turns = read_table(spark, data_dir, "followup_turns")
    w = Window.partitionBy("conv_id").orderBy("turn")
    role = F.when(F.col("role") == "user", F.lit("user")).otherwise(F.lit("assistant"))
    return turns.select("conv_id", F.row_number().over(w).cast("int").alias("position"), role.alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))


CHAT_MESSAGES_SQL = """
SELECT conv_id, CAST(row_number() OVER (PARTITION BY conv_id ORDER BY turn) AS INTEGER) AS position,
       CASE WHEN role = 'user' THEN 'user' ELSE 'assistant' END AS role, coalesce(text, '') AS text
FROM followup_turns
"""


def answer_followups(spark: SparkSession, data_dir: str, generate=None) -> DataFrame:
    """Answer each conversation's last question from its logged summary's context and the whole dialogue.

    Messages: a system instruction, the context block, an acknowledgement,
    then every turn in order.  The default answer quotes the sentences of
    the whole context that share most words with what the user asked.
    """
    msgs = chat_messages(spark, data_dir)
    conv = read_table(spark, data_dir, "followup_turns").groupBy("conv_id").agg(F.first("entry_id").alias("entry_id"))
    ctx = records(spark, data_dir).select("entry_id", *context_block(F.col("context_docs")))
    dialogue = msgs.groupBy("conv_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "role", "text"))),
                    lambda m: m.dropFields("position")).alias("turns"))
    joined = conv.join(ctx, "entry_id", "left").join(dialogue, "conv_id")
    context = F.coalesce(F.col("context"), F.lit(NO_SOURCES))
    opening = F.array(
        F.struct(F.lit("system").alias("role"), F.lit(W.SYSTEM_PROMPT).alias("text")),
        F.struct(F.lit("user").alias("role"), context.alias("text")),
        F.struct(F.lit("assistant").alias("role"), F.lit(W.ACKNOWLEDGEMENT).alias("text")))
    messages = F.concat(opening, F.col("turns"))
    prompt = F.array_join(F.transform(messages, lambda m: F.concat(m["role"], F.lit(": "), m["text"])), "\n\n")
    asked = F.array_join(F.transform(F.filter("turns", lambda m: m["role"] == "user"), lambda m: m["text"]), " ")
    out = joined.select("conv_id", "entry_id", F.size(messages).alias("n_messages"), prompt.alias("prompt"),
                        context.alias("context"), asked.alias("asked"))
    out = W.run_generate(out, "prompt", "answer", generate, W.key_sentences(F.col("context"), F.col("asked")))
    return out.select("conv_id", "entry_id", "n_messages", F.length("prompt").alias("prompt_chars"), "answer")


TOP_UNIQUE_HITS_SQL = """
WITH h AS (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY rank) AS rn,
                  coalesce(nullif(href, ''), nullif(url, '')) AS address,
                  regexp_replace(coalesce(topic, ''), '^\\s+|\\s+$', '', 'g') = '' AS blank
           FROM search_hits),
u AS (SELECT *, row_number() OVER (PARTITION BY search_id, address ORDER BY rank) AS first
      FROM h WHERE rn <= 6 AND address IS NOT NULL AND NOT blank),
k AS (SELECT search_id, CAST(row_number() OVER (PARTITION BY search_id ORDER BY rank) AS INTEGER) AS position,
             address, coalesce(title, '') AS title, coalesce(body, '') AS snippet, CAST(NULL AS VARCHAR) AS error
      FROM u WHERE first = 1 QUALIFY position <= 3),
s AS (SELECT search_id, bool_or(blank) AS blank FROM h GROUP BY search_id)
SELECT * FROM k
UNION ALL
SELECT search_id, 0, NULL, '', '', CASE WHEN blank THEN 'empty topic' ELSE 'no results' END
FROM s WHERE search_id NOT IN (SELECT search_id FROM k)
"""
