"""Mixing documents to target weights when their domain is known only by probability.

A classifier learned from a labelled table gives each document its domain posteriors, so a document may belong
to several domains in part. Each document then gets a rate, the expected number of times that it is used, such
that the expected tokens of every domain match the targets. The rates solve a least-squares problem with a
lower bound, by projected gradient steps, scaled by curvature: each step sums the domain totals over all documents
in Spark, and only those few sums reach the driver.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.llm.quality_rules import words
from glint.session import materialize
from glint.sources.tables import read_table

# At most so many labelled documents are read, and so many words serve as evidence.
MAX_LABELLED = 20_000
VOCABULARY = 2_000
# Shares of the languages in the mixed corpus.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}
TOLERANCE = 0.002
# The fit ends when a step brings the targets no nearer even after it was halved so many times.
STALLED_STEPS = 4

log = logging.getLogger(__name__)


def _lower_words(text_col: str) -> Column:
    return words(F.lower(F.coalesce(F.col(text_col), F.lit(""))))


def learn_domains(labelled: DataFrame, text_col: str, domain_col: str, domains: list[str]) -> DataFrame:
    """(word, weights): for each evidence word, its log probability in every domain, in the order of ``domains``.

    Naive Bayes with add-one smoothing over the most frequent words of the labelled texts.
    """
    counts = (labelled.where(F.col(domain_col).isin(domains)).select(F.col(domain_col).alias("d"), F.explode(_lower_words(text_col)).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("d") == d).alias(f"n{i}") for i, d in enumerate(domains)])
              .orderBy(F.desc("n"), "word").limit(VOCABULARY))
    counts = materialize(counts, labelled.sparkSession, "domain-words")
    totals = counts.agg(*[F.sum(f"n{i}") for i in range(len(domains))]).first()
    return counts.select("word", F.array(*[F.log((F.col(f"n{i}") + 1) / F.lit(float((totals[i] or 0) + VOCABULARY)))
                                           for i in range(len(domains))]).alias("weights"))


def domain_posteriors(docs: DataFrame, evidence: DataFrame, n_domains: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id, n_tokens, posterior) per document id; rows that share an id count as one document.

    Tokens are words. The log odds are divided by the root of the number of evidence words, since words of
    one text are not independent. A text without evidence belongs to all domains alike.
    """
    tokens = docs.select(F.col(id_col).alias("id"), F.explode_outer(_lower_words(text_col)).alias("word"))
    found = tokens.join(F.broadcast(evidence), "word", "left")  # at most VOCABULARY rows
    sums = found.groupBy("id").agg(F.count("word").alias("n_tokens"), F.count("weights").alias("hits"),
                                   *[F.sum(F.col("weights")[i]).alias(f"s{i}") for i in range(n_domains)])
    logs = [F.coalesce(F.col(f"s{i}"), F.lit(0.0)) / F.sqrt(F.greatest("hits", F.lit(1))) for i in range(n_domains)]
    best = F.greatest(*logs) if n_domains > 1 else logs[0]
    shares = [F.exp(x - best) for x in logs]
    return sums.select("id", "n_tokens", F.array(*[x / sum(shares[1:], shares[0]) for x in shares]).alias("posterior"))


def _moved(step: np.ndarray, least: float) -> Column:
    """A document's rate, 1 before all steps, after the sum of steps has moved it along its posteriors."""
    along = F.zip_with("posterior", F.array(*[F.lit(float(v)) for v in step]), lambda p, v: p * v)
    return F.lit(max(1.0, least)) - F.aggregate(along, F.lit(0.0), lambda a, b: a + b)


def fit_rates(members: DataFrame, targets: list[float], least: float = 0.0) -> DataFrame:
    """Add ``rate`` to (n_tokens, posterior) rows so that expected domain tokens match ``targets``.

    The total is the present one, or, where ``least`` forbids that, the smallest total that meets the targets
    with no rate below it. Steps weigh documents by tokens, so that a document's length does not change its
    rate. Domains without tokens cannot be filled and are left out of the targets.
    """
    n = len(targets)
    tokens = F.col("n_tokens").cast("double")
    each = [F.col("posterior")[i] for i in range(n)]
    row = members.agg(*[F.coalesce(F.sum(tokens * p), F.lit(0.0)) for p in each],
                      *[F.coalesce(F.sum(tokens * p * q), F.lit(0.0)) for p in each for q in each]).first()
    have, gram = np.array(row[:n]), np.array(row[n:]).reshape(n, n)
    if have.sum() <= 0:
        return members.withColumn("rate", F.lit(max(1.0, least)))
    share = np.where(have > 1e-9 * have.sum(), targets, 0.0)
    share = share / share.sum() if share.sum() > 0 else have / have.sum()
    wanted = have.sum() * share
    if least > 0:
        wanted = wanted * max(1.0, least * float(np.max(np.divide(have, wanted, out=np.zeros(n), where=wanted > 0))))
    moved, step = np.zeros(n), np.zeros(n)
    gap, stalled, gap_before = np.inf, 0, np.inf
    while True:
        trial = moved + step / 2 ** stalled
        free_rate = _moved(trial, least)
        # Documents held at the lowest rate do not answer to small steps, so the others' curvature scales the next.
        free_tokens = F.when(free_rate >= least, tokens).otherwise(0.0)
        row = members.agg(*[F.sum(tokens * p * F.greatest(F.lit(least), free_rate)) for p in each],
                          *[F.sum(free_tokens * p * q) for p in each for q in each]).first()
        now, free = np.array(row[:n]), np.array(row[n:]).reshape(n, n)
        new_gap = max(np.abs(now / max(now.sum(), 1e-300) - wanted / wanted.sum()).max(), abs(now.sum() / wanted.sum() - 1))
        if new_gap < 0.999 * gap:
            moved, gap, stalled, reached = trial, new_gap, 0, now
            step = np.linalg.lstsq(free + 1e-4 * gram, now - wanted, rcond=1e-9)[0]
        else:
            stalled += 1
        if gap < TOLERANCE:
            break
        if stalled < STALLED_STEPS:
            continue
        if least > 0 and gap < 0.9 * gap_before:
            # More of the rare domains also brings more of the others: the fullest domain sets a larger total.
            wanted = wanted * np.max(np.divide(reached, wanted, out=np.ones(n), where=wanted > 0))
            gap_before, gap, stalled, step = gap, np.inf, 0, np.zeros(n)
            continue
        log.warning("rates miss the targets by up to %.4f: shares are %s instead of %s", gap, (reached / reached.sum()).round(4), share.round(4))
        break
    return members.withColumn("rate", F.greatest(F.lit(least), _moved(moved, least)))


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Up to ``MAX_LABELLED`` documents of the labelled table, with text and language."""
    chosen = labels.select("doc_id").where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    return docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id", "left_semi")


def language_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least: float = 0.0) -> DataFrame:
    """(id, n_tokens, posterior, rate) of ``docs`` for target shares of languages."""
    domains = list(targets)
    evidence = learn_domains(labelled, "text", "lang", domains)
    members = materialize(domain_posteriors(docs, evidence, len(domains)), docs.sparkSession, "domain-members")
    return fit_rates(members, [targets[d] for d in domains], least)


def mix_documents(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id", seed: int = 11) -> DataFrame:
    """Repeat each row of ``docs`` by its rate: the whole part always, one more with the chance of the rest.

    The choice follows a hash of the id. Columns are unchanged.
    """
    chance = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 30)) / float(1 << 30)
    copies = rates.select("id", F.floor(F.col("rate") + chance).cast("int").alias("copies")).where("copies <> 1")
    nested = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("key"))
    placed = nested.join(copies, F.col("key").eqNullSafe(F.col("id")), "left")
    return (placed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.coalesce("copies", F.lit(1)))))
            .select("doc.*"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that languages reach ``LANGUAGE_TARGETS``."""
    docs = read_table(spark, data_dir, "documents")
    rates = language_rates(docs, labelled_languages(docs, read_table(spark, data_dir, "labels")), LANGUAGE_TARGETS)
    return rates.select(F.col("id").alias("doc_id"), "n_tokens",
                        *[F.col("posterior")[i].alias(f"p_{d}") for i, d in enumerate(LANGUAGE_TARGETS)], "rate")
