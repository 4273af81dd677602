"""Monitoring over raw metric events: counters, latency histograms, sliding-window rates and alerts.

Batch forms.  The Structured Streaming forms in :mod:`glint.streaming`
apply the same column logic to a stream and agree with these on the final
result.  Counts are exact over ``[start, end)`` windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTER_METRICS = ["cache_events_total", "errors_total"]
LATENCY_METRIC = "request_latency_seconds"
# Upper bounds of the latency histogram buckets, in seconds (the last bucket is unbounded).
LATENCY_BOUNDS = [0.1, 0.3, 0.5, 1.0, 2.0, 5.0, 10.0, 20.0, 30.0, 60.0]
# Value reported for a quantile that falls in the unbounded bucket.
TOP_BOUND = 60.0


def label_columns() -> list[Column]:
    labels = F.col("labels")
    return [labels["layer"].alias("layer"), labels["result"].alias("result"), labels["kind"].alias("kind")]


def clean_events(events: DataFrame, names) -> DataFrame:
    """Events whose name is exactly one of ``names``, each ``event_id`` once."""
    return events.filter(F.col("metric").isin(list(names))).dropDuplicates(["event_id"])


def event_counters(events: DataFrame) -> DataFrame:
    """Totals per metric and label set (layer and result, or kind; values as given)."""
    counted = clean_events(events, COUNTER_METRICS).select("metric", *label_columns(), "value")
    return counted.groupBy("metric", "layer", "result", "kind").agg(F.sum("value").alias("total"))


def latency_histogram(events: DataFrame, bounds=LATENCY_BOUNDS) -> DataFrame:
    """Cumulative counts of values at or below each bound (+Inf as NULL), with sum and count."""
    lat = clean_events(events, [LATENCY_METRIC]).filter(F.col("value").isNotNull())
    aggs = [F.count_if(F.col("value") <= b).alias(f"c{i}") for i, b in enumerate(bounds)]
    wide = lat.agg(*aggs, F.count(F.lit(1)).alias("count"), F.sum("value").alias("sum"))
    rows = [F.struct(F.lit(b).cast("double").alias("le"), F.col(f"c{i}").alias("cumulative")) for i, b in enumerate(bounds)]
    rows.append(F.struct(F.lit(None).cast("double").alias("le"), F.col("count").alias("cumulative")))
    return wide.select(F.inline(F.array(*rows)), F.coalesce("sum", F.lit(0.0)).alias("sum"), "count")


def sliding_windows(ts: Column, length: str = "5 minutes", slide: str = "1 minute") -> Column:
    return F.window(ts, length, slide)


def windowed_rates(events: DataFrame, length_minutes: int = 5) -> DataFrame:
    """Events per minute over windows of ``length_minutes`` sliding by one minute, per label set."""
    counted = clean_events(events, COUNTER_METRICS).select("ts", "metric", *label_columns())
    return rate_table(counted, length_minutes)


def rate_table(counted: DataFrame, length_minutes: int = 5) -> DataFrame:
    w = sliding_windows(F.col("ts"), f"{length_minutes} minutes")
    return (counted.groupBy(w.alias("w"), "metric", "layer", "result", "kind").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), "metric", "layer", "result", "kind", "n",
                    (F.col("n") / float(length_minutes)).alias("rate_per_min")))


def bucket_counts(value: Column, bounds=LATENCY_BOUNDS) -> list[Column]:
    """Aggregates: count of values per histogram bucket (not cumulative), the last unbounded."""
    edges = [None] + list(bounds) + [None]
    out = []
    for i in range(len(bounds) + 1):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (value > lo)
        if hi is not None:
            cond = cond & (value <= hi)
        out.append(F.count_if(cond).alias(f"b{i}"))
    return out


def histogram_quantile(q: float, counts: list[Column], bounds=LATENCY_BOUNDS, top: float = TOP_BOUND) -> Column:
    """Quantile from bucket counts, linear inside the bucket; the first bucket starts at 0.

    rank = q * total; the first bucket whose cumulative count reaches the rank
    is interpolated between its bounds; in the unbounded bucket the answer is
    ``top``.
    """
    total = sum(counts, F.lit(0))
    rank = F.lit(q) * total
    result = F.lit(top)
    cumulative = [sum(counts[: i + 1], F.lit(0)) for i in range(len(counts))]
    for i in reversed(range(len(bounds))):
        lo = 0.0 if i == 0 else bounds[i - 1]
        below = cumulative[i - 1] if i > 0 else F.lit(0)
        value = F.lit(lo) + F.lit(bounds[i] - lo) * (rank - below) / counts[i]
        result = F.when(cumulative[i] >= rank, value).otherwise(result)
    return F.when(total > 0, result)


def windowed_latency_quantiles(events: DataFrame, qs=(0.5, 0.95), length_minutes: int = 5) -> DataFrame:
    """Histogram-estimated latency quantiles per sliding window with latency events."""
    lat = clean_events(events, [LATENCY_METRIC]).filter(F.col("value").isNotNull())
    return quantile_table(lat, qs, length_minutes)


def quantile_table(lat: DataFrame, qs=(0.5, 0.95), length_minutes: int = 5) -> DataFrame:
    w = sliding_windows(F.col("ts"), f"{length_minutes} minutes")
    per = lat.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("n"), *bucket_counts(F.col("value")))
    counts = [F.col(f"b{i}") for i in range(len(LATENCY_BOUNDS) + 1)]
    names = ["p" + format(q * 100, "g") for q in qs]
    return per.select(F.col("w.start").alias("window_start"), "n",
                      *[histogram_quantile(q, counts).alias(name) for q, name in zip(qs, names)])


def alert_states(flags: list[bool]) -> list[str]:
    """State per evaluation: OK, pending on the first two true in a row, firing from the third."""
    out, run = [], 0
    for flag in flags:
        run = run + 1 if flag else 0
        out.append("OK" if run == 0 else ("pending" if run < 3 else "firing"))
    return out


def errors_per_minute(events: DataFrame) -> DataFrame:
    """(m, c): the number of errors in each minute that has any."""
    errors = clean_events(events, ["errors_total"]).filter(F.col("ts").isNotNull())
    return errors.groupBy(F.date_trunc("minute", "ts").alias("m")).agg(F.count(F.lit(1)).alias("c"))


def error_rate_alert(events: DataFrame, threshold: float = 0.05, window_minutes: int = 5,
                     hold: int = 3) -> DataFrame:
    """Alert state at every whole minute from just after the first error to 5 minutes after the last."""
    return alert_evaluations(errors_per_minute(events), threshold, window_minutes, hold)


def state_changes(evaluations: DataFrame) -> DataFrame:
    """Evaluations whose state differs from that of the minute before (OK before the first)."""
    before = evaluations.select((F.col("eval_time") + F.expr("INTERVAL 1 MINUTE")).alias("eval_time"),
                                F.col("state").alias("state_before"))
    return (evaluations.join(before, "eval_time", "left")
            .filter(F.col("state") != F.coalesce("state_before", F.lit("OK"))).drop("state_before"))


def alert_evaluations(per_minute: DataFrame, threshold: float = 0.05, window_minutes: int = 5,
                      hold: int = 3) -> DataFrame:
    """Alert states from the errors per minute ``(m, c)``.

    rate = errors in ``[t - 5 min, t)`` / 300 s.  Each error minute adds its
    count to the five evaluations it feeds (no window over the whole series);
    the consecutive-true run length then comes from the last false evaluation
    before each minute.
    """
    fed = per_minute.select(F.explode(F.sequence(F.lit(1), F.lit(window_minutes))).alias("k"), "m", "c") \
        .select((F.col("m") + F.make_dt_interval(mins=F.col("k"))).alias("eval_time"), "c") \
        .groupBy("eval_time").agg(F.sum("c").alias("n_errors"))
    span = per_minute.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    times = span.select(F.posexplode(F.sequence(F.col("lo") + F.expr("INTERVAL 1 MINUTE"),
                                             F.col("hi") + F.make_dt_interval(mins=F.lit(window_minutes)),
                                             F.expr("INTERVAL 1 MINUTE"))).alias("i", "eval_time"))
    evals = times.join(fed, "eval_time", "left").select("eval_time", (F.col("i") + 1).alias("i"),
                                                        F.coalesce("n_errors", F.lit(0)).alias("n_errors"))
    firing = F.col("n_errors") / float(window_minutes * 60) > threshold
    numbered = evals.withColumn("on", firing)
    offs = numbered.filter(~F.col("on")).select(F.col("i").alias("off_i"), F.col("eval_time").alias("__t"),
                                               F.col("i").cast("long").alias("__o"), F.lit("all").alias("__k"))
    probes = numbered.select("eval_time", "n_errors", "on", "i", F.col("eval_time").alias("__t"),
                             F.col("i").cast("long").alias("__o"), F.lit("all").alias("__k"))
    from glint.operators.asof import asof_lookup

    last_off = asof_lookup(probes, offs, "__k", ["off_i"], "backward", slice_seconds=86400)
    run = F.col("i") - F.coalesce(F.col("hit.off_i"), F.lit(0))
    state = F.when(~F.col("on"), "OK").when(run < hold, "pending").otherwise("firing")
    return last_off.select("eval_time", F.col("n_errors").cast("long"), state.alias("state"))
