"""Streaming forms agree with the batch forms over several micro-batches and a restart."""

import tempfile

import pytest
from pyspark.sql import functions as F

from glint.operators import monitoring as M
from glint.streaming import monitoring as SM
from glint.streaming.sources import stream_folder
from tests.oracle import compare_frames


@pytest.fixture(scope="module")
def delivered(spark, sf001):
    """The metric events written as six files in delivery order, like an arriving feed."""
    events = spark.read.parquet(f"{sf001}/metric_events.parquet")
    folder = tempfile.mkdtemp(prefix="glint-events-")
    ranked = events.withColumn("part", F.ntile(6).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("arrived_at", "event_id")))
    for i in range(1, 7):
        ranked.filter(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{folder}/in/{i}")
    return events, folder


def _stream(spark, folder, schema, files):
    return stream_folder(spark, f"{folder}/in/*", schema, max_files_per_trigger=files)


def test_event_counters_stream_equals_batch_after_restart(spark, delivered):
    events, folder = delivered
    out, ck = tempfile.mkdtemp(), tempfile.mkdtemp()
    got = SM.run_event_counters(spark, _stream(spark, folder, events.schema, 2), out + "/t", ck)
    # a restart from the same checkpoint adds nothing
    got = SM.run_event_counters(spark, _stream(spark, folder, events.schema, 2), out + "/t", ck)
    compare_frames(got.toPandas(), M.event_counters(events).toPandas())


def test_windowed_rates_stream_equals_batch(spark, delivered):
    events, folder = delivered
    out, ck = tempfile.mkdtemp(), tempfile.mkdtemp()
    got = SM.run_windowed_rates(spark, _stream(spark, folder, events.schema, 1), out + "/r", ck)
    compare_frames(got.toPandas(), M.windowed_rates(events).toPandas())


def test_late_files_count_in_every_stream(spark, delivered):
    """The newest half of the events arrives first, then the older half, from the same checkpoint."""
    events, _ = delivered
    folder = tempfile.mkdtemp(prefix="glint-late-")
    middle = events.selectExpr("percentile(unix_micros(ts), 0.5)").first()[0]
    runs = [(SM.run_event_counters, M.event_counters), (SM.run_windowed_rates, M.windowed_rates),
            (SM.run_error_rate_alert, M.error_rate_alert)]
    places = [(tempfile.mkdtemp(), tempfile.mkdtemp()) for _ in runs]
    for i, late in enumerate([F.unix_micros("ts") >= middle, F.unix_micros("ts") < middle]):
        events.filter(late).coalesce(1).write.parquet(f"{folder}/in/{i}")
        got = [run(spark, _stream(spark, folder, events.schema, 1), f"{out}/o", ck)
               for (run, _), (out, ck) in zip(runs, places)]
    for stream, (_, batch) in zip(got, runs):
        compare_frames(stream.toPandas(), batch(events.filter(F.col("ts").isNotNull())).toPandas())


def test_alert_stream_equals_batch_and_announces_changes(spark, delivered):
    events, folder = delivered
    out, ck = tempfile.mkdtemp(), tempfile.mkdtemp()
    got = SM.run_error_rate_alert(spark, _stream(spark, folder, events.schema, 3), out + "/a", ck, threshold=0.005)
    want = M.error_rate_alert(events, threshold=0.005)
    compare_frames(got.toPandas(), want.toPandas(), ["eval_time", "n_errors", "state"])
    sent = spark.read.parquet(out + "/a/notifications")
    assert M.state_changes(want).join(sent, ["eval_time", "state"], "left_anti").count() == 0
    assert sent.count() == sent.select("eval_time", "state").distinct().count() > 0


def test_alert_matches_direct_definition(spark):
    # made-up error bursts: a quiet start, a burst of about 4 errors a minute, then silence
    import datetime
    import random
    rnd = random.Random(7)
    base = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    times = []
    for minute in range(40):
        per_minute = 4 if 10 <= minute < 25 else (1 if minute % 7 == 0 else 0)
        times += [base + datetime.timedelta(minutes=minute, seconds=rnd.randint(0, 59)) for _ in range(per_minute)]
    rows = [(i, t, t, "errors_total", {"kind": "fetch"}, 1.0) for i, t in enumerate(times)]
    rows.append((0, times[0], times[0], "errors_total", {"kind": "fetch"}, 1.0))  # a redelivered copy
    df = spark.createDataFrame(rows, "event_id long, ts timestamp, arrived_at timestamp, metric string, "
                                     "labels map<string,string>, value double")
    got = [(r.eval_time, r.n_errors, r.state) for r in M.error_rate_alert(df).orderBy("eval_time").collect()]
    minute = datetime.timedelta(minutes=1)
    first = min(times).replace(second=0, microsecond=0)
    last = max(times).replace(second=0, microsecond=0)
    t, flags, want = first + minute, [], []
    while t <= last + 5 * minute:
        n = sum(1 for x in times if t - 5 * minute <= x < t)
        flags.append(n / 300 > 0.05)
        want.append((t, n))
        t += minute
    states = M.alert_states(flags)
    assert [(a.replace(tzinfo=None), b) for a, b in want] == [(a.replace(tzinfo=None), b) for a, b, _ in got]
    assert states == [c for _, _, c in got]
    assert "firing" in states and M.alert_states([False, True, True, True, False]) == \
        ["OK", "pending", "pending", "firing", "OK"]


def test_ttl_replay_stream_equals_batch(spark, sf001):
    from glint.operators import cache
    from glint.streaming import cache as SC
    requests = spark.read.parquet(f"{sf001}/cache_requests.parquet")
    folder = tempfile.mkdtemp(prefix="glint-requests-")
    from pyspark.sql import Window
    parts = requests.withColumn("part", F.ntile(4).over(Window.orderBy("ts", "request_id")))
    for i, part in enumerate((3, 1, 4, 2)):  # older requests arrive after newer ones
        parts.filter(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{folder}/in/{i}")
    out, ck = tempfile.mkdtemp(), tempfile.mkdtemp()
    stream = stream_folder(spark, f"{folder}/in/*", requests.schema, max_files_per_trigger=1)
    got = SC.run_ttl_replay(spark, stream, out + "/o", ck).toPandas()
    want = cache.replay(requests).toPandas()
    compare_frames(got, want, ["request_id", "key", "result", "served_value"])


def test_review_ingest_exactly_once(spark, sf001):
    from glint.operators.prepare import load_review_shards
    from glint.streaming import ingest as SI
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet")
    folder = tempfile.mkdtemp(prefix="glint-shards-")
    for i, name in enumerate(sorted(r[0] for r in reviews.select("source_file").distinct().collect())):
        reviews.filter(F.col("source_file") == name).coalesce(1).write.parquet(f"{folder}/in/{i}")
    base = tempfile.mkdtemp()

    def run():
        stream = stream_folder(spark, f"{folder}/in/*", reviews.schema, max_files_per_trigger=2)
        return SI.run_review_ingest(spark, stream, f"{base}/t", f"{base}/q", f"{base}/ck")

    run()
    got = run().toPandas()
    typed, quarantine = load_review_shards(reviews)
    want = typed.dropDuplicates(["review_id"]).toPandas()
    assert got.review_id.is_unique
    compare_frames(got, want, ["review_id", "rating", "submission_date", "review_text", "product_id"])
    assert spark.read.parquet(f"{base}/q").count() == quarantine.count()


def test_alert_stream_continues_across_a_restart(spark, delivered):
    """Half the feed, stop, then the rest from the same checkpoint: same evaluations as one run."""
    import shutil

    events, folder = delivered
    staged = tempfile.mkdtemp(prefix="glint-staged-")
    out, ck = tempfile.mkdtemp(), tempfile.mkdtemp()
    for i in (1, 2, 3):
        shutil.copytree(f"{folder}/in/{i}", f"{staged}/in/{i}")
    SM.run_error_rate_alert(spark, _stream(spark, staged, events.schema, 3), out + "/a", ck)
    for i in (4, 5, 6):
        shutil.copytree(f"{folder}/in/{i}", f"{staged}/in/{i}")
    got = SM.run_error_rate_alert(spark, _stream(spark, staged, events.schema, 3), out + "/a", ck).toPandas()
    single_out, single_ck = tempfile.mkdtemp(), tempfile.mkdtemp()
    once = SM.run_error_rate_alert(spark, _stream(spark, folder, events.schema, 3), single_out + "/a",
                                   single_ck).toPandas()
    assert got.eval_time.is_unique
    compare_frames(got, once, ["eval_time", "n_errors", "state"])


def test_ttl_replay_stream_keeps_key_state_across_a_restart(spark, sf001):
    import shutil

    from pyspark.sql import Window

    from glint.operators import cache
    from glint.streaming import cache as SC
    requests = spark.read.parquet(f"{sf001}/cache_requests.parquet")
    folder = tempfile.mkdtemp(prefix="glint-requests-restart-")
    parts = requests.withColumn("part", F.ntile(4).over(Window.orderBy("ts", "request_id")))
    for i in range(1, 5):
        parts.filter(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{folder}/all/{i}")
    staged = tempfile.mkdtemp(prefix="glint-requests-staged-")
    out, ck = tempfile.mkdtemp(), tempfile.mkdtemp()
    for i in (1, 2):
        shutil.copytree(f"{folder}/all/{i}", f"{staged}/in/{i}")
    SC.run_ttl_replay(spark, stream_folder(spark, f"{staged}/in/*", requests.schema, 1), out + "/o", ck)
    for i in (3, 4):
        shutil.copytree(f"{folder}/all/{i}", f"{staged}/in/{i}")
    got = SC.run_ttl_replay(spark, stream_folder(spark, f"{staged}/in/*", requests.schema, 1), out + "/o",
                            ck).toPandas()
    assert got.request_id.is_unique
    compare_frames(got, cache.replay(requests).toPandas(), ["request_id", "key", "result", "served_value"])
