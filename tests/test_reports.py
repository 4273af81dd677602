from glint.plans import monitoring, runs, tracts, web


def test_run_reports_match_sql(spark, sf001, oracle):
    oracle(runs.run_leaderboard(spark, sf001), runs.RUN_LEADERBOARD_SQL, sf001)
    oracle(runs.run_config_label(spark, sf001), runs.RUN_CONFIG_LABEL_SQL, sf001)
    oracle(runs.best_runs(spark, sf001), runs.BEST_RUNS_SQL, sf001)
    oracle(runs.pivot_runs(spark, sf001), runs.PIVOT_RUNS_SQL, sf001)
    oracle(runs.cv_score_medians(spark, sf001), runs.CV_SCORE_MEDIANS_SQL, sf001)
    oracle(runs.best_method_per_model(spark, sf001), runs.BEST_METHOD_PER_MODEL_SQL, sf001)
    oracle(runs.latest_best_run(spark, sf001), runs.LATEST_BEST_RUN_SQL, sf001)


def test_web_and_chat_match_sql(spark, sf001, oracle):
    oracle(web.hot_topics(spark, sf001), web.HOT_TOPICS_SQL, sf001)
    oracle(web.chat_messages(spark, sf001), web.CHAT_MESSAGES_SQL, sf001)


def test_monitoring_matches_sql(spark, sf001, oracle):
    oracle(monitoring.event_counters(spark, sf001), monitoring.EVENT_COUNTERS_SQL, sf001)
    oracle(monitoring.windowed_rates(spark, sf001), monitoring.WINDOWED_RATES_SQL, sf001)


def test_matrix_score_matches_sql(spark, sf001, oracle):
    oracle(tracts.matrix_score(spark, sf001), tracts.MATRIX_SCORE_SQL, sf001)
