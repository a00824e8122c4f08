"""Which scoring runs are released, and why others are held back."""

import datetime as dt

from audience_engine.plans.releases import judged_runs, released_audience, released_runs


def test_a_bad_run_leaves_the_earlier_list(spark):
    day = lambda d: dt.date(2026, 5, d)
    scores = spark.createDataFrame(
        [(1, day(1), "good", dt.datetime(2026, 5, 1)), (1, day(2), "low", dt.datetime(2026, 5, 2)),
         (1, day(3), "unlogged", dt.datetime(2026, 5, 3)), (2, day(1), "broken", dt.datetime(2026, 5, 1)),
         (3, day(1), "early", dt.datetime(2026, 5, 1, 8)), (3, day(1), "late", dt.datetime(2026, 5, 1, 9)),
         (3, day(1), "late", dt.datetime(2026, 5, 1, 10))],
        "config_id long, batch_date date, run_id string, scored_at timestamp")
    log = spark.createDataFrame([("good", "completed"), ("low", "completed"), ("broken", "failed"),
                                 ("early", "completed"), ("late", "completed")], "version_id string, status string")
    gate = spark.createDataFrame(
        [("good", False, False, False, False), ("low", True, False, True, True),
         ("early", False, False, False, False), ("late", False, False, False, False)],
        "version_id string, low_auc boolean, suspicious_auc boolean, auc_fall boolean, withheld boolean")
    runs = judged_runs(scores, log, gate)
    assert {r.run_id: r.held_back for r in runs.collect()} == {
        "good": None, "low": "AUC too low, AUC fell", "unlogged": "not in the run log",
        "broken": "status failed", "early": None, "late": None}
    assert {(r.config_id, r.run_id) for r in released_runs(runs).collect()} == {(1, "good"), (3, "late")}


def test_releasing_again_changes_nothing(spark, sf001):
    first = released_audience(spark, sf001).toPandas().sort_values(["config_id", "customer_id"], ignore_index=True)
    again = released_audience(spark, sf001).toPandas().sort_values(["config_id", "customer_id"], ignore_index=True)
    assert len(first) and first.equals(again)
    assert not first.duplicated(["config_id", "customer_id"]).any()
    assert (first.groupby("config_id")["run_id"].nunique() == 1).all()
    assert (first.groupby("config_id")["score_rank"].min() == 1).all()
