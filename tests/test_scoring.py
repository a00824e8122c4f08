import random

import duckdb
import pandas as pd

from audience_engine.operators import scoring as sc
from audience_engine.plans import scores as plans
from audience_engine.sources import tables


def few_scores(spark):
    """Five invented scores, two of them tied at the top."""
    return spark.createDataFrame([("v", name, score) for name, score in
                                  zip("pqrst", (0.35, 0.8, 0.1, 0.8, 0.2))],
                                 "run_id string, customer_id string, similarity_score double")


def test_competition_rank_and_percentile(spark):
    got = {r.customer_id: (r.score_rank, r.score_pct)
           for r in sc.competition_rank(few_scores(spark)).collect()}
    assert got == {"q": (1, 0.0), "s": (1, 0.0), "p": (3, 0.5), "t": (4, 0.75), "r": (5, 1.0)}


def test_ranks_are_one_to_n_with_ties_by_id(spark):
    rng = random.Random(3)
    rows = [("a", f"c{i:04d}", round(rng.random(), 2)) for i in range(2000)]
    rows += [("b", f"c{i:04d}", 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, "run_id string, customer_id string, similarity_score double")
    ranked = sc.rank_scores(df.repartition(5)).toPandas()
    for run, part in ranked.groupby("run_id"):
        assert sorted(part["rank"]) == list(range(1, len(part) + 1))
        ordered = part.sort_values(["similarity_score", "customer_id"], ascending=[False, True])
        assert list(ordered["rank"]) == list(range(1, len(part) + 1))


def test_rounding_is_half_to_even_on_the_binary_value(spark):
    df = spark.createDataFrame([("r", "a", 0.00005), ("r", "b", 0.00015), ("r", "c", 0.12345)],
                               "run_id string, customer_id string, similarity_score double")
    got = {r.customer_id: r.similarity_score for r in sc.rank_scores(df).collect()}
    import numpy as np
    assert got == {k: float(np.round(v, 4)) for k, v in
                   {"a": 0.00005, "b": 0.00015, "c": 0.12345}.items()}


def test_histogram_keeps_empty_bins_and_puts_one_in_the_last(spark):
    df = spark.createDataFrame([("r", "a", 1.0), ("r", "b", 0.0), ("r", "c", 0.35)],
                               "run_id string, customer_id string, similarity_score double")
    hist = {r.bin: r["count"] for r in sc.histogram(df).collect()}
    assert len(hist) == 100 and sum(hist.values()) == 3
    assert hist[99] == 1 and hist[0] == 1 and hist[35] == 1


def test_threshold_counts_equal_threshold_filter(spark, sf01):
    counts = plans.threshold_counts(spark, sf01).toPandas()
    ranked = plans.score_rank(spark, sf01).toPandas()
    for t in (0.0, 0.35, 0.5, 0.99):
        want = ranked[ranked.similarity_score >= t].groupby("run_id").size()
        got = counts[abs(counts.threshold - t) < 1e-9].set_index("run_id")["audience"]
        for run, n in want.items():
            assert got[run] == n


def _duckdb(sf_dir, sql, names):
    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables.table_path(sf_dir, n)}')")
    return con.execute(sql).df()


def _same(left: pd.DataFrame, right: pd.DataFrame, keys):
    left = left.sort_values(keys).reset_index(drop=True)
    right = right[left.columns].sort_values(keys).reset_index(drop=True)
    pd.testing.assert_frame_equal(left, right, check_dtype=False, check_exact=False, rtol=1e-9)


def test_score_jobs_match_reference_sql(spark, sf01):
    cases = [
        (plans.score_rank, plans.RANKED_SCORES_SQL, ["run_id", "customer_id"]),
        (plans.threshold_filter, plans.THRESHOLD_FILTER_SQL, ["run_id", "customer_id"]),
        (plans.top_scores, plans.TOP_SCORES_SQL, ["run_id", "rank"]),
        (plans.score_histogram, plans.SCORE_HISTOGRAM_SQL, ["run_id", "bin"]),
        (plans.threshold_counts, plans.THRESHOLD_COUNTS_SQL, ["run_id", "threshold"]),
        (plans.rank_percentile, plans.COMPETITION_RANK_SQL, ["run_id", "customer_id"]),
        (plans.score_ties, plans.SCORE_TIES_SQL, ["run_id"]),
        (plans.run_summary, plans.RUN_SUMMARY_SQL, ["run_id"]),
        (plans.run_history, plans.RUN_HISTORY_SQL, ["version_id"]),
        (plans.quality_gate, plans.QUALITY_GATE_SQL, ["version_id"]),
    ]
    for job, sql, keys in cases:
        got = job(spark, sf01).toPandas()
        want = _duckdb(sf01, sql, ["score_staging", "audience_runs"])
        _same(got, want, keys)


def test_batch_publish_is_idempotent(spark, sf01):
    first = plans.batch_overwrite(spark, sf01).toPandas()
    second = plans.batch_overwrite(spark, sf01).toPandas()
    keys = ["config_id", "batch_date", "customer_id"]
    _same(first, second, keys)
    assert not first.duplicated(keys).any()


def test_a_third_of_a_run_tied_on_one_score_is_ranked_by_id(spark):
    rows = [("r", f"c{i:05d}", 0.5 if i % 3 == 0 else (i % 97) / 97.0) for i in range(6000)]
    df = spark.createDataFrame(rows, "run_id string, customer_id string, similarity_score double")
    ranked = sc.rank_scores(df.repartition(9)).toPandas()
    ordered = ranked.sort_values(["similarity_score", "customer_id"], ascending=[False, True])
    assert list(ordered["rank"]) == list(range(1, 6001))
