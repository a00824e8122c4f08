"""Every data job runs on the small tables with nulls, repeated rows and repeated keys."""

import pytest

from audience_engine.plans import (audiences, candidates, events, features, profiling, scores,
                                   seeds)

JOBS = [
    features.cap_outliers, features.clean_report, features.var_filter, features.bin_quantile,
    features.woe_numeric, features.woe_categorical, features.iv_ranking, features.psi_drift,
    features.category_contract, features.align_features, profiling.profile_numeric,
    profiling.target_crosstab, scores.score_rank, scores.roc_auc, scores.lift_at_k,
    scores.score_agreement, scores.audience_compare, seeds.rule_filter, seeds.seed_ratio,
    seeds.pool_negatives, candidates.candidate_pool, events.event_rfm,
    events.active_clients_approx, audiences.group_fairness, audiences.universe_shift,
    audiences.ingest_customer_snapshot,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_runs_on_odd_rows(spark, odd, job):
    job(spark, odd).collect()


def test_clean_table_has_one_row_per_customer(spark, odd):
    clean = audiences.ingest_customer_snapshot(spark, odd)
    assert clean.count() == clean.select("ClientID").distinct().count()
    texts = [f.name for f in clean.schema.fields if f.dataType.simpleString() == "string"]
    for name in texts:
        bad = clean.filter(f"`{name}` rlike '^\\\\s|\\\\s$' or `{name}` in ('NA','N/A','NULL','None','nan','')")
        assert bad.count() == 0, name
