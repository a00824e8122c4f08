"""Drift by segment, audience insights and the dry run of a batch, on rows made up for the tests."""

import json
import math
import random

import pytest

from audience_engine.operators import drift
from audience_engine.operators.frame import Roles
from audience_engine.operators.insights import distinguishing_features
from audience_engine.operators.rules import load_configs
from audience_engine.operators.seeds import usable_features
from audience_engine.plans import audiences, features

ROLES = Roles(("age", "new"), ("town",))
CONFIGS = ("config_id long, config_name string, pos_rules string, neg_rules string, neg_ratio decimal(3,2), "
           "max_seeds long, is_active boolean")


def psi(before: list, now: list) -> float:
    shares = [[side.count(b) / len(side) for b in set(before) | set(now)] for side in (before, now)]
    return sum((a - e) * math.log((a + 1e-10) / (e + 1e-10)) for e, a in zip(*shares))


def test_drift_within_groups_uses_the_bins_of_the_whole_baseline(spark):
    rng = random.Random(1)
    rows = [(rng.choice([True, False]), rng.choice(["a", "b", None]), float(rng.randrange(2)) if k % 7 else None, None,
             rng.choice(["", "north", "south", None])) for k in range(300)]
    rows = [(*row[:3], None if row[0] else 1.0, row[4]) for row in rows] + [(False, "only now", 1.0, 2.0, "west")]
    frame = spark.createDataFrame(rows, "base boolean, kind string, age double, new double, town string")
    found = {(r.kind, r.feature): r for r in drift.drift_by_group(frame, ROLES, "base", "kind").collect()}
    assert set(found) == {(kind, f) for kind in ("a", "b", None, "only now") for f in ROLES.features}
    # Two ages make two edges and so one bin; a feature that the baseline lacks has one bin too.
    seen = {"age": lambda r: r[2] is not None, "new": lambda r: r[3] is not None, "town": lambda r: r[4]}
    for (kind, feature), r in found.items():
        own = [[seen[feature](x) for x in rows if x[0] is side and x[1] == kind] for side in (True, False)]
        assert (r.baseline_rows, r.current_rows) == (len(own[0]), len(own[1]))
        assert r.psi == (pytest.approx(psi(*own)) if all(own) else None)
        assert r.overall_psi == pytest.approx(psi(*[[seen[feature](x) for x in rows if x[0] is side] for side in (True, False)]))


def test_overall_drift_by_segment_is_the_common_one(spark, sf001):
    whole = {r.feature: r.psi for r in features.psi_drift(spark, sf001).collect()}
    rows = features.feature_drift_by_segment(spark, sf001).collect()
    assert {r.feature for r in rows} == set(whole) - {"CustomerSegment"}
    assert all(r.overall_psi == pytest.approx(whole[r.feature]) for r in rows)


def config(spark, schema, pos, neg):
    rules = [json.dumps({"conditions": [dict(zip(("column", "op", "value"), rule))]}) for rule in (pos, neg)]
    return load_configs(spark.createDataFrame([(7, "x", *rules, None, None, True)], CONFIGS), schema)[0]


def test_insights_rank_what_sets_an_audience_apart(spark):
    rows = [(f"c{k}", "yes" if k < 20 else "no", 30 + k % 2, "north" if k % 4 else "south", float(k)) for k in range(40)]
    customers = spark.createDataFrame(rows, "ClientID string, Member string, Age long, Region string, NetWorth double")
    configs = config(spark, customers.schema, ("member", "=", "yes"), ("Member", "=", "no"))
    chosen = [("r", 7, f"c{k}") for k in range(20, 40)] + [("r", 7, "unknown"), ("none", 7, "unknown"), ("other", 8, "c1")]
    audience = spark.createDataFrame(chosen, "run_id string, config_id long, ClientID string")
    found = distinguishing_features(customers, configs, audience, top_n=2).orderBy("rank").collect()
    assert [(r.run_id, r.rank, r.feature) for r in found] == [("r", 1, "NetWorth"), ("r", 2, "Age")]
    tenths = [min(9, max(0, math.ceil(k / 1.9) - 1)) for k in range(20)]
    assert found[0].psi == pytest.approx(psi(tenths, [9] * 20))
    assert (found[0].seed_mean, found[0].audience_mean) == (9.5, 29.5)
    assert found[1].psi == pytest.approx(0)


def test_usable_features_leave_out_rule_columns_and_denylisted_ones(spark):
    columns = ["ClientID", "Member", "Age", "ResponsePropensity", "Region", "TermDepositSubscribed", "snapshot_date"]
    schema = spark.createDataFrame([], ", ".join(f"{c} string" for c in columns)).schema
    one = config(spark, schema, ("member", "=", "yes"), ("Member", "=", "no"))[0]
    assert usable_features(columns, one) == (["Age", "Region"], [])
    assert usable_features(columns, one, []) == (["Age", "Region"], [])
    assert usable_features(columns, one, ["REGION", "member"]) == (["Region"], [])
    assert usable_features(columns, one, ["Age", "Height"]) == (None, ["Height"])


def test_dry_run_reports_every_active_config(spark, odd):
    found = audiences.seed_dry_run(spark, odd).collect()
    active = {r.config_id for r in audiences.tables.seed_configs(spark, odd).filter("is_active").collect()}
    assert {r.config_id for r in found} == active
    assert all((r.fail_reason is None) == (r.status == "ready") for r in found)
    assert all(r.pos_count + r.neg_count >= 100 and r.features for r in found if r.status == "ready")
