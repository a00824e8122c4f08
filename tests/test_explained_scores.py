"""Event features, reasons behind scores and measures by split, on small rows made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from audience_engine.operators import events as ev
from audience_engine.operators.frame import Roles
from audience_engine.operators.woe_encoding import fit_woe_encoding
from audience_engine.plans import baselines, training


def test_event_types_rank_by_what_they_tell(spark):
    customers = spark.createDataFrame([(f"c{k}", k % 2) for k in range(40)] + [("c98", None)], "ClientID string, label long")
    # Subscribers paid in more; everybody logged in on the same day.
    rows = [(f"c{k}", "deposit", 3, 1 + k % 2, 100.0 + 50 * (k % 2), 100.0) for k in range(40)]
    rows += [(f"c{k}", "app login", 5, 2, None, None) for k in range(40)] + [("stranger", "transfer", 1, 1, 5.0, 5.0)]
    measures = spark.createDataFrame(rows, "client_id string, event_type string, recency_days int, frequency long, "
                                           "amount_sum double, amount_mean double")
    features = ev.event_features(customers, "ClientID", measures)
    found = {r.ClientID: r for r in features.collect()}
    assert len(found) == 41
    assert (found["c1"].deposit_frequency, found["c1"].deposit_amount_sum, found["c1"].app_login_recency_days) == (2, 150.0, 5)
    assert (found["c98"].deposit_frequency, found["c98"].deposit_recency_days) == (0, None)

    ranked = ev.event_importance(features).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4, 5, 6]
    assert [r.event_type for r in ranked] == ["deposit", "app login", "billing", "card purchase", "transfer", "withdrawal"]
    apart = 2 * math.log((1 + 1e-10) / 1e-10)      # two bins, each with one label only
    assert ranked[0].amount_iv == ranked[0].importance == pytest.approx(apart)
    assert ranked[0].recency_iv == 0 and all(r.importance == 0 for r in ranked[1:])


def test_reasons_are_the_largest_contributions_but_never_sensitive_ones(spark):
    rows = [(f"c{k}", ("north", "south")[k % 2], ("a", "b", None)[k % 3], ("x", "y")[k % 5 == 0], int(k % 2 == 0 or k % 3 == 0 and k % 5 > 0))
            for k in range(90)]
    frame = spark.createDataFrame(rows, "client_id string, Region string, kind string, plan string, label long")
    names = ["Region", "kind", "plan"]
    encoding = fit_woe_encoding(frame, Roles((), tuple(names)), names)
    encoded = encoding.encode(frame, keep=("client_id", "label"))
    model = LogisticRegression(regParam=0.1).fit(encoded)
    found = {}
    for r in baselines.reasons(frame.drop("label"), encoding, model, sensitive=("Region",), top_n=2).collect():
        found.setdefault(r.client_id, {})[r["rank"]] = r
    for r in model.transform(encoded).collect():
        parts = {f: c * w for f, c, w in zip(names, model.coefficients, r.features)}
        wanted = sorted((-v, f) for f, v in parts.items() if v > 0 and f != "Region")[:2]
        own = found.get(r.client_id, {})
        assert [own[k].feature for k in sorted(own)] == [f for _, f in wanted]
        assert all(own[k].contribution == pytest.approx(-v) for k, (v, _) in enumerate(wanted, 1))
        assert all(x.probability == pytest.approx(r.probability[1]) for x in own.values())


def test_reasons_need_a_saved_baseline(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(baselines, "baseline_path", lambda *_: str(tmp_path / "none"))
    with pytest.raises(FileNotFoundError):
        baselines.saved_baseline(spark, sf001)


def test_measures_of_each_split(spark):
    day = dt.date(2026, 1, 31)
    rows = [("train", f"c{k}", day, int(k >= 5), k / 10) for k in range(10)]
    rows += [("test", f"c{k}", day, k % 2, 0.5) for k in range(10)] + [("oot", "c1", day, 1, 0.9)]
    pred = spark.createDataFrame(rows, "split string, client_id string, snapshot_date date, label long, probability double")
    found = {r[0]: r[1:] for r in training.split_metrics(pred)}
    assert found["train"] == (10, 5, 1.0, pytest.approx(1.0), 1.0, 2.0, 0.0)
    # All scores tie, so the best fifth are the first two ids: one subscriber of two.
    assert found["test"] == (10, 5, 0.5, pytest.approx(0.5), 0.0, 1.0, 1.0)
    assert found["oot"] == (1, 1, None, pytest.approx(1.0), None, 1.0, None)


def test_latest_snapshot_is_out_of_time(spark, sf001):
    found = training.split_oot(spark, sf001)
    assert found.filter((F.col("split") == "oot") != F.coalesce(F.col("snapshot_date") >= "2026-06-30", F.lit(False))).count() == 0
