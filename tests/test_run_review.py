"""Deposits after a scoring run, drift between runs and crosstabs, on small rows made up for the tests."""

import datetime as dt
import math

import pytest

from audience_engine.operators import run_review as rr
from audience_engine.operators.profile import crosstab_of_values


def day(n: float) -> dt.datetime:
    return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


SCORES = "run_id string, config_id long, customer_id string, similarity_score double, scored_at timestamp"


def test_only_deposits_in_the_days_after_scoring_count(spark):
    scores = spark.createDataFrame(
        [("r", 1, f"c{k}", 1 - k / 10, day(10)) for k in range(6)] + [("late", 1, "c0", 0.5, day(160))], SCORES)
    deposits = spark.createDataFrame(
        [("c0", day(9)), ("c0", day(10)),               # before and at scoring
         ("c1", day(40)), ("c1", day(39)),              # exactly 30 days later still counts
         ("c2", day(40.01)), ("c2", day(5)),            # too late and too early
         ("c5", day(10.01)), ("unknown", day(11))], "client_id string, event_ts timestamp")
    rows = {r["group"]: r for r in rr.conversion_report(scores, deposits, dt.date(2026, 6, 1)).collect()}
    assert {r["run_id"] for r in rows.values()} == {"r"}
    assert (rows["top20"]["customers"], rows["top20"]["converted"]) == (2, 1)
    assert (rows["rest"]["customers"], rows["rest"]["converted"]) == (4, 1)
    assert rows["top20"]["lift"] == pytest.approx(0.5 / (2 / 6))


def test_drift_compares_a_run_with_the_one_before(spark):
    tenths = [k / 10 for k in range(11)]
    rows = [("b", 1, f"c{k}", s, day(2)) for k, s in enumerate(tenths)]
    rows += [("a", 1, f"d{k}", s, day(1)) for k, s in enumerate(tenths)]
    rows += [("c", 1, f"c{k}", 0.95, day(3)) for k in range(4)] + [("other", 2, "c1", 0.5, day(1))]
    found = {r["run_id"]: r for r in rr.score_drift(spark.createDataFrame(rows, SCORES)).collect()}
    assert {k: r["previous_run_id"] for k, r in found.items()} == {"b": "a", "c": "b"}
    assert found["b"]["psi"] == pytest.approx(0) and not found["b"]["alert"]
    # The lowest of ten bins holds two of eleven scores, each other bin one.
    shares = [2 / 11] + [1 / 11] * 9
    now = [0] * 9 + [1]
    psi = sum((a - e) * math.log((a + 1e-10) / (e + 1e-10)) for e, a in zip(shares, now))
    assert found["c"]["psi"] == pytest.approx(psi) and found["c"]["alert"]
    assert (found["c"]["previous_customers"], found["c"]["customers"]) == (11, 4)


def test_crosstab_has_a_row_where_level_and_value_never_meet(spark):
    rows = spark.createDataFrame([("x", "p"), ("x", "q"), ("x", None), (None, "r")], "kind string, segment string")
    found = {(r["category"], r["target_value"]): (r["total_samples"], r["target_count"], r["target_rate_pct"])
             for r in crosstab_of_values(rows, "segment").collect()}
    assert found == {("x", "p"): (2, 1, 50.0), ("x", "q"): (2, 1, 50.0), ("x", "r"): (2, 0, 0.0),
                     ("Missing(NaN)", "p"): (1, 0, 0.0), ("Missing(NaN)", "q"): (1, 0, 0.0),
                     ("Missing(NaN)", "r"): (1, 1, 100.0)}
