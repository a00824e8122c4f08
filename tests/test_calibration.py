"""Calibrated scores against the min-max statement of isotonic regression."""

import random

import pytest
from pyspark.sql import functions as F

from audience_engine.operators import calibration as ca
from audience_engine.plans import scores as jobs

SCORES = "run_id string, customer_id string, similarity_score double"


def rate(labelled: list[tuple[float, int]], score: float) -> float:
    """The largest, over starts up to the score, of the smallest mean label up to any later end."""
    known = sorted({s for s, _ in labelled})
    at = max([s for s in known if s <= score], default=known[0])

    def mean(a, b):
        labels = [y for s, y in labelled if a <= s <= b]
        return sum(labels) / len(labels)

    return max(min(mean(a, b) for b in known if b >= at) for a in known if a <= at)


@pytest.fixture(scope="module")
def runs():
    rng = random.Random(5)
    rows = []
    for run, digits, skill in (("rising", 2, 0.9), ("coarse", 1, 0.5), ("useless", 2, 0.0), ("falling", 2, -0.8)):
        for k in range(120):
            score = round(rng.random(), digits)
            label = None if rng.random() < 0.3 else int(rng.random() < 0.5 + skill * (score - 0.5))
            rows.append((run, f"c{k}", score, label))
    rows += [("low", "c1", 0.1, None), ("low", "c2", 0.5, 1), ("low", "c3", 0.9, 0), ("unknown", "c1", 0.4, None)]
    return rows


@pytest.mark.parametrize("steps_in_chunk", [256, 2])
def test_rates_equal_the_statement(spark, runs, monkeypatch, steps_in_chunk):
    monkeypatch.setattr(ca, "STEPS_IN_CHUNK", steps_in_chunk)
    frame = spark.createDataFrame(runs, f"{SCORES}, label int")
    found = ca.calibrate(frame.drop("label"), frame.filter("label is not null")).collect()
    assert len(found) == len(runs)
    for r in found:
        labelled = [(s, y) for run, _, s, y in runs if run == r.run_id and y is not None]
        if labelled:
            assert r.calibrated_score == pytest.approx(rate(labelled, r.similarity_score), abs=1e-12)
        else:
            assert r.calibrated_score is None


def test_only_the_order_of_scores_matters(spark, runs):
    frame = spark.createDataFrame(runs, f"{SCORES}, label int")
    squared = frame.withColumn("similarity_score", F.pow("similarity_score", F.lit(2.0)))
    a, b = ({(r.run_id, r.customer_id): r.calibrated_score for r in
             ca.calibrate(f.drop("label"), f.filter("label is not null")).collect()} for f in (frame, squared))
    assert a == b


def test_job_keeps_every_customer_and_the_mean_label(spark, sf001):
    found = jobs.calibrated_scores(spark, sf001).cache()
    assert found.count() == jobs.dedup_scores(spark, sf001).count()
    known = jobs.labelled_scores(spark, sf001).select("run_id", "customer_id", "label").join(found, ["run_id", "customer_id"])
    for r in known.groupBy("run_id").agg(F.avg("calibrated_score").alias("rate"), F.avg("label").alias("label")).collect():
        assert r.rate == pytest.approx(r.label)
