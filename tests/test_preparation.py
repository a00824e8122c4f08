"""WOE encoding by join, and preparation that is learned anew in every fold."""

import math
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from audience_engine.operators import model as md
from audience_engine.operators.boosting import BoostedTrees
from audience_engine.operators.frame import Roles
from audience_engine.operators.preparation import FeaturePreparation, PreparedFeatures, SharedPreparation
from audience_engine.operators.woe_encoding import WoeEncoding, fit_woe_encoding
from audience_engine.plans.baselines import cross_validated

ROLES = Roles(("age",), ("town",))


@pytest.fixture(scope="module")
def people(spark):
    rng = random.Random(3)
    rows = []
    for n in range(600):
        town, age = rng.choice(["", "north", "south", None]), rng.choice([20.0, 30.0, 40.0, float("nan"), None])
        chance = 0.2 + 0.4 * (town == "north") + 0.3 * (age == 40.0)
        rows.append((n, age, town, int(rng.random() < chance), n % 3))
    return rows, spark.createDataFrame(rows, "client_id long, age double, town string, label long, fold int")


def test_woe_of_levels_and_bins_reaches_each_row(spark, people, tmp_path):
    rows, frame = people
    fit_woe_encoding(frame, ROLES, ["age", "town"]).save(spark, str(tmp_path))
    encoding = WoeEncoding.load(spark, str(tmp_path))
    new = [(1000, 30.0, "west", 0, 0), (1001, None, None, 0, 0), (1001, None, None, 0, 0)]
    encoded = encoding.encode(frame.unionByName(spark.createDataFrame(new, frame.schema)), keep=("client_id",)).collect()
    assert sorted(r.client_id for r in encoded) == sorted(r[0] for r in rows + new)

    def woe(column, value):
        known = [r for r in rows if r[column] is not None and r[column] == r[column]]
        same = [r for r in known if r[column] == value]
        if not same:
            return 0.0
        shares = [sum(r[3] == label for r in same) / sum(r[3] == label for r in known) for label in (1, 0)]
        return math.log((shares[0] + 1e-10) / (shares[1] + 1e-10))

    values = {r[0]: r for r in rows + new}
    for r in encoded:
        # The middle ages share the bin (20, 30], as quantile edges are the three ages themselves.
        age, town = values[r.client_id][1:3]
        assert r.features[1] == pytest.approx(woe(2, town), abs=1e-6)
        if age == 40.0:
            assert r.features[0] == pytest.approx(woe(1, age), abs=1e-6)
        if age is None or age != age:
            assert r.features[0] == 0


def test_each_fold_learns_from_its_own_rows(spark, people, tmp_path, monkeypatch):
    _, frame = people
    # This level stands in fold 0 only, so a fit that leaves the fold out mustn't know it.
    frame = frame.withColumn("town", F.when((F.col("fold") == 0) & (F.col("client_id") % 2 == 0), "island").otherwise(F.col("town")))
    fitted, fit = [], FeaturePreparation._fit
    monkeypatch.setattr(FeaturePreparation, "_fit", lambda self, rows: fitted.append(fit(self, rows)) or fitted[-1])
    trees = md.gbt(None, maxIter=2)
    search = CrossValidator(
        estimator=SharedPreparation(stages=[FeaturePreparation(numeric=["age"], categorical=["town"], forced=["age", "town"]), trees]),
        estimatorParamMaps=ParamGridBuilder().addGrid(trees.maxDepth, [1, 2]).build(),
        evaluator=BinaryClassificationEvaluator(labelCol="label"), foldCol="fold", numFolds=3, parallelism=2)
    best = search.fit(frame).bestModel
    assert ["island" in stage.getOrDefault("state") for stage in fitted] == [False, True, True, True]

    best.write().save(str(tmp_path / "best"))
    again = PipelineModel.load(str(tmp_path / "best"))
    assert isinstance(again.stages[0], PreparedFeatures)
    scores = [{r.client_id: r.probability for r in m.transform(frame).collect()} for m in (best, again)]
    assert scores[0] == scores[1]


def test_settings_are_compared_over_all_folds(people):
    _, frame = people
    trees = BoostedTrees(maxIter=3)
    search = SharedPreparation(stages=[FeaturePreparation(numeric=["age"], categorical=["town"], forced=["age", "town"]), trees])
    grid = ParamGridBuilder().addGrid(trees.maxDepth, [1, 3]).build()
    means = cross_validated(search, grid, frame, 3)
    assert len(means) == 2 and all(0.55 < auc < 1 for auc in means)
    assert search.fit(frame.drop("fold"), grid[1]).stages[-1].getNumTrees == 4      # the first is the mean
