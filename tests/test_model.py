"""End-to-end model checks on the smallest tables: train, save, reload, score."""

import threading
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from audience_engine.operators.boosting import Boosting, fit_boosted_trees
from audience_engine.operators.frame import LeakageError
from audience_engine.operators.model import Encoding, check_features, collect_levels
from audience_engine.plans import training


@pytest.fixture(scope="module")
def model(spark, sf001):
    return training.ensure_model(spark, sf001)


def test_training_reports_split_sizes_and_a_useful_auc(model):
    info = model.info
    assert info["train_rows"] + info["test_rows"] > 0
    assert info["auc"] > 0.5
    assert "ResponsePropensity" not in model.features


def test_reloaded_model_scores_identically_and_rows_do_not_affect_each_other(spark, sf001, model):
    clean = training.clean_customer_table(spark, sf001)
    again = training.saved_model(spark, sf001)
    a = {r.ClientID: r.probability for r in model.predict(clean, keep=("ClientID",)).collect()}
    b = {r.ClientID: r.probability for r in again.predict(clean, keep=("ClientID",)).collect()}
    assert a == b
    some = clean.orderBy("ClientID").limit(7)
    c = {r.ClientID: r.probability for r in again.predict(some, keep=("ClientID",)).collect()}
    assert all(abs(c[k] - a[k]) < 1e-12 for k in c)


def test_scores_are_ranked_without_cold_starts(spark, sf001, model):
    ranked = training.score_candidates(spark, sf001).toPandas()
    assert sorted(ranked["rank"]) == list(range(1, len(ranked) + 1))
    assert ranked["similarity_score"].between(0, 1).all()


def test_a_fit_with_a_denylisted_feature_fails():
    with pytest.raises(LeakageError):
        check_features(["Age", "ResponsePropensity"])
    with pytest.raises(LeakageError):
        check_features(["Age", "HasMortgage"], extra_denylist=["HasMortgage"])


def test_many_levels_are_encoded(spark):
    rows = spark.range(100_000).selectExpr("cast(id as double) as n", "concat('v', id) as level")
    levels = collect_levels(rows, ["level"])
    encoding = Encoding(["n"], ["level"], levels)
    extra = rows.filter("n in (7, 99999)").unionByName(
        spark.createDataFrame([(1.0, None), (2.0, "unseen")], "n double, level string"))
    found = {r["n"]: r["v"].toArray() for r in encoding.transform(extra, ["n"]).withColumnRenamed("features", "v").collect()}
    for n in (7.0, 99999.0):
        assert len(found[n]) == 100_001 and found[n][0] == n
        assert list(found[n][1:].nonzero()[0]) == [levels["level"].index(f"v{int(n)}")]
    assert not found[1.0][1:].any() and not found[2.0][1:].any()


@pytest.mark.parametrize("name, variants", [("train_gbt", ["weighted"]), ("early_stopping", ["main"]),
                                            ("leakage_ablation", ["with_suspects", "main"])])
def test_training_reports_fit_even_if_a_saved_model_exists(spark, monkeypatch, name, variants):
    fitted = []

    def fit(spark, sf_dir, variant="main"):
        fitted.append(variant)
        return SimpleNamespace(rounds=2, info={"auc": 0.7, "best_round": 1, "curve": [0.2, 0.1]},
                               encoding=SimpleNamespace(names=["a"]))

    monkeypatch.setattr(training, "fit_and_save", fit)
    monkeypatch.setattr(training, "ensure_model", lambda *_: pytest.fail("a saved model was reused"))
    getattr(training, name)(spark, "unused").collect()
    assert fitted == variants


def test_boosting_stops_after_the_best_auc_and_repeats_itself(spark):
    """Invented rows: one feature decides, one hints, one is noise."""
    rows = spark.range(3000).selectExpr("id", "pmod(xxhash64(id), 100) / 100.0 as a", "pmod(xxhash64(id, 2), 5) as b",
                                        "pmod(xxhash64(id, 3), 100) as noise") \
        .withColumn("label", F.expr("cast(a + b / 10 + pmod(xxhash64(id, 4), 60) / 100.0 > 1.0 as int)"))
    vectors = Encoding(["a", "b", "noise"], [], {}).transform(rows, ["label", "id"])
    settings = Boosting(max_rounds=40, patience=3, step=0.3, max_depth=2)
    model, scores, best = fit_boosted_trees(vectors, "label", F.expr("id % 4 = 0"), settings=settings)
    assert scores[best - 1] == max(scores) > 0.8 and len(scores) == min(40, best + 3)
    assert model.getNumTrees == best + 1          # the first is the mean
    again, _, _ = fit_boosted_trees(vectors.repartition(1), "label", F.expr("id % 4 = 0"), settings=settings)
    p = [[r.probability[1] for r in m.transform(vectors).orderBy("id").collect()] for m in (model, again)]
    assert max(abs(x - y) for x, y in zip(*p)) < 1e-9
    assert abs(sum(p[0]) / 3000 - rows.agg(F.avg("label")).first()[0]) < 0.02


def test_each_level_of_a_tree_is_one_job(spark):
    """Invented rows, as above."""
    rows = spark.range(2000).selectExpr("pmod(xxhash64(id), 100) / 100.0 as a", "pmod(xxhash64(id, 2), 50) as b", "id",
                                        "cast(pmod(xxhash64(id), 100) + pmod(xxhash64(id, 4), 60) > 80 as int) as label")
    vectors = Encoding(["a", "b"], [], {}).transform(rows, ["label", "id"]).coalesce(1)
    context, jobs = spark.sparkContext, []
    for rounds in (1, 5):
        context.setJobGroup(f"fit of {rounds} rounds", "")
        fit_boosted_trees(vectors, "label", F.expr("id % 4 = 0"), settings=Boosting(max_rounds=rounds, max_depth=2))
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"fit of {rounds} rounds")))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] - jobs[0] <= 4 * 2


def test_training_writes_its_reports(spark, sf001, model):
    path = f"{training.model_path(spark, sf001, 'main')}/reports"
    ranking = spark.read.parquet(f"{path}/iv_ranking").collect()
    assert {r.feature for r in ranking if r.kept} == set(model.features)
    assert abs(spark.read.parquet(f"{path}/importances").agg(F.sum("importance")).first()[0] - 1) < 1e-9
    assert {r.metric: r.value for r in spark.read.parquet(f"{path}/metrics").collect()}["auc"] == model.info["auc"]


def test_both_variants_of_the_ablation_are_fitted_at_once(spark, monkeypatch):
    together = threading.Barrier(2, timeout=20)

    def fit(spark, sf_dir, variant="main"):
        together.wait()
        return SimpleNamespace(info={"auc": 0.9 if variant == "with_suspects" else 0.7}, encoding=SimpleNamespace(names=["a"]))

    monkeypatch.setattr(training, "fit_and_save", fit)
    assert {r.variant: r.test_auc for r in training.leakage_ablation(spark, "unused").collect()} \
        == {"with_suspects": 0.9, "without_suspects": 0.7}
