"""Baseline and tuning jobs: a WOE-encoded logistic regression and a cross-validated
search of boosted-tree settings."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine import settings as S
from audience_engine.operators import metrics as mt
from audience_engine.operators import model as md
from audience_engine.operators import splits as sp
from audience_engine.operators import woe
from audience_engine.operators.boosting import BoostedTrees
from audience_engine.operators.frame import exclude_cold_starts, feature_roles, training_frame
from audience_engine.operators.preparation import FeaturePreparation, SharedPreparation
from audience_engine.operators.woe_encoding import WoeEncoding, fit_woe_encoding
from audience_engine.plans.common import clean_customer_table, input_fingerprint, raw_customers
from audience_engine.plans.features import FORCED_KEEPS, FORCED_REMOVALS
from audience_engine.plans.training import SEED
from audience_engine.session import dataset_key, job, work_path
from audience_engine.sources.tables import table_path

FOLDS = 5
# Never told to sales staff as a reason.
SENSITIVE = ("Age", "Gender", "Region")


def baseline_path(spark: SparkSession, sf_dir: str) -> str:
    table = input_fingerprint(spark, table_path(sf_dir, S.CUSTOMERS))
    return work_path(spark, "baselines", f"{dataset_key(sf_dir)}-{table}", "woe_logistic")


def saved_baseline(spark: SparkSession, sf_dir: str) -> tuple[WoeEncoding, LogisticRegressionModel]:
    """The baseline that was fitted last on this input; fails when there is none."""
    current = f"{baseline_path(spark, sf_dir)}/current"
    if not md.path_exists(spark, f"{current}/_SUCCESS"):
        raise FileNotFoundError(f"no baseline model saved at {current}")
    path = spark.read.parquet(current).first()["path"]
    return WoeEncoding.load(spark, f"{path}/encoding"), LogisticRegressionModel.load(f"{path}/model")


@job
def woe_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a logistic regression on WOE-encoded kept features; report the test AUC."""
    frame = training_frame(raw_customers(spark, sf_dir))
    roles = feature_roles(frame)
    split = sp.stratified_split(frame, SEED, 0.2).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    sel = woe.select_features(woe.missing_screen(train, roles.features),
                              woe.identical_screen(train, roles.features),
                              woe.iv_table(train, roles), var_rm=FORCED_REMOVALS,
                              var_kp=FORCED_KEEPS)
    kept_set = {r["feature"] for r in sel.filter("kept").select("feature").collect()}
    kept = [f for f in roles.features if f in kept_set]
    base = baseline_path(spark, sf_dir)
    path = f"{base}/{uuid.uuid4().hex}"
    fit_woe_encoding(train, roles, kept).save(spark, f"{path}/encoding")
    encoding = WoeEncoding.load(spark, f"{path}/encoding")
    lr = LogisticRegression(featuresCol="features", labelCol=S.LABEL_COL, maxIter=100)
    model = lr.fit(encoding.encode(train, keep=(S.LABEL_COL,)))
    model.write().save(f"{path}/model")
    # Readers follow this entry, so a new fit never changes a model in use.
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("overwrite").parquet(f"{base}/current")
    scored = model.transform(encoding.encode(test, keep=(S.LABEL_COL,)))
    pred = scored.select(vector_to_array("probability")[1].alias("score"), S.LABEL_COL)
    auc = mt.roc_auc(pred, []).first()["auc"]
    split.unpersist()
    return spark.createDataFrame([(len(kept), auc)], "features bigint, test_auc double")


def reasons(customers: DataFrame, encoding: WoeEncoding, model: LogisticRegressionModel,
            sensitive: Sequence[str] = SENSITIVE, top_n: int = 5) -> DataFrame:
    """The features that raise each customer's score most: coefficient x weight of evidence.

    Sensitive features count in the probability but are never given as a reason.
    """
    scored = model.transform(encoding.encode(customers, keep=(S.MODEL_ID_COL,)))
    values = vector_to_array("features")
    parts = F.array(*[F.struct(F.lit(f).alias("feature"), values[k].alias("woe"), (values[k] * float(c)).alias("contribution"))
                      for k, (f, c) in enumerate(zip(encoding.features, model.coefficients)) if f not in sensitive])
    # Structs sort by their first field, so the largest contribution comes first.
    ranked = F.array_sort(F.transform(F.filter(parts, lambda p: p["contribution"] > 0), lambda p: F.struct(
        (-p["contribution"]).alias("order"), p["feature"].alias("feature"), p["woe"].alias("woe"), p["contribution"].alias("contribution"))))
    return scored.select(S.MODEL_ID_COL, vector_to_array("probability")[1].alias("probability"),
                         F.posexplode(F.slice(ranked, 1, top_n)).alias("place", "reason")) \
        .select(S.MODEL_ID_COL, (F.col("place") + 1).alias("rank"), "reason.feature", "reason.woe", "reason.contribution", "probability")


@job
def score_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Why each scored customer is a good lead, by the explainable baseline."""
    if not md.path_exists(spark, f"{baseline_path(spark, sf_dir)}/current/_SUCCESS"):
        woe_logistic(spark, sf_dir)
    customers = exclude_cold_starts(clean_customer_table(spark, sf_dir)).withColumnRenamed(S.ID_COL, S.MODEL_ID_COL)
    return reasons(customers, *saved_baseline(spark, sf_dir))


def cross_validated(search: Estimator, grid: Sequence[dict], folded: DataFrame, folds: int) -> list[float]:
    """The mean exact AUC of each setting over rows held out by ``fold``. Fits are many short jobs,
    so all folds, and all settings of a fold, run side by side."""
    evaluator = BinaryClassificationEvaluator(labelCol=S.LABEL_COL, metricName="areaUnderROC", numBins=0)
    held_out = [folded.filter(F.col("fold") == k).drop("fold") for k in range(folds)]

    def measure(task: tuple) -> tuple[int, float]:
        fits, rows = task
        setting, model = next(fits)
        return setting, evaluator.evaluate(model.transform(rows))

    with ThreadPoolExecutor(max_workers=folds) as preparing, ThreadPoolExecutor(max_workers=2 * folds) as fitting:
        prepared = preparing.map(lambda k: search.fitMultiple(folded.filter(F.col("fold") != k).drop("fold"), grid), range(folds))
        found = [fitting.submit(measure, (fits, rows)) for fits, rows in zip(prepared, held_out) for _ in grid]
        sums = [0.0] * len(grid)
        for setting, auc in (f.result() for f in found):
            sums[setting] += auc
    return [total / folds for total in sums]


@job
def cv_tuning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stratified 5-fold search over tree depth and learning rate, by exact AUC.

    Folds come from each row's hash position within its class, so every fold
    keeps the class shares and the assignment is repeatable.  Cleaning, feature
    selection and encoding are learned anew from each fold's training rows.  All folds
    are fitted at once, and the best setting is refitted on all training rows.
    """
    frame = training_frame(raw_customers(spark, sf_dir))
    roles = feature_roles(frame)
    train = sp.stratified_split(frame, SEED, 0.2).filter(F.col("split") == "train").drop("split")
    numbered = sp.numbered(train, SEED + 7)
    folded = numbered.withColumn("fold", ((F.col("_pos") - 1) % FOLDS).cast("int")).drop("_pos") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    preparation = FeaturePreparation(numeric=list(roles.numeric), categorical=list(roles.categorical),
                                     removed=list(FORCED_REMOVALS), forced=list(FORCED_KEEPS))
    est = BoostedTrees(maxIter=30)
    grid = (ParamGridBuilder().addGrid(est.maxDepth, [3, 5])
            .addGrid(est.stepSize, [0.05, 0.1]).build())
    search = SharedPreparation(stages=[preparation, est])
    means = cross_validated(search, grid, folded, FOLDS)
    best = max(range(len(grid)), key=means.__getitem__)
    rows = [(int(p[est.maxDepth]), float(p[est.stepSize]), 30, m, i == best)
            for i, (p, m) in enumerate(zip(grid, means))]
    path = work_path(spark, "baselines", dataset_key(sf_dir), "cv_best")
    search.fit(folded.drop("fold"), grid[best]).write().overwrite().save(path)
    folded.unpersist()
    return spark.createDataFrame(
        rows, "max_depth int, step_size double, max_iter int, mean_auc double, best boolean")
