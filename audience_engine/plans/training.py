"""Training, evaluation and scoring jobs of the audience model.

``train_model`` is the whole fit: split first, then fit cleaning and feature
selection on training rows only, encode, fit boosted trees with early
stopping on an inner split, and evaluate on the untouched test rows.  The
fitted model is saved under the shared work folder and reused by every job
that scores or evaluates. Jobs that report on training fit each time.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine import settings as S
from audience_engine.functions.columns import round_half_even
from audience_engine.operators import metrics as mt
from audience_engine.operators import model as md
from audience_engine.operators import ordering
from audience_engine.operators import splits as sp
from audience_engine.operators.boosting import Boosting, fit_boosted_trees, fit_tasks
from audience_engine.operators.frame import (Roles, exclude_cold_starts, feature_roles,
                                             model_frame, training_frame)
from audience_engine.operators.preparation import Preparation, prepare
from audience_engine.plans.common import (LATEST_SNAPSHOT, clean_customer_table,
                                          input_fingerprint, raw_customers)
from audience_engine.plans.features import FORCED_KEEPS, FORCED_REMOVALS
from audience_engine.session import dataset_key, job, work_path, written
from audience_engine.sources.sinks import write_tables
from audience_engine.sources.tables import table_path

# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to check the jobs.
CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT TermDepositSubscribed AS label, count(*) AS n FROM customer_profiles
           WHERE TermDepositSubscribed IS NOT NULL GROUP BY 1)
SELECT label, CAST(n AS BIGINT) AS rows,
       CASE WHEN n = (SELECT max(n) FROM c) THEN 1.0
            ELSE CAST((SELECT max(n) FROM c) AS DOUBLE) / n END AS weight
FROM c
"""

# Bumped whenever training changes, so a model saved by older code is never reused.
MODEL_TAG = "gbt-v9"
SEED = 42
# The audience model takes steps of 0.1, which needs half the rounds of 0.05.
AUDIENCE_BOOSTING = Boosting(step=0.1, seed=SEED)
SLOW_BOOSTING = Boosting(step=0.05, seed=SEED)


@dataclass
class TrainSettings:
    seed: int = SEED
    test_size: float = 0.2
    var_rm: Sequence[str] = FORCED_REMOVALS
    var_kp: Sequence[str] = FORCED_KEEPS
    extra_denylist: Sequence[str] = ()
    allow: Sequence[str] = ()
    class_weighted: bool = False
    boosting: Boosting = AUDIENCE_BOOSTING


def test_metrics(pred: DataFrame) -> dict:
    """AUC, average precision, KS and accuracy at score > 0.5 of (score, label) rows.

    The predictions are materialised once, so the model is applied a single time.
    """
    pred = pred.persist(StorageLevel.MEMORY_AND_DISK)
    summary = mt.curve_summary(pred, []).first()
    cm = mt.confusion(pred, []).first()
    pred.unpersist()
    total = cm["tn"] + cm["fp"] + cm["fn"] + cm["tp"]
    return {"auc": summary["auc"], "average_precision": summary["ap"], "ks": summary["ks"],
            "accuracy": (cm["tn"] + cm["tp"]) / total if total else 0.0,
            "tn": cm["tn"], "fp": cm["fp"], "fn": cm["fn"], "tp": cm["tp"], "rows": total}


def grow_trees(rows: DataFrame, found: Preparation, validation: Column, size: int, boosting: Boosting,
               weights: dict | None = None) -> md.AudienceModel:
    """Encode the rows as learned and fit trees until their AUC on the ``validation`` rows stops rising."""
    staged = md.AudienceModel(found.cleaning, found.encoding, found.kept, None, 0)
    vec = staged.features_frame(rows, keep=(S.LABEL_COL, "split")) \
        .repartition(fit_tasks(rows.sparkSession, size), F.xxhash64(F.col("features").cast("string")))
    weight = F.lit(1.0)
    for value, w in (weights or {}).items():
        weight = F.when(F.col(S.LABEL_COL) == value, F.lit(float(w))).otherwise(weight)
    trees, curve, best = fit_boosted_trees(vec, S.LABEL_COL, validation, weight, boosting)
    return md.AudienceModel(found.cleaning, found.encoding, found.kept, trees, best, {"curve": curve})


def train_model(frame: DataFrame, roles: Roles, settings: TrainSettings = TrainSettings()
                ) -> md.AudienceModel:
    """Fit the audience model on a labelled model frame; returns it with its metrics.

    Columns let through on purpose (``settings.allow``) are left out of the row
    hash, so a variant with them splits the same rows as one without.
    """
    hashed = [c for c in frame.columns if c not in set(settings.allow)]
    split = sp.stratified_split(frame, settings.seed, settings.test_size, hash_columns=hashed) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = split.filter(F.col("split") == "train").drop("split")
        test = split.filter(F.col("split") == "test").drop("split")
        found = prepare(train, roles, settings.var_rm, settings.var_kp, settings.extra_denylist, settings.allow)
        inner = sp.stratified_split(train, settings.seed + 1, 0.2, hash_columns=hashed)
        weights = sp.class_weights(train) if settings.class_weighted else {}
        model = grow_trees(inner, found, F.col("split") == "test", split.count(), settings.boosting, weights)
        pred = model.predict(test, keep=(S.LABEL_COL,)).withColumnRenamed("probability", "score")
        metrics = test_metrics(pred)
        counts = split.groupBy("split").count().collect()
        n = {r["split"]: r["count"] for r in counts}
        model.info = {"train_rows": n.get("train", 0), "test_rows": n.get("test", 0),
                      "features_kept": len(found.kept), "encoded": len(found.encoding.names),
                      "curve": model.info["curve"], "best_round": model.rounds,
                      "weights": {str(k): v for k, v in weights.items()}, "screened": found.screened,
                      **metrics}
        return model
    finally:
        split.unpersist()


def model_path(spark: SparkSession, sf_dir: str, variant: str) -> str:
    """Where the model of this input is saved; a changed customer table is another input."""
    table = input_fingerprint(spark, table_path(sf_dir, S.CUSTOMERS))
    return work_path(spark, "models", MODEL_TAG, f"{dataset_key(sf_dir)}-{table}", variant)


def ensure_model(spark: SparkSession, sf_dir: str, variant: str = "main") -> md.AudienceModel:
    """Load the saved model of this input, fitting and saving it first when absent."""
    path = model_path(spark, sf_dir, variant)
    if md.path_exists(spark, f"{path}/meta/_SUCCESS"):
        return md.AudienceModel.load(spark, path)
    return fit_and_save(spark, sf_dir, variant)


def fit_and_save(spark: SparkSession, sf_dir: str, variant: str = "main") -> md.AudienceModel:
    """Fit the model variant on this input and save it, replacing an earlier fit."""
    path = model_path(spark, sf_dir, variant)
    raw = raw_customers(spark, sf_dir)
    if variant == "with_suspects":
        settings = TrainSettings(allow=("ResponsePropensity",))
        frame = training_frame(raw, allow=settings.allow)
    elif variant == "weighted":
        settings = TrainSettings(class_weighted=True, boosting=SLOW_BOOSTING)
        frame = training_frame(raw)
    else:
        settings = TrainSettings()
        frame = training_frame(raw)
    model = train_model(frame, feature_roles(frame), settings)
    model.save(spark, path)
    info = model.info
    ranking = sorted(info["screened"], key=lambda row: (-row[2], row[0]))
    measures = [(name, float(info[name])) for name in ("auc", "average_precision", "ks", "accuracy", "train_rows", "test_rows")
                if info[name] is not None]
    write_tables(spark, {
        "iv_ranking": spark.createDataFrame(ranking, "feature string, feature_type string, iv double, kept boolean, reason string"),
        "metrics": spark.createDataFrame(measures, "metric string, value double"),
        "importances": spark.createDataFrame(importances(spark, path, model.encoding.names), "name string, importance double")},
        f"{path}/reports")
    return md.AudienceModel.load(spark, path)


def importances(spark: SparkSession, path: str, names: Sequence[str]) -> list[tuple[str, float]]:
    """Each encoded column's share of the total gain over all saved trees, the largest first.

    A split's gain counts for the weight of the rows that it divides.
    """
    nodes = spark.read.parquet(f"{path}/trees/data").select("nodeData.*")
    gains = {r["slot"]: r["gain"] for r in nodes.filter("split.featureIndex >= 0")
             .groupBy(F.col("split.featureIndex").alias("slot"))
             .agg(F.sum(F.col("gain") * F.col("impurityStats")[0]).alias("gain")).collect()}
    total = sum(gains.values()) or 1.0
    return sorted(((name, gains.get(k, 0.0) / total) for k, name in enumerate(names)), key=lambda t: (-t[1], t[0]))


def saved_model(spark: SparkSession, sf_dir: str, variant: str = "main") -> md.AudienceModel:
    """The saved model; scoring fails when none has been trained."""
    path = model_path(spark, sf_dir, variant)
    if not md.path_exists(spark, f"{path}/meta/_SUCCESS"):
        raise FileNotFoundError(f"no trained model saved at {path}")
    return md.AudienceModel.load(spark, path)


# ---------------------------------------------------------------------------------------
# Jobs


@job
def train_audience_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, evaluate and save the audience model; later scoring jobs reuse the saved fit."""
    m = fit_and_save(spark, sf_dir)
    i = m.info
    return spark.createDataFrame(
        [(i["train_rows"], i["test_rows"], i["features_kept"], i["auc"], i["average_precision"],
          i["accuracy"])],
        "train_rows bigint, test_rows bigint, features_kept bigint, auc double, "
        "average_precision double, accuracy double")


@job
def train_gbt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Boosted trees with the minority class weighted by the majority/minority ratio."""
    m = fit_and_save(spark, sf_dir, "weighted")
    return spark.createDataFrame([(m.rounds, m.info["auc"])], "trees bigint, test_auc double")


@job
def early_stopping(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = fit_and_save(spark, sf_dir)
    best = m.info["best_round"]
    rows = [(r, v, r == best) for r, v in enumerate(m.info["curve"], start=1)]
    return spark.createDataFrame(rows, "round int, val_metric double, best boolean")


@job
def feature_importance(spark: SparkSession, sf_dir: str, top_n: int = 15) -> DataFrame:
    """The top encoded columns by their total gain over all trees, as shares of the whole."""
    if not 1 <= top_n <= 500:
        raise ValueError("top_n must lie in 1..500")
    model = ensure_model(spark, sf_dir)
    ranked = importances(spark, model_path(spark, sf_dir, "main"), model.encoding.names)[:top_n]
    return spark.createDataFrame([(k, *row) for k, row in enumerate(ranked, 1)], "rank int, name string, importance double")


@job
def one_hot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the encoded vector's slots over all features of the labelled frame, and read them back."""
    frame = training_frame(raw_customers(spark, sf_dir))
    roles = feature_roles(frame)
    enc = md.Encoding(list(roles.numeric), list(roles.categorical),
                      md.collect_levels(frame, roles.categorical))
    path = f"{model_path(spark, sf_dir, 'all_features')}/slots"
    enc.save(spark, path)
    return spark.read.schema(md.SLOT_SCHEMA).parquet(path)


@job
def class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    frame = training_frame(raw_customers(spark, sf_dir))
    counts = sp.class_counts(frame)
    weights = sp.class_weights(frame)
    return spark.createDataFrame([(k, counts[k], weights[k]) for k in sorted(counts)],
                                 "label bigint, rows bigint, weight double")


@job
def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    frame = training_frame(raw_customers(spark, sf_dir))
    return sp.stratified_split(frame, SEED, 0.2).select(S.MODEL_ID_COL, S.LABEL_COL, "split")


def out_of_time_split(frame: DataFrame) -> DataFrame:
    """Add ``split``: 'oot' from the latest snapshot on, and 'train', 'valid' or 'test' before it."""
    is_oot = F.col(S.SNAPSHOT_COL) >= F.lit(LATEST_SNAPSHOT)
    rest = sp.three_way_split(frame.filter(~is_oot | F.col(S.SNAPSHOT_COL).isNull()), SEED)
    return rest.unionByName(frame.filter(is_oot).withColumn("split", F.lit("oot")))


@job
def split_oot(spark: SparkSession, sf_dir: str) -> DataFrame:
    frame = training_frame(raw_customers(spark, sf_dir))
    return out_of_time_split(frame).select(S.MODEL_ID_COL, S.SNAPSHOT_COL, S.LABEL_COL, "split")


def split_metrics(pred: DataFrame) -> list[tuple]:
    """(split, rows, positives, AUC, average precision, KS, lift of the best fifth, KS gap to the
    training rows) of each set of (split, client_id, snapshot_date, label, probability) rows."""
    scored = written(pred.select("split", F.col("probability").alias("score"), "label",
                                 F.struct(S.MODEL_ID_COL, S.SNAPSHOT_COL, "label").alias("customer")), "split_scores")
    lifts = mt.lift_at_k(scored, ["split"], "customer", pcts=(20,)).select("split", "lift")
    found = {r["split"]: r for r in mt.curve_summary(scored, ["split"]).join(lifts, "split").collect()}
    fitted = found["train"]["ks"] if "train" in found else None

    def gap(ks: float | None) -> float | None:
        return None if ks is None or fitted is None else fitted - ks

    return [(name, r["positives"] + r["negatives"], r["positives"], r["auc"], r["ap"], r["ks"], r["lift"], gap(r["ks"]))
            for name, r in sorted(found.items())]


@job
def oot_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit on training rows alone and measure the model there, on held-out rows and on a later snapshot.

    Validation rows only choose the number of trees. The model is saved with the measures.
    """
    settings = TrainSettings()
    frame = training_frame(raw_customers(spark, sf_dir))
    split = written(out_of_time_split(frame), "out_of_time_rows")
    found = prepare(split.filter("split = 'train'").drop("split"), feature_roles(frame), settings.var_rm, settings.var_kp)
    watched = split.filter("split in ('train', 'valid')")
    model = grow_trees(watched, found, F.col("split") == "valid", watched.count(), settings.boosting)
    rows = split_metrics(model.predict(split, keep=("split", S.MODEL_ID_COL, S.SNAPSHOT_COL, S.LABEL_COL)))
    model.info["splits"] = rows
    model.save(spark, model_path(spark, sf_dir, "out_of_time"))
    return spark.createDataFrame(rows, "split string, rows bigint, positives bigint, auc double, average_precision double, "
                                 "ks double, lift_top20 double, ks_gap double")


@job
def predict_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = ensure_model(spark, sf_dir)
    clean = clean_customer_table(spark, sf_dir)
    return m.predict(clean, keep=(S.ID_COL,))


def rank_predictions(pred: DataFrame, id_col: str = S.MODEL_ID_COL,
                     threshold: float | None = None) -> DataFrame:
    """Round probabilities to 4 decimals, rank by score then id, then apply the threshold."""
    r = pred.select(F.col(id_col).alias("client_id"),
                    round_half_even(F.col("probability")).alias("similarity_score"))
    ranked = ordering.sorted_positions(r, [], [F.col("similarity_score").desc(), F.col("client_id").asc()],
                                       name="rank")
    if threshold is not None:
        ranked = ranked.filter(F.col("similarity_score") >= F.lit(threshold))
    return ranked.select("client_id", "similarity_score", "rank")


def score_frame(model: md.AudienceModel, candidates: DataFrame, id_col: str = S.ID_COL,
                threshold: float | None = None) -> DataFrame:
    """Exclude cold starts, apply the saved statistics, predict, round, rank, threshold."""
    warm = exclude_cold_starts(candidates)
    return rank_predictions(model.predict(warm, keep=(id_col,)), id_col, threshold)


@job
def score_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    ensure_model(spark, sf_dir)
    model = saved_model(spark, sf_dir)
    return score_frame(model, clean_customer_table(spark, sf_dir))


@job
def evaluate_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = ensure_model(spark, sf_dir)
    clean = clean_customer_table(spark, sf_dir)
    rows = clean.filter((F.col(S.SNAPSHOT_COL) >= F.lit(LATEST_SNAPSHOT))
                        & F.col(S.TARGET_COL).isNotNull())
    frame = model_frame(rows)
    pred = m.predict(frame, keep=(S.LABEL_COL,)).withColumnRenamed("probability", "score")
    x = test_metrics(pred)
    return spark.createDataFrame(
        [(x["rows"], x["auc"], x["average_precision"], x["tn"], x["fp"], x["fn"], x["tp"],
          x["accuracy"])],
        "rows bigint, auc double, ap double, tn bigint, fp bigint, fn bigint, tp bigint, "
        "accuracy double")


@job
def leakage_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test AUC of the same fit with and without the suspect column. Both are fitted at once."""
    variants = {"with_suspects": "with_suspects", "main": "without_suspects"}
    with ThreadPoolExecutor(max_workers=2) as pool:
        fits = pool.map(lambda variant: fit_and_save(spark, sf_dir, variant), variants)
        rows = [(name, len(m.encoding.names), m.info["auc"]) for name, m in zip(variants.values(), fits)]
    return spark.createDataFrame(rows, "variant string, features bigint, test_auc double")
