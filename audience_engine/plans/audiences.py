"""Audience jobs: clean snapshot ingest, version generation, the scheduled seed batch
and the audits that compare scored populations with their seeds."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine import settings as S
from audience_engine.functions.columns import cold_start, round_half_even
from audience_engine.operators import candidates as cd
from audience_engine.operators import insights
from audience_engine.operators import rules as rl
from audience_engine.operators import scoring as sc
from audience_engine.operators import seeds as sd
from audience_engine.operators.frame import Adapter, feature_roles, model_frame
from audience_engine.operators.model import AudienceModel
from audience_engine.plans import training as tr
from audience_engine.plans.common import LATEST_SNAPSHOT, clean_customer_table, dedup_scores
from audience_engine.plans.scores import publish_batches, read_batches
from audience_engine.session import cut_lineage, dataset_key, job, work_path, written
from audience_engine.sources import store, tables
from audience_engine.sources.customers import ingest_snapshot

log = logging.getLogger(__name__)


@job
def ingest_customer_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check, clean and collapse the raw snapshots; write the clean table and quarantine."""
    base = work_path(spark, "customers", dataset_key(sf_dir))
    return ingest_snapshot(spark, tables.customers_raw(spark, sf_dir), f"{base}/clean",
                           f"{base}/quarantine")


@job
def group_fairness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Response rate per gender, age band and region against the overall rate, in one scan."""
    clean = clean_customer_table(spark, sf_dir).filter(F.col(S.TARGET_COL).isNotNull())
    age = F.col("Age")
    band = (F.when(age.isNull() | (age < 18) | (age > 120), F.lit("unknown"))
            .when(age <= 24, F.lit("18-24")).when(age <= 34, F.lit("25-34"))
            .when(age <= 44, F.lit("35-44")).when(age <= 54, F.lit("45-54"))
            .when(age <= 64, F.lit("55-64")).otherwise(F.lit("65+")))
    dims = F.array(
        F.struct(F.lit("Gender").alias("dimension"), F.col("Gender").alias("group")),
        F.struct(F.lit("age_band").alias("dimension"), band.alias("group")),
        F.struct(F.lit("Region").alias("dimension"), F.col("Region").alias("group")))
    long = clean.select(F.col(S.TARGET_COL).cast("double").alias("y"), F.inline(dims))
    groups = long.groupBy("dimension", "group").agg(F.count(F.lit(1)).alias("customers"),
                                                    F.avg("y").alias("response_rate"))
    overall = clean.agg(F.avg(F.col(S.TARGET_COL).cast("double")).alias("_overall"))
    return groups.crossJoin(overall).select(
        "dimension", "group", F.col("customers").cast("long"), "response_rate",
        (F.col("response_rate") - F.col("_overall")).alias("gap"))


@job
def universe_shift(spark: SparkSession, sf_dir: str, top_cap: int = 10_000) -> DataFrame:
    """Share of each run's pool, and of its top rows, outside its config's seed population."""
    clean = clean_customer_table(spark, sf_dir)
    configs, _ = rl.load_configs(tables.seed_configs(spark, sf_dir), clean.schema)
    flags = rl.rule_flags(clean, configs, S.ID_COL).select(
        "config_id", F.col(S.ID_COL).alias("customer_id"),
        (rl.is_true(F.col("pos")) | rl.is_true(F.col("neg"))).alias("_inside")).filter("_inside")
    valid = spark.createDataFrame([(c.config_id,) for c in configs], "config_id bigint")
    scores = dedup_scores(spark, sf_dir).join(F.broadcast(valid), "config_id", "left_semi")
    ranked = sc.rank_scores(scores).join(scores.select("run_id", "customer_id", "config_id"),
                                         ["run_id", "customer_id"])
    j = ranked.join(flags, ["config_id", "customer_id"], "left")
    outside = ~F.coalesce(F.col("_inside"), F.lit(False))
    pool = j.groupBy("run_id").agg(F.count(F.lit(1)).alias("pool"),
                                   F.avg(outside.cast("double")).alias("outside_share"))
    top = (j.join(pool.select("run_id", F.least(F.lit(top_cap), F.col("pool")).alias("top")), "run_id")
           .filter(F.col("rank") <= F.col("top"))
           .groupBy("run_id").agg(F.avg(outside.cast("double")).alias("top_outside_share")))
    return pool.join(top, "run_id", "left").select(
        "run_id", F.col("pool").cast("long"), "outside_share",
        F.least(F.lit(top_cap), F.col("pool")).cast("long").alias("top"), "top_outside_share")


@job
def audience_insights(spark: SparkSession, sf_dir: str, top_n: int = 5) -> DataFrame:
    """The features in which each run's selected audience differs most from its config's seeds."""
    clean = clean_customer_table(spark, sf_dir)
    configs, _ = rl.load_configs(tables.seed_configs(spark, sf_dir), clean.schema)
    scores = dedup_scores(spark, sf_dir)
    thresholds = tables.audience_runs(spark, sf_dir).select(F.col("version_id").alias("run_id"), "similarity_threshold")
    rounded = scores.withColumn("similarity_score", round_half_even(F.col("similarity_score")))
    chosen = sc.apply_threshold(rounded, thresholds).select("run_id", "config_id", F.col("customer_id").alias(S.ID_COL))
    return insights.distinguishing_features(clean, configs, chosen, top_n)


# ---------------------------------------------------------------------------------------
# Version generation


def generate_versions(spark: SparkSession, model: AudienceModel | None, snapshot: DataFrame,
                      links: DataFrame, clean: DataFrame, root: str,
                      threshold: float | None = None) -> DataFrame:
    """Score every audience's saved candidates as a new version.

    All audiences are scored in one distributed job.  Every score is stored
    (whatever the threshold) partitioned by version, the 100-bin histogram
    beside it, and a snapshot of the model's metadata with the run; the
    run-log rows are appended last so readers only ever see finished runs.
    """
    token = uuid.uuid4().hex
    totals = snapshot.groupBy("process_id").agg(F.count(F.lit(1)).alias("total_candidates"))
    versions = totals.select("process_id", "total_candidates", F.concat(
        F.lit("ver-"), F.substring(F.sha2(F.concat_ws(":", F.lit(token), F.col("process_id")), 256),
                                   1, 16)).alias("version_id"))
    matches = cd.candidate_matches(snapshot, links, clean.select(S.ID_COL))
    mapped = cd.resolved(matches).select("process_id", F.col("client_id").alias(S.ID_COL))
    customers = mapped.join(clean, S.ID_COL)
    flagged = customers.withColumn("_cold", cold_start(clean))
    counts = flagged.groupBy("process_id").agg(
        F.count(F.lit(1)).alias("valid_candidates"),
        F.count_if(F.col("_cold")).alias("cold_start_excluded"))
    if model is None:
        log_rows = versions.select(
            "process_id", "version_id", F.lit("failed").alias("status"),
            *[F.lit(None).cast("long").alias(c) for c in ("total_candidates", "valid_candidates",
                                                         "cold_start_excluded", "scored_candidates")],
            F.lit(None).cast("double").alias("avg_score"),
            F.lit("no trained model is saved").alias("error_message"))
    else:
        warm = flagged.filter(~F.col("_cold")).drop("_cold")
        pred = model.predict(warm, keep=("process_id", S.ID_COL))
        scored = (pred.join(versions.select("process_id", "version_id"), "process_id")
                  .select(F.col("version_id").alias("run_id"), "process_id",
                          F.col(S.ID_COL).alias("customer_id"),
                          F.col("probability").alias("similarity_score")))
        scored = cut_lineage(scored)   # the model is applied once
        ranked = sc.rank_scores(scored).join(scored.select("run_id", "process_id").distinct(), "run_id")
        store.publish(ranked.withColumnRenamed("run_id", "version_id"), f"{root}/scores", ["version_id"])
        store.publish(sc.histogram(scored).withColumnRenamed("run_id", "version_id"), f"{root}/histograms", ["version_id"])
        means = ranked.groupBy("process_id").agg(F.avg("similarity_score").alias("avg_score"))
        j = versions.join(counts, "process_id", "left").join(means, "process_id", "left")
        valid = F.coalesce(F.col("valid_candidates"), F.lit(0))
        cold = F.coalesce(F.col("cold_start_excluded"), F.lit(0))
        ok = valid > 0
        log_rows = j.select(
            "process_id", "version_id",
            F.when(ok, F.lit("completed")).otherwise(F.lit("failed")).alias("status"),
            F.when(ok, F.col("total_candidates")).cast("long").alias("total_candidates"),
            F.when(ok, valid).cast("long").alias("valid_candidates"),
            F.when(ok, cold).cast("long").alias("cold_start_excluded"),
            F.when(ok, valid - cold).cast("long").alias("scored_candidates"),
            F.when(ok, F.coalesce(F.col("avg_score"), F.lit(0.0))).alias("avg_score"),
            F.when(~ok, F.lit("no candidate maps to a known customer")).alias("error_message"))
        snapshot_meta = spark.createDataFrame(
            [(token, model.rounds, ",".join(model.features), threshold)],
            "run_token string, rounds bigint, features string, similarity_threshold double")
        snapshot_meta.write.mode("append").parquet(f"{root}/model_snapshots")
    log_rows = log_rows.persist(StorageLevel.MEMORY_AND_DISK)
    log_rows.write.mode("append").parquet(f"{root}/run_log")
    return log_rows


@job
def generate_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    tr.ensure_model(spark, sf_dir)
    model = tr.saved_model(spark, sf_dir)
    root = work_path(spark, "versions", dataset_key(sf_dir))
    snapshot = cd.latest_uploads(tables.uploads(spark, sf_dir))
    return generate_versions(spark, model, snapshot, tables.id_links(spark, sf_dir),
                             clean_customer_table(spark, sf_dir), root)


# ---------------------------------------------------------------------------------------
# Scheduled seed batch

MIN_SEEDS = 100
SEED_TARGET = "seed_label"
BATCH_LOG_SCHEMA = ("config_id bigint, status string, pos_count bigint, neg_count bigint, candidate_count bigint, "
                    "result_count bigint, auc double, ks double, fail_reason string")


def _run_config(spark, config: rl.SeedConfig, seeds: DataFrame, counts: dict[tuple[int, int], int],
                labelled: DataFrame, batch_date: dt.date, result_path: str) -> tuple:
    pos, neg = (counts.get((config.config_id, label), 0) for label in (1, 0))
    if too_few_seeds(pos + neg):
        return (config.config_id, "failed", pos, neg, None, None, None, None, too_few_seeds(pos + neg))
    own = seeds.filter(F.col("config_id") == config.config_id).select(
        S.ID_COL, F.col("label").cast("long").alias(SEED_TARGET))
    rows = labelled.join(own, S.ID_COL)
    adapter = Adapter(target_col=SEED_TARGET)
    excluded = [*config.rule_columns, S.TARGET_COL]
    frame = written(model_frame(rows, adapter, extra_denylist=excluded), "seed_customers")   # the fit reads them often
    settings = tr.TrainSettings(extra_denylist=excluded)
    model = tr.train_model(frame, feature_roles(frame), settings)
    candidates = (labelled.join(own, S.ID_COL, "left_anti").filter(~cold_start(labelled)))
    pred = model.predict(candidates, keep=(S.ID_COL,))
    scores = pred.select(F.lit(f"seed-{config.config_id}-{batch_date.isoformat()}").alias("run_id"),
                         F.lit(config.config_id).cast("long").alias("config_id"),
                         F.lit(batch_date).alias("batch_date"),
                         F.col(S.ID_COL).alias("customer_id"),
                         F.col("probability").alias("similarity_score"),
                         F.current_timestamp().alias("scored_at"))
    scores = cut_lineage(scores)   # the model is applied once
    result_count = read_batches(spark, result_path, publish_batches(scores, result_path)).count()
    candidate_count = scores.count()
    ks = model.info.get("ks")
    return (config.config_id, "success", pos, neg, candidate_count, result_count,
            model.info["auc"], ks, None)


def batch_seeds(labelled: DataFrame, configs: list[rl.SeedConfig]) -> DataFrame:
    """(config_id, id, label): the balanced seeds that a scheduled batch trains each config on."""
    flags = rl.rule_flags(labelled, configs, S.ID_COL)
    pos = flags.filter(rl.is_true(F.col("pos"))).select("config_id", S.ID_COL)
    return sd.balanced_seeds(pos, sd.seed_negatives(flags, S.ID_COL), configs, S.ID_COL)


def seed_counts(seeds: DataFrame) -> dict[tuple[int, int], int]:
    """The number of seeds of each config and label."""
    return {(r["config_id"], r["label"]): r["count"] for r in seeds.groupBy("config_id", "label").count().collect()}


def too_few_seeds(seeds: int) -> str | None:
    return f"only {seeds} seeds, fewer than {MIN_SEEDS}" if seeds < MIN_SEEDS else None


@job
def seed_dry_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a scheduled batch would do with each active config, and why it would fail.

    Nothing is trained, scored or published. A config with several faults names them all.
    """
    clean = clean_customer_table(spark, sf_dir)
    active = tables.seed_configs(spark, sf_dir).filter("is_active")
    configs, invalid = rl.load_configs(active, clean.schema)
    wanted = {r["config_id"]: r["feature_columns"] for r in active.select("config_id", "feature_columns").collect()}
    counts = seed_counts(batch_seeds(clean.filter(F.col(S.TARGET_COL).isNotNull()), configs))
    rows = [(cid, "failed", None, None, None, reason) for cid, reason in invalid.items()]
    for config in configs:
        pos, neg = (counts.get((config.config_id, label), 0) for label in (1, 0))
        features, unknown = sd.usable_features(clean.columns, config, wanted[config.config_id])
        reasons = [f"feature_columns names unknown columns: {', '.join(unknown)}" if unknown else None,
                   too_few_seeds(pos + neg), "no feature is left" if features == [] else None]
        reason = "; ".join(r for r in reasons if r) or None
        rows.append((config.config_id, "failed" if reason else "ready", pos, neg, features, reason))
    return spark.createDataFrame(sorted(rows, key=lambda r: r[0]), "config_id bigint, status string, pos_count bigint, "
                                 "neg_count bigint, features array<string>, fail_reason string")


@job
def seed_batch_run(spark: SparkSession, sf_dir: str, batch_date: dt.date = LATEST_SNAPSHOT,
                   parallelism: int = 4) -> DataFrame:
    """Run every active seed config: validate, select and balance seeds, train, score the
    rest, publish, and log one row per config (also on failure)."""
    clean = clean_customer_table(spark, sf_dir)
    labelled = clean.filter(F.col(S.TARGET_COL).isNotNull())
    raw_configs = tables.seed_configs(spark, sf_dir).filter(F.col("is_active"))
    configs, errors = rl.load_configs(raw_configs, clean.schema, active_only=True)
    seeds = written(batch_seeds(labelled, configs), "batch_seeds")
    counts = seed_counts(seeds)
    root = work_path(spark, "seed_batches", dataset_key(sf_dir))
    result_path = f"{root}/results"

    def run(config):
        try:
            return _run_config(spark, config, seeds, counts, labelled, batch_date, result_path)
        except Exception as exc:  # a failed config is logged and the batch goes on
            log.exception("seed config %s failed", config.config_id)
            return (config.config_id, "failed", None, None, None, None, None, None,
                    f"{type(exc).__name__}: {exc}")

    def logged(rows: list[tuple]) -> DataFrame:
        out = spark.createDataFrame(rows, BATCH_LOG_SCHEMA)
        if rows:
            out.coalesce(1).write.mode("append").parquet(f"{root}/execution_log")
        return out

    results = [(cid, "failed", None, None, None, None, None, None, msg) for cid, msg in errors.items()]
    logged(results)
    # Configs are independent Spark jobs; a small pool runs several at once. Each is logged
    # as soon as it ends, so a batch that is stopped leaves the rows of the finished ones.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for ended in as_completed([pool.submit(run, config) for config in configs]):
            results.append(ended.result())
            logged(results[-1:])
    return spark.createDataFrame(sorted(results, key=lambda r: r[0]), BATCH_LOG_SCHEMA)
