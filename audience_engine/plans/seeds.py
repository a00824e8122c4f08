"""Seed-audience jobs: rule matching, labels, negatives, samples and balancing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine import settings as S
from audience_engine.functions.columns import cold_start
from audience_engine.operators import rules as rl
from audience_engine.operators import seeds as sd
from audience_engine.plans.common import clean_customer_table, raw_customers
from audience_engine.sources import tables
from audience_engine.session import job

log = logging.getLogger(__name__)

SAMPLE_SIZE = 1000
HOLDOUT_SIZE = 500
HOLDOUT_SALT = "holdout"


def configs_and_customers(spark: SparkSession, sf_dir: str, active_only: bool = True):
    clean = clean_customer_table(spark, sf_dir)
    configs, errors = rl.load_configs(tables.seed_configs(spark, sf_dir), clean.schema,
                                      active_only=active_only)
    for cid, msg in errors.items():
        log.warning("rejected seed rule: %s", msg)
    return clean, configs, errors


@job
def rule_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    clean, configs, _ = configs_and_customers(spark, sf_dir, active_only=False)
    flags = rl.rule_flags(clean, configs, S.ID_COL)
    pos = flags.filter(rl.is_true(F.col("pos"))).select("config_id", F.lit("pos").alias("side"), S.ID_COL)
    neg = flags.filter(rl.is_true(F.col("neg"))).select("config_id", F.lit("neg").alias("side"), S.ID_COL)
    return pos.unionByName(neg)


@job
def rule_column_exclusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    schema = raw_customers(spark, sf_dir).schema
    configs, _ = rl.load_configs(tables.seed_configs(spark, sf_dir), schema)
    rows = [(c.config_id, name) for c in configs for name in c.rule_columns]
    return spark.createDataFrame(rows, "config_id bigint, column_name string")


def _flags(spark: SparkSession, sf_dir: str, extra=()):
    clean, configs, _ = configs_and_customers(spark, sf_dir)
    return rl.rule_flags(clean, configs, S.ID_COL, extra), configs, clean


@job
def seed_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    flags, _, _ = _flags(spark, sf_dir)
    return sd.seed_labels(flags, S.ID_COL)


@job
def seed_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    flags, _, _ = _flags(spark, sf_dir)
    return sd.seed_overlap(flags, S.ID_COL)


@job
def seed_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    flags, _, _ = _flags(spark, sf_dir)
    return sd.seed_negatives(flags, S.ID_COL)


@job
def salted_sample(spark: SparkSession, sf_dir: str, n: int = SAMPLE_SIZE,
                  salt: str = S.SEED_SALT) -> DataFrame:
    return sd.salted_sample(clean_customer_table(spark, sf_dir), S.ID_COL, n, salt)


@job
def holdout_pool(spark: SparkSession, sf_dir: str, n: int = HOLDOUT_SIZE,
                 salt: str = HOLDOUT_SALT) -> DataFrame:
    return sd.holdout_split(clean_customer_table(spark, sf_dir), S.ID_COL, n, salt)


@job
def seed_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    flags, configs, _ = _flags(spark, sf_dir)
    pos = flags.filter(rl.is_true(F.col("pos"))).select("config_id", S.ID_COL)
    neg = sd.seed_negatives(flags, S.ID_COL)
    return sd.balanced_seeds(pos, neg, configs, S.ID_COL).select(
        "config_id", S.ID_COL, F.col("label").cast("int"))


@job
def pool_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Negatives drawn from customers outside the positive rule who are not cold starts."""
    clean, configs, _ = configs_and_customers(spark, sf_dir)
    marked = clean.withColumn("_cold", cold_start(clean))
    flags = rl.rule_flags(marked, configs, S.ID_COL, extra=["_cold"])
    pos = flags.filter(rl.is_true(F.col("pos"))).select("config_id", S.ID_COL)
    pool = flags.filter(~rl.is_true(F.col("pos")) & ~F.col("_cold")).select("config_id", S.ID_COL)
    seeds = sd.balanced_seeds(pos, pool, configs, S.ID_COL)
    return seeds.filter(F.col("label") == 0).select("config_id", S.ID_COL)
