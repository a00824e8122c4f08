"""Seed audiences: labels from rules, negatives, salted samples and class balancing.

Salted samples order customers by the unsigned CRC-32 of the id followed by
a salt (ties by id), so the draw is the same on every run and partitioning.
The rows per hash bucket tell where a draw ends, so only the bucket it ends in is
sorted, and a config that matches a third of all customers needs no task of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine import settings as S
from audience_engine.functions.columns import col, salted_crc
from audience_engine.operators import ordering
from audience_engine.operators.frame import is_denylisted
from audience_engine.operators.rules import SeedConfig, is_true


def _salted_order(df: DataFrame, id_col: str, salt: str):
    """``df`` with the salted hash of its ids, and the bucket and sort columns of that order."""
    return (df.withColumn("crc", salted_crc(col(id_col), salt)), ordering.crc_bucket(F.col("crc")),
            [F.col("crc").asc(), col(id_col).asc()])


def salted_sample(ids: DataFrame, id_col: str, n: int, salt: str) -> DataFrame:
    """The first min(n, rows) ids in salted order with their hash and 1-based position."""
    rows, bucket, order = _salted_order(ids.select(id_col), id_col, salt)
    return ordering.positions(rows, [], bucket, order, at_most=n).select(
        id_col, F.col("crc").cast("long").alias("crc"), F.col("position").cast("int").alias("position"))


def holdout_split(ids: DataFrame, id_col: str, n: int, salt: str) -> DataFrame:
    rows, bucket, order = _salted_order(ids.select(id_col), id_col, salt)
    return ordering.among_first(rows, [], bucket, order, F.lit(n)).select(
        id_col, F.when(F.col("first"), F.lit("holdout")).otherwise(F.lit("pool")).alias("side"))


def first_salted(ids: DataFrame, id_col: str, quotas: DataFrame, salt: str) -> DataFrame:
    """(config_id, id) rows: each config's first ones in salted order, as many as the small
    table ``quotas`` (config_id, quota) allows."""
    rows, bucket, order = _salted_order(ids.select("config_id", id_col).join(F.broadcast(quotas), "config_id"),
                                        id_col, salt)
    return ordering.among_first(rows, ["config_id"], bucket, order, F.col("quota")).filter("first") \
        .select("config_id", id_col)


def seed_labels(flags: DataFrame, id_col: str) -> DataFrame:
    """Label 1 for each positive-rule match, 0 for each negative-rule match, stacked."""
    pos = flags.filter(is_true(F.col("pos"))).select("config_id", id_col, F.lit(1).alias("label"))
    neg = flags.filter(is_true(F.col("neg"))).select("config_id", id_col, F.lit(0).alias("label"))
    return pos.unionByName(neg)


def seed_overlap(flags: DataFrame, id_col: str) -> DataFrame:
    stacked = seed_labels(flags, id_col)
    per_id = stacked.groupBy("config_id", id_col).agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("label").alias("_labels"))
    ids = per_id.groupBy("config_id").agg(
        F.count_if(F.col("_n") > 1).alias("duplicate_ids"),
        F.count_if(F.col("_labels") > 1).alias("both_labels"))
    counts = flags.groupBy("config_id").agg(
        F.count_if(is_true(F.col("pos"))).alias("positives"),
        F.count_if(is_true(F.col("neg"))).alias("negatives"),
        F.count_if(is_true(F.col("pos")) & is_true(F.col("neg"))).alias("both_rules"))
    j = counts.join(ids, "config_id", "left")
    return j.select("config_id", F.col("positives").cast("long"), F.col("negatives").cast("long"),
                    (F.col("positives") + F.col("negatives")).cast("long").alias("stacked"),
                    F.col("both_rules").cast("long"),
                    F.coalesce(F.col("duplicate_ids"), F.lit(0)).cast("long").alias("duplicate_ids"),
                    F.coalesce(F.col("both_labels"), F.lit(0)).cast("long").alias("both_labels"))


def seed_negatives(flags: DataFrame, id_col: str) -> DataFrame:
    """Negative-rule matches for which the positive rule is not true (unknown stays)."""
    return flags.filter(is_true(F.col("neg")) & ~is_true(F.col("pos"))).select("config_id", id_col)


def _limits(spark, configs: Iterable[SeedConfig]) -> DataFrame:
    rows = [(c.config_id, c.max_seeds if c.max_seeds is not None else S.DEFAULT_MAX_SEEDS,
             c.neg_ratio) for c in configs]
    return spark.createDataFrame(rows, "config_id bigint, max_seeds bigint, neg_ratio decimal(3,2)")


def balanced_seeds(positives: DataFrame, negatives: DataFrame, configs: Iterable[SeedConfig],
                   id_col: str, salt: str = S.SEED_SALT) -> DataFrame:
    """Keep at most max_seeds positives and floor(kept positives × neg_ratio) negatives per
    config, both in salted order.  Returns (config_id, id, label)."""
    configs = list(configs)
    spark = positives.sparkSession
    limits = _limits(spark, configs)
    kept_pos = first_salted(positives, id_col, limits.select("config_id", F.col("max_seeds").alias("quota")), salt)
    kept_counts = kept_pos.groupBy("config_id").agg(F.count(F.lit(1)).alias("_kept"))
    quotas = limits.join(kept_counts, "config_id", "left").select(
        "config_id", F.floor(F.coalesce(F.col("_kept"), F.lit(0)).cast("decimal(20,0)")
                             * F.col("neg_ratio")).cast("long").alias("quota"))
    kept_neg = first_salted(negatives, id_col, quotas, salt)
    return kept_pos.withColumn("label", F.lit(1)).unionByName(kept_neg.withColumn("label", F.lit(0)))


def usable_features(columns: Sequence[str], config: SeedConfig, wanted: Sequence[str] | None = None
                    ) -> tuple[list[str] | None, list[str]]:
    """The columns that a config's model may use, and the ``wanted`` ones that don't exist.

    Id, target and date, denylisted columns and those that the config's rules mention are
    out; ``wanted`` narrows the rest, unless it is empty. Case doesn't matter. With an unknown
    name there is no list at all.
    """
    names = {c.lower() for c in columns}
    unknown = [w for w in wanted or () if w is None or w.lower() not in names]
    if unknown:
        return None, [str(w) for w in unknown]
    chosen = {w.lower() for w in wanted} if wanted else names
    barred = [S.ID_COL, S.TARGET_COL, S.SNAPSHOT_COL, *config.rule_columns]
    return [c for c in columns if c.lower() in chosen and not is_denylisted(c, barred)], []
