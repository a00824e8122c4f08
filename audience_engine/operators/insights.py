"""What sets a selected audience apart from the seeds that it was modelled on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_engine import settings as S
from audience_engine.operators import drift
from audience_engine.operators.frame import feature_roles
from audience_engine.operators.rules import SeedConfig, is_true, rule_flags
from audience_engine.operators.seeds import usable_features
from audience_engine.session import written


def distinguishing_features(customers: DataFrame, configs: Sequence[SeedConfig], audience: DataFrame,
                            top_n: int = 5) -> DataFrame:
    """Each run's ``top_n`` features with the highest stability index of audience against seeds.

    ``audience`` has a (run_id, config_id, ClientID) row per selected customer. Customers without
    a row in the customer table, and runs without seeds or audience, are left out. The columns
    that a config's rules mention are none of its features. All runs are compared in one pass.
    """
    spark = customers.sparkSession
    roles = feature_roles(customers, exclude=(S.ID_COL, S.TARGET_COL, S.SNAPSHOT_COL))
    allowed = F.broadcast(spark.createDataFrame(      # a row per config and column
        [(c.config_id, f) for c in configs for f in usable_features(customers.columns, c)[0]],
        "config_id bigint, feature string"))
    keys = ["config_id", "feature"]
    seeds = rule_flags(customers, configs, S.ID_COL, extra=roles.features).filter(is_true(F.col("pos")))
    before = drift.feature_values(seeds, roles, ["config_id"]).join(allowed, keys, "left_semi")
    now = drift.feature_values(audience.join(customers, S.ID_COL), roles, ["run_id", "config_id"]).join(allowed, keys, "left_semi")
    edges = drift.baseline_edges(before, keys)
    sums = (F.count(F.lit(1)).alias("n"), F.count("number").alias("numbers"), F.sum("number").alias("total"))
    seed_bins = written(drift.binned(before, edges, keys).groupBy(*keys, "bin").agg(*sums), "seed_bins")
    run_bins = written(drift.binned(now, edges, keys).groupBy("run_id", *keys, "bin").agg(*sums), "audience_bins")
    compared = run_bins.withColumn("seed", F.lit(False)).unionByName(
        seed_bins.join(run_bins.select("run_id", "config_id").distinct(), "config_id").withColumn("seed", F.lit(True)))

    def mean(of_seeds: bool):
        side = F.col("seed") == of_seeds
        return F.try_divide(F.sum(F.when(side, F.col("total"))), F.sum(F.when(side, F.col("numbers"))))

    counts = compared.groupBy("run_id", "feature", "bin").agg(
        F.sum(F.when(F.col("seed"), F.col("n")).otherwise(0)).alias("before"),
        F.sum(F.when(F.col("seed"), 0).otherwise(F.col("n"))).alias("now"))
    means = compared.groupBy("run_id", "feature").agg(mean(True).alias("seed_mean"), mean(False).alias("audience_mean"))
    best = Window.partitionBy("run_id").orderBy(F.desc("psi"), "feature")     # a row per feature
    return (drift.stability(counts, ["run_id", "feature"]).filter("psi is not null")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top_n).join(means, ["run_id", "feature"])
            .select("run_id", "rank", "feature", "psi", "seed_mean", "audience_mean"))
