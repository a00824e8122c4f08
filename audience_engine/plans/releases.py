"""Release of the customer lists that marketing works from.

Scoring runs are released only if they ended well and pass the quality gate. A bad run
leaves its config's earlier list in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience_engine.plans.common import dedup_scores
from audience_engine.plans.scores import batch_results, quality_gate
from audience_engine.session import dataset_key, job, work_path
from audience_engine.sources import store, tables

RELEASE_SCHEMA = T.StructType([
    T.StructField("config_id", T.LongType()), T.StructField("customer_id", T.StringType()),
    T.StructField("run_id", T.StringType()), T.StructField("batch_date", T.DateType()),
    T.StructField("score_rank", T.IntegerType()), T.StructField("score_pct", T.DecimalType(7, 6))])


def judged_runs(scores: DataFrame, log: DataFrame, gate: DataFrame) -> DataFrame:
    """One row per scored run, with the reason that holds it back, or null if it may be released.

    ``log`` has a version_id and status per run, ``gate`` the flags of the completed ones.
    A run that the log names twice is held back unless every entry of it passes.
    """
    runs = scores.groupBy("config_id", "batch_date", "run_id").agg(F.min("scored_at").alias("started"))
    flags = gate.select("version_id", F.when(F.col("withheld"), F.concat_ws(
        ", ", F.when(F.col("low_auc"), "AUC too low"), F.when(F.col("suspicious_auc"), "AUC suspiciously high"),
        F.when(F.col("auc_fall"), "AUC fell"))).alias("flag"))
    entries = log.select("version_id", "status").join(flags, "version_id", "left").select(
        F.col("version_id").alias("run_id"), F.lit(True).alias("logged"),
        F.when(F.col("status").eqNullSafe("completed"), F.col("flag"))
        .otherwise(F.concat(F.lit("status "), F.coalesce("status", F.lit("unknown")))).alias("fault"))
    entries = entries.groupBy("run_id").agg(F.max("logged").alias("logged"), F.max("fault").alias("fault"))
    return runs.join(entries, "run_id", "left").select(
        "config_id", "batch_date", "run_id", "started",
        F.when(F.col("logged").isNull(), "not in the run log").otherwise(F.col("fault")).alias("held_back"))


def released_runs(runs: DataFrame) -> DataFrame:
    """Each config's latest run that nothing holds back."""
    return runs.filter(F.col("held_back").isNull()).groupBy("config_id").agg(
        F.max(F.struct("batch_date", "started", "run_id")).alias("last")) \
        .select("config_id", "last.batch_date", "last.run_id")


@job
def released_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each config's newest good list and report the runs held back, with reasons.

    A config none of whose runs passes keeps the list that was released before.
    """
    path = work_path(spark, "releases", dataset_key(sf_dir))
    scores = dedup_scores(spark, sf_dir)
    runs = judged_runs(scores, tables.audience_runs(spark, sf_dir), quality_gate(spark, sf_dir)).persist()
    runs.filter(F.col("held_back").isNotNull()).write.mode("overwrite").parquet(f"{path}/held_back")
    chosen = released_runs(runs)
    rows = scores.join(chosen, ["config_id", "batch_date", "run_id"], "left_semi")
    lists = batch_results(rows).join(chosen, ["config_id", "batch_date"])
    saved = store.publish(lists.select(RELEASE_SCHEMA.names), f"{path}/lists", ["config_id"])
    runs.unpersist()
    return store.read(spark, f"{path}/lists", RELEASE_SCHEMA, ["config_id"], saved)
