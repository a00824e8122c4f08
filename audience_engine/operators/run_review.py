"""What became of a scoring run: deposits after it, and drift against the run before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_engine import settings as S
from audience_engine.operators.quantiles import quantile_arrays
from audience_engine.operators.scoring import rank_scores
from audience_engine.operators.woe import quantile_levels

MICROS_PER_DAY = 86_400_000_000
DRIFT_ALERT = 0.25


def converted_customers(scores: DataFrame, deposits: DataFrame, days: int = 30) -> DataFrame:
    """(run_id, customer_id) of the scored customers with a deposit at most ``days`` after scoring.

    Time is cut into spans of that many days. The period after a score reaches from one
    span into the next, so the last deposit of the one and the first of the other decide.
    A customer with many deposits and many scores is never paired with itself.
    """
    length = days * MICROS_PER_DAY

    def span(at: Column) -> Column:
        return F.floor(at / F.lit(length))

    at = F.unix_micros("event_ts")
    spans = deposits.groupBy(F.col("client_id").alias("customer_id"), span(at).alias("span")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"))
    scored = scores.select("run_id", "customer_id", F.unix_micros("scored_at").alias("at"))
    reached = scored.select("*", F.explode(F.array(span(F.col("at")), span(F.col("at")) + 1)).alias("span"))
    inside = (F.col("last") > F.col("at")) & (
        (F.col("span") == span(F.col("at"))) | (F.col("first") <= F.col("at") + length))
    return reached.join(spans, ["customer_id", "span"]).filter(inside).select("run_id", "customer_id").distinct()


def conversion_report(scores: DataFrame, deposits: DataFrame, complete_until: dt.date, days: int = 30) -> DataFrame:
    """Conversion of each run's best fifth and of its other customers.

    Runs whose customers can't all be followed for ``days`` before ``complete_until`` are left out.
    """
    last_start = F.lit(complete_until - dt.timedelta(days=days)).cast("timestamp")
    sizes = (scores.groupBy("run_id").agg(F.max("scored_at").alias("latest"), F.count(F.lit(1)).alias("n"))
             .filter(F.col("latest") <= last_start).select("run_id", "n"))
    followed = scores.join(sizes, "run_id", "left_semi")
    converted = converted_customers(followed, deposits, days).withColumn("converted", F.lit(1))
    groups = (rank_scores(followed).join(converted, ["run_id", "customer_id"], "left").join(sizes, "run_id")
              .groupBy("run_id", F.when(F.col("rank") <= F.ceil(F.col("n") / 5), "top20").otherwise("rest").alias("group"))
              .agg(F.count(F.lit(1)).alias("customers"), F.count("converted").alias("converted")))
    run = Window.partitionBy("run_id")   # two rows at most
    rate = F.col("converted") / F.col("customers")
    overall = F.sum("converted").over(run) / F.sum("customers").over(run)
    return groups.select("run_id", "group", "customers", "converted", rate.alias("conversion_rate"),
                         F.when(overall > 0, rate / overall).alias("lift"))


def score_drift(scores: DataFrame, alert: float = DRIFT_ALERT) -> DataFrame:
    """Population stability of each run's scores against the run before it of the same config.

    The bins are the tenths of the earlier run. Scores are counted by value first, so a
    common score is one row. Null scores are left out.
    """
    in_order = Window.partitionBy("config_id").orderBy("started", "run_id")
    pairs = (scores.groupBy("config_id", "run_id").agg(F.min("scored_at").alias("started"))
             .select("run_id", F.lag("run_id").over(in_order).alias("previous_run_id"))
             .filter("previous_run_id is not null"))
    values = (scores.filter("similarity_score is not null").groupBy("run_id", "similarity_score")
              .agg(F.count(F.lit(1)).alias("n")))
    edges = quantile_arrays(scores, quantile_levels(10), key="run_id", value="similarity_score")
    inner = F.array_distinct("quantiles")
    inner = F.slice(inner, 2, F.greatest(F.size(inner) - 2, F.lit(0)))
    cut = pairs.join(edges.select(F.col("run_id").alias("previous_run_id"), inner.alias("edges")), "previous_run_id")
    sides = cut.select("run_id", "previous_run_id", "edges", F.explode(F.array("previous_run_id", "run_id")).alias("of"))
    counts = (values.withColumnRenamed("run_id", "of").join(sides, "of")
              .withColumn("bin", F.size(F.filter("edges", lambda e: e < F.col("similarity_score"))))
              .groupBy("run_id", "previous_run_id", "bin")
              .agg(F.sum(F.when(F.col("of") == F.col("run_id"), 0).otherwise(F.col("n"))).alias("before"),
                   F.sum(F.when(F.col("of") == F.col("run_id"), F.col("n")).otherwise(0)).alias("now")))
    run = Window.partitionBy("run_id")   # ten rows at most
    shares = counts.select("*", (F.col("before") / F.sum("before").over(run)).alias("e"),
                           (F.col("now") / F.sum("now").over(run)).alias("a"))
    term = (F.col("a") - F.col("e")) * F.log((F.col("a") + S.WOE_EPS) / (F.col("e") + S.WOE_EPS))
    return shares.groupBy("run_id", "previous_run_id").agg(
        F.sum("before").alias("previous_customers"), F.sum("now").alias("customers"), F.sum(term).alias("psi")
    ).withColumn("alert", F.col("psi") > alert)
