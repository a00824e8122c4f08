"""Ranking, histograms and summaries of score tables.

Score tables are (run_id, customer_id, similarity_score).  Ranks are
numbered per run without a run-wide window: ordering.sorted_positions spreads a
run of any size, and a score that many of its customers share, over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience_engine import settings as S
from audience_engine.functions.columns import round_half_even, score_grid
from audience_engine.operators import ordering
from audience_engine.operators.metrics import desc_score_bucket

RUN = "run_id"
CUSTOMER = "customer_id"
SCORE = "similarity_score"


def rank_scores(scores: DataFrame, run: str = RUN, customer: str = CUSTOMER,
                score: str = SCORE) -> DataFrame:
    """Round to 4 decimals (half to even) and number 1..n per run by rounded score
    descending, ties by customer id ascending."""
    r = scores.select(run, customer, round_half_even(F.col(score)).alias(score))
    ranked = ordering.sorted_positions(r, [run], [F.col(score).desc(), F.col(customer).asc()], name="rank")
    return ranked.select(run, customer, score, "rank")


def competition_rank(scores: DataFrame, run: str = RUN, customer: str = CUSTOMER,
                     score: str = SCORE) -> DataFrame:
    """RANK() and PERCENT_RANK() of the raw score, descending, per run."""
    base = scores.select(run, customer, score)
    ranked = ordering.competition_ranks(base, [run], desc_score_bucket(F.col(score)), score,
                                        name="score_rank")
    sizes = base.groupBy(run).agg(F.count(F.lit(1)).alias("_n"))
    j = ranked.join(sizes, run)
    pct = F.when(F.col("_n") > 1, (F.col("score_rank") - 1) / (F.col("_n") - 1)).otherwise(0.0)
    return j.select(run, customer, F.col("score_rank").cast("long").alias("score_rank"),
                    pct.alias("score_pct"))


def histogram(scores: DataFrame, run: str = RUN, score: str = SCORE,
              bins: int = S.HISTOGRAM_BINS) -> DataFrame:
    """Counts in equal bins over [0, 1] cut on the 4-decimal grid; empty bins kept.

    A score of 1 falls in the last bin; scores off the grid's range count in no bin.
    """
    per_bin = S.SCORE_GRID // bins
    k = score_grid(F.col(score))
    counted = (scores.select(run, k.alias("_k"))
               .filter((F.col("_k") >= 0) & (F.col("_k") <= S.SCORE_GRID))
               .groupBy(run, F.least(F.floor(F.col("_k") / per_bin), F.lit(bins - 1))
                        .cast("int").alias("bin"))
               .agg(F.count(F.lit(1)).alias("count")))
    runs = scores.select(run).distinct()
    grid = runs.crossJoin(scores.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")))
    return grid.join(counted, [run, "bin"], "left").select(
        run, "bin", (F.col("bin") / float(bins)).alias("lower"),
        ((F.col("bin") + 1) / float(bins)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def threshold_counts(hist: DataFrame, run: str = RUN, bins: int = S.HISTOGRAM_BINS) -> DataFrame:
    """Audience size at each threshold bin/100: the counts of that bin and all higher ones.

    A histogram has a fixed number of rows per run, so the per-run window is bounded.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(run).orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
    return hist.select(run, (F.col("bin") / float(bins)).alias("threshold"),
                       F.sum("count").over(w).cast("long").alias("audience"))


def apply_threshold(ranked: DataFrame, thresholds: DataFrame, run: str = RUN,
                    score: str = SCORE) -> DataFrame:
    """Keep rows whose rounded score is at least the run's threshold; never renumber.

    ``thresholds`` is (run_id, similarity_threshold); a null threshold or a run
    without a row keeps every row.
    """
    j = ranked.join(thresholds, run, "left")
    keep = F.col("similarity_threshold").isNull() | (F.col(score) >= F.col("similarity_threshold"))
    return j.filter(keep).drop("similarity_threshold")


def run_summary(scores: DataFrame, thresholds: DataFrame, run: str = RUN,
                customer: str = CUSTOMER, score: str = SCORE) -> DataFrame:
    r = scores.select(run, customer, round_half_even(F.col(score)).alias("_r"))
    j = r.join(thresholds, run, "left")
    above = F.col("similarity_threshold").isNull() | (F.col("_r") >= F.col("similarity_threshold"))
    # One row per (run, customer): the input has its retried writes removed.
    return j.groupBy(run).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(above).alias("above_threshold"),
        F.coalesce(F.avg("_r"), F.lit(0.0)).alias("mean_score"))


def score_ties(scores: DataFrame, run: str = RUN, score: str = SCORE) -> DataFrame:
    agg = scores.groupBy(run).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(score).alias("distinct_raw"),
        F.count_distinct(round_half_even(F.col(score))).alias("distinct_rounded"))
    return agg.select(run, F.col("rows").cast("long"), F.col("distinct_raw").cast("long"),
                      F.col("distinct_rounded").cast("long"),
                      (F.col("rows") - F.col("distinct_rounded")).cast("long").alias("tied_rows"))


def to_result_decimal(c, precision: int, scale: int):
    """Round half away from zero into a fixed decimal, as stored result tables hold scores."""
    return F.round(c.cast(T.DecimalType(38, 18)), scale).cast(T.DecimalType(precision, scale))
