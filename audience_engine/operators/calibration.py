"""Calibrated scores: what share of the customers with such a score really subscribed.

Raw scores of two runs can't be compared. Isotonic regression turns each run's scores into
rates learned from its labelled customers that never fall as the score rises. Where a higher
score has a lower rate than the one before it, both are pooled, until no such pair is left.

Pooling may start anywhere, so each task pools its own range of a run's scores, and one
task for each run then pools what is left. That is little: pooled rates rise strictly and
are fractions of whole customers, so n customers leave at most some n^(2/3) of them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.session import written

# Executors get this module's functions with each job, so the package needn't be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEP_SCHEMA = "run_id string, low double, n long, positives long"
CHUNK_SCHEMA = "run_id string, chunk int, lows array<double>, rates array<double>"
STEPS_IN_CHUNK = 256


def pool(steps: Iterable[tuple[float, int, int]]) -> list[tuple[float, int, int]]:
    """Pool steps of (lowest score, customers, positives), given by rising score, until their rates rise."""
    pooled: list[tuple[float, int, int]] = []
    for low, n, positives in steps:
        # Whole numbers are compared, so no rounding decides.
        while pooled and pooled[-1][2] * n >= positives * pooled[-1][1]:
            low, more, ones = pooled.pop()
            n, positives = n + more, positives + ones
        pooled.append((low, n, positives))
    return pooled


def _pool_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (row for batch in batches
            for row in zip(*(batch[c].tolist() for c in ("run_id", "low", "n", "positives"))))
    for run, steps in groupby(rows, key=itemgetter(0)):
        yield pd.DataFrame([(run, *step) for step in pool(step[1:] for step in steps)],
                           columns=["run_id", "low", "n", "positives"])


def _pool_run(steps: pd.DataFrame) -> pd.DataFrame:
    run = steps["run_id"].iloc[0]
    ordered = steps.sort_values("low")
    pooled = pool(zip(*(ordered[c].tolist() for c in ("low", "n", "positives"))))
    chunks = [pooled[k:k + STEPS_IN_CHUNK] for k in range(0, len(pooled), STEPS_IN_CHUNK)]
    return pd.DataFrame([(run, k, [s[0] for s in chunk], [s[2] / s[1] for s in chunk]) for k, chunk in enumerate(chunks, 1)],
                        columns=["run_id", "chunk", "lows", "rates"])


def fit_calibration(labelled: DataFrame) -> DataFrame:
    """The rising steps of each run, learned from (run_id, similarity_score, label) rows.

    A row holds up to 256 steps in order: the lowest score of each and its rate.
    """
    counts = labelled.groupBy("run_id", F.col("similarity_score").alias("low")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("positives"))
    ranges = counts.repartitionByRange("run_id", "low").sortWithinPartitions("run_id", "low")
    return ranges.mapInPandas(_pool_range, STEP_SCHEMA).groupBy("run_id").applyInPandas(_pool_run, CHUNK_SCHEMA)


def calibrate(scores: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add each score's rate. Scores below all labelled ones take the lowest rate; without
    labelled customers a run has no rates.

    A score looks for its chunk of steps first and then for its step, so a long list of steps
    is never searched for each customer. Both tables are small as a rule and then broadcast.
    """
    chunks = written(fit_calibration(labelled), "calibration")
    starts = chunks.groupBy("run_id").agg(F.sort_array(F.collect_list(F.get("lows", F.lit(0)))).alias("starts"))

    def last_not_above(lows: str):
        return F.greatest(F.size(F.filter(lows, lambda low: low <= F.col("similarity_score"))), F.lit(1))

    placed = scores.join(starts, "run_id", "left").withColumn("chunk", last_not_above("starts"))
    return placed.join(chunks, ["run_id", "chunk"], "left").select(
        *[F.col(c) for c in scores.columns], F.get("rates", last_not_above("lows") - 1).alias("calibrated_score"))
