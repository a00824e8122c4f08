"""Jobs over stored score versions: ranks, histograms, summaries, metrics and stores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience_engine import settings as S
from audience_engine.functions.columns import round_half_even, score_grid
from audience_engine.operators import calibration
from audience_engine.operators import metrics as mt
from audience_engine.operators import events as ev
from audience_engine.operators import ordering, run_review
from audience_engine.operators.model import path_exists
from audience_engine.operators import scoring as sc
from audience_engine.plans.common import clean_customer_table, dedup_scores, input_fingerprint, labelled_scores
from audience_engine.session import dataset_key, job, work_path
from audience_engine.sources import store, tables

TOP_N = 20
MAX_TOP_N = 500
# Channel events have all arrived up to this day.
EVENTS_COMPLETE_UNTIL = dt.date(2026, 7, 1)

# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to check the jobs.
RANKED_SCORES_SQL = """
WITH s AS (SELECT DISTINCT run_id, customer_id, similarity_score FROM score_staging),
r AS (SELECT run_id, customer_id, round_even(similarity_score * 10000, 0) / 10000 AS similarity_score
      FROM s)
SELECT run_id, customer_id, similarity_score,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY similarity_score DESC, customer_id)
            AS BIGINT) AS rank
FROM r
"""

THRESHOLD_FILTER_SQL = f"""
WITH ranked AS ({RANKED_SCORES_SQL})
SELECT r.run_id, r.customer_id, r.similarity_score, r.rank
FROM ranked r LEFT JOIN audience_runs a ON a.version_id = r.run_id
WHERE a.similarity_threshold IS NULL OR r.similarity_score >= a.similarity_threshold
"""

TOP_SCORES_SQL = f"""
WITH ranked AS ({RANKED_SCORES_SQL})
SELECT run_id, rank, customer_id, similarity_score FROM ranked WHERE rank <= 20
"""

SCORE_HISTOGRAM_SQL = """
WITH s AS (SELECT DISTINCT run_id, customer_id, similarity_score FROM score_staging),
k AS (SELECT run_id, CAST(round_even(similarity_score * 10000, 0) AS BIGINT) AS k FROM s),
c AS (SELECT run_id, LEAST(k // 100, 99) AS bin, count(*) AS cnt FROM k
      WHERE k BETWEEN 0 AND 10000 GROUP BY ALL),
g AS (SELECT r.run_id, b.range AS bin FROM (SELECT DISTINCT run_id FROM score_staging) r,
      range(100) b)
SELECT g.run_id, CAST(g.bin AS INTEGER) AS bin, CAST(g.bin AS DOUBLE) / 100 AS lower,
       CAST(g.bin + 1 AS DOUBLE) / 100 AS upper, CAST(coalesce(c.cnt, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON g.run_id = c.run_id AND g.bin = c.bin
"""

THRESHOLD_COUNTS_SQL = f"""
WITH h AS ({SCORE_HISTOGRAM_SQL})
SELECT run_id, CAST(bin AS DOUBLE) / 100 AS threshold,
       CAST(sum(count) OVER (PARTITION BY run_id ORDER BY bin DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS audience
FROM h
"""

COMPETITION_RANK_SQL = """
WITH s AS (SELECT DISTINCT run_id, customer_id, similarity_score FROM score_staging)
SELECT run_id, customer_id,
       CAST(rank() OVER (PARTITION BY run_id ORDER BY similarity_score DESC) AS BIGINT) AS score_rank,
       coalesce(CAST(percent_rank() OVER (PARTITION BY run_id ORDER BY similarity_score DESC)
                AS DOUBLE), 0.0) AS score_pct
FROM s
"""

SCORE_TIES_SQL = """
WITH s AS (SELECT DISTINCT run_id, customer_id, similarity_score FROM score_staging)
SELECT run_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT similarity_score) AS BIGINT) AS distinct_raw,
       CAST(count(DISTINCT round_even(similarity_score * 10000, 0)) AS BIGINT) AS distinct_rounded,
       CAST(count(*) - count(DISTINCT round_even(similarity_score * 10000, 0)) AS BIGINT) AS tied_rows
FROM s GROUP BY run_id
"""

RUN_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT run_id, customer_id, similarity_score FROM score_staging),
r AS (SELECT s.run_id, round_even(similarity_score * 10000, 0) / 10000 AS rs,
             a.similarity_threshold AS t
      FROM s LEFT JOIN audience_runs a ON a.version_id = s.run_id)
SELECT run_id, CAST(count(*) AS BIGINT) AS scored,
       CAST(count(*) FILTER (WHERE t IS NULL OR rs >= t) AS BIGINT) AS above_threshold,
       coalesce(avg(rs), 0.0) AS mean_score
FROM r GROUP BY run_id
"""

RUN_HISTORY_SQL = """
WITH n AS (
  SELECT version_id, process_id, process_name, status, created_at,
         CAST(row_number() OVER (PARTITION BY process_id ORDER BY created_at DESC, version_id DESC)
              AS BIGINT) AS run_no,
         CAST(count(*) OVER (PARTITION BY process_id) AS BIGINT) AS runs
  FROM audience_runs)
SELECT n.*, l.version_id AS latest_version_id, l.status AS latest_status
FROM n JOIN n l ON l.process_id = n.process_id AND l.run_no = 1
"""

QUALITY_GATE_SQL = """
WITH c AS (
  SELECT version_id, process_id, auc,
         lag(auc) OVER (PARTITION BY process_id ORDER BY created_at, version_id) AS prev_auc
  FROM audience_runs WHERE status = 'completed')
SELECT version_id, process_id, auc, prev_auc,
       (auc IS NULL OR auc < 0.6) AS low_auc,
       coalesce(auc > 0.98, false) AS suspicious_auc,
       coalesce(prev_auc - auc > 0.05, false) AS auc_fall,
       (auc IS NULL OR auc < 0.6) OR coalesce(auc > 0.98, false)
         OR coalesce(prev_auc - auc > 0.05, false) AS withheld
FROM c
"""


def _thresholds(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.audience_runs(spark, sf_dir).select(
        F.col("version_id").alias("run_id"), "similarity_threshold")


@job
def score_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sc.rank_scores(dedup_scores(spark, sf_dir))


HISTOGRAM_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("bin", T.IntegerType()), T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()), T.StructField("count", T.LongType())])


def _histogram_path(spark: SparkSession, sf_dir: str) -> str:
    """Where the histograms of these scores are kept; changed scores have others."""
    scores = input_fingerprint(spark, tables.table_path(sf_dir, S.SCORES))
    return work_path(spark, "histograms", f"{dataset_key(sf_dir)}-{scores}")


@job
def score_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store each run's histogram and read it back."""
    path = _histogram_path(spark, sf_dir)
    saved = store.publish(sc.histogram(dedup_scores(spark, sf_dir)), path, ["run_id"])
    return store.read(spark, path, HISTOGRAM_SCHEMA, ["run_id"], saved)


@job
def top_scores(spark: SparkSession, sf_dir: str, top_n: int = TOP_N) -> DataFrame:
    if not 1 <= top_n <= MAX_TOP_N:
        raise ValueError(f"top_n must lie in 1..{MAX_TOP_N}")
    rounded = dedup_scores(spark, sf_dir).select(
        "run_id", "customer_id", round_half_even(F.col("similarity_score")).alias("similarity_score"))
    # Spark keeps the first rows of each run in every task before it shuffles them, so
    # neither a large run nor a common score gathers in one task.
    best_first = Window.partitionBy("run_id").orderBy(F.desc("similarity_score"), "customer_id")
    return (rounded.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= top_n)
            .select("run_id", F.col("rank").cast("long"), "customer_id", "similarity_score"))


@job
def conversion_report(spark: SparkSession, sf_dir: str, complete_until: dt.date = EVENTS_COMPLETE_UNTIL) -> DataFrame:
    """How many of each run's best fifth, and of its others, made a deposit in the 30 days after."""
    events = ev.distinct_events(tables.events_raw(spark, sf_dir), "client_id", "event_type", "event_ts", "amount")
    deposits = events.filter((F.col("event_type") == "deposit") & (F.col("amount") > 0) & ~F.isnan("amount"))
    return run_review.conversion_report(dedup_scores(spark, sf_dir), deposits, complete_until)


@job
def score_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drift of each run's scores against the previous run of its config."""
    return run_review.score_drift(dedup_scores(spark, sf_dir))


@job
def calibrated_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each run's scores as subscription rates, so that runs can be compared."""
    scores = dedup_scores(spark, sf_dir).select("run_id", "customer_id", "similarity_score")
    return calibration.calibrate(scores, labelled_scores(spark, sf_dir))


@job
def rank_percentile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sc.competition_rank(dedup_scores(spark, sf_dir))


@job
def threshold_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audience sizes from the stored histograms, without reading a score where they exist."""
    path = _histogram_path(spark, sf_dir)
    if not path_exists(spark, f"{path}/versions") or store.read(spark, path, HISTOGRAM_SCHEMA, ["run_id"]).isEmpty():
        score_histogram(spark, sf_dir)
    return sc.threshold_counts(store.read(spark, path, HISTOGRAM_SCHEMA, ["run_id"]))


@job
def threshold_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sc.apply_threshold(score_rank(spark, sf_dir), _thresholds(spark, sf_dir)).select(
        "run_id", "customer_id", "similarity_score", "rank")


@job
def run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sc.run_summary(dedup_scores(spark, sf_dir), _thresholds(spark, sf_dir))


@job
def score_ties(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sc.score_ties(dedup_scores(spark, sf_dir))


def _labelled(spark: SparkSession, sf_dir: str) -> DataFrame:
    return labelled_scores(spark, sf_dir).withColumnRenamed("similarity_score", "score")


@job
def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mt.roc_auc(_labelled(spark, sf_dir), ["run_id"])


@job
def average_precision(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mt.average_precision(_labelled(spark, sf_dir), ["run_id"])


@job
def ks_statistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mt.ks_statistic(_labelled(spark, sf_dir), ["run_id"])


@job
def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mt.confusion(_labelled(spark, sf_dir), ["run_id"]).select(
        "run_id", *[F.col(c).cast("long").alias(c) for c in ("tn", "fp", "fn", "tp")])


@job
def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mt.classification_report(_labelled(spark, sf_dir), ["run_id"])


@job
def lift_at_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mt.lift_at_k(_labelled(spark, sf_dir), ["run_id"], "customer_id")


@job
def audience_compare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per run and score band: customers, profile coverage, mean age and income."""
    scores = dedup_scores(spark, sf_dir)
    band = F.least(F.floor(score_grid(F.col("similarity_score")) / 1000), F.lit(9)).cast("int")
    clean = clean_customer_table(spark, sf_dir).select(
        F.col(S.ID_COL).alias("customer_id"), "Age", "AnnualIncome", F.lit(1).alias("_has"))
    j = scores.select("run_id", "customer_id", band.alias("band")).join(clean, "customer_id", "left")
    return j.groupBy("run_id", "band").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("_has").alias("with_profile"),
        F.avg("Age").alias("mean_age"), F.avg("AnnualIncome").alias("mean_income"))


def run_order(scores: DataFrame) -> DataFrame:
    """Runs of each config in order of their first score write, ties by run id, with the
    previous run.  One row per run: a small table."""
    runs = scores.groupBy("config_id", "run_id").agg(F.min("scored_at").alias("_start"))
    w = Window.partitionBy("config_id").orderBy("_start", "run_id")
    return runs.select("config_id", "run_id", "_start",
                       F.lag("run_id").over(w).alias("previous_run_id"))


@job
def score_agreement(spark: SparkSession, sf_dir: str, top_cap: int = 10_000) -> DataFrame:
    """Each run against the previous run of its config: changes, differences, top-N overlap."""
    scores = dedup_scores(spark, sf_dir).select("run_id", "customer_id", "config_id",
                                                "similarity_score", "scored_at")
    pairs = run_order(scores).filter(F.col("previous_run_id").isNotNull()) \
        .select("run_id", "previous_run_id")
    cur = scores.select("run_id", "customer_id", F.col("similarity_score").alias("s"))
    prev = scores.select(F.col("run_id").alias("previous_run_id"), "customer_id",
                         F.col("similarity_score").alias("p"))
    common = cur.join(pairs, "run_id").join(prev, ["previous_run_id", "customer_id"])
    diffs = common.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("common"),
        F.avg((round_half_even(F.col("s")) != round_half_even(F.col("p"))).cast("double"))
        .alias("changed_share"),
        F.avg(F.abs(F.col("s") - F.col("p"))).alias("mean_abs_diff"),
        F.max(F.abs(F.col("s") - F.col("p"))).alias("max_abs_diff"))
    ranked = sc.rank_scores(scores)
    sizes = scores.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"))
    sized = (pairs.join(sizes, "run_id")
             .join(sizes.select(F.col("run_id").alias("previous_run_id"), F.col("_n").alias("_np")),
                   "previous_run_id")
             .select("run_id", "previous_run_id",
                     F.least(F.lit(top_cap), F.col("_n"), F.col("_np")).alias("m")))
    top_cur = ranked.join(sized, "run_id").filter(F.col("rank") <= F.col("m")) \
        .select("run_id", "previous_run_id", "customer_id", "m")
    top_prev = ranked.select(F.col("run_id").alias("previous_run_id"), "customer_id",
                             F.col("rank").alias("_prank"))
    overlap = top_cur.join(top_prev, ["previous_run_id", "customer_id"]) \
        .filter(F.col("_prank") <= F.col("m")).groupBy("run_id").agg(F.count(F.lit(1)).alias("_ov"))
    out = sized.join(diffs, "run_id", "left").join(overlap, "run_id", "left")
    return out.select(
        "run_id", "previous_run_id",
        F.coalesce(F.col("common"), F.lit(0)).cast("long").alias("common"),
        "changed_share", "mean_abs_diff", "max_abs_diff",
        F.when(F.col("m") > 0, F.coalesce(F.col("_ov"), F.lit(0)) / F.col("m")).alias("top_overlap"))


# ---------------------------------------------------------------------------------------
# Stores


@job
def score_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store every run's full score table by version, then read all versions back."""
    path = work_path(spark, "score_versions", dataset_key(sf_dir))
    scores = dedup_scores(spark, sf_dir).select(
        "run_id", "customer_id", "config_id", "batch_date", "similarity_score", "scored_at")
    saved = store.publish(scores, path, ["run_id"])
    return store.read(spark, path, scores.schema, ["run_id"], saved)


def batch_results(scores: DataFrame) -> DataFrame:
    """The published batch table: per (config_id, batch_date) the rows of its last run,
    scores as decimal(9,8), competition rank and percent rank within the batch."""
    runs = scores.groupBy("config_id", "batch_date", "run_id").agg(
        F.min("scored_at").alias("_start"))
    last = runs.groupBy("config_id", "batch_date").agg(
        F.max_by("run_id", F.struct("_start", "run_id")).alias("run_id"))
    rows = scores.join(last, ["config_id", "batch_date", "run_id"], "left_semi")
    dec = sc.to_result_decimal(F.col("similarity_score"), 9, 8)
    base = rows.select("config_id", "batch_date", "customer_id", dec.alias("similarity_score"))
    bucket = (-F.floor(F.col("similarity_score").cast("double") * S.SCORE_GRID)).cast("long")
    ranked = ordering.competition_ranks(base, ["config_id", "batch_date"], bucket,
                                        "similarity_score", name="score_rank")
    sizes = base.groupBy("config_id", "batch_date").agg(F.count(F.lit(1)).alias("_n"))
    j = ranked.join(sizes, ["config_id", "batch_date"])
    pct = F.when(F.col("_n") > 1, (F.col("score_rank") - 1).cast("decimal(20,0)")
                 / (F.col("_n") - 1).cast("decimal(20,0)")).otherwise(F.lit(0).cast("decimal(20,0)"))
    return j.select("config_id", "batch_date", "customer_id", "similarity_score",
                    F.col("score_rank").cast("int").alias("score_rank"),
                    sc.to_result_decimal(pct, 7, 6).alias("score_pct"))


BATCH_KEYS = ["config_id", "batch_date"]
BATCH_SCHEMA = T.StructType([
    T.StructField("config_id", T.LongType()), T.StructField("batch_date", T.DateType()),
    T.StructField("customer_id", T.StringType()), T.StructField("similarity_score", T.DecimalType(9, 8)),
    T.StructField("score_rank", T.IntegerType()), T.StructField("score_pct", T.DecimalType(7, 6))])


def publish_batches(scores: DataFrame, path: str) -> str:
    """Write batch results by config_id and batch_date, replacing only the batches being
    (re)published. Returns the write's id."""
    return store.publish(batch_results(scores), path, BATCH_KEYS)


@job
def batch_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    path = work_path(spark, "batch_results", dataset_key(sf_dir))
    return read_batches(spark, path, publish_batches(dedup_scores(spark, sf_dir), path))


def read_batches(spark: SparkSession, path: str, write_id: str | None = None) -> DataFrame:
    """The published batch table, or the part of it that one write published."""
    return store.read(spark, path, BATCH_SCHEMA, BATCH_KEYS, write_id)


# Retention of published batches: twelve months before the as-of date.
RETENTION_AS_OF = dt.date(2027, 4, 1)
RETENTION_MONTHS = 12


@job
def batch_retention(spark: SparkSession, sf_dir: str, as_of: dt.date = RETENTION_AS_OF,
                    months: int = RETENTION_MONTHS) -> DataFrame:
    """Publish the batches, then drop every batch partition older than the retention period."""
    path = work_path(spark, "batch_retention", dataset_key(sf_dir))
    saved = publish_batches(dedup_scores(spark, sf_dir), path)
    store.drop_versions(spark, path, BATCH_KEYS, F.col("batch_date").cast("date") < F.add_months(F.lit(as_of), -months))
    kept = read_batches(spark, path, saved)
    return kept.groupBy("config_id", "batch_date").agg(F.count(F.lit(1)).cast("long").alias("rows"))


@job
def split_export(spark: SparkSession, sf_dir: str, max_rows: int = 10_000) -> DataFrame:
    """Export each version's ranked scores to its own folder, at most ``max_rows`` per file."""
    path = work_path(spark, "exports", dataset_key(sf_dir))
    ranked = score_rank(spark, sf_dir)
    saved = store.publish(ranked, path, ["run_id"], max_records_per_file=max_rows)
    exported = store.read(spark, path, ranked.schema, ["run_id"], saved, with_file=True)
    return (exported.groupBy("run_id", "file").agg(F.count(F.lit(1)).alias("in_file"))
            .groupBy("run_id").agg(F.sum("in_file").alias("rows"), F.count(F.lit(1)).alias("files"),
                                   F.max("in_file").alias("largest_file")))


# ---------------------------------------------------------------------------------------
# Run log


@job
def run_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Versions newest first per audience, with the audience's latest version and status.

    The run log holds one row per version; its per-audience window is small.
    """
    runs = tables.audience_runs(spark, sf_dir)
    w = Window.partitionBy("process_id").orderBy(F.desc("created_at"), F.desc("version_id"))
    wall = Window.partitionBy("process_id")
    numbered = runs.select("version_id", "process_id", "process_name", "status", "created_at",
                           F.row_number().over(w).cast("long").alias("run_no"),
                           F.count(F.lit(1)).over(wall).cast("long").alias("runs"))
    latest = numbered.filter(F.col("run_no") == 1).select(
        "process_id", F.col("version_id").alias("latest_version_id"),
        F.col("status").alias("latest_status"))
    return numbered.join(latest, "process_id").select(
        "version_id", "process_id", "process_name", "status", "created_at", "run_no", "runs",
        "latest_version_id", "latest_status")


@job
def quality_gate(spark: SparkSession, sf_dir: str, floor: float = 0.6, ceiling: float = 0.98,
                 max_fall: float = 0.05) -> DataFrame:
    """Flag completed runs with a low, suspiciously high or falling AUC; it only reports."""
    runs = tables.audience_runs(spark, sf_dir).filter(F.col("status") == "completed")
    w = Window.partitionBy("process_id").orderBy("created_at", "version_id")
    j = runs.select("version_id", "process_id", "auc", F.lag("auc").over(w).alias("prev_auc"))
    low = F.col("auc").isNull() | (F.col("auc") < floor)
    high = F.coalesce(F.col("auc") > ceiling, F.lit(False))
    fall = F.coalesce((F.col("prev_auc") - F.col("auc")) > max_fall, F.lit(False))
    return j.select("version_id", "process_id", "auc", "prev_auc", low.alias("low_auc"),
                    high.alias("suspicious_auc"), fall.alias("auc_fall"),
                    (low | high | fall).alias("withheld"))
