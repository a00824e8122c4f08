"""Feature jobs: model frame, leakage guard, cleaning, screens, binning, WOE and IV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine import settings as S
from audience_engine.functions.columns import col, trim_whitespace
from audience_engine.operators import clean as cl
from audience_engine.operators import drift
from audience_engine.operators import frame as fr
from audience_engine.operators import woe
from audience_engine.plans.common import (BASELINE_END, LATEST_SNAPSHOT, clean_customer_table,
                                          labelled_frame, raw_customers)
from audience_engine.session import dataset_key, job, work_path, written
from audience_engine.sources.sinks import write_tables

# Forced removals and keeps of the default selection run.
FORCED_REMOVALS = ("MarketingScore",)
FORCED_KEEPS = ("CallResponseScore",)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to check the jobs.
COLD_START_SQL = """
SELECT ClientID, snapshot_date,
       CAST(coalesce(TotalTransactions, 0) + coalesce(NumOnlineTransactions, 0)
            + coalesce(NumMobileAppLogins, 0) + coalesce(BranchVisitFrequency, 0) AS BIGINT)
         AS activity_total,
       coalesce(TotalTransactions, 0) + coalesce(NumOnlineTransactions, 0)
         + coalesce(NumMobileAppLogins, 0) + coalesce(BranchVisitFrequency, 0) <= 0 AS cold_start
FROM customer_profiles
"""

ENTITY_IDS_SQL = """
SELECT CAST(ClientID AS VARCHAR) AS client_id, snapshot_date FROM customer_profiles
"""


@job
def leakage_guard(spark: SparkSession, sf_dir: str) -> DataFrame:
    return fr.leakage_report(spark, raw_customers(spark, sf_dir).columns)


@job
def model_frame(spark: SparkSession, sf_dir: str) -> DataFrame:
    return fr.model_frame(raw_customers(spark, sf_dir))


@job
def entity_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    return fr.entity_ids(raw_customers(spark, sf_dir))


def report_path(spark: SparkSession, sf_dir: str) -> str:
    """Where jobs write what they left out of an input."""
    return work_path(spark, "reports", dataset_key(sf_dir))


@job
def cold_start_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag customers without activity. How many rows that excludes is written as a report."""
    flags = fr.cold_start_flags(raw_customers(spark, sf_dir))
    counts = flags.agg(F.count(F.lit(1)).alias("rows"), F.count_if("cold_start").alias("excluded"))
    write_tables(spark, {"cold_starts": counts}, report_path(spark, sf_dir))
    return flags


# The trained column list used to demonstrate alignment of a candidate table.
ALIGN_DEMO_COLUMNS = ("CreditScore", "Age", "Region", "SavingsGoal", "NetWorth", "HasMutualFunds")


@job
def align_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Candidates in the trained columns. Those that the table lacks are written as a report."""
    aligned, absent = fr.align_columns(clean_customer_table(spark, sf_dir),
                                       ALIGN_DEMO_COLUMNS, keep=(S.ID_COL,))
    write_tables(spark, {"absent_columns": spark.createDataFrame([(c,) for c in absent], "column_name string")},
                 report_path(spark, sf_dir))
    return aligned


def fitted_cleaning(frame: DataFrame, roles: fr.Roles) -> cl.CleaningModel:
    return cl.fit_cleaning(frame, roles.numeric, roles.categorical)


@job
def cap_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    frame, roles = labelled_frame(spark, sf_dir)
    model = cl.fit_cleaning(frame, roles.numeric, ())
    return model.transform(frame, numeric_only=True, fill=False)


@job
def impute_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    frame, roles = labelled_frame(spark, sf_dir)
    model = cl.fit_cleaning(frame, roles.numeric, ())
    return model.transform(frame, numeric_only=True)


@job
def impute_categorical(spark: SparkSession, sf_dir: str) -> DataFrame:
    frame, roles = labelled_frame(spark, sf_dir)
    model = cl.fit_cleaning(frame, (), roles.categorical)
    return model.transform(frame, categorical_only=True)


def saved_cleaning(spark: SparkSession, sf_dir: str, name: str, frame: DataFrame, roles: fr.Roles) -> cl.CleaningModel:
    """Fit caps and fills, save them, and return them as another job would load them."""
    path = work_path(spark, "cleaning", dataset_key(sf_dir), name)
    fitted_cleaning(frame, roles).save(spark, path)
    return cl.CleaningModel.load(spark, path)


@job
def clean_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    frame, roles = labelled_frame(spark, sf_dir)
    return saved_cleaning(spark, sf_dir, "all", frame, roles).report(spark)


@job
def clean_apply(spark: SparkSession, sf_dir: str) -> DataFrame:
    frame, roles = labelled_frame(spark, sf_dir)
    fit_rows = frame.filter(F.col(S.SNAPSHOT_COL) < F.lit(LATEST_SNAPSHOT))
    apply_rows = frame.filter(~(F.col(S.SNAPSHOT_COL) < F.lit(LATEST_SNAPSHOT))
                              | F.col(S.SNAPSHOT_COL).isNull())
    return saved_cleaning(spark, sf_dir, "earlier_snapshots", fit_rows, roles).transform(apply_rows)


@job
def screen_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    frame, roles = labelled_frame(spark, sf_dir)
    return woe.missing_screen(frame, roles.features)


@job
def screen_identical(spark: SparkSession, sf_dir: str) -> DataFrame:
    frame, roles = labelled_frame(spark, sf_dir)
    return woe.identical_screen(frame, roles.features)


def selection(frame: DataFrame, roles: fr.Roles, iv_frame: DataFrame | None = None,
              var_rm=FORCED_REMOVALS, var_kp=FORCED_KEEPS, iv_limit: float = S.IV_LIMIT,
              missing_limit: float = S.MISSING_LIMIT, identical_limit: float = S.IDENTICAL_LIMIT) -> DataFrame:
    ivs = woe.iv_table(iv_frame if iv_frame is not None else frame, roles)
    return woe.select_features(woe.missing_screen(frame, roles.features, missing_limit),
                               woe.identical_screen(frame, roles.features, identical_limit), ivs,
                               iv_limit=iv_limit, var_rm=var_rm, var_kp=var_kp)


@job
def var_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    frame, roles = labelled_frame(spark, sf_dir)
    return selection(frame, roles).orderBy("ordinal").select("feature", "kept", "reason")


@job
def analyze_features(spark: SparkSession, sf_dir: str, iv_limit: float = S.IV_LIMIT, missing_limit: float = S.MISSING_LIMIT,
                     identical_limit: float = S.IDENTICAL_LIMIT) -> DataFrame:
    """Rank every feature by IV and apply the screens. The ranking and the list of removed
    features are written as tables; the ranking is returned."""
    frame, roles = labelled_frame(spark, sf_dir)
    cleaned = fitted_cleaning(frame, roles).transform(frame, keep=(S.MODEL_ID_COL, S.LABEL_COL))
    found = written(selection(frame, roles, cleaned, (), (), iv_limit, missing_limit, identical_limit).orderBy(F.desc("iv"), "feature")
                    .select("feature", "feature_type", "iv", "kept", "reason"), "feature_analysis")
    path = work_path(spark, "feature_analysis", dataset_key(sf_dir))
    write_tables(spark, {"iv_ranking": found, "removed": found.filter("not kept").select("feature", "reason")}, path)
    return spark.read.schema(found.schema).parquet(f"{path}/iv_ranking").orderBy(F.desc("iv"), "feature")


@job
def modeling_table(spark: SparkSession, sf_dir: str, iv_limit: float = 0.01, missing_limit: float = 0.05,
                   identical_limit: float = 0.8, product: str = "term_deposit") -> DataFrame:
    """Write the training table that is left under the given limits: the label and the kept
    features, capped and filled. Returns its columns as they are read back."""
    adapter = fr.adapter_for(product)
    frame = fr.training_frame(raw_customers(spark, sf_dir), adapter)
    roles = fr.feature_roles(frame)
    cleaned = fitted_cleaning(frame, roles).transform(frame, keep=(S.LABEL_COL,))
    chosen = selection(frame, roles, cleaned, (), (), iv_limit, missing_limit, identical_limit).filter("kept")
    kept = {r["feature"] for r in chosen.select("feature").collect()}
    narrowed = [f for f in frame.columns if f in kept]
    path = work_path(spark, "modeling_tables", dataset_key(sf_dir), product)
    cleaned.select(S.LABEL_COL, *[col(f) for f in narrowed]).write.mode("overwrite").parquet(path)
    table = spark.read.parquet(path)
    cells = [F.struct(F.lit(k).alias("position"), col(c).cast("string").alias("value")) for k, c in enumerate(table.columns)]
    distinct = (table.select(F.inline(F.array(*cells))).distinct().groupBy("position")
                .agg(F.count("value").alias("distinct_values")))
    columns = spark.createDataFrame([(k, *c) for k, c in enumerate(table.dtypes)],
                                    "position int, column_name string, column_type string")
    return (columns.crossJoin(table.agg(F.count(F.lit(1)).alias("rows"))).join(distinct, "position", "left")
            .select("position", "column_name", "column_type", "rows", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"))
            .orderBy("position"))


def _numeric_long(spark: SparkSession, sf_dir: str):
    frame, roles = labelled_frame(spark, sf_dir)
    return woe.numeric_triples(frame, roles.numeric)


@job
def bin_quantile(spark: SparkSession, sf_dir: str) -> DataFrame:
    long = _numeric_long(spark, sf_dir)
    return woe.bin_counts(long, woe.quantile_edges(long))


@job
def bin_equal_width(spark: SparkSession, sf_dir: str) -> DataFrame:
    long = _numeric_long(spark, sf_dir)
    return woe.bin_counts(long, woe.equal_width_edges(long))


@job
def woe_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    long = _numeric_long(spark, sf_dir)
    return woe.woe_numeric(long, woe.quantile_edges(long))


@job
def woe_categorical(spark: SparkSession, sf_dir: str) -> DataFrame:
    frame, roles = labelled_frame(spark, sf_dir)
    return woe.woe_categorical(woe.categorical_triples(frame, roles.categorical))


@job
def iv_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    frame, roles = labelled_frame(spark, sf_dir)
    return woe.iv_ranking(woe.iv_table(frame, roles))


@job
def iv_ranking_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    frame, roles = labelled_frame(spark, sf_dir)
    return woe.iv_table(frame, roles, approx_accuracy=10_000).select("feature", "feature_type", "iv")


def _drift_periods(frame: DataFrame) -> DataFrame:
    """The rows of the first quarter, marked as ``_baseline``, and those of the latest snapshot."""
    first_quarter = F.col(S.SNAPSHOT_COL) <= F.lit(BASELINE_END)
    return frame.filter(first_quarter | (F.col(S.SNAPSHOT_COL) >= F.lit(LATEST_SNAPSHOT))).withColumn("_baseline", first_quarter)


@job
def psi_drift(spark: SparkSession, sf_dir: str, alert: float = 0.25) -> DataFrame:
    """Population stability of every feature between the first quarter and the latest snapshot."""
    frame, roles = labelled_frame(spark, sf_dir)
    found = drift.stability(drift.period_counts(_drift_periods(frame), roles, "_baseline"), ["feature"])
    features = spark.createDataFrame(list(enumerate(roles.features)), "ordinal int, feature string")
    psi = F.coalesce("psi", F.lit(0.0))
    return features.join(found, "feature", "left").orderBy("ordinal").select(
        "feature", psi.alias("psi"), (psi > alert).alias("alert"))


# Segment names that stand for none, in lower case.
NO_SEGMENT = ("", "na", "n/a", "null", "none", "nan")


@job
def feature_drift_by_segment(spark: SparkSession, sf_dir: str, segment: str = "CustomerSegment",
                             alert: float = 0.25) -> DataFrame:
    """Population stability of every feature within each customer segment, beside its overall one.

    Periods are those of ``psi_drift``. Case and white space around a segment's name don't matter.
    """
    frame, roles = labelled_frame(spark, sf_dir)
    measured = fr.Roles(roles.numeric, tuple(f for f in roles.categorical if f != segment))
    name = F.lower(trim_whitespace(col(segment)))
    rows = _drift_periods(frame).withColumn("_segment", F.when(~name.isin(*NO_SEGMENT), name))
    return drift.drift_by_group(rows, measured, "_baseline", "_segment").select(
        F.col("_segment").alias("segment"), "feature", "baseline_rows", "current_rows", "psi",
        F.coalesce(F.col("psi") > alert, F.lit(False)).alias("alert"), "overall_psi")


@job
def category_contract(spark: SparkSession, sf_dir: str, threshold: int = 20) -> DataFrame:
    """Low-cardinality integer columns as categories, and the share of unseen levels."""
    clean = clean_customer_table(spark, sf_dir)
    ints = [f.name for f in clean.schema.fields
            if f.dataType.simpleString() == "bigint" and f.name != S.TARGET_COL]
    is_train = F.col(S.SNAPSHOT_COL) < F.lit(LATEST_SNAPSHOT)
    pairs = [F.struct(F.lit(c).alias("column_name"), col(c).alias("value")) for c in ints]
    long = clean.select(is_train.alias("train"), F.inline(F.array(*pairs)))
    # Every column counts, also one that is all null in training and has no level.
    levels = long.groupBy("column_name").agg(
        F.count_distinct(F.when(F.col("train"), F.col("value"))).alias("levels"))
    cats = levels.filter(F.col("levels") <= threshold)
    seen = (long.filter(F.col("train") & F.col("value").isNotNull())
            .select("column_name", "value").distinct()
            .join(cats.select("column_name"), "column_name", "left_semi")
            .withColumn("_seen", F.lit(True)))
    scoring = long.filter(~F.col("train") | F.col("train").isNull()) \
        .join(cats.select("column_name"), "column_name", "left_semi")
    flagged = scoring.join(seen, ["column_name", "value"], "left").groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("value").isNotNull() & F.col("_seen").isNull()).alias("_unseen"))
    return cats.join(flagged, "column_name", "left").select(
        "column_name", F.col("levels").cast("long").alias("levels"),
        F.when(F.coalesce(F.col("_n"), F.lit(0)) > 0, F.col("_unseen") / F.col("_n"))
        .otherwise(0.0).alias("unseen_share"))
