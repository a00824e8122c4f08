"""Inputs shared by the jobs: raw and clean customers, the training frame and its roles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine import settings as S
from audience_engine.operators.frame import Roles, feature_roles, training_frame
from audience_engine.session import dataset_key, work_path
from audience_engine.sources import tables
from audience_engine.sources.customers import clean_customers

# Bumped whenever the cleaning rules change, so an older materialised table is never read.
CLEAN_TAG = "clean-v1"

# Snapshot dates that split the monthly extracts: the latest extraction and the
# end of the first quarter (the baseline of drift checks).
LATEST_SNAPSHOT = dt.date(2026, 6, 30)
BASELINE_END = dt.date(2026, 3, 31)


def raw_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.customers_raw(spark, sf_dir)


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Size, file count and modification time of an input, to key derived tables."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    return f"{summary.getLength()}-{summary.getFileCount()}-{fs.getFileStatus(p).getModificationTime()}"


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def clean_customer_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The clean customer table: one current, normalised row per customer.

    Building it takes three shuffles over every column, and most jobs start
    from it, so it is written once per input (keyed by the input's size and
    modification time) under the shared work folder and read back as a
    column-pruned Parquet scan by every later job.
    """
    source = tables.table_path(sf_dir, S.CUSTOMERS)
    key = f"{dataset_key(sf_dir)}-{input_fingerprint(spark, source)}"
    path = work_path(spark, "clean_customers", CLEAN_TAG, key)
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(marker):
        clean_customers(tables.customers_raw(spark, sf_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def labelled_frame(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, Roles]:
    """The training frame (labelled model-frame rows) and its feature roles."""
    frame = training_frame(tables.customers_raw(spark, sf_dir))
    return frame, feature_roles(frame)


def dedup_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged scores with retried writes removed: one row per (run_id, customer_id)."""
    return tables.score_staging(spark, sf_dir).dropDuplicates(["run_id", "customer_id"])


def labelled_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct staged scores joined to the known labels of the clean customer table."""
    scores = dedup_scores(spark, sf_dir).select("run_id", "customer_id", "similarity_score")
    labels = clean_customer_table(spark, sf_dir).select(
        F.col(S.ID_COL).alias("customer_id"), F.col(S.TARGET_COL).alias("label")) \
        .filter(F.col("label").isNotNull())
    return scores.join(labels, "customer_id")
