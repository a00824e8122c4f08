"""Candidate-list jobs: latest snapshots per audience, id resolution and pool counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audience_engine import settings as S
from audience_engine.operators import candidates as cd
from audience_engine.plans.common import clean_customer_table
from audience_engine.session import dataset_key, job, work_path
from audience_engine.sources import store, tables


def snapshot_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cd.latest_uploads(tables.uploads(spark, sf_dir))


@job
def candidate_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save each audience's latest upload as its snapshot, replacing the earlier one."""
    path = work_path(spark, "candidates", dataset_key(sf_dir))
    rows = snapshot_rows(spark, sf_dir).select("process_id", "upload_id", "uploaded_at", "row_no", "raw_id", "id_type")
    saved = store.publish(rows, path, ["process_id"])
    return store.read(spark, path, rows.schema, ["process_id"], saved)


def matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    clean = clean_customer_table(spark, sf_dir)
    return cd.candidate_matches(snapshot_rows(spark, sf_dir), tables.id_links(spark, sf_dir),
                                clean.select(S.ID_COL))


@job
def resolve_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cd.resolved(matches(spark, sf_dir))


@job
def candidate_pool(spark: SparkSession, sf_dir: str) -> DataFrame:
    clean = clean_customer_table(spark, sf_dir)
    m = cd.candidate_matches(snapshot_rows(spark, sf_dir), tables.id_links(spark, sf_dir),
                             clean.select(S.ID_COL))
    return cd.pool_counts(m, clean)
