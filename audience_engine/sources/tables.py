"""Readers of the raw input tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audience_engine import settings as S


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(sf_dir, name))


def customers_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, S.CUSTOMERS)


def events_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, S.EVENTS)


def seed_configs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, S.SEED_CONFIGS)


def uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, S.UPLOADS)


def id_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, S.ID_LINKS)


def audience_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, S.RUNS)


def score_staging(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, S.SCORES)
