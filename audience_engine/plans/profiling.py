"""Profile jobs over the customer table, and the sink that stores them."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from audience_engine.operators import profile as pf
from audience_engine.plans.common import raw_customers
from audience_engine.session import dataset_key, job, work_path
from audience_engine.sources.sinks import write_tables


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to check the jobs.
TARGET_DISTRIBUTION_SQL = """
SELECT TermDepositSubscribed AS target, CAST(count(*) AS BIGINT) AS count,
       round_even(count(*) * 100.0 / (SELECT count(*) FROM customer_profiles), 4) AS rate_pct
FROM customer_profiles GROUP BY TermDepositSubscribed
"""


def _input(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pf.profile_input(raw_customers(spark, sf_dir))


@job
def profile_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pf.overview(_input(spark, sf_dir))


@job
def target_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pf.target_distribution(_input(spark, sf_dir))


@job
def profile_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pf.missing_table(_input(spark, sf_dir))


@job
def profile_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pf.numeric_stats(_input(spark, sf_dir))


@job
def profile_numeric_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pf.numeric_percentiles_approx(_input(spark, sf_dir))


@job
def profile_categorical(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pf.categorical_table(_input(spark, sf_dir))


@job
def target_crosstab(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pf.target_crosstab(_input(spark, sf_dir))


@job
def segment_crosstab(spark: SparkSession, sf_dir: str, target: str = "CustomerSegment") -> DataFrame:
    """Every categorical column against the customer segment."""
    return pf.crosstab_of_values(_input(spark, sf_dir), target)


@job
def profile_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the five profile tables, each replacing its earlier write; report row counts."""
    raw = raw_customers(spark, sf_dir)
    out = work_path(spark, "profiles", dataset_key(sf_dir))
    return write_tables(spark, pf.profile_tables(raw), out)


@job
def profile_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile end to end from one read of the table: the input is persisted once."""
    raw = raw_customers(spark, sf_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = work_path(spark, "profile_report", dataset_key(sf_dir))
        result = write_tables(spark, pf.profile_tables(raw), out)
        return result
    finally:
        raw.unpersist()
