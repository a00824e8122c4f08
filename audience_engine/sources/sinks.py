"""Writers of result tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def write_tables(spark: SparkSession, named: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write each table to ``root/<name>`` as Parquet, replacing an earlier write.

    Returns one row per table with the row count read back from storage.
    """
    rows = []
    for name, df in named.items():
        path = f"{root}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table string, rows bigint")
