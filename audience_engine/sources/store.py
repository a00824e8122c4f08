"""Published results, kept by version, of which readers see finished ones only.

Every write goes to a folder of its own, partitioned by the version's key columns (a run,
an audience, a config and its batch date). When all rows are there, one small file is added
to the list of finished versions. Readers follow that list and take each version from its
latest write, so they never see half a write, an earlier write never shows through, and
several jobs can publish at once. Reading one version opens that version's files only.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE = "write_id"


def _fields(keys: Sequence[str], *more: tuple[str, T.DataType]) -> T.StructType:
    """Key columns as text: Spark guesses the types of partition values, which turns 007 into 7."""
    return T.StructType([*[T.StructField(k, T.StringType()) for k in keys], *[T.StructField(n, t) for n, t in more]])


def _announce(versions: DataFrame, path: str, keys: Sequence[str], write_id: str, dropped: bool) -> None:
    """Add the versions to the list of finished ones, in a single file."""
    versions.select(*[F.col(k).cast("string").alias(k) for k in keys], F.lit(time.time_ns()).alias("published"),
                    F.lit(dropped).alias("dropped")).coalesce(1).write.parquet(f"{path}/versions/{WRITE}={write_id}")


def publish(df: DataFrame, path: str, keys: Sequence[str], max_records_per_file: int | None = None) -> str:
    """Store ``df`` as the new state of every version it holds; other versions stay. Returns the write's id."""
    write_id = uuid.uuid4().hex
    # Rows are clustered by version; adaptive execution splits a large one over several tasks.
    writer = df.hint("rebalance", *[F.col(k) for k in keys]).write.partitionBy(*keys)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    folder = f"{path}/data/{WRITE}={write_id}"
    writer.parquet(folder)
    _announce(df.sparkSession.read.schema(_fields(keys)).parquet(folder).distinct(), path, keys, write_id, False)
    return write_id


def drop_versions(spark: SparkSession, path: str, keys: Sequence[str], condition: Column) -> None:
    """Take the current versions that meet the condition off the list, whole."""
    _announce(_current(spark, path, keys).filter(condition), path, keys, uuid.uuid4().hex, True)


def _current(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The latest finished write of each version: one row per version."""
    log = spark.read.schema(_fields(keys, ("published", T.LongType()), ("dropped", T.BooleanType()), (WRITE, T.StringType()))) \
        .parquet(f"{path}/versions")
    return (log.groupBy(*keys).agg(F.max_by(F.struct(WRITE, "dropped"), "published").alias("last"))
            .filter("not last.dropped").select(*keys, f"last.{WRITE}"))


def read(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], write_id: str | None = None,
         with_file: bool = False) -> DataFrame:
    """The current versions, or only those that the given write published, in the given columns.

    Filters on key columns reach the scan, so other versions' files aren't opened.
    """
    stored = T.StructType([*[f for f in schema if f.name not in keys], *_fields(keys, (WRITE, T.StringType()))])
    data = spark.read.schema(stored).parquet(f"{path}/data")
    data = data.select("*", F.col("_metadata.file_path").alias("file")) if with_file else data
    current = _current(spark, path, keys)
    if write_id is not None:
        data, current = data.filter(F.col(WRITE) == write_id), current.filter(F.col(WRITE) == write_id)
    return data.join(current, [*keys, WRITE], "left_semi").select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema], *(["file"] if with_file else []))
