"""Spark session defaults and the shared work folder of the jobs."""

from __future__ import annotations

import functools
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs rely on: UTC timestamps, adaptive execution with
# skew-join splitting and runtime broadcast decisions taken from measured
# shuffle sizes rather than from estimates.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.master(master).appName("audience-engine")
    builder = builder.config("spark.driver.memory", driver_memory)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    if checkpoint_dir and not _checkpoint_setting(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on."""
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)


def _checkpoint_setting(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables, saved models and streaming checkpoints live under it, so
    every executor can reach them.  The jobs never pick a machine-local folder.
    """
    root = _checkpoint_setting(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder for "
                           "their written tables, models and checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([work_root(spark), "audience_engine", *parts])


def dataset_key(sf_dir: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    base = os.path.basename(os.path.normpath(sf_dir)) or "data"
    digest = hashlib.sha1(os.path.abspath(sf_dir).encode("utf-8")).hexdigest()[:8]
    return f"{base}-{digest}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded frame."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Lets Spark delete a query's shuffle files as soon as the query has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df``, written as Parquet in the shared work folder and read again.

    Cuts the lineage as a checkpoint does, in less space, and later plans know the
    table's size, so a small one is broadcast. The shuffles behind the write are not
    needed any more once it has ended, so their files go at once.
    """
    spark = df.sparkSession
    path = work_path(spark, "tables", name, uuid.uuid4().hex)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def job(fn):
    """Mark a function of (spark, input folder) as a job: it runs with the session
    settings above (UTC time zone, adaptive execution)."""
    @functools.wraps(fn)
    def run(spark: SparkSession, sf_dir: str, *args, **kwargs):
        apply_defaults(spark)
        return fn(spark, sf_dir, *args, **kwargs)
    return run
