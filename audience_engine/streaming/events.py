"""Streaming ingest of channel events and streaming daily activity per customer.

Both jobs read the feed as a file stream with a declared schema and write
through ``foreachBatch`` into one folder per micro-batch (``epoch=<id>``),
replacing that folder when a batch is replayed.  With the checkpoint this
makes every batch idempotent: stopping and restarting at any point, or
replaying input, leaves the same stored rows.  Readers resolve the folders
(earliest delivery per event; latest value per window), so the result does
not depend on how the stream was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.operators.events import (EVENT_COLUMNS, EVENT_SCHEMA, canonical,
                                              first_deliveries)

LATENESS = "7 days"


def read_feed(spark: SparkSession, source: str) -> DataFrame:
    """The feed as a file stream.  A folder is watched for new files; a single file
    is read by watching its folder for that file name only."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def _epoch_writer(path: str, transform):
    def write(batch: DataFrame, epoch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")
    return write


def ingest_events(spark: SparkSession, source: str, table: str, checkpoint: str,
                  available_now: bool = True):
    """Append the canonical, replay-free feed to the event table; returns the query."""
    stream = canonical(read_feed(spark, source))
    writer = (stream.writeStream.foreachBatch(_epoch_writer(table, first_deliveries))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_event_table(spark: SparkSession, table: str) -> DataFrame:
    """The event table: one row per event_id, its earliest delivery across all batches."""
    return first_deliveries(spark.read.parquet(table).select(*EVENT_COLUMNS))


def daily_activity_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                          available_now: bool = True):
    """Per (client, UTC day): events, logins and amount, counting rows at most 7 days late.

    Copies of an event are dropped with state keyed by (event_id, event_ts),
    and the one-day windows aggregate with a 7-day watermark, so state for a
    window is released once no accepted row can still reach it.  Each batch
    writes the windows it changed; a window's stored value is final once the
    watermark has passed its end.
    """
    feed = canonical(read_feed(spark, source))
    on_time = feed.filter(F.col("ingested_at") <= F.col("event_ts") + F.expr(f"INTERVAL {LATENESS}"))
    unique = on_time.withWatermark("event_ts", LATENESS).dropDuplicates(["event_id", "event_ts"])
    daily = unique.groupBy("client_id", F.window("event_ts", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "app login").alias("logins"),
        F.sum("amount").alias("amount_sum"))
    rows = daily.select("client_id", F.to_date(F.col("w.start")).alias("day"), "events", "logins",
                        "amount_sum")
    writer = (rows.writeStream.outputMode("update")
              .foreachBatch(_epoch_writer(table, lambda b: b))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_activity(spark: SparkSession, table: str) -> DataFrame:
    """Latest stored value of every (client, day) window."""
    df = spark.read.parquet(table)
    latest = df.groupBy("client_id", "day").agg(
        F.max_by(F.struct("events", "logins", "amount_sum"), F.col("epoch")).alias("_v"))
    return latest.select("client_id", "day", F.col("_v.events").cast("long").alias("events"),
                         F.col("_v.logins").cast("long").alias("logins"),
                         F.col("_v.amount_sum").alias("amount_sum"))
