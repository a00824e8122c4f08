"""Channel events: canonical types, replay-free event table, RFM and daily activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience_engine.functions.columns import canonical_event_type
from audience_engine.operators import woe
from audience_engine.operators.frame import Roles

# Declared layout of the channel event feed.
EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("channel", T.StringType()),
    T.StructField("memo", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

EVENT_TYPES = ("app login", "billing", "card purchase", "deposit", "transfer", "withdrawal")
EVENT_MEASURES = ("recency_days", "frequency", "amount_sum", "amount_mean")


def canonical(events: DataFrame) -> DataFrame:
    """Event types trimmed, underscores as spaces, lower case; other columns unchanged."""
    return events.select(*[canonical_event_type(F.col(c)).alias(c) if c == "event_type"
                           else F.col(c) for c in EVENT_COLUMNS])


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy with the earliest ingested_at.

    Copies of an event agree in every other column, so this drops replayed
    batches and redeliveries.  It is an aggregation keyed by event_id with
    map-side combining, so a hot customer does not concentrate the work.
    """
    row = F.struct(*[F.col(c) for c in EVENT_COLUMNS])
    return events.groupBy("event_id").agg(F.min_by(row, F.col("ingested_at")).alias("_r")) \
        .select("_r.*")


def event_table(raw: DataFrame) -> DataFrame:
    """The event table as the ingest job builds it, computed in one batch pass."""
    return first_deliveries(canonical(raw))


def distinct_events(raw: DataFrame, *columns: str) -> DataFrame:
    """The given columns of every event once.

    Copies of an event agree in all columns but the time of delivery, so no copy has to
    be chosen and the free-text memo is neither read nor shuffled.
    """
    return canonical(raw).select("event_id", *columns).distinct()


def rfm(events: DataFrame, start: dt.date, end: dt.date, as_of: dt.date) -> DataFrame:
    """Recency (days from the last event's UTC date to as_of), frequency and amounts per
    (client, event type) over events in [start, end)."""
    window = events.filter((F.col("event_ts") >= F.lit(start).cast("timestamp"))
                           & (F.col("event_ts") < F.lit(end).cast("timestamp")))
    agg = window.groupBy("client_id", "event_type").agg(
        F.max(F.to_date("event_ts")).alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").alias("amount_sum"), F.avg("amount").alias("amount_mean"))
    return agg.select("client_id", "event_type",
                      F.datediff(F.lit(as_of), F.col("_last")).cast("int").alias("recency_days"),
                      F.col("frequency").cast("long"), "amount_sum", "amount_mean")


def feature_column(event_type: str, measure: str) -> str:
    return f"{event_type.replace(' ', '_')}_{measure}"


def event_features(customers: DataFrame, id_col: str, measures: DataFrame) -> DataFrame:
    """Every customer with the recency, frequency and amounts of each event type as columns.

    ``measures`` is the result of ``rfm``. Without events of a type, its frequency is 0 and
    the others are null.
    """
    one_type = {t: F.col("event_type") == t for t in EVENT_TYPES}
    wide = measures.groupBy(F.col("client_id").alias(id_col)).agg(*[
        F.max(F.when(one_type[t], F.col(m))).alias(feature_column(t, m)) for t in EVENT_TYPES for m in EVENT_MEASURES])
    return customers.join(wide, id_col, "left").fillna(0, [feature_column(t, "frequency") for t in EVENT_TYPES])


def event_importance(features: DataFrame) -> DataFrame:
    """Rank event types by the information value of their columns for the rows' ``label``."""
    columns = [feature_column(t, m) for t in EVENT_TYPES for m in EVENT_MEASURES]
    places = features.sparkSession.createDataFrame(
        [(feature_column(t, m), t, m) for t in EVENT_TYPES for m in EVENT_MEASURES], "feature string, event_type string, measure string")
    found = woe.iv_table(features.filter("label is not null"), Roles(tuple(columns), ())).join(places, "feature")
    best = {m: F.max(F.when(F.col("measure").startswith(m), F.col("iv"))).alias(f"{m}_iv") for m in ("recency", "frequency", "amount")}
    ranks = Window.orderBy(F.desc("importance"), "event_type")      # six rows
    return found.groupBy("event_type").agg(*best.values(), F.max("iv").alias("importance")) \
        .withColumn("rank", F.row_number().over(ranks))


def daily_active(events: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Per (UTC day, event type): exact event count and distinct clients.

    Distinct clients come from a HyperLogLog++ sketch per group, which merges
    partial sketches and never holds a group's clients.  Groups whose estimate
    is small get an exact count instead: only their rows are re-read, and they
    are small by construction.
    """
    keyed = events.select(F.to_date("event_ts").alias("day"), "event_type", "client_id")
    approx = keyed.groupBy("day", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("client_id", rsd).alias("_approx"))
    small = approx.filter(F.col("_approx") < exact_below).select("day", "event_type")
    exact = (keyed.join(small, ["day", "event_type"], "left_semi")
             .groupBy("day", "event_type", "client_id").agg(F.lit(1).alias("_one"))
             .groupBy("day", "event_type").agg(F.count(F.lit(1)).alias("_exact")))
    j = approx.join(exact, ["day", "event_type"], "left")
    return j.select("day", "event_type", F.col("events").cast("long"),
                    F.coalesce(F.col("_exact"), F.col("_approx")).cast("long").alias("active_clients"))
