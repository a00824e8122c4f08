"""Event jobs: streaming ingest, streaming daily activity, RFM and daily active clients."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine import settings as S
from audience_engine.operators import events as ev
from audience_engine.plans.common import clean_customer_table, input_fingerprint, is_folder
from audience_engine.session import dataset_key, job, work_path, written
from audience_engine.sources import tables
from audience_engine.streaming import events as st

# Observation window of the event features and its as-of date.
WINDOW_START = dt.date(2026, 1, 1)
WINDOW_END = dt.date(2026, 7, 1)
STREAM_TAG = "v1"

# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to check the jobs.
# Copies of an event agree in every column but ingested_at, so DISTINCT removes them.
EVENT_RFM_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, client_id,
         lower(regexp_replace(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g'), '_+', ' ', 'g'))
           AS event_type,
         event_ts, amount
  FROM activity_events)
SELECT client_id, event_type,
       CAST(date_diff('day', max(CAST(timezone('UTC', event_ts) AS DATE)), DATE '2026-07-01') AS INTEGER)
         AS recency_days,
       CAST(count(*) AS BIGINT) AS frequency, sum(amount) AS amount_sum, avg(amount) AS amount_mean
FROM e
WHERE timezone('UTC', event_ts) >= TIMESTAMP '2026-01-01'
  AND timezone('UTC', event_ts) < TIMESTAMP '2026-07-01'
GROUP BY client_id, event_type
"""


def _stream_paths(spark: SparkSession, sf_dir: str, name: str) -> tuple[str, str]:
    """Folders of a stream's table and checkpoint. A feed that is one file has its own for
    each state of that file, because a stream never rereads a file name it has seen."""
    source = tables.table_path(sf_dir, "activity_events")
    state = "folder" if is_folder(spark, source) else input_fingerprint(spark, source)
    base = work_path(spark, "streams", STREAM_TAG, dataset_key(sf_dir), state, name)
    return f"{base}/table", f"{base}/checkpoint"


@job
def ingest_activity_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    table, checkpoint = _stream_paths(spark, sf_dir, "events")
    q = st.ingest_events(spark, tables.table_path(sf_dir, "activity_events"), table, checkpoint)
    q.awaitTermination()
    return st.read_event_table(spark, table)


@job
def activity_window_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    table, checkpoint = _stream_paths(spark, sf_dir, "daily_activity")
    q = st.daily_activity_stream(spark, tables.table_path(sf_dir, "activity_events"), table,
                                 checkpoint)
    q.awaitTermination()
    return st.read_daily_activity(spark, table)


@job
def event_rfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    events = ev.distinct_events(tables.events_raw(spark, sf_dir), "client_id", "event_type", "event_ts", "amount")
    return ev.rfm(events, WINDOW_START, WINDOW_END, WINDOW_END)


@job
def event_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Model features from the channel events: one row per customer, with the known label."""
    customers = clean_customer_table(spark, sf_dir).select(S.ID_COL, F.col(S.TARGET_COL).alias(S.LABEL_COL))
    return ev.event_features(customers, S.ID_COL, event_rfm(spark, sf_dir))


@job
def event_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which kinds of event tell subscribers from other customers."""
    return ev.event_importance(written(event_features(spark, sf_dir), "event_features"))


@job
def active_clients_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.daily_active(ev.distinct_events(tables.events_raw(spark, sf_dir), "client_id", "event_type", "event_ts"))
