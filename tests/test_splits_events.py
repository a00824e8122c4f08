import math

from pyspark.sql import functions as F

from audience_engine.operators import events as ev
from audience_engine.operators import splits as sp
from audience_engine.streaming import events as st


def frame(spark, n=1003):
    return spark.createDataFrame([(f"c{i}", i, 1 if i % 4 == 0 else 0) for i in range(n)],
                                 "client_id string, x long, label long")


def test_stratified_split_quotas_and_repeatability(spark):
    df = frame(spark)
    a = sp.stratified_split(df, 42).toPandas().sort_values("client_id")
    b = sp.stratified_split(df.repartition(7), 42).toPandas().sort_values("client_id")
    assert list(a["split"]) == list(b["split"])
    test = a[a.split == "test"]
    assert len(test) == math.ceil(0.2 * len(a))
    for label, part in a.groupby("label"):
        n_test = (part.split == "test").sum()
        assert math.floor(0.2 * len(part)) <= n_test <= math.ceil(0.2 * len(part))
    c = sp.stratified_split(df, 7).toPandas().sort_values("client_id")
    assert list(a["split"]) != list(c["split"])


def test_three_way_split_counts(spark):
    df = frame(spark)
    got = sp.three_way_split(df, 42).groupBy("split").count().toPandas().set_index("split")["count"]
    n = df.count()
    assert got["train"] in (math.floor(0.6 * n), math.ceil(0.6 * n))
    assert got["valid"] in (math.floor(0.2 * n), math.ceil(0.2 * n))
    assert got.sum() == n


def test_class_weights_balance_the_minority(spark):
    w = sp.class_weights(frame(spark, 100))
    assert w == {0: 1.0, 1: 3.0}


def test_canonical_event_types_and_earliest_delivery(spark):
    # Made-up events for the test: a redelivery, a replayed copy and odd spellings.
    rows = [(1, "c1", "APP_LOGIN ", "2026-01-01 10:00:00", None, "web", None, "2026-01-01 10:00:05"),
            (1, "c1", "APP_LOGIN ", "2026-01-01 10:00:00", None, "web", None, "2026-01-03 00:00:00"),
            (2, "c2", "Card Purchase", "2026-01-02 10:00:00", -5.0, None, "x", "2026-01-02 10:00:01"),
            (2, "c2", "Card Purchase", "2026-01-02 10:00:00", -5.0, None, "x", "2026-01-02 10:00:01")]
    df = spark.createDataFrame(rows, "event_id long, client_id string, event_type string, "
                                     "event_ts string, amount double, channel string, memo string, "
                                     "ingested_at string") \
        .withColumn("event_ts", F.to_timestamp("event_ts")) \
        .withColumn("ingested_at", F.to_timestamp("ingested_at"))
    table = {r.event_id: r for r in ev.event_table(df).collect()}
    assert len(table) == 2
    assert table[1].event_type == "app login"
    assert table[1].ingested_at.day == 1


def test_streaming_ingest_survives_a_restart(spark, sf001, tmp_path):
    source = f"{sf001}/activity_events.parquet"
    table, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    st.ingest_events(spark, source, table, ck).awaitTermination()
    first = st.read_event_table(spark, table).orderBy("event_id").toPandas()
    st.ingest_events(spark, source, table, ck).awaitTermination()
    second = st.read_event_table(spark, table).orderBy("event_id").toPandas()
    assert first.equals(second)
    batch = ev.event_table(spark.read.parquet(source)).orderBy("event_id").toPandas()
    assert list(first["event_id"]) == list(batch["event_id"])
    assert first["event_id"].is_unique


def test_streaming_daily_activity_equals_the_batch_definition(spark, sf001, tmp_path):
    source = f"{sf001}/activity_events.parquet"
    table, ck = str(tmp_path / "daily"), str(tmp_path / "ck")
    st.daily_activity_stream(spark, source, table, ck).awaitTermination()
    got = st.read_daily_activity(spark, table).toPandas()
    events = ev.event_table(spark.read.parquet(source))
    on_time = events.filter(F.col("ingested_at") <= F.col("event_ts") + F.expr("INTERVAL 7 DAYS"))
    want = on_time.groupBy("client_id", F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "app login").alias("logins"),
        F.sum("amount").alias("amount_sum")).toPandas()
    key = ["client_id", "day"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want[got.columns].sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    assert (got[key] == want[key]).all().all()
    assert (got["events"] == want["events"]).all() and (got["logins"] == want["logins"]).all()
    diff = (got["amount_sum"].fillna(0) - want["amount_sum"].fillna(0)).abs().max()
    assert diff < 1e-6


def test_split_is_the_same_when_materialised(spark):
    df = frame(spark, 3001)
    plain = sp.stratified_split(df, 42).toPandas().sort_values("client_id")
    cached = sp.stratified_split(df, 42).persist()
    again = cached.toPandas().sort_values("client_id")
    cached.unpersist()
    assert list(plain["split"]) == list(again["split"])
