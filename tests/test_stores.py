"""Written tables give back what was stored; changed inputs give new models."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from audience_engine.plans import candidates, events, features, scores, training
from audience_engine.sources import store
from audience_engine.sources.customers import read_csv

SCORES = "run_id string, customer_id string, score double"


KEYS = ["run_id"]


def publish(spark, path, rows):
    return store.publish(spark.createDataFrame(rows, SCORES), path, KEYS)


def stored(spark, path, write_id=None):
    return store.read(spark, path, spark.createDataFrame([], SCORES).schema, KEYS, write_id)


def test_version_ids_that_look_like_numbers_stay_text(spark, tmp_path):
    rows = [("007", "a", 1.0), ("7", "b", 2.0), ("1e3", "c", 3.0)]
    publish(spark, str(tmp_path), rows)
    assert {tuple(r) for r in stored(spark, str(tmp_path)).collect()} == set(rows)
    assert [r.customer_id for r in stored(spark, str(tmp_path)).filter("run_id = '007'").collect()] == ["a"]


def test_a_version_is_replaced_whole_and_an_unfinished_write_is_not_seen(spark, tmp_path):
    path = str(tmp_path)
    publish(spark, path, [("x", "a", 1.0), ("x", "b", 2.0), ("y", "a", 3.0)])
    again = publish(spark, path, [("x", "c", 4.0)])
    spark.createDataFrame([("y", "half", 0.0)], SCORES).write.partitionBy("run_id").parquet(f"{path}/data/write_id=unfinished")
    assert {tuple(r) for r in stored(spark, path).collect()} == {("x", "c", 4.0), ("y", "a", 3.0)}
    assert [tuple(r) for r in stored(spark, path, again).collect()] == [("x", "c", 4.0)]
    store.drop_versions(spark, path, KEYS, F.col("run_id") == "y")
    assert [tuple(r) for r in stored(spark, path).collect()] == [("x", "c", 4.0)]


def test_jobs_return_what_a_replaced_input_holds(spark, sf001, tmp_path):
    """Each input is replaced in its place by a part of itself."""
    inputs = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("score_staging", "candidate_uploads")}
    runs = [r[0] for r in inputs["score_staging"].select("run_id").distinct().orderBy("run_id").collect()]
    audiences = [r[0] for r in inputs["candidate_uploads"].select("process_id").distinct().orderBy("process_id").collect()]
    for part in (slice(0, None), slice(0, 1)):
        inputs["score_staging"].filter(F.col("run_id").isin(runs[part])).write.mode("overwrite").parquet(f"{tmp_path}/score_staging.parquet")
        inputs["candidate_uploads"].filter(F.col("process_id").isin(audiences[part])).write.mode("overwrite") \
            .parquet(f"{tmp_path}/candidate_uploads.parquet")
        of_runs = [job(spark, str(tmp_path)) for job in (scores.score_versions, scores.split_export)]
        assert all({r[0] for r in df.select("run_id").distinct().collect()} == set(runs[part]) for df in of_runs)
        batches = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/score_staging.parquet").select("config_id", "batch_date").distinct().collect()}
        found = scores.batch_overwrite(spark, str(tmp_path)).select("config_id", "batch_date").distinct().collect()
        assert {tuple(r) for r in found} == batches
        kept = scores.batch_retention(spark, str(tmp_path)).collect()
        assert {(r.config_id, r.batch_date) for r in kept} == {b for b in batches if b[1] >= dt.date(2026, 4, 1)}
        snapshot = candidates.candidate_snapshot(spark, str(tmp_path)).select("process_id").distinct().collect()
        assert {r[0] for r in snapshot} == set(audiences[part])


def test_a_replaced_feed_is_read_again(spark, sf001, tmp_path):
    feed = pq.read_table(f"{sf001}/activity_events.parquet")
    for n in (feed.num_rows, 500):
        pq.write_table(feed.slice(0, n), tmp_path / "activity_events.parquet")
        ids = set(feed.slice(0, n)["event_id"].to_pylist())
        assert events.ingest_activity_events(spark, str(tmp_path)).count() == len(ids)


def test_csv_fields_may_hold_line_breaks(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('id,note\n1,"two\nlines"\n2,plain\n')
    assert {r.id: r.note for r in read_csv(spark, str(tmp_path)).collect()} == {1: "two\nlines", 2: "plain"}


def test_a_changed_customer_table_is_another_model(spark, tmp_path):
    table = str(tmp_path / "customer_profiles.parquet")
    spark.range(3).write.parquet(table)
    before = training.model_path(spark, str(tmp_path), "main")
    assert before == training.model_path(spark, str(tmp_path), "main")
    spark.range(4).write.mode("overwrite").parquet(table)
    assert training.model_path(spark, str(tmp_path), "main") != before


def test_what_jobs_leave_out_is_reported(spark, sf001):
    flags = features.cold_start_filter(spark, sf001)
    features.align_features(spark, sf001)
    report = features.report_path(spark, sf001)
    assert tuple(spark.read.parquet(f"{report}/cold_starts").first()) == (flags.count(), flags.filter("cold_start").count())
    assert [r.column_name for r in spark.read.parquet(f"{report}/absent_columns").collect()] == ["SavingsGoal"]


def test_threshold_counts_come_from_the_stored_histogram(spark, sf001, monkeypatch):
    stored = scores.score_histogram(spark, sf001).groupBy("run_id").agg(F.sum("count").alias("n")).collect()
    monkeypatch.setattr(scores, "dedup_scores", None)      # no score may be read again
    found = scores.threshold_counts(spark, sf001).filter("threshold = 0").collect()
    assert {(r.run_id, r.audience) for r in found} == {tuple(r) for r in stored}


def test_one_large_csv_file_is_read_by_many_tasks(spark, tmp_path):
    """Invented rows with commas and quotes but no line breaks."""
    (tmp_path / "large.csv").write_text("id,note\n" + "".join(f'{k},"a ""note"", {k}"\n' for k in range(5000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        found = read_csv(spark, str(tmp_path))
        assert found.rdd.getNumPartitions() > 2
        assert {(r.id, r.note) for r in found.collect()} == {(k, f'a "note", {k}') for k in range(5000)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
