"""The written training table against its own laws."""

import pytest
from pyspark.sql import functions as F

from audience_engine.plans import common, features
from audience_engine.session import dataset_key, work_path


def test_the_table_holds_the_kept_features_of_every_labelled_row(spark, sf001):
    found = features.modeling_table(spark, sf001, 0.02, 0.95, 0.95).collect()
    analysis = features.analyze_features(spark, sf001).collect()
    frame, _ = common.labelled_frame(spark, sf001)
    kept = {r.feature for r in analysis if r.kept}
    assert [r.column_name for r in found] == ["label", *[c for c in frame.columns if c in kept]]
    table = spark.read.parquet(work_path(spark, "modeling_tables", dataset_key(sf001), "term_deposit"))
    assert table.columns == [r.column_name for r in found] and {r.rows for r in found} == {frame.count()}
    distinct = table.agg(*[F.count_distinct(f"`{c}`").alias(c) for c in table.columns]).first()
    assert [r.distinct_values for r in found] == list(distinct)
    assert {r.column_type for r in found[1:]} <= {"double", "string"} and found[0].position == 0


def test_stricter_limits_keep_fewer_features(spark, sf001):
    wide = {r.column_name for r in features.modeling_table(spark, sf001, 0.0, 1.0, 1.0).collect()}
    narrow = {r.column_name for r in features.modeling_table(spark, sf001).collect()}
    assert narrow < wide


def test_an_unknown_product_is_rejected(spark, sf001):
    with pytest.raises(ValueError, match="unknown product"):
        features.modeling_table(spark, sf001, product="mortgage")


def test_the_removal_list_is_written(spark, sf001):
    removed = {r.feature: r.reason for r in features.analyze_features(spark, sf001).collect() if not r.kept}
    path = work_path(spark, "feature_analysis", dataset_key(sf001))
    assert {r.feature: r.reason for r in spark.read.parquet(f"{path}/removed").collect()} == removed
