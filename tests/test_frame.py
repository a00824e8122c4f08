import pytest
from pyspark.sql import functions as F

from audience_engine.operators import frame as fr


def customers(spark):
    """Six invented customers numbered 0 to 5; every third one never used the bank."""
    n = F.col("id")
    active = F.when(n % 3 == 0, 0).otherwise(n)
    return spark.range(6).select(
        F.concat(F.lit("K"), n).alias("ClientID"), (n * 7 + 21).alias("Age"),
        active.alias("TotalTransactions"), F.lit(0).alias("NumOnlineTransactions"),
        active.alias("NumMobileAppLogins"), F.lit(0).alias("BranchVisitFrequency"),
        (n / 10).alias("ResponsePropensity"), (n % 2).alias("TermDepositSubscribed"))


def test_denylist_ignores_case_but_not_partial_names():
    assert fr.is_denylisted("RESPONSEpropensity")
    assert not fr.is_denylisted("ResponsePropensityBand")
    assert fr.is_denylisted("region", extra=["Region"])


def test_model_frame_drops_id_and_leak_and_renames_target(spark):
    out = fr.model_frame(customers(spark))
    assert out.columns[0] == "client_id" and out.columns[-1] == "label"
    assert not {"ResponsePropensity", "ClientID", "TermDepositSubscribed"} & set(out.columns)
    assert "label" not in fr.model_frame(customers(spark), for_scoring=True).columns


def test_cold_starts_have_no_activity_and_nulls_count_as_none(spark):
    flags = {r.ClientID: r.cold_start for r in fr.cold_start_flags(customers(spark)).collect()}
    assert flags == {f"K{n}": n % 3 == 0 for n in range(6)}
    nulls = customers(spark).withColumn("TotalTransactions", F.lit(None).cast("long"))
    assert fr.cold_start_flags(nulls).filter("cold_start").count() == 2


def test_no_activity_column_flags_nobody(spark):
    df = spark.createDataFrame([("a", 1)], "ClientID string, Age long")
    assert fr.cold_start_flags(df).first().cold_start is False


def test_align_fills_absent_columns_with_zero_and_reports_them(spark):
    df = spark.createDataFrame([("a", 1, "x", 9)], "ClientID string, Age long, Region string, Extra long")
    aligned, absent = fr.align_columns(df, ["Region", "Missing", "Age"], keep=["ClientID"])
    assert aligned.columns == ["ClientID", "Region", "Missing", "Age"]
    assert absent == ["Missing"]
    assert aligned.first().Missing == 0
    with pytest.raises(ValueError):
        fr.align_columns(df, ["Missing"], strict=True)


def test_entity_ids_fall_back_to_row_positions(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "x long").coalesce(1)
    ids = [r.client_id for r in fr.entity_ids(df, id_col=None, keep=()).collect()]
    assert ids == ["row-0", "row-1", "row-2"]


def test_positional_ids_are_dense_over_many_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") * 3).alias("x"))
    ids = [r.client_id for r in fr.entity_ids(df, id_col=None, keep=()).collect()]
    assert sorted(ids) == sorted(f"row-{i}" for i in range(1000))
