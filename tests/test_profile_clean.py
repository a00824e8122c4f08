import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from audience_engine.operators import clean as cl
from audience_engine.operators import profile as pf


def skewed(spark, n=500, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        v = rng.lognormvariate(0, 2) if i % 17 else None
        if i % 29 == 0:
            v = float("nan")
        rows.append((f"c{i}", v, rng.randint(1, 5) if i % 13 else None,
                     rng.choice(["a", "b", "b", None]), i % 2))
    return spark.createDataFrame(rows, "ClientID string, x double, k long, cat string, "
                                       "TermDepositSubscribed long")


def test_numeric_profile_matches_pandas(spark):
    df = skewed(spark)
    pdf = df.toPandas()
    stats = {r.column_name: r for r in pf.numeric_stats(pf.profile_input(df)).collect()}
    x = pdf["x"].dropna()
    r = stats["x"]
    assert r.non_null_count == len(x) and r.missing_count == len(pdf) - len(x)
    assert r.unique_count == x.nunique()
    assert math.isclose(r.skewness, x.skew(), rel_tol=1e-9)
    assert math.isclose(r.kurtosis, x.kurt(), rel_tol=1e-9)
    assert math.isclose(r.std, x.std(), rel_tol=1e-9)
    for name, q in pf.PERCENTILES:
        assert math.isclose(getattr(r, name), float(np.percentile(x, q * 100)), rel_tol=1e-12)


def test_constant_column_has_zero_skew_and_kurtosis(spark):
    df = spark.createDataFrame([(1.0,)] * 5, "v double")
    r = pf.numeric_stats(df).first()
    assert r.skewness == 0.0 and r.kurtosis == 0.0


def test_categorical_levels_include_missing_and_sum_to_rows(spark):
    df = skewed(spark)
    cats = pf.categorical_table(pf.profile_input(df)).toPandas()
    assert cats["frequency"].sum() == df.count()
    assert pf.MISSING_LEVEL in set(cats["category"])
    cross = pf.target_crosstab(pf.profile_input(df)).toPandas()
    assert set(cross["category"]) == set(cats["category"])


def test_capping_uses_p99_and_leaves_nulls(spark):
    df = skewed(spark)
    model = cl.fit_cleaning(df, ["x"], [])
    st = model.numeric[0]
    x = df.toPandas()["x"].dropna()
    assert st.clipped and math.isclose(st.p99, float(np.percentile(x, 99)), rel_tol=1e-12)
    capped = model.transform(df, keep=["ClientID"], fill=False).toPandas()
    assert capped["x"].max() == pytest.approx(st.p99)
    assert capped["x"].isna().sum() == df.toPandas()["x"].isna().sum()
    assert st.outliers == int((x > st.p99).sum())


def test_fills_are_taken_over_capped_values(spark):
    df = skewed(spark)
    mean_model = cl.fit_cleaning(df, ["x", "k"], ["cat"], num_fill_strategy="mean")
    x = df.toPandas()["x"].dropna()
    cap = mean_model.numeric[0].p99
    assert math.isclose(mean_model.numeric[0].fill, x.clip(upper=cap).mean(), rel_tol=1e-9)
    filled = mean_model.transform(df, keep=["ClientID"]).toPandas()
    assert filled[["x", "k", "cat"]].isna().sum().sum() == 0
    assert dict(filled.dtypes)["k"] == np.float64
    assert mean_model.categorical[0].fill == "b"


def test_mode_ties_go_to_the_smallest_value_and_empty_column_gets_unknown(spark):
    df = spark.createDataFrame([("z",), ("a",), ("z",), ("a",), (None,)], "c string") \
        .withColumn("e", F.lit(None).cast("string"))
    model = cl.fit_cleaning(df, [], ["c", "e"])
    fills = {s.feature: s.fill for s in model.categorical}
    assert fills == {"c": "a", "e": "Unknown"}


def test_cleaning_model_round_trips(spark, tmp_path):
    df = skewed(spark)
    model = cl.fit_cleaning(df, ["x", "k"], ["cat"])
    path = str(tmp_path / "clean")
    model.save(spark, path)
    again = cl.CleaningModel.load(spark, path)
    a = model.transform(df).orderBy("client_id" if "client_id" in df.columns else "x").toPandas()
    b = again.transform(df).orderBy("client_id" if "client_id" in df.columns else "x").toPandas()
    pd.testing.assert_frame_equal(a, b)
