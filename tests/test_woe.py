import math
import random

import numpy as np
from pyspark.sql import functions as F

from audience_engine.operators import woe
from audience_engine.operators.frame import Roles
from audience_engine.operators.quantiles import leading_digits, quantile_arrays


def labelled(spark, n=1000, seed=9):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        x = rng.gauss(0, 1)
        y = 1 if rng.random() < 1 / (1 + math.exp(-2 * x)) else 0
        rows.append((x if i % 23 else None, rng.choice(["u", "v", "w"]), 7.0, y))
    return spark.createDataFrame(rows, "x double, c string, const double, label long")


def pandas_iv(pdf, feature, edges):
    d = pdf[[feature, "label"]].dropna()
    inner = edges[1:-1]
    d = d.assign(bin=[sum(1 for e in inner if e < v) for v in d[feature]])
    g = d.groupby("bin")["label"].agg(["sum", "count"])
    p = g["sum"] / g["sum"].sum()
    q = (g["count"] - g["sum"]) / (g["count"] - g["sum"]).sum()
    w = np.log((p + 1e-10) / (q + 1e-10))
    return float(((p - q) * w).sum())


def test_quantile_edges_bins_and_iv_match_pandas(spark):
    df = labelled(spark)
    long = woe.numeric_triples(df, ["x"])
    edges = woe.quantile_edges(long)["x"]
    x = df.toPandas()["x"].dropna()
    expected = sorted(set(float(np.quantile(x, q)) for q in woe.quantile_levels()))
    assert np.allclose(edges, expected, rtol=1e-12)
    bins = woe.bin_counts(long, {"x": edges}).toPandas()
    assert bins["rows"].sum() == len(x)
    assert bins.sort_values("bin")["lower"].iloc[0] == x.min()
    ivs = {r.feature: r.iv for r in woe.iv_table(df, Roles(("x", "const"), ("c",))).collect()}
    assert math.isclose(ivs["x"], pandas_iv(df.toPandas(), "x", edges), rel_tol=1e-9)
    assert ivs["const"] == 0.0


def test_bins_are_closed_on_the_right_and_include_the_minimum(spark):
    df = spark.createDataFrame([(float(v), v % 2) for v in range(1, 11)], "x double, label long")
    long = woe.numeric_triples(df, ["x"])
    table = woe.bin_counts(long, {"x": [1.0, 5.0, 10.0]}).orderBy("bin").collect()
    assert [(r.bin, r.rows) for r in table] == [(0, 5), (1, 5)]


def test_equal_width_edges_follow_the_documented_rule():
    assert woe.equal_width(0.0, 10.0)[0] == -0.01 and woe.equal_width(0.0, 10.0)[-1] == 10.0
    const = woe.equal_width(5.0, 5.0)
    assert math.isclose(const[0], 4.995) and math.isclose(const[-1], 5.005)
    zero = woe.equal_width(0.0, 0.0)
    assert math.isclose(zero[0], -0.001) and math.isclose(zero[-1], 0.001)


def test_single_class_feature_has_no_woe_rows(spark):
    df = spark.createDataFrame([(1.0, "a", 1), (2.0, "b", 1)], "x double, c string, label long")
    cat = woe.woe_categorical(woe.categorical_triples(df, ["c"]))
    assert cat.count() == 0


def test_selection_reason_precedence(spark):
    frame = spark.createDataFrame(
        [(None, "s", 1.0, 1), (None, "s", 2.0, 0), (None, "s", 3.0, 1), (1.0, "s", 4.0, 0)],
        "m double, same string, ok double, label long")
    features = ["m", "same", "ok"]
    sel = woe.select_features(woe.missing_screen(frame, features, 0.5),
                              woe.identical_screen(frame, features, 0.5),
                              woe.iv_table(frame, Roles(("m", "ok"), ("same",))),
                              var_rm=["ok"], var_kp=["m"])
    got = {r.feature: (r.kept, r.reason) for r in sel.collect()}
    assert got["m"] == (True, None)
    assert got["same"][1].startswith("High identical rate (100.00% > 0.5)")
    assert got["ok"] == (False, "Force removed (user-specified)")


def test_quantiles_equal_numpy_to_the_last_digit(spark):
    rng = random.Random(4)
    rows = [("a", rng.lognormvariate(0, 2)) for _ in range(3000)]
    rows += [("b", float(rng.randint(0, 9))) for _ in range(2000)] + [("c", 1.0), ("c", 2.0), ("d", -7.3), ("e", None)]
    rows += [("f", 0.1 if k % 3 else rng.gauss(0, 1e9)) for k in range(1201)] + [("g", k / 7) for k in range(12)]
    df = spark.createDataFrame(rows, "feature string, value double")
    levels = [*woe.quantile_levels(10), 0.01, 0.25, 0.99]
    got = {r.feature: r.quantiles for r in quantile_arrays(df.repartition(6), levels).collect()}
    assert got == {key: np.quantile([v for f, v in rows if f == key], levels).tolist() for key in "abcdfg"}


def test_leading_digits_never_change_the_order(spark):
    values = sorted([0.0, 5e-324, 1e-300, 0.1, 999.9999999, 1000.0, 1000.1, 1e15 + 1, 2.0 ** 960, 1.7e308, float("inf")]
                    + [1.0 + k / 10_000 for k in range(5000)])
    both = [*[-v for v in reversed(values)], *values]
    found = [r.d for r in spark.createDataFrame([(k, v) for k, v in enumerate(both)], "k int, v double")
             .select("k", leading_digits(F.col("v")).alias("d")).orderBy("k").collect()]
    assert found == sorted(found) and len(set(found)) < len(both) / 2


def test_bins_are_counted_without_sorting_the_rows(spark, monkeypatch, capsys):
    monkeypatch.setattr(woe, "written", lambda df, name: df)
    woe.woe_numeric(woe.numeric_triples(labelled(spark), ["x"]), {"x": [-5.0, 0.0, 5.0]}).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
