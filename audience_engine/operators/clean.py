"""Capping of skewed tails and filling of missing values, fitted once and reapplied.

Fitting runs three small aggregations over the training rows unpivoted to
(feature, value) pairs: moments and the 99th percentile per numeric feature,
the fill statistic over capped values, and the commonest level per
categorical feature.  Only one row of statistics per feature reaches the
driver.  Applying the fitted model is a single projection of literals, so a
row's cleaned values depend only on that row and the saved statistics.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine import settings as S
from audience_engine.functions.columns import (col, missing, shortest_repr,
                                               unbiased_skewness)
from audience_engine.operators.quantiles import quantile_arrays


@dataclass
class NumericStats:
    feature: str
    n: int
    missing: int
    skew: float | None
    p99: float | None
    clipped: bool
    outliers: int
    fill: float | None


@dataclass
class CategoricalStats:
    feature: str
    missing: int
    fill: str | None


@dataclass
class CleaningModel:
    """Fitted caps and fills; applying it never looks at other rows."""

    numeric: list[NumericStats] = field(default_factory=list)
    categorical: list[CategoricalStats] = field(default_factory=list)

    # -- application -------------------------------------------------------------------
    def transform(self, df: DataFrame, keep: Sequence[str] = (S.MODEL_ID_COL,),
                  numeric_only: bool = False, categorical_only: bool = False,
                  fill: bool = True, cap: bool = True) -> DataFrame:
        out = [col(k) for k in keep if k in df.columns]
        if not categorical_only:
            for st in self.numeric:
                v = _numeric_value(df, st.feature)
                if cap and st.clipped and st.p99 is not None:
                    v = F.when(v > F.lit(st.p99), F.lit(st.p99)).otherwise(v)
                if fill and st.fill is not None:
                    v = F.coalesce(v, F.lit(float(st.fill)))
                out.append(v.alias(st.feature))
        if not numeric_only:
            for st in self.categorical:
                v = col(st.feature) if st.feature in df.columns else F.lit(None).cast("string")
                if fill and st.fill is not None:
                    v = F.coalesce(v, F.lit(st.fill))
                out.append(v.alias(st.feature))
        return df.select(*out)

    def report(self, spark: SparkSession) -> DataFrame:
        rows = []
        for st in self.numeric:
            rows.append((st.feature, "numeric", st.skew, st.clipped,
                         st.p99 if st.clipped else None,
                         st.outliers if st.clipped else 0,
                         st.missing if st.fill is not None else 0,
                         shortest_repr(st.fill)))
        for st in self.categorical:
            rows.append((st.feature, "categorical", None, False, None, 0,
                         st.missing if st.fill is not None else 0, st.fill))
        schema = ("feature string, feature_type string, skew double, clipped boolean, "
                  "p99_value double, outliers_replaced bigint, missing_filled bigint, "
                  "fill_value string")
        return spark.createDataFrame(rows, schema)

    # -- persistence ---------------------------------------------------------------------
    def to_json(self) -> str:
        return json.dumps({"numeric": [asdict(s) for s in self.numeric],
                           "categorical": [asdict(s) for s in self.categorical]})

    @classmethod
    def from_json(cls, text: str) -> "CleaningModel":
        data = json.loads(text)
        return cls([NumericStats(**d) for d in data["numeric"]],
                   [CategoricalStats(**d) for d in data["categorical"]])

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "stats string").coalesce(1) \
            .write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CleaningModel":
        return cls.from_json(spark.read.json(path).first()["stats"])


def _numeric_value(df: DataFrame, name: str):
    if name not in df.columns:
        return F.lit(None).cast("double")
    dtype = df.schema[name].dataType
    return F.when(missing(col(name), dtype), F.lit(None).cast("double")) \
        .otherwise(col(name).cast("double"))


def _long_numeric(df: DataFrame, features: Sequence[str]) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias("feature"), _numeric_value(df, c).alias("value"))
             for c in features]
    return df.select(F.inline(F.array(*pairs)))


def fit_cleaning(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                 num_fill_strategy: str = "median", num_outlier_method: str = "p99",
                 skew_threshold: float = S.SKEW_THRESHOLD, cat_fill_strategy: str = "mode",
                 constant_value: str = S.UNKNOWN_LEVEL,
                 custom_num_fill: Mapping[str, float] | None = None,
                 custom_cat_fill: Mapping[str, str] | None = None,
                 quantiles: Mapping[str, Sequence[float]] | None = None) -> CleaningModel:
    """Fit caps (p99 of strongly right-skewed features) and fills on ``df``.

    Capping tests the signed skew, so left tails stay, and it precedes
    filling: the fill statistic is taken over capped values.  Missing values
    are never capped.  Mode ties go to the smallest value.  ``quantiles`` are each
    feature's 99th percentile and median, if they are known already.
    """
    if num_fill_strategy not in ("median", "mean", "mode", "custom"):
        raise ValueError(f"unknown numeric fill strategy {num_fill_strategy!r}")
    if cat_fill_strategy not in ("mode", "constant", "custom"):
        raise ValueError(f"unknown categorical fill strategy {cat_fill_strategy!r}")
    spark = df.sparkSession
    model = CleaningModel()
    if numeric:
        long = _long_numeric(df, numeric)
        stats = long.groupBy("feature").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("value").alias("n"),
            F.skewness("value").alias("g1"))
        # A cap is never below the median, so capping doesn't move the median.
        if quantiles is None:
            quantiles = {r["feature"]: r["quantiles"] for r in quantile_arrays(long, [S.CAP_QUANTILE, 0.5]).collect()}
        stats = stats.select("feature", "rows", "n", unbiased_skewness(F.col("g1"), F.col("n")).alias("skew"))
        rows = {r["feature"]: {**r.asDict(), **dict(zip(("p99", "median"), quantiles.get(r["feature"], (None, None))))}
                for r in stats.collect()}
        caps = {}
        for name in numeric:
            r = rows[name]
            skew = r["skew"]
            clipped = (num_outlier_method == "p99" and skew is not None
                       and skew > skew_threshold and r["p99"] is not None)
            caps[name] = (clipped, r["p99"])
        over = [F.count_if(_numeric_value(df, name) > F.lit(cap)).alias(name) for name, (clipped, cap) in caps.items() if clipped]
        outliers = df.agg(*over).first().asDict() if over else {}
        fill_rows = {}
        if num_fill_strategy in ("mean", "mode"):
            cap_df = spark.createDataFrame([(k, v[0], v[1]) for k, v in caps.items()],
                                           "feature string, clipped boolean, cap double")
            capped = long.join(F.broadcast(cap_df), "feature").select(
                "feature", F.when(F.col("clipped") & (F.col("value") > F.col("cap")), F.col("cap"))
                .otherwise(F.col("value")).alias("capped"))
            freq = capped.filter(F.col("capped").isNotNull()).groupBy("feature", "capped").agg(F.count(F.lit(1)).alias("f"))
            fills = freq.groupBy("feature").agg(
                (F.sum(F.col("capped") * F.col("f")) / F.sum("f")).alias("mean"),
                F.min_by("capped", F.struct(-F.col("f"), F.col("capped"))).alias("mode"))
            fill_rows = {r["feature"]: r for r in fills.collect()}
        for name in numeric:
            r = rows[name]
            fr = fill_rows.get(name)
            if num_fill_strategy == "custom":
                fill = (custom_num_fill or {}).get(name)
            else:
                fill = r["median"] if num_fill_strategy == "median" else None if fr is None else fr[num_fill_strategy]
                if custom_num_fill and name in custom_num_fill:
                    fill = custom_num_fill[name]
            clipped, p99 = caps[name]
            model.numeric.append(NumericStats(
                feature=name, n=int(r["n"]), missing=int(r["rows"] - r["n"]),
                skew=r["skew"], p99=p99, clipped=bool(clipped),
                outliers=outliers.get(name, 0),
                fill=None if fill is None else float(fill)))
    if categorical:
        pairs = [F.struct(F.lit(c).alias("feature"), col(c).cast("string").alias("value"))
                 for c in categorical]
        long = df.select(F.inline(F.array(*pairs)))
        counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("f"))
        modes = counts.groupBy("feature").agg(
            F.sum(F.when(F.col("value").isNull(), F.col("f")).otherwise(0)).alias("missing"),
            F.min_by(F.col("value"), F.struct(-F.col("f"), F.col("value")))
            .alias("mode_any"),
            F.min_by(F.when(F.col("value").isNotNull(), F.col("value")),
                     F.struct(F.col("value").isNull(), -F.col("f"), F.col("value")))
            .alias("mode"))
        rows = {r["feature"]: r for r in modes.collect()}
        for name in categorical:
            r = rows.get(name)
            if cat_fill_strategy == "constant":
                fill = constant_value
            elif cat_fill_strategy == "custom":
                fill = (custom_cat_fill or {}).get(name)
            else:
                fill = r["mode"] if r is not None else None
                if custom_cat_fill and name in custom_cat_fill:
                    fill = custom_cat_fill[name]
                if fill is None:
                    fill = constant_value
            model.categorical.append(CategoricalStats(
                feature=name, missing=int(r["missing"]) if r is not None else 0, fill=fill))
    return model
