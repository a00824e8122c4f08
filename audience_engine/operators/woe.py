"""Binning, weight of evidence, information value and feature screens.

All features are handled together: the training rows are unpivoted into
(feature, value, label) triples and every statistic is one grouped
aggregation over them, so the number of Spark jobs does not grow with the
number of columns.  Bin edges (at most eleven per feature) are the only
values collected to the driver; they return to the executors as a broadcast
table whose size is bounded by the number of features.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audience_engine import settings as S
from audience_engine.functions.columns import col, interval_label, is_floating, missing
from audience_engine.operators.frame import Roles
from audience_engine.operators.quantiles import quantile_arrays
from audience_engine.session import written

# Quantile levels of ten equal-frequency bins: 0, 0.1, ..., 1 spaced as i * 0.1.
def quantile_levels(n_bins: int = S.N_BINS) -> list[float]:
    step = 1.0 / n_bins
    levels = [i * step for i in range(n_bins + 1)]
    levels[-1] = 1.0
    return levels


def numeric_triples(df: DataFrame, features: Sequence[str], label: str | None = S.LABEL_COL,
                    keep_missing: bool = False) -> DataFrame:
    """(feature, value double, label) for each numeric feature; missing values dropped."""
    lab = col(label) if label else F.lit(None).cast("long")
    pairs = [F.struct(F.lit(c).alias("feature"),
                      F.when(missing(col(c), df.schema[c].dataType), F.lit(None).cast("double"))
                      .otherwise(col(c).cast("double")).alias("value")) for c in features]
    long = df.select(lab.alias("label"), F.inline(F.array(*pairs)))
    if not keep_missing:
        long = long.filter(F.col("value").isNotNull())
    return long


def categorical_triples(df: DataFrame, features: Sequence[str], label: str | None = S.LABEL_COL,
                        keep_missing: bool = False) -> DataFrame:
    lab = col(label) if label else F.lit(None).cast("long")
    pairs = [F.struct(F.lit(c).alias("feature"), col(c).cast("string").alias("value"))
             for c in features]
    long = df.select(lab.alias("label"), F.inline(F.array(*pairs)))
    if not keep_missing:
        long = long.filter(F.col("value").isNotNull())
    return long


# ---------------------------------------------------------------------------------------
# Edges

def quantile_edges(long: DataFrame, n_bins: int = S.N_BINS,
                   approx_accuracy: int | None = None) -> dict[str, list[float]]:
    """Per feature: the distinct quantile edges at 0, 1/n, ..., 1.

    Exact edges interpolate linearly between order statistics (see
    operators.quantiles, which never sorts a whole column in one task);
    approximate ones come from
    ``percentile_approx`` with rank error at most 1/accuracy.
    """
    levels = F.array(*[F.lit(q) for q in quantile_levels(n_bins)])
    if approx_accuracy is None:
        edges = quantile_arrays(long, quantile_levels(n_bins)).withColumnRenamed("quantiles", "e")
    else:
        edges = long.groupBy("feature").agg(
            F.percentile_approx("value", levels, approx_accuracy).alias("e"))
    out = {}
    for r in edges.collect():
        out[r["feature"]] = sorted(set(float(x) for x in r["e"]))
    return out


def equal_width_edges(long: DataFrame, n_bins: int = S.N_BINS) -> dict[str, list[float]]:
    """Per feature: n+1 evenly spaced edges from min to max, the lowest lowered by 0.1% of
    the range; a constant feature spans ±0.1% of its value (±0.001 at zero)."""
    mm = long.groupBy("feature").agg(F.min("value").alias("mn"), F.max("value").alias("mx"))
    out = {}
    for r in mm.collect():
        out[r["feature"]] = equal_width(float(r["mn"]), float(r["mx"]), n_bins)
    return out


def equal_width(mn: float, mx: float, n_bins: int = S.N_BINS) -> list[float]:
    if mn == mx:
        lo = mn - 0.001 * abs(mn) if mn != 0 else -0.001
        hi = mx + 0.001 * abs(mx) if mx != 0 else 0.001
        return _linspace(lo, hi, n_bins + 1)
    edges = _linspace(mn, mx, n_bins + 1)
    edges[0] -= (mx - mn) * 0.001
    return edges


def _linspace(start: float, stop: float, num: int) -> list[float]:
    step = (stop - start) / (num - 1)
    values = [i * step + start for i in range(num)]
    values[-1] = stop
    return values


def edges_table(spark: SparkSession, edges: Mapping[str, list[float]]) -> DataFrame:
    """A small table (feature, inner edges, bin bounds, bin labels), one row per feature."""
    rows = []
    for feature, e in edges.items():
        if len(e) == 1:
            lowers, uppers = [e[0]], [e[0]]
        else:
            lowers, uppers = e[:-1], e[1:]
        labels = [interval_label(lo, up) for lo, up in zip(lowers, uppers)]
        rows.append((feature, e[1:-1] if len(e) > 2 else [], lowers, uppers, labels))
    schema = ("feature string, inner array<double>, lowers array<double>, "
              "uppers array<double>, labels array<string>")
    return spark.createDataFrame(rows, schema)


def assign_bins(long: DataFrame, edges: Mapping[str, list[float]]) -> DataFrame:
    """Bin = number of inner edges strictly below the value; bins are (lower, upper].

    The table of edges has one row per feature, so it is broadcast.
    """
    joined = long.join(F.broadcast(edges_table(long.sparkSession, edges)), "feature")
    # Comparing edge by edge is compiled code, unlike a function over the array.
    inner = max([0, *(len(e) - 2 for e in edges.values())])
    below = [F.when(F.get("inner", F.lit(i)) < F.col("value"), 1).otherwise(0) for i in range(inner)]
    return joined.withColumn("bin", sum(below, F.lit(0)).cast("int"))


def bin_counts(long: DataFrame, edges: Mapping[str, list[float]]) -> DataFrame:
    """Rows per (feature, bin) with the bin's bounds: the bin_quantile / bin_equal_width table."""
    binned = assign_bins(long, edges)
    return binned.groupBy("feature", "bin").agg(
        F.first(F.col("lowers")[F.col("bin")]).alias("lower"),
        F.first(F.col("uppers")[F.col("bin")]).alias("upper"),
        F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------------------------------
# Weight of evidence

def _woe_from_counts(counts: DataFrame, key: str) -> DataFrame:
    """counts: (feature, key, total, positive, negative) -> shares, woe and iv_contrib.

    Features with no rows or a single class yield no rows. The counts are written, as the
    totals need them as well and all rows would otherwise be counted twice.
    """
    counts = written(counts, "woe_counts")
    totals = counts.groupBy("feature").agg(F.sum("positive").alias("_P"),
                                           F.sum("negative").alias("_N"))
    totals = totals.filter((F.col("_P") > 0) & (F.col("_N") > 0))
    j = counts.join(F.broadcast(totals), "feature")
    p = F.col("positive") / F.col("_P")
    q = F.col("negative") / F.col("_N")
    woe = F.log((p + S.WOE_EPS) / (q + S.WOE_EPS))
    return j.select("feature", key, F.col("total").cast("long").alias("total"),
                    F.col("positive").cast("long").alias("positive"),
                    F.col("negative").cast("long").alias("negative"),
                    p.alias("positive_recall"), q.alias("negative_recall"),
                    woe.alias("woe"), ((p - q) * woe).alias("iv_contrib"))


def woe_numeric(long: DataFrame, edges: Mapping[str, list[float]]) -> DataFrame:
    """Per (feature, bin): counts, class shares, WOE and IV contribution; bin as '(lo, up]'."""
    binned = assign_bins(long.filter(F.col("label").isNotNull()), edges)
    # The bins get their labels once they are counted: with a text among the sums, Spark would sort all rows.
    counts = binned.groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("label") == 1).alias("positive"),
        F.count_if(F.col("label") == 0).alias("negative")) \
        .join(F.broadcast(edges_table(long.sparkSession, edges).select("feature", "labels")), "feature") \
        .select("feature", "bin", F.col("labels")[F.col("bin")].alias("bin_label"), "total", "positive", "negative")
    out = _woe_from_counts(counts, "bin_label")
    return out.withColumnRenamed("bin_label", "bin")


def woe_categorical(long: DataFrame) -> DataFrame:
    """Per (feature, level): counts, class shares, WOE and IV contribution; no merging."""
    counts = long.filter(F.col("label").isNotNull()).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("label") == 1).alias("positive"),
        F.count_if(F.col("label") == 0).alias("negative"))
    return _woe_from_counts(counts, "value").withColumnRenamed("value", "level")


def woe_tables(frame: DataFrame, roles: Roles, n_bins: int = S.N_BINS,
               approx_accuracy: int | None = None, method: str = "qcut",
               edges: dict[str, list[float]] | None = None) -> tuple[DataFrame, DataFrame, dict[str, list[float]]]:
    """Numeric and categorical WOE tables of a labelled frame, plus the numeric edges, which
    are found by ``method`` unless given."""
    num_long = numeric_triples(frame, roles.numeric)
    if edges is not None:
        pass
    elif method == "qcut":
        edges = quantile_edges(num_long, n_bins, approx_accuracy)
    else:
        edges = equal_width_edges(num_long, n_bins)
    num = woe_numeric(num_long, edges) if roles.numeric else None
    cat = woe_categorical(categorical_triples(frame, roles.categorical)) \
        if roles.categorical else None
    return num, cat, edges


def iv_table(frame: DataFrame, roles: Roles, n_bins: int = S.N_BINS,
             approx_accuracy: int | None = None, edges: dict[str, list[float]] | None = None) -> DataFrame:
    """IV per feature (0 when the feature has no WOE rows), with its type."""
    spark = frame.sparkSession
    num, cat, _ = woe_tables(frame, roles, n_bins, approx_accuracy, edges=edges)
    parts = []
    if num is not None:
        parts.append(num.groupBy("feature").agg(F.sum("iv_contrib").alias("iv")))
    if cat is not None:
        parts.append(cat.groupBy("feature").agg(F.sum("iv_contrib").alias("iv")))
    ivs = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    feats = spark.createDataFrame(
        [(f, roles.dtype_of(f), i) for i, f in enumerate(roles.features)],
        "feature string, feature_type string, ordinal int")
    return feats.join(ivs, "feature", "left").select(
        "feature", "feature_type", F.coalesce(F.col("iv"), F.lit(0.0)).alias("iv"), "ordinal")


def iv_ranking(ivs: DataFrame) -> DataFrame:
    """Rank 1 for the highest IV, ties by feature name; one row per feature (a small table)."""
    w = Window.orderBy(F.desc("iv"), "feature")
    return ivs.select("feature", "feature_type", "iv",
                      F.row_number().over(w).cast("int").alias("rank"))


# ---------------------------------------------------------------------------------------
# Screens and selection

def missing_shares(frame: DataFrame, features: Sequence[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(missing(col(c), frame.schema[c].dataType)).alias(c) for c in features]
    wide = frame.agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("feature"), F.lit(i).alias("ordinal"),
                      (F.col(f"`{c}`") / F.col("__rows")).alias("missing_share"))
             for i, c in enumerate(features)]
    return wide.select(F.inline(F.array(*pairs)))


def top_shares(frame: DataFrame, features: Sequence[str]) -> DataFrame:
    """Largest share of rows holding one value, missing counted as one value."""
    pairs = []
    for c in features:
        dtype = frame.schema[c].dataType
        present = F.when(~missing(col(c), dtype), col(c))
        number, text = (present.cast("double"), F.lit(None)) if is_floating(dtype) else (F.lit(None), present.cast("string"))
        pairs.append(F.struct(F.lit(c).alias("feature"), number.cast("double").alias("number"), text.cast("string").alias("text")))
    long = frame.select(F.inline(F.array(*pairs)))
    counts = long.groupBy("feature", "number", "text").agg(F.count(F.lit(1)).alias("f"))
    rows = frame.agg(F.count(F.lit(1)).alias("_rows"))
    return counts.groupBy("feature").agg(F.max("f").alias("top")).crossJoin(rows) \
        .select("feature", (F.col("top") / F.col("_rows")).alias("top_share"))


def _limit_text(limit: float) -> str:
    return repr(float(limit))


def missing_screen(frame: DataFrame, features: Sequence[str],
                   limit: float = S.MISSING_LIMIT) -> DataFrame:
    shares = missing_shares(frame, features)
    removed = F.col("missing_share") > F.lit(limit)
    return shares.orderBy("ordinal").select(
        "feature", "missing_share", removed.alias("removed"),
        F.when(removed, F.format_string(f"High missing rate (%.2f%% > {_limit_text(limit)})",
                                        F.col("missing_share") * 100)).alias("reason"))


def identical_screen(frame: DataFrame, features: Sequence[str],
                     limit: float = S.IDENTICAL_LIMIT) -> DataFrame:
    shares = top_shares(frame, features)
    removed = F.col("top_share") > F.lit(limit)
    return shares.select(
        "feature", "top_share", removed.alias("removed"),
        F.when(removed, F.format_string(f"High identical rate (%.2f%% > {_limit_text(limit)})",
                                        F.col("top_share") * 100)).alias("reason"))


def select_features(missing_df: DataFrame, identical_df: DataFrame, ivs: DataFrame,
                    iv_limit: float = S.IV_LIMIT, var_rm: Iterable[str] = (),
                    var_kp: Iterable[str] = ()) -> DataFrame:
    """Per feature: kept and the first reason that applies (missing, identical, low IV).

    A forced removal overwrites the reason; a forced keep wins over everything.
    """
    rm = list(var_rm)
    kp = list(var_kp)
    j = (ivs.join(missing_df.select("feature", F.col("reason").alias("_rm_missing")), "feature")
         .join(identical_df.select("feature", F.col("reason").alias("_rm_ident")), "feature"))
    low = F.when(F.col("iv") < F.lit(iv_limit),
                 F.format_string(f"Low IV (%.4f < {_limit_text(iv_limit)})", F.col("iv")))
    reason = F.coalesce(F.col("_rm_missing"), F.col("_rm_ident"), low)
    if rm:
        reason = F.when(F.col("feature").isin(rm), F.lit("Force removed (user-specified)")) \
            .otherwise(reason)
    if kp:
        reason = F.when(F.col("feature").isin(kp), F.lit(None).cast("string")).otherwise(reason)
    return j.select("feature", "feature_type", "iv", "ordinal",
                    reason.isNull().alias("kept"), reason.alias("reason"))
