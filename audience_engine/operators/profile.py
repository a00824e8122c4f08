"""Profiles of a customer table: overview, missing values, numeric statistics,
category frequencies and the target crosstab.

A wide table is profiled with two kinds of aggregation, whatever its width:
one wide aggregate that counts rows and missing cells of every column, and
aggregates over the table unpivoted to (column_name, value) pairs, which keep
the plan small and let Spark combine partial counts on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience_engine import settings as S
from audience_engine.functions.columns import (col, is_numeric, missing,
                                               round_half_even, unbiased_kurtosis,
                                               unbiased_skewness)
from audience_engine.operators.quantiles import quantile_arrays

MISSING_LEVEL = "Missing(NaN)"
PERCENTILES = (("p1", 0.01), ("p5", 0.05), ("p10", 0.1), ("p25", 0.25), ("p50", 0.5),
               ("p75", 0.75), ("p90", 0.9), ("p95", 0.95), ("p99", 0.99))


@dataclass(frozen=True)
class ProfileRoles:
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    columns: tuple[str, ...]


def profile_input(raw: DataFrame, id_col: str | None = S.ID_COL) -> DataFrame:
    """The table as profiled: every row, the id column dropped."""
    return raw.drop(id_col) if id_col and id_col in raw.columns else raw


def roles(df: DataFrame) -> ProfileRoles:
    numeric, categorical = [], []
    for f in df.schema.fields:
        if is_numeric(f.dataType):
            numeric.append(f.name)
        elif isinstance(f.dataType, (T.StringType, T.BooleanType)):
            categorical.append(f.name)
    return ProfileRoles(tuple(numeric), tuple(categorical), tuple(df.columns))


def _pct(numerator, denominator) -> F.Column:
    return round_half_even(numerator.cast("double") * 100.0 / denominator, 4)


def missing_counts(df: DataFrame) -> DataFrame:
    """One row per column: data type, rows and missing cells, from one wide aggregate."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        aggs.append(F.count_if(missing(col(f.name), f.dataType)).alias(f.name))
    wide = df.agg(*aggs)
    pairs = [F.struct(F.lit(f.name).alias("column_name"),
                      F.lit(f.dataType.simpleString()).alias("data_type"),
                      F.lit(i).alias("ordinal"),
                      col(f.name).cast("long").alias("missing_count"))
             for i, f in enumerate(df.schema.fields)]
    return wide.select(F.col("__rows").alias("rows"), F.inline(F.array(*pairs)))


def overview(df: DataFrame) -> DataFrame:
    r = roles(df)
    counts = missing_counts(df)
    n_cols = len(df.columns)
    return counts.groupBy().agg(
        F.first("rows").alias("rows"),
        F.sum("missing_count").alias("missing_cells"),
    ).select(
        F.col("rows").cast("long").alias("rows"),
        F.lit(n_cols).cast("long").alias("columns"),
        F.lit(len(r.numeric)).cast("long").alias("numeric_vars"),
        F.lit(len(r.categorical)).cast("long").alias("categorical_vars"),
        F.coalesce(F.col("missing_cells"), F.lit(0)).cast("long").alias("missing_cells"),
        (F.col("rows") * n_cols).cast("long").alias("total_cells"),
        F.when(F.col("rows") * n_cols > 0,
               _pct(F.col("missing_cells"), F.col("rows") * n_cols)).otherwise(0.0)
        .alias("missing_rate_pct"),
    )


def target_distribution(df: DataFrame, target: str = S.TARGET_COL) -> DataFrame:
    """Count and share of each target value, NULL being one value."""
    dtype = df.schema[target].dataType
    t = F.when(missing(col(target), dtype), F.lit(None)).otherwise(col(target))
    counts = df.groupBy(t.alias("target")).agg(F.count(F.lit(1)).alias("count"))
    total = df.agg(F.count(F.lit(1)).alias("_all"))
    return counts.crossJoin(total).select(
        "target", F.col("count").cast("long").alias("count"),
        _pct(F.col("count"), F.col("_all")).alias("rate_pct"))


def missing_table(df: DataFrame) -> DataFrame:
    """Per column: type, missing count and rate, non-missing count; most missing first."""
    counts = missing_counts(df)
    return counts.select(
        "column_name", "data_type",
        F.col("missing_count").cast("long").alias("missing_count"),
        F.when(F.col("rows") > 0, _pct(F.col("missing_count"), F.col("rows"))).otherwise(0.0)
        .alias("missing_rate_pct"),
        (F.col("rows") - F.col("missing_count")).cast("long").alias("non_null_count"),
    ).orderBy(F.desc("missing_count"), "column_name")


def numeric_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) pairs of the numeric columns as double, missing values dropped."""
    if not columns:
        raise ValueError("no numeric columns to profile")
    values = [F.struct(F.lit(c).alias("column_name"),
                       F.when(missing(col(c), df.schema[c].dataType), F.lit(None))
                       .otherwise(col(c).cast("double")).alias("value"))
              for c in columns]
    return df.select(F.inline(F.array(*values))).filter(F.col("value").isNotNull())


def numeric_stats(df: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Per numeric column: counts, distinct count, moments and nine percentiles.

    Exact percentiles (the default) come from operators.quantiles, which sorts
    only the few value ranges holding the needed order statistics.  With
    ``approx_accuracy`` the percentiles come from ``percentile_approx`` in one
    bounded-memory pass instead, and the distinct count is dropped.
    """
    r = roles(df)
    long = numeric_long(df, r.numeric)
    qs = F.array(*[F.lit(q) for _, q in PERCENTILES])
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.skewness("value").alias("_g1"), F.kurtosis("value").alias("_g2"))
    if approx_accuracy is None:
        distinct = long.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("unique_count"))
        pcts = quantile_arrays(long, [q for _, q in PERCENTILES], key="column_name").withColumnRenamed("quantiles", "_p")
        quant = distinct.join(pcts, "column_name", "left")
    else:
        quant = long.groupBy("column_name").agg(
            F.lit(None).cast("long").alias("unique_count"),
            F.percentile_approx("value", qs, approx_accuracy).alias("_p"))
    counts = missing_counts(df).filter(F.col("column_name").isin(list(r.numeric)))
    joined = counts.join(moments, "column_name", "left").join(quant, "column_name", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    out = [
        "column_name",
        F.col("missing_count").cast("long").alias("missing_count"),
        F.when(F.col("rows") > 0, _pct(F.col("missing_count"), F.col("rows"))).otherwise(0.0)
        .alias("missing_rate_pct"),
        (F.col("rows") - F.col("missing_count")).cast("long").alias("non_null_count"),
        F.col("unique_count").cast("long").alias("unique_count"),
        "min", "max", "mean", "std",
        unbiased_skewness(F.col("_g1"), n).alias("skewness"),
        unbiased_kurtosis(F.col("_g2"), n).alias("kurtosis"),
    ]
    out += [F.col("_p")[i].alias(name) for i, (name, _) in enumerate(PERCENTILES)]
    return joined.orderBy("ordinal").select(*out)


def numeric_percentiles_approx(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of every numeric column in one bounded-memory pass.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per column, whose
    rank error is at most 1/accuracy of the rows; every reported value occurs
    in the column.
    """
    r = roles(df)
    long = numeric_long(df, r.numeric)
    qs = F.array(*[F.lit(q) for _, q in PERCENTILES])
    quant = long.groupBy("column_name").agg(
        F.percentile_approx("value", qs, accuracy).alias("_p"))
    counts = missing_counts(df).filter(F.col("column_name").isin(list(r.numeric)))
    joined = counts.join(quant, "column_name", "left").orderBy("ordinal")
    return joined.select(
        "column_name",
        (F.col("rows") - F.col("missing_count")).cast("long").alias("non_null_count"),
        *[F.col("_p")[i].alias(name) for i, (name, _) in enumerate(PERCENTILES)])


def level_counts(df: DataFrame, target: str | None = S.TARGET_COL) -> DataFrame:
    """Per (categorical column, level): rows, and labelled rows per target value."""
    r = roles(df)
    if not r.categorical:
        raise ValueError("no categorical columns to profile")
    has_target = target is not None and target in df.columns
    tcol = col(target) if has_target else F.lit(None).cast("long")
    pairs = [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("ordinal"),
                      col(c).cast("string").alias("category"))
             for i, c in enumerate(r.categorical)]
    long = df.select(tcol.alias("_t"), F.inline(F.array(*pairs)))
    return long.groupBy("column_name", "ordinal", "category").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.count("_t").alias("total_samples"),
        F.count_if(F.col("_t") == 0).alias("target_0_count"),
        F.count_if(F.col("_t") == 1).alias("target_1_count"))


def categorical_table(df: DataFrame, levels: DataFrame | None = None) -> DataFrame:
    """Frequency and share of every level; NULL is shown as its own level."""
    levels = levels if levels is not None else level_counts(df)
    total = df.agg(F.count(F.lit(1)).alias("_all"))
    return levels.crossJoin(total).orderBy("ordinal", F.desc("frequency"), "category").select(
        "column_name",
        F.coalesce(F.col("category"), F.lit(MISSING_LEVEL)).alias("category"),
        F.col("frequency").cast("long").alias("frequency"),
        _pct(F.col("frequency"), F.col("_all")).alias("percentage"))


def target_crosstab(df: DataFrame, levels: DataFrame | None = None) -> DataFrame:
    """Per level: labelled rows, then count and rate of target 0 and 1."""
    levels = levels if levels is not None else level_counts(df)

    def rate(c: str) -> F.Column:
        return F.when(F.col("total_samples") > 0, _pct(F.col(c), F.col("total_samples"))) \
            .otherwise(0.0)

    return levels.orderBy("ordinal", F.desc("frequency"), "category").select(
        "column_name",
        F.coalesce(F.col("category"), F.lit(MISSING_LEVEL)).alias("category"),
        F.col("total_samples").cast("long").alias("total_samples"),
        F.col("target_0_count").cast("long").alias("target_0_count"),
        rate("target_0_count").alias("target_0_rate_pct"),
        F.col("target_1_count").cast("long").alias("target_1_count"),
        rate("target_1_count").alias("target_1_rate_pct"))


def crosstab_of_values(df: DataFrame, target: str) -> DataFrame:
    """Per level of every other categorical column and per value of ``target``, however many
    it has: the level's rows with a target, those with this value, and their share."""
    names = [c for c in roles(df).categorical if c != target]
    pairs = [F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("category")) for c in names]
    met = (df.select(col(target).cast("string").alias("target_value"), F.inline(F.array(*pairs)))
           .groupBy("column_name", "category", "target_value").agg(F.count(F.lit(1)).alias("n")))
    levels = met.groupBy("column_name", "category").agg(
        F.sum(F.when(F.col("target_value").isNotNull(), F.col("n")).otherwise(0)).alias("total_samples"))
    values = df.select(col(target).cast("string").alias("target_value")).distinct().filter("target_value is not null")
    # Levels and values that never meet are part of the table: a row for each pair of them.
    zero = levels.crossJoin(values).select("column_name", "category", "target_value", "total_samples", F.lit(0).alias("n"))
    known = met.filter("target_value is not null").select(
        "column_name", "category", "target_value", F.lit(0).alias("total_samples"), "n")
    both = zero.unionByName(known).groupBy("column_name", "category", "target_value").agg(
        F.sum("total_samples").alias("total_samples"), F.sum("n").alias("target_count"))
    rate = F.when(F.col("total_samples") > 0, _pct(F.col("target_count"), F.col("total_samples"))).otherwise(0.0)
    return both.select("column_name", F.coalesce("category", F.lit(MISSING_LEVEL)).alias("category"), "target_value",
                       "total_samples", "target_count", rate.alias("target_rate_pct"))


def profile_tables(raw: DataFrame, target: str = S.TARGET_COL,
                   id_col: str | None = S.ID_COL) -> dict[str, DataFrame]:
    """The five profile tables over one input, named as they are written."""
    df = profile_input(raw, id_col)
    levels = level_counts(df, target)
    return {
        "overview": overview(df),
        "missing": missing_table(df),
        "numeric": numeric_stats(df),
        "categorical": categorical_table(df, levels),
        "target_cross": target_crosstab(df, levels),
    }
