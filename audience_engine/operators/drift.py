"""Population stability: how far a set of rows has moved from a baseline, feature by feature.

Rows are unpivoted into one row for each feature and counted by bin, so the number of jobs
doesn't grow with the features or the sets compared. Numbers are binned by the tenths of
the baseline, open at both ends; texts are their own bins, and missing values are one more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine import settings as S
from audience_engine.functions.columns import col, missing
from audience_engine.operators import ordering
from audience_engine.operators.frame import Roles
from audience_engine.operators.quantiles import quantile_arrays
from audience_engine.operators.woe import quantile_levels
from audience_engine.session import written


def feature_values(rows: DataFrame, roles: Roles, carry: Sequence[str]) -> DataFrame:
    """One row per row and feature: the ``carry`` columns, feature, and its number or text."""
    cells = []
    for f in roles.features:
        present = ~missing(col(f), rows.schema[f].dataType)
        number = F.when(present, col(f).cast("double")) if f in roles.numeric else F.lit(None).cast("double")
        text = F.lit(None).cast("string") if f in roles.numeric else F.when(present, col(f).cast("string"))
        cells.append(F.struct(F.lit(f).alias("feature"), number.alias("number"), text.alias("text")))
    return rows.select(*[col(c) for c in carry], F.inline(F.array(*cells)))


def baseline_edges(values: DataFrame, keys: Sequence[str] = ("feature",)) -> DataFrame:
    """The inner edges of each key's bins: a small table, written so that joins know its size."""
    keyed = values.filter(F.col("number").isNotNull()).select(F.struct(*keys).alias("key"), "number")
    found = quantile_arrays(keyed, quantile_levels(), "key", "number").select("key.*", F.array_distinct("quantiles").alias("all"))
    return written(found.select(*keys, F.slice("all", 2, F.greatest(F.size("all") - 2, F.lit(0))).alias("edges")), "drift_edges")


def binned(values: DataFrame, edges: DataFrame, keys: Sequence[str] = ("feature",)) -> DataFrame:
    """Add ``bin``, null for missing values. Numbers that the baseline lacks altogether share a bin."""
    known = F.coalesce("edges", F.array().cast("array<double>"))
    number_bin = F.when(F.col("number").isNotNull(), F.size(F.filter(known, lambda e: e < F.col("number"))))
    return values.join(edges, list(keys), "left").withColumn("bin", F.coalesce(number_bin.cast("string"), "text")).drop("edges")


def stability(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """(by, baseline_rows, current_rows, psi) from counts of (by, bin, before, now).

    The index is null where either side has no rows.
    """
    shares = ordering.group_totals(counts, by, ["before", "now"])

    def share(side: str) -> Column:
        return F.try_divide(F.col(side).cast("double"), F.col(f"total_{side}").cast("double"))

    e, a = share("before"), share("now")
    return shares.groupBy(*by).agg(F.sum("before").alias("baseline_rows"), F.sum("now").alias("current_rows"),
                                   F.sum((a - e) * F.log((a + S.WOE_EPS) / (e + S.WOE_EPS))).alias("psi"))


def period_counts(rows: DataFrame, roles: Roles, baseline: str, groups: Sequence[str] = ()) -> DataFrame:
    """Rows before and now of each (groups, feature, bin). ``baseline`` is a yes-or-no column
    that parts the rows; all groups share the bins of the whole baseline."""
    values = feature_values(rows, roles, [baseline, *groups])
    return binned(values, baseline_edges(values.filter(F.col(baseline)))).groupBy(*groups, "feature", "bin").agg(
        F.count_if(F.col(baseline)).alias("before"), F.count_if(~F.col(baseline)).alias("now"))


def drift_by_group(rows: DataFrame, roles: Roles, baseline: str, group: str) -> DataFrame:
    """(group, feature, baseline_rows, current_rows, psi, overall_psi): drift within each group,
    and over all groups together."""
    counts = written(period_counts(rows, roles, baseline, [group]), "drift_counts")
    together = counts.groupBy("feature", "bin").agg(F.sum("before").alias("before"), F.sum("now").alias("now"))
    overall = stability(together, ["feature"]).select("feature", F.col("psi").alias("overall_psi"))
    return stability(counts, [group, "feature"]).join(overall, "feature")
