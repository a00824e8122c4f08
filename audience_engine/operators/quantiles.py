"""Exact quantiles with linear interpolation, in two scans at every size.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
task.  Here the values of a key are first counted by their leading binary digits,
which cuts them into ranges 1/4096 of a value wide.  The counts tell which ranges hold
the order statistics that the quantiles lie between, and only the values of those
ranges are shuffled and sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.session import written

LEADING_DIGITS = 12


def _interpolated(low: Column, high: Column, share: Column) -> Column:
    """The point at ``share`` of the way, taken from the nearer end as numpy does, so that
    results agree to the last digit."""
    gap = high - low
    return F.when(low == high, low).when(share >= 0.5, high - gap * (1 - share)).otherwise(low + gap * share)


def leading_digits(value: Column) -> Column:
    """The value rounded to its first binary digits. Of two values, the larger never gets the smaller result."""
    shifted = value * F.lit(2.0 ** (53 - LEADING_DIGITS) + 1)
    return F.when(F.abs(value) < F.lit(2.0 ** 960), shifted - (shifted - value)).otherwise(value)   # larger ones would overflow


def quantile_arrays(long: DataFrame, levels: Sequence[float], key: str = "feature",
                    value: str = "value") -> DataFrame:
    """(key, quantiles) per key with values: the exact quantiles of its non-null values in
    level order, each at position level × (n − 1) of the sorted values."""
    rows = long.filter(F.col(key).isNotNull() & F.col(value).isNotNull()) \
        .select(key, F.col(value).cast("double").alias(value)).withColumn("_range", leading_digits(F.col(value)))
    at = [F.lit(float(q)) * (F.col("_rows") - 1) for q in levels]      # positions, from 0
    wanted = F.array_distinct(F.array(*[end(p).cast("long") for p in at for end in (F.floor, F.ceil)]))
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    holding = written(
        rows.groupBy(key, "_range").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .withColumn("_rows", F.sum("_n").over(Window.partitionBy(key)))
        .withColumn("_wanted", F.filter(wanted, lambda p: (p >= F.col("_before")) & (p < F.col("_before") + F.col("_n"))))
        .filter(F.size("_wanted") > 0).select(key, "_range", "_before", "_rows", "_wanted"), "quantile_ranges")

    upto = Window.partitionBy(key, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("_before") + F.col("_upto")
    found = (rows.join(holding.select(key, "_range"), [key, "_range"], "left_semi")
             .groupBy(key, "_range", value).agg(F.count(F.lit(1)).alias("_n")))
    statistics = (found.withColumn("_upto", F.sum("_n").over(upto)).join(holding, [key, "_range"])
                  .select(key, "_rows", value, F.explode(F.filter("_wanted", lambda p: (p >= end - F.col("_n")) & (p < end))).alias("_at")))
    by_position = statistics.groupBy(key).agg(F.first("_rows").alias("_rows"),
                                              F.map_from_entries(F.collect_list(F.struct("_at", value))).alias("_values"))
    return by_position.select(key, F.array(*[
        _interpolated(F.col("_values")[F.floor(p)], F.col("_values")[F.ceil(p)], p - F.floor(p)) for p in at]).alias("quantiles"))
