"""Positions, ranks and running sums within groups without one task per group.

A window partitioned by a group alone sends each group to one task; a run of
a billion scores, or the two classes of a split, would then be sorted by a
single core.  Two ways avoid that:

- ``sorted_positions`` sorts all rows by range and counts within the ranges.  It
  holds for any order, also where half of all rows tie in their first sort column.
- ``positions`` and ``running_sums`` take a bucket that is monotone in the sort
  order and spreads the rows evenly (the top bits of a hash, a score grid cell over
  distinct scores).  The rows per (group, bucket) are counted, running offsets are
  taken over that small table, and the window runs per (group, bucket).

Adaptive execution broadcasts the offsets when their measured size is small and
shuffles them otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.session import written

BUCKET = "_bucket"
# monotonically_increasing_id holds the row's number in its partition in the lower 33 bits.
ROW_NUMBER_BITS = 33

# Buckets of a 32-bit unsigned hash (CRC-32): top 12 bits, 4,096 buckets.
def crc_bucket(crc: Column) -> Column:
    return F.shiftright(crc, 20)


# Buckets of a signed 64-bit hash: top 12 bits, 4,096 buckets, monotone in the value.
def hash64_bucket(h: Column) -> Column:
    return F.shiftright(h, 52)


def _join_offsets(df: DataFrame, offsets: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    renamed = offsets
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_o_{k}")
    for k in keys:
        c = df[k].eqNullSafe(renamed[f"_o_{k}"])
        cond = c if cond is None else cond & c
    joined = df.join(renamed, cond, "inner")
    return joined.drop(*[f"_o_{k}" for k in keys])


def sorted_positions(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                     name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group, in the given order.

    All rows are sorted by group and order over ranges that Spark cuts from a sample, so
    a group, or a value that many rows share, is spread over as many tasks as its size
    needs. Each row is written with its place in the sort; a group's rows in the ranges
    before are then added up over one row per group and range. End ``order_cols`` with a
    unique column for a repeatable result. A null group is a group of its own.
    """
    keys = [*[F.col(g) for g in group_cols], *order_cols]
    placed = written(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                     .withColumn("_place", F.monotonically_increasing_id()), "sorted_rows") \
        .withColumn("_range", F.shiftright("_place", ROW_NUMBER_BITS))
    ranges = placed.groupBy(*group_cols, "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = written(ranges.select(*group_cols, "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0))
                                                            - F.col("_first") + 1).alias("_shift")), "sorted_offsets")
    return _join_offsets(placed, offsets, [*group_cols, "_range"]) \
        .withColumn(name, F.col("_place") + F.col("_shift")).drop("_place", "_range", "_shift")


def _bucket_offsets(b: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """(group, bucket, _n, _before): the rows of each bucket and of its group's buckets before."""
    counts = b.groupBy(*group_cols, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(*group_cols, BUCKET, "_n", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))


def among_first(df: DataFrame, group_cols: Sequence[str], bucket: Column, order_cols: Sequence[Column],
                quota: Column, name: str = "first") -> DataFrame:
    """Add ``name``: whether a row is among the first ``quota`` rows of its group.

    The rows per bucket tell which bucket the quota ends in. Only that one is sorted, so
    choosing a thousand of a billion rows sorts one bucket in 4,096. ``bucket`` and
    ``order_cols`` are those of ``positions``; ``quota`` must be one number in each group.
    """
    b = df.withColumn(BUCKET, bucket).withColumn("_quota", quota)
    keys = [*group_cols, BUCKET]
    placed = _join_offsets(b, _bucket_offsets(b, group_cols), keys)
    ends_here = (F.col("_before") < F.col("_quota")) & (F.col("_quota") < F.col("_before") + F.col("_n"))
    whole = placed.filter(~F.coalesce(ends_here, F.lit(False))) \
        .withColumn(name, F.coalesce(F.col("_before") < F.col("_quota"), F.lit(False)))
    cut = placed.filter(ends_here).withColumn(
        name, F.col("_before") + F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols)) <= F.col("_quota"))
    return whole.unionByName(cut).drop("_before", "_n", "_quota", BUCKET)


def positions(df: DataFrame, group_cols: Sequence[str], bucket: Column,
              order_cols: Sequence[Column], name: str = "position", at_most: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group.

    ``bucket`` must be ascending in the order given by ``order_cols``.
    Positions are distinct (a row_number), so ``order_cols`` should end with a
    unique tie-breaker for a repeatable result. With ``at_most``, only the first
    so many rows of each group are returned, and buckets behind them are not sorted.
    """
    b = df.withColumn(BUCKET, bucket)
    keys = [*group_cols, BUCKET]
    offsets = _bucket_offsets(b, group_cols).drop("_n")
    if at_most is not None:
        ranked = _number_in_buckets(b, offsets.filter(F.col("_before") < at_most), keys, order_cols, name)
        return ranked.filter(F.col(name) <= at_most)
    return _number_in_buckets(b, offsets, keys, order_cols, name)


def _number_in_buckets(b: DataFrame, offsets: DataFrame, keys: Sequence[str], order_cols: Sequence[Column],
                 name: str) -> DataFrame:
    """Number the rows whose bucket has an offset: those before plus the row's number in its bucket."""
    joined = _join_offsets(b, offsets, keys)
    w2 = Window.partitionBy(*keys).orderBy(*order_cols)
    return joined.withColumn(name, (F.col("_before") + F.row_number().over(w2)).cast("long")) \
        .drop("_before", BUCKET)


def competition_ranks(df: DataFrame, group_cols: Sequence[str], bucket: Column, value: str,
                      descending: bool = True, name: str = "rank") -> DataFrame:
    """Add ``name``: 1 + rows of the group strictly ahead in ``value`` order (ties share a rank).

    Rows are first collapsed to one row per distinct (group, value), so a value
    shared by a third of all rows is one row here; running counts over the
    distinct values (bucketed as in ``positions``) give each value its rank,
    which is joined back.  ``bucket`` must be a function of the value, ascending
    in the ranking order.
    """
    b = df.withColumn(BUCKET, bucket)
    keys = [*group_cols, BUCKET, value]
    per_value = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    cum = running_sums(per_value.withColumnRenamed(BUCKET, "_vb"), group_cols, F.col("_vb"),
                       [order], ["_n"], prefix="_cum")
    ranks = cum.select(*group_cols, F.col("_vb").alias(BUCKET), value,
                       (F.col("_cum_n") - F.col("_n") + 1).cast("long").alias(name))
    return _join_offsets(b, ranks, keys).drop(BUCKET)


def running_sums(df: DataFrame, group_cols: Sequence[str], bucket: Column,
                 order_cols: Sequence[Column], value_cols: Sequence[str],
                 prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<v>``: the inclusive running sum of each value column in order.

    Rows should be unique in the order (aggregate ties first) so the running
    sums are well defined.
    """
    b = df.withColumn(BUCKET, bucket)
    keys = [*group_cols, BUCKET]
    sums = b.groupBy(*keys).agg(*[F.sum(v).alias(f"_s_{v}") for v in value_cols])
    w = Window.partitionBy(*group_cols).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, *[F.coalesce(F.sum(f"_s_{v}").over(w), F.lit(0)).alias(f"_b_{v}")
                                   for v in value_cols])
    joined = _join_offsets(b, offsets, keys)
    w2 = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    for v in value_cols:
        joined = joined.withColumn(f"{prefix}{v}", F.col(f"_b_{v}") + F.sum(v).over(w2))
    return joined.drop(*[f"_b_{v}" for v in value_cols], BUCKET)


def group_totals(df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str],
                 prefix: str = "total_") -> DataFrame:
    """Attach each group's totals through an aggregate and a join, not a group-wide window."""
    totals = df.groupBy(*group_cols).agg(*[F.sum(v).alias(f"{prefix}{v}") for v in value_cols])
    return _join_offsets(df, totals, list(group_cols))
