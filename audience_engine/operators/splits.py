"""Repeatable stratified splits ordered by a seeded hash of each row's content.

``randomSplit`` and ``sampleBy`` give approximate sizes that depend on the
partitioning.  Here every row gets xxhash64(seed, row content); rows are
numbered per class in hash order (bucketed, so a class is numbered by many
tasks) and cut at exact per-class quotas computed from the class counts.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine import settings as S
from audience_engine.functions.columns import col
from audience_engine.operators import ordering


def row_hash(df: DataFrame, seed: int, columns: Sequence[str] | None = None) -> F.Column:
    cols = list(columns) if columns is not None else df.columns
    return F.xxhash64(F.lit(int(seed)), *[col(c) for c in cols])


def _apportion(counts: dict, share: float, total_target: int) -> dict:
    """Per-class floor or ceil of share × n_c, summing to total_target (largest remainder)."""
    base = {k: math.floor(share * n) for k, n in counts.items()}
    extra = total_target - sum(base.values())
    order = sorted(counts, key=lambda k: (-(share * counts[k] - base[k]), str(k)))
    for k in order[:max(extra, 0)]:
        base[k] += 1
    return base


def class_counts(df: DataFrame, label: str = S.LABEL_COL) -> dict:
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def numbered(df: DataFrame, seed: int, label: str = S.LABEL_COL,
             tie_breakers: Sequence[str] = (S.MODEL_ID_COL,),
             hash_columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``_pos``: the 1-based position of each row within its class in hash order."""
    h = row_hash(df, seed, hash_columns)
    with_h = df.withColumn("_h", h)
    order = [F.col("_h").asc(), *[col(t).asc() for t in tie_breakers if t in df.columns]]
    return ordering.positions(with_h, [label], ordering.hash64_bucket(F.col("_h")), order,
                              name="_pos").drop("_h")


def stratified_split(df: DataFrame, seed: int = 42, test_size: float = 0.2,
                     label: str = S.LABEL_COL, hash_columns: Sequence[str] | None = None
                     ) -> DataFrame:
    """Add ``split`` ('train' or 'test'); ceil(test_size × n) test rows, each class within
    one row of its share.  ``hash_columns`` (default: all) are the row content hashed."""
    counts = class_counts(df, label)
    n = sum(counts.values())
    quotas = _apportion(counts, test_size, math.ceil(test_size * n))
    q = df.sparkSession.createDataFrame([(k, v) for k, v in quotas.items()],
                                        f"{label} {df.schema[label].dataType.simpleString()}, _q long")
    num = numbered(df, seed, label, hash_columns=hash_columns).join(F.broadcast(q), label)
    return num.withColumn("split", F.when(F.col("_pos") <= F.col("_q"), F.lit("test"))
                          .otherwise(F.lit("train"))).drop("_pos", "_q")


def three_way_quotas(counts: dict, shares=(0.6, 0.2, 0.2)) -> dict:
    """Per class (train, valid, test) counts: class parts within one row of their quota,
    totals floor or ceil of the overall shares (test takes the rest)."""
    n = sum(counts.values())
    tr_s, va_s, _ = shares
    keys = sorted(counts, key=str)
    options = {}
    for k in keys:
        nc = counts[k]
        opts = []
        for tr in {math.floor(tr_s * nc), math.ceil(tr_s * nc)}:
            for va in {math.floor(va_s * nc), math.ceil(va_s * nc)}:
                te = nc - tr - va
                if te >= 0 and abs(te - (1 - tr_s - va_s) * nc) <= 1 + 1e-9:
                    opts.append((tr, va, te))
        options[k] = opts or [(math.floor(tr_s * nc), math.floor(va_s * nc),
                               nc - math.floor(tr_s * nc) - math.floor(va_s * nc))]
    ok_tr = {math.floor(tr_s * n), math.ceil(tr_s * n)}
    ok_va = {math.floor(va_s * n), math.ceil(va_s * n)}
    for combo in itertools.product(*[options[k] for k in keys]):
        if sum(c[0] for c in combo) in ok_tr and sum(c[1] for c in combo) in ok_va:
            return dict(zip(keys, combo))
    return {k: options[k][0] for k in keys}


def three_way_split(df: DataFrame, seed: int = 42, label: str = S.LABEL_COL) -> DataFrame:
    """Add ``split`` ('train', 'valid', 'test') with 60/20/20 stratified quotas."""
    quotas = three_way_quotas(class_counts(df, label))
    q = df.sparkSession.createDataFrame(
        [(k, v[0], v[1]) for k, v in quotas.items()],
        f"{label} {df.schema[label].dataType.simpleString()}, _tr long, _va long")
    num = numbered(df, seed, label).join(F.broadcast(q), label)
    split = (F.when(F.col("_pos") <= F.col("_tr"), F.lit("train"))
             .when(F.col("_pos") <= F.col("_tr") + F.col("_va"), F.lit("valid"))
             .otherwise(F.lit("test")))
    return num.withColumn("split", split).drop("_pos", "_tr", "_va")


def class_weights(df: DataFrame, label: str = S.LABEL_COL) -> dict:
    """Weight 1 for the majority class and majority/minority rows for the minority class."""
    counts = class_counts(df, label)
    if len(counts) < 2:
        return {k: 1.0 for k in counts}
    major = max(counts.values())
    return {k: (1.0 if n == major else major / n) for k, n in counts.items()}
