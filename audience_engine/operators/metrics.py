"""Binary classification metrics over (group, score, label) rows, fully distributed.

Rows are first reduced to one row per (group, distinct score) with positive
and negative counts; running sums over scores in descending order come from
ordering.running_sums, which splits each group by score buckets.  From those
running sums AUC (ties count one half), average precision (a step sum) and
the KS statistic are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine import settings as S
from audience_engine.operators import ordering


def desc_score_bucket(score: Column, grid: int = S.SCORE_GRID) -> Column:
    """Bucket ascending in descending score order (scores in [0, 1] give 10,001 buckets)."""
    return (-F.floor(score * F.lit(float(grid)))).cast("long")


def score_counts(df: DataFrame, group_cols: Sequence[str], score: str = "score",
                 label: str = "label") -> DataFrame:
    return df.groupBy(*group_cols, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"))


def curve(df: DataFrame, group_cols: Sequence[str], score: str = "score",
          label: str = "label") -> DataFrame:
    """Per (group, distinct score): pos, neg, running cum_pos and cum_neg (score descending)
    and the group's totals P and N."""
    counts = score_counts(df, group_cols, score, label)
    cum = ordering.running_sums(counts, group_cols, desc_score_bucket(F.col(score)),
                                [F.col(score).desc()], ["pos", "neg"])
    totals = counts.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(totals, list(group_cols)) if group_cols else cum.crossJoin(totals)


def roc_auc(df: DataFrame, group_cols: Sequence[str], score: str = "score",
            label: str = "label") -> DataFrame:
    c = curve(df, group_cols, score, label)
    contrib = F.col("pos") * (F.col("N") - F.col("cum_neg") + 0.5 * F.col("neg"))
    agg = c.groupBy(*group_cols).agg(F.first("P").alias("positives"),
                                     F.first("N").alias("negatives"),
                                     F.sum(contrib).alias("_s"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_s") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*group_cols, F.col("positives").cast("long").alias("positives"),
                      F.col("negatives").cast("long").alias("negatives"), auc.alias("auc"))


def average_precision(df: DataFrame, group_cols: Sequence[str], score: str = "score",
                      label: str = "label") -> DataFrame:
    c = curve(df, group_cols, score, label)
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    step = F.col("pos") / F.col("P")
    agg = c.groupBy(*group_cols).agg(F.first("P").alias("_P"), F.sum(step * precision).alias("_ap"))
    return agg.select(*group_cols, F.when(F.col("_P") > 0, F.col("_ap")).alias("ap"))


def ks_statistic(df: DataFrame, group_cols: Sequence[str], score: str = "score",
                 label: str = "label") -> DataFrame:
    c = curve(df, group_cols, score, label)
    gap = F.abs(F.col("cum_pos") / F.col("P") - F.col("cum_neg") / F.col("N"))
    agg = c.groupBy(*group_cols).agg(F.first("P").alias("_P"), F.first("N").alias("_N"),
                                     F.max(F.when((F.col("P") > 0) & (F.col("N") > 0), gap))
                                     .alias("_ks"))
    return agg.select(*group_cols, F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_ks"))
                      .alias("ks"))


def confusion(df: DataFrame, group_cols: Sequence[str], score: str = "score",
              label: str = "label", cut: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp with a row predicted positive when score > cut (strictly)."""
    pred = F.col(score) > F.lit(cut)
    y = F.col(label) == 1
    return df.groupBy(*group_cols).agg(
        F.count_if(~y & ~pred).alias("tn"), F.count_if(~y & pred).alias("fp"),
        F.count_if(y & ~pred).alias("fn"), F.count_if(y & pred).alias("tp"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def classification_report(df: DataFrame, group_cols: Sequence[str], score: str = "score",
                          label: str = "label", cut: float = 0.5) -> DataFrame:
    cm = confusion(df, group_cols, score, label, cut)
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    cm = cm.select(*group_cols, "tn", "fp", "fn", "tp",
                   p1.alias("p1"), r1.alias("r1"), p0.alias("p0"), r0.alias("r0"))
    f1 = _ratio(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))
    f0 = _ratio(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0"))
    cm = cm.withColumn("f1_1", f1).withColumn("f1_0", f0)
    s1 = (F.col("tp") + F.col("fn")).cast("long")
    s0 = (F.col("tn") + F.col("fp")).cast("long")
    total = s0 + s1

    def row(name, precision, recall, f1c, support):
        return F.struct(F.lit(name).alias("class"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1c.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    w0, w1 = s0.cast("double"), s1.cast("double")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f1_0"), s0),
        row("1", F.col("p1"), F.col("r1"), F.col("f1_1"), s1),
        row("accuracy", F.lit(None), F.lit(None),
            _ratio((F.col("tp") + F.col("tn")).cast("double"), total.cast("double")), total),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f1_0") + F.col("f1_1")) / 2, total),
        row("weighted avg", _ratio(F.col("p0") * w0 + F.col("p1") * w1, w0 + w1),
            _ratio(F.col("r0") * w0 + F.col("r1") * w1, w0 + w1),
            _ratio(F.col("f1_0") * w0 + F.col("f1_1") * w1, w0 + w1), total),
    )
    return cm.select(*group_cols, F.inline(rows))


def lift_at_k(df: DataFrame, group_cols: Sequence[str], id_col: str, score: str = "score",
              label: str = "label", pcts: Sequence[int] = (5, 20)) -> DataFrame:
    """Positive rate of the first ceil(pct% × n) rows by score (ties by id) over the base rate."""
    pos = ordering.sorted_positions(df, group_cols, [F.col(score).desc(), F.col(id_col).asc()])
    totals = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"),
                                        F.avg(F.col(label).cast("double")).alias("_rate"))
    j = pos.join(totals, list(group_cols)) if group_cols else pos.crossJoin(totals)
    parts = []
    for pct in pcts:
        # ceil(pct% × n) in integer arithmetic: 0.05 × 100 is not exactly 5 in floating point.
        k = F.floor((F.col("_n") * F.lit(int(pct)) + F.lit(99)) / F.lit(100))
        parts.append(j.filter(F.col("position") <= k).groupBy(*group_cols).agg(
            F.lit(pct).alias("pct"), F.count(F.lit(1)).alias("top_rows"),
            F.avg(F.col(label).cast("double")).alias("top_positive_rate"),
            F.first("_rate").alias("_rate")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*group_cols, F.col("pct").cast("int").alias("pct"),
                      F.col("top_rows").cast("long").alias("top_rows"), "top_positive_rate",
                      F.when(F.col("_rate") > 0, F.col("top_positive_rate") / F.col("_rate"))
                      .alias("lift"))


def curve_summary(df: DataFrame, group_cols: Sequence[str], score: str = "score",
                  label: str = "label") -> DataFrame:
    """AUC, average precision and KS of each group from one running-sum curve."""
    c = curve(df, group_cols, score, label)
    contrib = F.col("pos") * (F.col("N") - F.col("cum_neg") + 0.5 * F.col("neg"))
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    gap = F.abs(F.col("cum_pos") / F.col("P") - F.col("cum_neg") / F.col("N"))
    agg = c.groupBy(*group_cols).agg(
        F.first("P").alias("positives"), F.first("N").alias("negatives"),
        F.sum(contrib).alias("_auc"), F.sum(F.col("pos") / F.col("P") * precision).alias("_ap"),
        F.max(F.when((F.col("P") > 0) & (F.col("N") > 0), gap)).alias("_ks"))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return agg.select(*group_cols, "positives", "negatives",
                      F.when(both, F.col("_auc") / (F.col("positives").cast("double")
                                                    * F.col("negatives"))).alias("auc"),
                      F.when(F.col("positives") > 0, F.col("_ap")).alias("ap"),
                      F.when(both, F.col("_ks")).alias("ks"))
