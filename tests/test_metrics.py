import random

import numpy as np

from audience_engine.operators import metrics as mt


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def brute_ap(scores, labels):
    P = sum(labels)
    ap, prev_recall = 0.0, 0.0
    for s in sorted(set(scores), reverse=True):
        tp = sum(1 for x, y in zip(scores, labels) if x >= s and y == 1)
        fp = sum(1 for x, y in zip(scores, labels) if x >= s and y == 0)
        recall = tp / P
        ap += (recall - prev_recall) * tp / (tp + fp)
        prev_recall = recall
    return ap


def brute_ks(scores, labels):
    P, N = sum(labels), len(labels) - sum(labels)
    return max(abs(sum(1 for x, y in zip(scores, labels) if x >= s and y == 1) / P
                   - sum(1 for x, y in zip(scores, labels) if x >= s and y == 0) / N)
               for s in set(scores))


def frame(spark, scores, labels, group="g"):
    return spark.createDataFrame([(group, float(s), int(y)) for s, y in zip(scores, labels)],
                                 "g string, score double, label int")


def test_step_average_precision_on_six_rows(spark):
    scores = [0.9, 0.8, 0.7, 0.6, 0.5, 0.4]
    labels = [1, 0, 1, 1, 0, 0]
    ap = mt.average_precision(frame(spark, scores, labels), ["g"]).first().ap
    assert abs(ap - brute_ap(scores, labels)) < 1e-12
    assert abs(ap - 0.8055555555555556) < 1e-12


def test_auc_ap_ks_match_brute_force_with_ties(spark):
    rng = random.Random(11)
    scores = [round(rng.random(), 2) for _ in range(400)]
    labels = [1 if rng.random() < s else 0 for s in scores]
    df = frame(spark, scores, labels).repartition(4)
    auc = mt.roc_auc(df, ["g"]).first()
    assert abs(auc.auc - brute_auc(scores, labels)) < 1e-12
    assert auc.positives == sum(labels)
    assert abs(mt.average_precision(df, ["g"]).first().ap - brute_ap(scores, labels)) < 1e-12
    assert abs(mt.ks_statistic(df, ["g"]).first().ks - brute_ks(scores, labels)) < 1e-12


def test_auc_is_symmetric_and_null_without_both_classes(spark):
    scores = [0.1, 0.4, 0.35, 0.8]
    labels = [0, 0, 1, 1]
    a = mt.roc_auc(frame(spark, scores, labels), ["g"]).first().auc
    b = mt.roc_auc(frame(spark, [-s for s in scores], labels), ["g"]).first().auc
    assert abs(a + b - 1.0) < 1e-12
    assert mt.roc_auc(frame(spark, [0.2, 0.3], [1, 1]), ["g"]).first().auc is None


def test_confusion_cut_is_strict_and_report_handles_empty_classes(spark):
    df = frame(spark, [0.5, 0.51, 0.2, 0.9], [1, 1, 0, 0])
    cm = mt.confusion(df, ["g"]).first()
    assert (cm.tn, cm.fp, cm.fn, cm.tp) == (1, 1, 1, 1)
    rep = {r["class"]: r for r in mt.classification_report(df, ["g"]).collect()}
    assert rep["accuracy"].f1 == 0.5 and rep["accuracy"].precision is None
    only_neg = frame(spark, [0.1, 0.2], [0, 0])
    rep = {r["class"]: r for r in mt.classification_report(only_neg, ["g"]).collect()}
    assert rep["1"].precision == 0.0 and rep["1"].recall == 0.0 and rep["1"].support == 0


def test_lift_uses_the_ceiling_of_the_top_share(spark):
    scores = list(np.linspace(0, 1, 41))
    labels = [1 if s > 0.8 else 0 for s in scores]
    df = spark.createDataFrame([("g", f"c{i:03d}", float(s), y)
                                for i, (s, y) in enumerate(zip(scores, labels))],
                               "g string, id string, score double, label int")
    rows = {r.pct: r for r in mt.lift_at_k(df, ["g"], "id").collect()}
    assert rows[5].top_rows == 3 and rows[20].top_rows == 9
    assert rows[5].top_positive_rate == 1.0
