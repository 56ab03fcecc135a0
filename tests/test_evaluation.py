"""Curves and areas against direct definitions on inputs with tied scores."""

import random

from riskloom.operators import evaluation as ev


def rows(spark, data):
    return spark.createDataFrame(data, "model_version string, fraud_score double, label int")


def sample(seed=3, n=300):
    rnd = random.Random(seed)
    out = []
    for v in ("a", "b"):
        for _ in range(n):
            y = 1 if rnd.random() < 0.2 else 0
            s = float(round(min(1.0, max(0.0, rnd.gauss(0.6 if y else 0.4, 0.2))), 2))  # 2 places: many ties
            out.append((v, s, y))
    return out


def test_auc_and_ap_match_definitions(spark):
    data = sample()
    got = {r.model_version: r for r in ev.roc_auc(rows(spark, data)).collect()}
    ap = {r.model_version: r.ap for r in ev.average_precision(rows(spark, data)).collect()}
    for v in ("a", "b"):
        pos = [s for m, s, y in data if m == v and y == 1]
        neg = [s for m, s, y in data if m == v and y == 0]
        wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
        assert abs(got[v].auc - wins / (len(pos) * len(neg))) < 1e-12
        scores = sorted({s for m, s, y in data if m == v}, reverse=True)
        total, prev_recall = 0.0, 0.0
        for s in scores:
            tp = sum(1 for m, x, y in data if m == v and x >= s and y == 1)
            fp = sum(1 for m, x, y in data if m == v and x >= s and y == 0)
            recall = tp / len(pos)
            total += (recall - prev_recall) * tp / (tp + fp)
            prev_recall = recall
        assert abs(ap[v] - total) < 1e-12


def test_roc_curve_shape_and_area(spark):
    data = sample(5)
    pts = sorted((r.model_version, r.idx, r.fpr, r.tpr, r.threshold) for r in ev.roc_curve(rows(spark, data)).collect())
    auc = {r.model_version: r.auc for r in ev.roc_auc(rows(spark, data)).collect()}
    for v in ("a", "b"):
        p = [x for x in pts if x[0] == v]
        assert p[0][1:] == (0, 0.0, 0.0, float("inf"))
        assert [x[1] for x in p] == list(range(len(p)))
        assert p[-1][2] == 1.0 and p[-1][3] == 1.0
        area = sum((p[i][2] - p[i - 1][2]) * (p[i][3] + p[i - 1][3]) / 2 for i in range(1, len(p)))
        assert abs(area - auc[v]) < 1e-9


def test_pr_curve_ends_and_threshold_metrics(spark):
    data = [("a", 0.9, 1), ("a", 0.8, 0), ("a", 0.8, 1), ("a", 0.1, 0)]
    pr = sorted((r.idx, r.precision, r.recall, r.threshold) for r in ev.pr_curve(rows(spark, data)).collect())
    assert pr[-1] == (3, 1.0, 0.0, None)
    assert pr[0] == (0, 0.5, 1.0, 0.1)
    tm = ev.threshold_metrics(rows(spark, data), (0.5, 0.95)).collect()
    by = {r.threshold: r for r in tm}
    assert (by[0.5].tp, by[0.5].fp, by[0.5].fn, by[0.5].tn) == (2, 1, 0, 1)
    assert by[0.95].precision == 0.0 and by[0.95].f1 == 0.0
    gate = ev.quality_gate(rows(spark, data)).collect()[0]
    assert gate.passed is False and gate.reason == "auc"
