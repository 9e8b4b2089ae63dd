import math
import random

from featurelab.operators import evaluation as E

ROWS = [(1, 0.9), (1, 0.6), (0, 0.6), (1, 0.4), (0, 0.34), (0, 0.1)]


def test_metrics_known_answers(spark):
    df = E.apply_threshold(spark.createDataFrame(ROWS, "y int, score double"), 0.34)
    c = E.confusion_counts(df).first()
    assert (c["tp"], c["fp"], c["tn"], c["fn"]) == (3, 1, 2, 0)
    r = E.classification_rates(E.confusion_counts(df)).first()
    assert r["sensitivity"] == 1.0 and math.isclose(r["specificity"], 2 / 3)
    assert math.isclose(E.precision_recall_f1(E.confusion_counts(df)).first()["f1"], 6 / 7)
    a = E.auc_gini(spark.createDataFrame(ROWS, "y int, score double")).first()
    assert math.isclose(a["auc"], 5 / 6) and math.isclose(a["gini"], 2 / 3)


def test_auc_and_roc_against_brute_force(spark):
    rng = random.Random(9)
    rows = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(700)] + [(2, 0.5)]
    df = spark.createDataFrame(rows, "y int, score double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert math.isclose(E.auc_gini(df).first()["auc"], want, rel_tol=1e-12)
    roc = {r["threshold"]: (r["tpr"], r["fpr"]) for r in E.roc_curve(df).collect()}
    for t in [0.0, 0.33, 0.5, 0.99]:
        if t in roc:
            assert math.isclose(roc[t][0], sum(p >= t for p in pos) / len(pos))
            assert math.isclose(roc[t][1], sum(n >= t for n in neg) / len(neg))


def test_sweep_is_strict_and_matches_brute_force(spark):
    rows = ROWS + [(1, 0.35), (0, 0.01), (1, 0.0)]
    df = spark.createDataFrame(rows, "y int, score double")
    sweep = {round(r["threshold"], 2): r for r in E.threshold_sweep(df).collect()}
    assert len(sweep) == 100
    for t in [0.0, 0.01, 0.33, 0.34, 0.35, 0.6, 0.9, 0.99]:
        tp = sum(1 for y, s in rows if y == 1 and s > t)
        fp = sum(1 for y, s in rows if y == 0 and s > t)
        assert (sweep[t]["tp"], sweep[t]["fp"]) == (tp, fp)
    best = E.best_f1_threshold(E.threshold_sweep(df)).first()
    assert best["f1"] == max(r["f1"] for r in sweep.values() if r["f1"] is not None)


def test_log_loss_clips(spark):
    df = spark.createDataFrame([(1, 1.0), (0, 0.0), (1, 0.5)], "y int, score double")
    r = E.log_loss(df).first()
    assert r["n"] == 3 and math.isclose(r["log_loss"], (2 * -math.log(1 - 1e-15) + math.log(2)) / 3, rel_tol=1e-9)
