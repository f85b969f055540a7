import pytest
from pyspark.sql import functions as F

from lexiflow.operators import metrics as M

# True class by row of the confusion matrix [[3,1,0],[1,2,0],[1,1,0]].
PAIRS = [(0, 0)] * 3 + [(0, 1)] + [(1, 0)] + [(1, 1)] * 2 + [(2, 0), (2, 1)]


@pytest.fixture(scope="module")
def confusion(spark):
    pred = spark.createDataFrame([(7, a, b) for a, b in PAIRS], "model_id int, label_id int, prediction int")
    classes = spark.createDataFrame([(7, c) for c in range(3)], "model_id int, class_id int")
    return pred, M.confusion_matrix(pred, classes, ["model_id"])


def test_confusion_cells(confusion):
    _, conf = confusion
    cells = {(r["label_id"], r["prediction"]): r["n"] for r in conf.collect()}
    assert cells == {(0, 0): 3, (0, 1): 1, (0, 2): 0, (1, 0): 1, (1, 1): 2, (1, 2): 0, (2, 0): 1, (2, 1): 1, (2, 2): 0}
    shares = M.confusion_normalized(conf, ["model_id"]).filter("label_id = 0").collect()
    assert abs(sum(r["share"] for r in shares) - 1) < 1e-12


def test_accuracy_and_averages(confusion):
    pred, conf = confusion
    assert round(M.accuracy(pred, ["model_id"]).collect()[0]["accuracy"], 6) == 0.555556
    avg = {r["average"]: (round(r["precision"], 6), round(r["recall"], 6), round(r["f1"], 6))
           for r in M.averaged_metrics(conf, ["model_id"]).collect()}
    assert avg["weighted"] == (0.433333, 0.555556, 0.486772)
    assert avg["macro"] == (0.366667, 0.472222, 0.412698)
    assert avg["micro"][2] == 0.555556


def test_report_and_selection(spark, confusion):
    _, conf = confusion
    names = spark.createDataFrame([(7, c, f"c{c}") for c in range(3)], "model_id int, class_id int, label string")
    report = {r["row"]: r for r in M.classification_report(conf, names, ["model_id"]).collect()}
    assert (report["c2"]["precision"], report["c2"]["recall"], report["c2"]["f1"], report["c2"]["support"]) == (0, 0, 0, 2)
    assert report["accuracy"]["precision"] is None and round(report["accuracy"]["f1"], 6) == 0.555556
    n = spark.createDataFrame([(7, 3)], "model_id int, n_classes int")
    sel = {r["score_name"]: (round(r["value"], 6), r["selected"]) for r in M.selection_scores(conf, n, ["model_id"]).collect()}
    assert sel["jaccard_weighted"][0] == 0.355556
    assert sel["f1_weighted"] == (0.486772, True)
    assert "f1" not in sel
    assert round(sel["balanced_accuracy"][0], 6) == 0.472222


def test_ranking_scores_against_brute_force(spark):
    # Made-up margins with ties across classes.
    rows = [(1, 0.9, True), (1, 0.9, False), (1, 0.4, True), (1, 0.1, False), (1, -0.3, True), (1, -0.5, False), (1, 0.4, False)]
    got = M.ranking_scores(spark.createDataFrame(rows, "model_id int, margin double, positive boolean"), ["model_id"]).collect()[0]
    pos = [m for _, m, p in rows if p]
    neg = [m for _, m, p in rows if not p]
    auc = sum((1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg) / (len(pos) * len(neg))
    ap, prev = 0.0, 0.0
    for t in sorted({m for _, m, _ in rows}, reverse=True):
        tp = sum(1 for m in pos if m >= t)
        fp = sum(1 for m in neg if m >= t)
        ap += (tp / len(pos) - prev) * tp / (tp + fp)
        prev = tp / len(pos)
    assert abs(got["roc_auc"] - auc) < 1e-12 and abs(got["average_precision"] - ap) < 1e-12
