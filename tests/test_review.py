"""Review jobs against plain calculations and the jobs they build on."""

import math

import pytest
from pyspark.sql import functions as F

from lexiflow.operators.analysis import AnalysisSettings, analyze
from lexiflow.operators.scoring import SavedModel, known_terms, score_analyzed, supporting_terms
from lexiflow.plans import fold_jobs, model_jobs, profile_jobs, review_jobs


def test_terms_speak_for_the_predicted_class(spark):
    """Two made-up documents and a made-up two-class model."""
    weights = spark.createDataFrame(
        [(1, 1, 0, "good", None, 1.0), (1, 1, 0, "fun", None, 0.5), (1, 1, 0, "bad", None, -2.0), (1, 1, 0, None, None, 0.0)],
        "model_id long, class_id int, other_id int, term string, idf double, coef double",
    )
    classes = spark.createDataFrame([(1, 0, "no"), (1, 1, "yes")], "model_id long, class_id int, class_name string")
    model = SavedModel(1, "c", "en", AnalysisSettings(), False, "sign", weights, classes)
    docs = spark.createDataFrame([("a", "good GOOD fun other"), ("b", "bad good"), ("c", "nothing known")], "path string, text string")
    analyzed = analyze(docs, model.settings, None, keys=["path"], lang="en")
    known = known_terms(analyzed, model)
    found = supporting_terms(known, score_analyzed(analyzed, known, model), model, 10).collect()
    got = {(row.path, row["rank"], row.term): round(row.contribution, 9) for row in found}
    assert got == {
        ("a", 1, "good"): round(2 / math.sqrt(5), 9), ("a", 2, "fun"): round(0.5 / math.sqrt(5), 9), ("b", 1, "bad"): round(2 / math.sqrt(2), 9)
    }


def test_feature_report_equals_plain_calculation(spark, sf001):
    rows = profile_jobs.derive_feature_sheet(spark, sf001).toPandas()
    report = review_jobs.feature_class_report(spark, sf001).orderBy("rank").collect()
    assert {row.feature for row in report} == set(rows.columns) - {"sheet", "line_no", "label_name", "Filename"}
    assert [row["rank"] for row in report] == list(range(1, len(report) + 1))
    for row in report:
        values = rows[["label_name", row.feature]].dropna().groupby("label_name")[row.feature].agg(["sum", "count"])
        expected = values["sum"].sum() * values["count"] / values["count"].sum()
        if row.chi2 is not None:
            assert row.chi2 == pytest.approx(((values["sum"] - expected) ** 2 / expected).sum(), rel=1e-9, abs=1e-9)
        for name, mean in row.class_means.items():
            assert mean == pytest.approx(values["sum"][name] / values["count"][name]) if name in values.index else mean is None


def test_drift_counts_the_labels_that_are_given(spark, sf0001):
    drift = review_jobs.saved_model_drift(spark, sf0001).collect()
    given = model_jobs.apply_saved_model(spark, sf0001).count()
    assert sum(row.n_docs for row in drift if row.root == "incoming") == given
    shares = {}
    for row in drift:
        shares.setdefault((row.model_id, row.root), []).append(row.share)
        assert row.known_share is None or 0 <= row.known_share <= 1
    assert all(None in group or sum(group) == pytest.approx(1) for group in shares.values())


def test_doubtful_labels_keep_copies_in_one_fold(spark, sf0001):
    found = review_jobs.label_review(spark, sf0001)
    folds = fold_jobs.copy_aware_folds(spark, sf0001)
    assert found.where("margin < 0 or suggested_label = label_name").isEmpty()
    assert found.count() == found.select("path").distinct().count()
    assert found.join(folds.select("path", F.col("fold").alias("theirs")), "path").where("fold <> theirs").isEmpty()
